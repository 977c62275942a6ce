"""Fast word hashing for whole batches of texts.

Texts are joined into one array of bytes, and every step runs over the whole
array at once. A word is a run of characters other than ASCII white space with
A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 22
SHINGLE = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def ascii_folded(text: str) -> bytes:
    return text.encode().lower()  # bytes.lower() changes A-Z only


def chunks(texts: list, fold: Callable[[str], bytes] = ascii_folded) -> Iterator[tuple]:
    """Runs of whole texts of a few megabytes: first, last, their bytes and where each starts.

    Each text is enclosed in spaces; a null text counts as empty.
    """
    first, total, parts = 0, 0, []
    for at, text in enumerate(texts):
        parts.append(b" %s " % fold(text or ""))
        total += len(parts[-1])
        if total >= CHUNK_BYTES or at == len(texts) - 1:
            starts = np.cumsum([0, *map(len, parts)])
            yield first, at + 1, np.frombuffer(b"".join(parts), np.uint8), starts
            first, total, parts = at + 1, 0, []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    result = np.full(count, base, np.uint64)
    result[:1] = 1
    return np.cumprod(result, dtype=np.uint64)


def word_hashes(letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash per word, where each text's words begin in that list, and where each word ends.

    A word's hash is a polynomial over its bytes, read off as the difference of
    two running sums.
    """
    space = _SPACE[letters]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begins, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_VALUES[letters] * powers(_BASE, len(letters)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[begins]) * powers(_INVERSE, len(letters))[begins])
    return hashes, np.searchsorted(begins, starts), ends


def shingle_sets(texts: list) -> Iterator[np.ndarray]:
    """Each text's distinct runs of five words as sorted hashes.

    A shorter text is one run; a text without words has none.
    """
    for _, _, letters, starts in chunks(texts):
        words, bounds, _ = word_hashes(letters, starts)
        runs = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
        for step in range(SHINGLE):
            runs = mixed(runs + words[step : step + len(runs)])
        for begin, end in zip(bounds, bounds[1:]):
            if end - begin >= SHINGLE:
                ordered = np.sort(runs[begin : end - SHINGLE + 1])
                yield ordered[np.append(True, ordered[1:] != ordered[:-1])]
            else:
                short = np.full(min(1, end - begin), end - begin, np.uint64)
                for word in words[begin:end]:
                    short = mixed(short + word)
                yield short
