"""Exact inner products of integer vectors, computed with 32-bit floating point.

The vectors are multiplied modulo a few small primes. Residues are so small that
no sum leaves the range in which 32-bit floats hold every integer, and the
Chinese remainder theorem puts the exact products together again.
"""

from __future__ import annotations

from functools import cache
from math import isqrt

import numpy as np

EXACT = 1 << 23  # half of what a 32-bit float counts without gaps
WIDTH = 1024  # components summed before they are reduced again
LARGEST = 1 << 62


@cache
def moduli(width: int, bound: int) -> tuple[int, ...]:
    """Primes whose product exceeds four times ``bound`` and whose residues can be summed ``width`` times."""
    chosen, product, number = [], 1, 2 * isqrt(EXACT // width) + 1
    while product <= 4 * bound:
        if all(number % factor for factor in range(2, isqrt(number) + 1)):
            chosen.append(number)
            product *= number
        number -= 1
    return tuple(chosen)


def reduced(values: np.ndarray, prime: int) -> np.ndarray:
    """The residues closest to 0."""
    return values - np.rint(values * np.float32(1 / prime)) * np.float32(prime)


def residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    rest = np.remainder(matrix, prime)
    return np.where(rest > prime // 2, rest - prime, rest).astype(np.float32)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` as 64-bit integers; both hold whole numbers as doubles.

    Products that might not fit into 62 bits are an error.
    """
    norms = [np.sqrt(np.einsum("ij,ij->i", matrix, matrix).max(initial=0)) for matrix in (left, right)]
    bound = float(norms[0] * norms[1])
    if not bound < LARGEST / 4:
        raise ValueError("the vectors are too long: their products do not fit into 62 bits")
    width = max(1, min(left.shape[1], WIDTH))
    primes = moduli(width, 1 << int(bound + 1).bit_length())
    digits: list[np.ndarray] = []
    for prime in primes:
        one, other = residues(left, prime), residues(right, prime)
        rest = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, left.shape[1], width):
            rest += reduced(one[:, start : start + width] @ other[:, start : start + width].T, prime)
        # The digit of this prime makes up for what the earlier digits leave open.
        scale = 1
        for digit, earlier in zip(digits, primes):
            rest = reduced(rest - digit * np.float32((scale + prime // 2) % prime - prime // 2), prime)
            scale = scale * earlier % prime
        inverse = pow(scale, -1, prime)
        digits.append(reduced(reduced(rest, prime) * np.float32((inverse + prime // 2) % prime - prime // 2), prime))
    total, scale = np.zeros((len(left), len(right)), np.int64), 1
    for digit, prime in zip(digits, primes):
        total += digit.astype(np.int64) * scale
        scale *= prime
    return total
