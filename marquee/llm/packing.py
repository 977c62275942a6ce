"""Packing tokenized documents into training windows with little padding.

Documents are tokenized and cut into pieces of at most one window. How pieces
go together is decided on the histogram of their lengths alone: combinations
of up to three lengths that fill a window are listed, non-negative least
squares finds how often to repeat each so that together they use up the
histogram, the counts are rounded, and what is left is packed greedily. The
plan has a few thousand entries however many documents there are; each piece
then finds its window from its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import documents, store, without

END_TOKEN = 1
# How the byte-level tokenizer splits text before merging bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def load_encoding(path: str):
    """Read a byte-level BPE ``tokenizer.json``; ids are those of its vocabulary.

    In that file printable bytes stand for themselves and the others for the
    characters from 256 on, in order.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    letters = {chr(byte): byte for byte in plain} | {chr(256 + at): byte for at, byte in enumerate(others)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {
        bytes(letters[letter] for letter in token): number
        for token, number in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, encoding, tokenizer: str) -> np.ndarray:
    """The ids of ``text``.

    The fast encoder's regular expression gives up on about a million blanks in a
    row; the library that the tokenizer file belongs to encodes such a text.
    """
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        from tokenizers import Tokenizer

        return np.array(Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer: str, window: int = 2048) -> DataFrame:
    """Cut each document's tokens, with an end token, into pieces of at most ``window``.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit). A
    null or empty text is the end token alone; repeated rows give repeated
    pieces; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = []
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    tokens = np.append(token_ids(text or "", encoding, tokenizer), END_TOKEN).astype("<u4")
                    for start in range(0, len(tokens), window):
                        piece = tokens[start : start + window]
                        rows.append((doc, start, len(piece), len(tokens), piece.tobytes()))
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(next(columns), kind) for kind in [pa.int64()] * 4 + [pa.binary()]],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def filling_combinations(units: int) -> list[tuple[int, ...]]:
    """All ways to fill ``units`` with one, two or three lengths, longest first."""
    pairs = [(units - small, small) for small in range(1, units // 2 + 1)]
    triples = [
        (units - middle - small, middle, small)
        for small in range(1, units // 3 + 1)
        for middle in range(small, (units - small) // 2 + 1)
    ]
    return [(units,), *pairs, *triples]


def non_negative_least_squares(matrix: np.ndarray, wanted: np.ndarray, steps: int = 2000) -> np.ndarray:
    """The x >= 0 that brings ``matrix @ x`` closest to ``wanted`` (active set method).

    The column that helps most joins the solution; columns whose share would
    turn negative leave it again, until no column helps.
    """
    share = np.zeros(matrix.shape[1])
    active = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(wanted).max(initial=0))
    for _ in range(steps):
        gain = matrix.T @ (wanted - matrix @ share)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            solved = np.linalg.lstsq(matrix[:, chosen], wanted, rcond=None)[0]
            negative = solved <= 0
            if not negative.any():
                share[:] = 0
                share[chosen] = solved
                break
            now = share[chosen]
            stretch = np.min(now[negative] / (now[negative] - solved[negative] + 1e-300))
            now = now + stretch * (solved - now)
            now[negative & (now <= tolerance)] = 0
            share[chosen] = now
            active[chosen[now <= 0]] = False
            if not active.any():
                break
    return share


def pack_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and their repeats, using up ``counts`` exactly.

    ``counts[n]`` pieces have length ``n`` units; the window has
    ``len(counts) - 1`` units.
    """
    units = len(counts) - 1
    left = counts.astype(np.int64).copy()
    plan = []

    def take(combination: tuple[int, ...], most: int) -> None:
        repeats = min([most, *(left[length] // times for length, times in Counter(combination).items())])
        if repeats > 0:
            np.subtract.at(left, list(combination), repeats)
            plan.append((combination, int(repeats)))

    combinations = filling_combinations(units)
    matrix = np.zeros((units + 1, len(combinations)))
    for column, combination in enumerate(combinations):
        np.add.at(matrix[:, column], list(combination), 1)
    total = max(1, counts.sum())
    shares = non_negative_least_squares(matrix, counts / total) * total
    for column in np.argsort(-shares, kind="stable"):
        if shares[column] < 0.5:
            break
        take(combinations[column], round(shares[column]))
    while left.any():
        room, combination, free = units, [], left.copy()
        while room and free[1 : room + 1].any():
            length = int(np.flatnonzero(free[1 : room + 1])[-1]) + 1
            times = int(min(free[length], room // length))
            combination += [length] * times
            free[length] -= times
            room -= length * times
        take(tuple(combination), int(left.sum()))
    return plan


def pack(pieces: DataFrame, window: int = 2048, unit: int = 8) -> DataFrame:
    """All columns of ``pieces`` plus ``sequence_id`` and ``offset``.

    ``pieces`` has a ``length`` from 1 to ``window``. For the plan lengths are
    rounded up to whole units, which costs half a unit of padding a piece.
    Every piece gets one place; the pieces of a sequence follow each other
    without gaps from offset 0. An empty table stays empty, and input columns
    named like the new ones are replaced.
    """
    spark = pieces.sparkSession
    pieces = without(pieces, "sequence_id", "offset")
    stored = store(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    rows = stored.select("_piece", "length", F.ceil(F.col("length") / unit).cast("int").alias("bin"))
    # Most pieces may have one length; each length is ranked in as many slices as there are tasks.
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("_piece"), F.lit(slices)))
    cells = rows.groupBy("bin", "slice").count()
    counts = np.zeros(window // unit + 1, np.int64)
    for bin_, count in cells.groupBy("bin").agg(F.sum("count")).collect():  # one row per length at most
        counts[bin_] = count

    # Where the pieces of each length go, by their rank: ranks from `first` on fill
    # this position of the sequences from `sequence` on.
    slots, used, sequence = [], np.zeros_like(counts), 0
    for combination, repeats in pack_plan(counts):
        for position, length in enumerate(combination):
            slots.append((length, int(used[length]), int(used[length]) + repeats, sequence, position))
            used[length] += repeats
        sequence += repeats
    places = spark.createDataFrame(slots, "bin int, first bigint, after bigint, sequence bigint, position int")

    earlier = Window.partitionBy("bin").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("bin", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("bin", "slice").orderBy("_piece")
    ranked = rows.join(starts, ["bin", "slice"]).withColumn("rank", F.col("before") + F.row_number().over(inside) - 1)
    # The plan's size depends on the number of lengths only, so it may go to every task.
    fits = (ranked["bin"] == places["bin"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("after"))
    placed = ranked.join(F.broadcast(places), fits).withColumn(
        "sequence_id", F.col("sequence") + F.col("rank") - F.col("first")
    )
    ahead = Window.partitionBy("sequence_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(
        "_piece", "sequence_id", F.coalesce(F.sum("length").over(ahead), F.lit(0)).cast("bigint").alias("offset")
    )
    return stored.join(placed, "_piece").drop("_piece")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences of 2,048 tokens."""
    pieces = token_pieces(documents(spark, folder), default_tokenizer())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
