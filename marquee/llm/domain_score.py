"""How much a document resembles a target collection: cross-entropy difference.

Two bigram models share one vocabulary, order and smoothing: one counts the
target documents, the other all documents. A document's score is the mean
difference of the two losses over its words; below zero it reads more like the
target than like the rest.

Every distinct word and word pair has a count of its own, so the models grow
with the input. No task holds them whole: documents are dealt into batches and
the count table into parts. Each batch sends its words and pairs with their
counts to the parts they belong to, and gets back how often each occurs in all
batches. That is all it takes to score the batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import documents, labels
from marquee.llm.words import chunks, mixed, word_hashes

PRIOR, WORD_PRIOR = 20.0, 0.1
ONE = np.uint64(1)


def tokens(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key of each word, the key of its pair with the word before, and its text's number.

    Keys are hashes, odd for words and even for pairs. A text's first word
    follows an empty word.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for first, last, letters, starts in chunks(texts):
        words, bounds, _ = word_hashes(letters, starts)
        before = np.zeros_like(words)
        before[1:] = words[:-1]
        before[bounds[:-1][np.diff(bounds) > 0]] = 0
        pairs = mixed(before * np.uint64(3) + words)
        found.append((words | ONE, pairs & ~ONE, np.repeat(np.arange(first, last), np.diff(bounds))))
    return tuple(np.concatenate(column) for column in zip(*found))


def read_batch(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A batch's documents, which of them are targets, its sorted keys, and key and text of each token.

    The tokens are all words, then all pairs in the same order.
    """
    named = rows["is_name"].to_numpy()
    docs, names = rows.filter(pa.array(~named)), rows.filter(pa.array(named))["doc_id"]
    is_target = np.isin(docs["doc_id"].fill_null(0).to_numpy(), names.to_numpy()) & docs["doc_id"].is_valid().to_numpy()
    words, pairs, owners = tokens(docs["text"].to_pylist())
    keys, places = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    return docs, is_target, keys, places, owners


def packed(counts: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // size}").astype(np.int64) if size else np.zeros(0, np.int64)


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys with all first bytes together, then all second ones: they compress better."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(8, -1).T.tobytes(), ">u8").astype(np.uint64)


def count_batch(rows: pa.Table, parts: int) -> pa.Table:
    """One row for each part of the count table: the batch's keys there and their counts."""
    _, is_target, keys, places, owners = read_batch(rows)
    everywhere = np.bincount(places, minlength=len(keys))
    target = np.bincount(places[np.tile(is_target[owners], 2)], minlength=len(keys))
    # Keys are spread evenly, so equal ranges of them make equal parts.
    bounds = np.array([part * 2**64 // parts for part in range(1, parts)], np.uint64)
    edges = [0, *np.searchsorted(keys, bounds), len(keys)]
    ranges = [slice(start, end) for start, end in zip(edges, edges[1:])]
    return pa.table(
        {
            "part": pa.array(range(parts), pa.int32()),
            "batch": pa.array([rows["batch"][0].as_py()] * parts, pa.int32()),
            "keys": pa.array([packed_keys(keys[one]) for one in ranges], pa.binary()),
            "everywhere": pa.array([packed(everywhere[one]) for one in ranges], pa.binary()),
            "target": pa.array([packed(target[one]) for one in ranges], pa.binary()),
        }
    )


def add_part(rows: pa.Table) -> pa.Table:
    """Answer each batch with the sums over all batches, in the order of its keys.

    Each answer also tells the part's number of distinct words and its words in
    all and in the target documents.
    """
    asked = [unpacked_keys(data) for data in rows["keys"].to_pylist()]
    sizes = [len(keys) for keys in asked]
    keys, places = np.unique(np.concatenate(asked), return_inverse=True)
    is_word = keys & ONE == ONE
    columns = {"batch": rows["batch"], "part": rows["part"]}
    totals = {"n_distinct": int(is_word.sum())}
    for name in ("everywhere", "target"):
        counts = np.concatenate([unpacked(data, size) for data, size in zip(rows[name].to_pylist(), sizes)])
        sums = np.bincount(places, counts, len(keys)).astype(np.int64)
        answers = np.split(sums[places], np.cumsum(sizes)[:-1])
        columns[name] = pa.array([packed(answer) for answer in answers], pa.binary())
        columns[f"{name}_size"] = pa.array([len(answer) for answer in answers], pa.int64())
        totals[f"{name}_words"] = int(sums[is_word].sum())
    return pa.table(columns | {name: pa.array([total] * len(sizes), pa.int64()) for name, total in totals.items()})


def losses(words: np.ndarray, pairs: np.ndarray, starts: np.ndarray, own: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """Negative log probability of each word after the one before it, from the counts of both.

    ``own`` is 1 where the model has counted this very text: each word is then
    taken out of the counts that judge it. ``starts`` marks first words.
    """
    alone = (np.maximum(words - own, 0) + WORD_PRIOR) / (total + WORD_PRIOR * distinct)
    context = np.where(starts, 0, np.maximum(np.roll(words, 1) - own, 0))
    together = np.minimum(np.where(starts, 0, np.maximum(pairs - own, 0)), context)
    return -np.log((together + PRIOR * alone) / (context + PRIOR))


def score_batch(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Score a batch's documents by the counts all parts have sent it."""
    docs, is_target, _, places, owners = read_batch(rows)
    answers = answers.sort_by("part")
    starts = np.append(True, owners[1:] != owners[:-1])[: len(owners)]
    sizes = np.bincount(owners, minlength=len(docs))
    distinct, means = sum(answers["n_distinct"].to_pylist()), []
    for name, own in (("target", is_target[owners].astype(np.int64)), ("everywhere", np.ones(len(owners), np.int64))):
        sent = zip(answers[name].to_pylist(), answers[f"{name}_size"].to_pylist())
        words, pairs = np.split(np.concatenate([unpacked(data, size) for data, size in sent])[places], 2)
        each = losses(words, pairs, starts, own, sum(answers[f"{name}_words"].to_pylist()), distinct)
        means.append(np.bincount(owners, each, len(docs)) / np.maximum(sizes, 1))
    columns = [docs["doc_id"], pa.array(sizes, pa.int64()), *map(pa.array, means), pa.array(means[0] - means[1])]
    return pa.table(columns, ["doc_id", "n_words", "target_loss", "background_loss", "difference"])


def score_documents(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, difference`` for each row of ``docs``.

    ``target_ids`` names the target documents (``doc_id``; repeats and ids
    without a document don't matter). Losses are means per word; a text without
    words has losses and difference 0. Other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = target_ids.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_name"))
    rows = docs.select("doc_id", "text", F.lit(False).alias("is_name")).unionByName(names.dropna(subset=["doc_id"]))
    # A document meets its id among the targets; those without an id can go anywhere.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    batches = rows.withColumn("batch", F.pmod(spread, F.lit(parts)).cast("int")).groupBy("batch")
    counted = batches.applyInArrow(
        lambda rows: count_batch(rows, parts), "part int, batch int, keys binary, everywhere binary, target binary"
    )
    answers = counted.groupBy("part").applyInArrow(
        add_part,
        "batch int, part int, everywhere binary, everywhere_size bigint, target binary, target_size bigint,"
        " n_distinct bigint, everywhere_words bigint, target_words bigint",
    )
    return batches.cogroup(answers.groupBy("batch")).applyInArrow(
        score_batch,
        "doc_id bigint, n_words bigint, target_loss double, background_loss double, difference double",
    )


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like those judged well written and not toxic."""
    good = labels(spark, folder).where("quality = 1 AND toxic = 0")
    return score_documents(documents(spark, folder), good)
