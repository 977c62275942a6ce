"""Toxicity: a linear classifier over character n-grams.

A document's features are the hashed n-grams of its lower-cased text, each
counted once. Labelled documents give every n-gram a naive Bayes log-count
ratio, how much more often it occurs in toxic documents than in others, and
the features are scaled by it. A logistic regression then learns one weight
per n-gram. Scoring needs a single table of fixed size, so every task holds
the whole model and documents are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import documents, labels, without

ORDERS = (4, 6, 8)
CHUNK_CHARS = 1 << 20
BUCKETS = 1 << 20
THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    """The quarter of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def characters(texts: list) -> Iterator[tuple]:
    """Runs of whole texts: first, last, their lower-cased code points and where each starts.

    Each text is enclosed in spaces; a null text counts as empty.
    """
    first, total, parts = 0, 0, []
    for at, text in enumerate(texts):
        parts.append(f" {(text or '').lower()} ")
        total += len(parts[-1])
        if total >= CHUNK_CHARS or at == len(texts) - 1:
            letters = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
            yield first, at + 1, letters, np.cumsum([0, *map(len, parts)])
            first, total, parts = at + 1, 0, []


def ngrams(letters: np.ndarray, order: int) -> np.ndarray:
    """A bucket for the n-gram that starts at each character (the last ones are left out)."""
    hashed = np.full(max(0, len(letters) - order + 1), order, np.uint32)
    for step in range(order):
        hashed *= np.uint32(0x01000193)
        hashed ^= letters[step : step + len(hashed)]
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x2C1B3C6D)
    return hashed >> np.uint32(32 - BUCKETS.bit_length() + 1)


def found(letters: np.ndarray, starts: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as (text, bucket) pairs; only ``wanted`` buckets if given."""
    pairs = []
    for order in ORDERS:
        buckets = ngrams(letters, order)
        places = np.arange(len(buckets)) if wanted is None else np.flatnonzero(wanted[buckets])
        texts = np.searchsorted(starts, places, "right") - 1
        inside = places + order <= starts[texts + 1]
        pairs.append(texts[inside] * BUCKETS + buckets[places[inside]])
    ordered = np.sort(np.concatenate(pairs))
    distinct = ordered[np.diff(ordered, prepend=-1) != 0]
    return distinct // BUCKETS, distinct % BUCKETS


def log_count_ratios(features: list[np.ndarray], toxic: np.ndarray, smoothing: float = 10.0) -> np.ndarray:
    """How much likelier each bucket is in a toxic document, as a logarithm.

    Every bucket is given ``smoothing`` more documents with the usual mix of
    labels, so that n-grams seen only a few times stay close to 0.
    """
    counts = np.zeros((2, BUCKETS))
    for buckets, label in zip(features, toxic):
        counts[int(label), buckets] += 1
    sizes = np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)[:, None]
    shares = counts / sizes + smoothing / sizes.sum()
    return np.log(shares[1] / shares[0])


def fit_weights(texts: list, toxic: np.ndarray, passes: int = 12, penalty: float = 1e-6) -> tuple[np.ndarray, float]:
    """Learn weight times ratio per bucket, and the intercept, by stochastic gradient descent."""
    if len(set(toxic.tolist())) < 2:
        return np.zeros(BUCKETS, np.float32), 30.0 if len(toxic) and toxic[0] else -30.0
    features, sizes = [], []
    for first, last, letters, starts in characters(texts):
        owners, buckets = found(letters, starts)
        edges = np.searchsorted(owners, np.arange(last - first + 1))
        features += [buckets[start:end].astype(np.int32) for start, end in zip(edges, edges[1:])]
        sizes += list(np.diff(starts))
    ratios = log_count_ratios(features, toxic)
    weights, squares = np.ones(BUCKETS), np.full(BUCKETS, 1e-2)
    intercept, dice = 0.0, np.random.default_rng(3)
    useful = np.abs(ratios) > 1.0
    features = [buckets[useful[buckets]] for buckets in features]
    for _ in range(passes):
        for at in dice.permutation(len(features)):
            buckets = features[at]
            scaled = ratios[buckets] / np.sqrt(sizes[at])
            margin = np.clip(intercept + weights[buckets] @ scaled, -30, 30)
            error = 1 / (1 + np.exp(-margin)) - toxic[at]
            slope = error * scaled + penalty * weights[buckets]
            squares[buckets] += slope * slope
            weights[buckets] -= 0.3 * slope / np.sqrt(squares[buckets])
            intercept -= 0.02 * error
    return np.where(useful, weights * ratios, 0.0).astype(np.float32), intercept


def probabilities(texts: list, weights: np.ndarray, intercept: float) -> np.ndarray:
    scores = np.zeros(len(texts))
    wanted = weights != 0
    for first, last, letters, starts in characters(texts):
        owners, buckets = found(letters, starts, wanted)
        sums = np.bincount(owners, weights[buckets], last - first)
        scores[first:last] = sums / np.sqrt(np.diff(starts))
    return 1 / (1 + np.exp(-np.clip(scores + intercept, -30, 30)))


def fit(docs: DataFrame, ratings: DataFrame, per_label: int = 2000) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from at most ``per_label`` documents of each label; returns the model.

    ``ratings`` holds ``doc_id`` and ``toxic`` (0 or 1; rows with a null are
    skipped). Held-out ids are never used. The documents are chosen by a hash
    of their id and the model is learned in one task, whose input is bounded by
    ``per_label``. With labels of one kind only, every score is that label.
    """
    known = ratings.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_hash = known.orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = [by_hash.where(F.col("toxic") == label).limit(per_label) for label in (0, 1)]
    # Two limits bound this side, so it may go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        rows.sort(key=lambda row: (row["doc_id"], row["text"] or ""))
        toxic = np.array([row["toxic"] for row in rows], float)
        weights, intercept = fit_weights([row["text"] for row in rows], toxic)
        used = np.flatnonzero(weights)
        columns = [[used.astype("<i4").tobytes()], [weights[used].tobytes()], [float(intercept)]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["buckets", "weights", "intercept"])

    model = sample.repartition(1).mapInArrow(learn, "buckets binary, weights binary, intercept double").first()
    if model is None:
        return np.zeros(0, np.int32), np.zeros(0, np.float32), -30.0
    return np.frombuffer(model["buckets"], "<i4"), np.frombuffer(model["weights"], np.float32), model["intercept"]


def add_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``docs`` plus ``score``, the probability (0 to 1) that the whole text is toxic.

    Only the text counts. A null text scores like an empty one, and an input
    column named ``score`` is replaced.
    """
    buckets, values, intercept = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros(BUCKETS, np.float32)
        weights[buckets] = values
        for texts in batches:
            yield pd.Series(probabilities(texts.tolist(), weights, intercept))

    return without(docs, "score").withColumn("score", score("text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from the labelled ones that are not held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    scored = add_toxicity(docs, fit(docs, labels(spark, folder)))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
