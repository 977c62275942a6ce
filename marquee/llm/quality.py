"""Document quality: ordinal regression on graded ratings.

One set of weights over hashed words gives each text a position on a single
scale, and ordered thresholds cut that scale into grades (the cumulative-link
or proportional-odds model). A document thereby gets the probability of
reaching each grade and an expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import documents, labels, without
from marquee.llm.toxicity import held_out
from marquee.llm.words import chunks, mixed, word_hashes

BUCKETS = 1 << 16
KEEP = 0.5


@dataclass
class QualityModel:
    """Weights per bucket and the thresholds between grades, in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reached(self, texts: list) -> np.ndarray:
        """For each text the probability of at least grade 1, 2, ..."""
        scores = np.array([self.weights[buckets] @ values for buckets, values in features(texts)])
        return sigmoid(scores.reshape(-1, 1) - self.thresholds)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def features(texts: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and values of each text: how often each word, each word ending and
    an immediate repetition occur, scaled to length one."""
    for _, _, letters, starts in chunks(texts):
        words, bounds, ends = word_hashes(letters, starts)
        endings = letters[ends - 2].astype(np.uint64) << np.uint64(8) | letters[ends - 1]
        repeats = np.zeros(len(words), np.uint64)
        repeats[1:] = words[1:] == words[:-1]
        shift = np.uint64(64 - BUCKETS.bit_length() + 1)
        hashed = np.stack([words, mixed(endings + np.uint64(1 << 20)), mixed(repeats + np.uint64(1 << 30))]) >> shift
        for begin, end in zip(bounds, bounds[1:]):
            buckets, counts = np.unique(hashed[:, begin:end], return_counts=True)
            yield buckets.astype(np.int64), counts / np.sqrt(max(1.0, float(counts @ counts)))


def fit_ordinal(texts: list, grades: np.ndarray, passes: int = 20, penalty: float = 1e-5) -> QualityModel:
    """Maximise the likelihood of ``grades`` (0 to K - 1) by stochastic gradient steps.

    With fewer than two different grades nothing can be learned; every text
    then reaches every grade.
    """
    levels = int(grades.max(initial=0))
    weights = np.zeros(BUCKETS)
    if len(np.unique(grades)) < 2:
        return QualityModel(weights, np.full(max(1, levels), -30.0))
    shares = np.array([(grades >= grade).mean() for grade in range(1, levels + 1)]).clip(1e-3, 1 - 1e-3)
    thresholds = np.maximum.accumulate(np.log(1 / shares - 1) + 1e-3 * np.arange(levels))
    rows, squares, dice = list(features(texts)), np.full(BUCKETS, 1e-3), np.random.default_rng(5)
    for _ in range(passes):
        for at in dice.permutation(len(rows)):
            buckets, values = rows[at]
            score, grade = weights[buckets] @ values, int(grades[at])
            # The grade lies between two thresholds: one it reaches, one it does not.
            above = sigmoid(thresholds[grade] - score) if grade < levels else 1.0
            below = sigmoid(thresholds[grade - 1] - score) if grade > 0 else 0.0
            likely = max(above - below, 1e-6)
            slope = (1 - above - below) * values + penalty * weights[buckets]
            squares[buckets] += slope * slope
            weights[buckets] -= 0.3 * slope / np.sqrt(squares[buckets])
            if grade < levels:
                thresholds[grade] += 0.01 * above * (1 - above) / likely
            if grade > 0:
                thresholds[grade - 1] -= 0.01 * below * (1 - below) / likely
            thresholds = np.maximum.accumulate(thresholds)
    return QualityModel(weights, thresholds)


def fit(docs: DataFrame, ratings: DataFrame, sample: int = 6000) -> QualityModel:
    """Learn from at most ``sample`` documents rated in ``ratings`` (``doc_id``, ``grade``).

    The documents are chosen by a hash of their id, held-out ids and null
    grades are left out, and of several ratings the lowest counts. Learning
    happens in one task, whose input ``sample`` bounds.
    """
    known = ratings.where(~held_out(F.col("doc_id"))).dropna().groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # The limit bounds this side, so it may go to every task.
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        rows.sort(key=lambda row: (row["doc_id"], row["text"] or ""))
        model = fit_ordinal([row["text"] for row in rows], np.array([row["grade"] for row in rows], int))
        columns = [[model.weights.astype("<f4").tobytes()], [model.thresholds.tobytes()]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["weights", "thresholds"])

    found = rated.repartition(1).mapInArrow(learn, "weights binary, thresholds binary").first()
    if found is None:
        return fit_ordinal([], np.zeros(0, int))
    return QualityModel(np.frombuffer(found["weights"], "<f4"), np.frombuffer(found["thresholds"]))


def add_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` plus ``expected_grade`` and ``reaches``: the probability of each grade from 1 up.

    A null text is rated like an empty one; input columns with these names are
    replaced.
    """

    @F.pandas_udf("array<double>")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.reached(texts.tolist())))

    rated = without(docs, "expected_grade", "reaches").withColumn("reaches", rate("text"))
    return rated.withColumn("expected_grade", F.aggregate("reaches", F.lit(0.0), lambda total, share: total + share))


def grades(judged: DataFrame) -> DataFrame:
    """Grades from two judgements: 0 poor, 1 well written but toxic, 2 good."""
    return judged.select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))


def good_documents(docs: DataFrame, model: QualityModel, keep: float = KEEP) -> DataFrame:
    """The documents that reach grade 1 with a probability of at least ``keep``."""
    return add_quality(docs, model).where(F.get("reaches", F.lit(0)) >= keep).select(*docs.columns)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, chance of being at least well written, and the decision for each document."""
    docs = documents(spark, folder).select("doc_id", "text")
    rated = add_quality(docs, fit(docs, grades(labels(spark, folder))))
    chance = F.get("reaches", F.lit(0))
    return rated.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "expected_grade",
        chance.alias("good_probability"),
        (chance >= KEEP).alias("kept"),
    )
