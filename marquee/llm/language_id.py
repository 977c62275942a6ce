"""Language of a text: first its family, then the language within the family.

A text counts as the runs of one to three characters in it, letters only and
lower-cased. Linear support vector machines tell every two language families
apart, and within a family every two languages; the class that wins most of its
comparisons is chosen. Languages of one family differ in little, so their
machines learn from each other's texts alone and put all weight on what separates
them. Models have a fixed size per pair of classes, so every task holds them all
and documents are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import documents, without

# Closely related languages, by ISO 639-1 code. A language in no line is its own family.
FAMILIES = {
    "germanic": "af da de en is lb nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members.split()}
UNKNOWN = "und"
ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
CHUNK_CHARS = 1 << 20
PREDICTION = "lang_pred string, score double"


def held_out(doc_id: Column) -> Column:
    """The fifth of the ids that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


@cache
def letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def ngrams(texts: list) -> Iterator[np.ndarray]:
    """The bucket of every n-gram of each text; none for a text without letters.

    Anything between two words counts as one space.
    """
    first = 0
    while first < len(texts):
        parts, total = [], 0
        while first < len(texts) and total < CHUNK_CHARS:
            parts.append(f" {(texts[first] or '').lower()} ")
            total += len(parts[-1])
            first += 1
        codes = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        owners = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
        spoken = letters()[codes]
        # Letters stay, and of other characters the first of each run.
        kept = spoken | np.append(True, spoken[:-1] | (owners[1:] != owners[:-1]))
        codes, owners = np.where(spoken, codes, 32)[kept].astype(np.uint32), owners[kept]
        edges = np.searchsorted(owners, np.arange(len(parts) + 1))
        hashed, found = np.zeros(len(codes), np.uint32), []
        for order in ORDERS:
            hashed = (hashed[: len(codes) - order + 1] ^ codes[order - 1 :]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
            found.append((hashed * np.uint32(0x85EBCA77)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
        for begin, end in zip(edges, edges[1:]):
            runs = [buckets[begin : max(begin, end - order + 1)] for order, buckets in zip(ORDERS, found)]
            yield np.concatenate(runs) if end - begin > 2 else np.zeros(0, np.uint32)


def separate(rows: list[tuple[np.ndarray, np.ndarray]], side: np.ndarray, cost: float = 1000.0, passes: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine for ``side`` (1 or -1), by dual coordinate descent.

    Each row is a pair of distinct buckets and their shares of the text.
    """
    weights, pull, dice = np.zeros(BUCKETS), np.zeros(len(rows)), np.random.default_rng(12)
    squares = [float(shares @ shares) + 0.5 / cost for _, shares in rows]
    for _ in range(passes):
        for at in dice.permutation(len(rows)):
            buckets, shares = rows[at]
            slope = side[at] * float(weights[buckets] @ shares) - 1 + pull[at] * 0.5 / cost
            after = max(pull[at] - slope / squares[at], 0.0)
            if after != pull[at]:
                weights[buckets] += (after - pull[at]) * side[at] * shares
                pull[at] = after
    return weights


@dataclass
class Contest:
    """One machine for each pair of ``classes``; a positive margin is a win for the first of the pair."""

    classes: list[str]
    weights: np.ndarray  # pairs x buckets

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], names: np.ndarray) -> Contest:
        classes, machines = sorted(set(names.tolist())), []
        for one, other in combinations(classes, 2):
            chosen = np.flatnonzero((names == one) | (names == other))
            machines.append(separate([rows[at] for at in chosen], np.where(names[chosen] == one, 1.0, -1.0)))
        return cls(classes, np.array(machines, np.float32).reshape(-1, BUCKETS))

    def winner(self, buckets: np.ndarray) -> tuple[str, float]:
        """The class with most wins, then the largest margins, and how sure its closest comparison is."""
        margins = np.zeros((len(self.classes), len(self.classes)))
        for weights, (one, other) in zip(self.weights, combinations(range(len(self.classes)), 2)):
            margins[one, other] = weights[buckets].mean()
            margins[other, one] = -margins[one, other]
        best = max(range(len(self.classes)), key=lambda at: ((margins[at] > 0).sum(), margins[at].sum()))
        closest = np.delete(margins[best], best).min(initial=10.0)
        return self.classes[best], float(1 / (1 + np.exp(-np.clip(4 * closest, -30, 30))))


def fit_contests(texts: list, languages: list[str]) -> dict[str, Contest]:
    """The contest of families under the name "", and that of the languages of each family."""
    rows, known = [], []
    for buckets, language in zip(ngrams(texts), languages):
        if len(buckets):
            distinct, counts = np.unique(buckets, return_counts=True)
            rows.append((distinct, counts / len(buckets)))
            known.append(language)
    names, families = np.array(known, object), np.array([FAMILY_OF.get(one, one) for one in known], object)
    contests = {"": Contest.fit(rows, families)}
    for family in contests[""].classes:
        members = np.flatnonzero(families == family)
        contests[family] = Contest.fit([rows[at] for at in members], names[members])
    return contests


def fit(docs: DataFrame, per_language: int = 1000, languages: int = 30) -> dict[str, Contest]:
    """Learn from about ``per_language`` documents of each of the ``languages`` most frequent values of ``lang``.

    Documents are chosen by a hash of their id. Rows that are held out or lack an
    id or a language are never used. Learning happens in one task, whose input
    the two parameters bound.
    """
    known = docs.select("doc_id", "text", "lang").where(
        ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("lang").isNotNull()
    )
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size")).orderBy(F.desc("size"), "lang").limit(languages)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / (1 << 32)
    # The limit bounds this side, so it may go to every task.
    sample = known.join(F.broadcast(sizes), "lang").where(place * F.col("size") < per_language)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        rows.sort(key=lambda row: (row["doc_id"], row["lang"], row["text"] or ""))
        found = fit_contests([row["text"] for row in rows], [row["lang"] for row in rows])
        for name, contest in found.items():
            columns = [pa.array([name]), pa.array([contest.classes], pa.list_(pa.string())), pa.array([contest.weights.tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, ["name", "classes", "weights"])

    one_task = sample.select("doc_id", "text", "lang").repartition(1)
    found = one_task.mapInArrow(learn, "name string, classes array<string>, weights binary").collect()
    return {
        name: Contest(list(classes), np.frombuffer(weights, np.float32).reshape(-1, BUCKETS))
        for name, classes, weights in found
    }


def add_language(docs: DataFrame, contests: dict[str, Contest]) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, from 0 to 1 and higher for clearer cases.

    The whole text counts and nothing else does. Null texts and texts without a
    letter are ``und`` with score 0, and so is every text if nothing could be
    learned. Input columns with these names are replaced.
    """

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for buckets in ngrams(texts.tolist()):
            if len(buckets) and contests and contests[""].classes:
                family, sure = contests[""].winner(buckets)
                language, surer = contests[family].winner(buckets)
                found.append((language, sure * surer))
            else:
                found.append((UNKNOWN, 0.0))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    kept = without(docs, "lang_pred", "score")
    return kept.withColumn("lang_pred", predict("text")).select(*kept.columns, "lang_pred.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those that state one and are not held out."""
    docs = documents(spark, folder)
    found = add_language(docs.select("doc_id", "text"), fit(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
