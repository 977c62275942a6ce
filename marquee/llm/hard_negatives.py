"""Hard negatives: rows of other labels that score almost as high as an anchor's own.

An anchor is compared with every row of the table by the exact inner product of
whole-numbered vectors (see ``residues``). Its best rows of the same label are the
positives, and each positive opens a window of scores in which the best rows of
other labels are its negatives.

Anchors grow with the table, so they are taken in groups of bounded size, which
every task can hold while it reads its share of the table once. A task passes on
only the best rows it found. First every 64th task searches alone, then every
8th, then all: what the earlier ones found is a bar that later rows must reach, so
the rows passed on per anchor hardly grow with the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import store
from marquee.llm.residues import LARGEST, products

SCALE = 256
GROUP_BYTES = 8 << 20
TILE_ANCHORS, TILE_ROWS = 1024, 2048
SHARES = (64, 8, 1)
FOUND = "query bigint, id bigint, score bigint"
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass
class Vectors:
    """Ids, labels and whole-numbered vectors, cut or filled with zeros to one width."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray

    def __getitem__(self, rows) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.matrix[rows])


def whole_vectors(batch: pa.RecordBatch | pa.Table, width: int) -> Vectors:
    """The rows of ``vec_id, label, embedding`` that have every component, each made ``floor(256 x)``."""
    batch = batch.combine_chunks() if isinstance(batch, pa.Table) else pa.Table.from_batches([batch])
    lists = batch["embedding"].combine_chunks()
    offsets = lists.offsets.to_numpy()
    values = lists.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]].astype(np.float64)
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], lengths)
    finite = np.isfinite(values)
    whole = ~lists.is_null().to_numpy(zero_copy_only=False)
    whole[rows[~finite]] = False
    matrix = np.zeros((len(lengths), width))
    used = finite & (places < width)
    matrix[rows[used], places[used]] = np.floor(SCALE * values[used])
    return Vectors(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), matrix)[whole]


@dataclass
class Queries:
    """What each anchor looks for: the ``count`` best rows between scores ``low`` and ``high`` (anchors x windows)."""

    anchors: Vectors
    low: np.ndarray
    high: np.ndarray
    count: int
    same_label: bool


class Search:
    """The best rows met so far for the queries of some anchors."""

    def __init__(self, queries: Queries, first: int, last: int):
        self.anchors, self.high = queries.anchors[first:last], queries.high[first:last]
        self.bar = queries.low[first:last].copy()  # the score a row needs to be among the best
        self.count, self.same_label = queries.count, queries.same_label
        self.first = first * self.high.shape[1]
        self.best = np.zeros((3, 0), np.int64)  # query, id, score

    def meet(self, rows: Vectors) -> None:
        scores = products(self.anchors.matrix, rows.matrix)
        near = (scores >= self.bar.min(1)[:, None]) & (scores <= self.high.max(1)[:, None])
        near &= (self.anchors.labels[:, None] == rows.labels) == self.same_label
        near &= self.anchors.ids[:, None] != rows.ids
        anchors, places = np.nonzero(near)
        scores, ids, windows, found = scores[anchors, places], rows.ids[places], self.high.shape[1], [self.best]
        for window in range(windows):
            inside = (scores >= self.bar[anchors, window]) & (scores <= self.high[anchors, window])
            found.append(np.array([anchors[inside] * windows + window, ids[inside], scores[inside]]))
        query, ids, scores = np.concatenate(found, 1)
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        places = np.arange(len(query)) - np.searchsorted(query, query)
        self.best = np.array([query, ids[order], scores[order]])[:, places < self.count]
        full = places == self.count - 1
        self.bar.reshape(-1)[query[full]] = scores[order][full]


def best_rows(vectors: DataFrame, queries: Queries) -> DataFrame:
    """``query, rank, id, score``: the answers of all queries, numbered anchor by anchor.

    ``queries`` must be small enough for every task to hold.
    """
    width = queries.anchors.matrix.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = range(0, len(queries.low), TILE_ANCHORS)
        tiles, size = [Search(queries, first, first + TILE_ANCHORS) for first in steps], 128
        for batch in batches:
            rows, start = whole_vectors(batch, width), 0
            while start < len(rows.ids):
                for tile in tiles:
                    tile.meet(rows[start : start + size])
                start, size = start + size, min(2 * size, TILE_ROWS)  # few rows while the bar is low
        for tile in tiles:
            query, ids, scores = tile.best
            yield pa.RecordBatch.from_arrays([pa.array(query + tile.first), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = vectors.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(ranked))
    return found.where(F.col("rank") <= queries.count).select("query", "rank", "id", "score")


def raised(vectors: DataFrame, queries: Queries) -> Queries:
    """The same queries, with lower ends raised to what some of the rows already offer."""
    for share in SHARES[:-1]:
        some = vectors.where(F.spark_partition_id() % share == 0)
        last = best_rows(some, queries).where(F.col("rank") == queries.count).select("query", "score").toArrow()
        queries.low.reshape(-1)[last["query"].to_numpy()] = last["score"].to_numpy()
    return queries


def mine_group(vectors: DataFrame, anchors: Vectors, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    ends = np.full((len(anchors.ids), 1), LARGEST)
    own = best_rows(vectors, raised(vectors, Queries(anchors, -ends, ends, positives, True))).toArrow()
    at = own["query"].to_numpy(), own["rank"].to_numpy() - 1
    ids, scores = np.zeros((2, len(anchors.ids), positives), np.int64)
    ids[at], scores[at] = own["id"].to_numpy(), own["score"].to_numpy()
    # A window without a positive is empty.
    least, most = np.full((2, *ids.shape), [[[1]], [[0]]], np.int64)
    least[at], most[at] = -(-low * scores[at] // 100), high * scores[at] // 100
    found = best_rows(vectors, raised(vectors, Queries(anchors, least, most, negatives, False)))
    names = pa.table({
        "query": np.arange(ids.size),
        "anchor_id": np.repeat(anchors.ids, positives),
        "positive_id": ids.ravel(),
        "positive_score": scores.ravel(),
    })
    # One row per window of a group of anchors, so this side may go to every task.
    named = found.join(F.broadcast(vectors.sparkSession.createDataFrame(names)), "query")
    return named.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. The anchors are the rows for which ``is_anchor`` holds. Each has the
    ``positives`` best other rows of its label, and for each of them the
    ``negatives`` best rows of other labels that score ``low`` to ``high`` percent
    of the positive, or all if there are fewer. Higher scores come first, then
    smaller ids.

    Rows without an id, a label or a vector, or with a component that is null or
    not finite take no part. Vectors are compared over the components they both
    have. Repeated rows count as often as they occur, and no row is compared with
    one of the same id. A table without anchors gives no rows.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), "embedding",
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    anchors = vectors.where("is_anchor")
    vectors = vectors.drop("is_anchor")
    count, width = anchors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    groups = -(-count * max(width, 1) * 8 // GROUP_BYTES)
    parts = []
    for group in range(groups):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).drop("is_anchor")
        known = whole_vectors(chosen.toArrow(), width)
        if len(known.ids):
            parts.append(store(mine_group(vectors, known, positives, negatives, low, high), "hard-negatives"))
    return reduce(DataFrame.unionByName, parts, vectors.sparkSession.createDataFrame([], RESULT))
