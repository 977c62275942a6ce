"""A reproducible global shuffle of documents into shards.

Every document gets a global row number; a keyed permutation of the row
numbers gives its place in the shuffled order; shard and slot follow from the
place by division. The permutation is a Feistel network over a grid barely
larger than the table; a place outside the table is permuted again until it
falls inside (cycle walking), which keeps the mapping one-to-one. Where a
document goes can therefore be computed from its row number alone.

Row numbers come from two levels: documents are dealt into about sqrt(n)
buckets by a hash of id and text, buckets are counted, and a window numbers
the rows inside each bucket. Neither a bucket nor the table of bucket counts
grows faster than the square root of the input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import documents, without

ROUNDS = 8
MAX_WALK = 64


def permuted(row: Column, total: int, seed: int) -> Column:
    """The place of ``row`` (0 to ``total`` - 1) in the order ``seed`` gives.

    The grid has fewer than sqrt(total) + 1 cells outside the table, so a walk
    of that many steps always ends inside; for larger tables ``MAX_WALK`` steps
    leave a chance below 64**-64, and the job fails rather than lose a row.
    """
    rows = max(1, math.isqrt(max(total - 1, 0)) + 1)
    columns = max(1, -(-total // rows))

    def feistel(place: Column) -> Column:
        def one_round(pair: Column, number: Column) -> Column:
            left, right = pair["left"], pair["right"]
            new_left = F.pmod(left + F.pmod(F.xxhash64(right, number, F.lit(seed)), F.lit(rows)), F.lit(rows))
            new_right = F.pmod(right + F.pmod(F.xxhash64(left, number, F.lit(seed)), F.lit(columns)), F.lit(columns))
            even = number % 2 == 0
            return F.struct(
                F.when(even, new_left).otherwise(left).cast("bigint").alias("left"),
                F.when(even, right).otherwise(new_right).cast("bigint").alias("right"),
            )

        start = F.struct(
            F.floor(place / F.lit(columns)).cast("bigint").alias("left"),
            (place % F.lit(columns)).cast("bigint").alias("right"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(ROUNDS - 1)),
            start,
            one_round,
            lambda pair: pair["left"] * F.lit(columns) + pair["right"],
        )

    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(min(rows, MAX_WALK))),
        feistel(row.cast("bigint")),
        lambda place, _: F.when(place < total, place).otherwise(feistel(place)),
    )
    return F.when(walk < total, walk).otherwise(F.raise_error(F.lit("the permutation left the table")).cast("bigint"))


def numbered(docs: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``docs`` with a gapless row number from 0 in column ``name``, and their count.

    The numbers depend only on the ids and texts. Rows equal in both are
    interchangeable and may swap numbers between runs.
    """
    total = docs.count()
    buckets = math.isqrt(total) + 1
    bucketed = docs.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)))
    counts = bucketed.groupBy("_bucket").count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_bucket").orderBy("doc_id", "text")
    rows = bucketed.withColumn("_inside", F.row_number().over(inside))
    # At most sqrt(n) + 1 rows of two numbers: always small enough to send to every task.
    numbered_rows = rows.join(F.broadcast(starts), "_bucket").withColumn(name, F.col("_start") + F.col("_inside") - 1)
    return numbered_rows.drop("_bucket", "_start", "_inside"), total


def shard_documents(docs: DataFrame, shards: int = 40, seed: int = 20_260) -> DataFrame:
    """All columns of ``docs`` plus ``shard`` (0 to ``shards`` - 1) and ``slot``.

    Shards differ by at most one row and slots have no gaps. Null ids and null
    texts are ordinary values, repeated rows each get a place of their own, an
    empty table stays empty, and input columns named ``shard`` or ``slot`` are
    replaced.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    rows, total = numbered(without(docs, "shard", "slot"), "_row")
    place = rows.withColumn("_place", permuted(F.col("_row"), total, seed))
    return place.withColumn("shard", (F.col("_place") % shards).cast("int")).withColumn(
        "slot", F.floor(F.col("_place") / shards).cast("bigint")
    ).drop("_row", "_place")


def write_shards(docs: DataFrame, path: str, shards: int = 40, seed: int = 20_260) -> None:
    """Write the shuffled documents as one folder per shard, in slot order."""
    placed = shard_documents(docs, shards, seed)
    placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes when all are shuffled into 40 shards of equal row count."""
    placed = shard_documents(documents(spark, folder).select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
