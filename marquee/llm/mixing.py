"""Mixing document sources to target weights by systematic sampling.

Each source gets a target number of words. A document's expected number of
copies is its source's target divided by its source's words; the copies are
drawn by systematic sampling: the expected copies are summed up along the
source, one random offset is added, and a document is emitted once for every
whole number its stretch of the running sum crosses. Documents lie along the
source from long to short, so that long and short ones are drawn in
proportion and the words taken stay close to the target.

The running sum has two levels. Documents fall into cells (source, size class,
slice); the cells are summed first, and a window runs inside each cell only.
Sums are whole numbers of 2**-24 copies, so they are exact in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import WORD, documents, store, without

UNIT = 1 << 24
CLASSES_PER_DOUBLING = 8
CELL = ["_source", "_class", "_slice"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """A target for each row of ``sizes`` (``_source``, ``source_size``; one per source).

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's
    words and what is left over is shared again by weight. The result is the
    level at which capped sources and weights times level add up to the total,
    found in one pass over the sources by rising cap per weight.
    """
    in_order = Window.orderBy(F.col("_source").startswith("0"), "_source")
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    rows = (
        sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
    )
    rising = Window.orderBy("ratio", "_source")
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    onward = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share))
        - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    levelled = rows.withColumn("level", level).withColumn("free", F.col("level") < F.col("ratio"))
    final = F.min(F.when(F.col("free"), F.struct("ratio", "_source", "level"))).over(everything)["level"]
    return levelled.select(
        "_source",
        "source_size",
        F.coalesce(F.least(final * F.col("weight"), F.col("cap")), F.col("cap")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 11,
    slice_rows: int = 1_000_000,
) -> DataFrame:
    """All columns of ``docs`` plus ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` counts words. No document gets more than ``most`` copies, rounded
    up. Null texts and texts without words have size 0 and are drawn like the
    shortest documents; a source without any words has target 0 and gives
    nothing. A null source is a source of its own. Repeated rows are drawn
    separately. Input columns with the names of the new ones are replaced.
    ``slice_rows`` bounds the rows of a very common size that one task sorts.
    """
    docs = without(docs, "size", "source_size", "target", "copies")
    # The leading digit keeps a null source apart from every real name.
    source = F.when(F.col("source").isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.col("source")))
    slices = docs.count() // slice_rows + 1
    rows = (
        docs.withColumn("size", word_count(F.col("text")))
        .withColumn("_source", source)
        .withColumn("_class", F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING).cast("int"))
        .withColumn("_slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)))
    )
    cells = store(rows.groupBy(*CELL).agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words")), "mix-cells")
    sizes = cells.groupBy("_source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    along = Window.partitionBy("_source").orderBy(F.desc("_class"), "_slice")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * UNIT)).otherwise(0)
    starts = (
        cells.join(targets, "_source")
        .withColumn("_rate", rate.cast("bigint"))
        .withColumn("_start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)) * F.col("_rate"))
        .drop("rows", "words")
    )
    offset = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(UNIT))
    inside = Window.partitionBy(*CELL).orderBy(F.desc("size"), "doc_id", F.xxhash64("text"))
    end = F.col("_start") + F.row_number().over(inside) * F.col("_rate") + offset

    def whole(total: Column) -> Column:
        return F.shiftright(total, 24)

    drawn = rows.join(starts, CELL).withColumn("_end", end)
    copies = (whole(F.col("_end")) - whole(F.col("_end") - F.col("_rate"))).cast("int")
    return drawn.withColumn("copies", copies).drop(*CELL, "_rate", "_start", "_end")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as many times as it was drawn."""
    drawn = mix_sources(docs, **settings).where("copies > 0")
    repeated = drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    mix = mix_sources(documents(spark, folder).select("doc_id", "text", "source"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken)
