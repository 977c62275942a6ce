"""Fitting and applying the catalog's feature model.

A feature vector has one dimension per tag token of each block (languages,
genres, countries) followed by five numeric attributes. Tag dimensions hold
per-row token counts; every dimension is min-max scaled to [0, 1] over the
catalog rows, with absent values counting as 0, and a constant dimension
scaling to 0.5. Vectors are stored sparse, as ``map<int,double>``.

Everything is computed in long form, ``(id, idx, value)`` cells, so that one
aggregate fits all vocabularies and one fits all ranges; both aggregates
combine map-side, so a token carried by most rows costs no skew. The fitted
model is two small tables: the vocabulary ``(block, token, total, idx)`` and
the ranges ``(idx, lo, hi)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.tags import tag_tokens, token_counts
from marquee.spec import DEFAULT_SPEC, FeatureSpec


def _block_order(spec: FeatureSpec):
    names = [b for b, _ in spec.tag_blocks]
    expr = F.lit(len(names))
    for i, name in reversed(list(enumerate(names))):
        expr = F.when(F.col("block") == name, F.lit(i)).otherwise(expr)
    return expr


def block_tokens(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per catalog row and tag block: ``id, block, tokens``.

    ``rows`` holds the tag source columns; nulls are replaced by the filler.
    """
    blocks = F.array(
        *[
            F.struct(
                F.lit(block).alias("block"),
                tag_tokens(F.coalesce(F.col(src), F.lit(spec.filler)), spec.trim).alias("tokens"),
            )
            for block, src in spec.tag_blocks
        ]
    )
    return rows.select("id", F.inline(blocks))


def tag_counts(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per catalog row, block and token present: ``id, block, token, count``.

    Counting happens inside each row, so no shuffle is needed.
    """
    per_block = block_tokens(rows, spec)
    return per_block.select("id", "block", F.inline(token_counts(F.col("tokens"))))


def numbered(entries: DataFrame, order: list) -> DataFrame:
    """``entries`` with ``idx``, their place from 0 in the given order, which must have no ties.

    Entries are cut into ranges of that order and numbered within each; the sizes
    of the ranges before it then shift every range to its place.
    """
    cut = entries.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    shifts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    placed = cut.withColumn("place", place).join(shifts, "part")
    return placed.select(*entries.columns, (F.col("shift") + F.col("place")).cast("int").alias("idx"))


def value_counts(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """How many rows have which value of each dimension: ``block, token, value, rows``.

    The whole model follows from these counts. Unlike totals and ranges they can
    be added and subtracted, so a model can follow its rows without reading them all.
    """
    return token_cells(rows, spec).groupBy("block", "token", "value").agg(F.count(F.lit(1)).alias("rows"))


def add_counts(counts: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """``value_counts`` after some rows came and others went."""
    gone = removed.withColumn("rows", -F.col("rows"))
    merged = counts.unionByName(added).unionByName(gone).groupBy("block", "token", "value")
    return merged.agg(F.sum("rows").alias("rows")).where("rows > 0")


def vocabulary_of(counts: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """``fit_vocabulary`` from the ``value_counts`` of the rows."""
    tags = counts.where("block <> 'numeric'").groupBy("block", "token")
    totals = tags.agg(F.sum(F.col("value").cast("bigint") * F.col("rows")).alias("total"))
    first = (F.col("block") == "numeric") & (F.col("token") == spec.numeric[0])
    return _layout(totals, counts.where(first).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("total")), spec)


def ranges_of(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``fit_ranges`` from the ``value_counts`` of the rows."""
    stats = counts.groupBy("block", "token").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.sum("rows").alias("n")
    )
    return _with_absent(stats.join(vocabulary.select("block", "token", "idx"), ["block", "token"]))


def fit_vocabulary(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """The vocabulary and dimension layout: ``block, token, total, idx``.

    Tokens of each block by total count descending, then token; blocks in
    layout order; then one ``numeric`` row per numeric attribute, in spec
    order, with the number of rows as its total.
    """
    totals = tag_counts(rows, spec).groupBy("block", "token").agg(F.sum("count").cast("bigint").alias("total"))
    return _layout(totals, rows.agg(F.count(F.lit(1)).cast("bigint").alias("total")), spec)


def _layout(totals: DataFrame, n_rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    numeric = F.array(
        *[F.struct(F.lit(name).alias("token"), F.lit(i).alias("pos")) for i, name in enumerate(spec.numeric)]
    )
    numeric_rows = n_rows.select(F.lit("numeric").alias("block"), F.inline(numeric), "total")
    entries = totals.withColumn("pos", F.lit(None).cast("int")).unionByName(numeric_rows)
    within_block = F.coalesce(F.col("pos").cast("bigint"), -F.col("total"))
    order = [_block_order(spec), within_block, F.col("token")]
    return numbered(entries, order).select("block", "token", "total", "idx")


def token_cells(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Tag counts and numeric values of ``rows``: ``id, block, token, value``."""
    tag_part = tag_counts(rows, spec).select(
        "id", "block", "token", F.col("count").cast("double").alias("value")
    )
    numeric = F.array(
        *[
            F.struct(F.lit(name).alias("token"), F.col(name).cast("double").alias("value"))
            for name in spec.numeric
        ]
    )
    return tag_part.unionByName(rows.select("id", F.lit("numeric").alias("block"), F.inline(numeric)))


def raw_cells(rows: DataFrame, vocabulary: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Unscaled cells ``(id, idx, value)`` of ``rows``; numeric cells always present.

    Tag counts and numeric values meet the vocabulary in one equi-join on
    ``(block, token)``; tokens missing from the vocabulary are ignored.
    """
    return token_cells(rows, spec).join(vocabulary.select("block", "token", "idx"), ["block", "token"]).select(
        "id", "idx", "value"
    )


def fit_ranges(cells: DataFrame) -> DataFrame:
    """``idx, lo, hi`` over all rows, counting absent cells as 0.

    Numeric dimensions have a cell in every row, so the largest cell count of
    any dimension is the number of rows; a dimension with fewer cells has
    absent (zero) values.
    """
    stats = cells.groupBy("idx").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    return _with_absent(stats)


def _with_absent(stats: DataFrame) -> DataFrame:
    absent = F.col("n") < F.max("n").over(Window.partitionBy())
    return stats.select(
        "idx",
        F.when(absent, F.least("lo", F.lit(0.0))).otherwise(F.col("lo")).alias("lo"),
        F.when(absent, F.greatest("hi", F.lit(0.0))).otherwise(F.col("hi")).alias("hi"),
    )


def scale_cells(cells: DataFrame, ranges: DataFrame) -> DataFrame:
    """Scale cells with fitted ranges (0.5 where hi = lo); keep the non-zero ones."""
    scaled = F.when(F.col("hi") == F.col("lo"), F.lit(0.5)).otherwise(
        (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo"))
    )
    return (
        cells.join(ranges, "idx")
        .select("id", "idx", scaled.alias("value"))
        .where(F.col("value") != 0)
    )


class FeatureModel:
    """Vocabulary and per-dimension ranges fitted on a set of catalog rows.

    ``rows`` must have a unique ``id``, the tag source columns and the five
    typed numeric columns named as in ``spec.numeric``. The fitted tables are
    checkpointed to the shared folder, so no later step recomputes the fit.
    """

    def __init__(self, rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC):
        self.spec = spec
        self.vocabulary = fit_vocabulary(rows, spec).checkpoint()
        self.raw_cells = raw_cells(rows, self.vocabulary, spec)
        self.ranges = fit_ranges(self.raw_cells).checkpoint()

    def scaled_cells(self) -> DataFrame:
        """Scaled non-zero cells of the fitted rows.

        A fitted row lacks a token only where the token's range starts at 0,
        so absent cells scale to 0 and need no row.
        """
        return scale_cells(self.raw_cells, self.ranges)


def apply_model(rows: DataFrame, vocabulary: DataFrame, ranges: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Scaled non-zero cells ``(id, idx, value)`` of rows the model was not fitted on.

    Tokens missing from the vocabulary are ignored, values may fall outside
    [0, 1], and a dimension the row lacks still gets a cell when its fitted
    range maps a raw 0 to a non-zero value.
    """
    present = raw_cells(rows, vocabulary, spec)
    # Dimensions whose scaled value at raw 0 is not 0 (only possible for
    # tokens every fitted row carried): rows that lack them get a 0 cell. They
    # are read from the fitted model, at most one per vocabulary entry.
    tag_dims = vocabulary.where(F.col("block") != "numeric").select("idx")
    special_dims = ranges.where((F.col("lo") != 0) | (F.col("hi") == F.col("lo"))).join(tag_dims, "idx")
    special = [r["idx"] for r in special_dims.collect()]
    if special:
        wanted = rows.select("id", F.explode(F.array(*[F.lit(i) for i in special])).alias("idx"))
        absent = wanted.join(present.select("id", "idx"), ["id", "idx"], "left_anti").select(
            "id", "idx", F.lit(0.0).alias("value")
        )
        present = present.unionByName(absent)
    return scale_cells(present, ranges)


def feature_maps(cells: DataFrame) -> DataFrame:
    """``id, features``: one sparse map per id that has a non-zero cell."""
    return cells.groupBy("id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("idx", "value")))).alias("features")
    )
