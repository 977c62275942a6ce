"""Typing, eligibility and de-duplication of raw catalog rows.

A raw row reaches the catalog when its numbers parse, it is released, rated,
popular and has a poster, and no other distinct eligible row carries the same
id. Every other row is quarantined with the first reason it failed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import (
    date_parts,
    is_finite_nonzero,
    parse_float,
    parse_integer,
    trimmed,
    year_of_parts,
)
from marquee.spec import FILLED_COLUMNS, FILLER, RAW_COLUMNS

TYPED_COLUMNS = ("vote_average", "release_year", "revenue", "runtime", "popularity")


_PARSED = ("vote_average", "release_date", "revenue", "runtime", "popularity")


def with_typed(raw: DataFrame, prefix: str = "t_", keep=RAW_COLUMNS) -> DataFrame:
    """``keep`` columns plus the five typed values under ``prefix``-named columns.

    Three projections: trim, match, then type, so every regular expression
    runs once per value.
    """
    keep = list(keep)
    step1 = raw.select(*keep, *[trimmed(src).alias("_x_" + src) for src in _PARSED])
    step2 = step1.select(
        *keep,
        parse_float("_x_vote_average").alias(prefix + "vote_average"),
        date_parts("_x_release_date").alias("_x_date"),
        parse_integer("_x_revenue", "bigint").alias(prefix + "revenue"),
        parse_integer("_x_runtime", "int").alias(prefix + "runtime"),
        parse_float("_x_popularity").alias(prefix + "popularity"),
    )
    return step2.select(
        *keep,
        prefix + "vote_average",
        year_of_parts("_x_date").alias(prefix + "release_year"),
        prefix + "revenue",
        prefix + "runtime",
        prefix + "popularity",
    )


def cast_numbers(raw: DataFrame) -> DataFrame:
    """id plus the five typed values of every raw row, repeats kept."""
    return with_typed(raw, prefix="", keep=("id",)).select("id", *TYPED_COLUMNS)


# Why a row can be kept out of the catalog, in the order of the tests.
REASONS = (
    "bad_vote_average",
    "bad_status",
    "bad_release_year",
    "bad_revenue",
    "bad_runtime",
    "bad_popularity",
    "no_poster",
    "duplicate_id",
)


def first_failure(prefix: str = "t_") -> Column:
    """Name of the first eligibility condition a typed row fails, null if none."""
    p = prefix
    return (
        F.when(~is_finite_nonzero(p + "vote_average"), "bad_vote_average")
        .when(~F.coalesce(F.col("status") == "Released", F.lit(False)), "bad_status")
        .when(F.col(p + "release_year").isNull(), "bad_release_year")
        .when(F.col(p + "revenue").isNull(), "bad_revenue")
        .when(F.col(p + "runtime").isNull(), "bad_runtime")
        .when(~is_finite_nonzero(p + "popularity"), "bad_popularity")
        .when(F.col("poster_path").isNull(), "no_poster")
    )


def eligible_rows(typed: DataFrame) -> DataFrame:
    """Rows of ``CatalogSplit.typed`` passing all seven conditions, repeats kept."""
    kept = typed.where(F.col("reason").isNull())
    return kept.select(
        "id",
        "title",
        "status",
        *[F.col("t_" + n).alias(n) for n in TYPED_COLUMNS],
    )


def fill_missing(df: DataFrame, columns=FILLED_COLUMNS, value: str = FILLER) -> DataFrame:
    """Replace nulls (not empty strings) of ``columns`` with ``value``."""
    return df.fillna(value, subset=list(columns))


class CatalogSplit:
    """The catalog rows of a raw export and the rows rejected on the way.

    ``rows``: distinct eligible raw rows whose id occurs on no other distinct
    eligible row, with the typed values as ``t_*`` columns.
    ``rejected``: every raw row not represented in ``rows`` (repeats kept), with
    its 19 raw columns and a ``reason``.
    """

    def __init__(self, raw: DataFrame, persist: bool = False):
        # The reason comes out of a one-element explode: a filter on it cannot
        # be pushed below the explode, so the optimizer does not copy the
        # parse expressions into the filter and each value is parsed once.
        typed = with_typed(raw).select("*", F.explode(F.array(first_failure())).alias("reason"))
        # Persist only when both the catalog rows and the rejects are read
        # and a second scan of the export costs more than caching it.
        if persist:
            typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
        self.typed = typed
        eligible = typed.where(F.col("reason").isNull()).drop("reason")
        # Distinct rows first (partial aggregation absorbs exact repeats), then
        # ids carried by two or more distinct rows; both are aggregates, so a
        # hot id is combined map-side rather than gathered in one task.
        distinct = eligible.dropDuplicates(list(RAW_COLUMNS))
        conflicted = (
            distinct.groupBy("id").agg(F.count(F.lit(1)).alias("versions")).where("versions >= 2")
        ).select("id")
        self.rows = distinct.join(conflicted, "id", "left_anti")
        duplicates = eligible.join(conflicted, "id", "left_semi").withColumn(
            "reason", F.lit("duplicate_id")
        )
        failed = typed.where(F.col("reason").isNotNull())
        self.rejected = failed.select(*RAW_COLUMNS, "reason").unionByName(
            duplicates.select(*RAW_COLUMNS, "reason")
        )


def id_conflicts(raw: DataFrame) -> DataFrame:
    """Ids found on two or more distinct raw rows, with line and version counts."""
    typed = with_typed(raw).withColumn("eligible", first_failure().isNull())
    per_row = typed.groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("lines"), F.first("eligible").alias("eligible")
    )
    return (
        per_row.groupBy("id")
        .agg(
            F.sum("lines").alias("lines"),
            F.count(F.lit(1)).alias("versions"),
            F.count(F.when(F.col("eligible"), 1)).alias("eligible_versions"),
        )
        .where("versions >= 2")
        .select(
            "id",
            F.col("lines").cast("bigint"),
            F.col("versions").cast("bigint"),
            F.col("eligible_versions").cast("bigint"),
        )
    )
