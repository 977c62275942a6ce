"""Catalog jobs: parsing, typing, cleaning, feature fitting and (re)building.

Every job takes the session and the folder holding the input tables
(``film_rows``, ``film_updates``) and returns a DataFrame. Jobs that the
catalog pipeline materializes (the catalog, quarantine and merged rows) write
a table under the session's work folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.cleaning import (
    REASONS,
    CatalogSplit,
    cast_numbers,
    eligible_rows,
    fill_missing,
    id_conflicts,
)
from marquee.operators.features import block_tokens, raw_cells, tag_counts
from marquee.operators.snapshots import merge_snapshots, snapshot_changes
from marquee.plans.common import build_and_write, built_catalog, catalog, film_rows
from marquee.session import scratch_path
from marquee.sources.csv_export import read_csv_text, write_csv_text
from marquee.sources.tables import input_table, path_exists, read_table, write_table
from marquee.spec import FILLED_COLUMNS, RAW_COLUMNS, TRIMMED_SPEC


def parse_catalog_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the raw rows through a quoted CSV export and read it back as text."""
    path = scratch_path(spark, "export-csv")
    write_csv_text(film_rows(spark, folder).select(*RAW_COLUMNS), path)
    return read_csv_text(spark, path).select(*RAW_COLUMNS)


def cast_catalog_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed numbers and release year of every raw row; malformed text is null."""
    return cast_numbers(film_rows(spark, folder))


def eligible_films(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that pass the seven release, rating, popularity and completeness tests."""
    return eligible_rows(CatalogSplit(film_rows(spark, folder)).typed)


def fill_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Missing language, overview, genres and countries replaced by ``NA``."""
    return fill_missing(film_rows(spark, folder)).select("id", *FILLED_COLUMNS)


def catalog_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids carried by several distinct raw rows, for review."""
    return id_conflicts(film_rows(spark, folder))


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the processed catalog, write it as a Parquet table and return it."""
    return catalog(spark, folder)


def catalog_from_csv(spark: SparkSession, export: str, target: str, overwrite: bool = False, multi_line: bool = True) -> DataFrame:
    """Build the catalog from the CSV export at ``export``, store it at ``target`` and open it.

    An existing target is an error unless ``overwrite`` is set; rejected rows
    are written beside it. Without ``multi_line`` a large file is read by many
    tasks, which is right only if no value holds a line break.
    """
    raw = read_csv_text(spark, export, multi_line).select(*RAW_COLUMNS)
    build_and_write(raw, target, mode="overwrite" if overwrite else "errorifexists")
    return read_table(spark, target)


def build_catalog_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """The processed catalog with tag tokens trimmed of surrounding white space."""
    return catalog(spark, folder, TRIMMED_SPEC)


def quarantine_rejected_films(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows kept out of the catalog with their first failed test, as a table."""
    split = CatalogSplit(film_rows(spark, folder))
    path = scratch_path(spark, "quarantine")
    write_table(split.rejected, path)
    return read_table(spark, path)


def rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per reason, plus the number of accepted catalog rows."""
    return outcome_counts(film_rows(spark, folder))


def outcome_counts(raw: DataFrame) -> DataFrame:
    """``reason, rows`` of the raw rows; those in the catalog have the reason ``accepted``."""
    split = CatalogSplit(raw)
    rejected = split.rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    accepted = split.rows.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("accepted").alias("reason"), "rows"
    )
    return rejected.unionByName(accepted).select("reason", F.col("rows").cast("bigint"))


def catalog_quality_history(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Rejected and accepted rows of each catalog build, and the change from the build before.

    The first build has the raw export alone, each later one also the snapshots
    up to its date. Counts are added to a written history build by build, so a
    bad export shows before its catalog replaces the last one. ``history`` is the
    folder that keeps them from one run to the next; builds it has aren't counted again.
    """
    films, updates = film_rows(spark, folder), input_table(spark, folder, "film_updates")
    dates = [row[0] for row in updates.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    history = history or scratch_path(spark, "quality-history")
    layout = "build int, snapshot_date date, reason string, rows bigint"
    counted = set()
    if path_exists(spark, history):
        counted = {row[0] for row in spark.read.schema(layout).parquet(history).select("snapshot_date").distinct().collect()}
    reasons = spark.createDataFrame([(reason,) for reason in (*REASONS, "accepted")], "reason string")
    for build, date in enumerate([None, *dates]):
        if date in counted:
            continue
        known = updates.where(F.col("snapshot_date") <= F.lit(date)) if date else updates.limit(0)
        counts = reasons.join(outcome_counts(merge_snapshots(films, known)), "reason", "left")
        counts.select(
            F.lit(build).alias("build"),
            F.lit(date).cast("date").alias("snapshot_date"),
            "reason",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        ).coalesce(1).write.mode("append").parquet(history)
    before = F.lag("rows").over(Window.partitionBy("reason").orderBy("build"))
    return spark.read.parquet(history).withColumn("change", F.col("rows") - before)


def tag_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tag tokens of every catalog row and block (language, genre, country)."""
    built = built_catalog(spark, folder)
    return block_tokens(built.rows, built.spec)


def tag_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted vocabularies and feature-dimension layout."""
    return built_catalog(spark, folder).vocabulary


def tag_count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row token counts with their dimension index."""
    built = built_catalog(spark, folder)
    vocab = built.vocabulary.where(F.col("block") != "numeric").select("block", "token", "idx")
    return (
        tag_counts(built.rows, built.spec)
        .join(vocab, ["block", "token"])
        .select("id", "block", "token", "idx", F.col("count").cast("int"))
    )


def raw_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Unscaled non-zero cells of every catalog row's feature vector."""
    built = built_catalog(spark, folder)
    return raw_cells(built.rows, built.vocabulary, built.spec).where(F.col("value") != 0)


def feature_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted minimum and maximum of every feature dimension."""
    return built_catalog(spark, folder).ranges


def scaled_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero min-max scaled cells of every catalog row's feature vector."""
    return catalog(spark, folder).select("id", F.explode("features").alias("idx", "value"))


def merge_catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows after upserting the later snapshots, written as a new table."""
    merged = merge_snapshots(film_rows(spark, folder), input_table(spark, folder, "film_updates"))
    path = scratch_path(spark, "merged-raw")
    write_table(merged, path)
    return read_table(spark, path)


def refresh_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the catalog from the merged snapshots and replace the written one.

    The previous catalog stays readable until the new version is complete.
    """
    target = scratch_path(spark, "catalog-live")
    build_and_write(film_rows(spark, folder), target)
    merged = merge_catalog_snapshot(spark, folder)
    build_and_write(merged, target, mode="overwrite")
    return read_table(spark, target)


def snapshot_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """New, changed or unchanged status of every id touched by the later snapshots."""
    return snapshot_changes(film_rows(spark, folder), input_table(spark, folder, "film_updates"))
