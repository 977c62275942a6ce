"""A stored catalog that follows the snapshots of the export, one after another.

A snapshot replaces every film it holds as a whole, so only its own rows are
parsed and cleaned. The films stored beside the catalog and the counts of their
feature values give the rest: what the snapshot changed, and the feature model
of the catalog after it, equal to one fitted anew.

Every update ends with one row in the log, written last. It names the films,
counts and changes that belong together, so an update that stopped halfway
is done again from the state before it and publishes its changes once. Readers
of the catalog see the last complete one throughout. One update runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marquee.operators.catalog import catalog_table, display_rows, model_rows
from marquee.operators.cleaning import CatalogSplit
from marquee.operators.features import add_counts, raw_cells, ranges_of, scale_cells, value_counts, vocabulary_of
from marquee.plans.common import film_rows
from marquee.session import scratch_path, work_dir
from marquee.sources.tables import finished_versions, input_table, write_table
from marquee.spec import DISPLAY_COLUMNS, RAW_COLUMNS

SHOWN = DISPLAY_COLUMNS[1:]
NOT_STORED = ("vote_average", "vote_count", "status", "revenue", "runtime", "budget", "original_title", "popularity", "tagline", "spoken_languages", "keywords")
LOG = "snapshot_date date, films string, counts string, changes string"


def updates_path(target: str) -> str:
    """Where the films, counts, changes and the log of the catalog at ``target`` are."""
    return f"{target.rstrip('/')}-updates"


def finished_updates(spark: SparkSession, target: str) -> list[Row]:
    """The log of the catalog at ``target``, oldest update first; the first build has no date."""
    log = f"{updates_path(target)}/log"
    paths = [f"{log}/{version}" for version in finished_versions(spark, log)]
    if not paths:
        return []
    return spark.read.schema(LOG).parquet(*paths).orderBy(F.asc_nulls_first("snapshot_date")).collect()


def clean_films(raw: DataFrame) -> DataFrame:
    """The rows of ``raw`` that belong in a catalog, with what its columns and features need."""
    return CatalogSplit(raw).rows.drop(*NOT_STORED)


def film_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``id, change`` and the shown columns of films that differ; those columns are null for ``removed``."""
    old = display_rows(before).select("id", F.struct(*SHOWN).alias("old"))
    new = display_rows(after).select("id", F.struct(*SHOWN).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = old.join(new, "id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return differing.select("id", change.alias("change"), "new.*")


def _publish(target: str, films: DataFrame, counts: DataFrame | None = None, date=None, changes: DataFrame | None = None) -> None:
    """Store a state of the catalog; the log row at the end makes it count. Missing ``counts`` are taken from ``films``."""
    spark, beside = films.sparkSession, updates_path(target)
    films_path = write_table(films, f"{beside}/films", "overwrite")
    films = spark.read.parquet(films_path)
    counts_path = write_table(value_counts(model_rows(films)) if counts is None else counts, f"{beside}/counts", "overwrite")
    counts = spark.read.parquet(counts_path)
    changes_path = None if changes is None else write_table(changes, f"{beside}/changes", "overwrite")
    vocabulary = vocabulary_of(counts).checkpoint()
    cells = scale_cells(raw_cells(model_rows(films), vocabulary), ranges_of(counts, vocabulary))
    write_table(catalog_table(films, cells), target, "overwrite")
    entry = spark.createDataFrame([(date, films_path, counts_path, changes_path)], LOG)
    write_table(entry.coalesce(1), f"{beside}/log", "overwrite")


def apply_snapshot(snapshot: DataFrame, date, target: str) -> None:
    """Bring the catalog at ``target`` up to date with the rows of one later snapshot."""
    spark = snapshot.sparkSession
    last = finished_updates(spark, target)[-1]
    films, counts = spark.read.parquet(last["films"]), spark.read.parquet(last["counts"])
    touched = snapshot.select("id").distinct()
    before = films.join(touched, "id", "left_semi").checkpoint()
    after = clean_films(snapshot.select(*RAW_COLUMNS)).checkpoint()
    _publish(
        target,
        films.join(touched, "id", "left_anti").unionByName(after),
        add_counts(counts, value_counts(model_rows(after)), value_counts(model_rows(before))),
        date,
        film_changes(before, after),
    )


def follow_snapshots(films: DataFrame, updates: DataFrame, target: str) -> DataFrame:
    """Apply every snapshot in ``updates`` that the catalog at ``target`` doesn't have yet; return all changes.

    Without a log at ``target`` the catalog is first built from ``films``, in
    place of any that is there. Snapshots must arrive in the order of their dates:
    one older than the last applied is an error, as its films may be outdated.
    """
    spark = films.sparkSession
    work_dir(spark)
    if not finished_updates(spark, target):
        _publish(target, clean_films(films))
    done = [entry["snapshot_date"] for entry in finished_updates(spark, target)]
    dates = {row[0] for row in updates.select("snapshot_date").distinct().collect()}
    for date in sorted(dates.difference(done)):
        if done[-1] and date < done[-1]:
            raise ValueError(f"snapshot of {date} is older than the last one applied, {done[-1]}")
        apply_snapshot(updates.where(F.col("snapshot_date") == F.lit(date)), date, target)
        done.append(date)
    return catalog_changes(spark, target)


def catalog_changes(spark: SparkSession, target: str) -> DataFrame:
    """Films that each snapshot added, changed or removed in the catalog at ``target``."""
    first, *later = finished_updates(spark, target)
    shown = display_rows(spark.read.parquet(first["films"])).limit(0)
    found = shown.select(F.lit(None).cast("date").alias("snapshot_date"), "id", F.lit("").alias("change"), *SHOWN)
    for entry in later:
        changes = spark.read.parquet(entry["changes"])
        found = found.unionByName(changes.withColumn("snapshot_date", F.lit(entry["snapshot_date"])))
    return found


def apply_catalog_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The films that each later snapshot adds to the stored catalog, changes or removes."""
    return follow_snapshots(film_rows(spark, folder), input_table(spark, folder, "film_updates"), scratch_path(spark, "catalog-followed"))
