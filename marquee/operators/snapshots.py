"""Upserting later snapshots of the export into the raw catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.spec import RAW_COLUMNS

# The raw export counts as older than every dated snapshot.
_OLDEST = "0001-01-01"


def _stamped(base: DataFrame, updates: DataFrame) -> DataFrame:
    return base.select(*RAW_COLUMNS, F.lit(_OLDEST).cast("date").alias("snap")).unionByName(
        updates.select(*RAW_COLUMNS, F.col("snapshot_date").alias("snap"))
    )


def merge_snapshots(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Each id keeps the distinct rows of the newest snapshot holding it.

    Ids only in ``base`` keep their distinct rows, ids only in ``updates`` are
    added, and a newer row replaces older values as a whole, nulls included.
    The newest snapshot per id is an aggregate (combined map-side) joined
    back, so an id with very many rows does not gather in one task.
    """
    stamped = _stamped(base, updates)
    newest = stamped.groupBy("id").agg(F.max("snap").alias("snap"))
    return stamped.join(newest, ["id", "snap"], "left_semi").select(*RAW_COLUMNS).distinct()


def snapshot_changes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """``id, snapshot_date, change`` for every id of ``updates``.

    ``change`` is ``new`` when ``base`` lacks the id, ``same`` when the rows the
    merge keeps equal the distinct ``base`` rows of the id (nulls equal), else
    ``changed``.
    """
    touched = updates.groupBy("id").agg(F.max("snapshot_date").alias("snapshot_date"))
    kept = merge_snapshots(base, updates).join(touched.select("id"), "id", "left_semi")
    before = base.select(*RAW_COLUMNS).join(touched.select("id"), "id", "left_semi").distinct()
    common = kept.intersect(before)
    n_kept = kept.groupBy("id").agg(F.count(F.lit(1)).alias("n_kept"))
    n_before = before.groupBy("id").agg(F.count(F.lit(1)).alias("n_before"))
    n_common = common.groupBy("id").agg(F.count(F.lit(1)).alias("n_common"))
    joined = (
        touched.join(n_before, "id", "left")
        .join(n_kept, "id", "left")
        .join(n_common, "id", "left")
    )
    change = (
        F.when(F.col("n_before").isNull(), "new")
        .when(
            (F.col("n_kept") == F.col("n_before"))
            & (F.coalesce(F.col("n_common"), F.lit(0)) == F.col("n_kept")),
            "same",
        )
        .otherwise("changed")
    )
    return joined.select("id", "snapshot_date", change.alias("change"))
