"""A catalog that follows snapshots equals one built anew, also after a stop."""

import datetime
import os
from functools import reduce

import pytest
from golden import GOLDEN, raw_frame
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.catalog import CatalogBuild
from marquee.operators.features import numbered
from marquee.operators.snapshots import merge_snapshots
from marquee.plans import upkeep
from marquee.session import scratch_path
from marquee.sources.tables import input_table, read_table

DAYS = [datetime.date(2026, 3, day) for day in (2, 3, 4)]


def by_id(df):
    return {row["id"]: row.asDict() for row in df.collect()}


def snapshots(spark, *rows_of_days):
    frames = [raw_frame(spark, rows).withColumn("snapshot_date", F.lit(day)) for day, rows in zip(DAYS, rows_of_days)]
    return reduce(DataFrame.unionByName, frames)


def edited(row, **values):
    places = {"title": 1, "rating": 2, "status": 3, "popularity": 7, "genres": 11}
    row = list(row)
    for name, value in values.items():
        row[places[name]] = value
    return tuple(row)


def golden_updates(spark):
    one, two, three, four, five = GOLDEN[:5]
    return snapshots(
        spark,
        # The most popular film goes, so ranges shrink; a rejected film becomes eligible.
        [edited(five, status="Canceled"), edited(GOLDEN[6], rating="9.5"), edited(two, popularity="21")],
        # Two versions of one id reject it; a change of genres alone moves dimensions.
        [one, edited(one, title="Amber Way"), edited(four, genres="Western, Drama"), edited(three)],
        [edited(one, title="Amber Way"), edited(one, title="Amber Way"), five],
    )


def test_each_state_equals_a_new_build(spark):
    films, updates, target = raw_frame(spark, GOLDEN), golden_updates(spark), scratch_path(spark, "followed")
    shown = by_id(CatalogBuild(films).catalog.drop("features"))
    for day in DAYS:
        known = updates.where(F.col("snapshot_date") <= F.lit(day))
        changes = upkeep.follow_snapshots(films, known, target).where(F.col("snapshot_date") == F.lit(day))
        built = CatalogBuild(merge_snapshots(films, known)).catalog
        assert by_id(read_table(spark, target)) == by_id(built)
        after = by_id(built.drop("features"))
        published = {row["id"]: row.asDict() for row in changes.collect()}
        assert set(published) == {film for film in shown.keys() | after.keys() if shown.get(film) != after.get(film)}
        for film, row in published.items():
            del row["snapshot_date"]
            kind = row.pop("change")
            assert kind == ("added" if film not in shown else "removed" if film not in after else "changed")
            assert row == after.get(film, dict.fromkeys(row) | {"id": film})
        shown = after


def test_goes_on_after_a_stop(spark, monkeypatch):
    films, updates, target = raw_frame(spark, GOLDEN), golden_updates(spark), scratch_path(spark, "followed")
    write = upkeep.write_table

    def stopping(df, path, mode):
        """Stops just before the second snapshot's log row, after its catalog was stored."""
        if path.endswith("/log") and len(upkeep.finished_updates(spark, target)) == 2:
            raise KeyboardInterrupt
        return write(df, path, mode)

    monkeypatch.setattr(upkeep, "write_table", stopping)
    with pytest.raises(KeyboardInterrupt):
        upkeep.follow_snapshots(films, updates, target)
    monkeypatch.setattr(upkeep, "write_table", write)
    resumed = upkeep.follow_snapshots(films, updates, target)
    whole = upkeep.follow_snapshots(films, updates, scratch_path(spark, "followed"))
    assert sorted(map(repr, resumed.collect())) == sorted(map(repr, whole.collect()))
    assert by_id(read_table(spark, target)) == by_id(CatalogBuild(merge_snapshots(films, updates)).catalog)
    # Nothing new: nothing is applied again. An older snapshot is refused.
    assert upkeep.follow_snapshots(films, updates, target).count() == whole.count()
    with pytest.raises(ValueError, match="older"):
        upkeep.follow_snapshots(films, updates.withColumn("snapshot_date", F.lit(datetime.date(2026, 3, 1))), target)


def test_dirty_tables(spark, data_dir):
    folder, target = os.path.join(data_dir, "odd"), scratch_path(spark, "followed")
    films, updates = (input_table(spark, folder, name) for name in ("film_rows", "film_updates"))
    upkeep.follow_snapshots(films, updates, target)
    assert by_id(read_table(spark, target)) == by_id(CatalogBuild(merge_snapshots(films, updates)).catalog)


def test_no_snapshots_no_changes(spark):
    films = raw_frame(spark, GOLDEN)
    none = films.limit(0).withColumn("snapshot_date", F.lit(DAYS[0]))
    assert upkeep.follow_snapshots(films, none, scratch_path(spark, "followed")).count() == 0


def test_numbers_follow_the_order_across_ranges(spark):
    entries = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5003).alias("key"))
    rows = numbered(entries, [F.col("key").desc()]).orderBy("idx").collect()
    assert [row["idx"] for row in rows] == list(range(5000))
    assert [row["key"] for row in rows] == sorted((row["key"] for row in rows), reverse=True)
