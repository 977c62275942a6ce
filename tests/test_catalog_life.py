"""Catalogs built from exports into named targets, replaced, and read again."""

import glob
import os

import pytest
from golden import GOLDEN, raw_frame
from pyspark.sql import functions as F
from marquee.operators.joins import spread_join
from marquee.operators.recommend import title_films, title_seeds
from marquee.plans.catalog import catalog_from_csv, catalog_quality_history
from marquee.plans.common import catalog, rejected_path
from marquee.plans.recommend import recommendation_changes
from marquee.session import scratch_path
from marquee.sources.csv_export import read_csv_text, write_csv_text
from marquee.sources.tables import read_table


def ids(df):
    return sorted(row["id"] for row in df.collect())


def test_existing_target_is_kept_unless_overwriting_is_asked(spark):
    first, second, target = (scratch_path(spark, name) for name in ("first-csv", "second-csv", "catalog"))
    write_csv_text(raw_frame(spark, GOLDEN), first)
    write_csv_text(raw_frame(spark, GOLDEN[1:]), second)
    assert ids(catalog_from_csv(spark, first, target)) == ["1", "2", "3", "4", "5", "6"]
    rejected = read_table(spark, rejected_path(target))
    assert {row["id"]: row["reason"] for row in rejected.collect()}["13"] == "no_poster"
    with pytest.raises(FileExistsError):
        catalog_from_csv(spark, second, target)
    assert ids(read_table(spark, target)) == ["1", "2", "3", "4", "5", "6"]
    for _ in range(2):
        assert ids(catalog_from_csv(spark, second, target, overwrite=True)) == ["2", "3", "4", "5", "6"]


def test_changed_input_is_read_again(spark):
    folder = scratch_path(spark, "input")
    raw_frame(spark, GOLDEN).write.parquet(f"{folder}/film_rows.parquet")
    assert len(ids(catalog(spark, folder))) == 6
    raw_frame(spark, GOLDEN[:2]).write.mode("overwrite").parquet(f"{folder}/film_rows.parquet")
    assert ids(catalog(spark, folder)) == ["1", "2"]


def test_missing_csv_values_are_empty_and_unquoted(spark):
    path = scratch_path(spark, "csv")
    write_csv_text(spark.createDataFrame([("a", None, 'b "c"')], "x string, y string, z string").coalesce(1), path)
    [part] = glob.glob(os.path.join(path.removeprefix("file:"), "part-*"))
    with open(part, encoding="utf-8") as file:
        assert file.read() == '"x","y","z"\n"a",,"b ""c"""\n'


def test_empty_title_is_reported_but_cannot_be_asked_for(spark):
    films = spark.createDataFrame([("10", ""), ("9", ""), ("1", None), ("2", "A")], "id string, title string")
    assert {tuple(row) for row in title_films(films).collect()} == {("", "9", 2), ("A", "2", 1)}
    assert [row["title"] for row in title_seeds(films).collect()] == ["A"]


def test_spread_join_equals_a_join(spark):
    rows = spark.range(200).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN cast(id AS string) END AS key")
    lookup = spark.createDataFrame([("hot", 1), ("hot", 2), ("4", 3)], "key string, value int")
    for how in ("inner", "left"):
        got, want = spread_join(rows, lookup, "key", "id", how), rows.join(lookup, "key", how)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_quality_history_counts_every_row(spark, data_dir):
    rows = catalog_quality_history(spark, os.path.join(data_dir, "odd")).collect()
    counts = {(row["build"], row["reason"]): row["rows"] for row in rows}
    builds = {build for build, _ in counts}
    assert len(rows) == len(counts) == 9 * len(builds)
    for row in rows:
        before = counts.get((row["build"] - 1, row["reason"]))
        assert row["change"] == (None if before is None else row["rows"] - before)


def test_quality_history_is_kept_between_runs(spark):
    folder, history = scratch_path(spark, "input"), scratch_path(spark, "history")
    raw_frame(spark, GOLDEN).write.parquet(f"{folder}/film_rows.parquet")
    updates = raw_frame(spark, GOLDEN[:1]).selectExpr("* EXCEPT (status)", "'Canceled' AS status", "DATE'2026-03-02' AS snapshot_date")
    updates.limit(0).write.parquet(f"{folder}/film_updates.parquet")
    for _ in range(2):
        assert catalog_quality_history(spark, folder, history).count() == 9
    updates.write.mode("append").parquet(f"{folder}/film_updates.parquet")
    found = catalog_quality_history(spark, folder, history)
    assert found.count() == 18 and {row["reason"]: row["change"] for row in found.where("change <> 0").collect()} == {"accepted": -1, "bad_status": 1}


def test_one_file_without_line_breaks_is_read_by_many_tasks(spark):
    export, target = scratch_path(spark, "export-csv"), scratch_path(spark, "catalog")
    write_csv_text(raw_frame(spark, GOLDEN * 40).coalesce(1), export)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        tasks = [read_csv_text(spark, export, lines).select(F.spark_partition_id()).distinct().count() for lines in (True, False)]
        found = ids(catalog_from_csv(spark, export, target, multi_line=False))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks[0] == 1 and tasks[1] > 4
    assert found == ["1", "2", "3", "4", "5", "6"]


def test_no_updates_change_no_recommendation(spark):
    folder = scratch_path(spark, "input")
    films = raw_frame(spark, GOLDEN)
    films.write.parquet(f"{folder}/film_rows.parquet")
    asked = [(1, "Amber Road"), (2, "Amber Road"), (3, ""), (4, None), (5, "Absent")]
    spark.createDataFrame(asked, "request_id bigint, title string").write.parquet(f"{folder}/rec_requests.parquet")
    updates = films.where("id = '3'").selectExpr("* EXCEPT (status)", "'Canceled' AS status", "DATE'2026-03-02' AS snapshot_date")
    updates.limit(0).write.parquet(f"{folder}/film_updates.parquet")
    assert recommendation_changes(spark, folder).count() == 0
    updates.write.mode("overwrite").parquet(f"{folder}/film_updates.parquet")
    changes = {row["id"]: row for row in recommendation_changes(spark, folder).collect()}
    assert changes["3"]["new_rank"] is None and changes["3"]["old_rank"] > 1 and changes["3"]["requests"] == 2
    assert "1" not in changes
