import pytest
from pyspark.sql import functions as F

from marquee.functions.cards import rating_label, star_counts
from marquee.session import scratch_path
from marquee.sources.batches import read_batches, write_batch
from marquee.sources.csv_export import read_csv_text, write_csv_text
from marquee.sources.json_lines import read_json_lines, write_json_lines
from marquee.sources.tables import read_table, write_table


def test_csv_round_trip_keeps_text(spark):
    rows = [
        ("1", 'He said "hi", then left', "  padded  "),
        ("2", "line one\nline two", ""),
        ("3", "Straße, café, 夜明け", None),
        ("4", None, ","),
    ]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    path = scratch_path(spark, "csv-test")
    write_csv_text(df, path)
    back = {r.id: (r.a, r.b) for r in read_csv_text(spark, path).collect()}
    assert back["1"] == ('He said "hi", then left', "  padded  ")
    assert back["2"] == ("line one\nline two", None)
    assert back["3"] == ("Straße, café, 夜明け", None)
    assert back["4"] == (None, ",")


def test_json_lines_round_trip(spark):
    df = spark.createDataFrame(
        [(1, ["Amber Road", "Blue Hour"]), (2, []), (3, ["夜明けの Horizon", None])],
        "request_id bigint, suggestions array<string>",
    )
    path = scratch_path(spark, "json-test")
    write_json_lines(df, path)
    back = {r.request_id: r.suggestions for r in read_json_lines(spark, path, "request_id bigint, suggestions array<string>").collect()}
    assert back == {1: ["Amber Road", "Blue Hour"], 2: [], 3: ["夜明けの Horizon", None]}


def test_versioned_table(spark):
    path = scratch_path(spark, "table-test")
    write_table(spark.range(3), path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(5), path)
    assert read_table(spark, path).count() == 3
    write_table(spark.range(7), path, mode="overwrite")
    assert read_table(spark, path).count() == 7


def test_batches_read_once_per_batch(spark):
    path = scratch_path(spark, "batch-test")
    assert read_batches(spark, path, "id bigint").count() == 0
    write_batch(spark.range(3), path, 0)
    write_batch(spark.range(3), path, 0)  # a replayed batch
    write_batch(spark.range(3, 5), path, 1)
    assert sorted(r.id for r in read_batches(spark, path, "id bigint").collect()) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize(
    "rating,label,stars",
    [(8.0, "8.0/10.0", (8, 0, 2)), (7.25, "7.3/10.0", (7, 1, 2)), (8.45, "8.4/10.0", (8, 1, 1)),
     (10.0, "10.0/10.0", (10, 0, 0)), (-1.0, "-1.0/10.0", (0, 0, 10)), (12.5, "12.5/10.0", (10, 0, 0))],
)
def test_cards(spark, rating, label, stars):
    df = spark.createDataFrame([(rating,)], "r float")
    full, half, empty = star_counts(F.col("r"))
    row = df.select(rating_label(F.col("r")).alias("l"), full, half, empty).first()
    assert row[0] == label and tuple(row[1:]) == stars


def test_catalog_export_round_trip(spark, data_dir):
    import os

    from marquee.plans.catalog import parse_catalog_csv
    from marquee.sources.tables import input_table
    from marquee.spec import RAW_COLUMNS

    folder = os.path.join(data_dir, "odd")
    got = parse_catalog_csv(spark, folder)
    blank_is_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in RAW_COLUMNS]
    want = input_table(spark, folder, "film_rows").select(*blank_is_null)
    assert got.columns == list(RAW_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
