import math

import pytest
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_float, parse_integer, parse_year, trimmed


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(trimmed("x"))).collect()]


def test_floats(spark):
    got = _apply(spark, parse_float, ["7.5", " 7.5", "7,5", "n/a", "", None, "-1", "1e1", "NaN", "Infinity", ".5", "0x10", "7.5f"])
    assert got[:2] == [7.5, 7.5]
    assert got[2:6] == [None, None, None, None]
    assert got[6:8] == [-1.0, 10.0]
    assert math.isnan(got[8]) and got[9] == float("inf")
    assert got[10] == 0.5
    assert got[11:] == [None, None]


def test_integers(spark):
    assert _apply(spark, lambda c: parse_integer(c, "bigint"), ["95.9", "-2.5", " 12 ", "1e6", "abc", "", "99999999999999999999", "+5"]) == [
        95, -2, 12, None, None, None, None, 5
    ]
    assert _apply(spark, lambda c: parse_integer(c, "int"), ["3000000000", "95.0", "1h 30m", "-5"]) == [None, 95, None, -5]


@pytest.mark.parametrize(
    "text,year",
    [
        ("2010", 2010),
        ("2010-7", 2010),
        ("2010-07-15", 2010),
        ("2010-02-30", None),
        ("2012-02-29", 2012),
        ("2011-02-29", None),
        ("2010-13-01", None),
        (" 2010-01-01", 2010),
        ("2010-01-01 12:00:00", 2010),
        ("2010-01-01T12:00", 2010),
        ("2010/01/01", None),
        ("unknown", None),
        (None, None),
    ],
)
def test_years(spark, text, year):
    assert _apply(spark, parse_year, [text]) == [year]


def test_ansi_off_gives_same(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert _apply(spark, parse_float, ["7,5", "8"]) == [None, 8.0]
        assert _apply(spark, parse_year, ["2000-02-30"]) == [None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert F is not None
