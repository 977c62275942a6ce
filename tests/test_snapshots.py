import datetime as dt

from marquee.operators.snapshots import merge_snapshots, snapshot_changes
from marquee.spec import RAW_COLUMNS

from golden import raw_frame

COLS = ("id", "title", "vote_average")


def _updates(spark, rows):
    full = [tuple(dict(zip(COLS, r[:3])).get(c) for c in RAW_COLUMNS) + (r[3],) for r in rows]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", snapshot_date date"
    return spark.createDataFrame(full, schema)


def test_merge_keeps_newest_snapshot(spark):
    d1, d2 = dt.date(2026, 3, 5), dt.date(2026, 3, 9)
    base = raw_frame(spark, [("1", "A", "5"), ("1", "A", "5"), ("2", "B", "6"), ("3", "C", "7")], COLS)
    updates = _updates(spark, [("1", "A", "6", d1), ("1", "A", "6.5", d2), ("1", "A", "6.6", d2), ("4", "D", "8", d1), ("3", "C", "7", d1)])
    merged = sorted((r.id, r.vote_average) for r in merge_snapshots(base, updates).collect())
    assert merged == [("1", "6.5"), ("1", "6.6"), ("2", "6"), ("3", "7"), ("4", "8")]
    changes = {r.id: (r.snapshot_date, r.change) for r in snapshot_changes(base, updates).collect()}
    assert changes == {"1": (d2, "changed"), "3": (d1, "same"), "4": (d1, "new")}
