"""Exact scores and selections, against plain integer arithmetic over all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import hard_negatives, residues


@pytest.mark.parametrize(
    "width, size", [(64, 256), (1, 1), (0, 1), (7, 0), (3000, 50), (64, 1 << 24), (5, 1 << 27)]
)
def test_products_are_exact(width, size):
    dice = np.random.default_rng(1)
    left, right = (dice.integers(-size, size + 1, (count, width)) for count in (20, 70))
    found = residues.products(left.astype(float), right.astype(float))
    assert np.array_equal(found, left.astype(np.int64) @ right.astype(np.int64).T)


def test_products_that_do_not_fit_are_an_error():
    with pytest.raises(ValueError):
        residues.products(np.full((1, 4), 2.0**31), np.full((1, 4), 2.0**31))


def made_up_vectors():
    """Vectors with ties and repeated rows, and rows that lack something."""
    dice, rows = np.random.default_rng(7), []
    for key in range(3000):
        center = np.eye(6)[key % 3] + np.eye(6)[key % 5]
        rows.append((key, [float(x) for x in (center + dice.integers(-2, 3, 6) / 4)], key % 4, "x"))
    rows += rows[:40] + [rows[100]] * 30
    whole = rows[0][1]
    rows += [(None, whole, 1, "x"), (5000, whole, None, "x"), (5100, None, 1, "x"), (5200, [], 1, "x"), (5300, [1.0, 0.5], 2, "x")]
    return rows + [(5400, [1.0, None, 1.0], 1, "x"), (5500, [math.nan] * 6, 1, "x"), (5600, [math.inf] * 6, 1, "x")]


def expected(rows, positives, negatives):
    kept = [(key, label, vector) for key, vector, label, _ in rows if None not in (key, label, vector)]
    kept = [row for row in kept if all(x is not None and math.isfinite(x) for x in row[2])]
    found = []
    for anchor, own, vector in kept:
        if anchor % 100:
            continue
        scored = []
        for key, label, other in kept:
            score = sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(vector, other))
            if key != anchor:
                scored.append((-score, key, label))
        scored.sort()
        for best, positive, _ in [row for row in scored if row[2] == own][:positives]:
            inside = [row for row in scored if row[2] != own and 30 * -best <= 100 * -row[0] <= 90 * -best]
            found += [(anchor, positive, at, key, -best, -score) for at, (score, key, _) in enumerate(inside[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("group_bytes", [1 << 23, 600])
def test_mining_equals_brute_force(spark, tmp_path, monkeypatch, group_bytes):
    monkeypatch.setattr(hard_negatives, "GROUP_BYTES", group_bytes)
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, score string")
    frame.repartition(9).write.parquet(str(tmp_path / "vectors"))
    found = hard_negatives.hard_negatives(spark.read.parquet(str(tmp_path / "vectors")), F.col("vec_id") % 100 == 0, 3, 7)
    assert sorted(map(tuple, found.collect())) == expected(rows, 3, 7)


def test_no_anchors_and_no_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1)], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(vectors, F.col("vec_id") == 2).isEmpty()
    assert hard_negatives.hard_negatives(vectors, F.col("vec_id") == 1).isEmpty()
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).isEmpty()
