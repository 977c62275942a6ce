"""Distances between sparse feature vectors stored as ``map<int,double>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two sparse vectors; absent keys count as 0.

    Computed in double from the per-dimension differences, so identical
    vectors are exactly 0 apart.
    """
    diffs = F.map_values(
        F.map_zip_with(a, b, lambda _, x, y: F.coalesce(x, F.lit(0.0)) - F.coalesce(y, F.lit(0.0)))
    )
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d * d))
