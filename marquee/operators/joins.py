"""Joins that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = 16


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to the smaller ``lookup`` on ``key``.

    Every lookup row is repeated a fixed number of times and each row meets one
    of the copies, chosen by a hash of its ``by`` column (``*``: all columns).
    The rows of a popular key, or of a null one, thereby go to several tasks.
    """
    copies = lookup.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    chosen = F.pmod(F.xxhash64(by), F.lit(COPIES)).cast("int")
    return rows.withColumn("_copy", chosen).join(copies, [key, "_copy"], how).drop("_copy")
