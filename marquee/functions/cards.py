"""Display fields of a recommendation card."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rating_label(rating: Column) -> Column:
    """``x.y/10.0``: the exact value of the 32-bit rating, one decimal, halves up."""
    return F.concat(F.format_string("%.1f", rating.cast("double")), F.lit("/10.0"))


def star_counts(rating: Column) -> tuple[Column, Column, Column]:
    """Full, half and empty stars out of ten; any fraction earns a half star.

    The rating is clamped to [0, 10] first.
    """
    r = F.least(F.greatest(rating.cast("double"), F.lit(0.0)), F.lit(10.0))
    full = F.floor(r).cast("int")
    half = F.when(r != F.floor(r), F.lit(1)).otherwise(F.lit(0))
    return full, half, (F.lit(10) - full - half).cast("int")
