"""Tag tokens of comma-separated text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_tokens(col: Column | str, trim: bool = False) -> Column:
    """Lower-case the text, split it at every comma and drop empty pieces.

    Pieces keep their surrounding spaces unless ``trim`` is set, so by default
    ``"Action, Drama"`` gives ``action`` and `` drama``; a lone blank is a token.
    Repeats are kept in order.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.lower(c), ",", -1)
    if trim:
        pieces = F.transform(pieces, lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.filter(pieces, lambda p: p != "")


def token_counts(tokens: Column) -> Column:
    """Distinct tokens of an array with their number of occurrences, in first-seen order."""
    return F.transform(
        F.array_distinct(tokens),
        lambda t: F.struct(
            t.alias("token"), F.size(F.filter(tokens, lambda x: x == t)).alias("count")
        ),
    )
