"""Column layout of the raw catalog export and of the processed catalog."""

from __future__ import annotations

from dataclasses import dataclass

# The nineteen text columns of the raw catalog export, in file order.
RAW_COLUMNS = (
    "id",
    "title",
    "vote_average",
    "vote_count",
    "status",
    "release_date",
    "revenue",
    "runtime",
    "budget",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "poster_path",
    "tagline",
    "genres",
    "production_countries",
    "spoken_languages",
    "keywords",
)

# Columns whose missing values are replaced by the filler before use.
FILLED_COLUMNS = ("original_language", "overview", "genres", "production_countries")
FILLER = "NA"

# Tag blocks of the feature vector, in layout order: block name and source column.
TAG_BLOCKS = (
    ("language", "original_language"),
    ("genre", "genres"),
    ("country", "production_countries"),
)

# Numeric feature dimensions, in layout order after the tag blocks.
NUMERIC_FEATURES = ("vote_average", "release_year", "revenue", "runtime", "popularity")

# Columns of the processed catalog table, in order.
CATALOG_COLUMNS = (
    "id",
    "title",
    "vote_average",
    "release_date",
    "runtime",
    "overview",
    "poster_path",
    "genres",
    "features",
)

# Display columns that recommendation results carry.
DISPLAY_COLUMNS = (
    "id",
    "title",
    "vote_average",
    "release_date",
    "runtime",
    "overview",
    "poster_path",
    "genres",
)

@dataclass(frozen=True)
class FeatureSpec:
    """How catalog rows become feature vectors.

    ``trim`` strips white space around every tag piece before empty pieces
    are dropped, so ``"Drama, Action"`` and ``"Action,Drama"`` share tokens.
    By default pieces are kept as split.
    """

    tag_blocks: tuple = TAG_BLOCKS
    numeric: tuple = NUMERIC_FEATURES
    trim: bool = False
    filler: str = FILLER


DEFAULT_SPEC = FeatureSpec()
TRIMMED_SPEC = FeatureSpec(trim=True)
