"""The processed catalog: cleaned display fields plus scaled feature vectors."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.cleaning import CatalogSplit, fill_missing
from marquee.operators.features import FeatureModel, feature_maps
from marquee.spec import CATALOG_COLUMNS, DEFAULT_SPEC, FeatureSpec


def model_rows(split_rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Catalog rows in the shape the feature model reads: tag text plus typed numbers."""
    tag_sources = [src for _, src in spec.tag_blocks]
    return split_rows.select(
        "id", *tag_sources, *[F.col("t_" + name).alias(name) for name in spec.numeric]
    )


def display_rows(split_rows: DataFrame) -> DataFrame:
    """The columns of the processed catalog that are shown to users, missing texts filled."""
    return fill_missing(split_rows).select(
        "id",
        "title",
        F.col("t_vote_average").alias("vote_average"),
        "release_date",
        F.col("t_runtime").alias("runtime"),
        "overview",
        "poster_path",
        "genres",
    )


def catalog_table(split_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """The processed catalog of some rows and their scaled feature cells, key ``id``."""
    empty = F.create_map().cast("map<int,double>")
    return (
        display_rows(split_rows)
        .join(feature_maps(cells), "id", "left")
        .withColumn("features", F.coalesce("features", empty))
        .select(*CATALOG_COLUMNS)
    )


class CatalogBuild:
    """Everything one catalog build derives from a raw export.

    ``rows`` (the distinct, unique-id eligible rows) are persisted because the
    vocabulary fit, the range fit and the transform all read them; the raw
    export itself is scanned once.
    """

    def __init__(self, raw: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, persist: bool = True):
        self.spec = spec
        split = CatalogSplit(raw)
        self.split = split
        rows = split.rows
        if persist:
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        self.rows = rows
        self.rejected = split.rejected
        self.model = FeatureModel(model_rows(rows, spec), spec)
        self.cells = self.model.scaled_cells()

    @property
    def catalog(self) -> DataFrame:
        """The processed catalog, one row per catalog film, key ``id``."""
        return catalog_table(self.rows, self.cells)

    def unpersist(self) -> None:
        self.rows.unpersist()
