"""Shared steps of the jobs: input tables and the built catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.catalog import CatalogBuild, model_rows
from marquee.operators.cleaning import CatalogSplit
from marquee.operators.search import TitleIndex
from marquee.session import scratch_path
from marquee.sources.tables import finished_versions, input_state, input_table, read_table, write_table
from marquee.spec import DEFAULT_SPEC, FeatureSpec


@dataclass
class BuiltCatalog:
    """A written catalog table, the model fitted for it and its raw input."""

    path: str
    vocabulary: DataFrame
    ranges: DataFrame
    raw: DataFrame
    spec: FeatureSpec
    _rows: DataFrame | None = None

    def table(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path)

    @property
    def rows(self) -> DataFrame:
        """The catalog rows in the model's input shape (id, tag text, typed
        numbers), derived again from the raw input on first use and
        checkpointed; only the feature reports need them."""
        if self._rows is None:
            self._rows = model_rows(CatalogSplit(self.raw).rows, self.spec).checkpoint()
        return self._rows


_BUILT: dict = {}


def film_rows(spark: SparkSession, folder: str) -> DataFrame:
    return input_table(spark, folder, "film_rows")


def rejected_path(path: str) -> str:
    """Where the rejected rows of the catalog at ``path`` are."""
    return f"{path.rstrip('/')}-rejected"


def build_and_write(
    raw: DataFrame, path: str, spec: FeatureSpec = DEFAULT_SPEC, mode: str = "errorifexists"
) -> BuiltCatalog:
    """Build the catalog from ``raw`` and write it as a table at ``path``.

    Rejected rows and their reasons go to a table beside it. ``mode`` is that of
    ``write_table``: an existing catalog stays as it is unless overwriting is asked.
    """
    if mode != "overwrite" and finished_versions(raw.sparkSession, path):
        raise FileExistsError(f"table already exists: {path}")
    build = CatalogBuild(raw, spec)
    write_table(build.catalog, path, mode)
    write_table(build.rejected, rejected_path(path), "overwrite")
    built = BuiltCatalog(path, build.model.vocabulary, build.model.ranges, raw, spec)
    build.unpersist()
    return built


def built_catalog(spark: SparkSession, folder: str, spec: FeatureSpec = DEFAULT_SPEC) -> BuiltCatalog:
    """The catalog of ``folder``'s film rows, built once per session and state of the files."""
    key = (spark.sparkContext.applicationId, input_state(spark, folder, "film_rows"), spec)
    if key not in _BUILT:
        path = scratch_path(spark, "catalog")
        _BUILT[key] = build_and_write(film_rows(spark, folder), path, spec)
    return _BUILT[key]


def catalog(spark: SparkSession, folder: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """The processed catalog table for ``folder``."""
    return built_catalog(spark, folder, spec).table(spark)


_INDEXES: dict = {}


def title_index(spark: SparkSession, folder: str) -> TitleIndex:
    """The title index of ``folder``'s catalog, built and checkpointed once per session."""
    key = (spark.sparkContext.applicationId, input_state(spark, folder, "film_rows"))
    if key not in _INDEXES:
        _INDEXES[key] = TitleIndex(catalog(spark, folder)).materialize()
    return _INDEXES[key]
