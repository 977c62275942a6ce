"""The written catalog tables against the reference SQL, with features exploded."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from marquee.plans import catalog as catalog_jobs
from marquee.plans import reference_sql as sql
from marquee.spec import DISPLAY_COLUMNS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _duck(folder, merged=False):
    con = duckdb.connect()
    raw = "raw_rows" if merged else "film_rows"
    con.execute(f"CREATE VIEW {raw} AS SELECT * FROM '{folder}/film_rows.parquet'")
    con.execute(f"CREATE VIEW film_updates AS SELECT * FROM '{folder}/film_updates.parquet'")
    if merged:
        con.execute("CREATE VIEW film_rows AS " + sql.MERGE_CATALOG_SNAPSHOT_SQL.replace("film_rows", "raw_rows"))
    return con


def _rows(rel):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rel), key=repr)


def _check(table, con, features_sql):
    display = table.select(*DISPLAY_COLUMNS).collect()
    assert _rows(display) == _rows(con.execute(sql.CATALOG_DISPLAY_SQL).fetchall())
    cells = table.select("id", F.explode("features").alias("idx", "value")).collect()
    assert _rows(cells) == _rows(con.execute(features_sql).fetchall())


def test_build_catalog(spark, folder):
    _check(catalog_jobs.build_catalog(spark, folder), _duck(folder), sql.CATALOG_FEATURES_SQL)


def test_build_catalog_trimmed(spark, folder):
    _check(catalog_jobs.build_catalog_trimmed(spark, folder), _duck(folder), sql.TRIMMED_CATALOG_FEATURES_SQL)


def test_refresh_catalog(spark, folder):
    _check(catalog_jobs.refresh_catalog(spark, folder), _duck(folder, merged=True), sql.CATALOG_FEATURES_SQL)
