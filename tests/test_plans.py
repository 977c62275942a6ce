"""Physical plans keep the work in the JVM, push filters to the scan and use top-k."""


import pytest

from marquee.operators.catalog import CatalogBuild
from marquee.operators.recommend import recommend
from marquee.session import scratch_path
from marquee.sources.tables import read_table, write_table


@pytest.fixture(scope="module")
def written_catalog(spark, golden_raw):
    path = scratch_path(spark, "plan-catalog")
    write_table(CatalogBuild(golden_raw).catalog, path)
    return read_table(spark, path)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommend_is_native_top_k_with_pushed_seed_filter(written_catalog):
    plan = _plan(recommend(written_catalog, "Amber Road"))
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan
    assert "EqualTo(title,Amber Road)" in plan
    assert "CartesianProduct" not in plan


def test_projection_reaches_the_scan(spark, written_catalog):
    plan = _plan(written_catalog.select("id", "title").where("title = 'Blue Hour'"))
    assert "ReadSchema: struct<id:string,title:string>" in plan
