import os

from marquee.operators.catalog import CatalogBuild
from marquee.sources.batches import finished_batches
from marquee.sources.tables import input_table
from marquee.streaming import requests as rq


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_small_request_files_are_answered_together(spark, golden_raw, tmp_path):
    cat = CatalogBuild(golden_raw).catalog.cache()
    folder, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")

    def arrive(first):
        # Made-up requests; each file repeats one request of the file before.
        for file in range(first, first + 4):
            rows = spark.createDataFrame([(file, "amber"), (file + 1, "amber")], rq.SEARCH_SCHEMA)
            rows.coalesce(1).write.mode("append").parquet(f"{folder}/search_requests.parquet")

    for run in (1, 2):
        arrive(4 * run)
        answers = rq.run_autocomplete_stream(spark, folder, cat, out, cp)
        assert answers.count() == 3 * (4 * run + 1)
        assert len(finished_batches(spark, out)) == run


def test_recommendation_export_keeps_order_and_empty_lists(spark, data_dir):
    from marquee.plans.recommend import export_recommendations_json, recommend_batch

    folder = os.path.join(data_dir, "sf0.001")
    exported = {r.request_id: r.recommendations for r in export_recommendations_json(spark, folder).collect()}
    batch = {}
    for r in recommend_batch(spark, folder).collect():
        batch.setdefault(r.request_id, []).append((r.rank, r.id, r.euclidean_distance))
    requests = input_table(spark, folder, "rec_requests").select("request_id").distinct().count()
    assert len(exported) == requests
    for rid, recs in exported.items():
        expected = sorted(batch.get(rid, []))
        assert [(x.rank, x.id, x.euclidean_distance) for x in recs] == expected
        assert [x.is_seed for x in recs] == [x.rank == 1 for x in recs]
