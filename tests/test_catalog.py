from pyspark.sql import functions as F

from marquee.operators.catalog import CatalogBuild
from marquee.operators.cleaning import CatalogSplit, id_conflicts
from marquee.operators.recommend import recommend
from marquee.spec import TRIMMED_SPEC

from golden import GOLDEN, raw_frame


def test_golden_rows_survive(golden_raw):
    split = CatalogSplit(golden_raw)
    assert sorted(r.id for r in split.rows.collect()) == ["1", "2", "3", "4", "5", "6"]
    reasons = {r.id: r.reason for r in split.rejected.collect()}
    assert reasons == {
        "7": "bad_vote_average",
        "8": "bad_status",
        "9": "bad_release_year",
        "10": "bad_revenue",
        "11": "bad_runtime",
        "12": "bad_popularity",
        "13": "no_poster",
    }


def test_golden_features(golden_raw):
    build = CatalogBuild(golden_raw)
    vocab = {(r.block, r.token): r.idx for r in build.model.vocabulary.collect()}
    assert vocab[("language", "en")] == 0 and vocab[("language", "fr")] == 1
    assert vocab[("genre", " drama")] == 3 and vocab[("genre", "action")] == 4
    assert vocab[("numeric", "vote_average")] == 11 and len(vocab) == 16
    features = {r.id: dict(r.features) for r in build.catalog.collect()}
    assert features["1"] == {0: 1.0, 3: 1.0, 4: 1.0, 8: 1.0, 11: 1.0, 13: 0.25, 14: 0.5}
    assert features["4"] == {1: 1.0, 5: 1.0, 10: 1.0, 12: 1.0, 14: 0.5, 15: 0.5}
    for values in features.values():
        assert all(0.0 <= v <= 1.0 for v in values.values())


def test_golden_recommendation(golden_raw):
    cat = CatalogBuild(golden_raw).catalog.cache()
    rows = recommend(cat, "Amber Road").collect()
    assert [r.id for r in rows] == ["1", "6", "2", "3", "5", "4"]
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.is_seed for r in rows] == [True] + [False] * 5
    dist = [round(r.euclidean_distance, 5) for r in rows]
    assert dist == [0.0, 0.0, 0.79057, 2.0, 2.94281, 3.05164]
    assert recommend(cat, "amber road").count() == 0
    assert recommend(cat, "Unrated").count() == 0
    assert recommend(cat, None).count() == 0


def test_trimmed_tokens_join_swapped_genres(golden_raw):
    cat = CatalogBuild(golden_raw, TRIMMED_SPEC).catalog
    rows = recommend(cat, "Amber Road").collect()
    dist = {r.id: r.euclidean_distance for r in rows}
    assert dist["3"] == 0.0


def test_duplicate_ids_are_quarantined(spark):
    rows = list(GOLDEN[:3]) + [GOLDEN[0]] + [("2",) + GOLDEN[1][1:2] + ("6.5",) + GOLDEN[1][3:]]
    raw = raw_frame(spark, rows)
    split = CatalogSplit(raw)
    assert sorted(r.id for r in split.rows.collect()) == ["1", "3"]
    dup = [r for r in split.rejected.collect() if r.reason == "duplicate_id"]
    assert sorted(r.id for r in dup) == ["2", "2"]
    conflicts = {r.id: (r.lines, r.versions, r.eligible_versions) for r in id_conflicts(raw).collect()}
    assert conflicts == {"2": (2, 2, 2)}


def test_partitioning_does_not_change_features(golden_raw):
    a = {r.id: dict(r.features) for r in CatalogBuild(golden_raw).catalog.collect()}
    b = {r.id: dict(r.features) for r in CatalogBuild(golden_raw.repartition(5)).catalog.collect()}
    assert a == b
    assert F is not None


def test_seed_by_id_puts_that_row_first(golden_raw):
    from marquee.operators.recommend import seed_row_by_id

    cat = CatalogBuild(golden_raw).catalog.cache()
    rows = recommend(cat, None, seed=seed_row_by_id(cat, "6")).collect()
    assert [r.id for r in rows][:2] == ["6", "1"]
    assert rows[0].is_seed and rows[1].euclidean_distance == 0.0
    assert recommend(cat, None, seed=seed_row_by_id(cat, "404")).count() == 0
