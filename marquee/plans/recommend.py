"""Recommendation jobs over the processed catalog and tables of requests.

Request tables hold retries as repeated rows; every job answers each
distinct ``request_id`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.cards import rating_label, star_counts
from marquee.functions.parsing import integer_order_key
from marquee.operators.catalog import model_rows
from marquee.operators.cleaning import CatalogSplit
from marquee.operators.features import apply_model, feature_maps
from marquee.operators.joins import spread_join
from marquee.operators.recommend import (
    distances_to_seed,
    neighbor_table,
    recommend,
    seed_row_by_id,
    self_neighbor_table,
    title_films,
    title_results,
    title_seeds,
)
from marquee.operators.snapshots import merge_snapshots
from marquee.plans.common import build_and_write, built_catalog, catalog, film_rows
from marquee.session import scratch_path
from marquee.sources.json_lines import read_json_lines, write_json_lines
from marquee.sources.tables import input_table, read_table, write_table
from marquee.spec import DISPLAY_COLUMNS

RESULT_STRUCT = (
    "struct<rank:int,is_seed:boolean,id:string,title:string,vote_average:float,"
    "release_date:string,runtime:int,overview:string,poster_path:string,genres:string,"
    "euclidean_distance:float>"
)


def rec_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct recommendation requests: ``request_id, client_id, ts, title``."""
    return input_table(spark, folder, "rec_requests").dropDuplicates(["request_id"])


def popular_title(spark: SparkSession, folder: str) -> str | None:
    """The most requested title that has a seed: the default single request."""
    seeds = title_seeds(catalog(spark, folder))
    top = (
        rec_requests(spark, folder)
        .join(seeds, "title")
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "title")
        .limit(1)
        .first()
    )
    return top["title"] if top else None


def recommend_title(spark: SparkSession, folder: str, title: str | None = None) -> DataFrame:
    """The seed of ``title`` and its eight nearest catalog films with display fields."""
    title = popular_title(spark, folder) if title is None else title
    return recommend(catalog(spark, folder), title)


def recommend_by_id(spark: SparkSession, folder: str, seed_id: str | None = None) -> DataFrame:
    """Like ``recommend_title`` but seeded by a catalog id.

    By default the seed is the last-ranked film of the most requested
    ambiguous title, one that a request by title can never reach.
    """
    cat = catalog(spark, folder)
    if seed_id is None:
        seed_id = _unreachable_film(spark, folder)
    return recommend(cat, None, seed=seed_row_by_id(cat, seed_id))


def _unreachable_film(spark: SparkSession, folder: str) -> str | None:
    cat = catalog(spark, folder)
    shared = title_seeds(cat).where(F.col("films") >= 2).select("title")
    asked = rec_requests(spark, folder).groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    row = (
        cat.join(shared, "title")
        .join(asked, "title", "left")
        .orderBy(F.desc_nulls_last("n"), "title", integer_order_key("id").desc())
        .select("id")
        .first()
    )
    return row["id"] if row else None


def distance_to_seed(spark: SparkSession, folder: str, title: str | None = None) -> DataFrame:
    """Every catalog film's distance to the seed of ``title``."""
    title = popular_title(spark, folder) if title is None else title
    return distances_to_seed(catalog(spark, folder), title).select("id", "euclidean_distance")


def seed_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The seed id of every distinct recommendation request (null without one)."""
    seeds = title_seeds(catalog(spark, folder)).select("title", "seed_id")
    return spread_join(rec_requests(spark, folder), seeds, "title", "request_id", "left").select("request_id", "seed_id")


def classify_rec_requests(spark: SparkSession, folder: str) -> DataFrame:
    """``ok``, ``empty`` or ``not_found`` for every distinct recommendation request."""
    seeds = title_seeds(catalog(spark, folder)).select("title", "seed_id")
    req = rec_requests(spark, folder)
    status = (
        F.when(F.col("title").isNull() | (F.col("title") == ""), "empty")
        .when(F.col("seed_id").isNull(), "not_found")
        .otherwise("ok")
    )
    return spread_join(req, seeds, "title", "request_id", "left").select("request_id", status.alias("status"))


def _batch(spark: SparkSession, folder: str) -> DataFrame:
    cat = catalog(spark, folder)
    seeds = title_seeds(cat).select("title", "seed_id")
    asked = spread_join(rec_requests(spark, folder), seeds, "title", "request_id").select("request_id", "seed_id")
    return title_results(cat, asked).select("request_id", "rank", "id", "euclidean_distance")


def recommend_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Nine ranked results for every distinct request whose title has a seed."""
    return _batch(spark, folder)


def _with_display(results: DataFrame, cat: DataFrame) -> DataFrame:
    display = cat.select(*DISPLAY_COLUMNS)
    return results.join(display, "id").select(
        "request_id",
        "rank",
        (F.col("rank") == 1).alias("is_seed"),
        *DISPLAY_COLUMNS,
        "euclidean_distance",
    )


def result_cards(spark: SparkSession, folder: str, base_url: str = "/images/") -> DataFrame:
    """Display-ready recommendation cards: poster link, labels and rating stars."""
    cat = catalog(spark, folder)
    rows = _with_display(_batch(spark, folder), cat)
    full, half, empty = star_counts(F.col("vote_average"))
    return rows.select(
        "request_id",
        "rank",
        "id",
        "title",
        "release_date",
        "genres",
        F.concat(F.lit(base_url), F.col("poster_path")).alias("poster_url"),
        F.concat(F.col("runtime").cast("string"), F.lit(" min")).alias("runtime_label"),
        rating_label(F.col("vote_average")).alias("rating_label"),
        full.alias("full_stars"),
        half.alias("half_stars"),
        empty.alias("empty_stars"),
    )


def export_recommendations_json(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON line per distinct request with its ordered recommendations."""
    cat = catalog(spark, folder)
    rows = _with_display(_batch(spark, folder), cat)
    lists = rows.groupBy("request_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "rank", "is_seed", *DISPLAY_COLUMNS, "euclidean_distance"
                )
            )
        ).alias("recommendations")
    )
    empty = F.array().cast(f"array<{RESULT_STRUCT}>")
    out = (
        rec_requests(spark, folder)
        .select("request_id")
        .join(lists, "request_id", "left")
        .select("request_id", F.coalesce("recommendations", empty).alias("recommendations"))
    )
    path = scratch_path(spark, "recommendations-json")
    write_json_lines(out, path)
    return read_json_lines(spark, path, f"request_id bigint, recommendations array<{RESULT_STRUCT}>")


def item_similarity_table(spark: SparkSession, folder: str) -> DataFrame:
    """The nine nearest catalog films of every catalog film, written as a table."""
    cat = catalog(spark, folder)
    table = self_neighbor_table(cat).select(
        F.col("seed").alias("seed_id"),
        "rank",
        "id",
        F.col("distance").cast("float").alias("euclidean_distance"),
    )
    path = scratch_path(spark, "item-similarity")
    write_table(table, path)
    return read_table(spark, path)


def ambiguous_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog titles held by several films, with the seed a request would use."""
    return (
        title_films(catalog(spark, folder)).where(F.col("films") >= 2)
        .select("title", F.col("films").cast("bigint"), "seed_id")
    )


def recommendation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Results whose rank would change with a refreshed catalog, for every requested title.

    The stored catalog is only read; the refreshed one is written elsewhere.
    """
    merged = merge_snapshots(film_rows(spark, folder), input_table(spark, folder, "film_updates"))
    new = build_and_write(merged, scratch_path(spark, "catalog-refreshed")).table(spark)
    titles = rec_requests(spark, folder).where("title <> ''").groupBy("title").agg(F.count(F.lit(1)).alias("requests"))

    def ranks(cat: DataFrame, name: str) -> DataFrame:
        asked = titles.join(title_seeds(cat), "title").select(F.col("title").alias("request_id"), "seed_id")
        return title_results(cat, asked).select(F.col("request_id").alias("title"), "id", F.col("rank").alias(name))

    both = ranks(catalog(spark, folder), "old_rank").join(ranks(new, "new_rank"), ["title", "id"], "full")
    changed = both.where(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
    return changed.join(titles, "title").select("title", "id", "old_rank", "new_rank", "requests")


def _new_film_rows(spark: SparkSession, folder: str) -> DataFrame:
    updates = input_table(spark, folder, "film_updates")
    known = film_rows(spark, folder).select("id")
    fresh = updates.join(known, "id", "left_anti")
    return CatalogSplit(fresh).rows


def transform_new_films(spark: SparkSession, folder: str) -> DataFrame:
    """Feature cells of films only in later snapshots, with the current model."""
    built = built_catalog(spark, folder)
    rows = model_rows(_new_film_rows(spark, folder), built.spec)
    return apply_model(rows, built.vocabulary, built.ranges, built.spec)


def new_film_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The eight nearest catalog films of every film only in later snapshots."""
    built = built_catalog(spark, folder)
    new_rows = _new_film_rows(spark, folder)
    cells = apply_model(model_rows(new_rows, built.spec), built.vocabulary, built.ranges, built.spec)
    maps = feature_maps(cells)
    empty = F.create_map().cast("map<int,double>")
    seeds = new_rows.select("id").join(maps, "id", "left").select(
        F.col("id").alias("seed"), F.coalesce("features", empty).alias("features")
    )
    found = neighbor_table(seeds, built.table(spark), k=8, include_seed=False)
    return found.select(
        F.col("seed").alias("new_id"),
        "rank",
        "id",
        F.col("distance").cast("float").alias("euclidean_distance"),
    )
