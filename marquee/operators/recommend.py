"""Seeds and nearest-neighbour recommendations over the processed catalog.

The seed of a title is the catalog row holding exactly that title (case,
spaces and Unicode form count) with the smallest id, ids compared as
integers with non-integer ids after them. Null or empty titles have none.
Results rank the seed first, then other rows by distance rounded to a 32-bit
float, then id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import integer_order_key
from marquee.functions.vectors import sparse_distance
from marquee.operators.joins import spread_join
from marquee.operators.neighbors import knn_join, knn_self_join, sparse_parts
from marquee.spec import DISPLAY_COLUMNS

K = 9


def title_films(catalog: DataFrame) -> DataFrame:
    """``title, seed_id, films`` for every catalog title that is not null."""
    return (
        catalog.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.min_by("id", integer_order_key("id")).alias("seed_id"),
            F.count(F.lit(1)).alias("films"),
        )
    )


def title_seeds(catalog: DataFrame) -> DataFrame:
    """``title_films`` of the titles that can be asked for; the empty one cannot."""
    return title_films(catalog).where(F.col("title") != "")


def title_results(catalog: DataFrame, asked: DataFrame) -> DataFrame:
    """The ranked results of every row of ``asked`` (``request_id``, ``seed_id``).

    Each distinct seed is scored once, however many requests name it.
    """
    wanted = asked.select(F.col("seed_id").alias("id")).distinct()
    vectors = catalog.join(wanted, "id", "left_semi").select(F.col("id").alias("seed"), "features")
    table = neighbor_table(vectors, catalog).withColumnRenamed("seed", "seed_id")
    return spread_join(asked, table, "seed_id", "request_id").withColumn(
        "euclidean_distance", F.col("distance").cast("float")
    )


def seed_row(catalog: DataFrame, title: str | None) -> DataFrame:
    """The one catalog row a title starts from (no row when it has none)."""
    if title is None or title == "":
        return catalog.limit(0)
    return catalog.where(F.col("title") == F.lit(title)).orderBy(integer_order_key("id")).limit(1)


def seed_row_by_id(catalog: DataFrame, seed_id: str | None) -> DataFrame:
    """The catalog row with id ``seed_id`` (no row when there is none)."""
    if seed_id is None:
        return catalog.limit(0)
    return catalog.where(F.col("id") == F.lit(seed_id)).limit(1)


def distances_to_seed(catalog: DataFrame, title: str | None, seed: DataFrame | None = None) -> DataFrame:
    """Every catalog row with its double distance to the seed of ``title``.

    The seed is a single row, broadcast to the scan of the catalog. Pass
    ``seed`` (a one-row catalog frame) to start from a chosen row instead.
    """
    seed = (seed if seed is not None else seed_row(catalog, title)).select(
        F.col("id").alias("seed_id"), F.col("features").alias("seed_features")
    )
    return catalog.crossJoin(F.broadcast(seed)).withColumn(
        "euclidean_distance", sparse_distance(F.col("features"), F.col("seed_features"))
    )


def recommend(catalog: DataFrame, title: str | None, k: int = K, seed: DataFrame | None = None) -> DataFrame:
    """The seed of ``title`` and its ``k - 1`` nearest catalog rows, ranked.

    With ``seed`` (see ``seed_row_by_id``) the results start from that row,
    which picks one film among several sharing a title.
    """
    scored = distances_to_seed(catalog, title, seed)
    is_seed = F.col("id") == F.col("seed_id")
    order = [
        F.col("is_seed").desc(),
        F.col("euclidean_distance").cast("float"),
        integer_order_key("id"),
    ]
    # Sort and limit fuse into one top-k; ranking its k rows is then local.
    top = scored.withColumn("is_seed", is_seed).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"),
        "is_seed",
        *DISPLAY_COLUMNS,
        F.col("euclidean_distance").cast("float"),
    )


def neighbor_table(seed_vectors: DataFrame, catalog: DataFrame, k: int = K, include_seed: bool = True) -> DataFrame:
    """Ranked nearest catalog rows for many seeds: ``seed, rank, id, distance``.

    ``seed_vectors`` holds ``seed, features``. With ``include_seed`` the seed is
    a catalog row: it takes rank 1 at distance 0 and ``k - 1`` others follow.
    Without it, the ``k`` nearest catalog rows are returned.
    """
    seeds = sparse_parts(seed_vectors, "seed", as_name="seed")
    cands = sparse_parts(catalog, "id")
    others = k - 1 if include_seed else k
    found = knn_join(seeds, cands, others, exclude_self=include_seed)
    if not include_seed:
        return found
    first = seed_vectors.select(
        "seed", F.lit(1).alias("rank"), F.col("seed").alias("id"), F.lit(0.0).alias("distance")
    )
    return first.unionByName(found.withColumn("rank", (F.col("rank") + 1).cast("int")))


def self_neighbor_table(catalog: DataFrame, k: int = K) -> DataFrame:
    """Every catalog row as a seed: rank 1 is itself, then its ``k - 1`` nearest.

    Uses the symmetric self-join, which sends each row half as often.
    """
    found = knn_self_join(sparse_parts(catalog, "id"), k - 1)
    first = catalog.select(
        F.col("id").alias("seed"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("distance")
    )
    return first.unionByName(found.withColumn("rank", (F.col("rank") + 1).cast("int")))
