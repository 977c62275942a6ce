"""Recommendations from several films at once: the nearest films to any of them.

Each seed's nearest films are a ranked list, and a client's result is the merge of
the lists of their seeds. Short lists are enough for most clients: whatever a list
leaves out is farther away than its last entry, so once the merge has as many films
as asked for, none of them behind the nearest such end, no film left out can belong
to it. Only for clients for whom that fails, because many of the listed films are seeds
of theirs, are there longer lists, and only of the seeds whose lists end too early.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import integer_order_key
from marquee.operators.joins import spread_join
from marquee.operators.recommend import neighbor_table
from marquee.session import work_dir

SPARE = 4
GROWTH = 4


def merged_recommendations(catalog: DataFrame, seeds: DataFrame, k: int = 8) -> DataFrame:
    """``client_id, rank, id, euclidean_distance, seed_id``: each client's ``k`` nearest films that are no seed of theirs.

    ``seeds`` has ``client_id, seed_id`` with ids of the catalog; repeated rows
    count once. A film's distance is that to the nearest of the client's seeds,
    the first of them in id order if several are equally near. Films are ordered
    by distance as a 32-bit float, then id.
    """
    work_dir(catalog.sparkSession)
    open_, films = seeds.distinct().checkpoint(), catalog.count()
    wanted, lists, length, done = open_.select("seed_id").distinct(), None, k + SPARE, []
    while not open_.isEmpty():
        vectors = catalog.join(wanted.withColumnRenamed("seed_id", "id"), "id", "left_semi").select(F.col("id").alias("seed"), "features")
        # The end of a list that leaves films out; a film beyond it may be nearer than the last one merged.
        longer = neighbor_table(vectors, catalog, length + 1).where("rank > 1").select(
            F.col("seed").alias("seed_id"),
            (F.col("rank") == length + 1).alias("is_end"),
            F.struct(F.col("distance").cast("float").alias("distance"), integer_order_key("id").alias("film")).alias("place"),
        )
        lists = (longer if lists is None else lists.join(wanted, "seed_id", "left_anti").unionByName(longer)).checkpoint()
        own = open_.select("client_id", F.col("seed_id").alias("id"))
        met = spread_join(open_, lists.select("seed_id", "place"), "seed_id", "client_id")
        met = met.withColumn("id", F.col("place.film.text")).join(own, ["client_id", "id"], "left_anti")
        nearest = F.min(F.struct("place", integer_order_key("seed_id").alias("seed")))
        films_met = met.groupBy("client_id", "id").agg(nearest.alias("best"))
        ranks = Window.partitionBy("client_id").orderBy("best.place")
        # Read twice below, and far smaller than what it is made of.
        ranked = films_met.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k).checkpoint()
        ends = spread_join(open_, lists.where("is_end").select("seed_id", F.col("place").alias("end")), "seed_id", "client_id")
        last = ranked.where(F.col("rank") == k).select("client_id", F.col("best.place").alias("last"))
        early = ends.join(last, "client_id", "left").where("last IS NULL OR last > end").select("client_id", "seed_id").checkpoint()
        unsure = early.select("client_id").distinct()
        done.append(ranked.join(unsure, "client_id", "left_anti"))
        open_ = open_.join(unsure, "client_id", "left_semi").checkpoint()
        wanted = early.select("seed_id").distinct()
        length = min(length * GROWTH, films)
    empty = seeds.sparkSession.createDataFrame([], "client_id bigint, rank int, id string, euclidean_distance float, seed_id string")
    results = [
        rows.select(
            "client_id", "rank", "id", F.col("best.place.distance").alias("euclidean_distance"), F.col("best.seed.text").alias("seed_id")
        )
        for rows in done
    ]
    return reduce(DataFrame.unionByName, results, empty)
