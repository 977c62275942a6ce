"""Films that the same clients ask for: recommendations from behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import integer_order_key
from marquee.operators.joins import spread_join


def asked_together(asked: DataFrame, k: int = 8) -> DataFrame:
    """``seed_id, rank, id, clients, likeness``: the ``k`` films most like each film by who asks for them.

    ``asked`` has ``client_id, seed_id``; repeated rows count once. ``clients`` ask
    for both films, and ``likeness`` is their share of the clients who ask for
    either. Each pair of films is counted once, where its ids are in order, and
    the films of a very active client are dealt out to several tasks.
    """
    asked = asked.select("client_id", "seed_id").distinct().checkpoint()
    sizes = asked.groupBy("seed_id").agg(F.count(F.lit(1)).alias("size"))
    other = asked.select("client_id", F.col("seed_id").alias("id"))
    pairs = spread_join(asked, other, "client_id", "seed_id").where("seed_id < id")
    both = pairs.groupBy("seed_id", "id").agg(F.count(F.lit(1)).alias("clients"))
    sized = both.join(sizes, "seed_id").join(sizes.toDF("id", "other_size"), "id")
    likeness = F.col("clients") / (F.col("size") + F.col("other_size") - F.col("clients"))
    ways = F.array(F.struct("seed_id", "id"), F.struct(F.col("id").alias("seed_id"), F.col("seed_id").alias("id")))
    directed = sized.select("clients", likeness.alias("likeness"), F.inline(ways))
    order = Window.partitionBy("seed_id").orderBy(F.desc("likeness"), integer_order_key("id"))
    ranked = directed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("seed_id", "rank", "id", "clients", "likeness")
