"""Debouncing the search-box keystroke log into typing bursts.

A burst is a maximal run of one client's events, ordered by ``ts`` then
``event_id``, in which each event follows the previous one by at most the gap
(exactly the gap stays in the burst). A debounced client sends the value of
the last event of each burst.

The batch form splits every client's timeline into fixed time chunks so that
a very active client is spread over many tasks: bursts are found inside each
(client, chunk) partition, and only the first and last burst of each chunk,
which may continue across a chunk edge, are stitched together in a second,
much smaller pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_dir

DEFAULT_GAP_MS = 300
DEFAULT_CHUNK_MS = 3_600_000


def _micros(ts):
    return F.unix_micros(ts)


def debounce(
    events: DataFrame,
    gap_ms: int = DEFAULT_GAP_MS,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """``client_id, ts, query, events``: one row per burst of ``events``.

    ``events`` holds ``event_id, client_id, ts, query``; repeated deliveries of
    an event id (identical rows) count once. ``chunk_ms`` must exceed ``gap_ms``.

    One shuffle places each (client, chunk) in one partition, sorted by time;
    repeated deliveries are then adjacent and are skipped there, bursts are
    numbered by a running sum of burst starts, and the per-burst aggregate
    reuses that partitioning. Only edge bursts take a second, small shuffle.
    """
    if chunk_ms <= gap_ms:
        raise ValueError("chunk_ms must exceed gap_ms")
    gap_us = gap_ms * 1000
    rows = events.select(
        "event_id",
        "client_id",
        "query",
        _micros(F.col("ts")).alias("us"),
    ).withColumn("chunk", F.floor(F.col("us") / F.lit(chunk_ms * 1000)))
    part = Window.partitionBy("client_id", "chunk")
    in_chunk = part.orderBy("us", "event_id")
    repeat = F.coalesce(F.lag("event_id").over(in_chunk) == F.col("event_id"), F.lit(False))
    starts = F.coalesce(F.col("us") - F.lag("us").over(in_chunk) > gap_us, F.lit(True)).cast("int")
    numbered = (
        rows.withColumn("repeat", repeat)
        .withColumn("start", starts)
        .withColumn("burst", F.sum("start").over(in_chunk))
        .withColumn("n_bursts", F.sum("start").over(part))
    )
    last_key = F.struct("us", "event_id")
    parts = numbered.groupBy("client_id", "chunk", "burst").agg(
        F.max("n_bursts").alias("n_bursts"),
        F.max(last_key).alias("last_key"),
        F.max_by("query", last_key).alias("query"),
        F.count(F.when(~F.col("repeat"), 1)).alias("events"),
        F.min("us").alias("first_us"),
        F.max("us").alias("last_us"),
    )
    # Both the inner bursts and the edge stitching read the per-burst rows:
    # checkpoint them to the shared folder so the keystrokes are sorted once.
    work_dir(events.sparkSession)
    parts = parts.checkpoint()
    edge = (F.col("burst") == 1) | (F.col("burst") == F.col("n_bursts"))
    inner = parts.where(~edge)
    # Stitch edge bursts: two per chunk at most, ordered in time per client.
    edges = parts.where(edge)
    by_time = Window.partitionBy("client_id").orderBy("first_us", "chunk", "burst")
    new_island = F.coalesce(F.col("first_us") - F.lag("last_us").over(by_time) > gap_us, F.lit(True))
    islands = edges.withColumn("island", F.sum(new_island.cast("int")).over(by_time))
    stitched = islands.groupBy("client_id", "island").agg(
        F.max("last_key").alias("last_key"),
        F.max_by("query", F.col("last_key")).alias("query"),
        F.sum("events").alias("events"),
    )
    cols = [
        "client_id",
        F.timestamp_micros(F.col("last_key")["us"]).alias("ts"),
        "query",
        F.col("events").cast("bigint").alias("events"),
    ]
    return inner.select(*cols).unionByName(stitched.select(*cols))
