"""As-of joins: each row with the last earlier event of the same owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_MS = 3_600_000


def last_before(rows: DataFrame, events: DataFrame, owner: str, time: str = "ts", chunk_ms: int = CHUNK_MS) -> DataFrame:
    """``rows`` plus ``event``: the owner's event with the greatest ``time`` that isn't later than the row's.

    ``event`` is a struct of all columns of ``events`` but the owner, and null
    when there is none, as it always is for a null owner or time. Of events at
    one time the one with the greatest other columns counts.

    Every owner's time is cut into chunks, which go to different tasks, so that an
    owner with very many events is no burden. What carries over from one chunk to
    later ones is a single event per chunk.
    """
    values = [name for name in events.columns if name not in (owner, time)]

    def placed(df: DataFrame, row, event) -> DataFrame:
        at = F.unix_micros(time)
        return df.select(
            F.col(owner).alias("owner"), F.floor(at / (chunk_ms * 1000)).alias("chunk"), at.alias("at"), row.alias("row"), event.alias("event")
        )

    event = F.struct(time, *values)
    row = F.struct(*rows.columns)
    known = placed(events.where(F.col(owner).isNotNull() & F.col(time).isNotNull()), F.lit(None), event)
    asked = placed(rows, row, F.lit(None))
    both = known.unionByName(asked)

    # At equal times events come first, as a null row does.
    so_far = Window.partitionBy("owner", "chunk").orderBy("at", F.col("row").isNotNull(), "event")
    inside = both.withColumn("event", F.last("event", ignorenulls=True).over(so_far)).where("row IS NOT NULL")
    earlier = Window.partitionBy("owner").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    newest = both.groupBy("owner", "chunk").agg(F.max("event").alias("newest"))
    carried = newest.select("owner", "chunk", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    found = inside.join(carried, ["owner", "chunk"], "left")
    return found.select("row.*", F.coalesce("event", "carried").alias("event"))
