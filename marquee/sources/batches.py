"""Idempotent micro-batch output for ``foreachBatch`` sinks.

Every attempt at a micro-batch writes a new folder named after the batch id;
Spark's commit marks a finished folder with ``_SUCCESS``. A replayed batch
produces the same rows, so readers take exactly one finished folder per batch
id and ignore unfinished attempts. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.tables import _fs


def write_batch(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write ``df`` as an attempt at the micro-batch; return the new folder."""
    path = f"{folder.rstrip('/')}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def finished_batches(spark: SparkSession, folder: str) -> list[str]:
    """One finished attempt folder per batch id, in batch order."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    chosen: dict[str, str] = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch-")):
            continue
        if not fs.exists(status.getPath().suffix("/_SUCCESS")):
            continue
        batch = name.split("-")[1]
        chosen[batch] = min(chosen.get(batch, name), name)
    return [f"{folder.rstrip('/')}/{chosen[b]}" for b in sorted(chosen)]


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows written by finished micro-batches (an empty frame before the first)."""
    paths = finished_batches(spark, folder)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
