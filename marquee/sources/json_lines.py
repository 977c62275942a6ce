"""JSON-lines response files: one object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines; nulls inside lists are kept, Unicode unescaped."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON lines back with an explicit schema."""
    return spark.read.schema(schema).json(path)
