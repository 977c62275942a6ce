"""Small pieces the document jobs share: text columns and intermediate tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import scratch_path
from marquee.sources.tables import input_table

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return input_table(spark, folder, "documents")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return input_table(spark, folder, "labels")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that no other letter ever changes."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def without(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` without the columns an operator is about to add."""
    return docs.drop(*names)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs only its own tasks and nothing upstream is computed twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
