"""Removing lines that repeat across documents.

A line's key is the line without white space at its ends and with A-Z lower-
cased. Keys of some length that occur in several documents are boilerplate:
they stay in the document with the smallest id and leave all others.

Documents come in batches of rising ids. The keys met so far lie in sorted
runs, tables bucketed and sorted by key digest. A batch is anti-joined with
every run, bucket by bucket and without moving the runs; the keys that remain
are new, belong to the batch, and become a run of their own. When a level has
gathered a few runs they are merged into one run of the next level, so the
number of runs grows with the logarithm of the number of batches.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import ASCII_SPACE, ascii_lower, documents, store, without
from marquee.llm.fingerprints import let
from marquee.session import scratch_path


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


class SortedRuns:
    """The line keys of all batches so far, each with the document that owns it."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark = spark
        self.fanout = fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, keys: DataFrame, level: int) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        path = scratch_path(self.spark, name)
        writer = keys.repartition(self.buckets, "key").write.format("parquet").option("path", path)
        writer.bucketBy(self.buckets, "key").sortBy("key").saveAsTable(name)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        return path

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of ``key, owner``; return its keys not seen before, with their owner."""
        fresh = lines.groupBy("key").agg(F.min("owner").alias("owner"))
        for name in (name for level in self.levels for name in level):
            fresh = fresh.join(self.spark.table(name), "key", "left_anti")
        path = self._write(fresh, 0)
        for level, names in enumerate(self.levels):
            if len(names) >= self.fanout:
                merged = reduce(DataFrame.unionByName, [self.spark.table(name) for name in names])
                self.levels[level] = []
                self._write(merged, level + 1)
                self._forget(names)
        return self.spark.read.schema(fresh.schema).parquet(path)

    def _forget(self, names: list[str]) -> None:
        """Drop the catalog entries; the files stay in the work folder."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        for names in self.levels:
            self._forget(names)
        self.levels = [[]]


def batch_number(docs: DataFrame, batches: int) -> Column:
    """Split the ids into ranges of about equal row counts; rows without an id come last."""
    shares = [number / batches for number in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] if shares else []
    number = reduce(lambda total, bound: total + (F.col("doc_id") > bound).cast("int"), bounds or [], F.lit(0))
    return F.coalesce(number, F.lit(batches - 1))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 5, fanout: int = 3) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before removal; a null or empty text is one
    empty line and comes back empty. Lines whose key is shorter than
    ``min_chars`` always stay. Rows with the same id are one document, and so
    are all rows without an id, which counts as larger than any other. Input
    columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    docs = without(docs, "n_lines", "n_dropped").withColumn("text", F.coalesce("text", F.lit("")))
    version = F.xxhash64("text")
    # The text is hashed before it is taken apart, once and not for every line.
    parts = docs.select("doc_id", "text", version.alias("_version")).select(
        "doc_id", "_version", F.posexplode(F.split("text", "\n")).alias("_position", "_line")
    ).withColumn("_line", line_key(F.col("_line")))
    owner = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    lines = store(
        parts.where(F.char_length("_line") >= min_chars).select(
            F.unhex(F.md5("_line")).alias("key"),
            owner.alias("owner"),
            "_version",
            "_position",
            batch_number(docs, batches).alias("_batch"),
        ),
        "line-keys",
    )
    runs = SortedRuns(docs.sparkSession, fanout)
    repeats = []
    for number in range(batches):
        batch = lines.where(F.col("_batch") == number)
        firsts = runs.add(batch.select("key", "owner")).withColumnRenamed("owner", "_first")
        # A key that is not new, or new but first in another document of the batch.
        again = batch.join(firsts, "key", "left").where(~F.col("owner").eqNullSafe(F.col("_first")))
        repeats.append(again.select("owner.doc_id", "_version", "_position"))
    # The new columns' names are free until the end, so no input column can clash with them.
    dropped = (
        reduce(DataFrame.unionByName, repeats)
        .groupBy(F.struct("doc_id", F.col("_version").alias("version")).alias("n_lines"))
        .agg(F.collect_set("_position").alias("n_dropped"))
    )
    runs.close()

    own = F.struct("doc_id", version.alias("version"))
    marked = docs.join(dropped, own == F.col("n_lines"), "left")

    def cleaned(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("n_dropped"))
        return F.array_join(F.transform(kept, lambda position: F.get(lines, position)), "\n")

    lines = F.split("text", "\n")
    return marked.select(
        *[F.when(F.col("n_dropped").isNull(), F.col("text")).otherwise(let(lines, cleaned)).alias(name) if name == "text" else name for name in docs.columns],
        F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("n_dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's line count, lines dropped and a digest of the text that is left."""
    cleaned = drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
