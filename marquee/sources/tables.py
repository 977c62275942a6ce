"""Input tables and versioned Parquet output tables.

Output tables are folders of versions. Each write goes to a new version
subfolder; Spark's commit protocol marks a finished version with ``_SUCCESS``,
and readers open the newest finished version. An overwrite therefore never
hides the previous table while the new one is being written, and a stopped
write leaves no visible rows behind. Older versions stay on disk for the
operator to expire.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def input_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the input ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: str, batch_size: int | None = None
) -> DataFrame:
    """Read the Parquet table ``name`` as a stream.

    A micro-batch takes one file or, with ``batch_size``, as many as have
    that number of bytes together and at least one. The table may be one file or a folder of
    part files, and ``name`` may be a glob over several files. A table that does
    not exist is an error.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    fs, hpath = _fs(spark, path)
    found = fs.globStatus(hpath)
    if not found:
        raise FileNotFoundError(path)
    limit = ("maxBytesPerTrigger", batch_size) if batch_size else ("maxFilesPerTrigger", 1)
    reader = spark.readStream.schema(schema).option(*limit)
    if found[0].isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def input_state(spark: SparkSession, folder: str, name: str) -> tuple:
    """The files of an input table with their sizes and times; it changes when the table does."""
    fs, hpath = _fs(spark, f"{folder.rstrip('/')}/{name}.parquet")
    return tuple(sorted((str(f.getPath()), f.getLen(), f.getModificationTime()) for f in fs.listStatus(hpath)))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def finished_versions(spark: SparkSession, path: str) -> list[str]:
    """Version folders of a table that hold a ``_SUCCESS`` marker, oldest first."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                names.append(name)
    return sorted(names)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a new version of the table at ``path``; return the version path.

    ``mode`` is ``errorifexists`` (fail when the table already has a version)
    or ``overwrite`` (the new version replaces the old one for readers once it
    is complete).
    """
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    spark = df.sparkSession
    if mode != "overwrite" and finished_versions(spark, path):
        raise FileExistsError(f"table already exists: {path}")
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime()) + f"{time.time_ns() % 10**9:09d}"
    version = f"{path.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Open the newest finished version of the table at ``path``."""
    versions = finished_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}")
