"""Exact deduplication as a stateful stream.

Documents are equal when their texts are identical after lower-casing A-Z.
Each row is first reduced to a digest of that text, its id and where its
content lies (file and row number). A stream then keeps one entry per digest
for good, in a state store on disk: the row that stays and its location. New
documents can therefore arrive at any time and meet all earlier ones.

A digest seen more than once is only a hit. The texts behind all hits are read
again and compared in full before any row counts as a copy; texts that merely
share a digest are told apart by that comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import ascii_lower, documents, store
from marquee.session import scratch_path
from marquee.sources.batches import read_batches, write_batch

# State on disk, without reserving megabytes ahead for every partition's files.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
PLACE = ["_file", "_row"]


def normal_text(text: Column) -> Column:
    """The text that decides equality; null counts as empty."""
    return ascii_lower(F.coalesce(text, F.lit("")))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def located(docs: DataFrame) -> DataFrame:
    """``docs`` with the file and row each document was read from."""
    source = docs.metadataColumn("_metadata")
    return docs.select("*", source["file_path"].alias("_file"), source["row_index"].alias("_row"))


def keepers(rows: DataFrame, state: str, output: str, batch_files: int = 1000) -> DataFrame:
    """The row that stays for each digest, from a stream over the stored table ``rows``.

    ``rows`` holds ``digest`` and ``entry`` (id first, then location); the
    largest entry stays. ``state`` keeps the stream's progress and its entries:
    calling again with the same folders reads only files that are new.
    """
    spark = rows.sparkSession
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", batch_files)
    entries = (
        stream.parquet(rows.inputFiles()[0].rsplit("/", 1)[0])
        .groupBy("digest")
        .agg(F.max("entry").alias("keeper"), F.count(F.lit(1)).alias("rows"))
    )
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            entries.writeStream.outputMode("update")
            .foreachBatch(lambda batch, number: write_batch(batch, output, number))
            .option("checkpointLocation", state)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    updates = read_batches(spark, output, entries.schema)
    return updates.groupBy("digest").agg(F.max("keeper").alias("keeper"), F.max("rows").alias("rows"))


def copies(docs: DataFrame, digest=sha256, batch_files: int = 1000) -> DataFrame:
    """One row per document: ``doc_id``, ``digest``, ``keeper``, ``group_size`` and its location.

    ``docs`` must come straight from Parquet files. The row with the largest id
    stays (of repeated ids the last in file order; null ids only if the whole
    group has none), and ``keeper`` holds its id and location. Null and empty
    texts are one text; an empty table gives an empty result; other columns are
    never read.
    """
    spark = docs.sparkSession
    placed = located(docs.select("doc_id", "text"))
    entry = F.struct("doc_id", *PLACE)
    rows = store(placed.select(digest(normal_text(F.col("text"))).alias("digest"), entry.alias("entry")), "digests")
    if rows.isEmpty():
        return rows.select(
            "entry.*", "digest", F.col("entry").alias("keeper"), F.lit(1).cast("bigint").alias("group_size")
        )
    latest = store(keepers(rows, scratch_path(spark, "dedup-state"), scratch_path(spark, "dedup-out"), batch_files), "keepers")

    # Read the texts behind every digest that was hit, and compare them whole.
    hits = rows.join(latest.where("rows > 1").select("digest"), "digest").select("digest", "entry.*")
    texts = placed.select(*PLACE, "text").join(hits, PLACE)
    same = texts.groupBy("digest", normal_text(F.col("text")).alias("normal")).agg(
        F.max(entry).alias("keeper"), F.count(F.lit(1)).alias("group_size")
    )
    compared = store(
        same.groupBy("digest").agg(
            F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size"), F.count(F.lit(1)).alias("texts")
        ),
        "compared",
    )
    single = latest.where("rows = 1").select("digest", "keeper", F.col("rows").alias("group_size"))
    groups = single.unionByName(compared.where("texts = 1").drop("texts"))
    columns = ["entry.*", "digest", "keeper", "group_size"]
    result = rows.join(groups, "digest").select(*columns)
    shared = compared.where("texts > 1").select("digest")
    if shared.isEmpty():
        return result
    # Different texts share a digest: tell their rows apart by the text itself.
    parted = texts.join(shared, "digest").withColumn("normal", normal_text(F.col("text")))
    by_text = parted.groupBy("digest", "normal").agg(
        F.max(entry).alias("keeper"), F.count(F.lit(1)).alias("group_size")
    )
    told = parted.withColumn("entry", entry).join(by_text, ["digest", "normal"]).select(*columns)
    return result.unionByName(told)


def is_kept() -> Column:
    """Whether a row of ``copies`` is the one that stays."""
    return (F.col("_file") == F.col("keeper._file")) & (F.col("_row") == F.col("keeper._row"))


def distinct_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` without the copies; all columns stay as they are."""
    dropped = copies(docs, **settings).where(~is_kept()).select(*PLACE)
    return located(docs).join(dropped, PLACE, "left_anti").select(*docs.columns)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, and how many documents hold that text."""
    return copies(documents(spark, folder)).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        is_kept().alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
