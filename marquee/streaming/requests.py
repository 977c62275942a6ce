"""Answering request tables that arrive as streams.

Requests are de-duplicated by ``request_id`` in the checkpointed state, so a
retry in a later micro-batch is answered once; each micro-batch is answered
with the batch jobs and written idempotently by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.joins import spread_join
from marquee.operators.recommend import title_results, title_seeds
from marquee.operators.search import suggest
from marquee.sources.batches import read_batches, write_batch
from marquee.sources.tables import stream_table

SEARCH_SCHEMA = "request_id bigint, query string"
REC_SCHEMA = "request_id bigint, client_id bigint, ts timestamp, title string"
SUGGESTION_SCHEMA = "request_id bigint, rank int, title string"
RESULT_SCHEMA = "request_id bigint, rank int, id string, euclidean_distance float"
# Answering has a fixed cost per micro-batch, so small files are answered together.
BATCH_SIZE = 256 * 2**20


def request_stream(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return stream_table(spark, folder, table, schema, BATCH_SIZE).dropDuplicates(["request_id"])


def _run(stream: DataFrame, answer, output: str, checkpoint: str) -> None:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Answering reads the requests more than once.
        batch = batch.persist()
        write_batch(answer(batch), output, batch_id)
        batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_autocomplete_stream(spark: SparkSession, folder: str, catalog, output: str, checkpoint: str) -> DataFrame:
    """Answer the search-request stream; return every suggestion written so far.

    ``catalog`` is the processed catalog or, better, a materialized
    ``TitleIndex`` of it, so micro-batches do not rebuild the index.
    """
    stream = request_stream(spark, folder, "search_requests", SEARCH_SCHEMA)
    _run(stream, lambda batch: suggest(catalog, batch), output, checkpoint)
    return read_batches(spark, output, SUGGESTION_SCHEMA).dropDuplicates(["request_id", "rank"])


def run_recommend_stream(spark: SparkSession, folder: str, catalog: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Answer the recommendation-request stream; return every result written so far."""
    seeds = title_seeds(catalog).select("title", "seed_id")

    def answer(batch: DataFrame) -> DataFrame:
        asked = spread_join(batch, seeds, "title", "request_id").select("request_id", "seed_id")
        return title_results(catalog, asked).select("request_id", "rank", "id", "euclidean_distance")

    stream = request_stream(spark, folder, "rec_requests", REC_SCHEMA)
    _run(stream, answer, output, checkpoint)
    return read_batches(spark, output, RESULT_SCHEMA).dropDuplicates(["request_id", "rank"])
