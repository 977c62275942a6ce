"""Jobs over the search-box keystroke log: debounced terms and their suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.search import suggest, suggestion_lists
from marquee.operators.sessions import debounce
from marquee.plans.common import title_index
from marquee.sources.tables import input_table


def keystrokes(spark: SparkSession, folder: str) -> DataFrame:
    return input_table(spark, folder, "search_keystrokes")


def debounce_search_terms(spark: SparkSession, folder: str, gap_ms: int = 300) -> DataFrame:
    """The last value of every typing burst, with its time and number of events."""
    return debounce(keystrokes(spark, folder), gap_ms)


def burst_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Every debounced term with its ordered suggestions (empty lists kept)."""
    bursts = debounce(keystrokes(spark, folder))
    return suggestion_lists(title_index(spark, folder), bursts).select(
        "client_id", "ts", "query", "suggestions"
    )


def zero_result_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty debounced terms that get no suggestion, with bursts and clients.

    Bursts are counted by client first, so a term that everyone types is one
    row by the time it is looked up.
    """
    bursts = debounce(keystrokes(spark, folder)).where(
        F.col("query").isNotNull() & (F.col("query") != "")
    )
    by_client = bursts.groupBy("query", "client_id").agg(F.count(F.lit(1)).alias("bursts"))
    terms = by_client.groupBy("query").agg(
        F.sum("bursts").alias("bursts"), F.count("client_id").alias("clients")
    )
    asked = terms.select("query", F.col("query").alias("term"))
    answered = suggest(title_index(spark, folder), asked, "term").where(F.col("rank") == 1)
    return terms.join(answered.select(F.col("term").alias("query")), "query", "left_anti")
