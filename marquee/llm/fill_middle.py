"""Fill-in-the-middle: documents rearranged so that a model learns to complete a gap.

A text is cut at two token borders into prefix, middle and suffix, and the
middle moves to the end behind markers. How many tokens there are is counted
with one regular expression; a second one, written for each row with the counts
of its two cuts, captures the three parts in a single match and puts them in
their new order. Its quantifiers are possessive: the engine never goes back over
a token, so time grows in proportion to the text and the stack does not grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import documents, without
from marquee.llm.fingerprints import let

SPACE, INK = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
# A token is a run of other characters with the white space before it, or white space at the end.
TOKEN = f"(?:{SPACE}*+{INK}++|{SPACE}++)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# What each form puts where; $1 to $3 are prefix, middle and suffix.
ARRANGED = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the document's id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * at + 1, 8), 16, 10).cast("bigint") for at in range(4)]


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``docs`` plus ``n``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent of
    them as ``spm`` (suffix, prefix, middle), the others as ``psm``. Both cuts
    fall on any of the borders between the ``n`` tokens, the ends included.

    ``plain`` texts stay as they are and have null lengths. They are those not
    drawn, empty and null ones (the output is empty then), and texts that hold a
    marker already, so every output can be turned back. A null id draws like an
    empty one. Repeated rows are treated alike, and input columns named like the
    new ones are replaced.
    """
    docs = without(docs, "n", "form", "output", "prefix_chars", "middle_chars")
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)

    def arrange(n: Column, drawn: Column) -> Column:
        first, second, chosen, order = (drawn[at] for at in range(4))
        form = (
            F.when((text == "") | marked | (chosen % 100 >= rate), "plain")
            .when(order % 100 < suffix_first, "spm")
            .otherwise("psm")
        )
        one, other = first % (n + 1), second % (n + 1)
        cut = F.format_string(rf"(?s)\A({TOKEN}{{%d}}+)({TOKEN}{{%d}}+)(.*+)", F.least(one, other), F.abs(one - other))
        parts = F.when(form == "psm", ARRANGED["psm"]).otherwise(ARRANGED["spm"])
        output = F.when(form == "plain", text).otherwise(F.regexp_replace(text, cut, parts))
        return F.struct(n.alias("n"), form.alias("form"), output.alias("output"))

    count = F.regexp_count(text, F.lit(TOKEN)).cast("bigint")
    drawn = F.array(*draws(F.col("doc_id"), seed))
    arranged = let(drawn, lambda numbers: let(count, lambda n: arrange(n, numbers)))
    rows = docs.withColumn("n", arranged).select(*docs.columns, "n.*")
    parts = pieces(F.col("output"), F.col("form"))
    lengths = let(parts, lambda part: F.struct(F.length(part["prefix"]), F.length(part["middle"])))
    return rows.withColumn("prefix_chars", lengths).select(
        *rows.columns,
        F.col("prefix_chars.col1").cast("bigint").alias("prefix_chars"),
        F.col("prefix_chars.col2").cast("bigint").alias("middle_chars"),
    )


def pieces(output: Column, form: Column) -> Column:
    """``prefix``, ``middle`` and ``suffix`` of an arranged output; null for a ``plain`` one.

    No text with a marker is ever arranged, so the markers found are the real ones.
    """

    def named(parts: Column) -> Column:
        prefix, suffix = (F.when(form == one, parts[1]).otherwise(parts[2]) for one in ("psm", "spm"))
        return F.struct(prefix.alias("prefix"), parts[3].alias("middle"), suffix.alias("suffix"))

    return F.when(form != "plain", let(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}"), named))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    whole = let(pieces(output, form), lambda part: F.concat(part["prefix"], part["middle"], part["suffix"]))
    return F.when(form == "plain", output).otherwise(whole)


def document_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged, with digests of the output and of the text restored from it."""
    arranged = fill_in_middle(documents(spark, folder).select("doc_id", "text"))
    return arranged.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
