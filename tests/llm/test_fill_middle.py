"""Gaps cut by one regular expression, against the same rule written out in Python."""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.llm import fill_middle

TOKENS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def arranged(doc_id, text, rate):
    text = text or ""
    tokens = TOKENS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[8 * at : 8 * at + 8], 16) for at in range(4))
    low, high = sorted(number % (len(tokens) + 1) for number in (first, second))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or chosen % 100 >= rate:
        return len(tokens), "plain", text, None, None
    if order % 100 < 80:
        return len(tokens), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(tokens), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.mark.parametrize("rate", [50, 100])
def test_outputs_equal_the_rule_and_turn_back(spark, docs, rows, rate):
    made_up = ["a <P> b", "<", "P> x <S", " $1 \\2 {3}", "é𝒳   ß !", "\n\n", "x", " lead", "trail \t"]
    more = spark.createDataFrame([(100 + at, made_up[at % 9]) for at in range(180)], "doc_id bigint, text string")
    found = fill_middle.fill_in_middle(docs.select("doc_id", "text").unionByName(more), rate=rate)
    back = fill_middle.restored(F.col("output"), F.col("form")).alias("back")
    found = found.select("doc_id", "text", "n", "form", "output", "prefix_chars", "middle_chars", back).collect()
    assert len(found) == len(rows) + 180
    assert {row["form"] for row in found} == {"plain", "spm", "psm"}
    for row in found:
        assert tuple(row[2:7]) == arranged(row["doc_id"], row["text"], rate)
        assert row["back"] == (row["text"] or "")


def test_very_long_texts(spark, tmp_path):
    texts = [" " * 2_000_000, "x" * 2_000_000, "a b\n" * 200_000]
    table = pa.table({"doc_id": range(6), "text": texts * 2})
    pq.write_table(table, tmp_path / "long.parquet", row_group_size=1)
    found = fill_middle.fill_in_middle(spark.read.parquet(str(tmp_path)), rate=100)
    back = fill_middle.restored(F.col("output"), F.col("form"))
    assert sorted(row[0] for row in found.where(back == F.col("text")).select("n").collect()) == [1] * 4 + [400_001] * 2


def test_clashing_names_and_no_rows(docs, no_docs):
    clashing = docs.withColumnsRenamed({"size": "n", "score": "output", "lang": "numbers", "source": "col1"})
    found = fill_middle.fill_in_middle(clashing)
    assert found.columns == ["doc_id", "text", "numbers", "col1", "n_chars", "n", "form", "output", "prefix_chars", "middle_chars"]
    assert found.where("numbers = 'en'").count() == docs.count()
    assert fill_middle.fill_in_middle(no_docs).count() == 0
