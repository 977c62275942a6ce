"""Deduplication, mixing, sharding and packing against plain Python versions."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, fingerprints, line_dedup, mixing, packing, set_join, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(key)
    found = exact_dedup.copies(docs).select("*", exact_dedup.is_kept().alias("kept")).collect()
    assert Counter(row["doc_id"] for row in found) == Counter(row[0] for row in rows)
    for keys in groups.values():
        named = [key for key in keys if key is not None]
        same = [row for row in found if row["doc_id"] in keys]
        assert {row["group_size"] for row in same} == {len(keys)}
        assert {row["keeper"]["doc_id"] for row in same} == {max(named) if named else None}
        assert sum(row["kept"] for row in same) == 1


def test_texts_sharing_a_digest_are_told_apart(docs):
    def weak(text):
        return (F.length(text) % 2).cast("string").cast("binary")

    def groups(found):
        return sorted((row["doc_id"] or 0, row["keeper"]["doc_id"] or 0, row["group_size"]) for row in found.collect())

    assert groups(exact_dedup.copies(docs, digest=weak)) == groups(exact_dedup.copies(docs))


def test_distinct_documents_keep_their_columns(docs):
    kept = exact_dedup.distinct_documents(docs, batch_files=1)
    assert kept.columns == docs.columns
    texts = [(row["text"] or "").translate(LOWER) for row in kept.collect()]
    assert sorted(texts) == sorted({(row["text"] or "").translate(LOWER) for row in docs.collect()})


def near_groups(rows):
    """Number of five-word runs and lowest linked id of each document, comparing every pair."""
    sets = {}
    for key, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        runs = {tuple(words[at : at + 5]) for at in range(len(words) - 4)} if len(words) > 4 else {tuple(words)}
        sets[key] = runs if words else set()
    links = {key: key for key in sets}
    keys = sorted(key for key in sets if key is not None)
    for key in keys:
        for other in keys[: keys.index(key)]:
            common = len(sets[key] & sets[other])
            if sets[key] and 100 * common >= 80 * (len(sets[key]) + len(sets[other]) - common):
                low, high = sorted((links[key], links[other]))
                links = {one: low if group == high else group for one, group in links.items()}
    return {key: (len(runs), links[key]) for key, runs in sets.items()}


def test_near_duplicates(docs, rows):
    found = set_join.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == near_groups(rows)


def test_near_duplicates_among_short_texts(spark):
    # Made-up texts of 8 to 20 words, each followed by a copy with one more word.
    dice, rows = np.random.default_rng(6), []
    for number in range(500):
        text = " ".join(f"w{word}" for word in dice.integers(0, 3000, 8 + number % 13))
        rows += [(2 * number + 1, text), (2 * number + 2, f"{text} more")]
    found = set_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    expected = near_groups(rows)
    assert sum(key != group for key, (_, group) in expected.items()) == 500
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == expected


def test_repeated_lines(docs, rows):
    owners = {}
    for key, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        for line in (text or "").split("\n"):
            owners.setdefault(line.strip(" \t\n\x0b\x0c\r").translate(LOWER), key)
    found = line_dedup.drop_repeated_lines(docs, batches=4, fanout=2).collect()
    expected = []
    for key, text, *_ in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in lines]
        kept = [line for line, cut in zip(lines, keys) if len(cut) < 10 or owners[cut] == key]
        expected.append((key or 0, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert sorted((row["doc_id"] or 0, row["text"], row["n_lines"], row["n_dropped"]) for row in found) == sorted(expected)


def test_fingerprints_estimate_common_runs(spark):
    words = [f"w{number}" for number in range(2000)]
    texts = [" ".join(words), " ".join(words[:1000]), " ".join(words[1000:]), "", "short text"]
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    signed = [row[0] for row in frame.select(fingerprints.signature(F.col("text"))).collect()]
    pairs = spark.createDataFrame([(signed[0], other) for other in signed], "a array<bigint>, b array<bigint>")
    near = [row[0] for row in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == 1.0 and abs(near[1] - 0.5) < 0.12 and abs(near[2] - 0.5) < 0.12 and max(near[3:]) < 0.05


def test_next_document(docs, rows):
    few = docs.where("doc_id IN (1, 4, 7, 9)").select("doc_id", "text")
    chained = fingerprints.with_next(few, ["doc_id"]).collect()
    assert {row["doc_id"]: row["next_doc_id"] for row in chained} == {1: 4, 4: 7, 7: 9, 9: 1}
    assert fingerprints.add_fingerprints(docs).count() == len(rows)


def test_range_number(spark):
    bounds = [3, 7, 8, 20, 21, 40, 55]
    found = spark.range(60).select("id", fingerprints.range_number(F.col("id"), bounds).alias("number")).collect()
    assert all(row["number"] == sum(bound <= row["id"] for bound in bounds) for row in found)


def test_mix_reaches_targets(spark, docs, rows):
    many = spark.range(4000).selectExpr(
        "id AS doc_id", "repeat('word ', cast(id % 50 AS int)) AS text", "concat('s', id % 4) AS source"
    )
    taken = mixing.mix_sources(many).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")
    )
    for row in taken.collect():
        assert abs(row["taken"] - row["target"]) < 0.02 * row["target"] and row["most"] <= 2
    odd = mixing.mix_sources(docs)
    assert odd.count() == len(rows) and odd.select("size").dtypes == [("size", "bigint")]
    assert odd.exceptAll(mixing.mix_sources(docs)).isEmpty()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_shards_have_no_gaps(docs, rows):
    placed = sharding.shard_documents(docs, shards=4).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row["shard"]].append(row["slot"])
    assert len(placed) == len(rows)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_permutation_is_one_to_one(spark):
    for total in (1, 2, 3, 10, 97, 5000):
        places = spark.range(total).select(sharding.permuted(F.col("id"), total, 3)).collect()
        assert sorted(row[0] for row in places) == list(range(total))


def test_plan_uses_every_piece():
    counts = np.bincount(np.random.default_rng(1).integers(1, 65, 5000), minlength=65)
    used, sequences = np.zeros(65, int), 0
    for combination, repeats in packing.pack_plan(counts):
        assert sum(combination) <= 64
        np.add.at(used, list(combination), repeats)
        sequences += repeats
    assert (used == counts).all()
    assert sequences * 64 < 1.02 * (counts * np.arange(65)).sum()


def test_packed_tokens_are_the_documents(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack(packing.token_pieces(docs.where("doc_id <> 12"), path, window=256), window=256).collect()
    tokenizer, pieces, filled = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for row in packed:
        pieces[row["doc_id"]].append((row["start"], np.frombuffer(row["ids"], "<u4").tolist()))
        filled[row["sequence_id"]].append((row["offset"], row["length"]))
    for key, text, *_ in rows:
        if key not in (None, 12):
            tokens = [token for _, ids in sorted(pieces[key]) for token in ids]
            assert tokens == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for places in filled.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_empty_tables(no_docs):
    assert exact_dedup.copies(no_docs).count() == 0
    assert set_join.near_duplicates(no_docs).count() == 0
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0
    assert fingerprints.with_next(no_docs, ["text"]).count() == 0
    assert mixing.mix_sources(no_docs).count() == 0
    assert sharding.shard_documents(no_docs).count() == 0


def test_tokens_of_very_long_runs():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoding, tokenizer = packing.load_encoding(path), Tokenizer.from_file(path)
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "x" * 2_000_000, " \n\t\n" * 500_000 + "."):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert packing.token_ids(text, encoding, path).tolist() == expected


def test_near_duplicates_on_templates_and_in_large_families(spark, monkeypatch):
    """Invented texts: variants of one text that drift apart, and many texts that share a template only."""
    monkeypatch.setattr(set_join, "GROUP", 20)
    dice, rows = random.Random(9), []
    template = [f"form{at}" for at in range(100)]
    for key in range(150):  # own words after the template, from none to many
        own = [f"own{key}x{at}" for at in range(dice.choice([0, 3, 8, 12, 15, 20, 26]))]
        rows.append((key, " ".join(template + own)))
    words = [f"word{at}" for at in range(120)]
    for key in range(150, 300):
        words[dice.randrange(120)] = f"new{key}"
        rows.append((key, " ".join(words)))
    found = set_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == near_groups(rows)


def test_lines_of_a_long_text_and_clashing_names(spark, tmp_path):
    long = "\n".join(f"line number {at}" for at in range(64_000))
    rows = [(1, "line number 5", 1, 2), (2, long, 3, 4)]
    spark.createDataFrame(rows, "doc_id bigint, text string, _id int, _dropped int").write.parquet(str(tmp_path / "long"))
    found = line_dedup.drop_repeated_lines(spark.read.parquet(str(tmp_path / "long"))).orderBy("doc_id").collect()
    assert [tuple(row)[2:] for row in found] == [(1, 2, 1, 0), (3, 4, 64_000, 1)]
    assert found[1]["text"] == long.replace("line number 5\n", "", 1)
