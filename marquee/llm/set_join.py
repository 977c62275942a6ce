"""Near-duplicate documents: an exact similarity join of word 5-shingle sets.

Two documents link when their sets of five-word runs share at least 80% of
their union. No linked pair is missed; the work is cut down in steps:

1. A linked document shares all but a fifth of its shingles. The shingles in a
   fixed part of the hash range are dealt out by key and show which documents
   can have a partner at all.
2. The sets of those documents are put in one global order, rarest shingle
   first. Linked documents then share one of their first shingles, so documents
   meet under those alone.
3. Documents that meet are joined in a prefix tree. First each document goes
   under a single shingle, which finds most groups of copies; then under the
   largest group it meets. What is left are pairs in different groups; they are
   compared if the places of their first common shingle allow a link.

Documents with the same set count as one throughout. Very common shingles are
combined within each batch before anything moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import documents, store
from marquee.llm.components import components
from marquee.llm.set_trie import SetTrie
from marquee.llm.words import mixed, shingle_sets

SAMPLED = int(-(2**63) + 0.4 * 2**64)  # keys below this, 40% of all, take part in step 1
FLAGS = 1 << 20
GROUP = 1000
EMPTY_SET = 0


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """A digest and the sorted shingles of each text in the batch."""
    for shingles in shingle_sets(batch["text"].to_pylist()):
        total = mixed(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0]
        yield int(total.astype(np.int64)) if len(shingles) else EMPTY_SET, np.sort(shingles.view(np.int64))


def _frame(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)


def _sampled_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``key, digest, hits, needed``: each key of the batch once, and each set's needs.

    A key held by several sets of the batch already is a hit for all of them
    and goes out once, with digest 0, to tell other batches.
    """
    names = ["key", "digest", "hits", "needed"]
    for batch in batches:
        found = dict(_sets(batch))
        found.pop(EMPTY_SET, None)
        if not found:
            continue
        digests = np.array(list(found), np.int64)
        parts = [keys[: np.searchsorted(keys, SAMPLED)] for keys in found.values()]
        sizes = np.array([len(keys) for keys in found.values()])
        counts = np.array([len(keys) for keys in parts])
        owners, keys = np.repeat(np.arange(len(digests)), counts), np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        holders = np.diff(np.append(np.flatnonzero(new), len(keys)))
        repeated = holders > 1
        hits = np.bincount(owners[np.repeat(repeated, holders)], minlength=len(digests))
        needed = np.maximum(counts - sizes // 5, 0)  # never -1, which marks the rows of keys
        yield _frame(names, digests, digests, hits.astype(np.int32), needed.astype(np.int32))
        senders = np.where(repeated, 0, digests[owners[new]])
        nothing = np.zeros(len(senders), np.int32)
        yield _frame(names, keys[new], senders, nothing, nothing - 1)


def _count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``digest, hits, needed`` from all rows of some keys: a hit where two sets hold a key."""
    received = list(batches)
    if not received:
        return
    keys, digests, hits, needed = (column.to_numpy() for column in pa.Table.from_batches(received).columns)
    own = needed != -1
    yield _frame(["digest", "hits", "needed"], digests[own], hits[own], needed[own])
    keys, digests = keys[~own], digests[~own]
    if not len(keys):
        return
    order = np.argsort(keys, kind="stable")
    keys, digests = keys[order], digests[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    lowest, highest = np.minimum.reduceat(digests, starts), np.maximum.reduceat(digests, starts)
    known = np.logical_or.reduceat(digests == 0, starts)
    shared = np.repeat((lowest != highest) | known, np.diff(np.append(starts, len(keys))))
    found = digests[shared & (digests != 0)]
    yield _frame(["digest", "hits", "needed"], found, np.ones(len(found), np.int32), np.full(len(found), -(1 << 30), np.int32))


def possible_partners(docs: DataFrame) -> DataFrame:
    """``digest`` of every set that shares enough of its sampled keys to have a partner."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select("text").mapInArrow(_sampled_keys, "key bigint, digest bigint, hits int, needed int")
    hits = keys.repartition(parts, "key").mapInArrow(_count_hits, "digest bigint, hits int, needed int")
    totals = hits.groupBy("digest").agg(F.sum("hits").alias("hits"), F.max("needed").alias("needed"))
    return totals.where("hits >= needed").select("digest")


def document_sets(docs: DataFrame, partners: DataFrame) -> DataFrame:
    """``doc_id, digest, n_shingles`` of every document, with the ``shingles`` of possible partners.

    Which sets to keep travels as one flag for each of a fixed number of digest
    classes; a set flagged by accident is only looked at in vain.
    """
    flagged = partners.select(F.pmod("digest", F.lit(FLAGS)).cast("int").alias("flag")).distinct()
    flags = np.zeros(FLAGS, bool)
    flags[flagged.toPandas()["flag"].to_numpy()] = True  # at most FLAGS numbers
    packed = np.packbits(flags).tobytes()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool), set()
        for batch in batches:
            digests, sizes, kept = [], [], []
            for digest, keys in _sets(batch):
                new = wanted[digest % FLAGS] and digest not in seen and digest != EMPTY_SET
                if new:
                    seen.add(digest)
                digests.append(digest)
                sizes.append(len(keys))
                kept.append(keys if new else None)
            numbers = [pa.array(digests, pa.int64()), pa.array(sizes, pa.int64())]
            columns = [batch["doc_id"], *numbers, pa.array(kept, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "n_shingles", "shingles"])

    schema = "doc_id bigint, digest bigint, n_shingles bigint, shingles array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def first_shingles(sets: DataFrame) -> DataFrame:
    """``key, digest, n_shingles, holders, position, leading``: the rarest shingles of each set, as far as others hold them.

    All sets are ordered alike, shingles with few holders first; those no other set
    holds come before them and take up positions. Of two linked sets the larger has
    their first common shingle among its first n/5 + 1. The smaller has it among its
    first n/9 + 1, which are called leading.
    """
    keys = sets.select("digest", "n_shingles", F.explode("shingles").alias("key"))
    holders = keys.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    of_set = Window.partitionBy("digest")
    ranked = keys.join(holders, "key").select(
        "*",
        F.row_number().over(of_set.orderBy("holders", "key")).alias("place"),
        F.count(F.lit(1)).over(of_set).alias("shared"),
    )
    placed = ranked.withColumn("position", F.col("n_shingles") - F.col("shared") + F.col("place"))
    first = placed.where(F.col("position") <= F.floor(F.col("n_shingles") / 5) + 1)
    leading = F.col("position") <= F.floor(F.col("n_shingles") / 9) + 1
    return first.select("key", "digest", "n_shingles", "holders", "position", leading.alias("leading"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """Digests, sets and sizes of each ``group`` in a partition."""
    received = [batch for batch in batches if batch.num_rows]
    if not received:
        return
    table = pa.Table.from_batches(received).sort_by([("group", "ascending"), ("n_shingles", "ascending"), ("digest", "ascending")])
    groups = table["group"].to_numpy()
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    for start, end in zip(starts, np.append(starts[1:], len(groups))):
        rows = table.slice(start, end - start).combine_chunks()
        yield rows["digest"].to_numpy(), [keys.values.to_numpy() for keys in rows["shingles"]], rows


def _join_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` that connect the similar sets of each group, searching from small to large."""
    for digests, sets, rows in _groups(batches):
        links = []
        if len(digests) > 1:
            trie = SetTrie(sets, rows["n_shingles"].to_pylist())
            for number in range(len(digests)):
                links += [(digests[number], digests[other]) for other in trie.search(number)]
                trie.add(number)
        if links:
            yield _frame(["a", "b"], *zip(*links))


def _probe_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the ``probe`` of each group and the others in it."""
    for digests, sets, rows in _groups(batches):
        trie = SetTrie(sets, rows["n_shingles"].to_pylist())
        probe = int(np.flatnonzero(digests == rows["probe"][0].as_py())[0])
        for number in range(len(digests)):
            if number != probe:
                trie.add(number)
        links = trie.search(probe)
        if links:
            yield _frame(["a", "b"], [digests[probe]] * len(links), digests[links])


def _joined(members: DataFrame, sets: DataFrame, join) -> DataFrame:
    """Bring each group's sets together and join them there."""
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = members.join(sets, "digest").select(*members.columns, "n_shingles", "shingles")
    return rows.repartition(parts, "group").mapInArrow(join, "a bigint, b bigint")


def homes(firsts: DataFrame, roots: DataFrame) -> DataFrame:
    """``firsts`` with the ``root`` of each set's group so far and its ``home``.

    A set's home is the largest group it meets under any of its shingles, its
    own included. Variants of one text thus have one home, linked or not.
    """
    met = firsts.join(roots.withColumnRenamed("node", "digest"), "digest", "left")
    met = met.withColumn("root", F.coalesce("root", "digest"))
    members = met.groupBy("key", "root").agg(F.count(F.lit(1)).alias("members"))
    largest = members.groupBy("key").agg(F.max(F.struct("members", "root")).alias("largest"))
    home = met.join(largest, "key").groupBy("digest").agg(F.max("largest").alias("largest"))
    return met.join(home.select("digest", F.col("largest.root").alias("home")), "digest")


def in_slices(members: DataFrame) -> DataFrame:
    """``group, digest``: each home dealt out into groups of bounded size, twice if it needs several.

    Most variants of one text link with each other, so the second deal connects
    what the first one separates. Pairs that never met are left to ``open_pairs``.
    """
    sizes = members.groupBy("home").agg((F.floor(F.count(F.lit(1)) / GROUP) + 1).alias("slices"))
    deals = F.explode(F.sequence(F.lit(0), F.least(F.col("slices") - 1, F.lit(1))))
    dealt = members.join(sizes, "home").withColumn("deal", deals)
    group = F.xxhash64("home", "deal", F.pmod(F.xxhash64("digest", "deal"), "slices"))
    return dealt.select(group.alias("group"), "digest")


def open_pairs(firsts: DataFrame, roots: DataFrame) -> DataFrame:
    """``digest, other_digest``: sets of different groups so far that could still be linked.

    They are looked at under their first common shingle. What follows it in both
    sets is the most they can share, which rules out nearly all sets that have only
    a template or a passage in common.
    """
    met = firsts.join(roots.withColumnRenamed("node", "digest"), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    # Shingles that the same sets meet under count once, by the first of them in order.
    membership = met.groupBy("key").agg(
        F.min("root").alias("low"),
        F.max("root").alias("high"),
        F.first("holders").alias("holders"),
        F.count(F.lit(1)).alias("rows"),
        F.bit_xor(F.xxhash64("digest")).alias("one"),
        F.bit_xor(F.xxhash64("digest", F.lit(1))).alias("two"),
    )
    keys = membership.where("low <> high").groupBy("rows", "one", "two").agg(F.min(F.struct("holders", "key")).alias("first"))
    rest = store(met.join(keys.select(F.col("first.key").alias("key")), "key"), "meetings")
    other = rest.select("key", *[F.col(name).alias(f"other_{name}") for name in rest.columns if name != "key"])
    # The smaller set must have the shingle among its leading ones, and sizes and what is left must allow 80%.
    fits = (
        "root <> other_root AND leading AND (n_shingles < other_n_shingles OR n_shingles = other_n_shingles AND digest <> other_digest)"
        " AND 5 * n_shingles >= 4 * other_n_shingles"
        " AND 9 * (1 + least(n_shingles - position, other_n_shingles - other_position)) >= 4 * (n_shingles + other_n_shingles)"
    )
    pairs = rest.join(other, "key").where(fits).select("digest", "other_digest")
    return pairs.select(F.least("digest", "other_digest").alias("digest"), F.greatest("digest", "other_digest").alias("other_digest")).distinct()


def probes(pairs: DataFrame) -> DataFrame:
    """``group, probe, digest``: each first set of ``pairs`` with its partners, in groups of bounded size."""
    sizes = pairs.groupBy("digest").agg((F.floor(F.count(F.lit(1)) / GROUP) + 1).alias("slices"))
    partners = pairs.join(sizes, "digest").select(
        F.xxhash64("digest", F.pmod(F.xxhash64("other_digest"), "slices")).alias("group"), F.col("digest").alias("probe"), F.col("other_digest").alias("digest")
    )
    return partners.unionByName(partners.select("group", "probe", F.col("probe").alias("digest")).distinct())


def set_links(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` between digests that connect exactly the sets that similar pairs connect."""
    prefixes = store(first_shingles(sets), "first-shingles")
    leading = prefixes.where("leading").select("key").distinct()
    firsts = store(prefixes.join(leading, "key", "left_semi"), "meeting-shingles")
    # One shingle for each set; very common ones are split into slices of bounded size.
    chosen = firsts.groupBy("digest").agg(F.min(F.struct("key", "holders")).alias("first"))
    slices = F.floor(F.col("first.holders") / GROUP) + 1
    chosen = chosen.select("digest", F.xxhash64("first.key", F.pmod("digest", slices)).alias("group"))
    near = store(_joined(chosen, sets, _join_groups), "near-links")
    members = store(homes(firsts, components(near)).select("home", "digest").distinct(), "homes")
    at_home = store(_joined(in_slices(members), sets, _join_groups), "home-links")
    roots = store(components(near.unionByName(at_home)), "roots")
    pairs = store(open_pairs(firsts, roots), "pairs")
    return roots.toDF("a", "b").unionByName(_joined(probes(pairs), sets, _probe_groups))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included. Texts shorter than five words are one shingle;
    null texts and texts without words have none and link with nothing. A null
    id is reported as it is and never names a component that has another id.
    Repeated rows are repeated; other columns are ignored.
    """
    described = store(document_sets(docs, store(possible_partners(docs), "partners")), "sets")
    sets = described.where("shingles IS NOT NULL").dropDuplicates(["digest"]).select("digest", "n_shingles", "shingles")
    roots = components(set_links(store(sets, "distinct-sets")))
    rows = described.select("doc_id", "digest", "n_shingles")
    lowest = rows.where(F.col("digest") != EMPTY_SET).groupBy("digest").agg(F.min("doc_id").alias("lowest"))
    rooted = lowest.join(roots.withColumnRenamed("node", "digest"), "digest", "left").withColumn(
        "root", F.coalesce("root", "digest")
    )
    named = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    names = rooted.join(named, "root").select("digest", "component_id")
    return rows.join(names, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document each group of near duplicates is named after.

    Rows without an id stay, as nothing tells them apart.
    """
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates each document belongs to."""
    return near_duplicates(documents(spark, folder))
