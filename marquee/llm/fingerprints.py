"""Document fingerprints by one-permutation MinHash.

Each run of five words is hashed once. The top bits of a hash choose one of
256 bins, and a bin keeps its smallest hash. An empty bin copies another one:
every bin has its own fixed random order of the others and takes the first
that is filled (optimal densification), so two texts that fill the same bins
copy alike. Of each bin only the lowest eight bits are stored, eight bins to a
number. The share of equal bins then estimates the share of common word runs,
after taking off the one in 256 that agrees by chance.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import documents, without

SHINGLE = 5
BINS = 256
PROBES = 12
LOW_BYTES = 0x0101010101010101


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(text: Column) -> Column:
    """A hash for each run of five words; a shorter text is one run, even if empty."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")

    def runs(hashes: Column) -> Column:
        run = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(hashes) - SHINGLE, F.lit(0))),
            lambda start: F.xxhash64(*[F.get(hashes, start + step) for step in range(SHINGLE)]),
        )
        return F.when(F.size(hashes) >= SHINGLE, run).otherwise(F.array(F.xxhash64(hashes)))

    return let(F.transform(words, lambda word: F.xxhash64(word)), runs)


def bin_minima(hashes: Column) -> Column:
    """The smallest hash of each bin, in bin order; null where a bin is empty.

    One marker per bin, larger than any hash of that bin, is sorted in with the
    hashes, so the first entry of every bin is its minimum or its marker.
    """
    low = (1 << 56) - 1
    markers = F.lit([(top << 56) | low for top in range(-BINS // 2, BINS // 2)])

    def firsts(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, at: (at == 0) | (F.shiftright(value, 56) != F.shiftright(F.get(ordered, at - 1), 56)),
        )

    minima = let(F.sort_array(F.concat(hashes, markers)), firsts)
    return F.transform(minima, lambda value: F.when(value.bitwiseAND(F.lit(low)) != low, value))


def densified(minima: Column) -> Column:
    """Fill every empty bin from the first filled one in that bin's own order.

    The order starts with a few fixed random bins, which settles most cases;
    the rest is ordered by a hash of both bin numbers.
    """
    dice = random.Random(7)
    probes = [F.lit([dice.randrange(BINS) for _ in range(BINS)]) for _ in range(PROBES)]

    def fill(bins: Column, filled: Column) -> Column:
        def choose(number: Column) -> Column:
            rest = F.array_min(
                F.transform(
                    filled,
                    lambda value: F.struct(F.xxhash64(number, F.shiftright(value, 56)), value.alias("value")),
                )
            )
            return F.coalesce(
                F.get(bins, number), *[F.get(bins, F.get(probe, number)) for probe in probes], rest["value"]
            )

        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), choose)

    return let(minima, lambda bins: let(F.array_compact(bins), lambda filled: fill(bins, filled)))


def packed(values: Column) -> Column:
    """The lowest eight bits of each value, eight values to a number."""

    def pack(bins: Column) -> Column:
        def number(start: Column) -> Column:
            parts = [
                F.shiftleft(F.get(bins, start + step).bitwiseAND(F.lit(255).cast("bigint")), 8 * step)
                for step in range(8)
            ]
            total = parts[0]
            for part in parts[1:]:
                total = total.bitwiseOR(part)
            return total

        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 8), F.lit(8)), number)

    return let(values, pack)


def signature(text: Column) -> Column:
    """The packed fingerprint of ``text`` as an array of 32 numbers."""
    return packed(densified(bin_minima(shingle_hashes(text))))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common word runs (0 to 1) from two signatures."""

    def differing(left: Column, right: Column) -> Column:
        bits = left.bitwiseXOR(right)
        for step in (4, 2, 1):  # gather each byte's bits in its lowest one
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(LOW_BYTES)))

    counts = F.zip_with(one, other, differing)
    equal = 1 - F.aggregate(counts, F.lit(0), lambda total, count: total + count) / BINS
    chance = 2.0**-8
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))


def hex_text(numbers: Column) -> Column:
    return F.array_join(F.transform(numbers, lambda number: F.lpad(F.lower(F.hex(number)), 16, "0")), "")


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``fingerprint`` (replaced if present). A null text counts as empty,
    and empty texts share one fingerprint unlike any other."""
    text = F.coalesce("text", F.lit(""))
    return without(docs, "fingerprint").withColumn("fingerprint", hex_text(signature(text)))


def range_number(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, looked up in two steps."""
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds)) + 1
    groups = [bounds[start : start + step] for start in range(0, len(bounds), step)]
    group = F.size(F.filter(F.lit([part[0] for part in groups]), lambda bound: bound <= value)) - 1
    inside = F.get(F.array(*[F.lit(part) for part in groups]), group)
    count = group * step + F.size(F.filter(inside, lambda bound: bound <= value))
    return F.when(group >= 0, count).otherwise(0)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` plus ``next_<column>``: the values of the next document by id.

    The last document is followed by the first; rows without an id come first,
    and equal ids follow each other by text. Ids are cut into ranges of about
    equal row counts and a window runs inside each range. The first document
    of a range is also sent to the range before, as the follower of its last.
    """
    count = docs.count()
    ranges = math.isqrt(count) // 4 + 1
    shares = [number / ranges for number in range(1, ranges)]
    lowest, nulls, found = docs.agg(
        F.min("doc_id"),
        F.count(F.when(F.col("doc_id").isNull(), 1)),
        F.percentile_approx("doc_id", shares or [0.5], max(10_000, 20 * ranges)),
    ).first()
    bounds = sorted({bound for bound in (found if shares else None) or [] if bound > lowest})
    first = F.col("doc_id").isNull() if nulls else F.col("doc_id") == F.lit(lowest)

    def place(number: Column, follower: int) -> Column:
        return F.struct(number.cast("int").alias("range"), F.lit(follower).alias("follower"))

    own = F.col("_range")
    places = [F.array(place(own, 0))]
    nothing = F.array().cast("array<struct<range:int,follower:int>>")
    if bounds:
        opens = F.get(F.lit(bounds), own - 1) == F.col("doc_id")
        places.append(F.when(opens, F.array(place(own - 1, 1))).otherwise(nothing))
    places.append(F.when(first, F.array(place(F.lit(len(bounds)), 1))).otherwise(nothing))
    number = F.coalesce(range_number(F.col("doc_id"), bounds), F.lit(0))
    dealt = docs.withColumn("_range", number).withColumn("_place", F.explode(F.concat(*places)))
    dealt = dealt.select(*docs.columns, "_place.*")
    order = Window.partitionBy("range").orderBy("follower", "doc_id", F.xxhash64("text"))
    for column in columns:
        dealt = dealt.withColumn(f"next_{column}", F.lead(column).over(order))
    return dealt.where("follower = 0").drop("range", "follower")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy whose last quarter
    comes from the next document, with their likeness to the original."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chained = with_next(docs.withColumn("own", signature(F.col("text"))), ["text", "own"])
    length = F.char_length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - quarter), F.substring("next_text", F.lit(1), quarter))
    compared = (
        chained.withColumn("n_chars", length.cast("bigint"))
        .withColumn("edited_text", edited)
        .withColumn("edited", signature(F.col("edited_text")))
    )
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        hex_text(F.col("own")).alias("fingerprint"),
        hex_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
