"""The rank of chosen films among all films, by distance from a film.

Only the places of some films are asked for, so no ranking leaves a task: each
block of the catalog counts its films that come before the chosen ones, and the
counts add up. All films asked for with one seed share its distances.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import sparse_distance
from marquee.operators.neighbors import (
    MOST_BLOCK_ROWS,
    Vectors,
    _all_blocks,
    _block_count,
    _dense_rows,
    _equal_ids,
    _id_sort_tuple,
    _packed_blocks,
    _rounding,
    _squares,
    _with_margin,
    same_columns,
    sparse_parts,
)

# Films whose places are asked for in one row, and seeds and films measured at a time.
ASKED, SEEDS, FILMS = 4096, 128, 8192


def _films_before(seeds: pd.DataFrame, films: pd.DataFrame) -> pd.DataFrame:
    """``seed_id, id, before``: how many of ``films`` come before each film asked for."""
    if seeds.empty or films.empty:
        return pd.DataFrame({"seed_id": [], "id": [], "before": []}, dtype=object)
    a, b = Vectors.of_rows(seeds["seed_id"], seeds["keys"], seeds["values"]), Vectors.of_packed(films)
    same_columns(a, b)
    kind, precision = _rounding(a, b)
    (near, a_sq), (far, b_sq) = _dense_rows(a, kind), _dense_rows(b, kind)
    own_seeds, own = _equal_ids(a.ids, b.ids)
    counts = [np.zeros(len(ids), np.int64) for ids in seeds["ids"]]
    asked = list(zip(seeds["ids"], [np.asarray(found, np.float32) for found in seeds["distances"]]))
    for first in range(0, len(a), SEEDS):
        part = slice(first, first + SEEDS)
        for start in range(0, len(b), FILMS):
            tile = slice(start, start + FILMS)
            squares = _squares(near[part], a_sq[part].astype(kind), far[tile], b_sq[tile].astype(kind))
            here = (own_seeds >= first) & (own_seeds < first + SEEDS) & (own >= start) & (own < start + FILMS)
            # A seed never comes before another film as one of the others.
            squares[own_seeds[here] - first, own[here] - start] = np.inf
            ordered = np.sort(squares, axis=1)
            for line in range(len(squares)):
                ids, distances = asked[first + line]
                limits = distances.astype(np.float64) ** 2
                # Films within the rounding error of a limit are measured again.
                most = _with_margin(limits, a_sq[first + line], b_sq[tile].max(), precision)
                least = (2 * limits - most).astype(kind)
                most = most.astype(kind)
                before = np.searchsorted(ordered[line], least, "left")
                counts[first + line] += before
                for at in np.flatnonzero(np.searchsorted(ordered[line], most, "right") > before):
                    close = start + np.flatnonzero((squares[line] >= least[at]) & (squares[line] <= most[at]))
                    exact = np.sqrt(((b[close] - a[np.array([first + line])]) ** 2).sum(1)).astype(np.float32)
                    place = _id_sort_tuple(ids[at])
                    counts[first + line][at] += sum(
                        b.ids[film] != ids[at] and (distance, _id_sort_tuple(b.ids[film])) < (distances[at], place)
                        for film, distance in zip(close, exact)
                        if distance <= distances[at]
                    )
    sizes = [len(ids) for ids in seeds["ids"]]
    return pd.DataFrame({"seed_id": np.repeat(a.ids, sizes), "id": np.concatenate(list(seeds["ids"])), "before": np.concatenate(counts)})


def film_ranks(catalog: DataFrame, pairs: DataFrame, block_rows: int | None = None) -> DataFrame:
    """``seed_id, id, rank`` for every distinct pair of different catalog films in ``pairs``.

    The rank is that of film ``id`` when the whole catalog is ordered as
    recommendations are: the seed first, then by distance as a 32-bit float, then id.
    """
    films = sparse_parts(catalog, "id")
    vectors = catalog.select("id", "features")
    seeds = vectors.select(F.col("id").alias("seed_id"), F.col("features").alias("seed_features"))
    met = pairs.select("seed_id", "id").distinct().join(vectors, "id").join(seeds, "seed_id")
    measured = met.select("seed_id", "id", sparse_distance(F.col("features"), F.col("seed_features")).cast("float").alias("distance"))
    measured = measured.checkpoint()
    # The films asked for with a popular seed are dealt out to several rows.
    slices = measured.groupBy("seed_id").agg((F.floor(F.count(F.lit(1)) / ASKED) + 1).alias("slices"))
    sliced = measured.join(slices, "seed_id").withColumn("slice", F.pmod(F.xxhash64("id"), "slices"))
    asked = sliced.groupBy("seed_id", "slice").agg(F.collect_list(F.struct("id", "distance")).alias("asked"))
    film_rows = catalog.count()
    pair_blocks, film_blocks = _block_count(measured.count(), block_rows or MOST_BLOCK_ROWS), _block_count(film_rows, block_rows)
    asked = asked.join(films.withColumnRenamed("id", "seed_id"), "seed_id").select(
        F.pmod(F.xxhash64("seed_id", "slice"), F.lit(pair_blocks)).cast("int").alias("pair_block"),
        _all_blocks(film_blocks).alias("film_block"),
        *["seed_id", "keys", "values"],
        F.col("asked.id").alias("ids"),
        F.col("asked.distance").alias("distances"),
    )
    blocks = _packed_blocks(films, "id", film_blocks, film_rows).withColumnRenamed("blk", "film_block")
    blocks = blocks.withColumn("pair_block", _all_blocks(pair_blocks))
    group = ["pair_block", "film_block"]
    # Measuring takes far longer than reading, so small partitions are not put together.
    asked, blocks = (side.repartition(pair_blocks * film_blocks, *group) for side in (asked, blocks))
    counts = asked.groupBy(*group).cogroup(blocks.groupBy(*group)).applyInPandas(_films_before, "seed_id string, id string, before bigint")
    return counts.groupBy("seed_id", "id").agg((F.sum("before") + 2).cast("int").alias("rank"))
