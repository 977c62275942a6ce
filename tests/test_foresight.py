"""What clients ask for next, together with others, and what they once missed."""

import datetime

import numpy as np
import pandas as pd

from marquee.operators import ranks
from marquee.operators.ranks import film_ranks
from marquee.operators.together import asked_together
from marquee.session import scratch_path

NOON = datetime.datetime(2026, 3, 2, 12)


def test_ranks_equal_a_full_sort(spark):
    random = np.random.default_rng(5)
    # Few distinct values, so that many films are equally far away; one film has no features.
    vectors = {str(film): random.integers(0, 3, 4) / 2 for film in range(1, 90)} | {"x7": np.ones(4), "none": np.zeros(4)}
    rows = [(film, {at: float(v) for at, v in enumerate(vector) if v}) for film, vector in vectors.items()]
    catalog = spark.createDataFrame(rows, "id string, features map<int,double>")
    pairs = [(seed, film) for seed in ("1", "10", "x7", "none") for film in vectors if film != seed]
    found = film_ranks(catalog, spark.createDataFrame(pairs * 2, "seed_id string, id string"), block_rows=40).collect()
    expected = set()
    for seed in ("1", "10", "x7", "none"):
        def place(film):
            far = np.float32(np.linalg.norm(vectors[film] - vectors[seed]))
            return film != seed, far, not film.isdigit(), int(film) if film.isdigit() else 0, film
        expected |= {(seed, film, rank) for rank, film in enumerate(sorted(vectors, key=place), 1) if film != seed}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_films_asked_for_with_one_seed_share_its_distances(monkeypatch):
    rows = np.random.default_rng(7).random((300, 3))
    films = pd.DataFrame({"ids": [np.arange(300).astype(str).astype(object)], "sizes": [np.full(300, 3)]})
    films["keys"], films["values"] = [np.tile(np.arange(3), 300)], [rows.ravel()]
    far = np.sqrt(((rows - rows[0]) ** 2).sum(1)).astype(np.float32)
    seeds = pd.DataFrame({"seed_id": ["0"], "keys": [np.arange(3)], "values": [rows[0]], "ids": [films["ids"][0][1:]], "distances": [far[1:]]})
    measured, squares = [], ranks._squares
    monkeypatch.setattr(ranks, "_squares", lambda a, a_sq, b, b_sq: measured.append(len(a) * len(b)) or squares(a, a_sq, b, b_sq))
    found = ranks._films_before(seeds, films)
    assert sum(measured) == 300
    assert found["before"].tolist() == [int((far[1:] < distance).sum()) for distance in far[1:]]


def test_films_asked_together_equal_brute_force(spark):
    random = np.random.default_rng(6)
    asked = {(client, str(film)) for client in range(40) for film in random.integers(1, 30, 5)}
    asked |= {(99, str(film)) for film in range(1, 60)}  # one client asks for everything
    asked |= {(100, "1000")}  # nobody else does, and this client asks for nothing else
    found = asked_together(spark.createDataFrame([*asked, *asked], "client_id bigint, seed_id string")).collect()
    of_film = {}
    for client, film in asked:
        of_film.setdefault(film, set()).add(client)
    expected = set()
    for seed, own in of_film.items():
        likes = [(-len(own & other) / len(own | other), int(film), len(own & other)) for film, other in of_film.items() if film != seed and own & other]
        expected |= {(seed, rank, str(film), both, -like) for rank, (like, film, both) in enumerate(sorted(likes)[:8], 1)}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def written(spark, **tables):
    folder = scratch_path(spark, "input")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder
