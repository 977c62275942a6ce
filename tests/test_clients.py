"""Jobs that follow clients, against brute force over rows made up for the tests."""

import datetime as dt
import random

import numpy as np

from marquee.operators.asof import last_before
from marquee.operators.merged import merged_recommendations

NOON = dt.datetime(2026, 3, 2, 12)


def edits(one, other):
    row = list(range(len(other) + 1))
    for at, letter in enumerate(one, 1):
        before, row[0] = row[0], at
        for place, theirs in enumerate(other, 1):
            before, row[place] = row[place], min(row[place] + 1, row[place - 1] + 1, before + (letter != theirs))
    return row[-1]


def nearest_title(typed, titles):
    found = [(edits(typed.lower(), title.lower()), title) for title in titles if title]
    return min(found, key=lambda one: (one[0], one[1].encode()), default=(None, None))


def typed_and_titles():
    """Short texts over few letters, so that many are near each other, and some changed by hand."""
    dice = random.Random(5)
    titles = ["".join(dice.choice("abcABé ") for _ in range(dice.randrange(1, 15))) for _ in range(250)]
    titles += ["Amber Road", "AMBER ROAD", "The Long Way To The Sea", "Straße", "𝒳 Files", "x" * 80, "İzmir"]
    typed = ["".join(dice.choice("abcd é") for _ in range(dice.randrange(0, 15))) for _ in range(150)]
    for title in titles[::4]:
        letters = list(title)
        for _ in range(dice.randrange(6)):
            place = dice.randrange(len(letters) + 1)
            letters[place : place + dice.randrange(2)] = dice.choice(["", "q", "a", " "])
        typed.append("".join(letters))
    return [*typed, "amber road", "Amber Road ", " amebr rod", "zzzzzzzzzzzzzzzzzzzz", "𝒳 Fils", "q" * 90, "i̇zmir"], titles


def test_last_event_before_each_row(spark):
    dice = random.Random(6)

    def moment():
        return NOON + dt.timedelta(milliseconds=dice.randrange(40) * 500)

    # Client 1 is much more active than the others.
    events = [(dice.choice([1, 1, 1, 1, 2, 3, None]), moment(), dice.choice(["a", "b", None])) for _ in range(120)]
    rows = [(key, dice.choice([1, 2, 3, 4, None]), moment()) for key in range(80)] + [(80, 1, None), (81, 1, NOON - dt.timedelta(days=9))]
    found = last_before(
        spark.createDataFrame(rows, "event int, owner int, ts timestamp"),
        spark.createDataFrame(events, "owner int, ts timestamp, query string"),
        "owner",
        chunk_ms=3000,
    )
    found = {row[0]: row for row in found.toDF("key", "owner", "ts", "event").collect()}
    assert len(found) == len(rows)
    for key, owner, ts in rows:
        earlier = [event[1:] for event in events if None not in (owner, ts) and event[0] == owner and event[1] <= ts]
        last = max(earlier, key=lambda event: (event[0], event[1] is not None, event[1] or ""), default=None)
        assert found[key]["event"] == last


def test_merged_recommendations_equal_brute_force(spark):
    dice = random.Random(7)
    vectors = [[dice.randrange(4) for _ in range(3)] for _ in range(120)]  # few values, so many ties
    catalog = spark.createDataFrame(
        [(str(key), {at: float(x) for at, x in enumerate(vector) if x}) for key, vector in enumerate(vectors)],
        "id string, features map<int,double>",
    )
    near = sorted(range(120), key=lambda key: sum(vectors[key]))
    # One film each, several films, very many neighbouring films, and all but two films.
    asked = {1: [5], 2: [7, 90, 31], 3: near[:60], 4: near[2:]}
    rows = [(client, str(seed)) for client, seeds in asked.items() for seed in [*seeds, seeds[0]]]
    found = merged_recommendations(catalog, spark.createDataFrame(rows, "client_id bigint, seed_id string"), 5).collect()
    expected = []
    for client, seeds in asked.items():
        scored = []
        for film in set(range(120)) - set(seeds):
            distance = [np.float32(np.linalg.norm(np.subtract(vectors[film], vectors[seed]))) for seed in seeds]
            scored.append((min(distance), film, min(seed for seed, far in zip(seeds, distance) if far == min(distance))))
        expected += [(client, at, str(film), far, str(seed)) for at, (far, film, seed) in enumerate(sorted(scored)[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_only_films_whose_lists_end_too_early_are_searched_again(spark, monkeypatch):
    from marquee.operators import merged

    # A crowd of films the client knows, and a lone one with others around it.
    places = {**{str(film): film / 100 for film in range(20)}, "99": 100.0, **{str(100 + film): 101.0 + film for film in range(20)}}
    catalog = spark.createDataFrame([(film, {0: place}) for film, place in places.items()], "id string, features map<int,double>")
    seeds = spark.createDataFrame([(1, film) for film in places if int(film) < 100], "client_id bigint, seed_id string")
    searched, search = [], merged.neighbor_table
    monkeypatch.setattr(merged, "neighbor_table", lambda vectors, *rest: searched.append(vectors.count()) or search(vectors, *rest))
    found = merged_recommendations(catalog, seeds).orderBy("rank").collect()
    assert searched[0] == 21 and set(searched[1:]) == {20}
    assert [(row["id"], row["seed_id"]) for row in found] == [(str(100 + at), "99") for at in range(8)]
