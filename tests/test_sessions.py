import datetime as dt

from marquee.operators.sessions import debounce

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _events(spark, rows):
    data = [(i + 1, c, T0 + dt.timedelta(milliseconds=ms), q) for i, (c, ms, q) in enumerate(rows)]
    return spark.createDataFrame(data, "event_id bigint, client_id bigint, ts timestamp, query string")


def _bursts(df):
    return sorted((r.client_id, r.ts, r.query, r.events) for r in df.collect())


def test_gap_is_inclusive(spark):
    rows = [(1, 0, "a"), (1, 100, "al"), (1, 400, "alp"), (1, 701, "alph"), (1, 2000, "")]
    got = _bursts(debounce(_events(spark, rows)))
    assert [(q, n) for _, _, q, n in got] == [("alp", 3), ("alph", 1), ("", 1)]


def test_order_by_time_not_arrival_and_repeats(spark):
    rows = [(1, 200, "ab"), (1, 0, "a"), (2, 0, "x"), (1, 5000, None)]
    events = _events(spark, rows)
    doubled = events.unionByName(events.where("event_id = 1"))
    got = _bursts(debounce(doubled))
    assert [(c, q, n) for c, _, q, n in got] == [(1, "ab", 2), (1, None, 1), (2, "x", 1)]


def test_chunk_edges_are_stitched(spark):
    # Bursts that run across many one-second chunks.
    rows = [(7, ms, "q" + str(ms)) for ms in range(0, 5000, 250)] + [(7, 9000, "z")]
    events = _events(spark, rows)
    small = _bursts(debounce(events, chunk_ms=1000))
    large = _bursts(debounce(events))
    assert small == large
    assert [(q, n) for _, _, q, n in small] == [("q4750", 20), ("z", 1)]
