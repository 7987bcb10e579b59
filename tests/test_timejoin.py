"""As-of, nearest, window and band joins against brute force on small hand-built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fermata.operators.timejoin import HOUR, asof, band_pairs, in_range, in_window, nearest

T0 = dt.datetime(2026, 1, 1)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _events(spark, rows):
    return spark.createDataFrame(rows, "ek string, et timestamp, v double")


def _probes(spark, rows):
    return spark.createDataFrame(rows, "pk string, pt timestamp")


def _random_case(seed):
    rnd = random.Random(seed)
    events = []
    for key in ("a", "b", "hot"):
        n = 400 if key == "hot" else 20
        times = sorted(set(rnd.randrange(0, 60 * 24 * 5) for _ in range(n)))
        events += [(key, ts(m), None if rnd.random() < 0.2 else float(m)) for m in times]
    # A key with no events, a NULL key, probes exactly on event times, far before and after.
    probes = [(k, ts(rnd.randrange(-600, 60 * 24 * 6))) for k in ("a", "b", "hot", "none") for _ in range(30)]
    probes += [(e[0], e[1]) for e in events[::37]] + [(None, ts(5))]
    return events, probes


def _brute(events, probes, backward, strict, cond=None):
    out = {}
    for k, t in set(probes):
        cands = [e for e in events if e[0] == k and k is not None and (cond is None or cond(e))]
        if backward:
            cands = [e for e in cands if (e[1] < t if strict else e[1] <= t)]
            best = max(cands, key=lambda e: e[1]) if cands else None
        else:
            cands = [e for e in cands if (e[1] > t if strict else e[1] >= t)]
            best = min(cands, key=lambda e: e[1]) if cands else None
        out[(k, t)] = None if best is None else (best[1], best[2])
    return out


def test_asof_matches_brute_force_both_directions(spark):
    events, probes = _random_case(1)
    ev, pr = _events(spark, events), _probes(spark, probes)
    for backward in (True, False):
        for strict in (False, True):
            got = asof(pr, "pk", "pt", ev, "ek", "et",
                       {"any": (None, ["v"]), "nn": (F.col("v").isNotNull(), ["v"])},
                       direction="backward" if backward else "forward", strict=strict, bucket=HOUR)
            rows = {(r.pk, r.pt): r for r in got.collect()}
            want_any = _brute(events, probes, backward, strict)
            want_nn = _brute(events, probes, backward, strict, cond=lambda e: e[2] is not None)
            assert len(got.collect()) == len(probes)
            for key, r in rows.items():
                a = None if r["any"] is None else (r["any"]["t"], r["any"]["v"])
                n = None if r["nn"] is None else (r["nn"]["t"], r["nn"]["v"])
                assert a == want_any[key], (backward, strict, key)
                assert n == want_nn[key], (backward, strict, key)


def test_nearest_prefers_the_earlier_on_ties_and_respects_the_upper_bound(spark):
    ev = _events(spark, [("a", ts(0), 1.0), ("a", ts(20), 2.0), ("a", ts(100), 3.0)])
    pr = spark.createDataFrame([("a", ts(10), ts(60)), ("a", ts(90), ts(95)), ("a", ts(90), ts(200))],
                               "pk string, pt timestamp, up timestamp")
    got = nearest(pr, "pk", "pt", ev, "ek", "et", ["v"], upper="up").collect()
    by = {(r.pt, r.up): r["_near"]["v"] for r in got}
    assert by[(ts(10), ts(60))] == 1.0      # equidistant: the earlier reading wins
    assert by[(ts(90), ts(95))] == 2.0      # the closer one lies after the upper bound
    assert by[(ts(90), ts(200))] == 3.0


def test_in_window_and_band_pairs_match_brute_force(spark):
    events, _ = _random_case(2)
    ev = _events(spark, events)
    grid = spark.createDataFrame(
        [("hot", ts(100), ts(900)), ("a", ts(0), ts(7000)), ("b", ts(500), ts(400)), ("none", ts(0), ts(10))],
        "gk string, lo timestamp, hi timestamp")
    got = sorted((r.gk, r.et) for r in in_window(grid, "gk", "lo", "hi", ev, "ek", "et", bucket=2 * HOUR).collect())
    want = sorted((g[0], e[1]) for g in grid.collect() for e in events if e[0] == g[0] and g[1] <= e[1] <= g[2])
    assert got == want

    left = spark.createDataFrame([(k, t) for k, t, _ in events[::5]], "lk string, lt timestamp")
    width = 10 * 60 * 1_000_000
    got = sorted((r.lk, r.lt, r.et) for r in band_pairs(left, "lk", "lt", ev, "ek", "et", width).collect())
    want = sorted((lk, lt, e[1]) for lk, lt, _ in events[::5] for e in events
                  if e[0] == lk and abs((e[1] - lt).total_seconds()) <= 600)
    assert got == want


def test_in_range_finds_the_same_events_as_in_window(spark):
    ranges = spark.createDataFrame([("a", ts(0), ts(100)), ("a", ts(101), ts(5000)), ("b", ts(9), ts(3)), (None, ts(0), ts(9))],
                                   "gk string, lo timestamp, hi timestamp")
    ev = _events(spark, [("a", ts(0), 1.0), ("a", ts(100), 2.0), ("a", ts(4000), 3.0), ("b", ts(5), 4.0), (None, ts(5), 5.0)])
    found, expected = in_range(ranges, "gk", "lo", "hi", ev, "ek", "et"), in_window(ranges, "gk", "lo", "hi", ev, "ek", "et")
    assert found.columns == expected.columns and found.count() == 3
    assert sorted(found.collect()) == sorted(expected.collect())
