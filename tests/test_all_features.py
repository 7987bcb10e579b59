"""All features at once are the same as the single ones, and don't deal the readings out for each of them."""

import random
from decimal import Decimal

import pytest

from fermata.operators import features as ft
from fermata.operators.timejoin import around
from fermata.plans import analysis_jobs as aj
from fermata.plans.inputs import Inputs
from tests.test_plans_at_size import plan
from tests.test_timejoin import ts


def rounded(df) -> set[tuple]:
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect()}


@pytest.fixture(scope="module")
def tables(spark):
    """Grid, readings and setpoint log of three batches, two of them on one pill and one without a controller, and their latest readings."""
    chance, hour = random.Random(3), 60
    grid = [(batch, ts(start * hour), ts((start + 12 * k) * hour), pill, controller)
            for batch, start, pill, controller in ((1, 5, "p", "c"), (2, 60, "p", "d"), (3, 0, "q", None)) for k in range(10)]
    pill = [(d, ts(m), Decimal(1050 - m // 200) / 1000, chance.choice([None, Decimal(chance.randrange(200, 203)) / 10]), 80.0)
            for d in "pq" for m in range(0, 100 * hour, 23)]
    controller = [(d, ts(m), Decimal(chance.randrange(180, 190)) / 10, Decimal(18 + m // 3000)) for d in "cd" for m in range(0, 130 * hour, 7)]
    log = [("C", "set_target_temperature", ts(50 * hour)), ("c", "other", ts(52 * hour)), ("d", "set_target_temperature", ts(100 * hour))]
    measure = "decimal(18,13)"
    frames = [spark.createDataFrame(rows, schema).coalesce(1).localCheckpoint() for rows, schema in (
        (grid, "batch_id long, start_date timestamp, cutoff timestamp, pill_id string, controller_id string"),
        (pill, f"device_id string, time_utc timestamp, gravity_sg {measure}, temperature_c {measure}, battery_percent double"),
        (controller, f"device_id string, time_utc timestamp, temperature_c {measure}, target_temperature_c {measure}"),
        (log, "device_id string, action string, changed_at timestamp"))]
    return *frames, ft.latest_readings(*frames).localCheckpoint()


@pytest.mark.parametrize("no_lookahead", [True, False])
def test_all_features_equal_the_single_ones(tables, no_lookahead):
    grid, pill, controller, log, known = tables
    found = ft.all_features(known, pill, controller, no_lookahead).localCheckpoint()
    for single in (ft.stable_gap(ft.settled_window(grid, log), pill, controller, no_lookahead), ft.gravity_velocity(grid, pill),
                   ft.ramp_rate(grid, pill), ft.fallback_gap(grid, pill, controller)):
        rows = rounded(single)
        assert len(rows) == 30 and any(row[2] for row in rows) and rounded(found.select(*single.columns)) == rows


def test_the_windows_of_all_features_meet_the_readings_in_one_join(tables):
    _, pill, controller, _, known = tables
    lines = plan(ft.all_features(known, pill, controller))
    assert len([line for line in lines if "Generate explode" in line and "_gb#" in line]) == 1


def test_a_part_of_the_readings_is_stored_without_storing_all(spark, sf0001):
    inp = Inputs(spark, sf0001, materialize=True)
    aj.own_readings(inp)
    assert "pill" not in vars(inp)


def test_close_events_are_found_across_the_ends_of_buckets(spark):
    probes = spark.createDataFrame([("a", ts(24 * 60)), ("a", ts(24 * 60 + 30)), (None, ts(5))], "k string, t timestamp")
    events = spark.createDataFrame([("a", ts(24 * 60 + m), m) for m in (-11, -10, -1, 10, 11, 40)], "e string, et timestamp, v long")
    rows = around(probes, "k", "t", events, "e", "et", ["v"], "before", "after", close=("close", 10 * 60 * 1_000_000))
    found = {r.t: (r.before and r.before.v, r.after and r.after.v, sorted(c.v for c in r.close)) for r in rows.collect()}
    assert found == {ts(24 * 60): (-1, 10, [-10, -1, 10]), ts(24 * 60 + 30): (11, 40, [40]), ts(5): (None, None, [])}
