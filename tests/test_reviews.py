"""Reviews against hand-built rows, brute force and the SQL statements on odd rows."""

import datetime as dt
import random
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from fermata.operators.ranks import numbered
from fermata.operators.reviews import median_of_others, setpoint_reconciliation, setpoint_runs
from fermata.plans import reference_sql
from fermata.plans.catalog import JOBS, KEYS
from tests.compare import assert_same, duck_rows, spark_rows


@pytest.mark.parametrize("name", ["late_data_review", "setpoint_reconciliation", "pace_vs_style"])
def test_odd_rows_match_reference_sql(spark, odd_root, name):
    assert_same(spark_rows(JOBS[name](spark, odd_root)), duck_rows(odd_root, reference_sql.statement(name)), KEYS[name], 1e-7)


def at(hours):
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=hours)


def test_logged_unlogged_and_unapplied_setpoints(spark):
    readings = [("f1", at(h), Decimal(t)) for h, t in [(0, "18"), (1, "18.04"), (30, "12"), (31, "12"), (60, "2"), (61, "18")]]
    readings += [("f1", at(45), None), ("f2", at(0), Decimal("5"))]
    log = [(1, "F1", " 18.0 ", -5), (2, "f1", "12", 2), (3, "f1", "12", 29), (4, "f1", "12", 32), (5, "f1", "1e1", 3),
           (6, "f1", "2", 0), (7, "f3", "4", 0), (8, "f1", "18", 61)]
    runs = setpoint_runs(spark.createDataFrame(readings, "device_id string, time_utc timestamp, target_temperature_c decimal(18,13)"))
    changes = spark.createDataFrame([(i, d, "set_target_temperature", v, at(h)) for i, d, v, h in log],
                                    "log_id long, device_id string, action string, new_value string, changed_at timestamp")
    got = setpoint_reconciliation(changes, runs).collect()
    found = {(r["device_id"], r["outcome"], None if r["target"] is None else str(r["target"]), r["from_at"], r["to_at"], r["log_id"])
             for r in got}
    assert len(got) == len(found)
    assert found == {
        ("f1", "logged", "18.0", at(0), at(1), 1), ("f1", "logged", "12.0", at(30), at(31), 3),
        ("f1", "unlogged", "2.0", at(60), at(60), None), ("f1", "logged", "18.0", at(61), at(61), 8),
        ("f2", "unlogged", "5.0", at(0), at(0), None), ("f1", "not_applied", "12.0", None, None, 4),
        ("f1", "not_applied", None, None, None, 5), ("f1", "not_applied", "2.0", None, None, 6),
        ("f3", "not_applied", "4.0", None, None, 7)}


def test_median_of_others_in_one_large_group(spark):
    rng = random.Random(4)
    rows = [(i, "ale" if i % 50 else rng.choice(["rare", None]), rng.choice([1.0, 2.5, rng.random()]), i % 3 > 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, style string, value double, peer boolean")
    got = median_of_others(df, df.filter("peer and style is not null"), "id", ["style"], "value").collect()
    assert len(got) == len(rows)
    by_style = {s: {i: v for i, st, v, peer in rows if st == s and peer} for s in ("ale", "rare")}
    for r in got:
        others = [v for i, v in by_style.get(r["style"], {}).items() if i != r["id"]]
        assert r["n_peers"] == len(others)
        assert r["peer_median"] == (median(others) if others else None)


def test_row_numbers_span_tasks(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 4 > 0, "big").alias("g"), (F.col("id") * 37 % 5000).alias("x"))
    got = numbered(df.repartition(7), ["g"], ["x"]).collect()
    for g, size in (("big", 3750), (None, 1250)):
        rows = sorted((r["row_number"], r["x"]) for r in got if r["g"] == g)
        assert [i for i, _ in rows] == list(range(size)) and [x for _, x in rows] == sorted(x for _, x in rows)
        assert {r["group_size"] for r in got if r["g"] == g} == {size}
