"""What large tables would move: plans are read here, not run."""

import re

import pytest
from pyspark.sql import functions as F
from fermata.operators.batches import add_series
from fermata.operators.timejoin import HOUR, asof
from fermata.plans import batch_jobs as bj
from fermata.plans import snapshot_jobs as sj
from fermata.plans import verdict_jobs as vj
from fermata.plans.inputs import Inputs
from tests.test_timejoin import ts


def plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


@pytest.fixture
def small_broadcasts(spark):
    """Tables count as small up to a size between that of the batches and that of the readings."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "500k")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("job", [sj.batch_progress, sj.stuck_fermentation])
def test_a_grid_is_not_sent_whole_to_the_driver(spark, data_root, small_broadcasts, job):
    lines = plan(job(spark, f"{data_root}/sf0.1"))
    sent = [lines[i + 1:i + 5] for i, line in enumerate(lines) if "BroadcastExchange" in line]
    assert not [part for part in sent if any("Generate explode" in line for line in part)]


def test_the_fallback_gap_sums_up_readings_before_they_are_dealt_out(spark, sf0001):
    lines = plan(sj.fallback_gap(spark, sf0001))
    assert not [line for line in lines if re.search(r"Window \[.*\], \[batch_id#\d+L?, cutoff#\d+\]", line)]


def test_the_settled_gap_pairs_readings_once_and_not_for_each_cutoff(spark, sf0001):
    neighbours = [line for line in plan(sj.stable_gap(spark, sf0001)) if "Generate explode" in line and "_lb#" in line]
    assert neighbours and not [line for line in neighbours if "cutoff#" in line]


def test_shared_results_are_stored_by_column(spark, sf0001):
    kept = Inputs(spark, sf0001, materialize=True).keep(spark.range(3).withColumn("other", F.lit("x")))
    assert kept.inputFiles() and all(f.endswith(".parquet") for f in kept.inputFiles())
    assert {r.id for r in kept.select("id").collect()} == {0, 1, 2}


@pytest.mark.parametrize("job", [bj.pill_series, bj.controller_series])
def test_series_are_gathered_by_device_and_not_by_cutoff(spark, sf0001, job):
    gathered = [line for line in plan(job(spark, sf0001)) if "collect_list" in line]
    assert gathered and not [line for line in gathered if re.search(r"keys=\[[^]]*cutoff#", line)]


def test_all_series_are_added_in_one_join_and_keep_rows_without_devices(spark):
    grid = spark.createDataFrame([(1, ts(0), ts(60), "p", "c"), (2, ts(0), ts(60), None, "c"), (3, ts(0), ts(60), None, None)],
                                 "batch_id long, start_date timestamp, cutoff timestamp, pill_id string, controller_id string")
    pill = spark.createDataFrame([("p", ts(5), 1.05, 20.0, 90.0), ("p", ts(90), 1.04, 20.0, 90.0)],
                                 "device_id string, time_utc timestamp, gravity_sg double, temperature_c double, battery_percent double")
    fridge = spark.createDataFrame([("c", ts(50), 19.0, 18.0), ("c", ts(10), 19.5, 18.0)],
                                   "device_id string, time_utc timestamp, temperature_c double, target_temperature_c double")
    rows = {r.batch_id: r for r in add_series(grid, pill, fridge).collect()}
    assert {k: [e.t for e in r.pill_series] for k, r in rows.items()} == {1: [ts(5)], 2: [], 3: []}
    assert {k: [e.t for e in r.controller_series] for k, r in rows.items()} == {1: [ts(10), ts(50)], 2: [ts(10), ts(50)], 3: []}


def test_the_latest_by_rank_may_have_become_known_long_before(spark):
    events = spark.createDataFrame([("a", ts(0), ts(-10)), ("a", ts(300), ts(-500))], "ek string, known timestamp, at timestamp")
    probes = spark.createDataFrame([("a", ts(310))], "pk string, pt timestamp")
    found = asof(probes, "pk", "pt", events, "ek", "known", {"x": (None, [])}, bucket=HOUR, rank="at")
    assert found.select(F.col("x.t")).first()[0] == ts(-10)


def test_readings_of_a_day_stay_together_when_cleaned(spark, sf0001):
    dealt = [line for line in plan(Inputs(spark, sf0001).pill) if "Exchange hashpartitioning" in line]
    assert len(dealt) == 1 and "_day#" in dealt[0] and "time_utc#" not in dealt[0]


def test_readings_are_not_dealt_out_to_find_their_batch(spark, sf0001):
    lines = plan(bj.gap_profile(spark, sf0001))
    assert not [line for line in lines if "Generate explode" in line or "_gb#" in line]


def test_guards_need_no_pill_readings_for_the_setpoint(spark, sf0001, monkeypatch):
    monkeypatch.setattr(vj.ft, "latest_values", None)
    assert vj._guarded(Inputs(spark, sf0001, materialize=True)).count() > 0
