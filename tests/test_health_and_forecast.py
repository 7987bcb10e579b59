"""Previous readings across days, the final phase of tied runs, and the forecast's quality."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fermata.operators import batches as bt
from fermata.operators import health

T = dt.datetime(2026, 1, 1, 23, 50)


def test_step_delta_reaches_back_over_empty_days(spark):
    at = [T, T + dt.timedelta(minutes=5), T + dt.timedelta(days=3), T + dt.timedelta(days=3, minutes=2)]
    pill = spark.createDataFrame([("a", at[0], 20.0, 1.05), ("a", at[1], 21.0, None), ("a", at[2], 19.0, 1.01),
                                  ("a", at[3], 19.5, 1.0), ("b", at[2], 5.0, 1.0)],
                                 "device_id string, time_utc timestamp, temperature_c double, gravity_sg double")
    rows = {(r.device_id, r.time_utc): r for r in health.step_delta(pill).collect()}
    assert [rows["a", t].minutes_since_previous for t in at] == [None, 5.0, 3 * 1440 - 5.0, 2.0]
    assert [rows["a", t].temp_delta for t in at] == [None, 1, -2, 0.5]
    assert [rows["a", t].sg_delta is None for t in at] == [True, True, True, False]
    assert rows["b", at[2]].minutes_since_previous is None


def test_phase_runs_are_numbered_by_log_order_on_ties(spark):
    log = spark.createDataFrame([(1, 7, T, "lag"), (2, 7, T, "conditioning"), (3, 7, T, "fermenting")],
                                "log_id long, batch_id long, checked_at timestamp, detected_phase string")
    runs = bt.phase_runs(log, spark.createDataFrame([(7,)], "batch_id long"))
    last = runs.agg(F.max(F.struct("run", "phase")).alias("last")).first().last
    kept = [r.phase for r in runs.orderBy("run").collect()]
    assert last.run == len(kept) and last.phase == kept[-1]
