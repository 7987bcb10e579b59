"""Hand-built rows: batches on one pill, yeast ranges with gaps, a goal already passed, table versions."""

import datetime as dt

from pyspark.sql import functions as F

from fermata.operators import batches
from fermata.plans.analysis_jobs import own_readings
from fermata.plans.inputs import Inputs
from fermata.sources import versions


def test_readings_belong_to_the_batch_that_had_the_pill(spark, sf0001):
    inp = Inputs(spark, sf0001)
    own = own_readings(inp)
    ranges = inp.batch_ranges.select("batch_id", "start_date", "next_start")
    rows = own.withColumn("batch_id", F.split("device_id", "/")[1].cast("long")).join(ranges, "batch_id")
    assert rows.count() > 0
    assert rows.filter("time_utc < start_date or time_utc >= next_start").count() == 0
    assert rows.groupBy(F.split("device_id", "/")[0], "time_utc").count().filter("count > 1").count() == 0


def test_yeast_range_with_a_missing_bound_is_unknown(spark):
    summary = spark.createDataFrame([(1, 1.050, 1.030), (2, 1.050, 1.030), (3, None, None)], "batch_id long, og double, fg double")
    context = spark.createDataFrame([(1, None, 80.0), (2, 70.0, 80.0), (3, 70.0, 80.0)],
                                    "batch_id long, yeast_min_attenuation double, yeast_max_attenuation double")
    got = {r.batch_id: r for r in batches.attenuation_vs_yeast(summary, context).collect()}
    assert (got[1].within_range, got[1].shortfall_pct) == (None, None)
    assert got[2].within_range is False and round(got[2].shortfall_pct, 6) == 30.0
    assert (got[3].within_range, got[3].shortfall_pct) == (None, None)


def test_each_write_is_a_new_version(spark, tmp_path):
    base = f"file://{tmp_path}/table"
    assert versions.read_latest(spark, base) is None
    versions.write_version(spark.range(1), base)
    versions.write_version(spark.range(2), base)
    assert versions.versions(spark, base) == [0, 1] and versions.read_latest(spark, base).count() == 2
