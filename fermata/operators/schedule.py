"""The fixed daily times of the recurring job, and what it could know at each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fermata.functions.expr import MICROS_PER_DAY, MICROS_PER_HOUR, col_or, hours_between, micros
from fermata.operators.timejoin import asof

RUN_HOURS = (1, 5, 9, 13)  # UTC


def run_covering(time, hours: tuple[int, ...] = RUN_HOURS) -> Column:
    """The first run at or after ``time``: the one that covers it."""
    in_day = F.pmod(micros(time), F.lit(MICROS_PER_DAY))
    offset = F.lit(MICROS_PER_DAY + hours[0] * MICROS_PER_HOUR)
    for h in reversed(hours):
        offset = F.when(in_day <= h * MICROS_PER_HOUR, F.lit(h * MICROS_PER_HOUR)).otherwise(offset)
    return F.timestamp_micros(micros(time) - in_day + offset)


def runs_between(first, last, hours: tuple[int, ...] = RUN_HOURS) -> Column:
    """Array of all runs from ``first`` to ``last``, both included; null if ``first`` is later."""
    days = F.sequence(F.floor(micros(first) / MICROS_PER_DAY), F.floor(micros(last) / MICROS_PER_DAY))
    times = F.flatten(F.transform(days, lambda d: F.array(
        *[F.timestamp_micros(d * MICROS_PER_DAY + h * MICROS_PER_HOUR) for h in hours])))
    return F.when(col_or(first) <= col_or(last), F.filter(times, lambda t: t.between(col_or(first), col_or(last))))


def silent_at_runs(batches: DataFrame, readings: DataFrame, first_run: Column, last_run: Column,
                   silence_hours: float = 6.0) -> DataFrame:
    """Alerts for sensors of active batches that were silent for long at each run from first to last.

    ``readings`` (sensor, device_id, time_utc, run_at) say with which run each reading arrived; a run knows
    only what arrived with it or before. Alerts: run_at, batch_id, sensor, device_id, last_at, silent_hours.
    """
    sensors = F.array(F.struct(F.lit("pill").alias("sensor"), F.lower("pill_device_id").alias("device_id")),
                      F.struct(F.lit("controller").alias("sensor"), F.lower("temp_controller_device_id").alias("device_id")))
    runs = runs_between(F.greatest(run_covering("start_date"), first_run), last_run)
    probes = (batches.filter(F.col("status") == "active").select("batch_id", runs.alias("runs"), F.inline(sensors))
              .filter(F.col("device_id").isNotNull()).select("batch_id", "sensor", "device_id", F.explode("runs").alias("run_at"))
              .withColumn("_pk", F.concat_ws("|", "sensor", "device_id")))
    news = (readings.groupBy(F.concat_ws("|", "sensor", "device_id").alias("_ek"),
                             F.greatest("run_at", run_covering("time_utc")).alias("_seen_at"))
            .agg(F.max("time_utc").alias("_time")))
    last = asof(probes, "_pk", "run_at", news, "_ek", "_seen_at", {"_last": (None, [])}, bucket=MICROS_PER_DAY, rank="_time")
    hours = hours_between("run_at", F.col("_last.t"))
    return last.filter(F.col("_last").isNull() | (hours > silence_hours)).select(
        "run_at", "batch_id", "sensor", "device_id", F.col("_last.t").alias("last_at"), hours.alias("silent_hours"))
