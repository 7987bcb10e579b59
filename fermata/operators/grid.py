"""Analysis grids: one row per batch and cutoff.

A cutoff is the analysis time of a point-in-time snapshot. Everything keyed by ``(batch_id,
cutoff)`` reads only data at or before the cutoff, unless a job documents otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fermata.functions.expr import MICROS_PER_HOUR, local_day_label, micros


def latest_time(readings: DataFrame, time_col: str = "time_utc") -> Column:
    """The latest reading time as a scalar-subquery column (evaluated once, lazily)."""
    return readings.select(F.max(time_col)).scalar()


def _as_column(value) -> Column:
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    return F.lit(value).cast("timestamp")


def cutoff_grid(batches: DataFrame, until, step_hours: float = 24.0, start=None, keep: Sequence[str] = ()) -> DataFrame:
    """Cutoffs ``start + k * step`` for k = 0, 1, ... while not after ``until``, per batch.

    ``start`` overrides every batch's ``start_date``. A batch starting after ``until`` gets no
    rows. ``day_label`` is the cutoff's date at UTC+7 as ``dd/MM/yyyy``. Columns of ``batches`` named in
    ``keep`` follow.
    """
    step = int(step_hours * MICROS_PER_HOUR)
    u = _as_column(until)
    s = _as_column(start) if start is not None else F.col("start_date")
    n = F.floor((micros(u) - micros(s)) / F.lit(step))
    ks = F.when(micros(s) <= micros(u), F.sequence(F.lit(0).cast("long"), n.cast("long")))
    grid = (batches.select("batch_id", "start_date", s.alias("_s"), F.explode(ks).alias("_k"), *keep)
            .select("batch_id", "start_date",
                    F.timestamp_micros(micros("_s") + F.col("_k") * F.lit(step)).alias("cutoff"), *keep))
    return grid.select("batch_id", "start_date", "cutoff", local_day_label("cutoff").alias("day_label"), *keep)
