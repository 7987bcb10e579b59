"""Derived inputs shared by the jobs of one run.

``Inputs`` wraps the landed tables of one folder and builds, on first use, the cleaned reading
tables, dimensions and the default analysis grid. Every attribute is a lazy DataFrame, so a job
only pays for what its plan references, and Spark reuses exchanges for repeated sub-plans.
"""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fermata.operators.grid import cutoff_grid, latest_time
from fermata.session import checkpoint_dir
from fermata.sources import payloads, readings
from fermata.sources.tables import Tables


class Inputs:
    def __init__(self, spark: SparkSession, root: str, until=None, step_hours: float = 24.0,
                 materialize: bool = False):
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)
        self._until = until
        self.step_hours = step_hours
        self.materialize = materialize

    def keep(self, df: DataFrame) -> DataFrame:
        """Store a shared intermediate result once when materializing.

        The result is written to the session's checkpoint folder (shared storage on a cluster),
        so later stages read it back instead of re-planning and recomputing its sub-plan, and a
        lost executor does not force recomputation from the raw tables. As Parquet it takes a fraction
        of the room of its rows, and each later step reads only its own columns.
        """
        if not self.materialize:
            return df
        path = f"{checkpoint_dir(self.spark).rstrip('/')}/kept-{uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # ---- cleaned readings -------------------------------------------------------------------
    @cached_property
    def pill(self) -> DataFrame:
        """Stored pill readings: one per lower-cased device and time, first delivery wins."""
        return self.keep(readings.clean_pill_readings(self.t.pill_telemetry))

    @property
    def pill_in_passing(self) -> DataFrame:
        """The same readings for a step that stores its own part of them: they are not stored just for it."""
        return self.pill if "pill" in vars(self) else readings.clean_pill_readings(self.t.pill_telemetry)

    @cached_property
    def controller(self) -> DataFrame:
        return self.keep(readings.clean_controller_readings(self.t.controller_telemetry))

    # ---- dimensions -------------------------------------------------------------------------
    @cached_property
    def devices(self) -> DataFrame:
        return payloads.sync_devices(self.t.device_feed)

    @cached_property
    def recipes(self) -> DataFrame:
        return payloads.sync_recipes(self.t.recipe_feed)

    @cached_property
    def yeasts(self) -> DataFrame:
        return payloads.sync_yeasts(self.t.yeast_feed)

    # ---- batches and grid -------------------------------------------------------------------
    @cached_property
    def until(self) -> Column:
        """End of the default grid: the latest landed pill reading time, unless given."""
        if self._until is not None:
            return F.lit(self._until).cast("timestamp")
        return latest_time(self.t.pill_telemetry)

    @cached_property
    def batches(self) -> DataFrame:
        """Batch registry with lower-cased device ids as ``pill_id`` and ``controller_id``."""
        return self.t.batches.withColumns({
            "pill_id": F.lower("pill_device_id"),
            "controller_id": F.lower("temp_controller_device_id"),
        })

    @cached_property
    def grid(self) -> DataFrame:
        """Default grid (one cutoff per step from each start to ``until``) with device ids."""
        return cutoff_grid(self.batches, self.until, self.step_hours, keep=["pill_id", "controller_id"])

    @cached_property
    def batch_ranges(self) -> DataFrame:
        """Per batch, the span of its pill's readings that belong to it.

        From ``start_date`` up to (not including) the next batch's start on the same pill (by
        start_date, then batch_id), else up to ``until`` inclusive. A window over the batch
        registry only: its size is the number of batches of one pill.
        """
        w = Window.partitionBy("pill_id").orderBy("start_date", "batch_id")
        b = self.batches.filter(F.col("pill_id").isNotNull())
        return b.select("batch_id", "pill_id", "controller_id", "start_date", "status", "beer_name",
                        "recipe_id", F.lead("start_date").over(w).alias("next_start"),
                        self.until.alias("range_until"))
