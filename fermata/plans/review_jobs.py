"""Review jobs: past analyses, setpoints and the pace of fermentations.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame over the whole of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fermata.operators import dimensions as dim
from fermata.operators import reviews
from fermata.plans.inputs import Inputs
from fermata.sources import readings


def late_data_review(spark: SparkSession, root: str) -> DataFrame:
    """For every logged analysis, what was known when it ran against what is known now."""
    inp = Inputs(spark, root, materialize=True)
    pill = inp.keep(readings.clean_pill_readings(inp.t.pill_telemetry, delivery=True))
    return reviews.late_data_review(inp.t.phase_log, inp.batches, pill)


def setpoint_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Setpoints that fridges ran at, matched with the change log: logged, unlogged and never applied."""
    inp = Inputs(spark, root, materialize=True)
    runs = inp.keep(reviews.setpoint_runs(inp.keep(inp.controller.select("device_id", "time_utc", "target_temperature_c"))))
    return reviews.setpoint_reconciliation(inp.t.control_log, runs)


def pace_vs_style(spark: SparkSession, root: str) -> DataFrame:
    """For each batch and day, attenuation so far against finished batches of the same style."""
    inp = Inputs(spark, root)
    return reviews.pace_vs_style(inp.t.phase_log, inp.t.batches, dim.recipe_context(inp.t.batches, inp.recipes, inp.yeasts))
