"""Per-batch series, pairs, profiles, summaries and phase-log jobs.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame over the whole of the landed data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fermata.operators import batches as bt
from fermata.operators import dimensions as dim
from fermata.plans.inputs import Inputs
from fermata.sources import payloads


def pill_series(spark: SparkSession, root: str) -> DataFrame:
    """Time-ordered pill readings known at each batch cutoff."""
    inp = Inputs(spark, root)
    return bt.pill_series(inp.grid, inp.pill)


def controller_series(spark: SparkSession, root: str) -> DataFrame:
    """Time-ordered controller readings known at each batch cutoff."""
    inp = Inputs(spark, root)
    return bt.controller_series(inp.grid, inp.controller)


def control_series(spark: SparkSession, root: str) -> DataFrame:
    """Setpoint changes on each batch's controller since its start, per cutoff."""
    inp = Inputs(spark, root)
    return bt.control_series(inp.grid, inp.t.control_log)


def band_join_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All pill and controller reading pairs of a batch within ten minutes."""
    inp = Inputs(spark, root)
    b = inp.batches.select("batch_id", "pill_id", "controller_id", "start_date",
                           inp.until.alias("range_until"))
    return bt.band_join_pairs(b, inp.pill, inp.controller)


def gap_profile(spark: SparkSession, root: str) -> DataFrame:
    """Gap mean and spread per batch and fridge setpoint level."""
    inp = Inputs(spark, root)
    return bt.gap_profile(inp.batch_ranges, inp.pill, inp.controller)


def downsample_series(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's pill series thinned for reporting."""
    inp = Inputs(spark, root)
    return bt.downsample_series(inp.batch_ranges, inp.pill, inp.controller)


def dry_hops_due(spark: SparkSession, root: str) -> DataFrame:
    """Dry-hop additions due within a day after each cutoff."""
    inp = Inputs(spark, root)
    return bt.dry_hops_due(inp.grid, inp.t.batches, payloads.dry_hop_plan(inp.recipes))


def battery_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Battery level at each batch start, with a low-battery warning."""
    inp = Inputs(spark, root)
    return bt.battery_warnings(inp.batches, inp.pill)


def battery_drain(spark: SparkSession, root: str) -> DataFrame:
    """Battery fall per day over each batch and the days left."""
    inp = Inputs(spark, root)
    return bt.battery_drain(inp.batch_ranges, inp.pill)


def phase_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a batch's logged phase."""
    t = Inputs(spark, root).t
    return bt.phase_changes(t.phase_log, t.batches)


def phase_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Runs of each phase per batch, from the phase log."""
    t = Inputs(spark, root).t
    return bt.phase_timeline(t.phase_log, t.batches)


def phase_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """How long each phase lasts across finished batches."""
    t = Inputs(spark, root).t
    return bt.phase_duration_stats(bt.phase_timeline(t.phase_log, t.batches), t.batches)


def _summary(inp: Inputs) -> DataFrame:
    phases = bt.phase_runs(inp.t.phase_log, inp.t.batches)
    return bt.batch_summary(inp.batches, inp.batch_ranges, inp.pill, inp.t.control_log, phases, inp.until)


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per finished batch: gravity, alcohol, days, phase runs and setpoint changes."""
    return _summary(Inputs(spark, root))


def style_fermentation_stats(spark: SparkSession, root: str) -> DataFrame:
    """How finished batches fermented, per beer style."""
    inp = Inputs(spark, root)
    ctx = dim.recipe_context(inp.t.batches, inp.recipes, inp.yeasts)
    return bt.style_fermentation_stats(_summary(inp), ctx)


def attenuation_vs_yeast(spark: SparkSession, root: str) -> DataFrame:
    """Attenuation of finished batches against their yeast's expected range."""
    inp = Inputs(spark, root)
    ctx = dim.recipe_context(inp.t.batches, inp.recipes, inp.yeasts)
    return bt.attenuation_vs_yeast(_summary(inp), ctx)


def yeast_temperature_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Primary-fermentation readings outside the yeast's temperature range, per batch."""
    inp = Inputs(spark, root)
    ctx = dim.recipe_context(inp.t.batches, inp.recipes, inp.yeasts)
    return bt.yeast_temperature_compliance(inp.t.batches, inp.batch_ranges, inp.pill, ctx)


def device_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per pill: batches served, over what period, and readings delivered."""
    inp = Inputs(spark, root)
    return bt.device_utilization(inp.batch_ranges, inp.batches, inp.pill)


def batches_after_phase_log(spark: SparkSession, root: str) -> DataFrame:
    """The batch registry with phase state updated from the phase log."""
    t = Inputs(spark, root).t
    changes = bt.phase_changes(t.phase_log, t.batches)
    return bt.apply_phase_changes(t.batches, changes, t.phase_log).select(*t.batches.columns)

