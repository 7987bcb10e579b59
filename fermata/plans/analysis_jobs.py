"""Analysis jobs: snapshot, features, phases, outlook, advice, backtest and batch status.

All of them share one feature plan per grid (:func:`analysis_features`). The backtest variant
bounds every look-up by the cutoff (no look-ahead), so a cutoff's result never changes when
later readings arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fermata.functions.expr import local_day_label
from fermata.operators import batches as bt
from fermata.operators import dimensions as dim
from fermata.operators import features as ft
from fermata.operators import health
from fermata.operators import phases as ph
from fermata.operators.grid import cutoff_grid
from fermata.operators.timejoin import in_range
from fermata.plans.inputs import Inputs
from fermata.sources import payloads

KEY = ft.KEY


def own_readings(inp: Inputs, key: Column | None = None) -> DataFrame:
    """Pill readings of each batch's own time on its pill, with pill and batch (or ``key``) as ``device_id``.

    A pill serves one batch after another, so a batch is never judged on its successor's beer.
    """
    own = inp.batch_ranges.select(F.col("batch_id").alias("own_batch"), F.col("pill_id").alias("own_device"),
                                  F.col("start_date").alias("own_from"), "next_start", "range_until")
    own = own.withColumn("own_to", bt.range_end(own)).drop("next_start", "range_until")
    pill = inp.pill_in_passing
    rows = in_range(own, "own_device", "own_from", "own_to", pill, "device_id", "time_utc")
    if key is None:
        key = F.concat_ws("/", "own_device", F.col("own_batch").cast("string"))
    return rows.withColumn("device_id", key).select(*pill.columns)


def analysis_features(inp: Inputs, grid: DataFrame, no_lookahead: bool = False) -> DataFrame:
    """Per grid row: latest values, staleness, trends, progress, gaps, stuck flag, estimate.

    Every row of the grid stays; those after the pill's next batch began see a silent pill. A batch's id
    stands for its part of the pill's readings: it is shorter than the pill's, and readings are dealt out often.
    """
    grid = grid.select(*KEY, "start_date", F.when(F.col("pill_id").isNotNull(), F.col("batch_id")).alias("pill_id"), "controller_id")
    readings = inp.keep(own_readings(inp, F.col("own_batch")))
    known = inp.keep(ft.latest_readings(grid, readings, inp.controller, inp.t.control_log))
    features = ft.all_features(known, readings, inp.controller, no_lookahead)
    pills = inp.batches.select("batch_id", F.col("pill_id").alias("shared_pill"))
    return (features.join(F.broadcast(pills), "batch_id", "left").withColumn("pill_id", F.col("shared_pill"))
            .drop("shared_pill"))


def _classified(inp: Inputs, grid: DataFrame, no_lookahead: bool = False) -> DataFrame:
    feats = inp.keep(analysis_features(inp, grid, no_lookahead))
    batches = inp.t.batches.select("batch_id", "recipe_id", "beer_name")
    return ph.classify_phase(feats).join(batches, "batch_id", "left")


def _advice(inp: Inputs, grid: DataFrame, no_lookahead: bool = False) -> DataFrame:
    outlook = ph.transition_outlook(_classified(inp, grid, no_lookahead))
    steps = payloads.fermentation_steps(inp.recipes)
    return ph.pill_eta(ph.recommend_target(outlook, steps))


def classify_phase(spark: SparkSession, root: str) -> DataFrame:
    """One of seven phases and a stuck flag per batch and cutoff, by deterministic rules."""
    inp = Inputs(spark, root, materialize=True)
    c = _classified(inp, inp.grid)
    return c.select(*KEY, "phase", "stuck_flag", "velocity_sg_per_day", "attenuation_pct",
                    "current_gap_c", "pill_temp", "pill_stale_hours", "baseline_temp_c")


def transition_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Whether a phase change is near, which comes next, and readiness to package."""
    inp = Inputs(spark, root, materialize=True)
    o = ph.transition_outlook(_classified(inp, inp.grid))
    return o.select(*KEY, "phase", "hours_in_phase", "approaching_transition", "next_phase",
                    "batch_ready_to_package")


def recommend_target(spark: SparkSession, root: str) -> DataFrame:
    """Pill temperature to aim for before a rest or crash and the setpoint that reaches it."""
    inp = Inputs(spark, root, materialize=True)
    a = _advice(inp, inp.grid)
    return a.select(*KEY, "phase", "next_phase", "baseline_temp_c", "stable_gap_c", "current_target",
                    "recommended_pill_temp_c", "recommended_controller_target_c")


def pill_eta(spark: SparkSession, root: str) -> DataFrame:
    """Hours until the pill reaches the recommended temperature, and the arrival time."""
    inp = Inputs(spark, root, materialize=True)
    a = _advice(inp, inp.grid)
    return a.select(*KEY, "next_phase", "pill_temp", "ramp_c_per_hour", "recommended_pill_temp_c",
                    "eta_hours", "eta_at")


SNAPSHOT_COLUMNS = [
    "batch_id", "beer_name", "current_phase", "prep_alerted_for_phase", "controller_name", "pill_id",
    "controller_id", "start_date", "cutoff", "simulated_day_label", "recipe_id",
    "pill_series", "controller_series", "control_series",
    "recipe_name", "style_name", "recipe_og", "recipe_fg", "recipe_fermentation_temp_c",
    "fermentation_steps", "dry_hop_plan",
    "yeast_name", "yeast_min_temp_c", "yeast_max_temp_c", "yeast_attenuation", "yeast_min_attenuation",
    "yeast_max_attenuation",
    "pill_stale_hours", "pill_last_at", "pill_battery_percent",
    "fallback_gap_c", "fallback_gap_points", "fallback_gap_sd", "stable_gap_c", "stable_gap_points",
]


def snapshot(inp: Inputs, grid: DataFrame, with_series: bool = True) -> DataFrame:
    """The 35-column point-in-time snapshot per batch and cutoff.

    The three series arrays hold every reading up to the cutoff, so their total size grows with
    cutoffs x readings; ``with_series=False`` leaves them empty for large backtests.
    """
    ctx = dim.batch_context(inp.t.batches, inp.devices).select("batch_id", "beer_name", "controller_name",
                                                               "recipe_id")
    extra = inp.t.batches.select("batch_id", F.lit(None).cast("string").alias("current_phase"),
                                 "prep_alerted_for_phase")
    rc = dim.recipe_context(inp.t.batches, inp.recipes, inp.yeasts)
    steps = payloads.fermentation_steps(inp.recipes).withColumnRenamed("steps", "fermentation_steps")
    plan = payloads.dry_hop_plan(inp.recipes).withColumnRenamed("plan", "dry_hop_plan")
    known = inp.keep(ft.latest_readings(grid, inp.pill, inp.controller))
    latest = ft.latest_values(grid, inp.pill, inp.controller, known).select(*KEY, "pill_battery_percent")
    stale = ft.pill_staleness(grid, inp.pill, known)
    stable = ft.stable_gap(ft.settled_window(grid, inp.t.control_log), inp.pill, inp.controller)
    fallback = ft.fallback_gap(grid, inp.pill, inp.controller, known=known)
    out = (grid.select(*KEY, "start_date", "pill_id", "controller_id",
                       local_day_label("cutoff").alias("simulated_day_label"))
           .join(ctx, "batch_id", "left").join(extra, "batch_id", "left").join(rc, "batch_id", "left")
           .join(steps, "recipe_id", "left").join(plan, "recipe_id", "left"))
    for part in (latest, stale, stable, fallback):
        out = out.join(part, KEY, "left")
    if with_series:
        out = bt.add_series(out, inp.pill, inp.controller, inp.t.control_log)
    else:
        out = out.withColumns({
            "pill_series": F.array().cast("array<struct<t:timestamp,sg:decimal(18,13),temp:decimal(18,13)>>"),
            "controller_series": F.array().cast(
                "array<struct<t:timestamp,temp:decimal(18,13),target:decimal(18,13)>>"),
            "control_series": F.array().cast(
                "array<struct<t:timestamp,old:string,new:string,by:string,remark:string>>")})
    empty_steps = "array<struct<step_temp_c:double,step_time:double,step_type:string>>"
    empty_plan = "array<struct<day:string,name:string,amount_g:string>>"
    out = out.withColumns({"fermentation_steps": F.coalesce("fermentation_steps", F.array().cast(empty_steps)),
                           "dry_hop_plan": F.coalesce("dry_hop_plan", F.array().cast(empty_plan))})
    return out.select(*SNAPSHOT_COLUMNS)


def fermentation_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The point-in-time snapshot per batch and daily cutoff that feeds analysis and reports."""
    inp = Inputs(spark, root, materialize=True)
    return snapshot(inp, inp.grid)


BACKTEST_COLUMNS = [
    "batch_id", "cutoff", "beer_name", "recipe_id", "hours_in", "pill_sg", "pill_temp", "controller_temp",
    "current_target", "pill_stale_hours", "pill_is_stale", "estimated_beer_temp_c", "velocity_sg_per_day",
    "ramp_c_per_hour", "og", "attenuation_pct", "abv_pct", "stable_gap_c", "stable_gap_points",
    "fallback_gap_c", "fallback_gap_points", "phase", "stuck_flag", "hours_in_phase",
    "approaching_transition", "next_phase", "batch_ready_to_package", "recommended_pill_temp_c",
    "recommended_controller_target_c", "eta_hours", "eta_at",
]


def backtest(inp: Inputs, step_hours: float = 12.0, start=None) -> DataFrame:
    """Every batch at every past cutoff from stored readings only, with no look-ahead."""
    grid = cutoff_grid(inp.batches, inp.until, step_hours, start, keep=["pill_id", "controller_id"])
    return _advice(inp, grid, no_lookahead=True).select(*BACKTEST_COLUMNS)


def phase_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Analysis of every batch at every 12-hour cutoff, writing nothing back."""
    return backtest(Inputs(spark, root, materialize=True))


def status_at(inp: Inputs, as_of=None) -> DataFrame:
    """Read-only status of active batches at ``as_of``: the daily grid plus that time.

    History (earlier cutoffs) feeds the phase rules; only the ``as_of`` row is kept, with the
    phase at the previous cutoff and whether it changed.
    """
    until = inp.until if as_of is None else F.lit(as_of).cast("timestamp")
    active = inp.t.batches.filter((F.col("status") == "active") & (F.col("start_date") <= until))
    g = cutoff_grid(active, until, inp.step_hours)
    last = active.select("batch_id", "start_date", until.alias("cutoff"),
                         local_day_label(until).alias("day_label"))
    grid = (g.unionByName(last).dropDuplicates(["batch_id", "cutoff"])
            .join(inp.batches.select("batch_id", "pill_id", "controller_id"), "batch_id"))
    a = _advice(inp, grid)
    w = Window.partitionBy("batch_id").orderBy("cutoff")
    a = a.withColumn("previous_phase", F.lag("phase").over(w))
    return (a.filter(F.col("cutoff") == until)
            .select("batch_id", "cutoff", "beer_name", "pill_at", "pill_sg", "pill_temp", "controller_at",
                    "controller_temp", "current_target", "pill_battery_percent", "pill_stale_hours",
                    "velocity_sg_per_day", "attenuation_pct", "abv_pct", "phase", "previous_phase",
                    (~F.col("phase").eqNullSafe(F.col("previous_phase"))).alias("phase_changed"),
                    "next_phase", "recommended_controller_target_c", "eta_hours"))


def batch_status(spark: SparkSession, root: str) -> DataFrame:
    """Read-only status of active batches at the latest reading time."""
    return status_at(Inputs(spark, root, materialize=True))


def scheduled_analysis(spark: SparkSession, root: str) -> DataFrame:
    """One run of the recurring job at the latest reading time, as a result table.

    Both sensor feeds are taken as stored (first delivery wins), active batches are analysed,
    each gets the phase-log row it would append and the silence alerts raised for it.
    """
    inp = Inputs(spark, root, materialize=True)
    status = status_at(inp)
    alerts = (health.silent_sensors(inp.t.batches, inp.t.pill_telemetry, inp.t.controller_telemetry, inp.until)
              .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_silence_alerts")))
    logged = inp.t.phase_log.select("batch_id", F.col("checked_at").alias("cutoff"), F.lit(True).alias("_logged"))
    return (status.join(alerts, "batch_id", "left").join(logged, ["batch_id", "cutoff"], "left")
            .select("batch_id", "cutoff", "phase", "previous_phase", "phase_changed", "next_phase",
                    F.round("pill_sg", 3).alias("gravity_sg"), F.round("pill_temp", 2).alias("temperature_c"),
                    F.round("controller_temp", 2).alias("controller_temp_c"),
                    F.round("current_target", 2).alias("target_temperature_c"),
                    "velocity_sg_per_day", F.round("abv_pct", 2).alias("abv_percent"),
                    F.coalesce("n_silence_alerts", F.lit(0)).alias("n_silence_alerts"),
                    F.col("_logged").isNull().alias("appends_phase_log")))
