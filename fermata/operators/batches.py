"""Per-batch series, summaries and phase runs.

A batch's own readings are those of its pill from its start up to (not including) the next
batch's start on the same pill, else up to the end of the data (see ``Inputs.batch_ranges``).
Ranges of one pill never overlap, so each reading belongs to at most one batch.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fermata.functions.expr import (DEC, MICROS_PER_DAY, add_micros, days_between,
                                    hours_between, micros, normalize_phase)
from fermata.operators.features import KEY, TEN_MINUTES, controller_side, pill_side
from fermata.operators.thinning import thinned
from fermata.operators.timejoin import HOUR, asof, band_pairs, in_range, in_window, nearest

DAY = 24 * HOUR


def range_end(ranges: DataFrame):
    """Last instant of a batch's reading range: just before the next start, else the data end."""
    return F.coalesce(add_micros(F.col("next_start"), -1), F.col("range_until"))


def batch_readings(ranges: DataFrame, pill: DataFrame) -> DataFrame:
    """Pill readings inside each batch's own range, as ``p_*`` columns plus batch columns."""
    r = ranges.withColumn("range_end", range_end(ranges))
    return in_range(r, "pill_id", "start_date", "range_end", pill_side(pill), "p_dev", "p_t")


# ---- series ---------------------------------------------------------------------------------

def _device_series(rows: DataFrame, key: str, time: str, entry: Column, order: list[str] | None = None) -> DataFrame:
    """All rows of each device as one array of ``entry`` structs, in order of time (or of ``order``)."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order or [time])], entry.alias("e"))
    return (rows.groupBy(F.col(key).alias("_device")).agg(F.sort_array(F.collect_list(packed)).alias("_all"))
            .select("_device", F.transform("_all", lambda x: x["e"]).alias("_all")))


def _pill_entries(pill: DataFrame) -> DataFrame:
    entry = F.struct(F.col("p_t").alias("t"), F.col("p_sg").alias("sg"), F.col("p_temp").alias("temp"))
    return _device_series(pill_side(pill), "p_dev", "p_t", entry)


def _controller_entries(controller: DataFrame) -> DataFrame:
    entry = F.struct(F.col("c_t").alias("t"), F.col("c_temp").alias("temp"), F.col("c_target").alias("target"))
    return _device_series(controller_side(controller), "c_dev", "c_t", entry)


def _change_entries(control_log: DataFrame) -> DataFrame:
    logs = (control_log.filter(F.col("action") == "set_target_temperature")
            .select(F.lower("device_id").alias("l_dev"), F.col("changed_at").alias("l_t"),
                    F.col("log_id").alias("l_id"), "old_value", "new_value", "changed_by", "remark"))
    entry = F.struct(F.col("l_t").alias("t"), F.col("old_value").alias("old"),
                     F.col("new_value").alias("new"), F.col("changed_by").alias("by"),
                     F.col("remark").alias("remark"))
    return _device_series(logs, "l_dev", "l_t", entry, ["l_t", "l_id"])


def add_series(grid: DataFrame, pill: DataFrame | None = None, controller: DataFrame | None = None,
               control_log: DataFrame | None = None) -> DataFrame:
    """Add ``pill_series``, ``controller_series`` and ``control_series``, as far as their tables are given.

    Together the series hold cutoffs x readings entries. So a device's readings are gathered once, and each
    grid row takes its part of them where it is returned: add series last, since a later shuffle of the rows
    would move all those entries.
    """
    parts = [(name, key, entries(table), lower) for name, key, entries, table, lower in (
        ("pill_series", "pill_id", _pill_entries, pill, None),
        ("controller_series", "controller_id", _controller_entries, controller, None),
        ("control_series", "controller_id", _change_entries, control_log, "start_date")) if table is not None]
    keys = list(dict.fromkeys(key for _, key, _, _ in parts))
    devices = grid.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    for name, key, entries, _ in parts:
        devices = (devices.join(entries, F.col(f"_{key}") == F.col("_device"), "left").drop("_device")
                   .withColumnRenamed("_all", f"_{name}"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])

    def known(name: str, lower: str | None) -> Column:
        kind = devices.schema[f"_{name}"].dataType.simpleString()
        entries = F.filter(f"_{name}", lambda x: (x["t"] <= F.col("cutoff")) & (
            F.lit(True) if lower is None else x["t"] >= F.col(lower)))
        return F.coalesce(entries, F.array().cast(kind)).alias(name)

    return grid.hint("merge").join(devices, same, "left").select(*grid.columns, *[known(n, lower) for n, _, _, lower in parts])


def pill_series(grid: DataFrame, pill: DataFrame) -> DataFrame:
    """Time-ordered pill readings known at each cutoff (no lower bound)."""
    return add_series(grid, pill=pill).select(*KEY, F.col("pill_series").alias("series"))


def controller_series(grid: DataFrame, controller: DataFrame) -> DataFrame:
    """Time-ordered controller readings known at each cutoff (no lower bound)."""
    return add_series(grid, controller=controller).select(*KEY, F.col("controller_series").alias("series"))


def control_series(grid: DataFrame, control_log: DataFrame) -> DataFrame:
    """Setpoint changes on the batch's controller in [start_date, cutoff], as logged."""
    return add_series(grid, control_log=control_log).select(*KEY, F.col("control_series").alias("series"))


# ---- pairs and profiles -----------------------------------------------------------------------

def band_join_pairs(ranges_until: DataFrame, pill: DataFrame, controller: DataFrame) -> DataFrame:
    """Pill and controller readings of a batch within ten minutes of each other, every pair."""
    b = ranges_until.filter(F.col("pill_id").isNotNull() & F.col("controller_id").isNotNull())
    left = in_window(b.select("batch_id", "pill_id", "controller_id", "start_date", "range_until"),
                     "pill_id", "start_date", "range_until", pill_side(pill), "p_dev", "p_t", bucket=DAY)
    pairs = band_pairs(left.select("batch_id", "controller_id", "p_t", "p_temp"), "controller_id", "p_t",
                       controller_side(controller), "c_dev", "c_t", TEN_MINUTES)
    return pairs.select("batch_id", F.col("p_t").alias("pill_time"), F.col("c_t").alias("controller_time"),
                        (F.col("p_temp") - F.col("c_temp")).cast(DEC).alias("gap_c"))


def readings_with_nearest_controller(ranges: DataFrame, pill: DataFrame, controller: DataFrame) -> DataFrame:
    """Each of a batch's readings with its controller's nearest reading in either direction."""
    rows = batch_readings(ranges, pill)
    c = controller_side(controller)
    return nearest(rows, "controller_id", "p_t", c, "c_dev", "c_t", ["c_temp", "c_target"], name="_c")


def gap_profile(ranges: DataFrame, pill: DataFrame, controller: DataFrame) -> DataFrame:
    """Gap mean and spread per batch and fridge setpoint level (target rounded to 0.1)."""
    rows = readings_with_nearest_controller(ranges, pill, controller)
    gap = (F.col("p_temp") - F.col("_c.c_temp")).cast("double")
    level = F.round(F.col("_c.c_target"), 1).cast("decimal(18,1)")
    return (rows.filter(gap.isNotNull())
            .groupBy("batch_id", level.alias("target_level"))
            .agg(F.count(F.lit(1)).alias("n_points"), F.avg(gap).alias("mean_gap_c"),
                 F.stddev_samp(gap).alias("sd_gap_c")))


# ---- downsampling -----------------------------------------------------------------------------

def downsample_series(ranges: DataFrame, pill: DataFrame, controller: DataFrame,
                      sg_delta: str = "0.001", temp_delta: str = "0.2", heartbeat_hours: float = 3.0,
                      tail_hours: float = 6.0) -> DataFrame:
    """Thin each batch's pill series for reporting.

    Each reading carries its controller's target at the time; :func:`thinned` says which ones are kept.
    """
    rows = batch_readings(ranges, pill)
    c = controller_side(controller)
    tagged = asof(rows, "controller_id", "p_t", c, "c_dev", "c_t", {"_c": (None, ["c_target"])})
    series = tagged.select("batch_id", F.col("p_t").alias("time_utc"), F.col("p_sg").alias("sg"), F.col("p_temp").alias("temp"),
                           F.col("_c.c_target").alias("target"))
    return thinned(series, sg_delta, temp_delta, heartbeat_hours, tail_hours)


# ---- dry hops ---------------------------------------------------------------------------------

def dry_hops_due(grid: DataFrame, batches: DataFrame, plans: DataFrame) -> DataFrame:
    """Dry-hop additions falling due within a day after each cutoff, grouped by recipe day."""
    entries = (batches.select("batch_id", "recipe_id").join(plans, "recipe_id")
               .select("batch_id", F.posexplode("plan").alias("pos", "h"))
               .select("batch_id", "pos", F.trim(F.col("h.day")).try_cast("double").alias("hop_day"),
                       F.col("h.name").alias("name"),
                       F.coalesce(F.trim(F.col("h.amount_g")).try_cast("double"), F.lit(0.0)).alias("amount"))
               .filter(F.col("hop_day").isNotNull()))
    g = grid.select(*KEY, "start_date")
    due = add_micros(F.col("start_date"), (F.col("hop_day") * MICROS_PER_DAY).cast("long"))
    j = (g.join(entries, "batch_id").withColumn("due_at", due)
         .filter((F.col("due_at") >= F.col("cutoff"))
                 & (F.col("due_at") < add_micros(F.col("cutoff"), DAY))))
    return (j.groupBy(*KEY, "hop_day", "due_at")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "name"))).alias("_n"),
                 F.sum("amount").alias("total_amount_g"))
            .select(*KEY, "hop_day", "due_at", F.transform("_n", lambda x: x["name"]).alias("hop_names"),
                    "total_amount_g"))


# ---- battery --------------------------------------------------------------------------------

def battery_warnings(batches: DataFrame, pill: DataFrame, low: float = 30.0) -> DataFrame:
    """The pill's latest battery level at or before each batch start; warn under 30 percent."""
    b = batches.filter(F.col("pill_id").isNotNull()).select("batch_id", "pill_id", "start_date")
    p = pill_side(pill)
    j = asof(b, "pill_id", "start_date", p, "p_dev", "p_t", {"_batt": (F.col("p_batt").isNotNull(), ["p_batt"])})
    batt = F.col("_batt.p_batt")
    return j.select("batch_id", "pill_id", batt.alias("battery_percent"), (batt < low).alias("low_battery"))


def battery_drain(ranges: DataFrame, pill: DataFrame) -> DataFrame:
    """Battery fall per day over a batch's readings and the days left at that rate."""
    rows = batch_readings(ranges, pill).filter(F.col("p_batt").isNotNull())
    agg = rows.groupBy("batch_id").agg(F.min(F.struct("p_t", "p_batt")).alias("_f"),
                                       F.max(F.struct("p_t", "p_batt")).alias("_l"),
                                       F.count(F.lit(1)).alias("_n"))
    days = days_between(F.col("_l.p_t"), F.col("_f.p_t"))
    drain = F.when((F.col("_n") >= 2) & (days > 0),
                   (F.col("_f.p_batt") - F.col("_l.p_batt")).cast("double") / days)
    out = ranges.select("batch_id").join(agg, "batch_id", "left").withColumn("drain", drain)
    return out.select("batch_id", F.col("_f.p_batt").alias("first_battery"),
                      F.col("_l.p_batt").alias("last_battery"), F.col("drain").alias("drain_pct_per_day"),
                      F.when(F.col("drain") > 0, F.col("_l.p_batt").cast("double") / F.col("drain"))
                      .alias("days_left"))


# ---- phase log ------------------------------------------------------------------------------

def kept_phases(phase_log: DataFrame, batches: DataFrame) -> DataFrame:
    """Phase-log rows with a recognised phase, of batches that exist."""
    known = batches.select("batch_id").distinct()
    return (phase_log.select("log_id", "batch_id", "checked_at",
                             normalize_phase("detected_phase").alias("phase"))
            .filter(F.col("phase").isNotNull())
            .join(known, "batch_id", "left_semi"))


def phase_changes(phase_log: DataFrame, batches: DataFrame) -> DataFrame:
    """Every change of a batch's logged phase, starting from 'lag'."""
    rows = kept_phases(phase_log, batches)
    w = Window.partitionBy("batch_id").orderBy("checked_at", "log_id")
    prev = F.lag("phase", 1, "lag").over(w)
    return (rows.withColumn("from_phase", prev)
            .filter(F.col("phase") != F.col("from_phase"))
            .select("batch_id", F.col("checked_at").alias("changed_at"), "from_phase",
                    F.col("phase").alias("to_phase")))


def apply_phase_changes(batches: DataFrame, changes: DataFrame, phase_log: DataFrame) -> DataFrame:
    """Batches with ``current_phase`` set to the last logged phase and ``last_alert_at`` to the
    time of the last change; batches without kept rows are unchanged."""
    rows = kept_phases(phase_log, batches)
    last = rows.groupBy("batch_id").agg(F.max(F.struct("checked_at", "log_id", "phase")).alias("_l"))
    last_change = changes.groupBy("batch_id").agg(F.max("changed_at").alias("_lc"))
    j = batches.join(last, "batch_id", "left").join(last_change, "batch_id", "left")
    return j.withColumns({"current_phase": F.coalesce(F.col("_l.phase"), F.col("current_phase")),
                          "last_alert_at": F.coalesce(F.col("_lc"), F.col("last_alert_at"))}
                         ).drop("_l", "_lc")


def phase_runs(phase_log: DataFrame, batches: DataFrame) -> DataFrame:
    """Runs of consecutive checks with the same phase, per batch, numbered from 1 in ``run``."""
    rows = kept_phases(phase_log, batches)
    w = Window.partitionBy("batch_id").orderBy("checked_at", "log_id")
    starts = rows.withColumn("_new", (F.lag("phase").over(w).isNull()
                                      | (F.lag("phase").over(w) != F.col("phase"))).cast("int"))
    runs = starts.withColumn("run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("batch_id", "run").agg(
        F.first("phase").alias("phase"), F.min("checked_at").alias("from_at"),
        F.max("checked_at").alias("to_at"), F.count(F.lit(1)).alias("n_checks"))


def phase_timeline(phase_log: DataFrame, batches: DataFrame) -> DataFrame:
    """The phase runs of each batch, without their numbers."""
    return phase_runs(phase_log, batches).select("batch_id", "phase", "from_at", "to_at", "n_checks")


def phase_duration_stats(timeline: DataFrame, batches: DataFrame) -> DataFrame:
    done = batches.filter(F.col("status") == "done").select("batch_id")
    runs = timeline.join(done, "batch_id", "left_semi").withColumn("h", hours_between("to_at", "from_at"))
    return runs.groupBy("phase").agg(F.countDistinct("batch_id").alias("n_batches"),
                                     F.count(F.lit(1)).alias("n_runs"), F.avg("h").alias("mean_hours"),
                                     F.max("h").alias("max_hours"))


# ---- summaries ---------------------------------------------------------------------------------

def batch_summary(batches: DataFrame, ranges: DataFrame, pill: DataFrame, control_log: DataFrame,
                  phases: DataFrame, until) -> DataFrame:
    """Per finished batch: OG, FG, alcohol, days, setpoint changes and phase runs.

    ``phases`` are numbered runs as from :func:`phase_runs`; the last one gives the final phase.

    Finished batches without a pill have no readings but still get a row.
    """
    spans = ranges.select("batch_id", "next_start")
    done = (batches.filter(F.col("status") == "done")
            .select("batch_id", "beer_name", "pill_id", "controller_id", "start_date")
            .join(spans, "batch_id", "left").withColumn("range_until", until))
    done = done.withColumn("range_end", range_end(done))
    rows = batch_readings(ranges.filter(F.col("status") == "done"), pill)
    agg = rows.groupBy("batch_id").agg(
        F.min(F.when(F.col("p_sg").isNotNull(), F.struct("p_t", "p_sg"))).alias("_og"),
        F.max(F.when(F.col("p_sg").isNotNull(), F.struct("p_t", "p_sg"))).alias("_fg"),
        F.max("p_t").alias("_last"))
    logs = (control_log.filter(F.col("action") == "set_target_temperature")
            .select(F.lower("device_id").alias("l_dev"), F.col("changed_at").alias("l_t")))
    n_chg = (done.join(logs, (F.col("controller_id") == F.col("l_dev"))
                       & F.col("l_t").between(F.col("start_date"), F.col("range_end")))
             .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_setpoint_changes")))
    runs = phases.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_phase_runs"),
                                          F.max(F.struct("run", "phase")).alias("_fp"))
    j = (done.join(agg, "batch_id", "left").join(n_chg, "batch_id", "left").join(runs, "batch_id", "left"))
    og, fg = F.col("_og.p_sg"), F.col("_fg.p_sg")
    return j.select("batch_id", "beer_name", og.alias("og"), fg.alias("fg"),
                    ((og - fg).cast("double") * 131.25).alias("abv_pct"),
                    days_between("_last", "start_date").alias("days"),
                    F.coalesce("n_setpoint_changes", F.lit(0)).cast("long").alias("n_setpoint_changes"),
                    F.coalesce("n_phase_runs", F.lit(0)).cast("long").alias("n_phase_runs"),
                    F.col("_fp.phase").alias("final_phase"))


def yeast_temperature_compliance(batches: DataFrame, ranges: DataFrame, pill: DataFrame,
                                 context: DataFrame, hours: float = 168.0) -> DataFrame:
    """Primary-fermentation readings below or above the yeast's temperature range, per batch."""
    rows = batch_readings(ranges, pill).filter(
        F.col("p_temp").isNotNull()
        & (micros("p_t") - micros("start_date") <= F.lit(int(hours * HOUR))))
    y = context.select("batch_id", "yeast_min_temp_c", "yeast_max_temp_c")
    j = rows.select("batch_id", "p_temp").join(y, "batch_id")
    agg = j.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum((F.col("p_temp") < F.col("yeast_min_temp_c")).cast("long")).alias("_below"),
        F.sum((F.col("p_temp") > F.col("yeast_max_temp_c")).cast("long")).alias("_above"))
    out = batches.select("batch_id").join(y, "batch_id", "left").join(agg, "batch_id", "left")
    return out.select("batch_id", "yeast_min_temp_c", "yeast_max_temp_c",
                      F.coalesce("_n", F.lit(0)).cast("long").alias("n_readings"),
                      F.when(F.col("yeast_min_temp_c").isNotNull(), F.coalesce("_below", F.lit(0)))
                      .cast("long").alias("n_below"),
                      F.when(F.col("yeast_max_temp_c").isNotNull(), F.coalesce("_above", F.lit(0)))
                      .cast("long").alias("n_above"))


def device_utilization(ranges: DataFrame, batches: DataFrame, pill: DataFrame) -> DataFrame:
    """Per pill: batches served, their start span, readings delivered and readings outside batches."""
    per_pill = (batches.filter(F.col("pill_id").isNotNull()).groupBy(F.col("pill_id").alias("device_id"))
                .agg(F.count(F.lit(1)).alias("n_batches"), F.min("start_date").alias("first_start"),
                     F.max("start_date").alias("last_start")))
    total = pill.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_readings"))
    inside = batch_readings(ranges, pill).groupBy(F.col("pill_id").alias("device_id")).agg(
        F.count(F.lit(1)).alias("_inside"))
    j = per_pill.join(total, "device_id", "left").join(inside, "device_id", "left")
    n = F.coalesce("n_readings", F.lit(0))
    return j.select("device_id", "n_batches", "first_start", "last_start", n.cast("long").alias("n_readings"),
                    (n - F.coalesce("_inside", F.lit(0))).cast("long").alias("n_readings_outside"))


def attenuation_vs_yeast(summary: DataFrame, context: DataFrame) -> DataFrame:
    j = summary.select("batch_id", "og", "fg").join(
        context.select("batch_id", "yeast_min_attenuation", "yeast_max_attenuation"), "batch_id", "left")
    og, fg = F.col("og"), F.col("fg")
    att = F.when(og > 1, (og - fg).cast("double") * 100.0 / (og - F.lit(1)).cast("double"))
    lo, hi = F.col("yeast_min_attenuation").cast("double"), F.col("yeast_max_attenuation").cast("double")
    return j.select("batch_id", att.alias("attenuation_pct"), "yeast_min_attenuation",
                    "yeast_max_attenuation",
                    F.when(lo.isNotNull() & hi.isNotNull() & att.isNotNull(), (lo <= att) & (att <= hi)).alias("within_range"),
                    F.when(lo.isNotNull() & att.isNotNull(), F.greatest(lo - att, F.lit(0.0))).alias("shortfall_pct"))


def style_fermentation_stats(summary: DataFrame, context: DataFrame) -> DataFrame:
    j = summary.join(context.select("batch_id", "style_name"), "batch_id", "left")
    return j.groupBy("style_name").agg(
        F.count(F.lit(1)).alias("n_batches"), F.avg(F.col("og").cast("double")).alias("mean_og"),
        F.avg(F.col("fg").cast("double")).alias("mean_fg"), F.avg("abv_pct").alias("mean_abv_pct"),
        F.avg("days").alias("mean_days"))

