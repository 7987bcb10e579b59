"""Point-in-time features per batch and cutoff.

Inputs are a grid (``batch_id, start_date, cutoff, pill_id, controller_id``) and the cleaned
reading tables. Every feature reads only readings at or before its cutoff, except where a rule
says otherwise (the settled gap looks up to ten minutes past the cutoff on the controller side).
Look-backs use :mod:`fermata.operators.timejoin`, so the cost is linear in the readings that fall
inside the windows, never cutoffs x all earlier readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fermata.functions.expr import (MICROS_PER_HOUR, add_hours, add_micros, days_between, hours_between,
                                    micros)
from fermata.operators.health import previous_reading
from fermata.operators.timejoin import DAY, HOUR, around, asof, band_pairs, in_range, in_window

KEY = ["batch_id", "cutoff"]
TEN_MINUTES = 10 * 60 * 1_000_000


def pill_side(pill: DataFrame) -> DataFrame:
    return pill.select(F.col("device_id").alias("p_dev"), F.col("time_utc").alias("p_t"),
                       F.col("gravity_sg").alias("p_sg"), F.col("temperature_c").alias("p_temp"),
                       F.col("battery_percent").alias("p_batt"))


def controller_side(controller: DataFrame) -> DataFrame:
    return controller.select(F.col("device_id").alias("c_dev"), F.col("time_utc").alias("c_t"),
                             F.col("temperature_c").alias("c_temp"),
                             F.col("target_temperature_c").alias("c_target"))


def _grid_keys(grid: DataFrame) -> DataFrame:
    return grid.select("batch_id", "start_date", "cutoff", "pill_id", "controller_id")


# ---- latest values ------------------------------------------------------------------------------

def latest_readings(grid: DataFrame, pill: DataFrame, controller: DataFrame, control_log: DataFrame | None = None) -> DataFrame:
    """Per cutoff, its devices' latest readings: of all, and of those with a battery level, gravity or temperature.

    Several features start from these. Given as their ``known``, they are looked up once for all of them.
    With ``control_log``, the controller's last setpoint change is looked up along with its readings.
    """
    with_pill = asof(_grid_keys(grid), "pill_id", "cutoff", pill_side(pill), "p_dev", "p_t", {
        "_batt": (F.col("p_batt").isNotNull(), ["p_batt"]),
        "_pill": (None, ["p_sg", "p_temp"]),
        "_sg": (F.col("p_sg").isNotNull(), ["p_sg"]),
        "_temp": (F.col("p_temp").isNotNull(), ["p_temp"]),
    })
    picks = {"_ctl": (None, ["c_temp", "c_target"]), "_ctemp": (F.col("c_temp").isNotNull(), ["c_temp"])}
    events = controller_side(controller)
    if control_log is not None:
        changes = setpoint_changes(control_log).distinct().toDF("c_dev", "c_t").withColumn("change", F.lit(True))
        events = events.unionByName(changes, allowMissingColumns=True)
        picks |= {"_ctl": (F.col("change").isNull(), ["c_temp", "c_target"]), "_chg": (F.col("change").isNotNull(), [])}
    return asof(with_pill, "controller_id", "cutoff", events, "c_dev", "c_t", picks)


def latest_values(grid: DataFrame, pill: DataFrame, controller: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Latest battery (non-null), latest pill reading and latest controller reading per cutoff."""
    both = latest_readings(grid, pill, controller) if known is None else known
    return both.select(*KEY, "start_date", "pill_id", "controller_id", *_latest())


def _latest(target: str = "target") -> list[Column]:
    return [F.col("_batt.p_batt").alias("pill_battery_percent"),
            F.col("_pill.t").alias("pill_at"), F.col("_pill.p_sg").alias("pill_sg"),
            F.col("_pill.p_temp").alias("pill_temp"),
            F.col("_ctl.t").alias("controller_at"), F.col("_ctl.c_temp").alias("controller_temp"),
            F.col("_ctl.c_target").alias(target)]


def current_target(grid: DataFrame, controller: DataFrame) -> DataFrame:
    """Setpoint in the latest controller reading per cutoff, as ``current_target``."""
    latest = asof(_grid_keys(grid), "controller_id", "cutoff", controller_side(controller), "c_dev", "c_t",
                  {"_ctl": (None, ["c_target"])})
    return latest.select(*KEY, F.col("_ctl.c_target").alias("current_target"))


def pill_staleness(grid: DataFrame, pill: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Latest pill reading time at or before the cutoff (no lower bound) and hours since."""
    last = known
    if last is None:
        last = asof(_grid_keys(grid), "pill_id", "cutoff", pill_side(pill), "p_dev", "p_t", {"_pill": (None, [])})
    return last.select(*KEY, F.col("_pill.t").alias("pill_last_at"), _silence())


def _silence() -> Column:
    return hours_between("cutoff", F.col("_pill.t")).alias("pill_stale_hours")


# ---- settled window and gaps ---------------------------------------------------------------

def setpoint_changes(control_log: DataFrame) -> DataFrame:
    """Logged setpoint changes (action exactly ``set_target_temperature``), ids lower-cased."""
    return (control_log.filter(F.col("action") == "set_target_temperature")
            .select(F.lower("device_id").alias("l_dev"), F.col("changed_at").alias("l_t"))
            .filter(F.col("l_t").isNotNull()))


def settled_window(grid: DataFrame, control_log: DataFrame, settle_hours: float = 2.0,
                   lookback_hours: float = 12.0) -> DataFrame:
    """Window start: the later of last setpoint change + 2 h and cutoff - 12 h.

    The last change has no lower bound (it may predate the batch); without one the batch start
    stands in.
    """
    g = _grid_keys(grid)
    changes = setpoint_changes(control_log).distinct()
    last = asof(g, "controller_id", "cutoff", changes, "l_dev", "l_t", {"_chg": (None, [])})
    return last.select(*KEY, "start_date", "pill_id", "controller_id", *_settled(settle_hours, lookback_hours))


def _settled(settle_hours: float = 2.0, lookback_hours: float = 12.0) -> list[Column]:
    last_change = F.coalesce(F.col("_chg.t"), F.col("start_date"))
    return [last_change.alias("last_change_at"),
            F.greatest(add_hours(last_change, settle_hours), add_hours("cutoff", -lookback_hours)).alias("window_start")]


def _with_controllers(grid: DataFrame, readings: DataFrame, without: bool = False) -> DataFrame:
    """Pill readings with each controller (``q_ctl``) that a row of the grid couples with their pill.

    ``without`` keeps a null controller, which stands for rows of the grid that have none.
    """
    couples = grid.select(F.col("pill_id").alias("q_pill"), F.col("controller_id").alias("q_ctl")).distinct()
    # A couple stands for a batch or device, so there are few; without the hint all readings would be dealt out by pill.
    return (readings.join(F.broadcast(couples.filter(F.col("q_ctl").isNotNull() | F.lit(without))), F.col("p_dev") == F.col("q_pill"))
            .drop("q_pill"))


def stable_gap(settled: DataFrame, pill: DataFrame, controller: DataFrame,
               no_lookahead: bool = False) -> DataFrame:
    """Mean pill-minus-controller temperature over pairs within 10 minutes in the settled window.

    Every pill reading in ``[window_start, cutoff]`` pairs with every controller reading at most
    ten minutes away; the controller side is not bounded by the cutoff unless ``no_lookahead``
    (as a backtest needs). Pairs with a NULL gap count as points but not in the mean.

    Pairs don't depend on the cutoff, so they are found once, before they meet the overlapping windows.
    """
    readings = _with_controllers(settled, pill_side(pill).select("p_dev", "p_t", "p_temp"))
    pairs = band_pairs(readings, "q_ctl", "p_t", controller_side(controller), "c_dev", "c_t", TEN_MINUTES)
    pairs = pairs.select("p_dev", "q_ctl", "p_t", "c_t", (F.col("p_temp") - F.col("c_temp")).alias("gap"))
    rows = in_window(settled.select(*KEY, "pill_id", "controller_id", "window_start"),
                     "pill_id", "window_start", "cutoff", pairs, "p_dev", "p_t", bucket=6 * HOUR)
    rows = rows.filter(F.col("controller_id") == F.col("q_ctl"))
    if no_lookahead:
        rows = rows.filter(F.col("c_t") <= F.col("cutoff"))
    agg = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("stable_gap_points"),
                                 F.avg("gap").cast("double").alias("stable_gap_c"))
    return (settled.select(*KEY).join(agg, KEY, "left")
            .select(*KEY, "stable_gap_c",
                    F.coalesce("stable_gap_points", F.lit(0)).cast("long").alias("stable_gap_points")))


def _recent_readings(grid: DataFrame, pill: DataFrame, controller: DataFrame, lookback_hours: float,
                     known: DataFrame | None = None) -> DataFrame:
    """Per grid row, the pill readings of ``[last - lookback, cutoff]`` with their nearest controller reading.

    ``last`` is the latest pill time at or before the cutoff, so no reading lies between the two. What does
    not depend on the cutoff is found once for each reading of a pill and controller: the controller readings
    around it and the pill reading before it. So consecutive cutoffs, whose windows overlap, share that work,
    and only plain rows meet the windows.

    ``nearest`` is the closer of the previous controller reading (at or before the pill time) and the next
    one (after it, and not after the cutoff); a tie goes to the earlier. Readings without one are left out.
    ``before`` is the previous pill reading, NULL where it lies before the window. ``latest`` is the latest
    controller reading at or before the cutoff.
    """
    p, c = pill_side(pill), controller_side(controller)
    g = _grid_keys(grid).filter(F.col("pill_id").isNotNull() & F.col("controller_id").isNotNull())
    last = known
    if last is None:
        last = asof(g, "pill_id", "cutoff", p, "p_dev", "p_t", {"_pill": (None, [])})
        last = asof(last.filter(F.col("_pill").isNotNull()), "controller_id", "cutoff", c, "c_dev", "c_t",
                    {"_ctl": (None, ["c_target"])})
    # Without a controller reading by the cutoff, no pill reading has a nearest one.
    windows = last.filter(F.col("_pill").isNotNull() & F.col("_ctl").isNotNull()).select(
        *KEY, "pill_id", "controller_id", F.col("_ctl.c_target").alias("current_target"),
        add_hours(F.col("_pill.t"), -lookback_hours).alias("lo"), F.col("_pill.t").alias("hi"))

    steps = previous_reading(p.select("p_dev", "p_t", "p_temp"), "p_dev", "p_t", ["p_temp"])
    readings = _with_controllers(g, steps).select(
        "p_dev", "q_ctl", "p_t", "p_temp", F.col("_prev.t").alias("before_t"), F.col("_prev._v_p_temp").alias("before_temp"))
    readings = around(readings, "q_ctl", "p_t", c, "c_dev", "c_t", ["c_temp", "c_target"], "_prev", "_next")

    rows = in_window(windows, "pill_id", "lo", "hi", readings, "p_dev", "p_t", bucket=DAY)
    rows = rows.filter(F.col("controller_id") == F.col("q_ctl"))
    return rows.select(*KEY, F.col("p_t").alias("pill_time"), F.col("p_temp").alias("pill_temp"), *_nearest_known(),
                       _before(), "current_target")


def _nearest_known() -> list[Column]:
    use_next = ((F.col("_next.t") <= F.col("cutoff"))
                & (F.col("_prev").isNull()
                   | (micros(F.col("_next.t")) - micros("p_t") < micros("p_t") - micros(F.col("_prev.t")))))
    return [F.when(use_next, F.col(f"_next.{v}")).otherwise(F.col(f"_prev.{v}")).alias(name)
            for v, name in (("t", "controller_time"), ("c_temp", "controller_temp"), ("c_target", "controller_target"))]


def _before() -> Column:
    return F.when(F.col("before_t") >= F.col("lo"), F.col("before_temp")).alias("before_temp")


def nearest_controller_pairs(grid: DataFrame, pill: DataFrame, controller: DataFrame,
                             lookback_hours: float = 48.0) -> DataFrame:
    """Recent pill readings with the nearest controller reading known at the cutoff.

    Left side: readings of the pill in ``[last - 48 h, cutoff]``, ``last`` being the latest pill
    time at or before the cutoff. Right side: controller readings at or before the cutoff.
    """
    return _recent_readings(grid, pill, controller, lookback_hours).drop("before_temp", "current_target")


def fallback_gap(grid: DataFrame, pill: DataFrame, controller: DataFrame,
                 max_step_c: str = "0.15", lookback_hours: float = 48.0, known: DataFrame | None = None) -> DataFrame:
    """Gap over steady recent points at the current setpoint.

    Over the nearest pairs in pill-time order, a pair is kept when the pill temperature moved by
    less than 0.15 degC (decimal) since the previous pair and its matched target, rounded to one
    decimal, equals the latest controller target at or before the cutoff, also rounded. The first
    pair has no previous one and drops out.

    Either all of a window's readings have a nearest controller reading or none has, so the previous
    pair is the previous reading. Pairs are summed up where they arise, before anything is dealt out.
    """
    steady = _recent_readings(grid, pill, controller, lookback_hours, known).filter(_steady(max_step_c))
    gap = (F.col("pill_temp") - F.col("controller_temp")).cast("double")
    agg = steady.groupBy(*KEY).agg(F.count(F.lit(1)).alias("fallback_gap_points"),
                                   F.avg(gap).alias("fallback_gap_c"),
                                   F.stddev_samp(gap).alias("fallback_gap_sd"))
    return (grid.select(*KEY).join(agg, KEY, "left")
            .select(*KEY, "fallback_gap_c",
                    F.coalesce("fallback_gap_points", F.lit(0)).cast("long").alias("fallback_gap_points"),
                    "fallback_gap_sd"))


def _steady(max_step_c: str = "0.15") -> Column:
    return ((F.abs(F.col("pill_temp") - F.col("before_temp")) < F.lit(max_step_c).cast("decimal(18,13)"))
            & (F.round("controller_target", 1) == F.round("current_target", 1)))


# ---- trends --------------------------------------------------------------------------------

def _window_extremes(grid: DataFrame, pill: DataFrame, hours: dict[str, float], bucket: int) -> DataFrame:
    """Per value, its oldest and newest non-null pill reading in [max(start, cutoff - its hours), cutoff].

    All values are looked up in the readings of the longest window.
    """
    g = _grid_keys(grid).withColumn("lo", F.greatest("start_date", add_hours("cutoff", -max(hours.values()))))
    p = pill_side(pill).select("p_dev", "p_t", *hours).filter(F.coalesce(*hours).isNotNull())
    rows = in_window(g.select(*KEY, "start_date", "pill_id", "lo"), "pill_id", "lo", "cutoff", p, "p_dev", "p_t",
                     bucket=bucket)
    return grid.select(*KEY).join(rows.groupBy(*KEY).agg(*_extremes(hours)), KEY, "left")


def _extremes(hours: dict[str, float]) -> list[Column]:
    # Plain values, unlike structs, are summed up by hash, so the rows of the windows are never sorted.
    found = []
    for value, h in hours.items():
        inside = (F.col("p_t") >= add_hours("cutoff", -h)) & (F.col("p_t") >= F.col("start_date"))
        t = F.when(F.col(value).isNotNull() & inside, F.col("p_t"))
        found += [F.min(t).alias(f"{value}_old_t"), F.min_by(F.col(value), t).alias(f"{value}_old"),
                  F.max(t).alias(f"{value}_new_t"), F.max_by(F.col(value), t).alias(f"{value}_new"),
                  F.count(t).alias(f"{value}_n")]
    return found


def _velocity() -> list[Column]:
    delta = (F.col("p_sg_new") - F.col("p_sg_old")).cast("double")
    velocity = F.when(F.col("p_sg_n") >= 2, delta / days_between("p_sg_new_t", "p_sg_old_t"))
    return [velocity.alias("velocity_sg_per_day"), F.coalesce("p_sg_n", F.lit(0)).cast("long").alias("n_points")]


def _ramp(min_span_hours: float = 1.0) -> Column:
    span = hours_between("p_temp_new_t", "p_temp_old_t")
    delta = (F.col("p_temp_new") - F.col("p_temp_old")).cast("double")
    return F.when(span >= min_span_hours, delta / span).alias("ramp_c_per_hour")


def gravity_velocity(grid: DataFrame, pill: DataFrame, hours: float = 24.0) -> DataFrame:
    """SG change per day between the oldest and newest reading of the last 24 hours."""
    return _window_extremes(grid, pill, {"p_sg": hours}, bucket=6 * HOUR).select(*KEY, *_velocity())


def ramp_rate(grid: DataFrame, pill: DataFrame, hours: float = 6.0,
              min_span_hours: float = 1.0) -> DataFrame:
    """Degrees per hour between the oldest and newest readings of the last six hours."""
    return _window_extremes(grid, pill, {"p_temp": hours}, bucket=2 * HOUR).select(*KEY, _ramp(min_span_hours))


def _since_start(pick: str) -> Column:
    return F.when(F.col(f"{pick}.t") >= F.col("start_date"), F.col(pick))


def batch_progress(grid: DataFrame, pill: DataFrame, controller: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Hours in, original and current gravity, attenuation, alcohol and current gap."""
    latest = latest_readings(grid, pill, controller) if known is None else known
    return _with_first_gravity(latest, grid, pill).select(*KEY, *_progress())


def _with_first_gravity(rows: DataFrame, grid: DataFrame, pill: DataFrame) -> DataFrame:
    """Add ``_first``, the pill's first reading with a gravity since the batch's start, to rows of batches.

    A pill's starts cut its readings into parts, whose first readings are found without dealing readings out.
    """
    starts = grid.filter(F.col("pill_id").isNotNull()).select("batch_id", "pill_id", "start_date").distinct()
    by_start = Window.partitionBy("pill_id").orderBy("start_date")
    parts = starts.select("pill_id", "start_date").distinct().withColumn("_until", F.coalesce(
        add_micros(F.lead("start_date").over(by_start), -1), F.lit("9999-12-31").cast("timestamp")))
    p = pill_side(pill).select("p_dev", "p_t", "p_sg").filter(F.col("p_sg").isNotNull())
    found = in_range(parts, "pill_id", "start_date", "_until", p, "p_dev", "p_t").groupBy("pill_id", "start_date").agg(
        F.min("p_t").alias("t"), F.min_by("p_sg", "p_t").alias("p_sg"))
    later = by_start.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    first = starts.join(found, ["pill_id", "start_date"], "left").select(
        "batch_id", F.min(F.when(F.col("t").isNotNull(), F.struct("t", "p_sg"))).over(later).alias("_first"))
    return rows.join(F.broadcast(first), "batch_id", "left")


def _progress() -> list[Column]:
    og_pick = F.when(F.col("_first.t") <= F.col("cutoff"), F.col("_first"))
    og = og_pick.getField("p_sg")
    sg = _since_start("_sg").getField("p_sg")
    og_reliable = F.when(og_pick.isNotNull(),
                         micros(og_pick.getField("t")) - micros("start_date") <= F.lit(24 * MICROS_PER_HOUR))
    att = F.when(og > 1, (og - sg).cast("double") * 100.0 / (og - F.lit(1)).cast("double"))
    abv = (og - sg).cast("double") * 131.25
    gap = (_since_start("_temp").getField("p_temp") - _since_start("_ctemp").getField("c_temp")).cast("double")
    return [hours_between("cutoff", "start_date").alias("hours_in"),
            og.alias("og"), og_reliable.alias("og_reliable"), sg.alias("sg"),
            att.alias("attenuation_pct"), abv.alias("abv_pct"), gap.alias("current_gap_c")]


def stuck_fermentation(velocity: DataFrame, progress: DataFrame, min_hours: float = 48.0,
                       flat: float = 0.001, max_attenuation: float = 60.0) -> DataFrame:
    """Flat gravity with attenuation under 60 percent after two days."""
    return velocity.join(progress, KEY).select(*KEY, "velocity_sg_per_day", "attenuation_pct", _stuck(min_hours, flat, max_attenuation))


def _stuck(min_hours: float = 48.0, flat: float = 0.001, max_attenuation: float = 60.0) -> Column:
    v, a, h = F.col("velocity_sg_per_day"), F.col("attenuation_pct"), F.col("hours_in")
    return F.when(v.isNull() | a.isNull(), F.lit(None).cast("boolean")).otherwise(
        (h >= min_hours) & (F.abs(v) <= flat) & (a < max_attenuation)).alias("stuck")


def estimate_beer_temperature(staleness: DataFrame, fallback: DataFrame, latest: DataFrame,
                              stale_hours: float = 2.0, min_points: int = 3) -> DataFrame:
    """Stale flag and, for a stale pill, controller temperature plus the fallback gap."""
    j = staleness.join(fallback, KEY).join(latest.select(*KEY, "controller_temp"), KEY)
    stale, est = _estimate(stale_hours, min_points)
    return j.select(*KEY, stale, "pill_stale_hours", est)


def _estimate(stale_hours: float = 2.0, min_points: int = 3) -> list[Column]:
    stale = F.coalesce(F.col("pill_stale_hours") > stale_hours, F.lit(False))
    est = F.when(stale & (F.col("fallback_gap_points") >= min_points)
                 & F.col("controller_temp").isNotNull() & F.col("fallback_gap_c").isNotNull(),
                 F.col("controller_temp").cast("double") + F.col("fallback_gap_c"))
    return [stale.alias("pill_is_stale"), est.alias("estimated_beer_temp_c")]


def gap_comparison(stable: DataFrame, fallback: DataFrame, min_points: int = 3) -> DataFrame:
    j = stable.join(fallback, KEY)
    diff = F.when(F.col("stable_gap_c").isNotNull() & F.col("fallback_gap_c").isNotNull()
                  & (F.col("fallback_gap_points") >= min_points),
                  F.col("fallback_gap_c") - F.col("stable_gap_c"))
    return (j.filter(F.col("stable_gap_c").isNotNull() | F.col("fallback_gap_c").isNotNull())
            .select(*KEY, "stable_gap_c", "stable_gap_points", "fallback_gap_c",
                    "fallback_gap_points", diff.alias("difference_c")))


# ---- all features at once ------------------------------------------------------------------------

def _window_sums(known: DataFrame, pill: DataFrame, controller: DataFrame, no_lookahead: bool,
                 lookback_hours: float = 48.0) -> DataFrame:
    """Trends, settled gap and fallback gap per cutoff from one look at its recent readings.

    ``known`` are :func:`latest_readings` with setpoint changes. The fallback gap's window ends with the latest
    reading and begins 48 hours before it, so it holds the windows of all others.
    """
    p = pill_side(pill).select("p_dev", "p_t", "p_sg", "p_temp")
    steps = previous_reading(p, "p_dev", "p_t", ["p_temp"])
    readings = _with_controllers(known, steps, without=True).select(
        "p_dev", "q_ctl", "p_t", "p_sg", "p_temp", F.col("_prev.t").alias("before_t"), F.col("_prev._v_p_temp").alias("before_temp"))
    readings = around(readings, "q_ctl", "p_t", controller_side(controller), "c_dev", "c_t", ["c_temp", "c_target"],
                      "_prev", "_next", close=("_close", TEN_MINUTES))
    windows = known.filter(F.col("_pill").isNotNull()).select(
        *KEY, "start_date", "pill_id", "controller_id", F.col("_ctl.c_target").alias("current_target"), _settled()[1],
        add_hours(F.col("_pill.t"), -lookback_hours).alias("lo"), F.col("_pill.t").alias("hi"))
    rows = in_window(windows, "pill_id", "lo", "hi", readings, "p_dev", "p_t", bucket=DAY)
    rows = rows.filter(F.col("controller_id").eqNullSafe(F.col("q_ctl")))

    pairs = F.filter("_close", lambda c: c["t"] <= F.col("cutoff")) if no_lookahead else F.col("_close")
    pairs = F.when(F.col("p_t") >= F.col("window_start"), pairs)
    rows = rows.select(*KEY, "start_date", "p_t", "p_sg", "p_temp", F.col("p_temp").alias("pill_temp"), "current_target",
                       *_nearest_known(), _before(), F.transform(pairs, lambda c: F.col("p_temp") - c["c_temp"]).alias("gaps"))
    exact = "decimal(28,13)"
    total = F.aggregate("gaps", F.lit(0).cast(exact), lambda a, gap: (a + F.coalesce(gap, F.lit(0))).cast(exact))
    steady_gap = F.when(_steady(), (F.col("pill_temp") - F.col("controller_temp")).cast("double"))
    sums = rows.groupBy(*KEY).agg(
        *_extremes({"p_sg": 24.0, "p_temp": 6.0}),
        F.sum(F.array_size("gaps")).alias("pairs"), F.sum(F.array_size(F.array_compact("gaps"))).alias("gap_n"), F.sum(total).alias("gap_sum"),
        F.count(F.when(_steady(), 1)).alias("fallback_n"), F.avg(steady_gap).alias("fallback_gap_c"),
        F.stddev_samp(steady_gap).alias("fallback_gap_sd"))
    # The mean is rounded as a mean of decimals is.
    mean = F.col("gap_sum").cast(exact) / F.col("gap_n").cast("decimal(10,0)")
    return sums.withColumn("stable_gap_c", F.when(F.col("gap_n") > 0, mean.cast("decimal(23,17)").cast("double")))


def all_features(known: DataFrame, pill: DataFrame, controller: DataFrame, no_lookahead: bool = False) -> DataFrame:
    """Every feature of this module per row of ``known``, the :func:`latest_readings` with setpoint changes.

    The same values as from the functions for single features, but readings are dealt out once for all of them.
    """
    rows = _with_first_gravity(known, known, pill).join(_window_sums(known, pill, controller, no_lookahead), KEY, "left")
    points = [F.coalesce(n, F.lit(0)).cast("long").alias(name)
              for n, name in (("pairs", "stable_gap_points"), ("fallback_n", "fallback_gap_points"))]
    rows = rows.select(*KEY, "start_date", "pill_id", "controller_id", *_latest("current_target"), _silence(), *_velocity(), _ramp(),
                       *_progress(), "stable_gap_c", points[0], "fallback_gap_c", points[1], "fallback_gap_sd")
    return rows.select("*", _stuck(), *_estimate())
