"""Per batch and cutoff jobs over the default daily grid.

Each job takes ``(spark, tables_dir)``, reads the landed tables of that folder and returns a
DataFrame keyed by ``(batch_id, cutoff)`` (or finer) over the whole of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fermata.operators import features as ft
from fermata.plans.inputs import Inputs

KEY = ft.KEY


def cutoff_grid(spark: SparkSession, root: str) -> DataFrame:
    """Analysis times for every batch: one per day from its start to the latest reading."""
    inp = Inputs(spark, root)
    return inp.grid.select("batch_id", "start_date", "cutoff", "day_label")


def pill_staleness(spark: SparkSession, root: str) -> DataFrame:
    """When each batch's pill last reported before each cutoff, and how many hours ago."""
    inp = Inputs(spark, root)
    return ft.pill_staleness(inp.grid, inp.pill)


def settled_window(spark: SparkSession, root: str) -> DataFrame:
    """Start of the window in which temperatures have settled after the last setpoint change."""
    inp = Inputs(spark, root)
    return ft.settled_window(inp.grid, inp.t.control_log).select(*KEY, "last_change_at", "window_start")


def stable_gap(spark: SparkSession, root: str) -> DataFrame:
    """How much warmer the beer is than its fridge once temperatures have settled."""
    inp = Inputs(spark, root)
    settled = ft.settled_window(inp.grid, inp.t.control_log)
    return ft.stable_gap(settled, inp.pill, inp.controller)


def latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Latest battery, pill values and controller values known at each cutoff."""
    inp = Inputs(spark, root)
    return ft.latest_values(inp.grid, inp.pill, inp.controller).select(
        *KEY, "pill_battery_percent", "pill_at", "pill_sg", "pill_temp", "controller_at",
        "controller_temp", "target")


def gravity_velocity(spark: SparkSession, root: str) -> DataFrame:
    """SG per day over the last 24 hours, from stored readings (not the vendor's figure)."""
    inp = Inputs(spark, root)
    return ft.gravity_velocity(inp.grid, inp.pill)


def ramp_rate(spark: SparkSession, root: str) -> DataFrame:
    """Beer temperature change in degrees per hour over the last six hours."""
    inp = Inputs(spark, root)
    return ft.ramp_rate(inp.grid, inp.pill)


def batch_progress(spark: SparkSession, root: str) -> DataFrame:
    """Hours in, original and current gravity, attenuation, alcohol and current gap."""
    inp = Inputs(spark, root)
    return ft.batch_progress(inp.grid, inp.pill, inp.controller)


def stuck_fermentation(spark: SparkSession, root: str) -> DataFrame:
    """Flat gravity with attenuation under 60 percent after 48 hours."""
    inp = Inputs(spark, root)
    return ft.stuck_fermentation(ft.gravity_velocity(inp.grid, inp.pill),
                                 ft.batch_progress(inp.grid, inp.pill, inp.controller))


def nearest_controller_reading(spark: SparkSession, root: str) -> DataFrame:
    """For recent pill readings, the nearest controller reading known at the cutoff."""
    inp = Inputs(spark, root)
    return ft.nearest_controller_pairs(inp.grid, inp.pill, inp.controller).select(
        *KEY, "pill_time", "controller_time", "controller_temp", "controller_target")


def fallback_gap(spark: SparkSession, root: str) -> DataFrame:
    """Gap from steady recent points at the current setpoint, for a dead pill."""
    inp = Inputs(spark, root)
    return ft.fallback_gap(inp.grid, inp.pill, inp.controller)


def estimate_beer_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Stale-pill flag and beer temperature estimated from the fridge plus the fallback gap."""
    inp = Inputs(spark, root, materialize=True)
    known = inp.keep(ft.latest_readings(inp.grid, inp.pill, inp.controller))
    return ft.estimate_beer_temperature(ft.pill_staleness(inp.grid, inp.pill, known),
                                        ft.fallback_gap(inp.grid, inp.pill, inp.controller, known=known),
                                        ft.latest_values(inp.grid, inp.pill, inp.controller, known))


def gap_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Settled gap against the fallback gap, to judge the fallback estimate."""
    inp = Inputs(spark, root, materialize=True)
    settled = ft.settled_window(inp.grid, inp.t.control_log)
    return ft.gap_comparison(ft.stable_gap(settled, inp.pill, inp.controller),
                             ft.fallback_gap(inp.grid, inp.pill, inp.controller))

