"""Dimension, ingest, data-quality and fleet-health jobs.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame over the whole of the landed data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fermata.operators import dimensions as dim
from fermata.operators import health
from fermata.plans.inputs import Inputs
from fermata.sources import payloads, readings


def sync_devices(spark: SparkSession, root: str) -> DataFrame:
    """Device dimension from sync payloads: one current row per device, newest payload wins."""
    return Inputs(spark, root).devices


def sync_recipes(spark: SparkSession, root: str) -> DataFrame:
    """Recipe dimension: flattened payloads, newest sync per recipe."""
    return Inputs(spark, root).recipes


def sync_yeasts(spark: SparkSession, root: str) -> DataFrame:
    """Yeast dimension: eleven payload fields, newest sync per yeast."""
    return Inputs(spark, root).yeasts


def fermentation_steps(spark: SparkSession, root: str) -> DataFrame:
    """Each recipe's fermentation schedule as an ordered list of steps."""
    return payloads.fermentation_steps(Inputs(spark, root).recipes)


def dry_hop_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each recipe's dry-hop additions in day order."""
    return payloads.dry_hop_plan(Inputs(spark, root).recipes)


def batch_context(spark: SparkSession, root: str) -> DataFrame:
    """Each batch with its device ids and its controller's current name."""
    inp = Inputs(spark, root)
    return dim.batch_context(inp.t.batches, inp.devices)


def recipe_context(spark: SparkSession, root: str) -> DataFrame:
    """Each batch with its recipe and the yeast the recipe names."""
    inp = Inputs(spark, root)
    return dim.recipe_context(inp.t.batches, inp.recipes, inp.yeasts)


def device_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Each device's name over time as validity ranges."""
    return dim.device_name_history(Inputs(spark, root).t.device_feed)


def recipe_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which flattened recipe fields changed between catalogue syncs, and when."""
    return dim.recipe_version_changes(Inputs(spark, root).t.recipe_feed)


def list_recipes(spark: SparkSession, root: str) -> DataFrame:
    """The recipe catalogue in alphabetical order with style and last sync time."""
    return dim.list_recipes(Inputs(spark, root).recipes)


def search_recipes(spark: SparkSession, root: str) -> DataFrame:
    """Up to 25 recipes per search term whose name contains the term, ignoring case."""
    inp = Inputs(spark, root)
    return dim.search_recipes(inp.t.fermenter_commands, inp.recipes)


def match_recipe(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue recipe named by each start command; a miss is flagged."""
    inp = Inputs(spark, root)
    return dim.match_recipe(inp.t.fermenter_commands, inp.recipes)


def resolve_devices(spark: SparkSession, root: str) -> DataFrame:
    """Pill device named by each command and its paired controller."""
    inp = Inputs(spark, root)
    return dim.resolve_devices(inp.t.fermenter_commands, inp.devices)


def ingest_pill_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stored pill readings: one per device and time, first delivery wins, pairing tagged."""
    inp = Inputs(spark, root)
    return readings.tag_paired_controller(inp.pill, inp.devices)


def ingest_controller_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stored controller readings: one per device and time, first delivery wins."""
    return Inputs(spark, root).controller


def fetch_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per active batch and sensor, where the next telemetry fetch resumes."""
    t = Inputs(spark, root).t
    return health.fetch_windows(t.batches, t.pill_telemetry, t.controller_telemetry)


def duplicate_reading_audit(spark: SparkSession, root: str) -> DataFrame:
    """Replays, conflicting duplicates and late arrivals per sensor, device and day."""
    t = Inputs(spark, root).t
    return health.duplicate_reading_audit(t.pill_telemetry, t.controller_telemetry)


def sensor_uptime_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per device and day: readings and the longest silence."""
    t = Inputs(spark, root).t
    return health.sensor_uptime_daily(t.pill_telemetry, t.controller_telemetry)


def step_delta(spark: SparkSession, root: str) -> DataFrame:
    """Change in temperature and gravity since each pill's previous reading."""
    return health.step_delta(Inputs(spark, root).pill)


def target_changes(spark: SparkSession, root: str) -> DataFrame:
    """Controller readings whose setpoint changed, including changes made outside the log."""
    return health.target_changes(Inputs(spark, root).controller)


def controller_tracking_error(spark: SparkSession, root: str) -> DataFrame:
    """Per controller and day, how closely fridge temperature follows its setpoint once settled."""
    return health.controller_tracking_error(Inputs(spark, root).controller)


def approx_reporting_devices(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting devices per sensor type and day."""
    t = Inputs(spark, root).t
    return health.approx_reporting_devices(t.pill_telemetry, t.controller_telemetry)


def fetch_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delivery-delay quantiles per sensor type and fetch day."""
    t = Inputs(spark, root).t
    return health.fetch_latency_quantiles(t.pill_telemetry, t.controller_telemetry)


def fleet_daily_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per day for the whole fleet."""
    inp = Inputs(spark, root)
    t = inp.t
    return health.fleet_daily_overview(t.pill_telemetry, t.controller_telemetry, inp.pill, t.batches,
                                       t.fermenter_commands)


def silent_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Active batches whose pill or controller has been silent for more than six hours."""
    inp = Inputs(spark, root)
    t = inp.t
    return health.silent_sensors(t.batches, t.pill_telemetry, t.controller_telemetry, inp.until)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each stored table would hold."""
    t = Inputs(spark, root).t
    return health.table_counts(t.device_feed, t.recipe_feed, t.yeast_feed, t.batches, t.pill_telemetry,
                               t.controller_telemetry, t.phase_log, t.control_log)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw model breaking a key, not-null, check or reference rule."""
    t = Inputs(spark, root).t
    return health.constraint_violations(t.batches, t.control_log, t.phase_log, t.model_responses,
                                        t.device_feed, t.recipe_feed, t.pill_telemetry,
                                        t.controller_telemetry)

