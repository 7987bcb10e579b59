"""Looking back: analyses made on late data, setpoints against their log, batches against their style."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fermata.functions.expr import add_hours, days_between, hours_between
from fermata.operators.health import previous_reading
from fermata.operators.ranks import numbered
from fermata.operators.timejoin import HOUR, asof, in_window

PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


# ---- late data -----------------------------------------------------------------------------------

def _velocity(readings: str) -> Column:
    """SG change per day between the oldest and newest reading of the aggregate ``readings``."""
    old, new = F.col(f"{readings}_old"), F.col(f"{readings}_new")
    return F.when(new["t"] > old["t"], (new["sg"] - old["sg"]).cast("double") / days_between(new["t"], old["t"]))


def late_data_review(phase_log: DataFrame, batches: DataFrame, pill: DataFrame, hours: float = 24.0) -> DataFrame:
    """For each logged analysis, what was known when it ran against what is known now.

    ``pill`` holds clean readings with ``fetched_at``, their first delivery. A reading counts as known
    from then on. ``n_missing`` are the readings of the velocity's window that came after the analysis;
    without any, both velocities are equal.
    """
    log = phase_log.filter(F.col("checked_at").isNotNull()).select("log_id", "batch_id", "checked_at")
    log = log.join(batches.select("batch_id", "start_date", "pill_id"), "batch_id")
    p = pill.select(F.col("device_id").alias("p_dev"), F.col("time_utc").alias("p_t"), F.col("gravity_sg").alias("p_sg"),
                    F.col("fetched_at").alias("p_known"))
    runs = log.drop("log_id").distinct().withColumn("lo", F.greatest("start_date", add_hours("checked_at", -hours)))
    reading, known = F.struct(F.col("p_t").alias("t"), F.col("p_sg").alias("sg")), F.col("p_known") <= F.col("checked_at")
    window = (in_window(runs, "pill_id", "lo", "checked_at", p.filter(F.col("p_sg").isNotNull()), "p_dev", "p_t", bucket=6 * HOUR)
              .groupBy("batch_id", "checked_at").agg(
                  F.min(reading).alias("now_old"), F.max(reading).alias("now_new"),
                  F.min(F.when(known, reading)).alias("then_old"), F.max(F.when(known, reading)).alias("then_new"),
                  F.count(F.when(~known, 1)).alias("n_missing")))
    events = p.select("p_dev", "p_t", F.greatest("p_t", "p_known").alias("p_from"))
    seen = asof(log, "pill_id", "checked_at", events, "p_dev", "p_from", {"_seen": (None, [])}, rank="p_t")
    return seen.join(window, ["batch_id", "checked_at"], "left").select(
        "log_id", "batch_id", "checked_at", hours_between("checked_at", F.col("_seen.t")).alias("lag_hours"),
        F.coalesce("n_missing", F.lit(0)).alias("n_missing"), _velocity("then").alias("velocity_then"),
        _velocity("now").alias("velocity_now"))


# ---- setpoints ------------------------------------------------------------------------------------

def tenths(c: Column) -> Column:
    """A number rounded half up to one decimal; null if it is none or too large."""
    return F.round(c.try_cast("decimal(38,18)"), 1).try_cast("decimal(18,1)")


def setpoint_runs(controller: DataFrame) -> DataFrame:
    """Runs of readings with the same target per device: target, from_at and to_at.

    A run ends where the next one's first reading finds its predecessor. So only neighbouring readings
    are compared, and no window holds all readings, or all runs, of a device.
    """
    r = controller.select("device_id", "time_utc", tenths(F.col("target_temperature_c")).alias("target")).filter("target is not null")
    steps = previous_reading(r, "device_id", "time_utc", ["target"])
    starts = steps.filter(F.col("_prev").isNull() | (F.col("_prev._v_target") != F.col("target"))).select(
        "device_id", F.col("time_utc").alias("from_at"), "target", F.col("_prev.t").alias("before_to"))
    starts = previous_reading(starts, "device_id", "from_at", []).withColumn("before_from", F.col("_prev.t")).drop("_prev")
    ends = starts.filter("before_from is not null").select("device_id", F.col("before_from").alias("from_at"), F.col("before_to").alias("to_at"))
    last = r.groupBy("device_id").agg(F.max("time_utc").alias("last_at"))
    return (starts.join(ends, ["device_id", "from_at"], "left").join(last, "device_id")
            .select("device_id", "target", "from_at", F.coalesce("to_at", "last_at").alias("to_at")))


def setpoint_reconciliation(control_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run of a setpoint with the change that set it, if one was logged, and the changes that set none.

    A logged change belongs to a run with its target if it came after the run before had begun and no
    later than the run's end. At any time these are only the run going on or begun last, and the next one,
    so two as-of joins find them.
    """
    text = F.trim("new_value")
    changes = control_log.filter((F.col("action") == "set_target_temperature") & F.col("device_id").isNotNull()
                                 & F.col("changed_at").isNotNull()).select(
        F.lower("device_id").alias("device_id"), "log_id", "changed_at",
        F.when(text.rlike(PLAIN_NUMBER), tenths(text)).alias("target"))
    r = runs.select(F.col("device_id").alias("r_dev"), F.col("from_at").alias("r_from"), F.col("to_at").alias("r_to"), F.col("target").alias("r_target"))
    found = asof(changes, "device_id", "changed_at", r, "r_dev", "r_from", {"_on": (None, ["r_to", "r_target"])}, bucket=24 * HOUR)
    found = asof(found, "device_id", "changed_at", r, "r_dev", "r_from", {"_next": (None, ["r_to", "r_target"])},
                 direction="forward", strict=True, bucket=24 * HOUR)
    on, after = F.col("_on"), F.col("_next")
    found = found.withColumn("from_at", F.when((on["r_target"] == F.col("target")) & (F.col("changed_at") <= on["r_to"]), on["t"])
                             .when(after["r_target"] == F.col("target"), after["t"]))
    setting = found.filter("from_at is not null").groupBy("device_id", "from_at").agg(F.max(F.struct("changed_at", "log_id")).alias("_c"))
    log_id = F.col("_c.log_id")
    kept = runs.join(setting, ["device_id", "from_at"], "left").select(
        "device_id", F.when(F.col("_c").isNotNull(), "logged").otherwise("unlogged").alias("outcome"), "target", "from_at",
        "to_at", log_id.alias("log_id"))
    none = F.lit(None).cast("timestamp")
    return kept.unionByName(found.filter("from_at is null").select(
        "device_id", F.lit("not_applied").alias("outcome"), "target", none.alias("from_at"), none.alias("to_at"), "log_id"))


# ---- pace ---------------------------------------------------------------------------------------

def daily_attenuation(phase_log: DataFrame, batches: DataFrame) -> DataFrame:
    """Attenuation of each batch by whole days since its start, from the gravities logged for it."""
    rows = (phase_log.filter(F.col("gravity_sg").isNotNull()).select("log_id", "batch_id", "checked_at", "gravity_sg")
            .join(batches.select("batch_id", "start_date"), "batch_id").filter(F.col("checked_at") >= F.col("start_date")))
    days = rows.groupBy("batch_id", F.floor(days_between("checked_at", "start_date")).alias("day_in")).agg(
        F.min(F.struct("checked_at", "log_id", "gravity_sg")).alias("first"),
        F.max(F.struct("checked_at", -F.col("log_id"), "gravity_sg")).alias("last"))
    og = days.groupBy("batch_id").agg(F.min("first")["gravity_sg"].cast("double").alias("og"))
    return days.join(og, "batch_id").select("batch_id", "day_in", F.when(
        F.col("og") > 1, 100 * (F.col("og") - F.col("last.gravity_sg").cast("double")) / (F.col("og") - 1)).alias("attenuation_pct"))


def median_of_others(rows: DataFrame, peers: DataFrame, key: str, groups: list[str], value: str) -> DataFrame:
    """Add the number of ``peers`` in each row's group other than the row itself, and their exact median.

    Peers are a part of ``rows`` and keyed by ``key`` within a group. They get their places by value across
    tasks, and only the three around the middle are kept: leaving out one row moves the median by no more.
    """
    placed = numbered(peers.select(key, *groups, value), groups, [value, key], "_own", "_n")
    half = F.floor(F.col("_n") / 2)
    middle = placed.withColumn("_at", F.col("_own") - half).filter(F.abs("_at") <= 1).groupBy(*groups).agg(
        F.max("_n").alias("_n"), *[F.max(F.when(F.col("_at") == i, F.col(value))).alias(f"_v{i + 1}") for i in (-1, 0, 1)])
    joined = rows.join(middle, groups, "left").join(placed.select(key, *groups, "_own"), [key, *groups], "left")
    others = F.coalesce(F.col("_n") - F.col("_own").isNotNull().cast("long"), F.lit(0))

    def at(place: Column) -> Column:
        """The value at a place among the others, as one of the three kept."""
        place = place + F.when(place >= F.col("_own"), 1).otherwise(0) - half + 1
        return F.when(place == 0, F.col("_v0")).when(place == 1, F.col("_v1")).when(place == 2, F.col("_v2"))

    median = F.when(others > 0, (at(F.floor((others - 1) / 2)) + at(F.floor(others / 2))) / 2)
    return joined.select(*rows.columns, others.alias("n_peers"), median.alias("peer_median"))


def pace_vs_style(phase_log: DataFrame, batches: DataFrame, styles: DataFrame) -> DataFrame:
    """Per batch and day, its attenuation and the median of finished batches of its style on the same day."""
    about = batches.select("batch_id", "status").join(styles.select("batch_id", "style_name"), "batch_id", "left")
    days = daily_attenuation(phase_log, batches).join(about, "batch_id")
    peers = days.filter("status = 'done' and style_name is not null and attenuation_pct is not null")
    return median_of_others(days, peers, "batch_id", ["style_name", "day_in"], "attenuation_pct").select(
        "batch_id", "day_in", "style_name", "attenuation_pct", "n_peers", F.col("peer_median").alias("peer_median_pct"))
