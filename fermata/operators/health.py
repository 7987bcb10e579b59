"""Sensor health, data quality and fleet reporting over the telemetry tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fermata.functions.expr import (MICROS_PER_HOUR, hours_between, micros, minutes_between,
                                    utc_day)
from fermata.operators.timejoin import asof
from fermata.sources.readings import CONTROLLER_MEASURES, PILL_MEASURES

SENSORS = {"pill": PILL_MEASURES, "controller": CONTROLLER_MEASURES}


def tagged_raw(pill_raw: DataFrame, controller_raw: DataFrame, measures: bool = True) -> DataFrame:
    """Both landed telemetry tables as one, with a ``sensor`` tag and lower-cased device ids.

    Measures are packed per sensor into an array of doubles so both tables share one schema.
    """
    def one(df: DataFrame, sensor: str) -> DataFrame:
        cols = [F.lit(sensor).alias("sensor"), F.lower("device_id").alias("device_id"), "time_utc",
                "fetched_at"]
        if measures:
            cols.append(F.array(*[F.col(m).cast("double") for m in SENSORS[sensor]]).alias("measures"))
        return df.select(*cols)
    return one(pill_raw, "pill").unionByName(one(controller_raw, "controller"))


def key_conflicts(raw: DataFrame, measures: list[str]) -> DataFrame:
    """Per lower-cased (device_id, time_utc): row count and whether rows disagree on a measure."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in measures:
        aggs.append((F.min(m) != F.max(m)).alias(f"_d_{m}"))
    k = raw.groupBy(F.lower("device_id").alias("device_id"), "time_utc").agg(*aggs)
    disagree = F.lit(False)
    for m in measures:
        disagree = disagree | F.coalesce(F.col(f"_d_{m}"), F.lit(False))
    return k.select("device_id", "time_utc", "n_rows", disagree.alias("conflicting"))


def duplicate_reading_audit(pill_raw: DataFrame, controller_raw: DataFrame,
                            late_hours: float = 24.0) -> DataFrame:
    """Replays, conflicting duplicates and late arrivals per sensor, device and day."""
    parts = []
    for sensor, raw in (("pill", pill_raw), ("controller", controller_raw)):
        measures = SENSORS[sensor]
        late = (micros("fetched_at") - micros("time_utc")) > F.lit(int(late_hours * MICROS_PER_HOUR))
        aggs = [F.count(F.lit(1)).alias("n"), F.sum(late.cast("long")).alias("late")]
        aggs += [(F.min(m) != F.max(m)).alias(f"_d_{m}") for m in measures]
        per_key = raw.groupBy(F.lower("device_id").alias("device_id"), "time_utc").agg(*aggs)
        disagree = F.lit(False)
        for m in measures:
            disagree = disagree | F.coalesce(F.col(f"_d_{m}"), F.lit(False))
        parts.append(per_key.select(F.lit(sensor).alias("sensor"), "device_id",
                                    utc_day("time_utc").alias("day"), "n", "late",
                                    disagree.alias("conflicting")))
    keys = parts[0].unionByName(parts[1])
    return keys.groupBy("sensor", "device_id", "day").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_keys"),
        F.sum((F.col("n") > 1).cast("long")).alias("replayed_keys"),
        F.sum(F.col("conflicting").cast("long")).alias("conflicting_keys"),
        F.sum("late").cast("long").alias("late_rows"))


def distinct_readings(pill_raw: DataFrame, controller_raw: DataFrame) -> DataFrame:
    """Distinct (sensor, lower-cased device_id, time_utc) over both telemetry tables."""
    return tagged_raw(pill_raw, controller_raw, measures=False).select(
        "sensor", "device_id", "time_utc").distinct()


def previous_reading(readings: DataFrame, key: str, time: str, values: list[str]) -> DataFrame:
    """Each reading with the device's previous reading (``_prev`` struct); times of a device are distinct.

    Windows hold one device's day, or one row for each of its days, so a busy device is no hot spot.
    """
    reading = F.struct(F.col(time).alias("t"), *[F.col(v).alias(f"_v_{v}") for v in values])
    rows = readings.withColumn("_day", utc_day(time))
    days = rows.groupBy(key, "_day").agg(F.max(reading).alias("_last"))
    days = days.select(key, "_day", F.lag("_last").over(Window.partitionBy(key).orderBy("_day")).alias("_before"))
    same_day = F.lag(reading).over(Window.partitionBy(key, "_day").orderBy(time))
    return (rows.withColumn("_prev", same_day).join(days, [key, "_day"], "left")
            .withColumn("_prev", F.coalesce("_prev", "_before")).drop("_day", "_before"))


def sensor_uptime_daily(pill_raw: DataFrame, controller_raw: DataFrame) -> DataFrame:
    """Per sensor, device and day: readings, first and last time, and the longest silence."""
    r = distinct_readings(pill_raw, controller_raw).withColumn("_dk", F.concat_ws("|", "sensor", "device_id"))
    prev = previous_reading(r, "_dk", "time_utc", [])
    gap = minutes_between("time_utc", F.col("_prev.t"))
    return prev.groupBy("sensor", "device_id", utc_day("time_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("time_utc").alias("first_at"),
        F.max("time_utc").alias("last_at"), F.max(gap).alias("max_silence_minutes"))


def step_delta(pill: DataFrame) -> DataFrame:
    """Change in temperature and SG since the same pill's previous reading (NULLs not skipped)."""
    r = pill.select("device_id", "time_utc", "temperature_c", "gravity_sg")
    prev = previous_reading(r, "device_id", "time_utc", ["temperature_c", "gravity_sg"])
    return prev.select(
        "device_id", "time_utc",
        (F.col("temperature_c") - F.col("_prev._v_temperature_c")).cast("decimal(18,13)").alias("temp_delta"),
        (F.col("gravity_sg") - F.col("_prev._v_gravity_sg")).cast("decimal(18,13)").alias("sg_delta"),
        minutes_between("time_utc", F.col("_prev.t")).alias("minutes_since_previous"))


def target_changes(controller: DataFrame) -> DataFrame:
    """Controller readings whose setpoint differs from the previous reading's (NULL is a value)."""
    r = controller.select("device_id", "time_utc", "target_temperature_c")
    prev = previous_reading(r, "device_id", "time_utc", ["target_temperature_c"])
    old = F.col("_prev._v_target_temperature_c")
    return (prev.filter(F.col("_prev").isNotNull() & ~F.col("target_temperature_c").eqNullSafe(old))
            .select("device_id", "time_utc", old.alias("old_target"),
                    F.col("target_temperature_c").alias("new_target")))


def controller_tracking_error(controller: DataFrame, settle_hours: float = 2.0) -> DataFrame:
    """Per controller and day, how closely settled fridge temperature follows the setpoint."""
    changes = target_changes(controller).select(F.col("device_id").alias("_cd"),
                                                F.col("time_utc").alias("_ct"))
    with_change = asof(controller, "device_id", "time_utc", changes, "_cd", "_ct", {"_chg": (None, [])})
    settled = (F.col("_chg").isNull()
               | (hours_between("time_utc", F.col("_chg.t")) >= settle_hours))
    err = F.abs(F.col("temperature_c") - F.col("target_temperature_c")).cast("double")
    rows = with_change.filter(settled & F.col("temperature_c").isNotNull()
                              & F.col("target_temperature_c").isNotNull())
    return rows.groupBy("device_id", utc_day("time_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg(err).alias("mean_abs_error_c"),
        F.max(err).alias("max_abs_error_c"))


def approx_reporting_devices(pill_raw: DataFrame, controller_raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct reporting devices per sensor and day, from mergeable HLL sketches."""
    r = tagged_raw(pill_raw, controller_raw, measures=False)
    return r.groupBy("sensor", utc_day("time_utc").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_k)).cast("double").alias("approx_devices"))


def fetch_latency_quantiles(pill_raw: DataFrame, controller_raw: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 delivery delay in minutes per sensor and fetch day."""
    r = tagged_raw(pill_raw, controller_raw, measures=False)
    delay = minutes_between("fetched_at", "time_utc")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("sensor", utc_day("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("sensor", "day", "n_rows", F.col("_q")[0].alias("p50_minutes"),
                    F.col("_q")[1].alias("p90_minutes"), F.col("_q")[2].alias("p99_minutes")))


def fleet_daily_overview(pill_raw: DataFrame, controller_raw: DataFrame, pill: DataFrame,
                         batches: DataFrame, commands: DataFrame, low_battery: float = 30.0) -> DataFrame:
    """One row per UTC day of pill telemetry, empty days included, with fleet counts."""
    span = pill_raw.agg(utc_day(F.min("time_utc")).alias("lo"), utc_day(F.max("time_utc")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    pills = pill.groupBy(utc_day("time_utc").alias("day")).agg(
        F.countDistinct("device_id").alias("n_pills"), F.count(F.lit(1)).alias("n_pill_readings"))
    ctls = (controller_raw.select(F.lower("device_id").alias("d"), utc_day("time_utc").alias("day"))
            .groupBy("day").agg(F.countDistinct("d").alias("n_controllers")))
    started = batches.groupBy(utc_day("start_date").alias("day")).agg(F.count(F.lit(1)).alias("n_batches_started"))
    stops = (commands.filter(F.col("action") == "stop").groupBy(utc_day("issued_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_stop_commands")))
    last_batt = (pill.filter(F.col("battery_percent").isNotNull())
                 .groupBy("device_id", utc_day("time_utc").alias("day"))
                 .agg(F.max(F.struct("time_utc", "battery_percent")).alias("_b")))
    low = (last_batt.filter(F.col("_b.battery_percent") < low_battery).groupBy("day")
           .agg(F.count(F.lit(1)).alias("n_low_battery")))
    out = days
    for part in (pills, ctls, started, stops, low):
        out = out.join(part, "day", "left")
    counts = ["n_pills", "n_controllers", "n_pill_readings", "n_batches_started", "n_stop_commands",
              "n_low_battery"]
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def silent_sensors(batches: DataFrame, pill_raw: DataFrame, controller_raw: DataFrame, as_of: Column,
                   silence_hours: float = 6.0) -> DataFrame:
    """One alert per active batch and sensor silent for more than six hours at ``as_of``."""
    active = batches.filter((F.col("status") == "active") & (F.col("start_date") <= as_of))
    probes = active.select("batch_id", F.lit("pill").alias("sensor"),
                           F.lower("pill_device_id").alias("device_id")).unionByName(
        active.select("batch_id", F.lit("controller").alias("sensor"),
                      F.lower("temp_controller_device_id").alias("device_id")))
    probes = probes.filter(F.col("device_id").isNotNull()).withColumn("_asof", as_of)
    r = tagged_raw(pill_raw, controller_raw, measures=False).select(
        F.concat_ws("|", "sensor", "device_id").alias("_ek"), F.col("time_utc").alias("_et"))
    probes = probes.withColumn("_pk", F.concat_ws("|", "sensor", "device_id"))
    last = asof(probes, "_pk", "_asof", r, "_ek", "_et", {"_last": (None, [])})
    hours = hours_between("_asof", F.col("_last.t"))
    return (last.filter(F.col("_last").isNull() | (hours > silence_hours))
            .select("batch_id", "sensor", "device_id", F.col("_last.t").alias("last_at"),
                    hours.alias("silent_hours")))


def fetch_windows(batches: DataFrame, pill_raw: DataFrame, controller_raw: DataFrame) -> DataFrame:
    """Per active batch and sensor, where the next telemetry fetch must resume from.

    Readings are counted by device and day first. Batches join those counts for the days after their
    start, and single readings only on the day they started.
    """
    active = batches.filter(F.col("status") == "active")
    targets = active.select("batch_id", "start_date", F.lit("pill").alias("sensor"),
                            F.lower("pill_device_id").alias("device_id")).unionByName(
        active.select("batch_id", "start_date", F.lit("controller").alias("sensor"),
                      F.lower("temp_controller_device_id").alias("device_id"))
    ).filter(F.col("device_id").isNotNull())
    r = (tagged_raw(pill_raw, controller_raw, measures=False)
         .select(F.col("sensor").alias("_s"), F.col("device_id").alias("_d"), F.col("time_utc").alias("_t"),
                 utc_day("time_utc").alias("_day")).distinct())
    days = r.groupBy("_s", "_d", "_day").agg(F.max("_t").alias("_t"), F.count("*").alias("_n"))
    same = (F.col("sensor") == F.col("_s")) & (F.col("device_id") == F.col("_d"))
    first = targets.join(r.withColumn("_n", F.lit(1).cast("long")), same & (F.col("_day") == utc_day("start_date"))
                         & (F.col("_t") >= F.col("start_date")))
    later = targets.join(days, same & (F.col("_day") > utc_day("start_date")))
    key = ["batch_id", "sensor"]
    found = first.select(*key, "_t", "_n").unionByName(later.select(*key, "_t", "_n")).groupBy(*key).agg(
        F.max("_t").alias("_last"), F.sum("_n").alias("_n"))
    return targets.join(found, key, "left").select(
        *key, "device_id", F.coalesce("_last", "start_date").alias("resume_from"), F.coalesce("_n", F.lit(0)).alias("n_stored"))


def table_counts(devices_feed: DataFrame, recipe_feed: DataFrame, yeast_feed: DataFrame,
                 batches: DataFrame, pill_raw: DataFrame, controller_raw: DataFrame,
                 phase_log: DataFrame, control_log: DataFrame) -> DataFrame:
    """Rows each stored table would hold, one labelled count per table."""
    def distinct_count(df: DataFrame, label: str, *cols: Column) -> DataFrame:
        keyed = df.select(*[c.alias(f"_k{i}") for i, c in enumerate(cols)]).dropna()
        return keyed.distinct().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count")

    def rows(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("table_name"), "row_count")

    parts = [
        distinct_count(devices_feed, "devices", F.lower(F.get_json_object("payload", "$.id"))),
        distinct_count(recipe_feed, "recipes", F.get_json_object("payload", "$._id")),
        distinct_count(yeast_feed, "yeasts", F.get_json_object("payload", "$._id")),
        rows(batches, "batches"), rows(phase_log, "phase_log"), rows(control_log, "control_log"),
        distinct_count(pill_raw, "pill_readings", F.lower("device_id"), F.col("time_utc")),
        distinct_count(controller_raw, "temp_controller_readings", F.lower("device_id"), F.col("time_utc")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("long"))


def constraint_violations(batches: DataFrame, control_log: DataFrame, phase_log: DataFrame,
                          responses: DataFrame, device_feed: DataFrame, recipe_feed: DataFrame,
                          pill_raw: DataFrame, controller_raw: DataFrame) -> DataFrame:
    """Rows of the raw model breaking key, not-null, check or reference rules."""
    dev_ids = (device_feed.select(F.lower(F.get_json_object("payload", "$.id")).alias("_id"))
               .dropna().distinct())
    recipe_ids = (recipe_feed.select(F.get_json_object("payload", "$._id").alias("_id"))
                  .dropna().distinct())
    batch_ids = batches.select(F.col("batch_id").alias("_id")).distinct()

    def dangling(df: DataFrame, table: str, rule: str, ref_col: Column, key: Column,
                 ids: DataFrame) -> DataFrame:
        rows = df.select(ref_col.alias("_ref"), key.cast("string").alias("row_key")).filter(
            F.col("_ref").isNotNull())
        bad = rows.join(ids, F.col("_ref") == F.col("_id"), "left_anti")
        return bad.groupBy("row_key").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "row_key", "n_rows")

    parts = [
        dangling(batches, "batches", "fk_pill", F.lower("pill_device_id"), F.col("batch_id"), dev_ids),
        dangling(batches, "batches", "fk_controller", F.lower("temp_controller_device_id"),
                 F.col("batch_id"), dev_ids),
        dangling(batches, "batches", "fk_recipe", F.col("recipe_id"), F.col("batch_id"), recipe_ids),
        dangling(control_log, "control_log", "fk_device", F.lower("device_id"), F.col("log_id"), dev_ids),
        dangling(phase_log, "phase_log", "fk_batch", F.col("batch_id"), F.col("log_id"), batch_ids),
        dangling(responses, "model_responses", "fk_batch", F.col("batch_id"), F.col("response_id"), batch_ids),
    ]
    dev = device_feed.select(F.lower(F.get_json_object("payload", "$.id")).alias("row_key"),
                             F.get_json_object("payload", "$.name").alias("_name"), "device_type")
    for rule, cond in (("not_null_name", F.col("_name").isNull()),
                       ("check_type", ~F.coalesce(F.col("device_type").isin("pill", "temp_controller"),
                                                  F.lit(False)))):
        parts.append(dev.filter(cond).groupBy("row_key").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit("device_feed").alias("table_name"), F.lit(rule).alias("rule"),
                             "row_key", "n_rows"))
    for table, raw in (("pill_telemetry", pill_raw), ("controller_telemetry", controller_raw)):
        measures = PILL_MEASURES if table == "pill_telemetry" else CONTROLLER_MEASURES
        k = key_conflicts(raw, measures).filter("conflicting")
        iso = F.date_format(F.to_utc_timestamp("time_utc", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        parts.append(k.select(F.lit(table).alias("table_name"), F.lit("conflict").alias("rule"),
                              F.concat_ws("|", "device_id", iso).alias("row_key"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "row_key", F.col("n_rows").cast("long"))
