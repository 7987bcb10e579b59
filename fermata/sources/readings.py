"""Clean, idempotent reading tables from landed telemetry.

Landed telemetry repeats readings: the vendor re-delivers some in later polls (sometimes with a
corrected value) and a few twice in one poll, and device ids arrive in mixed case. The stored
reading tables hold one row per ``(lower-cased device_id, time_utc)`` where the first delivery
wins: the rows with the earliest ``fetched_at`` for the key, and within them, per measure, the
largest non-null value.

The choice is one aggregation per key. Each measure is reduced with
``max(struct(-fetched_micros, value))``: the struct order puts the earliest delivery first and,
within it, NULL below any value. Rows are dealt out by device and day, so a busy device is never
gathered in one task, and a device's readings of a day stay together: later shuffles then compress
well, and daily summaries are nearly complete before they are dealt out, however many tasks there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fermata.functions.expr import DEC, round_half, utc_day

PILL_MEASURES = ["temperature_c", "gravity", "gravity_velocity", "battery_percent", "rssi_dbm"]
CONTROLLER_MEASURES = ["temperature_c", "target_temperature_c", "rssi_dbm"]

PILL_READING_COLUMNS = ["device_id", "time_utc", "temperature_c", "gravity_sg",
                        "gravity_velocity_sg_per_day", "battery_percent", "rssi_dbm"]
CONTROLLER_READING_COLUMNS = ["device_id", "time_utc", "temperature_c", "target_temperature_c",
                              "rssi_dbm"]


def first_delivery(raw: DataFrame, measures: list[str]) -> DataFrame:
    """One row per lower-cased device and reading time, taken from its earliest delivery."""
    rank = -F.unix_micros("fetched_at")
    picks = [F.max(F.struct(rank.alias("k"), F.col(m).alias("v"))).getField("v").alias(m)
             for m in measures]
    return (raw.select(F.lower("device_id").alias("device_id"), utc_day("time_utc").alias("_day"), "time_utc", "fetched_at",
                       *measures)
            .repartition("device_id", "_day").groupBy("device_id", "_day", "time_utc")
            .agg(F.min("fetched_at").alias("fetched_at"), *picks).drop("_day"))


def clean_pill_readings(raw: DataFrame, delivery: bool = False) -> DataFrame:
    """Stored pill readings: SG from the vendor's SG x 1000, all measures as decimal(18,13).

    With ``delivery``, ``fetched_at`` says when each reading was first delivered.
    """
    first = first_delivery(raw, PILL_MEASURES)
    sg = round_half(F.col("gravity").cast("decimal(38,18)") / F.lit(1000), 13).cast(DEC)
    return first.select(
        "device_id", "time_utc",
        F.col("temperature_c").cast(DEC).alias("temperature_c"),
        sg.alias("gravity_sg"),
        F.col("gravity_velocity").cast(DEC).alias("gravity_velocity_sg_per_day"),
        F.col("battery_percent").cast(DEC).alias("battery_percent"),
        F.col("rssi_dbm").cast(DEC).alias("rssi_dbm"),
        *(["fetched_at"] if delivery else []),
    )


def clean_controller_readings(raw: DataFrame, delivery: bool = False) -> DataFrame:
    """Stored controller readings with decimal(18,13) measures; a NULL target stays NULL.

    With ``delivery``, ``fetched_at`` says when each reading was first delivered.
    """
    first = first_delivery(raw, CONTROLLER_MEASURES)
    return first.select("device_id", "time_utc",
                        *[F.col(m).cast(DEC).alias(m) for m in CONTROLLER_MEASURES],
                        *(["fetched_at"] if delivery else []))


def tag_paired_controller(pill_readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Add the pill's paired controller from the device dimension (NULL for unknown devices).

    The device dimension has one row per device and grows with the fleet, not with readings, so
    the join is left to the optimizer (a broadcast whenever its measured size allows).
    """
    pairs = devices.select(F.col("device_id").alias("_pid"),
                           F.col("paired_device_id").alias("paired_temp_controller"))
    return (pill_readings.join(pairs, pill_readings.device_id == pairs._pid, "left")
            .drop("_pid"))


def new_keys_only(incoming: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Rows of ``incoming`` whose key is not stored yet: the first stored write always wins."""
    if stored is None:
        return incoming
    keys = stored.select("device_id", "time_utc")
    return incoming.join(keys, ["device_id", "time_utc"], "left_anti")


def append_readings(incoming: DataFrame, store_path: str, stored: DataFrame | None) -> None:
    """Append keys not yet stored to a reading table partitioned by reading date.

    Appending only new keys makes replays of any subset a no-op. Existing files are never
    rewritten, so readers of the current version are never disturbed.
    """
    fresh = new_keys_only(incoming, stored).withColumn("reading_date", utc_day("time_utc"))
    fresh.write.mode("append").partitionBy("reading_date").parquet(store_path)
