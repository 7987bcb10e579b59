"""Typed scans of the landed tables.

Every table is read with a fixed schema, so a file with an extra or retyped column fails loudly
instead of silently changing a job. Column pruning and filter pushdown reach the Parquet scan
because the jobs only ever select what they need from these DataFrames.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "pill_telemetry": "device_id string, time_utc timestamp, temperature_c double, gravity double, "
                      "gravity_velocity double, battery_percent double, rssi_dbm double, "
                      "fetched_at timestamp",
    "controller_telemetry": "device_id string, time_utc timestamp, temperature_c double, "
                            "target_temperature_c double, rssi_dbm double, fetched_at timestamp",
    "batches": "batch_id bigint, pill_device_id string, temp_controller_device_id string, "
               "start_date timestamp, target_fg decimal(18,13), beer_name string, current_phase string, "
               "last_alert_at timestamp, status string, prep_alerted_for_phase string, "
               "last_prep_alert_at timestamp, recipe_id string",
    "control_log": "log_id bigint, device_id string, action string, old_value string, new_value string, "
                   "changed_by string, remark string, changed_at timestamp",
    "phase_log": "log_id bigint, batch_id bigint, checked_at timestamp, gravity_sg decimal(18,13), "
                 "temperature_c decimal(18,13), gravity_velocity decimal(18,13), detected_phase string, "
                 "ai_reasoning string, controller_temp_c decimal(18,13), "
                 "target_temperature_c decimal(18,13), abv_percent decimal(18,13)",
    "fermenter_commands": "command_id bigint, issued_at timestamp, user_id bigint, action string, "
                          "pill string, beer string, date string, recipe string, target double, "
                          "remark string, search string",
    "chat_messages": "message_id bigint, channel_id bigint, author_id bigint, author_name string, "
                     "sent_at timestamp, content string",
    "model_responses": "response_id bigint, batch_id bigint, cutoff timestamp, received_at timestamp, "
                       "body string",
    "workflow_failures": "failure_id bigint, occurred_at timestamp, event string",
    "device_feed": "synced_at timestamp, device_type string, payload string",
    "recipe_feed": "synced_at timestamp, payload string",
    "yeast_feed": "synced_at timestamp, payload string",
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table under ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy, cached handles on the landed tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]
