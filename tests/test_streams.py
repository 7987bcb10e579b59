"""Streams end in the same tables however their rows are split into micro-batches, repeated or late."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from fermata.sources.payloads import sync_devices
from fermata.sources.tables import SCHEMAS
from fermata.streaming import streams


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def at(hours):
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=hours)


def land(spark, data, schema, folder, parts):
    """The rows in ``parts`` files, neighbours apart, each file also repeating the first rows."""
    for k in range(parts):
        spark.createDataFrame(data[k::parts] + data[:2], schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(params=[1, 3])
def parts(request):
    return request.param


def test_silences(spark, tmp_path, parts):
    times = {"a": [0, 5, 11, 18, 19, 40], "b": [0, 6, 12.5], "x": [41], "c": []}
    telemetry = [(d, at(h), 1.0, 1.0, 1.0, at(h)) for d, hours in times.items() for h in hours]
    landing, none, store, ckpt = (str(tmp_path / n) for n in ("landing", "none", "store", "ckpt"))
    land(spark, telemetry, SCHEMAS["controller_telemetry"], landing, parts)
    land(spark, [("x", at(41), 1.0, 1.0, 1.0, 1.0, 1.0, at(41))], SCHEMAS["pill_telemetry"], none, 1)
    streams.silence_stream(spark, none, landing, store, ckpt, files_per_batch=1)
    batches = spark.createDataFrame([(1, "A", "b", at(1), "active"), (2, "x", None, at(0), "done")],
                                    "batch_id long, pill_device_id string, temp_controller_device_id string, start_date timestamp, status string")
    got = {tuple(r)[:4] for r in streams.silences(spark, store, batches).collect()}
    assert got == {("a", "pill", at(11), at(18)), ("a", "pill", at(19), at(40)), ("b", "controller", at(6), at(12.5)),
                   ("b", "controller", at(12.5), None)}
