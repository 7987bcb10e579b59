"""Dimension tables from landed sync payloads.

Device, recipe and yeast syncs land as one JSON payload per row. Each builder parses the fields
it needs with ``get_json_object`` / ``from_json`` (JVM-side, no Python), then keeps the newest
version per id. "Newest" is ``max(struct(synced_at, payload))``: latest sync first, the greatest
payload text breaking ties, which makes the result independent of row order and lets Spark
aggregate partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fermata.functions.expr import json_decimal, json_double, json_text

DEVICE_TYPES = ["pill", "temp_controller"]


def newest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep, per ``key``, the row that is greatest by the ``order`` columns (in that order)."""
    others = [c for c in df.columns if c != key]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others if c not in order]))
    return df.groupBy(key).agg(packed.alias("_row")).select(key, "_row.*").select(*df.columns)


def upsert(current: DataFrame | None, incoming: DataFrame, key: str,
           order: list[str] = ("last_synced_at", "raw_data")) -> DataFrame:
    """Merge a new batch of dimension rows into the current table.

    New keys are inserted, existing keys take the newer version whole (NULLs included), and keys
    absent from ``incoming`` stay. Merging the same rows again changes nothing.
    """
    merged = incoming if current is None else current.unionByName(incoming)
    return newest_per_key(merged, key, list(order))


def parse_devices(feed: DataFrame, *kept: str) -> DataFrame:
    """Flatten device payloads; every row, valid or not, with a ``reject_reason`` column.

    Columns of ``feed`` named in ``kept`` stay.
    """
    p = F.col("payload")
    device_id = F.lower(json_text(p, "$.id"))
    reason = (F.when(device_id.isNull(), F.lit("missing_id"))
              .when(~F.coalesce(F.col("device_type").isin(*DEVICE_TYPES), F.lit(False)),
                    F.lit("unknown_type")))
    is_pill = F.col("device_type") == "pill"
    return feed.select(
        *kept, device_id.alias("device_id"),
        json_text(p, "$.name").alias("device_name"),
        F.col("device_type"),
        F.when(is_pill, F.lower(json_text(p, "$.pairedDeviceId"))).alias("paired_device_id"),
        F.when(~is_pill, json_double(p, "$.targetTemperature")).alias("target_temperature_c"),
        F.col("synced_at").alias("last_synced_at"),
        p.alias("raw_data"),
        reason.alias("reject_reason"),
    )


def quarantined_devices(feed: DataFrame) -> DataFrame:
    """Device sync rows that produce no device: no id, or a type other than pill/controller."""
    return parse_devices(feed).filter(F.col("reject_reason").isNotNull())


def sync_devices(feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Device dimension: one current row per lower-cased device id, newest payload wins."""
    rows = parse_devices(feed).filter(F.col("reject_reason").isNull()).drop("reject_reason")
    return upsert(current, rows, "device_id")


def null_name_devices(devices: DataFrame) -> DataFrame:
    """Devices whose kept payload has no name: kept in the dimension, reported as violations."""
    return devices.filter(F.col("device_name").isNull())


def _without_id_or_name(key: str) -> Column:
    return F.when(F.col(key).isNull(), "missing_id").when(F.col("name").isNull(), "missing_name").alias("reject_reason")


def parse_recipes(feed: DataFrame, *kept: str) -> DataFrame:
    """Flatten recipe payloads; every row, valid or not, with a ``reject_reason`` column.

    Columns of ``feed`` named in ``kept`` stay.
    """
    p = F.col("payload")
    return feed.select(
        *kept, json_text(p, "$._id").alias("recipe_id"),
        json_text(p, "$.name").alias("name"),
        json_text(p, "$.style.name").alias("style_name"),
        json_decimal(p, "$.og").alias("og"),
        json_decimal(p, "$.fg").alias("fg"),
        json_text(p, "$.yeasts[0].name").alias("yeast_name"),
        json_decimal(p, "$.fermentation.steps[0].stepTemp").alias("fermentation_temp_c"),
        F.col("synced_at").alias("last_synced_at"),
        p.alias("raw_data"),
    ).select("*", _without_id_or_name("recipe_id"))


def flatten_recipes(feed: DataFrame) -> DataFrame:
    """Every recipe sync row flattened to the stored recipe columns (rows without a name dropped)."""
    return parse_recipes(feed).filter("reject_reason is null").drop("reject_reason")


def sync_recipes(feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Recipe dimension: newest sync per recipe id; payloads without a name are rejected."""
    return upsert(current, flatten_recipes(feed), "recipe_id")


YEAST_FIELDS = [
    ("_id", "yeast_id", "text"), ("name", "name", "text"), ("laboratory", "laboratory", "text"),
    ("productId", "product_id", "text"), ("minTemp", "min_temp_c", "number"),
    ("maxTemp", "max_temp_c", "number"), ("attenuation", "attenuation", "number"),
    ("minAttenuation", "min_attenuation", "number"), ("maxAttenuation", "max_attenuation", "number"),
    ("flocculation", "flocculation", "text"), ("bestFor", "best_for", "text"),
]


def parse_yeasts(feed: DataFrame, *kept: str) -> DataFrame:
    """Flatten yeast payloads; every row, valid or not, with a ``reject_reason`` column.

    Columns of ``feed`` named in ``kept`` stay.
    """
    p = F.col("payload")
    cols: list[Column] = []
    for field, name, kind in YEAST_FIELDS:
        path = f"$.{field}"
        cols.append((json_decimal(p, path) if kind == "number" else json_text(p, path)).alias(name))
    return (feed.select(*kept, *cols, F.col("synced_at").alias("last_synced_at"), p.alias("raw_data"))
            .select("*", _without_id_or_name("yeast_id")))


def flatten_yeasts(feed: DataFrame) -> DataFrame:
    """Every yeast sync row flattened to the stored yeast columns (rows without a name dropped)."""
    return parse_yeasts(feed).filter("reject_reason is null").drop("reject_reason")


def sync_yeasts(feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Yeast dimension: eleven payload fields, newest sync per yeast id; names may repeat."""
    return upsert(current, flatten_yeasts(feed), "yeast_id")


STEP_SCHEMA = ("struct<fermentation: struct<steps: array<struct<stepTemp: string, stepTime: string, "
               "type: string>>>>")
HOP_SCHEMA = "struct<hops: array<struct<name: string, use: string, time: string, amount: string>>>"


def fermentation_steps(recipes: DataFrame) -> DataFrame:
    """Each recipe's fermentation steps in payload order; ``[]`` when absent, never NULL."""
    parsed = F.from_json("raw_data", STEP_SCHEMA)
    steps = F.coalesce(parsed.getField("fermentation").getField("steps"),
                       F.array().cast("array<struct<stepTemp:string,stepTime:string,type:string>>"))
    typed = F.transform(steps, lambda s: F.struct(
        F.trim(s["stepTemp"]).try_cast("double").alias("step_temp_c"),
        F.trim(s["stepTime"]).try_cast("double").alias("step_time"),
        s["type"].alias("step_type")))
    return recipes.select("recipe_id", typed.alias("steps"))


def dry_hop_plan(recipes: DataFrame) -> DataFrame:
    """Each recipe's dry-hop additions ordered by numeric day (non-numeric last), name, amount."""
    hops = F.coalesce(F.from_json("raw_data", HOP_SCHEMA).getField("hops"),
                      F.array().cast("array<struct<name:string,use:string,time:string,amount:string>>"))
    dry = F.filter(hops, lambda h: F.coalesce(F.lower(h["use"]).contains("dry"), F.lit(False)))
    keyed = F.transform(dry, lambda h: F.struct(
        F.trim(h["time"]).try_cast("double").isNull().alias("k0"),
        F.trim(h["time"]).try_cast("double").alias("k1"),
        h["name"].alias("k2"), h["amount"].alias("k3"), h["time"].alias("day")))
    plan = F.transform(F.sort_array(keyed), lambda h: F.struct(
        h["day"].alias("day"), h["k2"].alias("name"), h["k3"].alias("amount_g")))
    return recipes.select("recipe_id", plan.alias("plan"))
