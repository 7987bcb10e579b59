"""Catalogue syncs applied to the stored device, recipe and yeast tables.

A sync response is a file that holds one JSON array; each element has a ``payload`` (JSON text), the time
``synced_at`` and, for devices, a ``device_type``. Responses lie in ``<folder>/<table>/sync_date=<date>/``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fermata.sources import payloads
from fermata.sources.ledger import Ledger

PARSERS = {"devices": (payloads.parse_devices, "device_id"), "recipes": (payloads.parse_recipes, "recipe_id"),
           "yeasts": (payloads.parse_yeasts, "yeast_id")}
ELEMENT = "payload string, synced_at timestamp, device_type string, unreadable string"


def read_responses(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The elements of all responses for a table, with ``sync_date``.

    Each file is one JSON array (or one object). A file that is no JSON gives one row with its text in
    ``unreadable``.
    """
    return (spark.read.schema(f"{ELEMENT}, sync_date date").option("multiLine", True)
            .option("columnNameOfCorruptRecord", "unreadable").json(f"{folder.rstrip('/')}/{table}"))


def changes(current: DataFrame | None, rows: DataFrame, key: str) -> DataFrame:
    """One row per key and response that names it: ``sync_date``, ``change`` and the row it brings.

    Responses are taken in order of their dates, over what ``current`` holds. Within a response the newest
    element of a key counts (ties: the greatest payload). A change is ``inserted``, ``updated`` (a column
    other than the sync time and raw payload differs) or ``unchanged``; one no newer than the stored row
    is ``unchanged`` and never replaces it. Windows hold one row per key and response.
    """
    values = [c for c in rows.columns if c not in ("sync_date", key, "last_synced_at", "raw_data")]
    newest = F.struct("last_synced_at", "raw_data", *values)
    steps = rows.groupBy(key, "sync_date").agg(F.max(newest).alias("new"))
    if current is not None:
        steps = steps.unionByName(current.select(key, F.lit(None).cast("date").alias("sync_date"), newest.alias("new")))
    earlier = Window.partitionBy(key).orderBy(F.asc_nulls_first("sync_date")).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("old", F.max("new").over(earlier)).filter("sync_date is not null")
    old, new = F.col("old"), F.col("new")
    later = F.struct(new["last_synced_at"], new["raw_data"]) > F.struct(old["last_synced_at"], old["raw_data"])
    differs = ~F.struct(*[new[v] for v in values]).eqNullSafe(F.struct(*[old[v] for v in values]))
    change = F.when(old.isNull(), "inserted").when(later & differs, "updated").otherwise("unchanged")
    return steps.select(key, "sync_date", change.alias("change"), (old.isNull() | later).alias("newer"), "new.*")


def apply_responses(ledger: Ledger, folder: str) -> bool:
    """Apply all responses in ``folder`` to the ledger's ``devices``, ``recipes`` and ``yeasts`` in one commit.

    Rows are inserted or replaced, never deleted. Rejected elements go to ``quarantine`` with the reason (a
    file that is no JSON counts as one), and ``syncs`` gets one row of counts per table and response.
    Applying a response again changes nothing: if nothing is new, nothing is written and the result is False.
    """
    replaced, quarantine, syncs = {}, [], []
    for table, (parse, key) in PARSERS.items():
        elements = read_responses(ledger.spark, folder, table)
        rows = parse(elements, "sync_date", "unreadable").checkpoint()
        valid = rows.filter("reject_reason is null").drop("reject_reason", "unreadable")
        current = ledger.read(table)
        steps = changes(current, valid, key).checkpoint()
        if current is None or steps.filter("newer").limit(1).count():
            replaced[table] = payloads.upsert(current, valid.drop("sync_date"), key)
        name = F.lit(table).alias("table_name")
        quarantine.append(rows.filter("reject_reason is not null").select(
            name, "sync_date", F.when(F.col("unreadable").isNotNull(), "unreadable").otherwise(F.col("reject_reason")).alias("reason"),
            F.col("last_synced_at").alias("synced_at"), F.coalesce("raw_data", "unreadable").alias("element")))
        received = rows.groupBy("sync_date").agg(F.count("*").alias("n_received"), F.count("reject_reason").alias("n_rejected"))
        kinds = steps.groupBy("sync_date").agg(*[F.count_if(F.col("change") == c).alias(f"n_{c}") for c in ("inserted", "updated", "unchanged")])
        syncs.append(received.join(kinds, "sync_date", "left").fillna(0).select(name, *received.columns, *kinds.columns[1:]))
    new = {}
    for name, parts, keys in (("quarantine", quarantine, ["element_id"]), ("syncs", syncs, ["table_name", "sync_date"])):
        df = reduce(DataFrame.unionByName, parts)
        if name == "quarantine":
            df = df.groupBy(*df.columns).agg(F.count("*").alias("n_elements")).withColumn(
                "element_id", F.sha2(F.to_json(F.struct("table_name", "sync_date", "reason", "synced_at", "element")), 256))
        stored = ledger.read(name)
        new[name] = (df if stored is None else df.join(stored.select(*keys), keys, "left_anti").select(*df.columns)).checkpoint()
    if not replaced and not any(df.limit(1).count() for df in new.values()):
        return False
    ledger.commit(new, replaced)
    return True
