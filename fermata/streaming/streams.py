"""Structured Streaming jobs over landed telemetry, phase logs, verdicts and channel messages.

Each job keeps its tables in a :class:`~fermata.sources.ledger.Ledger`. A micro-batch adds what it brings
and recomputes only the dates, devices, batches or pills that it touches, all in one commit labelled with
its number. So one, two or many micro-batches end in the same tables, rows may arrive late or again, and
a micro-batch that is tried again after a crash finds its commit and does nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fermata.functions.expr import hours_between, utc_day
from fermata.operators import batches as bt
from fermata.operators import commands as cm
from fermata.operators import verdicts as vd
from fermata.session import checkpoint_dir
from fermata.sources import readings
from fermata.sources.ledger import Ledger
from fermata.sources.tables import SCHEMAS

FEEDS = {"pill": ("pill_telemetry", readings.PILL_MEASURES, readings.clean_pill_readings),
         "controller": ("controller_telemetry", readings.CONTROLLER_MEASURES, readings.clean_controller_readings)}


def _run(stream: DataFrame, store: str, checkpoint: str, step: Callable[[Ledger, DataFrame, int], None]) -> None:
    """Run ``step`` once for each new micro-batch of what has landed, then stop."""
    ledger = Ledger(stream.sparkSession, store)
    checkpoint_dir(stream.sparkSession)

    def handle(batch: DataFrame, number: int) -> None:
        if not ledger.has(number):
            step(ledger, batch, number)

    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())


def _source(spark: SparkSession, table: str, landing: str, files: int | None, schema: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema or SCHEMAS[table])
    return (reader.option("maxFilesPerTrigger", files) if files else reader).parquet(landing)


# ---- reading ingest ------------------------------------------------------------------------------

def ingest_stream(spark: SparkSession, landing: str, store: str, checkpoint: str, sensor: str = "pill",
                  files_per_batch: int | None = None) -> None:
    """Ingest landed telemetry files; :func:`stored_readings` gives the table.

    The store keeps first deliveries with their values as landed. A later row is added only if it changes
    the merged reading: its key is new, it was delivered earlier than what is stored, or it was delivered
    at the same time and has a value that is missing or greater. Only the reading dates that arrived are
    looked up. There is no watermark: late rows are always stored.
    """
    table, measures, _ = FEEDS[sensor]

    def step(ledger: Ledger, batch: DataFrame, number: int) -> None:
        rows = readings.first_delivery(batch, measures).withColumn("reading_date", utc_day("time_utc")).checkpoint()
        stored = ledger.read("deliveries")
        if stored is not None:
            dates = [r[0] for r in rows.select("reading_date").distinct().collect()]
            old, new = stored.filter(F.col("reading_date").isin(dates)).alias("old"), rows.alias("new")
            nothing_more = reduce(lambda a, b: a & b, [F.col(f"new.{m}").isNull() | F.coalesce(F.col(f"old.{m}") >= F.col(f"new.{m}"), F.lit(False))
                                                       for m in measures])
            settled = (F.col("old.fetched_at") < F.col("new.fetched_at")) | ((F.col("old.fetched_at") == F.col("new.fetched_at")) & nothing_more)
            same = (F.col("old.device_id") == F.col("new.device_id")) & (F.col("old.time_utc") == F.col("new.time_utc"))
            rows = new.join(old, same & settled, "left_anti")
        ledger.commit({"deliveries": rows}, partition_by={"deliveries": "reading_date"}, label=number)

    _run(_source(spark, table, landing, files_per_batch), store, checkpoint, step)


def stored_readings(spark: SparkSession, store: str, sensor: str = "pill", devices: DataFrame | None = None) -> DataFrame:
    """The stored readings: one row per device and time, with the pill's controller if ``devices`` are given."""
    clean = FEEDS[sensor][2](Ledger(spark, store).read("deliveries"))
    return clean if devices is None else readings.tag_paired_controller(clean, devices)


# ---- silence alerts ------------------------------------------------------------------------------

def _merged(spells: DataFrame, hours: float, *keys: str) -> DataFrame:
    """Spells (from_at, to_at) that overlap, or follow each other without a longer pause, as one."""
    order = Window.partitionBy(*keys).orderBy("from_at", "to_at")
    reached = F.max("to_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(hours_between("from_at", reached) > hours, F.lit(True)).cast("int")
    return (spells.withColumn("_new", new).withColumn("_spell", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_spell").agg(F.min("from_at").alias("from_at"), F.max("to_at").alias("to_at")).drop("_spell"))


def silence_stream(spark: SparkSession, pill_landing: str, controller_landing: str, store: str, checkpoint: str,
                   hours: float = 6.0, files_per_batch: int | None = None) -> None:
    """Keep each device's spells of reporting from both telemetry streams; :func:`silences` gives the alerts.

    A spell has no pause of more than ``hours``. New readings form spells by device and day first, then these
    extend, join or stand beside the stored ones. So the state is a row for each silence, not each reading.
    """
    cols = ["device_id", "time_utc"]
    stream = _source(spark, "pill_telemetry", pill_landing, files_per_batch).select(*cols).unionByName(
        _source(spark, "controller_telemetry", controller_landing, files_per_batch).select(*cols))

    def step(ledger: Ledger, batch: DataFrame, number: int) -> None:
        times = batch.select(F.lower("device_id").alias("device_id"), F.col("time_utc").alias("from_at"), F.col("time_utc").alias("to_at"),
                             utc_day("time_utc").alias("_day"))
        new = _merged(times, hours, "device_id", "_day").drop("_day")
        stored = ledger.read("spells")
        ledger.commit({}, {"spells": _merged(new if stored is None else new.unionByName(stored), hours, "device_id")}, label=number)

    _run(stream, store, checkpoint, step)


def silences(spark: SparkSession, store: str, batches: DataFrame, hours: float = 6.0) -> DataFrame:
    """Silences of more than ``hours`` of the devices of active batches, as far as all readings so far tell.

    One alert for each spell that ended after the batch's start, up to the next one; for the last spell, with
    ``to_at`` null, if the latest reading of any device is that much later.
    """
    active = batches.filter(F.col("status") == "active")
    roles = (active.select(F.lower("pill_device_id").alias("device_id"), F.lit("pill").alias("sensor"), "start_date")
             .unionByName(active.select(F.lower("temp_controller_device_id").alias("device_id"), F.lit("controller").alias("sensor"), "start_date"))
             .filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.min(F.struct("start_date", "sensor")).alias("_r")))
    spells = Ledger(spark, store).read("spells")
    clock = spells.select(F.max("to_at")).scalar()
    following = F.lead("from_at").over(Window.partitionBy("device_id").orderBy("from_at"))
    ends = spells.select("device_id", F.col("to_at").alias("from_at"), following.alias("to_at")).join(roles, "device_id")
    silent = hours_between(F.coalesce("to_at", clock), "from_at")
    return ends.filter((F.col("from_at") >= F.col("_r.start_date")) & (silent > hours)).select(
        "device_id", F.col("_r.sensor").alias("sensor"), "from_at", "to_at", silent.alias("silent_hours"))


# ---- phase and preparation alerts -----------------------------------------------------------------

def _alerts(stream: DataFrame, store: str, checkpoint: str, row_id: list[str], alerts_of: Callable[[DataFrame], DataFrame]) -> None:
    """Keep each batch's rows and the alerts that ``alerts_of`` finds in them.

    Only batches that a micro-batch brings new rows for are looked at again. Their alerts replace the earlier
    ones in ``state`` (a late row can change the order), and those never sent before are added to ``sent``.
    """
    def step(ledger: Ledger, batch: DataFrame, number: int) -> None:
        rows, seen = batch.dropDuplicates(row_id), ledger.read("rows")
        if seen is not None:
            rows = rows.join(seen.select(*row_id), row_id, "left_anti").select(*batch.columns)
        rows = rows.checkpoint()
        touched = rows.select("batch_id").filter("batch_id is not null").distinct()
        history = rows if seen is None else rows.unionByName(seen.join(touched, "batch_id", "left_semi").select(*rows.columns))
        alerts = alerts_of(history).checkpoint()
        columns = [c for c in alerts.columns if c != "batch_id"]
        state = touched.join(alerts.groupBy("batch_id").agg(F.collect_list(F.struct(*columns)).alias("alerts")), "batch_id", "left").select(
            "batch_id", F.lit(number).cast("long").alias("as_of"), "alerts")
        sent, new = ledger.read("sent"), alerts.distinct()
        if sent is not None:
            new = new.join(sent, alerts.columns, "left_anti")
        ledger.commit({"rows": rows, "state": state, "sent": new}, label=number)

    _run(stream, store, checkpoint, step)


def current_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The alerts that hold after all rows so far: those of each batch's latest state."""
    state = Ledger(spark, store).read("state").groupBy("batch_id").agg(F.max_by("alerts", "as_of").alias("alerts"))
    return state.select("batch_id", F.inline("alerts"))


def alert_stream(spark: SparkSession, landing: str, batches: DataFrame, store: str, checkpoint: str,
                 files_per_batch: int | None = None) -> None:
    """Phase-change alerts from the phase-log stream, each sent once."""
    _alerts(_source(spark, "phase_log", landing, files_per_batch), store, checkpoint, ["log_id"],
            lambda log: bt.phase_changes(log, batches))


def batches_after_alerts(spark: SparkSession, store: str, batches: DataFrame) -> DataFrame:
    """The registry with the phase and alert time that the phase log so far gives each batch."""
    return bt.apply_phase_changes(batches, current_alerts(spark, store), Ledger(spark, store).read("rows"))


def prep_alert_stream(spark: SparkSession, landing: str, store: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Preparation alerts from a stream of guarded verdicts (batch_id, cutoff, phase, next_phase), each sent once."""
    schema = "batch_id bigint, cutoff timestamp, phase string, next_phase string"
    _alerts(_source(spark, "", landing, files_per_batch, schema), store, checkpoint, ["batch_id", "cutoff"], vd.prep_alerts)


# ---- chat commands ------------------------------------------------------------------------------

def resolve_chat_devices(commands: DataFrame, devices: DataFrame) -> DataFrame:
    """Pill id by trimmed exact name among pills; controller by name among controllers, else the
    pill's paired device. The smallest id wins name ties."""
    def by_name(kind: str) -> DataFrame:
        return (devices.filter(F.col("device_type") == kind).groupBy(F.trim("device_name").alias("_n"))
                .agg(F.min(F.struct("device_id", "paired_device_id")).alias("_d")))
    pills = by_name("pill").select(F.col("_n").alias("_pn"), F.col("_d").alias("_p"))
    ctls = by_name("temp_controller").select(F.col("_n").alias("_cn"), F.col("_d.device_id").alias("_c"))
    j = (commands.join(pills, F.trim("pill") == F.col("_pn"), "left")
         .join(ctls, F.trim("controller") == F.col("_cn"), "left"))
    return j.select(*commands.columns, F.col("_p.device_id").alias("pill_id"),
                    F.when(F.col("controller").isNotNull(), F.col("_c"))
                    .otherwise(F.col("_p.paired_device_id")).alias("controller_id"))


def chat_outcomes(parsed: DataFrame, batches: DataFrame, devices: DataFrame) -> DataFrame:
    """Outcome of every parsed chat command, applied in message order."""
    cmds = resolve_chat_devices(parsed, devices).withColumnRenamed("message_id", "command_id")
    state = cm.pill_state_events(cmds.filter(F.col("pill_id").isNotNull()), cm.active_seeds(batches)).select(
        "command_id", "active_before", "active_batch")
    j = cmds.join(state, "command_id", "left")
    n = F.coalesce(F.col("active_before"), F.lit(0))
    start = F.col("action") == "start"
    outcome = (F.when(F.col("pill_id").isNull(), F.lit("unknown_pill"))
               .when(start & (n > 0), F.lit("already_active"))
               .when(start, F.lit("created"))
               .when(n > 0, F.lit("stopped")).otherwise(F.lit("not_found")))
    batch_id = (F.when(F.col("pill_id").isNull(), F.lit(None).cast("long"))
                .when(start & (n > 0), F.col("active_batch"))
                .when(start, F.col("command_id")))
    return j.select(F.col("command_id").alias("message_id"), "action", outcome.alias("outcome"),
                    batch_id.alias("batch_id"), "pill_id", "controller_id",
                    F.when(outcome == "created", F.col("start_at")).alias("start_at"))


def registry_after(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """The batch registry after the commands: created batches are added, stopped ones are done.

    ``batches`` is the registry before the first command; applying the same outcomes again gives the same rows.
    """
    stops = outcomes.filter("outcome = 'stopped'").groupBy("pill_id").agg(F.max("message_id").alias("_stop"))
    before = batches.join(stops, F.lower("pill_device_id") == F.col("pill_id"), "left").withColumn(
        "status", F.when((F.col("status") == "active") & F.col("_stop").isNotNull(), "done").otherwise(F.col("status")))
    created = outcomes.filter("outcome = 'created'").join(stops, "pill_id", "left").select(
        "batch_id", F.col("pill_id").alias("pill_device_id"), F.col("controller_id").alias("temp_controller_device_id"),
        F.col("start_at").alias("start_date"), F.col("beer").alias("beer_name"), F.lit("lag").alias("current_phase"),
        F.when(F.col("_stop") > F.col("message_id"), "done").otherwise("active").alias("status"))
    return before.select(*batches.columns).unionByName(created, allowMissingColumns=True).select(*batches.columns)


def chat_command_stream(spark: SparkSession, landing: str, batches: DataFrame, devices: DataFrame, store: str, checkpoint: str,
                        files_per_batch: int | None = None) -> None:
    """Apply channel commands exactly once, in message order, and keep ``outcomes`` and ``batches`` in the ledger.

    ``batches`` is the registry before the first message. Messages that are no commands only advance the
    checkpoint. Commands seen before are left out, and only pills that new ones name are worked out again,
    so a late message takes its place in the order.
    """
    def step(ledger: Ledger, batch: DataFrame, number: int) -> None:
        commands, seen = cm.parse_chat_commands(batch).dropDuplicates(["message_id"]), ledger.read("commands")
        if seen is not None:
            commands = commands.join(seen.select("message_id"), "message_id", "left_anti").select(*commands.columns)
        commands = commands.checkpoint()
        if not commands.limit(1).count():
            return
        touched = commands.select(F.trim("pill").alias("_pill")).distinct()
        pill = F.coalesce(F.trim("pill"), F.lit("")) == F.coalesce("_pill", F.lit(""))
        history, kept = commands, None
        if seen is not None:
            history = commands.unionByName(seen.join(touched, pill, "left_semi").select(*commands.columns))
            kept = ledger.read("outcomes").join(history.select("message_id"), "message_id", "left_anti")
        outcomes = chat_outcomes(history, batches, devices).join(history.select("message_id", "beer"), "message_id")
        outcomes = (outcomes if kept is None else outcomes.unionByName(kept)).checkpoint()
        ledger.commit({"commands": commands}, {"outcomes": outcomes, "batches": registry_after(outcomes, batches)}, label=number)

    _run(_source(spark, "chat_messages", landing, files_per_batch), store, checkpoint, step)
