"""The recurring job: store both sensor feeds, log analyses, update batches, raise alerts, report each run.

The job works on a :class:`~fermata.sources.ledger.Ledger`. Each call handles all runs that are due and not
yet in the ledger, in one pass, and commits their results together. So a live call handles one run, a
backlog or a replay takes no more steps, and a repeated call finds nothing due and changes nothing.

Tables of the ledger:

- ``pill_readings``, ``controller_readings``: stored readings with ``run_at``, the run that stored them,
  partitioned by reading date. ``known_at`` gives a table as it was after any run.
- ``phase_log``: analyses logged by the runs.
- ``batches``: the registry with phase and alert state, one version per commit.
- ``prep_alerts``, ``silence_alerts``: alerts with the run that raised them.
- ``runs``: one row of counts per run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.functions.expr import micros, utc_day
from fermata.operators import batches as bt
from fermata.operators import verdicts as vd
from fermata.operators.schedule import run_covering, runs_between, silent_at_runs
from fermata.plans import verdict_jobs as vj
from fermata.plans.inputs import Inputs
from fermata.sources import readings
from fermata.sources.ledger import Ledger, new_store

DATED = {"pill_readings": "reading_date", "controller_readings": "reading_date"}


def known_at(ledger: Ledger, table: str, run_at) -> DataFrame:
    """A table of readings, analyses or alerts as it was after the run at ``run_at``."""
    return ledger.read(table).filter(F.col("run_at") <= run_at)


def due_runs(inp: Inputs, done: DataFrame | None) -> tuple[Column | None, Column, Column] | None:
    """The last run in ``done``, and the first and last run after it that delivered telemetry asks for.

    Without ``done`` the first run covers all deliveries before it. None if no run is due.
    """
    fetched = inp.t.pill_telemetry.select("fetched_at").union(inp.t.controller_telemetry.select("fetched_at"))
    previous = done.agg(F.max("run_at")).first()[0] if done is not None else None
    start = F.min("fetched_at") if previous is None else F.timestamp_micros(micros(F.lit(previous)) + 1)
    first, last = fetched.agg(run_covering(start), run_covering(F.max("fetched_at"))).first()
    if last is None or first > last:
        return None
    return None if previous is None else F.lit(previous), F.lit(first), F.lit(last)


def new_readings(raw: DataFrame, clean, stored: DataFrame | None, previous: Column | None) -> DataFrame:
    """Readings first delivered after the ``previous`` run, with the run that stores them.

    Readings stored before keep their first values. Only the reading dates that arrived are looked up.
    """
    if previous is not None:
        raw = raw.filter(F.col("fetched_at") > previous)
    rows = (clean(raw, delivery=True).withColumn("run_at", run_covering("fetched_at")).drop("fetched_at")
            .withColumn("reading_date", utc_day("time_utc")).checkpoint())
    if stored is None:
        return rows
    dates = [r[0] for r in rows.select("reading_date").distinct().collect()]
    return readings.new_keys_only(rows, stored.filter(F.col("reading_date").isin(dates)))


def run_due(inp: Inputs, ledger: Ledger) -> bool:
    """Handle all runs that are due. False if there were none, and then nothing is written."""
    due = due_runs(inp, ledger.read("runs"))
    if due is None:
        return False
    previous, first, last = due

    def covered(df: DataFrame, time: str) -> DataFrame:
        """Rows of these runs by ``time``; what came before the first run ever belongs to it."""
        run = run_covering(time)
        run = F.greatest(run, first) if previous is None else run
        return df.withColumn("run_at", run).filter(F.col("run_at").between(first, last))

    # Both feeds are stored before anything is analysed.
    feeds = {}
    for table, raw, clean in (("pill_readings", inp.t.pill_telemetry, readings.clean_pill_readings),
                              ("controller_readings", inp.t.controller_telemetry, readings.clean_controller_readings)):
        feeds[table] = inp.keep(new_readings(raw, clean, ledger.read(table), previous))
    stored = []
    for sensor, table in (("pill", "pill_readings"), ("controller", "controller_readings")):
        known = [df.select(F.lit(sensor).alias("sensor"), "device_id", "time_utc", "run_at")
                 for df in (ledger.read(table), feeds[table]) if df is not None]
        stored += known
    feeds["pill_readings"] = readings.tag_paired_controller(feeds["pill_readings"], inp.devices)

    logged = covered(vj.new_phase_log_rows(inp), "checked_at")
    before = ledger.read("phase_log")
    if before is not None:
        logged = logged.join(before.select("batch_id", "checked_at"), ["batch_id", "checked_at"], "left_anti")
    logged = inp.keep(logged)
    prep = inp.keep(covered(vd.prep_alerts(vj._guarded(inp)), "cutoff"))
    silent = inp.keep(silent_at_runs(inp.t.batches, reduce(DataFrame.union, stored), first, last))

    log = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                 [df.select("batch_id", "checked_at", "detected_phase") for df in (logged, before) if df is not None],
                 inp.t.phase_log.select("log_id", "batch_id", "checked_at", "detected_phase")).filter(F.col("checked_at") <= last)
    registry = ledger.read("batches")
    registry = inp.t.batches if registry is None else registry
    registry = bt.apply_phase_changes(registry, bt.phase_changes(log, registry), log)
    registry = vd.apply_prep_alerts(registry, prep)

    runs = inp.spark.range(1).select(F.explode(runs_between(first, last)).alias("run_at"))
    for name, df in (("n_pill_stored", feeds["pill_readings"]), ("n_controller_stored", feeds["controller_readings"]),
                     ("n_logged", logged), ("n_prep_alerts", prep), ("n_silent", silent)):
        runs = runs.join(df.groupBy("run_at").agg(F.count("*").alias(name)), "run_at", "left").fillna(0, [name])
    ledger.commit(feeds | {"phase_log": logged, "prep_alerts": prep, "silence_alerts": silent, "runs": runs},
                  {"batches": registry}, DATED)
    return True


def replay_scheduled_runs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replay the recurring job at every scheduled time and report each run.

    ``store`` is the ledger's folder; without it a new one below the session's checkpoint folder is used.
    """
    ledger = Ledger(spark, store or new_store(spark, "scheduled-runs"))
    run_due(Inputs(spark, root, materialize=True), ledger)
    return ledger.read("runs")
