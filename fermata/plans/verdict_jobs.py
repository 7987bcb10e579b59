"""Jobs over stored phase-model answers and workflow failures.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame over all stored responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.operators import features as ft
from fermata.operators import verdicts as vd
from fermata.plans.inputs import Inputs
from fermata.sources.ledger import Ledger, new_store


def points_grid(inp: Inputs, keys: DataFrame) -> DataFrame:
    """A grid over arbitrary (batch_id, cutoff) pairs of known batches."""
    b = inp.batches.select("batch_id", "start_date", "pill_id", "controller_id")
    return inp.keep(keys.select("batch_id", "cutoff").distinct().join(b, "batch_id"))


def _verdicts(inp: Inputs) -> DataFrame:
    responses = inp.t.model_responses
    return inp.keep(vd.one_verdict_per_cutoff(vd.parse_model_verdicts(responses), responses))


def _guarded(inp: Inputs) -> DataFrame:
    verdicts = _verdicts(inp)
    grid = points_grid(inp, verdicts)
    latest = ft.current_target(grid, inp.controller)
    gap = ft.stable_gap(ft.settled_window(grid, inp.t.control_log), inp.pill, inp.controller)
    context = latest.join(gap.select(*ft.KEY, "stable_gap_c"), ft.KEY, "left")
    return inp.keep(vd.apply_guards(verdicts, context))


def parse_model_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Typed verdicts from stored model responses, degrading gracefully."""
    return vd.parse_model_verdicts(Inputs(spark, root, materialize=True).t.model_responses)


def apply_guards(spark: SparkSession, root: str) -> DataFrame:
    """Stored verdicts after the code-level guards."""
    return _guarded(Inputs(spark, root, materialize=True))


def prep_alerts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One preparation alert per new proposed next phase within a phase run.

    The alerts and the batches that they leave with a new alert state are stored together in a ledger.
    """
    inp = Inputs(spark, root, materialize=True)
    alerts = inp.keep(vd.prep_alerts(_guarded(inp)))
    ledger = Ledger(spark, store or new_store(spark, "prep-alerts"))
    ledger.commit({}, {"prep_alerts": alerts, "batches": vd.apply_prep_alerts(inp.t.batches, alerts)})
    return ledger.read("prep_alerts")


def new_phase_log_rows(inp: Inputs) -> DataFrame:
    """Phase-log rows for analysed batches and times that the landed phase log lacks."""
    known = inp.t.batches.select("batch_id")
    verdicts = _verdicts(inp).join(known, "batch_id", "left_semi")
    grid = points_grid(inp, verdicts)
    values = (ft.latest_values(grid, inp.pill, inp.controller)
              .join(ft.gravity_velocity(grid, inp.pill), ft.KEY, "left")
              .join(ft.batch_progress(grid, inp.pill, inp.controller).select(*ft.KEY, "abv_pct"), ft.KEY, "left"))
    return vd.phase_log_rows(verdicts, values, inp.t.phase_log)


def append_phase_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored phase-log rows for analysed batches and times that the landed log lacks.

    Rows are appended once by batch and time: a second call on the same ledger adds nothing.
    """
    inp = Inputs(spark, root, materialize=True)
    ledger, rows = Ledger(spark, store or new_store(spark, "phase-log")), new_phase_log_rows(inp)
    stored = ledger.read("phase_log")
    if stored is not None:
        rows = inp.keep(rows.join(stored.select("batch_id", "checked_at"), ["batch_id", "checked_at"], "left_anti").select(*stored.columns))
    if stored is None or rows.limit(1).count():
        ledger.commit({"phase_log": rows})
    return ledger.read("phase_log")


def error_rows(spark: SparkSession, root: str) -> DataFrame:
    """One alert row per workflow failure."""
    return vd.error_rows(Inputs(spark, root, materialize=True).t.workflow_failures)
