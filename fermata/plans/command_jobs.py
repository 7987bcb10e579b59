"""Chat-command jobs: parsing, batch starts and stops, registry rebuild and setpoint logging.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame over the whole command log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.operators import commands as cm
from fermata.operators import dimensions as dim
from fermata.plans.inputs import Inputs
from fermata.session import checkpoint_dir
from fermata.sources.ledger import Ledger, new_store

OUTCOMES = ("start_outcomes", "stop_outcomes", "setpoint_outcomes")


def _resolved(inp: Inputs) -> DataFrame:
    cmds = inp.t.fermenter_commands
    return cm.resolved_commands(cmds, dim.resolve_devices(cmds, inp.devices),
                                dim.match_recipe(cmds, inp.recipes))


def parse_chat_commands(spark: SparkSession, root: str) -> DataFrame:
    """Typed start and stop commands from a channel's messages."""
    return cm.parse_chat_commands(Inputs(spark, root).t.chat_messages)


def apply_commands(inp: Inputs, ledger: Ledger, tables: tuple[str, ...] = OUTCOMES) -> bool:
    """Apply the commands that the ledger lacks, in order, and store what they change in one commit.

    ``batches`` becomes a new version: created batches are active and in phase lag, stopped ones done. It
    starts from the exported registry and remembers the last command. Accepted setpoints are appended to
    ``control_log``, and the ``tables`` of outcomes get a row per command. Without new commands nothing is
    written and the result is False.
    """
    batches = ledger.read("batches")
    commands = _resolved(inp)
    if batches is None:
        batches = inp.t.batches
    else:
        commands = commands.filter(F.col("command_id") > batches.agg(F.max("last_command_id")).first()[0])
    commands = commands.checkpoint()
    if ledger.commits() and not commands.limit(1).count():
        return False
    appended = {}
    if "start_outcomes" in tables:
        appended["start_outcomes"] = cm.start_batches(commands, batches)
    if "stop_outcomes" in tables:
        appended["stop_outcomes"] = cm.stop_batches(commands, batches)
    if "setpoint_outcomes" in tables:
        appended["setpoint_outcomes"] = cm.setpoint_log(commands, batches, inp.controller).checkpoint()
        appended["control_log"] = appended["setpoint_outcomes"].filter("outcome = 'logged'").select(
            F.col("command_id").alias("log_id"), "device_id", "action", "old_value", "new_value", "changed_by", "remark", "changed_at")
    ledger.commit(appended, {"batches": cm.apply_batch_commands(commands, batches)})
    return True


def _applied(spark: SparkSession, root: str, store: str | None, result: str, *tables: str) -> DataFrame:
    checkpoint_dir(spark)
    ledger = Ledger(spark, store or new_store(spark, "commands"))
    apply_commands(Inputs(spark, root), ledger, tables)
    return ledger.read(result)


def start_batches(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Start commands applied in order: created, already_active or unknown_pill; created batches are stored."""
    return _applied(spark, root, store, "start_outcomes", "start_outcomes")


def stop_batches(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stop commands applied in order: stopped, not_found or unknown_pill; stopped batches are stored as done."""
    return _applied(spark, root, store, "stop_outcomes", "stop_outcomes")


def apply_batch_commands(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored batch registry after the whole command log, with the last command applied to it."""
    return _applied(spark, root, store, "batches")


def setpoint_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Set-temperature commands as setpoint-change log rows, which are stored, or rejections."""
    return _applied(spark, root, store, "setpoint_outcomes", "setpoint_outcomes")
