"""Chat commands: parsing, device resolution and the ordered start/stop state of each pill.

The registry state of a pill changes only through its start and stop commands, taken in
``command_id`` order and seeded with the batches exported as active:

- a stop ends every active batch of the pill;
- a start creates a batch (id = command id) only when the pill has none active.

So the active set before a command depends only on where the last stop was. A running count of
stops splits each pill's log into *epochs*; inside an epoch, the first start is the creator of
the one active batch, unless the epoch is the first and the export already had active batches.
Every rule is therefore a window over one pill's commands, ordered by id, with no per-row state
carried in Python. A pill's command log is human-sized, so the windows are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fermata.functions.expr import parse_local_datetime

# '!ferment', whitespace, start|stop, whitespace, then the rest of the line (any case).
COMMAND_PATTERN = r"(?i)^!ferment\s+(start|stop)\s+([^\r\n]*)$"
# word=value or word="quoted value"
PARAM_PATTERN = r'(\w+)=("[^"]*"|\S+)'
PARAMS = ["pill", "controller", "beer", "recipe", "date"]


def _param(pairs: Column, key: str) -> Column:
    """Value of the last ``key=`` parameter (keys are case-sensitive), quotes removed."""
    hits = F.filter(pairs, lambda p: F.regexp_extract(p, r"^(\w+)=", 1) == F.lit(key))
    raw = F.regexp_extract(F.try_element_at(hits, F.lit(-1)), r"^\w+=(.*)$", 1)
    return F.when(F.size(hits) > 0, _strip_quotes(raw))


def _strip_quotes(v: Column) -> Column:
    quoted = v.startswith('"') & v.endswith('"') & (F.length(v) >= 2)
    return F.when(quoted, F.substring(v, F.lit(2), F.length(v) - 2)).otherwise(v)


def parse_chat_commands(messages: DataFrame) -> DataFrame:
    """Start and stop commands with their parameters and a local start date."""
    text = F.regexp_replace("content", r"^\s+|\s+$", "")
    m = messages.select("message_id", "sent_at", text.alias("_text")).filter(
        F.col("_text").rlike(COMMAND_PATTERN))
    rest = F.regexp_extract("_text", COMMAND_PATTERN, 2)
    parsed = m.select("message_id", "sent_at",
                      F.lower(F.regexp_extract("_text", COMMAND_PATTERN, 1)).alias("action"),
                      F.regexp_extract_all(rest, F.lit(PARAM_PATTERN), 0).alias("_pairs"))
    params = [_param(F.col("_pairs"), k).alias(k) for k in PARAMS]
    out = parsed.select("message_id", "sent_at", "action", *params)
    start = parse_local_datetime("date")
    return out.select("message_id", "sent_at", "action", *PARAMS,
                      F.coalesce(start, F.col("sent_at")).alias("start_at"),
                      start.isNull().alias("date_defaulted"))


def _order_window(key: str = "pill_id") -> Window:
    return Window.partitionBy(key).orderBy("command_id")


def pill_state_events(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Annotate each start, stop or other pill command with the active set just before it.

    ``events``: command_id, action, pill_id (non-null), controller_id and any other columns.
    ``seeds``: exported active batches as pill_id, batch_id, controller_id.

    Adds ``active_before`` (number of active batches), ``active_batch`` (smallest active id) and
    ``active_controller`` (that batch's controller).
    """
    seed = seeds.groupBy("pill_id").agg(F.count(F.lit(1)).alias("_seed_n"),
                                        F.min(F.struct("batch_id", "controller_id")).alias("_seed"))
    e = events.join(seed, "pill_id", "left")
    w = _order_window()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("_epoch", F.coalesce(F.sum((F.col("action") == "stop").cast("int")).over(before),
                                          F.lit(0)))
    we = Window.partitionBy("pill_id", "_epoch").orderBy("command_id").rowsBetween(Window.unboundedPreceding, -1)
    creator = F.min(F.when(F.col("action") == "start", F.struct("command_id", "controller_id"))).over(we)
    e = e.withColumn("_creator", creator)
    seeded = (F.col("_epoch") == 0) & (F.coalesce(F.col("_seed_n"), F.lit(0)) > 0)
    n_active = F.when(seeded, F.col("_seed_n")).when(F.col("_creator").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    batch = F.when(seeded, F.col("_seed.batch_id")).otherwise(F.col("_creator.command_id"))
    ctl = F.when(seeded, F.col("_seed.controller_id")).otherwise(F.col("_creator.controller_id"))
    return (e.withColumn("active_before", n_active.cast("long"))
            .withColumn("active_batch", batch).withColumn("active_controller", ctl)
            .drop("_seed_n", "_seed", "_epoch", "_creator"))


def active_seeds(batches: DataFrame) -> DataFrame:
    return (batches.filter(F.col("status") == "active")
            .select(F.lower("pill_device_id").alias("pill_id"), "batch_id",
                    F.lower("temp_controller_device_id").alias("controller_id"))
            .filter(F.col("pill_id").isNotNull()))


def resolved_commands(commands: DataFrame, resolved: DataFrame, matched: DataFrame) -> DataFrame:
    """Commands with ``pill_id``/``controller_id`` (and ``recipe_id`` for starts)."""
    r = resolved.select("command_id", "pill_id", "controller_id")
    m = matched.select("command_id", "recipe_id")
    return commands.join(r, "command_id", "left").join(m, "command_id", "left")


def ordered_state(cmds: DataFrame, batches: DataFrame, actions=("start", "stop", "set_temp")) -> DataFrame:
    """Commands of the given actions with a known pill, annotated by :func:`pill_state_events`."""
    known = cmds.filter(F.col("action").isin(*actions) & F.col("pill_id").isNotNull())
    return pill_state_events(known, active_seeds(batches))


def start_batches(cmds: DataFrame, batches: DataFrame) -> DataFrame:
    """Outcome of each start command: unknown_pill, already_active or created."""
    starts = cmds.filter(F.col("action") == "start")
    state = ordered_state(cmds, batches).filter(F.col("action") == "start").select(
        "command_id", "active_before", "active_batch")
    j = starts.join(state, "command_id", "left")
    parsed = parse_local_datetime("date")
    created = F.col("pill_id").isNotNull() & (F.col("active_before") == 0)
    outcome = (F.when(F.col("pill_id").isNull(), F.lit("unknown_pill"))
               .when(F.col("active_before") > 0, F.lit("already_active"))
               .otherwise(F.lit("created")))
    batch_id = F.when(F.col("active_before") > 0, F.col("active_batch")).when(created, F.col("command_id"))
    return j.select("command_id", outcome.alias("outcome"), batch_id.alias("batch_id"), "pill_id",
                    "controller_id",
                    F.when(created, F.coalesce(parsed, F.col("issued_at"))).alias("start_date"),
                    F.when(created, parsed.isNull()).alias("date_defaulted"), "recipe_id")


def stop_batches(cmds: DataFrame, batches: DataFrame) -> DataFrame:
    """Outcome of each stop command: stopped (with the number ended), not_found or unknown_pill."""
    stops = cmds.filter(F.col("action") == "stop")
    state = ordered_state(cmds, batches).filter(F.col("action") == "stop").select(
        "command_id", "active_before")
    j = stops.join(state, "command_id", "left")
    n = F.coalesce(F.col("active_before"), F.lit(0)).cast("long")
    outcome = (F.when(F.col("pill_id").isNull(), F.lit("unknown_pill"))
               .when(n > 0, F.lit("stopped")).otherwise(F.lit("not_found")))
    return j.select("command_id", "pill_id", n.alias("n_stopped"), outcome.alias("outcome"))


def apply_batch_commands(cmds: DataFrame, batches: DataFrame) -> DataFrame:
    """The batch registry after applying the start/stop log, with ``last_command_id`` on every row.

    A registry that already has ``last_command_id`` gets only the later commands, so applying a log
    again changes nothing.
    """
    applied = None
    if "last_command_id" in batches.columns:
        applied = batches.agg(F.max("last_command_id")).first()[0]
    if applied is not None:
        cmds = cmds.filter(F.col("command_id") > applied)
    last = cmds.agg(F.max("command_id")).first()[0]
    stops = cmds.filter((F.col("action") == "stop") & F.col("pill_id").isNotNull())
    stopped_pills = stops.select("pill_id").distinct()
    exported = batches.withColumn("_pid", F.lower("pill_device_id"))
    ended = (exported.filter(F.col("status") == "active")
             .join(stopped_pills, F.col("_pid") == stopped_pills.pill_id, "left_semi")
             .select("batch_id").withColumn("_ended", F.lit(True)))
    old = (exported.join(ended, "batch_id", "left")
           .select("batch_id", "pill_device_id", "temp_controller_device_id", "start_date", "beer_name",
                   "recipe_id",
                   F.when(F.col("_ended"), F.lit("done")).otherwise(F.col("status")).alias("status"),
                   "current_phase"))
    starts = start_batches(cmds, batches).filter(F.col("outcome") == "created")
    last_stop = stops.groupBy("pill_id").agg(F.max("command_id").alias("_last_stop"))
    beers = cmds.select("command_id", "beer")
    new = (starts.join(beers, "command_id").join(last_stop, "pill_id", "left")
           .select("batch_id", F.col("pill_id").alias("pill_device_id"),
                   F.col("controller_id").alias("temp_controller_device_id"), "start_date",
                   F.col("beer").alias("beer_name"), "recipe_id",
                   F.when(F.col("_last_stop") > F.col("batch_id"), F.lit("done")).otherwise(F.lit("active"))
                   .alias("status"),
                   F.lit("lag").alias("current_phase")))
    return old.unionByName(new).withColumn("last_command_id", F.lit(applied if last is None else last).cast("long"))


def setpoint_log(cmds: DataFrame, batches: DataFrame, controller: DataFrame) -> DataFrame:
    """Setpoint-change log rows for set_temp commands, or the reason they were rejected.

    The old value is the target of the batch controller's latest stored reading at or before the
    command, found with an as-of join.
    """
    from fermata.operators.timejoin import asof

    sets = cmds.filter(F.col("action") == "set_temp")
    state = ordered_state(cmds, batches).filter(F.col("action") == "set_temp").select(
        "command_id", "active_before", "active_batch", "active_controller")
    j = sets.join(state, "command_id", "left")
    ev = controller.select(F.col("device_id").alias("_cdev"), F.col("time_utc").alias("_ctime"),
                           F.col("target_temperature_c").alias("_ctarget"))
    j = asof(j, "active_controller", "issued_at", ev, "_cdev", "_ctime", {"_old": (None, ["_ctarget"])})
    outcome = (F.when(F.col("pill_id").isNull(), F.lit("unknown_pill"))
               .when(F.coalesce(F.col("active_before"), F.lit(0)) == 0, F.lit("no_batch"))
               .when(F.col("active_controller").isNull(), F.lit("no_controller"))
               .otherwise(F.lit("logged")))
    logged = outcome == "logged"
    return j.select(
        "command_id", outcome.alias("outcome"),
        F.when(F.coalesce(F.col("active_before"), F.lit(0)) > 0, F.col("active_batch")).alias("batch_id"),
        F.when(logged, F.col("active_controller")).alias("device_id"),
        F.when(logged, F.lit("set_target_temperature")).alias("action"),
        F.when(logged, F.col("_old._ctarget").cast("string")).alias("old_value"),
        F.when(logged, F.col("target").cast("string")).alias("new_value"),
        F.when(logged, F.col("user_id").cast("string")).alias("changed_by"),
        F.when(logged, F.col("remark")).alias("remark"),
        F.when(logged, F.col("issued_at")).alias("changed_at"))
