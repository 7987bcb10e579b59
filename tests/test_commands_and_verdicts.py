"""Ordered start/stop state, setpoint outcomes, verdict parsing and guards on hand-built rows."""

import datetime as dt
import json
from decimal import Decimal

from fermata.operators import commands as cm

T = dt.datetime(2026, 1, 1)
CMD = ("command_id long, issued_at timestamp, user_id long, action string, pill string, beer string, "
       "date string, recipe string, target double, remark string, search string, pill_id string, "
       "controller_id string, recipe_id string")
BATCH = ("batch_id long, pill_device_id string, temp_controller_device_id string, start_date timestamp, "
         "beer_name string, status string, current_phase string, recipe_id string")


def _cmd(i, action, pill_id, ctl="c1"):
    return (i, T, 9, action, "P" if pill_id else "nope", "Ale", None, None, 18.0, None, None, pill_id,
            ctl if pill_id else None, None)


def test_start_stop_state_in_command_order(spark):
    batches = spark.createDataFrame([(1, "P1", "c1", T, "x", "active", "lag", None),
                                     (2, "P1", "c1", T, "y", "active", "lag", None),
                                     (3, "P2", None, T, "z", "done", "lag", "r1")], BATCH)
    cmds = spark.createDataFrame([
        _cmd(10, "start", "p1"),   # the pill already has two exported active batches
        _cmd(11, "stop", "p1"),    # ends both
        _cmd(12, "stop", "p1"),    # nothing left
        _cmd(13, "start", "p1"),   # creates 13
        _cmd(14, "start", "p1"),   # already active: 13
        _cmd(15, "start", None),   # unknown pill
        _cmd(16, "start", "p2"),   # creates 16 (the exported batch is done)
        _cmd(17, "set_temp", "p1"),
        _cmd(18, "set_temp", "p9"),
    ], CMD)
    starts = {r.command_id: r for r in cm.start_batches(cmds, batches).collect()}
    assert (starts[10].outcome, starts[10].batch_id) == ("already_active", 1)
    assert (starts[13].outcome, starts[13].batch_id) == ("created", 13)
    assert (starts[14].outcome, starts[14].batch_id) == ("already_active", 13)
    assert starts[15].outcome == "unknown_pill"
    assert (starts[16].outcome, starts[16].batch_id) == ("created", 16)
    stops = {r.command_id: r for r in cm.stop_batches(cmds, batches).collect()}
    assert (stops[11].outcome, stops[11].n_stopped) == ("stopped", 2)
    assert (stops[12].outcome, stops[12].n_stopped) == ("not_found", 0)
    registry = {r.batch_id: r.status for r in cm.apply_batch_commands(cmds, batches).collect()}
    assert registry == {1: "done", 2: "done", 3: "done", 13: "active", 16: "active"}
    controller = spark.createDataFrame([("c1", T - dt.timedelta(hours=1), Decimal("12.5"))],
                                       "device_id string, time_utc timestamp, target_temperature_c decimal(18,13)")
    sets = {r.command_id: r for r in cm.setpoint_log(cmds, batches, controller).collect()}
    assert sets[17].outcome == "logged" and sets[17].batch_id == 13 and sets[17].device_id == "c1"
    assert float(sets[17].old_value) == 12.5 and float(sets[17].new_value) == 18.0
    assert sets[18].outcome == "no_batch"


def _body(text):
    return json.dumps({"content": [{"type": "thinking", "text": "x"}, {"type": "text", "text": text}]})


def test_applying_a_log_again_changes_nothing(spark):
    batches = spark.createDataFrame([(1, "P1", "c1", T, "x", "active", "fermenting", None)], BATCH)
    log = [_cmd(11, "start", "p1"), _cmd(12, "stop", "p1"), _cmd(13, "start", "p1"), _cmd(14, "stop", "p1"),
           _cmd(15, "start", "p1")]
    once = cm.apply_batch_commands(spark.createDataFrame(log, CMD), batches)
    rows = sorted(once.collect())
    assert [(r.batch_id, r.status) for r in rows] == [(1, "done"), (13, "done"), (15, "active")]
    assert sorted(cm.apply_batch_commands(spark.createDataFrame(log, CMD), once).collect()) == rows
    longer = cm.apply_batch_commands(spark.createDataFrame(log + [_cmd(16, "stop", "p1")], CMD), once)
    assert {(r.batch_id, r.status, r.last_command_id) for r in longer.collect()} == {
        (1, "done", 16), (13, "done", 16), (15, "done", 16)}
