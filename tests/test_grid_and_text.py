"""Cutoff grid, local dates and chat-command parsing."""

import datetime as dt

from fermata.operators.commands import parse_chat_commands
from fermata.operators.grid import cutoff_grid


def test_grid_counts_and_labels_do_not_depend_on_the_session_zone(spark):
    batches = spark.createDataFrame([(1, dt.datetime(2026, 8, 9, 17, 0)), (2, dt.datetime(2026, 9, 1))],
                                    "batch_id long, start_date timestamp")
    until = dt.datetime(2026, 8, 17, 17, 0)
    for zone in ("UTC", "America/Los_Angeles", "Asia/Bangkok"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows = cutoff_grid(batches, until).orderBy("cutoff").collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert len(rows) == 9
        assert rows[0].day_label == "10/08/2026"
        assert {r.batch_id for r in rows} == {1}


def test_chat_command_parsing(spark):
    # Messages are made up for the test.
    rows = [
        (1, dt.datetime(2026, 8, 10), '  !Ferment start pill=Hydro1 beer="Dry Porter" date="10/8/2026 14:41" '),
        (2, dt.datetime(2026, 8, 10), "!ferment stop"),
        (3, dt.datetime(2026, 8, 10), "!FERMENT STOP pill=A pill=B"),
        (4, dt.datetime(2026, 8, 11), '!ferment start pill=X date="31/2/2026 10:00"'),
        (5, dt.datetime(2026, 8, 11), "chatter about !ferment start"),
        (6, dt.datetime(2026, 8, 11), "!ferment start pill=Y\nsecond line"),
        (7, dt.datetime(2026, 8, 11), "!ferment  start   pill=Z date=3/02/2026_9:05"),
    ]
    msgs = spark.createDataFrame(rows, "message_id long, sent_at timestamp, content string")
    got = {r.message_id: r for r in parse_chat_commands(msgs).collect()}
    assert set(got) == {1, 3, 4, 7}
    assert got[1].action == "start" and got[1].pill == "Hydro1" and got[1].beer == "Dry Porter"
    assert got[1].start_at == dt.datetime(2026, 8, 10, 7, 41) and got[1].date_defaulted is False
    assert got[3].action == "stop" and got[3].pill == "B"
    assert got[4].date_defaulted is True and got[4].start_at == dt.datetime(2026, 8, 11)
    assert got[7].date_defaulted is True
