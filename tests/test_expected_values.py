"""Series, outlook, advice and summaries against values worked out by hand."""

import datetime as dt
from decimal import Decimal

from fermata.operators import batches as bt


def at(hours):
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=hours)


def test_series_hold_what_was_known_at_each_cutoff(spark):
    grid = spark.createDataFrame([(1, at(0), at(c), "p", "f") for c in (-1, 2, 9)] + [(2, at(0), at(9), None, None)],
                                 "batch_id long, start_date timestamp, cutoff timestamp, pill_id string, controller_id string")
    pill = spark.createDataFrame([("p", at(h), Decimal(sg), Decimal(20), None) for h, sg in ((5, "1.04"), (-3, "1.06"), (2, "1.05"))] + [("q", at(0), None, None, None)],
                                 "device_id string, time_utc timestamp, gravity_sg decimal(18,13), temperature_c decimal(18,13), battery_percent decimal(18,13)")
    fridge = spark.createDataFrame([("f", at(h), Decimal(10), target) for h, target in ((1, Decimal(12)), (0, None))],
                                   "device_id string, time_utc timestamp, temperature_c decimal(18,13), target_temperature_c decimal(18,13)")
    series = {(r["batch_id"], r["cutoff"]): [(e["t"], float(e["sg"])) for e in r["series"]] for r in bt.pill_series(grid, pill).collect()}
    assert series == {(1, at(-1)): [(at(-3), 1.06)], (1, at(2)): [(at(-3), 1.06), (at(2), 1.05)],
                      (1, at(9)): [(at(-3), 1.06), (at(2), 1.05), (at(5), 1.04)], (2, at(9)): []}
    series = {(r["batch_id"], r["cutoff"]): [(e["t"], e["target"]) for e in r["series"]] for r in bt.controller_series(grid, fridge).collect()}
    both = [(at(0), None), (at(1), Decimal(12))]
    assert series == {(1, at(-1)): [], (1, at(2)): both, (1, at(9)): both, (2, at(9)): []}
