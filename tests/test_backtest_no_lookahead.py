"""Point-in-time law: rows landing after a cutoff never change the backtest at that cutoff."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fermata.plans.analysis_jobs import BACKTEST_COLUMNS, backtest
from fermata.plans.inputs import Inputs
from fermata.sources.tables import SCHEMAS, load_table

TIME_COLUMNS = {"pill_telemetry": "time_utc", "controller_telemetry": "time_utc", "control_log": "changed_at"}


def test_truncating_later_rows_changes_no_earlier_cutoff(spark, sf0001, tmp_path):
    cut = dt.datetime(2026, 3, 1)
    root = str(tmp_path / "truncated")
    for name in SCHEMAS:
        df = load_table(spark, sf0001, name)
        if name in TIME_COLUMNS:
            df = df.filter(F.col(TIME_COLUMNS[name]) <= F.lit(cut))
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    full = backtest(Inputs(spark, sf0001, materialize=True)).filter(F.col("cutoff") <= F.lit(cut))
    part = backtest(Inputs(spark, root, materialize=True)).filter(F.col("cutoff") <= F.lit(cut))
    # The truncated grid ends at its own last reading, so compare the cutoffs it has.
    keys = ["batch_id", "cutoff"]
    assert part.count() > 0
    assert part.select(*keys).exceptAll(full.select(*keys)).count() == 0
    shared = full.join(part.select(*keys), keys, "left_semi")
    cols = list(BACKTEST_COLUMNS)
    assert shared.select(*cols).exceptAll(part.select(*cols)).count() == 0
    assert part.select(*cols).exceptAll(shared.select(*cols)).count() == 0
