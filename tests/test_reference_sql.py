"""Every job with a plain SQL statement must agree with it, row for row, on two scales."""

import pytest

from fermata.plans import reference_sql
from fermata.plans.catalog import JOBS, KEYS
from tests.compare import assert_same, duck_rows, spark_rows


@pytest.mark.parametrize("name", reference_sql.available())
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    root = f"{data_root}/{scale}"
    actual = spark_rows(JOBS[name](spark, root))
    expected = duck_rows(root, reference_sql.statement(name))
    assert_same(actual, expected, KEYS[name], rel=1e-7, abs_=1e-9)
