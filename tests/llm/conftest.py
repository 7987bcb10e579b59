import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Rows to a DataFrame with three partitions and a column whose name clashes with nothing an operator needs."""
    def make(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(3)
    return make
