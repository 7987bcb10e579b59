"""Versioned tables on plain Parquet.

Parquet has no in-place merge, so a table that is rewritten (the batch registry, the device,
recipe and yeast dimensions, derived alert sets) is written as a new numbered version folder under
its base path and read back from the newest one. A version being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/v{version:08d}"


def versions(spark: SparkSession, base: str) -> list[int]:
    """Numbers of the complete versions below ``base``, on whatever storage Spark reads it from."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/v*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    names = [x.getPath().getParent().getName()[1:] for x in found or ()]
    return sorted(int(n) for n in names if n.isdigit())


def write_version(df: DataFrame, base: str, version: int | None = None) -> str:
    """Write ``df`` as ``version`` (default: one past the newest) and return its path."""
    if version is None:
        existing = versions(df.sparkSession, base)
        version = existing[-1] + 1 if existing else 0
    path = version_path(base, version)
    df.write.mode("overwrite").parquet(path)
    return path


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    existing = versions(spark, base)
    return spark.read.parquet(version_path(base, existing[-1])) if existing else None
