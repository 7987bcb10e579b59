"""Spark session helpers.

Jobs never create sessions themselves; callers pass one in. These helpers give a session with the
settings the jobs assume (UTC session zone, adaptive execution with skew-join splitting) and resolve
the shared checkpoint folder from the session configuration.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "fermata", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    In local mode all tasks run inside the driver JVM, so ``driver_memory`` is the memory the
    jobs get, and a private folder serves as ``spark.checkpoint.dir`` unless ``extra`` names one.
    On a cluster ``driver_memory`` only sizes the driver, which never holds table data, and the
    cluster's settings or ``extra`` must name a checkpoint folder that all machines share.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    if re.match(r"local(\[[^,]*\])?$", master):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="fermata-ckpt-")
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, always used as given.

    Spark reads this setting when a session starts, so it cannot be set here; a session without it
    gets an error that says so.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share, "
                         "before the session starts")
    spark.sparkContext.setCheckpointDir(value)
    return value
