"""Row numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fermata.session import checkpoint_dir


def numbered(rows: DataFrame, groups: Sequence[str], order: Sequence[str | Column], number: str = "row_number",
             size: str = "group_size") -> DataFrame:
    """Add each row's number within its group (from 0, in ``order``) and the number of rows in the group.

    Rows are range-partitioned by group and order, so a large group spreads over many tasks; each task
    numbers what it holds, and the counts of the tasks before it are added. Nulls form a group of their
    own and sort first. ``order`` should leave no ties, or tied rows get their numbers in any order.
    """
    checkpoint_dir(rows.sparkSession)
    keys = [F.col(g) for g in groups]
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    placed = (rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", 33)
    runs = placed.groupBy(part.alias("_part"), *keys).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy(*keys) if groups else Window.partitionBy(F.lit(0))
    before = F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("_part", *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
                       (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_n").over(group).alias(size))
    same = part == F.col("_part")
    for i, g in enumerate(groups):
        same &= placed[g].eqNullSafe(F.col(f"_g{i}"))
    return placed.join(runs, same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias(number), size)
