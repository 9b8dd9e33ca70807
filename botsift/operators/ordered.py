"""Ranks and running totals over whole tables, without a task that sees all rows of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.session import checkpointed


def running_totals(df: DataFrame, group: list[str], order: list[Column], totals: dict[str, str]) -> DataFrame:
    """Add running totals, each row included, in the given order within each group.

    ``totals`` maps new columns to those that they add up.  Spark sorts the whole
    table into ranges; totals run within each range, and start from what earlier
    ranges of the group add up to.  That table has a row per range and one more
    per group, so it is broadcast.  Rows equal in ``order`` may come in any order.
    """
    ranges = checkpointed(df.orderBy(*group, *order).withColumn("_range", F.spark_partition_id()))
    sums = ranges.groupBy("_range", *group).agg(*[F.sum(c).alias(f"_{new}") for new, c in totals.items()])
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("_range").alias("_r"), *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)],
                         *[F.coalesce(F.sum(f"_{new}").over(earlier), F.lit(0)).alias(f"_{new}") for new in totals])
    same = F.col("_range") == F.col("_r")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    within = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranges.join(F.broadcast(starts), same).select(
        *df.columns, *[(F.col(f"_{new}") + F.sum(c).over(within)).alias(new) for new, c in totals.items()])
