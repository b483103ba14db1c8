"""Running totals over an order of all rows, without sorting them in one task.

Rows are dealt by ranges of the order, each range sums its own rows, and one row per range carries the
totals of the ranges before it. Only that small table is ever ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from firmpanel.session import saved


def in_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` written in ranges of ``order``; ``_range`` numbers them in ascending order."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved(df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()), "ranges")


def running_total(ranges: DataFrame, value: Column, order: list[str], within: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows with the same ``within`` columns.

    ``ranges`` comes from ``in_ranges`` with ``within`` as the first columns of its order.
    """
    by_range = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(*within, "_range").agg(F.sum(value).alias("_sum")).select(
        *[F.col(c).alias(f"_w{i}") for i, c in enumerate(within)], F.col("_range").alias("_r"),
        F.coalesce(F.sum("_sum").over(by_range), F.lit(0)).alias("_earlier"))
    by_row = Window.partitionBy("_range", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = ranges.withColumn("_inside", F.coalesce(F.sum(value).over(by_row), F.lit(0)))
    same = F.col("_range") == F.col("_r")
    for i, c in enumerate(within):
        same &= F.col(c).eqNullSafe(F.col(f"_w{i}"))
    return (rows.join(sums, same)
            .withColumn(name, F.col("_earlier") + F.col("_inside"))
            .drop("_inside", "_earlier", "_r", *[f"_w{i}" for i in range(len(within))]))
