"""Exact ranks within groups, although no task holds a whole group.

Rows are counted by group and value first. The counts are dealt into ranges and sorted by Spark,
each range adds up its own, and what lies in other ranges of the group comes from a table with one
row per range and group. Ranges come from sampling, so the sorted counts are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(df: DataFrame, group: str, value: str) -> DataFrame:
    """Where each value stands in its group.

    Columns: ``group``, ``value``, n_equal (rows with the value), n_above (rows with a higher one) and
    n_group (all rows of the group). NULL groups are one group; rows without a value are left out.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("n_equal"))
    sorted_ = counts.orderBy(F.col(group), F.col(value).desc()).withColumn("_range", F.spark_partition_id()).checkpoint()
    ranges = sorted_.groupBy("_range", F.col(group).alias("_group")).agg(F.sum("n_equal").alias("_n"))
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("_range").alias("_own"), "_group", F.sum("_n").over(whole).alias("n_group"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    above = Window.partitionBy("_range", group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    inside = sorted_.withColumn("_above", F.coalesce(F.sum("n_equal").over(above), F.lit(0)))
    found = inside.join(ranges, (F.col("_range") == F.col("_own")) & F.col(group).eqNullSafe(F.col("_group")))
    return found.select(group, value, "n_equal", (F.col("_before") + F.col("_above")).alias("n_above"), "n_group")


def exact_median(ranks: DataFrame, group: str, value: str) -> DataFrame:
    """Per group of ``value_ranks``: n_rows, median (mean of the two middle values), lowest and highest."""
    n = F.col("n_group")
    middle = [F.when((F.col("n_above") < place) & (place <= F.col("n_above") + F.col("n_equal")), F.col(value))
              for place in (F.floor((n + 1) / 2), F.floor(n / 2) + 1)]
    return ranks.groupBy(group).agg(F.max(n).alias("n_rows"), ((F.max(middle[0]) + F.max(middle[1])) / 2).alias("median"),
                                    F.min(value).alias("lowest"), F.max(value).alias("highest"))
