"""Gap-free positions 1..n in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task. Here
the rows are range-partitioned and sorted by Spark (``orderBy``), each row is
tagged with its partition and its place inside it, and a table of partition
sizes -- one row per partition, so bounded by the partition count -- gives each
partition its starting offset. The tagged rows are checkpointed first: range
bounds come from sampling, and a second evaluation could cut them differently.

The order must be total (break ties with a key) for the ids to be the same at
any partitioning. The result keeps the sorted range partitions in order (the
offsets join is a broadcast join that streams each partition as it is), so
writing it without another sort gives files that read in position order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                  start: int | Column = 1) -> DataFrame:
    """Adds ``name`` = start, start+1, ... following ``order``."""
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    in_part = F.col("_tag") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    first = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (first + F.col("_offset") + in_part).cast("long"))
            .drop("_part", "_tag", "_offset"))
