"""Write a table laid out by ranges of one column, so range filters skip files.

Parquet keeps min/max statistics per file and row group, and Spark pushes
range predicates down to them. After a range partition on the column, each
file holds one contiguous range and no two files overlap, so a filter such as
``study_hours > 5`` opens only the files whose range can match. NULL and NaN
values go to files of their own: NULL-only files carry no range and are
skipped by any comparison, and a NaN would widen a file's range to everything.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.joins import hot_keys

# Size aimed at for each written file.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def files_for(df: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """How many files of about ``target_bytes`` the optimizer's size estimate calls for."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(1, math.ceil(size / target_bytes))


def write_range_clustered(df: DataFrame, column: str, path: str, n_files: int) -> str:
    """Rewrites ``df`` to ``path`` clustered by ``column`` into about ``n_files`` files.

    Every value stands in one file. Only one whose rows fill several files of the target size is
    split: a hash of the row is then the second range column. NULL and NaN rows are dealt evenly.
    """
    c = F.col(column)
    is_nan = F.isnan(c) if dict(df.dtypes)[column] in ("double", "float") else F.lit(False)
    regular = df.where(c.isNotNull() & ~is_nan)
    large = hot_keys(regular, column, files_for(df))
    part = F.pmod(F.xxhash64(*df.columns), F.coalesce("_salts", F.lit(1)))
    regular = (regular.join(F.broadcast(large), column, "left").withColumn("_part", part)
               .repartitionByRange(n_files, c, "_part").sortWithinPartitions(c).select(*df.columns))
    nulls = df.where(c.isNull()).hint("rebalance")
    nans = df.where(c.isNotNull() & is_nan).hint("rebalance")
    regular.unionByName(nulls).unionByName(nans).write.mode("overwrite").parquet(path)
    return path
