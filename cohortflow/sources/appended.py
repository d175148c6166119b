"""Tables kept current by appending: readers take the newest row of each key.

A change of a few rows then writes a few rows, however large the table is, and leaves every
other file as it is. Each write has a number and a folder of its own. Writing a number again
replaces that folder, so a repeated micro-batch is harmless. Now and then all rows so far are
merged into one folder, so readers never have many to compare. Old folders stay until the
operator's retention job removes them.

A row can't be taken out by appending: tables whose keys can go need a column that says so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.operators.latest import latest_by
from cohortflow.sources.store import file_system

#: Writes after which the newest rows are merged.
MERGE_AFTER = 20

_WRITE = "_write"


def _folders(spark: SparkSession, table_dir: str) -> tuple[int | None, list[int]]:
    """The newest complete merge, if any, and the complete writes after it."""
    fs, root = file_system(spark, table_dir)
    found: dict[str, list[int]] = {"merged": [], _WRITE: []}
    for status in fs.listStatus(root) if fs.exists(root) else []:
        kind, _, number = status.getPath().getName().partition("=")
        if kind in found and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found[kind].append(int(number))
    merged = max(found["merged"], default=None)
    return merged, sorted(n for n in found[_WRITE] if merged is None or n > merged)


def next_number(spark: SparkSession, table_dir: str) -> int:
    merged, writes = _folders(spark, table_dir)
    return max([-1 if merged is None else merged, *writes]) + 1


def append_rows(rows: DataFrame, table_dir: str, keys: Sequence[str], schema: T.StructType, number: int) -> DataFrame:
    """Adds the new values of some keys, one row for each, as write ``number``; returns them as written."""
    spark, names = rows.sparkSession, schema.fieldNames()
    path = f"{table_dir}/{_WRITE}={number:012d}"
    rows.select(*names).write.mode("overwrite").parquet(path)
    if len(_folders(spark, table_dir)[1]) >= MERGE_AFTER:
        newest_rows(spark, table_dir, keys, schema).write.mode("overwrite").parquet(f"{table_dir}/merged={number:012d}")
    return spark.read.schema(schema).parquet(path)


def newest_rows(spark: SparkSession, table_dir: str, keys: Sequence[str], schema: T.StructType,
                only: DataFrame | None = None) -> DataFrame:
    """The newest row of each key, or of the keys in ``only``; none if nothing was written."""
    merged, writes = _folders(spark, table_dir)
    rows = spark.createDataFrame([], schema).withColumn(_WRITE, F.lit(-1).cast("long"))
    if merged is not None:
        rows = spark.read.schema(schema).parquet(f"{table_dir}/merged={merged:012d}").withColumn(_WRITE, F.lit(-1).cast("long"))
    if writes:
        numbered = T.StructType([*schema.fields, T.StructField(_WRITE, T.LongType())])
        later = spark.read.schema(numbered).option("basePath", table_dir).parquet(
            *[f"{table_dir}/{_WRITE}={n:012d}" for n in writes])
        rows = later if merged is None else rows.unionByName(later)
    if only is not None:
        rows = rows.join(only.select(*keys).distinct(), list(keys), "left_semi")
    if len(writes) + (merged is not None) < 2:  # each key stands there once
        return rows.select(*schema.fieldNames())
    return latest_by(rows, list(keys), [_WRITE], [*schema.fieldNames(), _WRITE]).drop(_WRITE)
