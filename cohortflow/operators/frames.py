"""Small frame-level operators: stacking by name and SQL over named frames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def union_by_name(frames: Iterable[DataFrame], spark: SparkSession | None = None,
                  empty_schema: T.StructType | None = None) -> DataFrame:
    """Stacks frames by column name, NULL for missing columns, duplicates kept.

    No frames give an empty frame (of ``empty_schema``, or with no columns).
    """
    out = None
    for df in frames:
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        if spark is None:
            raise ValueError("an empty union needs a session")
        return spark.createDataFrame([], empty_schema or T.StructType([]))
    return out


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Runs Spark SQL over frames registered under the given names (session views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
