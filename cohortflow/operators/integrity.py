"""Key checks that replace declared PRIMARY KEY, UNIQUE and FOREIGN KEY rules.

Parquet tables enforce no constraints, so a job checks its table before it
publishes it: a primary-key violation fails the write, a foreign-key violation
is reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """A table broke its primary key; the write it guarded did not happen."""


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or carried by more than one row.

    Columns: the key, n_rows (rows with the value, repeats included) and
    n_distinct (distinct whole rows among them). Exact repeats are folded by a
    first aggregation over the whole row, which spreads a hot key across tasks;
    the second aggregation then sees at most one row per distinct row.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_key.filter(F.col(key).isNull() | (F.col("n_rows") > 1))


def require_unique_key(df: DataFrame, key: str, table: str) -> None:
    """Raises KeyViolation when ``key`` is NULL or repeated anywhere in ``df``."""
    bad = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col(key).isNull() | (F.col("_n") > 1)).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r[key]!r} x{r['_n']}" for r in bad)
        raise KeyViolation(f"{table}.{key} must be unique and non-NULL; found {sample}")


def orphans(child: DataFrame, parent: DataFrame, key: str,
            parent_key: str | None = None) -> DataFrame:
    """Child key values (non-NULL) with no parent row, with their row counts."""
    parent_key = parent_key or key
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    counts = (child.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.join(parents.distinct(), key, "left_anti")
