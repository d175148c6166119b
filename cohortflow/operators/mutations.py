"""Row changes as DataFrame rewrites: update, delete, insert, replace.

A condition that is NULL for a row does not match it, as in SQL ``UPDATE`` and
``DELETE``. A list of changes folds into one plan, so the table is rewritten
once however many changes it receives.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import is_true


def update_where(df: DataFrame, condition: Column,
                 assignments: Mapping[str, Column | object]) -> DataFrame:
    """Sets columns on rows where ``condition`` is true; all see the old row."""
    hit = is_true(condition)
    return df.withColumns({
        name: F.when(hit, value if isinstance(value, Column) else F.lit(value))
        .otherwise(F.col(name)).cast(df.schema[name].dataType)
        for name, value in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drops rows where ``condition`` is true; NULL keeps the row."""
    return df.where(~is_true(condition))


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    return df.unionByName(rows.select(*df.columns))


def replace_by_key(df: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deletes the keys of ``rows`` and inserts ``rows``: a repeatable upsert."""
    return df.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows.select(*df.columns))
