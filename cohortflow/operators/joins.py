"""A join that no single key can hold up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.session import shuffle_partitions


def hot_keys(facts: DataFrame, key: str, parts: int) -> DataFrame:
    """Non-NULL keys with more rows than an average one of ``parts`` partitions.

    Columns: the key and ``_salts``, how many average partitions its rows would
    fill. There are fewer than ``parts`` such keys, so the result is small. The
    counts combine partially on every task, so a hot key costs no more than others.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    share = F.col("_rows") * F.lit(parts) / F.col("_total")
    return (counts.where(F.col(key).isNotNull()).join(F.broadcast(total), F.lit(True)).where(share > 1)
            .select(key, F.ceil(share).cast("int").alias("_salts")))


def skew_safe_join(facts: DataFrame, per_key: DataFrame, key: str, parts: int | None = None) -> DataFrame:
    """Inner equi-join of a large fact table to a table with one row per key.

    Fact rows of a hot key are spread over its salts by a hash of the whole row
    (the same on every retry), and the key's row of ``per_key`` is repeated once
    per salt, so each task gets about an average partition's rows.
    """
    hot = F.broadcast(hot_keys(facts, key, parts or shuffle_partitions(facts.sparkSession)))
    salts = F.coalesce("_salts", F.lit(1))
    salted = facts.join(hot, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*facts.columns), salts).cast("int")).drop("_salts")
    repeated = per_key.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts")
    return salted.join(repeated, [key, "_salt"]).drop("_salt")
