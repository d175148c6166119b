"""Operators stay exact when one key holds a third of all rows."""

import datetime as dt

from pyspark.sql import functions as F

from cohortflow.operators.changes import merge_changes
from cohortflow.operators.integrity import key_violations, orphans
from cohortflow.operators.latest import latest_by

N = 30000


def _skewed(spark):
    """Rows where key 1 holds a third; ts and v vary so every row is distinct."""
    return spark.range(0, N).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 1000 + 2).cast("long").alias("k"),
        (F.col("id") % 97).alias("ts"), F.col("id").alias("v"))


def test_latest_by_with_a_hot_key(spark):
    df = _skewed(spark).repartition(8)
    got = {r["k"]: (r["ts"], r["v"]) for r in latest_by(df, ["k"], ["ts", "v"]).collect()}
    rows = [(r["k"], r["ts"], r["v"]) for r in df.collect()]
    expected = {}
    for k, ts, v in rows:
        expected[k] = max(expected.get(k, (-1, -1)), (ts, v))
    assert got == expected


def test_key_report_and_orphans_with_a_hot_key(spark):
    df = _skewed(spark).repartition(8)
    report = {r["k"]: (r["n_rows"], r["n_distinct"]) for r in key_violations(df, "k").collect()}
    assert report[1] == (N // 3, N // 3)
    parents = spark.range(2, 500).select(F.col("id").alias("k"))
    found = {r["k"]: r["n_rows"] for r in orphans(df, parents, "k").collect()}
    assert found[1] == N // 3 and 2 not in found and len(found) == 1 + (1001 - 499)


def test_change_merge_with_a_hot_key(spark):
    base = dt.datetime(2026, 1, 1)
    changes = spark.range(0, N).select(
        F.col("id").alias("change_id"),
        (F.lit(base) + F.make_interval(secs=F.col("id").cast("int"))).cast("timestamp_ntz").alias("changed_at"),
        F.when(F.col("id") % 5 == 4, F.lit("insert")).otherwise(F.lit("update")).alias("op"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).cast("long").alias("student_id"),
        F.concat(F.lit("s"), F.col("id").cast("string")).alias("stress_level"),
        F.lit(None).cast("string").alias("gender"), F.lit(None).cast("double").alias("grades"))
    start = spark.createDataFrame([(1, "Low", "Male", 7.0)], "student_id bigint, stress_level string, gender string, grades double")
    merged = {r["student_id"]: r for r in merge_changes(start, changes.repartition(8), "student_id",
                                                         ["stress_level", "gender", "grades"]).collect()}
    last_for_1 = max(i for i in range(N) if i % 3 == 0)
    # Student 1 also gets inserts (ids with i % 5 == 4), which replace the row and clear gender.
    assert merged[1]["stress_level"] == f"s{last_for_1}" and merged[1]["gender"] is None
    # Updates to absent students do nothing: only students that got an insert exist.
    inserted = {i % 50 + 2 for i in range(N) if i % 5 == 4 and i % 3 != 0}
    assert set(merged) == {1} | inserted
