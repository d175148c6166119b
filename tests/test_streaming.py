"""Streams fed in several arrivals, with a restart, end equal to their batch jobs."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from cohortflow.plans import activity, documents, ingest
from cohortflow.streaming import activity as s_activity
from cohortflow.streaming import changes as s_changes
from cohortflow.streaming import documents as s_documents
from cohortflow.streaming import grades as s_grades
from cohortflow.streaming import survey as s_survey
from cohortflow.streaming.common import run_until_caught_up
from tests.oracle import assert_same_rows, duckdb_result
from tests.tables import write_table


def _arrivals(src: str, dest: str, parts: int, shuffle: bool = False):
    """Writes ``src`` into ``dest`` as ``parts`` files, yielding after each one."""
    table = pq.read_table(src)
    if shuffle:
        import numpy as np
        table = table.take(np.random.default_rng(7).permutation(table.num_rows))
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(dest, f"part-{i:03d}.parquet"))
        yield i


def _drive(start, spark, src, out, parts=3, shuffle=False, **kw):
    """Runs the stream after every arrival; the last arrival runs in a restarted query."""
    arrivals = os.path.join(out, "arrivals")
    for i in _arrivals(src, arrivals, parts, shuffle):
        queries = start(spark, arrivals, out, pattern="*.parquet", **kw)
        for q in (queries if isinstance(queries, list) else [queries]):
            run_until_caught_up(q)
    queries = start(spark, arrivals, out, pattern="*.parquet", **kw)
    for q in (queries if isinstance(queries, list) else [queries]):
        run_until_caught_up(q)


def _table(sf, name):
    return os.path.join(sf, f"{name}.parquet")


def test_top_performers_and_grades_append_once(spark, sf_tiny, scratch):
    _drive(s_survey.start_top_performers, spark, _table(sf_tiny, "survey_records"), scratch)
    _drive(s_survey.start_grades, spark, _table(sf_tiny, "survey_records"), scratch + "/g")
    from cohortflow.sources.store import read_csv
    top = read_csv(spark, f"{scratch}/top_performers", s_survey.SURVEY_LOWER)
    assert_same_rows(top, duckdb_result(sf_tiny, s_survey.STREAM_TOP_PERFORMERS_SQL), list(top.columns))
    grades = read_csv(spark, f"{scratch}/g/grades", s_survey.GRADE_ROWS)
    assert_same_rows(grades, duckdb_result(sf_tiny, s_survey.STREAM_GRADES_SQL), list(grades.columns))


def test_sorted_snapshot_after_arrivals(spark, sf_tiny, scratch):
    _drive(s_survey.start_sorted_snapshot, spark, _table(sf_tiny, "survey_records"), scratch)
    snap = s_survey.current_snapshot(spark, scratch)
    assert_same_rows(snap, duckdb_result(sf_tiny, s_survey.STREAM_SORTED_SNAPSHOT_SQL), list(snap.columns))
    ordered = [r["position"] for r in snap.collect()]
    assert ordered == sorted(ordered), "snapshot files must read back in sort order"


def test_latest_activity_and_daily_totals(spark, sf_tiny, scratch):
    _drive(s_activity.start_latest_activity, spark, _table(sf_tiny, "activity_log"), scratch,
           with_totals=True)
    from cohortflow.streaming.common import read_versioned
    latest = s_activity.read_latest(spark, scratch)
    assert_same_rows(latest, activity.latest_activity_per_day(spark, sf_tiny).toPandas(), list(latest.columns))
    totals = read_versioned(spark, f"{scratch}/daily_totals", s_activity.DAILY_TOTALS)
    assert_same_rows(totals, activity.daily_activity_totals(spark, sf_tiny).toPandas(), list(totals.columns))


def test_late_entries_alert_once(spark, sf_tiny, scratch):
    _drive(s_activity.start_late_entries, spark, _table(sf_tiny, "activity_log"), scratch, shuffle=True)
    alerts = spark.read.schema(s_activity.LATE_ALERTS).parquet(f"{scratch}/late_entries")
    assert_same_rows(alerts, duckdb_result(sf_tiny, s_activity.STREAM_LATE_ENTRIES_SQL), list(alerts.columns))


def test_grade_report_means_drop_repeats(spark, sf_tiny, scratch):
    _drive(s_grades.start_grade_report_means, spark, _table(sf_tiny, "grade_reports"), scratch, shuffle=True)
    means = s_grades.read_grade_report_means(spark, scratch)
    assert_same_rows(means, duckdb_result(sf_tiny, s_grades.STREAM_GRADE_REPORT_MEANS_SQL), list(means.columns))


@pytest.mark.parametrize("shuffle", [False, True])
def test_silent_students_in_any_order_of_arrival(spark, sf_tiny, scratch, shuffle):
    _drive(s_activity.start_silent_students, spark, _table(sf_tiny, "activity_log"), scratch, shuffle=shuffle)
    alerts = s_activity.read_silent_students(spark, scratch)
    assert_same_rows(alerts, duckdb_result(sf_tiny, s_activity.STREAM_SILENT_STUDENTS_SQL), list(alerts.columns))


def test_late_entries_withdraw_and_move_alerts(spark, scratch):
    def arrive(name, *entries):
        rows = [{"entry_id": i, "student_id": s, "activity_date": dt.date(2026, 1, 1) + dt.timedelta(d)} for i, (s, d) in enumerate(entries)]
        folder = write_table(f"{scratch}/{name}", "activity_log", rows)
        os.makedirs(f"{scratch}/arrivals", exist_ok=True)
        os.link(f"{folder}/activity_log.parquet", f"{scratch}/arrivals/{name}.parquet")
        run_until_caught_up(s_activity.start_silent_students(spark, f"{scratch}/arrivals", scratch, pattern="*.parquet"))
        day = dt.date(2026, 1, 1)
        return sorted((r["student_id"], (r["last_active"] - day).days, (r["alert_date"] - day).days, r["resumed_on"] and (r["resumed_on"] - day).days)
                      for r in s_activity.read_silent_students(spark, scratch).collect())

    assert arrive("a", (1, 0), (1, 14), (2, 0), (2, 15)) == [(2, 0, 14, 15)]  # 13 days between entries are no silence
    assert arrive("b", (3, 28)) == [(1, 14, 28, None), (2, 0, 14, 15)]  # student 1 has been silent since
    assert arrive("c", (2, 9), (1, 40)) == [(1, 14, 28, 40), (2, 15, 29, None)]  # a late entry ends student 2's first silence
    assert arrive("d", (3, 28), (2, 9)) == [(1, 14, 28, 40), (2, 15, 29, None)]


def test_document_intake_equals_batch(spark, sf_tiny, scratch):
    _drive(s_documents.start_document_intake, spark, _table(sf_tiny, "student_docs"), scratch)
    typed = s_documents.read_landed(spark, f"{scratch}/documents", s_documents.TYPED_DOCUMENT)
    assert_same_rows(typed, documents.read_documents(spark, sf_tiny).toPandas(), list(typed.columns))


@pytest.mark.parametrize("shuffle", [False, True])
def test_change_feed_in_any_order_equals_batch(spark, sf_tiny, scratch, shuffle):
    from cohortflow.sources.tables import read_table
    from cohortflow.streaming.common import read_versioned
    starting = ingest.current_student_rows(read_table(spark, sf_tiny, "survey_records"))
    _drive(s_changes.start_change_feed, spark, _table(sf_tiny, "record_changes"), scratch,
           shuffle=shuffle, starting_rows=starting)
    table = s_changes.read_students(spark, scratch)
    assert_same_rows(table, duckdb_result(sf_tiny, ingest.APPLY_CHANGE_FEED_SQL), list(table.columns))


def test_upserts_read_only_touched_partitions(spark, scratch):
    from pyspark.sql import functions as F

    from cohortflow.streaming.common import rows_in_touched_partitions
    spark.range(0, 500).select((F.col("id") % 25).alias("day"), F.col("id").alias("k")) \
        .write.partitionBy("day").parquet(f"{scratch}/t")
    spark.range(0, 5).select(F.lit(7).cast("long").alias("day"), F.col("id").alias("k")) \
        .write.parquet(f"{scratch}/batch")
    batch = spark.read.parquet(f"{scratch}/batch")
    old = rows_in_touched_partitions(spark.read.parquet(f"{scratch}/t"), batch, ["day"])
    plan = old._jdf.queryExecution().executedPlan().toString()
    pruning = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "= 7)" in pruning or "IN (7)" in pruning, pruning
    assert old.count() == 20


def test_interrupted_partition_replacement_is_repaired_on_replay(spark, scratch):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from cohortflow.streaming.common import read_partitioned, upsert_partitions
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType()),
                           T.StructField("p", T.IntegerType())])
    table = f"{scratch}/table"
    first = spark.range(0, 40).select("id", (F.col("id") * 10).alias("v"), (F.col("id") % 4).cast("int"))
    upsert_partitions(first.toDF("k", "v", "p"), ["k"], table, ["p"], schema, batch_id=0)
    change = spark.range(0, 40, 8).select(F.col("id").alias("k"), F.lit(-1).cast("long").alias("v"),
                                          F.lit(0).alias("p"))
    # A replay of batch 1 after its overwrite removed partition p=0 but before the new files
    # arrived: the staging copy left by the first attempt must restore the partition.
    upsert_partitions(change, ["k"], table, ["p"], schema, batch_id=1)
    expected = sorted(map(tuple, read_partitioned(spark, table, schema, ["k", "v", "p"]).collect()))
    staging = f"{table}_staging/start/batch={1:012d}"
    spark.read.schema(schema).parquet(table).where("p = 0").write.parquet(staging)
    import shutil
    shutil.rmtree(f"{table}/p=0")
    upsert_partitions(change, ["k"], table, ["p"], schema, batch_id=1)
    assert sorted(map(tuple, read_partitioned(spark, table, schema, ["k", "v", "p"]).collect())) == expected
    assert [r for r in expected if r[2] == 0] == [(k, 10 * k if k % 8 else -1, 0) for k in range(0, 40, 4)]
