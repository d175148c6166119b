"""Streaming jobs over arriving activity entries.

The latest entry per (student, day) is a running maximum kept in the state
store; it has no watermark because an entry may arrive any number of days
late and must still count. Each micro-batch upserts the changed keys into a
table partitioned by day, rewriting only the days it touched, and the daily
totals are recomputed only for those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortflow import schemas
from cohortflow.functions import nan_to_null
from cohortflow.operators.latest import latest_by
from cohortflow.plans import activity as _batch
from cohortflow.plans.activity import daily_totals
from cohortflow.session import new_run_dir
from cohortflow.sources.appended import append_rows, newest_rows
from cohortflow.streaming.common import (
    read_partitioned,
    read_versioned,
    rows_in_touched_partitions,
    run_until_caught_up,
    table_stream,
    upsert_batch,
    upsert_partitions,
)

LATEST = schemas.ACTIVITY_LOG
DAILY_TOTALS = T.StructType([
    T.StructField("activity_date", T.DateType()), T.StructField("n_students", T.LongType()),
    *[T.StructField(n, T.DoubleType()) for n in
      ("avg_study", "avg_extracurricular", "avg_sleep", "avg_social", "avg_physical")]])
LATE_ALERTS = T.StructType([
    T.StructField("entry_id", T.LongType()), T.StructField("student_id", T.LongType()),
    T.StructField("activity_date", T.DateType()), T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("days_late", T.IntegerType())])


def _latest_stream(spark: SparkSession, source_dir: str, pattern: str | None) -> DataFrame:
    log = table_stream(spark, source_dir, "activity_log", pattern)
    log = log.withColumns({c: nan_to_null(c) for c in schemas.ACTIVITY_HOURS})
    return latest_by(log, ["student_id", "activity_date"], ["recorded_at", "entry_id"],
                     schemas.ACTIVITY_COLUMNS)


def start_latest_activity(spark: SparkSession, source_dir: str, out_dir: str,
                          pattern: str | None = None, with_totals: bool = False) -> StreamingQuery:
    """Upserts the latest entry per (student, day); optionally revises daily totals."""
    keys = ["student_id", "activity_date"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.checkpoint(eager=True)
        upsert_partitions(changed, keys, f"{out_dir}/latest", ["activity_date"], LATEST, batch_id)
        if with_totals:
            days = changed.select("activity_date").distinct()
            latest = rows_in_touched_partitions(read_latest(batch.sparkSession, out_dir), changed,
                                                ["activity_date"])
            upsert_batch(daily_totals(latest), days, ["activity_date"], f"{out_dir}/daily_totals",
                         batch_id, DAILY_TOTALS)

    name = "daily_totals" if with_totals else "latest_activity"
    return (_latest_stream(spark, source_dir, pattern).writeStream.outputMode("update")
            .foreachBatch(upsert).option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .trigger(availableNow=True).start())


def read_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The upserted latest-entry table (partitioned by activity_date)."""
    return read_partitioned(spark, f"{out_dir}/latest", LATEST, schemas.ACTIVITY_COLUMNS)


def stream_latest_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest entry per student and day after every entry has arrived."""
    out_dir = out_dir or new_run_dir(spark, "stream_latest_activity")
    run_until_caught_up(start_latest_activity(spark, data_dir, out_dir))
    return read_latest(spark, out_dir)


def stream_activity_daily_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-day totals over latest entries, revised as late and corrected entries arrive."""
    out_dir = out_dir or new_run_dir(spark, "stream_activity_daily_totals")
    run_until_caught_up(start_latest_activity(spark, data_dir, out_dir, with_totals=True))
    return read_versioned(spark, f"{out_dir}/daily_totals", DAILY_TOTALS)


def start_late_entries(spark: SparkSession, source_dir: str, out_dir: str,
                       pattern: str | None = None, days: int = schemas.LATE_ENTRY_DAYS) -> StreamingQuery:
    """Appends an alert for each distinct entry recorded more than ``days`` days late."""
    log = table_stream(spark, source_dir, "activity_log", pattern)
    days_late = F.datediff(F.to_date("recorded_at"), F.col("activity_date"))
    alerts = (log.select("entry_id", "student_id", "activity_date", "recorded_at",
                         days_late.alias("days_late")).where(F.col("days_late") > days)
              .dropDuplicates(["entry_id"]))  # copies are equal, so only late ids need to be remembered
    return (alerts.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/late_entries")
            .trigger(availableNow=True).start(f"{out_dir}/late_entries"))


def stream_late_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_late_entries")
    run_until_caught_up(start_late_entries(spark, data_dir, out_dir))
    return spark.read.schema(LATE_ALERTS).parquet(f"{out_dir}/late_entries")


#: Days without an entry after which a student counts as silent.
SILENT_DAYS = 14
_BREAK = T.StructType([T.StructField("last_active", T.DateType()), T.StructField("alert_date", T.DateType()),
                       T.StructField("resumed_on", T.DateType())])
SILENCES = T.StructType([T.StructField("student_id", T.LongType()), T.StructField("breaks", T.ArrayType(_BREAK))])


def start_silent_students(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                          days: int = SILENT_DAYS) -> StreamingQuery:
    """Keeps, for each student, the breaks of ``days`` or more days between entries.

    The state store holds every student's active days, a date each, without a watermark: an entry
    counts however late it arrives. Each micro-batch appends all breaks of the students it brings
    entries of, which withdraws or moves what was published before. The last active day always
    stands there, as a break without an end.
    """
    log = table_stream(spark, source_dir, "activity_log", pattern)
    active = log.groupBy("student_id").agg(F.sort_array(F.collect_set("activity_date")).alias("days"))
    ends = F.transform("days", lambda day, i: F.struct(
        day.alias("last_active"), F.date_add(day, days).alias("alert_date"), F.get("days", i + 1).alias("resumed_on")))
    breaks = F.filter(ends, lambda b: b["resumed_on"].isNull() | (b["resumed_on"] > b["alert_date"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch, f"{out_dir}/silences", ["student_id"], SILENCES, batch_id)

    return (active.select("student_id", breaks.alias("breaks")).writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/silent_students")
            .trigger(availableNow=True).start())


def read_silent_students(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts as of the last micro-batch; a break that lasts counts up to the newest day in the log."""
    silences = newest_rows(spark, f"{out_dir}/silences", ["student_id"], SILENCES)
    newest = silences.agg(F.max(F.element_at("breaks", -1)["last_active"])).first()[0]
    alerts = silences.where(F.col("student_id").isNotNull()).select("student_id", F.inline("breaks"))
    return alerts.where(F.col("resumed_on").isNotNull() | (F.col("alert_date") <= F.lit(newest)))


def stream_silent_students(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A row for each time a student logged nothing for 14 days or more, after every entry has arrived."""
    out_dir = out_dir or new_run_dir(spark, "stream_silent_students")
    run_until_caught_up(start_silent_students(spark, data_dir, out_dir))
    return read_silent_students(spark, out_dir)


STREAM_SILENT_STUDENTS_SQL = """
WITH d AS (SELECT DISTINCT student_id, activity_date AS last_active FROM activity_log), g AS (
  SELECT *, last_active + 14 AS alert_date, lead(last_active) OVER (PARTITION BY student_id ORDER BY last_active) AS resumed_on FROM d
)
SELECT student_id, last_active, alert_date, resumed_on FROM g
WHERE resumed_on > alert_date OR (resumed_on IS NULL AND alert_date <= (SELECT MAX(activity_date) FROM activity_log))
"""

STREAM_LATE_ENTRIES_SQL = """
SELECT DISTINCT entry_id, student_id, activity_date, recorded_at,
       CAST(CAST(recorded_at AS DATE) - activity_date AS INTEGER) AS days_late
FROM activity_log WHERE CAST(recorded_at AS DATE) - activity_date > 7
"""

# Once every entry has arrived, the streams equal their batch counterparts.
STREAM_LATEST_ACTIVITY_SQL = _batch.LATEST_ACTIVITY_PER_DAY_SQL
STREAM_ACTIVITY_DAILY_TOTALS_SQL = _batch.DAILY_ACTIVITY_TOTALS_SQL

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "stream_latest_activity",
    "stream_activity_daily_totals",
    "stream_late_entries",
    "stream_silent_students",
)
