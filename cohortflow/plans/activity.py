"""Jobs over the daily activity log.

Entries are corrected and re-sent, so most reports first resolve the log to
one latest entry per student and day: the greatest recorded_at, then the
greatest entry_id. One student's watch re-sends a large share of all rows; the
resolution is a grouped max with a partial step on every task, and aggregates
are two-level (per student first), so that student never lands whole on one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.functions import exact_mean, exact_sum, nan_to_null
from cohortflow.operators.latest import latest_by
from cohortflow.operators.layout import files_for, write_range_clustered
from cohortflow.plans.survey_sql import CURRENT_ROWS_CTE, exact_avg_sql
from cohortflow.session import new_run_dir, shuffle_partitions
from cohortflow.sources.survey import read_current_rows
from cohortflow.sources.tables import read_table


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log with NaN hours as NULL."""
    log = read_table(spark, data_dir, "activity_log")
    return log.withColumns({c: nan_to_null(c) for c in schemas.ACTIVITY_HOURS})


def latest_entries(log: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per (student_id, activity_date): the latest recorded entry.

    ``carry`` names the other columns to keep (default: all). Columns packed
    into the picking aggregate cannot be pruned by the optimizer afterwards,
    so a report that needs two hour columns should not carry the free-text note.
    """
    keys, order = ["student_id", "activity_date"], ["recorded_at", "entry_id"]
    if carry is None:
        columns = schemas.ACTIVITY_COLUMNS
    else:
        columns = [c for c in schemas.ACTIVITY_COLUMNS if c in keys + order + list(carry)]
    return latest_by(log, keys, order, columns)


def latest_activity_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections and re-sent entries resolved to the latest entry per student and day."""
    return latest_entries(read_activity(spark, data_dir))


def daily_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: students with a latest entry and their mean hours per category."""
    return daily_totals(latest_entries(read_activity(spark, data_dir), schemas.ACTIVITY_HOURS))


def daily_totals(latest: DataFrame) -> DataFrame:
    names = ["avg_study", "avg_extracurricular", "avg_sleep", "avg_social", "avg_physical"]
    return latest.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("n_students"),
        *[exact_mean(c).alias(n) for c, n in zip(schemas.ACTIVITY_HOURS, names)])


def weekly_study_by_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean study hours per current survey stress level.

    Aggregated per (week, level, student) first, then per (week, level): the
    distinct-student count needs no second pass over entries.
    """
    latest = latest_entries(read_activity(spark, data_dir), ["study_hours"])
    levels = read_current_rows(spark, data_dir).select(
        F.col("Student_ID").alias("student_id"), F.col("Stress_Level").alias("stress_level"))
    per_student = (latest.join(levels, "student_id")
                   .withColumn("week_start", F.date_trunc("week", "activity_date").cast("date"))
                   .groupBy("week_start", "stress_level", "student_id")
                   .agg(F.count(F.lit(1)).alias("n"), exact_sum("study_hours").alias("s"),
                        F.count("study_hours").alias("k")))
    return (per_student.groupBy("week_start", "stress_level")
            .agg(F.count(F.lit(1)).alias("n_students"), F.sum("n").alias("n_entries"),
                 (exact_sum("s") / F.nullif(F.sum("k"), F.lit(0))).alias("avg_study_hours")))


def late_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct entries per device and days between the activity and its recording."""
    log = read_table(spark, data_dir, "activity_log")
    days_late = F.datediff(F.to_date("recorded_at"), F.col("activity_date"))
    return (log.select("device", days_late.alias("days_late"), "entry_id")
            .groupBy("device", "days_late")
            .agg(F.count_distinct("entry_id").alias("n_entries")))


def student_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current student: days logged and mean daily hours, beside grade and stress."""
    latest = latest_entries(read_activity(spark, data_dir),
                            ["study_hours", "sleep_hours", "social_hours", "physical_activity_hours"])
    per_student = latest.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("days_logged"),
        exact_mean("study_hours").alias("avg_study"), exact_mean("sleep_hours").alias("avg_sleep"),
        exact_mean("social_hours").alias("avg_social"),
        exact_mean("physical_activity_hours").alias("avg_physical"))
    current = read_current_rows(spark, data_dir).select(
        F.col("Student_ID").alias("student_id"), F.col("Grades").alias("grades"),
        F.col("Stress_Level").alias("stress_level"))
    return per_student.join(current, "student_id")


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: days logged and the longest run of consecutive logged days.

    Gaps and islands over the latest entries (one row per student and day):
    day minus its rank within the student is constant along a run. The window
    is partitioned by student over at most one row per day, so even a student
    who re-sends constantly contributes only their number of active days.
    Ties between equally long runs go to the earliest.
    """
    days = latest_entries(read_activity(spark, data_dir), []).select("student_id", "activity_date")
    rank = F.row_number().over(Window.partitionBy("student_id").orderBy("activity_date"))
    runs = (days.withColumn("island", F.date_sub("activity_date", rank.cast("int")))
            .groupBy("student_id", "island")
            .agg(F.count(F.lit(1)).alias("length"), F.min("activity_date").alias("start"),
                 F.max("activity_date").alias("end")))
    best = F.max(F.struct(F.col("length"), F.negative(F.datediff("start", F.lit("1970-01-01"))).alias("neg"),
                          F.col("start"), F.col("end")))
    return runs.groupBy("student_id").agg(
        F.sum("length").alias("days_logged"), best.alias("b")).select(
        "student_id", "days_logged", F.col("b.length").alias("longest_streak"),
        F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end"))


def sleep_study_correlation_by_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily sleep and study hours per current stress level.

    Over latest entries with both values known, joined to the student's
    current survey stress level (NULL is its own group). ``corr`` merges
    partial moments from every task, so each group costs one pass.
    """
    latest = latest_entries(read_activity(spark, data_dir), ["study_hours", "sleep_hours"]).where(
        F.col("study_hours").isNotNull() & F.col("sleep_hours").isNotNull())
    levels = read_current_rows(spark, data_dir).select(
        F.col("Student_ID").alias("student_id"), F.col("Stress_Level").alias("stress_level"))
    return (latest.join(levels, "student_id").groupBy("stress_level")
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.corr("sleep_hours", "study_hours").alias("correlation")))


# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_active_students_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students with an entry, per day, from a HyperLogLog++ sketch."""
    log = read_table(spark, data_dir, "activity_log")
    return log.groupBy("activity_date").agg(
        F.approx_count_distinct("student_id", DISTINCT_RSD).cast("double").alias("approx_students"))


def approx_top_loggers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` students with the most log rows, repeats counted.

    Row counts are exact here: a grouped count combines partial counts on every
    task, so even a student with a third of all rows costs one row per task in
    the shuffle, and ``orderBy().limit()`` keeps only ``k`` rows per task.
    """
    counts = (read_table(spark, data_dir, "activity_log").groupBy("student_id")
              .agg(F.count(F.lit(1)).alias("approx_rows")))
    order = [F.col("approx_rows").desc(), F.col("student_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def cluster_activities_by_study_hours(spark: SparkSession, data_dir: str,
                                      out_dir: str | None = None,
                                      n_files: int | None = None) -> DataFrame:
    """Rewrites the activity log clustered by study_hours and returns the rewritten table.

    The number of files follows the input size (about 128 MB each), and is at
    least the shuffle-partition count so the rewrite itself runs in parallel.
    """
    out_dir = out_dir or new_run_dir(spark, "cluster_activities_by_study_hours")
    log = read_table(spark, data_dir, "activity_log")
    path = write_range_clustered(log, "study_hours", f"{out_dir}/activity_log",
                                 n_files or max(files_for(log), shuffle_partitions(spark)))
    return spark.read.schema(schemas.ACTIVITY_LOG).parquet(path)


_LATEST_SQL = """latest AS (
  SELECT entry_id, student_id, activity_date,
         CASE WHEN isnan(study_hours) THEN NULL ELSE study_hours END AS study_hours,
         CASE WHEN isnan(extracurricular_hours) THEN NULL ELSE extracurricular_hours END AS extracurricular_hours,
         CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END AS sleep_hours,
         CASE WHEN isnan(social_hours) THEN NULL ELSE social_hours END AS social_hours,
         CASE WHEN isnan(physical_activity_hours) THEN NULL ELSE physical_activity_hours END
             AS physical_activity_hours,
         recorded_at, device, note
  FROM (SELECT *, row_number() OVER (PARTITION BY student_id, activity_date
                                     ORDER BY recorded_at DESC, entry_id DESC) AS rn
        FROM activity_log) WHERE rn = 1
)"""

LATEST_ACTIVITY_PER_DAY_SQL = "WITH " + _LATEST_SQL + "\nSELECT * FROM latest\n"

DAILY_ACTIVITY_TOTALS_SQL = "WITH " + _LATEST_SQL + """
SELECT activity_date, COUNT(*) AS n_students, """ + exact_avg_sql("study_hours") + """ AS avg_study,
       """ + exact_avg_sql("extracurricular_hours") + """ AS avg_extracurricular,
       """ + exact_avg_sql("sleep_hours") + """ AS avg_sleep, """ + exact_avg_sql("social_hours") + """ AS avg_social,
       """ + exact_avg_sql("physical_activity_hours") + """ AS avg_physical
FROM latest GROUP BY activity_date
"""

WEEKLY_STUDY_BY_STRESS_SQL = CURRENT_ROWS_CTE + ", " + _LATEST_SQL + """
SELECT CAST(date_trunc('week', l.activity_date) AS DATE) AS week_start, c.Stress_Level AS stress_level,
       COUNT(DISTINCT l.student_id) AS n_students, COUNT(*) AS n_entries,
       """ + exact_avg_sql("l.study_hours") + """ AS avg_study_hours
FROM latest l JOIN current_rows c ON c.Student_ID = l.student_id
GROUP BY 1, 2
"""

LATE_ENTRY_REPORT_SQL = """
SELECT device, CAST(CAST(recorded_at AS DATE) - activity_date AS INTEGER) AS days_late,
       COUNT(DISTINCT entry_id) AS n_entries
FROM activity_log GROUP BY 1, 2
"""

STUDENT_ACTIVITY_PROFILE_SQL = CURRENT_ROWS_CTE + ", " + _LATEST_SQL + """
SELECT l.student_id, COUNT(*) AS days_logged, """ + exact_avg_sql("l.study_hours") + """ AS avg_study,
       """ + exact_avg_sql("l.sleep_hours") + """ AS avg_sleep, """ + exact_avg_sql("l.social_hours") + """ AS avg_social,
       """ + exact_avg_sql("l.physical_activity_hours") + """ AS avg_physical,
       ANY_VALUE(c.Grades) AS grades, ANY_VALUE(c.Stress_Level) AS stress_level
FROM latest l JOIN current_rows c ON c.Student_ID = l.student_id
GROUP BY l.student_id
"""

CLUSTER_ACTIVITIES_BY_STUDY_HOURS_SQL = "SELECT * FROM activity_log\n"

ACTIVITY_STREAKS_SQL = "WITH " + _LATEST_SQL + """, islands AS (
  SELECT student_id, activity_date,
         activity_date - CAST(row_number() OVER (PARTITION BY student_id ORDER BY activity_date) AS INTEGER)
             AS island
  FROM latest
), runs AS (
  SELECT student_id, COUNT(*) AS length, MIN(activity_date) AS start_day, MAX(activity_date) AS end_day
  FROM islands GROUP BY student_id, island
)
SELECT student_id, SUM(length) OVER (PARTITION BY student_id) AS days_logged, length AS longest_streak,
       start_day AS streak_start, end_day AS streak_end
FROM runs
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY length DESC, start_day) = 1
"""

SLEEP_STUDY_CORRELATION_BY_STRESS_SQL = CURRENT_ROWS_CTE + ", " + _LATEST_SQL + """
SELECT c.Stress_Level AS stress_level, COUNT(*) AS n_entries, corr(l.sleep_hours, l.study_hours) AS correlation
FROM latest l JOIN current_rows c ON c.Student_ID = l.student_id
WHERE l.study_hours IS NOT NULL AND l.sleep_hours IS NOT NULL
GROUP BY 1
"""

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "latest_activity_per_day",
    "daily_activity_totals",
    "weekly_study_by_stress",
    "late_entry_report",
    "student_activity_profile",
    "approx_active_students_per_day",
    "approx_top_loggers",
    "cluster_activities_by_study_hours",
    "activity_streaks",
    "sleep_study_correlation_by_stress",
)
