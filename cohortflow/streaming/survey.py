"""Streaming jobs over arriving survey files: top performers, grades, sorted snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortflow import schemas
from cohortflow.functions import is_true, lower_case_columns, nan_to_null
from cohortflow.operators.positions import with_position
from cohortflow.plans.phases import cohort_tests
from cohortflow.plans.survey_sql import CURRENT_ROWS_CTE
from cohortflow.session import new_run_dir
from cohortflow.sources.appended import append_rows, newest_rows
from cohortflow.sources.store import CSV_OPTIONS, current_version, read_csv, read_current, write_csv, write_text_file
from cohortflow.sources.survey import current_rows
from cohortflow.streaming.common import run_until_caught_up, table_stream, write_batch_version

SURVEY_LOWER = T.StructType([T.StructField(f.name.lower(), f.dataType) for f in schemas.SURVEY_RECORDS.fields])
MEMBERS = T.StructType([T.StructField("student_id", T.LongType()), T.StructField("scholarship", T.BooleanType()),
                        T.StructField("counseling", T.BooleanType()), T.StructField("sports", T.BooleanType())])
GRADE_ROWS = T.StructType([T.StructField("student_id", T.LongType()), T.StructField("grades", T.DoubleType())])
LANDED = T.StructType([T.StructField("student_id", T.LongType()), T.StructField("grades", T.DoubleType()),
                       T.StructField("received_at", T.TimestampNTZType())])
SNAPSHOT = T.StructType([T.StructField("student_id", T.LongType()), T.StructField("grades", T.DoubleType()),
                         T.StructField("received_at", T.TimestampNTZType()),
                         T.StructField("position", T.LongType())])


def _csv_sink(df: DataFrame, out_dir: str, name: str) -> StreamingQuery:
    return (df.writeStream.format("csv").options(**CSV_OPTIONS).option("header", "true")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .outputMode("append").trigger(availableNow=True).start(f"{out_dir}/{name}"))


def start_top_performers(spark: SparkSession, source_dir: str, out_dir: str,
                         pattern: str | None = None) -> StreamingQuery:
    """Appends each arriving row with Grades >= 9.75 (NaN never qualifies) to a CSV folder."""
    rows = table_stream(spark, source_dir, "survey_records", pattern)
    grades = F.col("Grades")
    top = rows.where((grades >= F.lit(schemas.TOP_PERFORMER_MIN_GRADE)) & ~F.isnan(grades))
    return _csv_sink(lower_case_columns(top), out_dir, "top_performers")


def stream_top_performers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top performers of every arrived survey row, as the CSV folder holds them."""
    out_dir = out_dir or new_run_dir(spark, "stream_top_performers")
    run_until_caught_up(start_top_performers(spark, data_dir, out_dir))
    return read_csv(spark, f"{out_dir}/top_performers", SURVEY_LOWER)


def start_grades(spark: SparkSession, source_dir: str, out_dir: str,
                 pattern: str | None = None) -> StreamingQuery:
    """Appends student_id and grade (NaN as NULL) of every arriving row to a CSV folder."""
    rows = table_stream(spark, source_dir, "survey_records", pattern)
    projected = rows.select(F.col("Student_ID").alias("student_id"), nan_to_null("Grades").alias("grades"))
    return _csv_sink(projected, out_dir, "grades")


def stream_grades(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_grades")
    run_until_caught_up(start_grades(spark, data_dir, out_dir))
    return read_csv(spark, f"{out_dir}/grades", GRADE_ROWS)


def snapshot_order() -> list:
    """Grades high to low (NULL last), then student id (NULL last), then arrival."""
    return [F.col("grades").desc_nulls_last(), F.col("student_id").asc_nulls_last(),
            F.col("received_at").asc()]


def start_sorted_snapshot(spark: SparkSession, source_dir: str, out_dir: str,
                          pattern: str | None = None) -> StreamingQuery:
    """Lands arriving rows once, then republishes the whole sorted snapshot per batch.

    A sort cannot run inside an append stream, so each micro-batch appends its
    rows to a landing table (one folder per batch id, rewritten if the batch
    is replayed) and then sorts everything landed so far into a new snapshot
    version, made current through a pointer.
    """
    rows = table_stream(spark, source_dir, "survey_records", pattern).select(
        F.col("Student_ID").alias("student_id"), nan_to_null("Grades").alias("grades"),
        F.col("Received_At").alias("received_at"))
    landing = f"{out_dir}/landed"

    def publish(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{landing}/batch={batch_id:012d}")
        landed = s.read.schema(LANDED).parquet(landing).select(*LANDED.fieldNames())
        ranked = with_position(landed, snapshot_order(), "position")
        path = f"{out_dir}/snapshot/batch-{batch_id:012d}"
        write_csv(ranked, path)
        write_text_file(s, f"{out_dir}/snapshot/_current", path)

    return (rows.writeStream.foreachBatch(publish)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/sorted_snapshot")
            .trigger(availableNow=True).start())


def current_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last published snapshot; empty before the first arrival."""
    path = current_version(spark, f"{out_dir}/snapshot")
    return read_csv(spark, path, SNAPSHOT) if path else spark.createDataFrame([], SNAPSHOT)


def stream_sorted_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The last published snapshot: every arrived row with its grade-order position."""
    out_dir = out_dir or new_run_dir(spark, "stream_sorted_snapshot")
    run_until_caught_up(start_sorted_snapshot(spark, data_dir, out_dir))
    return current_snapshot(spark, out_dir)


def start_cohort_counts(spark: SparkSession, source_dir: str, out_dir: str,
                        pattern: str | None = None) -> StreamingQuery:
    """Keeps each student's cohorts and publishes the cohort sizes after every batch.

    The state store holds the last form of each student, so late, repeated and
    replacing forms give the same cohorts in any order of arrival.
    """
    forms = lower_case_columns(current_rows(table_stream(spark, source_dir, "survey_records", pattern)))
    members = forms.select("student_id", *[is_true(test).alias(name) for name, test in cohort_tests().items()])
    table = f"{out_dir}/cohort_members"

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch, table, ["student_id"], MEMBERS, batch_id)
        write_batch_version(cohort_sizes(newest_rows(batch.sparkSession, table, ["student_id"], MEMBERS)),
                            f"{out_dir}/cohort_counts", batch_id)

    return (members.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/cohort_counts")
            .trigger(availableNow=True).start())


def cohort_sizes(members: DataFrame) -> DataFrame:
    """Three rows, one for each cohort, with the number of students in it."""
    names = list(cohort_tests())
    sizes = members.agg(*[F.count_if(n).alias(n) for n in names])
    pairs = [F.struct(F.lit(n).alias("cohort"), F.col(n).alias("n_students")) for n in names]
    return sizes.select(F.inline(F.array(*pairs)))


def stream_cohort_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sizes of the scholarship, counseling and sports cohorts after every form has arrived."""
    out_dir = out_dir or new_run_dir(spark, "stream_cohort_counts")
    run_until_caught_up(start_cohort_counts(spark, data_dir, out_dir))
    counts = read_current(spark, f"{out_dir}/cohort_counts")
    return counts if counts is not None else cohort_sizes(spark.createDataFrame([], MEMBERS))


STREAM_TOP_PERFORMERS_SQL = """
SELECT Student_ID AS student_id, Study_Hours_Per_Day AS study_hours_per_day,
       Extracurricular_Hours_Per_Day AS extracurricular_hours_per_day, Sleep_Hours_Per_Day AS sleep_hours_per_day,
       Social_Hours_Per_Day AS social_hours_per_day, Physical_Activity_Hours_Per_Day AS physical_activity_hours_per_day,
       Stress_Level AS stress_level, Gender AS gender, Grades AS grades, Source_File AS source_file,
       Received_At AS received_at
FROM survey_records WHERE Grades >= 9.75 AND NOT isnan(Grades)
"""

STREAM_GRADES_SQL = """
SELECT Student_ID AS student_id, CASE WHEN isnan(Grades) THEN NULL ELSE Grades END AS grades FROM survey_records
"""

STREAM_SORTED_SNAPSHOT_SQL = """
WITH s AS (SELECT Student_ID AS student_id, CASE WHEN isnan(Grades) THEN NULL ELSE Grades END AS grades,
                  Received_At AS received_at FROM survey_records)
SELECT *, row_number() OVER (ORDER BY grades DESC NULLS LAST, student_id NULLS LAST, received_at) AS position
FROM s
"""

STREAM_COHORT_COUNTS_SQL = CURRENT_ROWS_CTE + """
SELECT 'scholarship' AS cohort, COUNT(*) FILTER (WHERE Grades >= 7) AS n_students FROM current_rows
UNION ALL
SELECT 'counseling', COUNT(*) FILTER (WHERE Stress_Level IN ('Moderate', 'High')) FROM current_rows
UNION ALL
SELECT 'sports', COUNT(*) FILTER (WHERE Physical_Activity_Hours_Per_Day >= 5) FROM current_rows
"""

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "stream_cohort_counts",
    "stream_top_performers",
    "stream_grades",
    "stream_sorted_snapshot",
)
