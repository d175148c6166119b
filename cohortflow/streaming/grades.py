"""Streaming per-student grade report means, with repeated reports dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions import exact_sum
from cohortflow.plans.grades import valid_grade
from cohortflow.plans.survey_sql import exact_avg_sql
from cohortflow.session import new_run_dir
from cohortflow.sources.appended import append_rows, newest_rows
from cohortflow.streaming.common import run_until_caught_up, table_stream

RUNNING = T.StructType([
    T.StructField("student_id", T.LongType()), T.StructField("n_reports", T.LongType()),
    T.StructField("n_valid", T.LongType()), T.StructField("grade_sum", T.DoubleType())])
MEANS = T.StructType([
    T.StructField("student_id", T.LongType()), T.StructField("n_reports", T.LongType()),
    T.StructField("avg_grade", T.DoubleType())])


def start_grade_report_means(spark: SparkSession, source_dir: str, out_dir: str,
                             pattern: str | None = None) -> StreamingQuery:
    """Keeps running per-student report counts and valid-grade sums.

    ``dropDuplicates`` on report_id keeps every id seen in the checkpointed
    state, so a copy arriving in any later batch, or after a restart, is
    dropped. The per-student counts and exact scaled sums are running
    aggregates in the state store too; each batch emits the new totals of the
    students it touched, and those absolute values are appended to the running
    table, so a replayed batch writes the same rows.
    """
    reports = (table_stream(spark, source_dir, "grade_reports", pattern)
               .where(F.col("student_id").isNotNull()).dropDuplicates(["report_id"]))
    g = valid_grade()
    totals = reports.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count(g).alias("n_valid"),
        exact_sum(g).alias("grade_sum"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch, f"{out_dir}/running", ["student_id"], RUNNING, batch_id)

    return (totals.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/grade_report_means")
            .trigger(availableNow=True).start())


def read_grade_report_means(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each student's count of reports and mean valid grade as of the last micro-batch."""
    running = newest_rows(spark, f"{out_dir}/running", ["student_id"], RUNNING)
    return running.select("student_id", "n_reports", (F.col("grade_sum") / F.nullif("n_valid", F.lit(0))).alias("avg_grade"))


def stream_grade_report_means(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per student: distinct reports and mean valid grade, after every report arrived."""
    out_dir = out_dir or new_run_dir(spark, "stream_grade_report_means")
    run_until_caught_up(start_grade_report_means(spark, data_dir, out_dir))
    return read_grade_report_means(spark, out_dir)


STREAM_GRADE_REPORT_MEANS_SQL = """
WITH r AS (
  SELECT DISTINCT report_id, student_id,
         CASE WHEN NOT isnan(grade_value) AND grade_value BETWEEN 0 AND 10 THEN grade_value END AS g
  FROM grade_reports WHERE student_id IS NOT NULL
)
SELECT student_id, COUNT(*) AS n_reports, """ + exact_avg_sql("g") + """ AS avg_grade
FROM r GROUP BY student_id
"""

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "stream_grade_report_means",
)
