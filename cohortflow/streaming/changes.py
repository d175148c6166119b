"""Streaming merge of the record change feed into the student table.

Per student, the state store keeps the change summary of ``operators.changes``
(the last insert or delete, and each field's last non-NULL update). Those are
running maxima, so changes arriving late or twice fold in exactly as if they
had come in order. Each batch combines the changed students' summaries with
the starting survey rows and appends the result; students whose last change is
a delete are kept as rows marked absent, and readers see only present ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions import nan_to_null
from cohortflow.operators.changes import (
    OPS,
    change_events,
    combine_summaries,
    normalized_op,
    resolve,
    starting_events,
    summarize,
    summary_columns,
)
from cohortflow.plans.ingest import APPLY_CHANGE_FEED_SQL, STUDENT_FIELDS, current_student_rows
from cohortflow.session import new_run_dir
from cohortflow.sources.appended import append_rows, newest_rows, next_number
from cohortflow.sources.store import path_exists
from cohortflow.sources.tables import read_table
from cohortflow.streaming.common import run_until_caught_up, table_stream

STUDENTS = T.StructType([
    T.StructField("student_id", T.LongType()), T.StructField("stress_level", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("grades", T.DoubleType())])
# The stored table keeps deleted students as rows with present = false.
STORED = T.StructType([*STUDENTS.fields, T.StructField("present", T.BooleanType())])


def start_change_feed(spark: SparkSession, source_dir: str, out_dir: str, starting_rows: DataFrame,
                      pattern: str | None = None) -> list[StreamingQuery]:
    """Starts the merge stream and the quarantine stream for unknown ops.

    On first start the starting rows are summarized and stored; each batch
    combines the changed students' running summaries with their starting
    summary and appends the resolved rows.
    """
    start_path = f"{out_dir}/starting_summary"
    students_dir = f"{out_dir}/students"
    if not path_exists(spark, f"{start_path}/_SUCCESS"):
        summarize(starting_events(starting_rows, "student_id", STUDENT_FIELDS), "student_id", STUDENT_FIELDS).write.mode(
            "overwrite").parquet(start_path)
    if not next_number(spark, students_dir):  # the starting rows are write 0, batch n is write n + 1
        append_rows(resolve(spark.read.parquet(start_path), "student_id", STUDENT_FIELDS), students_dir, ["student_id"], STORED, 0)
    changes = table_stream(spark, source_dir, "record_changes", pattern).withColumn(
        "grades", nan_to_null("grades"))
    summaries = (change_events(changes, "student_id", STUDENT_FIELDS)
                 .groupBy("student_id").agg(*summary_columns(STUDENT_FIELDS)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.checkpoint(eager=True)
        start = batch.sparkSession.read.parquet(start_path).join(changed.select("student_id"), "student_id", "left_semi")
        resolved = resolve(combine_summaries(start, changed, "student_id", STUDENT_FIELDS), "student_id", STUDENT_FIELDS)
        append_rows(resolved, students_dir, ["student_id"], STORED, batch_id + 1)

    merge = (summaries.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", f"{out_dir}/_checkpoints/change_feed")
             .trigger(availableNow=True).start())
    unknown = (changes.where(~normalized_op().isin(*OPS)).withColumn("reason", F.lit("unknown op"))
               .writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", f"{out_dir}/_checkpoints/change_quarantine")
               .trigger(availableNow=True).start(f"{out_dir}/quarantine"))
    return [merge, unknown]


def read_students(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current student table kept by the change-feed stream."""
    stored = newest_rows(spark, f"{out_dir}/students", ["student_id"], STORED)
    return stored.where(F.col("present")).select(*STUDENTS.fieldNames())


def stream_change_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The student table after every change in the feed has streamed in."""
    out_dir = out_dir or new_run_dir(spark, "stream_change_feed")
    starting = current_student_rows(read_table(spark, data_dir, "survey_records"))
    for query in start_change_feed(spark, data_dir, out_dir, starting):
        run_until_caught_up(query)
    return read_students(spark, out_dir)


# Once every change has arrived, the table equals the batch merge.
STREAM_CHANGE_FEED_SQL = APPLY_CHANGE_FEED_SQL

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "stream_change_feed",
)
