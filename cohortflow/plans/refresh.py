"""Keeps the combined student table up to date as survey forms arrive.

A student's row in the combined table depends on the student's last form only. So new forms
concern the students who sent them: their rows are worked out again, compared with the stored
ones, and appended where they differ. Rows and files of other students are neither read into the
comparison nor written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow import schemas
from cohortflow.functions import is_true
from cohortflow.plans.phases import COMBINED_DATASET_SQL
from cohortflow.plans.relational import apply_changes
from cohortflow.session import new_run_dir
from cohortflow.sources.appended import append_rows, newest_rows, next_number
from cohortflow.sources.survey import current_rows
from cohortflow.sources.tables import read_table

COMBINED_ROW = T.StructType(
    [T.StructField("student_id", T.LongType()), T.StructField("stress_level", T.StringType()),
     T.StructField("grade_value", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in [*schemas.ACTIVITY_HOURS, *schemas.HOURS_PER_DAY]]
    + [T.StructField("stress_level_nosql", T.StringType()), T.StructField("gender", T.StringType()),
       T.StructField("grades", T.DoubleType()), T.StructField("top_performer", T.BooleanType())])
VALUES = COMBINED_ROW.fieldNames()[1:]
#: A stored row says how it came about: 'added', 'changed' or 'removed'.
CHANGE = T.StructType([COMBINED_ROW["student_id"], T.StructField("change", T.StringType()), *COMBINED_ROW.fields[1:]])
#: Forms that had arrived before are the old version.
CUTOFF = dt.datetime(2026, 6, 1)


def combined_rows(forms: DataFrame) -> DataFrame:
    """The combined table's rows of students, from their last forms, without the ids that count positions."""
    rows = forms.select(*[F.col(c).alias(c.lower()) for c in schemas.SURVEY_VALUES])
    children = rows.select("student_id", F.lit(None).cast("long").alias("gender_id"), "stress_level",
                           F.col("grades").alias("grade_value"),
                           *[F.col(s).alias(d) for s, d in zip(schemas.HOURS_PER_DAY, schemas.ACTIVITY_HOURS, strict=True)])
    documents = rows.where(~is_true(F.col("grades") <= schemas.PURGE_MAX_GRADE)).withColumnRenamed(
        "stress_level", "stress_level_nosql")
    merged = apply_changes(children).join(documents, "student_id", "full")
    top = is_true(F.coalesce("grades", "grade_value") >= schemas.TOP_PERFORMER_MIN_GRADE)
    return merged.withColumn("top_performer", top).select(*COMBINED_ROW.fieldNames())


def refresh_combined(forms: DataFrame, table_dir: str) -> DataFrame:
    """Brings the table in ``table_dir`` up to date with arrived forms and returns what changed.

    Forms may arrive in any order and more than once. Refreshing an empty folder builds the table.
    If a refresh is interrupted, repeating it completes the table.
    """
    spark = forms.sparkSession
    forms_dir, rows_dir = f"{table_dir}/forms", f"{table_dir}/rows"
    arrived = current_rows(forms).checkpoint()
    stored = newest_rows(spark, forms_dir, ["Student_ID"], schemas.SURVEY_RECORDS, only=arrived)
    latest = current_rows(stored.unionByName(arrived)).checkpoint()
    old = newest_rows(spark, rows_dir, ["student_id"], CHANGE, only=latest.select(F.col("Student_ID").alias("student_id")))
    old = old.where("change != 'removed'").select("student_id", F.struct(*VALUES).alias("old"))
    new = combined_rows(latest).select("student_id", F.struct(*VALUES).alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed"))
    changes = old.join(new, "student_id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "student_id", change.alias("change"), "new.*")
    written = append_rows(changes, rows_dir, ["student_id"], CHANGE, next_number(spark, rows_dir))
    append_rows(latest, forms_dir, ["Student_ID"], schemas.SURVEY_RECORDS, next_number(spark, forms_dir))
    return written


def read_combined(spark: SparkSession, table_dir: str) -> DataFrame:
    """The combined table as of the last refresh."""
    rows = newest_rows(spark, f"{table_dir}/rows", ["student_id"], CHANGE)
    return rows.where("change != 'removed'").drop("change")


def refresh_combined_dataset(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF,
                             out_dir: str | None = None) -> DataFrame:
    """Builds the combined table from the forms before ``cutoff``, then refreshes it with the others.

    Returns a row for each student whose row differs since: 'added', 'changed' or 'removed', with
    the new values (none for 'removed').
    """
    out_dir = out_dir or new_run_dir(spark, "refresh_combined_dataset")
    survey, early = read_table(spark, data_dir, "survey_records"), F.col("Received_At") < F.lit(cutoff).cast("timestamp_ntz")
    refresh_combined(survey.where(early), out_dir)
    return refresh_combined(survey.where(~early), out_dir)


def _combined_before(condition: str) -> str:
    columns = ", ".join(COMBINED_ROW.fieldNames())
    forms = f"(SELECT * FROM survey_records WHERE {condition})"
    return f"(SELECT {columns} FROM ({COMBINED_DATASET_SQL.replace('FROM survey_records', 'FROM ' + forms)}))"


REFRESH_COMBINED_DATASET_SQL = f"""
SELECT COALESCE(n.student_id, o.student_id) AS student_id,
       CASE WHEN o.student_id IS NULL THEN 'added' WHEN n.student_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       {", ".join(f"n.{c}" for c in VALUES)}
FROM {_combined_before("true")} n
FULL JOIN {_combined_before("Received_At < TIMESTAMP '2026-06-01'")} o ON n.student_id = o.student_id
WHERE n.student_id IS NULL OR o.student_id IS NULL
   OR {" OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in VALUES)}
"""

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "refresh_combined_dataset",
)
