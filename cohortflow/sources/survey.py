"""Survey forms: NaN handling and the current row of each student.

A student's current row is the last form received for them: ordered by
Received_At, then Source_File, then the other values in table order, NULL
lowest. Exact repeats are one form. NaN counts as NULL throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.functions import nans_to_null
from cohortflow.operators.latest import latest_by
from cohortflow.sources.tables import read_table

CURRENT_ORDER = ["Received_At", "Source_File", *schemas.SURVEY_HOURS,
                 "Stress_Level", "Gender", "Grades"]


def clean_survey(df: DataFrame) -> DataFrame:
    return nans_to_null(df, schemas.SURVEY_DOUBLES)


def current_rows(survey: DataFrame) -> DataFrame:
    """One row per non-NULL Student_ID: its last form, all eleven columns."""
    keyed = clean_survey(survey).where(F.col("Student_ID").isNotNull())
    return latest_by(keyed, ["Student_ID"], CURRENT_ORDER, survey.columns)


def read_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(read_table(spark, data_dir, "survey_records"))


def load_order(df: DataFrame) -> list:
    """The order rows were loaded in: Received_At, Source_File, student id."""
    sid = "Student_ID" if "Student_ID" in df.columns else "student_id"
    return [F.col("Received_At").asc_nulls_first(), F.col("Source_File").asc_nulls_first(),
            F.col(sid).asc_nulls_first()]
