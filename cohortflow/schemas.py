"""Declared schemas, column lists and the default thresholds of the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Hour columns of a survey form, in table order.
SURVEY_HOURS = [
    "Study_Hours_Per_Day",
    "Extracurricular_Hours_Per_Day",
    "Sleep_Hours_Per_Day",
    "Social_Hours_Per_Day",
    "Physical_Activity_Hours_Per_Day",
]
# The nine survey values, in table order.
SURVEY_VALUES = ["Student_ID", *SURVEY_HOURS, "Stress_Level", "Gender", "Grades"]
SURVEY_DOUBLES = [*SURVEY_HOURS, "Grades"]

# Lower-case names used by every derived table.
HOURS_PER_DAY = [c.lower() for c in SURVEY_HOURS]
STUDENT_FIELDS = [c.lower() for c in SURVEY_VALUES]

# Hour columns of the relational daily_activities table and the activity log.
ACTIVITY_HOURS = [
    "study_hours",
    "extracurricular_hours",
    "sleep_hours",
    "social_hours",
    "physical_activity_hours",
]
ACTIVITY_COLUMNS = [
    "entry_id", "student_id", "activity_date", *ACTIVITY_HOURS,
    "recorded_at", "device", "note",
]

# Thresholds of the cohorts and reports.
SCHOLARSHIP_MIN_GRADE = 7.0
COUNSELING_LEVELS = ("Moderate", "High")
SPORTS_MIN_HOURS = 5.0
TOP_PERFORMER_MIN_GRADE = 9.75
PURGE_MAX_GRADE = 2.0
STUDY_HOURS_FILTER = 5.0
GRADE_SCALE = (0.0, 10.0)
HOURS_SCALE = (0.0, 24.0)
LATE_ENTRY_DAYS = 7
PREVIEW_ROWS = 20

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SURVEY_RECORDS = _struct(
    ("Student_ID", _L), *[(c, _D) for c in SURVEY_HOURS],
    ("Stress_Level", _S), ("Gender", _S), ("Grades", _D),
    ("Source_File", _S), ("Received_At", _TS))

SURVEY_TEXT_ROWS = _struct(
    ("file_name", _S), ("line_no", _L),
    *[(c, _S) for c in STUDENT_FIELDS])

STUDENT_DOCS = _struct(("doc_id", _L), ("body", _S), ("stored_at", _TS))

RECORD_CHANGES = _struct(
    ("change_id", _L), ("changed_at", _TS), ("op", _S), ("student_id", _L),
    ("stress_level", _S), ("gender", _S), ("grades", _D))

ACTIVITY_LOG = _struct(
    ("entry_id", _L), ("student_id", _L), ("activity_date", T.DateType()),
    *[(c, _D) for c in ACTIVITY_HOURS],
    ("recorded_at", _TS), ("device", _S), ("note", _S))

GRADE_REPORTS = _struct(
    ("report_id", _L), ("student_id", _L), ("term", _S), ("course_code", _S),
    ("grade_value", _D), ("reported_at", _TS))

TABLES = {
    "survey_records": SURVEY_RECORDS,
    "survey_text_rows": SURVEY_TEXT_ROWS,
    "student_docs": STUDENT_DOCS,
    "record_changes": RECORD_CHANGES,
    "activity_log": ACTIVITY_LOG,
    "grade_reports": GRADE_REPORTS,
}

# A student document: the nine survey values under lower-case names.
STUDENT_DOCUMENT = _struct(
    ("student_id", _L), *[(c, _D) for c in HOURS_PER_DAY],
    ("stress_level", _S), ("gender", _S), ("grades", _D))

# The ten-column cleaned row: a document plus its gender id.
CLEANED_ROW = _struct(*[(f.name, f.dataType) for f in STUDENT_DOCUMENT.fields],
                      ("gender_id", _L))
