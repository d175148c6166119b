"""Jobs that follow students across tables: one merged record, their history, and their erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.functions import nan_to_null
from cohortflow.operators.changes import change_events, normalized_op, state_periods, trace_changes
from cohortflow.operators.latest import latest_by
from cohortflow.plans.activity import LATEST_ACTIVITY_PER_DAY_SQL, latest_entries, read_activity
from cohortflow.plans.documents import LOAD_STUDENT_DOCS_SQL, load_student_docs
from cohortflow.plans.ingest import (
    INGEST_SURVEY_TEXT_SQL,
    STUDENT_FIELDS,
    current_student_rows,
    ingest_survey_text,
    typed_student_id,
)
from cohortflow.plans.survey_sql import CURRENT_ROWS_CTE
from cohortflow.session import new_run_dir, use_configured_checkpoint_dir
from cohortflow.sources.documents import parse_documents
from cohortflow.sources.store import publish_version
from cohortflow.sources.survey import CURRENT_ORDER, clean_survey, read_current_rows
from cohortflow.sources.tables import read_table

VALUES = [c for c in schemas.STUDENT_FIELDS if c != "student_id"]


def merge_student_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per student from survey forms, stored documents and hand-typed lines.

    Each value comes from the first source that has it, in that order; a source counts with its
    latest row only. Unreadable documents and lines are written to quarantine tables.
    """
    out_dir = out_dir or new_run_dir(spark, "merge_student_sources")
    documents = load_student_docs(spark, data_dir, f"{out_dir}/documents")
    typed = ingest_survey_text(spark, data_dir, f"{out_dir}/typed_lines")
    survey = read_current_rows(spark, data_dir).select(*schemas.SURVEY_VALUES).toDF(*schemas.STUDENT_FIELDS)
    sources = {
        "survey": survey,
        "documents": latest_by(documents, ["student_id"], ["stored_at", "doc_id"]),
        "typed": latest_by(typed, ["student_id"], ["file_name", "line_no"]),
    }
    rows = None
    for name, source in sources.items():
        own = source.select("student_id", F.lit(name).alias("source"), F.struct(*VALUES).alias("values"))
        rows = own if rows is None else rows.unionByName(own)
    merged = rows.groupBy("student_id").agg(
        *[F.max(F.when(F.col("source") == name, F.col("values"))).alias(name) for name in sources])
    merged = merged.select("student_id", *[F.coalesce(*[F.col(f"{name}.{c}") for name in sources]).alias(c) for c in VALUES],
                           *[F.col(name).isNotNull().alias(f"in_{name}") for name in sources])
    return spark.read.parquet(publish_version(merged, f"{out_dir}/students"))


def match_activity_to_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's latest activity entry with the survey form that was in force on that day.

    Only a student's last form of a day can be in force later, so both sides shrink to one row
    per student and day before they meet, however many rows one student has.
    """
    forms = clean_survey(read_table(spark, data_dir, "survey_records")).where(
        "Student_ID is not null and Received_At is not null").withColumn("day", F.to_date("Received_At"))
    forms = latest_by(forms, ["Student_ID", "day"], CURRENT_ORDER).select(
        F.col("Student_ID").alias("student_id"), "day",
        F.struct(F.col("Stress_Level").alias("stress_level"), F.col("Grades").alias("grades"),
                 F.col("Received_At").alias("form_received_at")).alias("form"))
    entries = latest_entries(read_activity(spark, data_dir), schemas.ACTIVITY_HOURS).select(
        "student_id", F.col("activity_date").alias("day"), F.struct(*schemas.ACTIVITY_HOURS).alias("hours"))
    both = forms.unionByName(entries, allowMissingColumns=True)
    until_day = Window.partitionBy("student_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = both.withColumn("form", F.last("form", ignorenulls=True).over(until_day)).where("hours is not null")
    return matched.select("student_id", F.col("day").alias("activity_date"), "hours.*", "form.*")


def audit_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of the feed with the student's row before and after it."""
    use_configured_checkpoint_dir(spark)
    changes = read_table(spark, data_dir, "record_changes").withColumn("grades", nan_to_null("grades"))
    start = current_student_rows(read_table(spark, data_dir, "survey_records"))
    traced = trace_changes(start, changes.dropDuplicates(["change_id"]), "student_id", STUDENT_FIELDS)
    sides = [prefix + c for prefix in ("old_", "new_") for c in STUDENT_FIELDS]
    return traced.select(F.col("ord.id").alias("change_id"), "student_id", F.col("ord.at").alias("changed_at"), "op",
                         "existed_before", *sides[:3], "exists_after", *sides[3:])


def student_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every state of each student's record with the period in which it was valid, written as a table.

    A survey form sets all values when it is received, even after a deletion; changes of the feed act
    at their own time, after forms of the same time. ``valid_to`` is exclusive and NULL for the state
    that still holds.
    """
    out_dir = out_dir or new_run_dir(spark, "student_history")
    use_configured_checkpoint_dir(spark)
    forms = clean_survey(read_table(spark, data_dir, "survey_records")).where("Student_ID is not null")
    forms = latest_by(forms, ["Student_ID", "Received_At"], CURRENT_ORDER[1:]).select(
        F.col("Student_ID").alias("student_id"),
        F.struct(F.col("Received_At").alias("at"), F.lit(0).alias("stage"), F.lit(None).cast("long").alias("id")).alias("ord"),
        F.lit("insert").alias("op"), *[F.col(c).alias(c.lower()) for c in ("Stress_Level", "Gender", "Grades")])
    changes = read_table(spark, data_dir, "record_changes").withColumn("grades", nan_to_null("grades"))
    changes = change_events(changes.dropDuplicates(["change_id"]), "student_id", STUDENT_FIELDS).withColumn(
        "ord", F.struct("ord.at", "ord.stage", "ord.id"))
    periods = state_periods(forms.unionByName(changes), "student_id", STUDENT_FIELDS)
    return spark.read.parquet(publish_version(periods, f"{out_dir}/student_history"))


def erased_students(changes: DataFrame) -> DataFrame:
    """Students whose last insert or delete is a delete."""
    decided = changes.withColumn("op", normalized_op()).where(
        F.col("op").isin("insert", "delete") & F.col("student_id").isNotNull())
    return latest_by(decided, ["student_id"], ["changed_at", "change_id"], ["student_id", "op"]).where(
        "op = 'delete'").select("student_id")


def erase_deleted_students(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes all tables without the rows of deleted students; returns how many rows went.

    Columns: table_name, student_id, n_removed. Rows whose student can't be told stay. The
    cleaned tables lie in ``out_dir`` under their own names and can be read like the given ones.
    """
    out_dir = out_dir or new_run_dir(spark, "erase_deleted_students")
    changes = read_table(spark, data_dir, "record_changes")
    changes.write.mode("overwrite").parquet(f"{out_dir}/record_changes.parquet")
    erased_students(changes).write.mode("overwrite").parquet(f"{out_dir}/erased_students")
    erased = spark.read.parquet(f"{out_dir}/erased_students").withColumnRenamed("student_id", "_student")
    documents = parse_documents(read_table(spark, data_dir, "student_docs")).withColumn(
        "_student", F.when(F.col("reason").isNull(), F.col("student_id")))
    owned = {
        "survey_records": read_table(spark, data_dir, "survey_records").withColumn("_student", F.col("Student_ID")),
        "survey_text_rows": read_table(spark, data_dir, "survey_text_rows").withColumn("_student", typed_student_id()),
        "student_docs": documents,
        "activity_log": read_table(spark, data_dir, "activity_log").withColumn("_student", F.col("student_id")),
        "grade_reports": read_table(spark, data_dir, "grade_reports").withColumn("_student", F.col("student_id")),
    }
    removed = None
    for name, rows in owned.items():
        kept = rows.join(erased, "_student", "left_anti").select(*schemas.TABLES[name].fieldNames())
        kept.write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
        counts = rows.groupBy("_student").agg(F.count("*").alias("n_removed")).join(erased, "_student", "left_semi").select(
            F.lit(name).alias("table_name"), F.col("_student").alias("student_id"), "n_removed")
        removed = counts if removed is None else removed.unionByName(counts)
    return removed


MERGE_STUDENT_SOURCES_SQL = CURRENT_ROWS_CTE + f""", d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY stored_at DESC, doc_id DESC) AS rn
                 FROM ({LOAD_STUDENT_DOCS_SQL})) WHERE rn = 1
), t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY file_name DESC, line_no DESC) AS rn
                 FROM ({INGEST_SURVEY_TEXT_SQL})) WHERE rn = 1
), ids AS (
  SELECT Student_ID AS id FROM current_rows UNION SELECT student_id FROM d UNION SELECT student_id FROM t
)
SELECT id AS student_id, """ + ", ".join(f"COALESCE(s.{c}, d.{c}, t.{c}) AS {c}" for c in VALUES) + """,
       s.Student_ID IS NOT NULL AS in_survey, d.student_id IS NOT NULL AS in_documents,
       t.student_id IS NOT NULL AS in_typed
FROM ids LEFT JOIN current_rows s ON s.Student_ID = id LEFT JOIN d ON d.student_id = id LEFT JOIN t ON t.student_id = id
"""

MATCH_ACTIVITY_TO_FORM_SQL = CURRENT_ROWS_CTE + f""", matched AS (
  SELECT l.*, s.Stress_Level AS stress_level, s.Grades AS grades, s.Received_At AS form_received_at,
         row_number() OVER (PARTITION BY l.student_id, l.activity_date ORDER BY """ + ", ".join(
    f"s.{c} DESC NULLS LAST" for c in CURRENT_ORDER) + f""") AS rn
  FROM ({LATEST_ACTIVITY_PER_DAY_SQL}) l
  LEFT JOIN survey_clean s ON s.Student_ID = l.student_id AND CAST(s.Received_At AS DATE) <= l.activity_date
)
SELECT student_id, activity_date, {", ".join(schemas.ACTIVITY_HOURS)}, stress_level, grades, form_received_at
FROM matched WHERE rn = 1
"""

# An insert or delete opens an era of its student's row; later values of the era fill in over it.
AUDIT_RECORD_CHANGES_SQL = CURRENT_ROWS_CTE + """, events AS (
  SELECT 0 AS stage, NULL::BIGINT AS change_id, Student_ID AS student_id, NULL::TIMESTAMP AS changed_at, 'insert' AS op,
         Stress_Level AS stress_level, Gender AS gender, Grades AS grades
  FROM current_rows
  UNION ALL
  SELECT DISTINCT 1, change_id, student_id, changed_at, lower(trim(op)), stress_level, gender,
         CASE WHEN isnan(grades) THEN NULL ELSE grades END
  FROM record_changes
), eras AS (
  SELECT *, COUNT(*) FILTER (WHERE op IN ('insert', 'delete')) OVER w AS era
  FROM events WINDOW w AS (PARTITION BY student_id ORDER BY stage, changed_at, change_id)
), after AS (
  SELECT *, era > 0 AND first_value(op) OVER w = 'insert' AS present,
         last_value(CASE WHEN op IN ('insert', 'update') THEN stress_level END IGNORE NULLS) OVER w AS s,
         last_value(CASE WHEN op IN ('insert', 'update') THEN gender END IGNORE NULLS) OVER w AS g,
         last_value(CASE WHEN op IN ('insert', 'update') THEN grades END IGNORE NULLS) OVER w AS v
  FROM eras WINDOW w AS (PARTITION BY student_id, era ORDER BY stage, changed_at, change_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), shown AS (
  SELECT stage, change_id, student_id, changed_at, op, present AS exists_after, CASE WHEN present THEN s END AS new_stress_level,
         CASE WHEN present THEN g END AS new_gender, CASE WHEN present THEN v END AS new_grades
  FROM after
), both_sides AS (
  SELECT *, COALESCE(lag(exists_after) OVER w, FALSE) AS existed_before, lag(new_stress_level) OVER w AS old_stress_level,
         lag(new_gender) OVER w AS old_gender, lag(new_grades) OVER w AS old_grades
  FROM shown WINDOW w AS (PARTITION BY student_id ORDER BY stage, changed_at, change_id)
)
SELECT * EXCLUDE (stage) FROM both_sides WHERE stage = 1
"""

_FORM_ORDER = ", ".join(f"{c} NULLS FIRST" for c in CURRENT_ORDER[1:])
# States are numbered by events in order; equal states in a row are one period.
STUDENT_HISTORY_SQL = CURRENT_ROWS_CTE + f""", events AS (
  SELECT Student_ID AS student_id, Received_At AS moment, 0 AS stage, row_number() OVER (ORDER BY {_FORM_ORDER}) AS place,
         'insert' AS op, Stress_Level AS stress_level, Gender AS gender, Grades AS grades
  FROM survey_clean WHERE Student_ID IS NOT NULL
  UNION ALL
  SELECT DISTINCT student_id, changed_at, 1, change_id, lower(trim(op)), stress_level, gender,
         CASE WHEN isnan(grades) THEN NULL ELSE grades END
  FROM record_changes WHERE lower(trim(op)) IN ('insert', 'update', 'delete')
), eras AS (
  SELECT *, COUNT(*) FILTER (WHERE op <> 'update') OVER (PARTITION BY student_id ORDER BY moment, stage, place) AS era
  FROM events
), after AS (
  SELECT student_id, moment, stage, place, era > 0 AND first_value(op) OVER w = 'insert' AS present,
         last_value(stress_level IGNORE NULLS) OVER w AS s, last_value(gender IGNORE NULLS) OVER w AS g,
         last_value(grades IGNORE NULLS) OVER w AS v
  FROM eras WINDOW w AS (PARTITION BY student_id, era ORDER BY moment, stage, place
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), moments AS (
  SELECT student_id, moment, CASE WHEN present THEN {{'s': s, 'g': g, 'v': v}} END AS state
  FROM after QUALIFY row_number() OVER (PARTITION BY student_id, moment ORDER BY stage DESC, place DESC) = 1
), turns AS (
  SELECT * FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY student_id ORDER BY moment)
), periods AS (
  SELECT *, lead(moment) OVER (PARTITION BY student_id ORDER BY moment) AS until FROM turns
)
SELECT student_id, moment AS valid_from, until AS valid_to, state.s AS stress_level, state.g AS gender, state.v AS grades
FROM periods WHERE state IS NOT NULL
"""

ERASE_DELETED_STUDENTS_SQL = f"""
WITH erased AS (
  SELECT student_id FROM record_changes WHERE lower(trim(op)) IN ('insert', 'delete')
  GROUP BY student_id HAVING arg_max(lower(trim(op)), (changed_at, change_id)) = 'delete'
), owned AS (
  SELECT 'survey_records' AS table_name, Student_ID AS student_id FROM survey_records
  UNION ALL
  SELECT 'survey_text_rows', TRY_CAST(regexp_extract(regexp_replace(student_id, '^\\s+|\\s+$', '', 'g'),
                                                     '^([+-]?[0-9]+)(\\.0+)?$', 1) AS BIGINT) FROM survey_text_rows
  UNION ALL
  SELECT 'student_docs', student_id FROM ({LOAD_STUDENT_DOCS_SQL})
  UNION ALL
  SELECT 'activity_log', student_id FROM activity_log
  UNION ALL
  SELECT 'grade_reports', student_id FROM grade_reports
)
SELECT table_name, student_id, COUNT(*) AS n_removed FROM owned JOIN erased USING (student_id) GROUP BY ALL
"""

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "merge_student_sources",
    "match_activity_to_form",
    "audit_record_changes",
    "student_history",
    "erase_deleted_students",
)
