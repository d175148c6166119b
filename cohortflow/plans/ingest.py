"""Loading jobs: validated survey intake, typed text forms, grade history, change feed."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.functions import lower_case_columns, nan_to_null
from cohortflow.operators.changes import OPS, merge_changes, normalized_op
from cohortflow.operators.integrity import require_unique_key
from cohortflow.operators.positions import with_position
from cohortflow.plans.survey_sql import CURRENT_ROWS_CTE
from cohortflow.session import new_run_dir
from cohortflow.sources.store import (
    current_version,
    path_exists,
    publish_version,
    read_current,
    read_text_file,
    write_text_file,
)
from cohortflow.sources.survey import clean_survey, current_rows
from cohortflow.sources.tables import read_table

# ---------------------------------------------------------------------------
# Survey intake
# ---------------------------------------------------------------------------


def survey_row_problem(df: DataFrame) -> Column:
    """Why a (NaN-cleaned) survey row is invalid, or NULL when it is valid."""
    reason = F.when(F.col("Student_ID").isNull(), F.lit("Student_ID is NULL"))
    low, high = schemas.HOURS_SCALE
    for c in schemas.SURVEY_HOURS:
        reason = reason.when(~((F.col(c) >= low) & (F.col(c) <= high)), F.lit(f"{c} outside {low:g}..{high:g}"))
    low, high = schemas.GRADE_SCALE
    return reason.when(~((F.col("Grades") >= low) & (F.col("Grades") <= high)),
                       F.lit(f"Grades outside {low:g}..{high:g}"))


def ingest_survey_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validates arriving survey rows; clean rows replace earlier loads of the same files.

    The input is read with its declared schema. Invalid rows go, with a reason,
    only to the quarantine table. Each new version of the clean table keeps
    the previous version's rows from other files and takes this load's rows
    for its files, so a rerun over the same files changes nothing.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest_survey_records")
    survey = clean_survey(read_table(spark, data_dir, "survey_records"))
    checked = survey.withColumn("reason", survey_row_problem(survey))
    valid = lower_case_columns(checked.where(F.col("reason").isNull()).drop("reason")).dropDuplicates()
    invalid = lower_case_columns(checked.where(F.col("reason").isNotNull()))
    loaded_files = survey.select(F.col("Source_File").alias("source_file")).distinct()
    for name, rows in (("clean", valid), ("quarantine", invalid)):
        previous = read_current(spark, f"{out_dir}/{name}")
        if previous is not None:
            rows = previous.join(loaded_files, "source_file", "left_anti").unionByName(rows)
        publish_version(rows, f"{out_dir}/{name}")
    return read_current(spark, f"{out_dir}/clean").select(
        *[c.lower() for c in schemas.SURVEY_RECORDS.fieldNames()])


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the current version of a table written by these jobs."""
    return current_version(spark, table_dir)


# ---------------------------------------------------------------------------
# Hand-typed form lines
# ---------------------------------------------------------------------------

# Cells read as missing: NULL, empty after trimming white space, or exactly 'NA'.
MISSING_TEXT = "NA"
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?$"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _trimmed(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")


def _missing(c: str) -> Column:
    """NULL, empty once trimmed, or exactly the missing marker as typed."""
    return F.col(c).isNull() | (_trimmed(c) == "") | (F.col(c) == F.lit(MISSING_TEXT))


def typed_student_id() -> Column:
    """The typed cell ``student_id`` as a whole number, NULL if it can't be read."""
    sid = _trimmed("student_id")
    return F.when(~_missing("student_id") & sid.rlike(WHOLE_NUMBER),
                  F.regexp_extract(sid, r"^([+-]?[0-9]+)", 1).try_cast("long"))


def type_text_rows(rows: DataFrame) -> DataFrame:
    """Adds typed values and ``failing_column`` (NULL when every cell reads)."""
    typed = {"student_id": typed_student_id()}
    failing = F.when(typed["student_id"].isNull(), F.lit("student_id"))
    for c in [*schemas.HOURS_PER_DAY, "grades"]:
        ok = _missing(c) | _trimmed(c).rlike(PLAIN_DECIMAL)
        failing = failing.when(~ok, F.lit(c))
        typed[c] = F.when(~_missing(c), _trimmed(c).try_cast("double"))
    for c in ("stress_level", "gender"):
        typed[c] = F.when(~_missing(c), F.col(c))
    return rows.select("file_name", "line_no", *[v.alias(k) for k, v in typed.items()],
                       failing.alias("failing_column"), *[F.col(c).alias(f"raw_{c}")
                                                          for c in schemas.STUDENT_FIELDS])


def ingest_survey_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Types hand-entered survey lines; unreadable lines go to quarantine with the column."""
    out_dir = out_dir or new_run_dir(spark, "ingest_survey_text")
    typed = type_text_rows(read_table(spark, data_dir, "survey_text_rows"))
    columns = ["file_name", "line_no", *schemas.STUDENT_FIELDS]
    good = typed.where(F.col("failing_column").isNull()).select(*columns)
    raw_value = F.coalesce(*[F.when(F.col("failing_column") == c, F.col(f"raw_{c}"))
                             for c in schemas.STUDENT_FIELDS])
    bad = typed.where(F.col("failing_column").isNotNull()).select(
        "file_name", "line_no", "failing_column", raw_value.alias("value"))
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    path = publish_version(good, f"{out_dir}/typed")
    return spark.read.parquet(path).select(*columns)


# ---------------------------------------------------------------------------
# Append-only grade history
# ---------------------------------------------------------------------------

HISTORY_STATE = "_loaded"


def _history_state(spark: SparkSession, history_dir: str) -> dict:
    path = f"{history_dir}/{HISTORY_STATE}"
    if not path_exists(spark, path):
        return {"loaded_until": None, "last_grade_id": 0, "loads": 0}
    return json.loads(read_text_file(spark, path))


def history_rows(survey: DataFrame) -> DataFrame:
    """Grade rows of a survey batch: keyed rows, exact repeats once, then NaN as NULL.

    Repeats are folded on the rows as received, so a row with a NaN grade
    and one with no grade stay two rows.
    """
    return clean_survey(survey.where(F.col("Student_ID").isNotNull()).dropDuplicates())


def load_grade_history(spark: SparkSession, survey: DataFrame, history_dir: str) -> int:
    """Appends grade rows received after the last load; returns the rows added.

    Ids continue from the largest id so far, in load order (Received_At,
    Source_File, Student_ID, then the other columns, NULL lowest). Each load
    lands in its own folder named by its number and is recorded in a state
    file only after it is written, so a restart skips loaded rows and a
    repeated load overwrites its own folder rather than adding rows twice.
    """
    state = _history_state(spark, history_dir)
    rows = history_rows(survey)
    if state["loaded_until"] is not None:
        # A wall-clock literal: the same instant whatever the session time zone.
        until = F.lit(state["loaded_until"]).cast("timestamp_ntz")
        rows = rows.where(F.col("Received_At") > until)
    order = [F.col(c).asc_nulls_first() for c in
             ["Received_At", "Source_File", "Student_ID", *schemas.SURVEY_HOURS, "Stress_Level",
              "Gender", "Grades"]]
    numbered = with_position(rows, order, "grade_id", start=state["last_grade_id"] + 1)
    new = numbered.select("grade_id", F.col("Student_ID").alias("student_id"),
                          F.col("Grades").alias("grade_value"), F.col("Received_At").alias("received_at"))
    load_no = state["loads"] + 1
    load_dir = f"{history_dir}/data/load={load_no:08d}"
    new.write.mode("overwrite").parquet(load_dir)
    stats = spark.read.parquet(load_dir).agg(
        F.count(F.lit(1)).alias("n"), F.max("grade_id").alias("last_id"),
        F.max("received_at").alias("until")).first()
    if stats["n"] == 0:
        return 0
    write_text_file(spark, f"{history_dir}/{HISTORY_STATE}", json.dumps({
        "loaded_until": stats["until"].isoformat(), "last_grade_id": int(stats["last_id"]),
        "loads": load_no}))
    return int(stats["n"])


def read_grade_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """Every loaded grade row (loads recorded in the state file only)."""
    state = _history_state(spark, history_dir)
    paths = [f"{history_dir}/data/load={i:08d}" for i in range(1, state["loads"] + 1)]
    schema = "grade_id bigint, student_id bigint, grade_value double, received_at timestamp_ntz"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def append_grade_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the survey into an append-only grades history and returns the history."""
    out_dir = out_dir or new_run_dir(spark, "append_grade_history")
    load_grade_history(spark, read_table(spark, data_dir, "survey_records"), out_dir)
    return read_grade_history(spark, out_dir)


# ---------------------------------------------------------------------------
# Change feed
# ---------------------------------------------------------------------------

STUDENT_FIELDS = ["stress_level", "gender", "grades"]


def current_student_rows(survey: DataFrame) -> DataFrame:
    """student_id, stress_level, gender, grades of each current survey row."""
    return current_rows(survey).select(
        F.col("Student_ID").alias("student_id"), F.col("Stress_Level").alias("stress_level"),
        F.col("Gender").alias("gender"), F.col("Grades").alias("grades"))


def apply_change_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges the record change feed into the current student rows as the next version.

    Repeated deliveries of a change_id change nothing; changes with an unknown op
    are quarantined. The new version is checked for a unique student_id before
    it replaces the old one. Applying a feed twice equals applying it once (the
    last insert or delete fixes each row, updates repeat their values), so a
    rerun into the same ``out_dir`` gives the same table.
    """
    out_dir = out_dir or new_run_dir(spark, "apply_change_feed")
    changes = read_table(spark, data_dir, "record_changes").withColumn("grades", nan_to_null("grades"))
    known = normalized_op().isin(*OPS)
    changes.where(~known).dropDuplicates(["change_id"]).withColumn("reason", F.lit("unknown op")) \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    start = read_current(spark, f"{out_dir}/students")
    if start is None:
        start = current_student_rows(read_table(spark, data_dir, "survey_records"))
    merged = merge_changes(start, changes.where(known), "student_id", STUDENT_FIELDS)
    path = publish_version(merged, f"{out_dir}/students",
                           check=lambda df: require_unique_key(df, "student_id", "students"))
    return spark.read.parquet(path)


INGEST_SURVEY_RECORDS_SQL = """
WITH s AS (
  SELECT Student_ID,
         CASE WHEN isnan(Study_Hours_Per_Day) THEN NULL ELSE Study_Hours_Per_Day END AS h1,
         CASE WHEN isnan(Extracurricular_Hours_Per_Day) THEN NULL ELSE Extracurricular_Hours_Per_Day END AS h2,
         CASE WHEN isnan(Sleep_Hours_Per_Day) THEN NULL ELSE Sleep_Hours_Per_Day END AS h3,
         CASE WHEN isnan(Social_Hours_Per_Day) THEN NULL ELSE Social_Hours_Per_Day END AS h4,
         CASE WHEN isnan(Physical_Activity_Hours_Per_Day) THEN NULL ELSE Physical_Activity_Hours_Per_Day END AS h5,
         Stress_Level, Gender, CASE WHEN isnan(Grades) THEN NULL ELSE Grades END AS g,
         Source_File, Received_At
  FROM survey_records
)
SELECT DISTINCT Student_ID AS student_id, h1 AS study_hours_per_day, h2 AS extracurricular_hours_per_day,
       h3 AS sleep_hours_per_day, h4 AS social_hours_per_day, h5 AS physical_activity_hours_per_day,
       Stress_Level AS stress_level, Gender AS gender, g AS grades, Source_File AS source_file,
       Received_At AS received_at
FROM s
WHERE Student_ID IS NOT NULL
  AND (h1 IS NULL OR h1 BETWEEN 0 AND 24) AND (h2 IS NULL OR h2 BETWEEN 0 AND 24)
  AND (h3 IS NULL OR h3 BETWEEN 0 AND 24) AND (h4 IS NULL OR h4 BETWEEN 0 AND 24)
  AND (h5 IS NULL OR h5 BETWEEN 0 AND 24) AND (g IS NULL OR g BETWEEN 0 AND 10)
"""


def _text_sql() -> str:
    def trimmed(c):
        return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

    def missing(c):
        return f"({c} IS NULL OR {trimmed(c)} = '' OR {c} = 'NA')"

    nums = [*schemas.HOURS_PER_DAY, "grades"]
    typed = [f"CASE WHEN {missing(c)} THEN NULL ELSE CAST({trimmed(c)} AS DOUBLE) END AS {c}" for c in nums]
    ok = [f"({missing(c)} OR regexp_full_match({trimmed(c)}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))"
          for c in nums]
    sid_ok = (f"(NOT {missing('student_id')} AND regexp_full_match({trimmed('student_id')}, "
              "'[+-]?[0-9]+(\\.0+)?'))")
    return ("SELECT file_name, line_no, CAST(regexp_extract(" + trimmed("student_id")
            + ", '^([+-]?[0-9]+)', 1) AS BIGINT) AS student_id, "
            + ", ".join(typed[:-1]) + ", "
            + f"CASE WHEN {missing('stress_level')} THEN NULL ELSE stress_level END AS stress_level, "
            + f"CASE WHEN {missing('gender')} THEN NULL ELSE gender END AS gender, " + typed[-1]
            + " FROM survey_text_rows WHERE " + sid_ok + " AND " + " AND ".join(ok) + "\n")


INGEST_SURVEY_TEXT_SQL = _text_sql()

APPEND_GRADE_HISTORY_SQL = """
WITH raw AS (SELECT DISTINCT * FROM survey_records WHERE Student_ID IS NOT NULL), s AS (
  SELECT Student_ID,
         CASE WHEN isnan(Study_Hours_Per_Day) THEN NULL ELSE Study_Hours_Per_Day END AS h1,
         CASE WHEN isnan(Extracurricular_Hours_Per_Day) THEN NULL ELSE Extracurricular_Hours_Per_Day END AS h2,
         CASE WHEN isnan(Sleep_Hours_Per_Day) THEN NULL ELSE Sleep_Hours_Per_Day END AS h3,
         CASE WHEN isnan(Social_Hours_Per_Day) THEN NULL ELSE Social_Hours_Per_Day END AS h4,
         CASE WHEN isnan(Physical_Activity_Hours_Per_Day) THEN NULL ELSE Physical_Activity_Hours_Per_Day END AS h5,
         Stress_Level, Gender, CASE WHEN isnan(Grades) THEN NULL ELSE Grades END AS g,
         Source_File, Received_At
  FROM raw
)
SELECT row_number() OVER (ORDER BY Received_At NULLS FIRST, Source_File NULLS FIRST, Student_ID NULLS FIRST,
                          h1 NULLS FIRST, h2 NULLS FIRST, h3 NULLS FIRST, h4 NULLS FIRST, h5 NULLS FIRST,
                          Stress_Level NULLS FIRST, Gender NULLS FIRST, g NULLS FIRST) AS grade_id,
       Student_ID AS student_id, g AS grade_value, Received_At AS received_at
FROM s
"""

APPLY_CHANGE_FEED_SQL = CURRENT_ROWS_CTE + """, ch AS (
  SELECT DISTINCT change_id, changed_at, lower(trim(op)) AS op, student_id, stress_level, gender,
         CASE WHEN isnan(grades) THEN NULL ELSE grades END AS grades
  FROM record_changes
), ev AS (
  SELECT Student_ID AS student_id, 0 AS stage, CAST(NULL AS TIMESTAMP) AS ts, CAST(NULL AS BIGINT) AS cid,
         'insert' AS op, Stress_Level AS stress_level, Gender AS gender, Grades AS grades
  FROM current_rows
  UNION ALL
  SELECT student_id, 1, changed_at, change_id, op, stress_level, gender, grades
  FROM ch WHERE op IN ('insert', 'update', 'delete')
), base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY stage DESC, ts DESC, cid DESC) AS rn
    FROM ev WHERE op IN ('insert', 'delete')) WHERE rn = 1
), later AS (
  SELECT e.* FROM ev e JOIN base b ON e.student_id = b.student_id
  WHERE e.op = 'update' AND (e.stage > b.stage OR e.ts > b.ts OR (e.ts = b.ts AND e.cid > b.cid))
), last_values AS (
  SELECT student_id,
         arg_max(stress_level, (ts, cid)) FILTER (WHERE stress_level IS NOT NULL) AS stress_level,
         arg_max(gender, (ts, cid)) FILTER (WHERE gender IS NOT NULL) AS gender,
         arg_max(grades, (ts, cid)) FILTER (WHERE grades IS NOT NULL) AS grades
  FROM later GROUP BY student_id
)
SELECT b.student_id, COALESCE(l.stress_level, b.stress_level) AS stress_level,
       COALESCE(l.gender, b.gender) AS gender, COALESCE(l.grades, b.grades) AS grades
FROM base b LEFT JOIN last_values l ON l.student_id = b.student_id
WHERE b.op <> 'delete'
"""

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "ingest_survey_records",
    "ingest_survey_text",
    "append_grade_history",
    "apply_change_feed",
)
