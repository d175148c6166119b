"""Relational jobs: split survey rows into keyed tables, change them, query them.

The survey's current rows become four tables -- genders, students, grades and
daily_activities -- with first-seen gender ids and gap-free surrogate ids in
load order. The students table then takes a fixed list of changes, and the
join and grouped queries run over the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.functions import exact_mean, exact_sum, nan_to_null
from cohortflow.operators.integrity import key_violations, orphans, require_unique_key
from cohortflow.operators.joins import skew_safe_join
from cohortflow.operators.latest import first_seen
from cohortflow.operators.mutations import delete_where, replace_by_key, update_where
from cohortflow.operators.positions import with_position
from cohortflow.plans.survey_sql import CURRENT_ROWS_CTE, RELATIONAL_CTES, exact_avg_sql, exact_sum_sql
from cohortflow.session import new_run_dir
from cohortflow.sources.store import publish_version, read_current
from cohortflow.sources.survey import current_rows, load_order, read_current_rows
from cohortflow.sources.tables import read_table


def gender_dimension(current: DataFrame) -> DataFrame:
    """Distinct Gender values (NULL included) numbered 1..k by first row in load order."""
    first = first_seen(current, ["Gender"], ["Received_At", "Source_File", "Student_ID"])
    numbered = with_position(first, [F.col("first_seen")], "gender_id")
    return numbered.select("gender_id", F.col("Gender").alias("gender_name"))


class Normalized:
    """The split of the current survey rows into keyed tables.

    Everything is computed on first use. The current rows are materialized
    once (checkpoint) when the gender dimension is first needed, because the
    dimension and the joins that use it both read them. ``grades`` and
    ``daily_activities`` carry gap-free ids in load order, computed (one range
    sort and a checkpoint) only when asked for.
    """

    def __init__(self, current: DataFrame):
        self._current = current
        self._frozen = None
        self._genders = None
        self._positioned = None

    def _materialized(self) -> DataFrame:
        if self._frozen is None:
            self._frozen = self._current.checkpoint(eager=True)
        return self._frozen

    @property
    def genders(self) -> DataFrame:
        """gender_id, gender_name."""
        if self._genders is None:
            self._genders = gender_dimension(self._materialized())
        return self._genders

    @property
    def _joined(self) -> DataFrame:
        current, genders = self._materialized(), self.genders
        return current.join(genders, current["Gender"].eqNullSafe(genders["gender_name"]))

    @property
    def cleaned(self) -> DataFrame:
        """The nine survey values under lower-case names, plus gender_id."""
        return self._joined.select(*[F.col(c).alias(c.lower()) for c in schemas.SURVEY_VALUES], "gender_id")

    @property
    def students(self) -> DataFrame:
        return self.cleaned.select("student_id", "gender_id", "stress_level")

    def student_levels(self) -> DataFrame:
        """student_id and stress_level only; needs no gender dimension."""
        return self._current.select(F.col("Student_ID").alias("student_id"),
                                    F.col("Stress_Level").alias("stress_level"))

    def positioned(self) -> DataFrame:
        """Cleaned rows (lower-case names) with ``load_pos``, checkpointed once."""
        if self._positioned is None:
            ordered = with_position(self._joined, load_order(self._joined), "load_pos")
            self._positioned = ordered.select(
                *[F.col(c).alias(c.lower()) for c in schemas.SURVEY_VALUES], "gender_id", "load_pos")
        return self._positioned

    @property
    def grades(self) -> DataFrame:
        """grade_id, student_id, grade_value: one row per current student."""
        return self.positioned().select(F.col("load_pos").alias("grade_id"), "student_id",
                                        F.col("grades").alias("grade_value"))

    @property
    def daily_activities(self) -> DataFrame:
        """activity_id, student_id and the five hour columns, one row per current student."""
        return self.positioned().select(
            F.col("load_pos").alias("activity_id"), "student_id",
            *[F.col(src).alias(dst) for src, dst in zip(schemas.HOURS_PER_DAY, schemas.ACTIVITY_HOURS)])

    def activities_without_ids(self) -> DataFrame:
        return self.cleaned.select(
            "student_id", *[F.col(src).alias(dst)
                            for src, dst in zip(schemas.HOURS_PER_DAY, schemas.ACTIVITY_HOURS)])

    def grades_without_ids(self) -> DataFrame:
        return self.cleaned.select("student_id", F.col("grades").alias("grade_value"))


def normalize(current: DataFrame) -> Normalized:
    """Splits current survey rows (original column names) into the keyed tables."""
    return Normalized(current)


# The fixed change list: student 1 becomes 'Medium'; 2001 is replaced, then deleted.
CRUD_UPDATE_ID = 1
CRUD_UPDATE_STRESS = "Medium"
CRUD_REPLACE_ROW = (2001, 2, "Medium")


def apply_changes(students: DataFrame) -> DataFrame:
    """Applies the fixed change list to a students table, folded into one plan.

    Columns beyond student_id, gender_id and stress_level stay with their rows.
    """
    spark = students.sparkSession
    sid = F.col("student_id")
    updated = update_where(students, sid == CRUD_UPDATE_ID, {"stress_level": CRUD_UPDATE_STRESS})
    sid_value, gid_value, level = CRUD_REPLACE_ROW
    row = spark.range(1).select(F.lit(sid_value).cast("long").alias("student_id"),
                                F.lit(gid_value).cast("long").alias("gender_id"),
                                F.lit(level).alias("stress_level"))
    row = row.withColumns({f.name: F.lit(None).cast(f.dataType) for f in students.schema if f.name not in row.columns})
    replaced = replace_by_key(updated, F.broadcast(row.select(*students.columns)), ["student_id"])
    return delete_where(replaced, sid == CRUD_REPLACE_ROW[0])


def _require_student_key(df: DataFrame) -> None:
    require_unique_key(df, "student_id", "students")


def normalize_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes genders, students, grades and daily_activities; returns the cleaned rows.

    Rows without a Student_ID go to a quarantine folder. The students table is
    checked for a unique, non-NULL key before it becomes current; child rows
    without a student are reported in ``orphans``. A rerun into the same
    ``out_dir`` publishes new versions rather than adding rows.
    """
    out_dir = out_dir or new_run_dir(spark, "normalize_tables")
    survey = read_table(spark, data_dir, "survey_records")
    (survey.where(F.col("Student_ID").isNull())
     .withColumn("reason", F.lit("Student_ID is NULL"))
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    norm = normalize(current_rows(survey))
    positioned = norm.positioned()
    publish_version(norm.genders, f"{out_dir}/genders")
    publish_version(positioned.select("student_id", "gender_id", "stress_level"),
                    f"{out_dir}/students", check=_require_student_key)
    publish_version(norm.grades, f"{out_dir}/grades")
    publish_version(norm.daily_activities, f"{out_dir}/daily_activities")
    cleaned_path = publish_version(positioned, f"{out_dir}/cleaned")
    students = read_current(spark, f"{out_dir}/students")
    report = (orphans(read_current(spark, f"{out_dir}/grades"), students, "student_id")
              .withColumn("child_table", F.lit("grades"))
              .unionByName(orphans(read_current(spark, f"{out_dir}/daily_activities"), students,
                                   "student_id").withColumn("child_table", F.lit("daily_activities"))))
    report.write.mode("overwrite").parquet(f"{out_dir}/orphans")
    return spark.read.parquet(cleaned_path).drop("load_pos")


def apply_crud_sequence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalizes, applies the fixed change list, and publishes the new students table.

    The changed table is written to a new version folder and checked for a
    unique, non-NULL student_id before it replaces the old one; running the
    job twice gives the same table.
    """
    out_dir = out_dir or new_run_dir(spark, "apply_crud_sequence")
    normalize_tables(spark, data_dir, out_dir)
    students = read_current(spark, f"{out_dir}/students")
    path = publish_version(apply_changes(students), f"{out_dir}/students", check=_require_student_key)
    return spark.read.parquet(path)


def changed_students(spark: SparkSession, data_dir: str) -> tuple[Normalized, DataFrame]:
    """The normalized tables and the students table after the change list (lazy)."""
    norm = normalize(read_current_rows(spark, data_dir))
    return norm, apply_changes(norm.students)


def changed_levels(norm: Normalized) -> DataFrame:
    """student_id and stress_level after the fixed change list, without gender ids.

    The change list never reads gender_id, so a placeholder stands in for it
    and the gender dimension is not built.
    """
    levels = norm.student_levels().select("student_id", F.lit(None).cast("long").alias("gender_id"),
                                          "stress_level")
    return apply_changes(levels).select("student_id", "stress_level")


def build_gender_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gender values numbered in order of first appearance."""
    return gender_dimension(read_current_rows(spark, data_dir))


def lookup_student(spark: SparkSession, data_dir: str, student_id: int = 1) -> DataFrame:
    """The current survey row of one student, or no row for an unknown id."""
    current = read_current_rows(spark, data_dir).where(F.col("Student_ID") == F.lit(student_id))
    return current.select(*[F.col(c).alias(c.lower()) for c in schemas.SURVEY_VALUES])


def _activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_log").withColumns(
        {c: nan_to_null(c) for c in schemas.ACTIVITY_HOURS})


def study_hours_above(activity: DataFrame, threshold: float = schemas.STUDY_HOURS_FILTER) -> DataFrame:
    """Entries with study_hours strictly above ``threshold``; NULL and NaN fail."""
    hours = F.col("study_hours")
    return activity.where((hours > F.lit(threshold)) & ~F.isnan(hours))


def filter_study_hours(spark: SparkSession, data_dir: str,
                       threshold: float = schemas.STUDY_HOURS_FILTER) -> DataFrame:
    """Activity entries with more than ``threshold`` study hours, all columns."""
    return study_hours_above(read_table(spark, data_dir, "activity_log"), threshold)


def join_study_hours(spark: SparkSession, data_dir: str,
                     threshold: float = schemas.STUDY_HOURS_FILTER) -> DataFrame:
    """Students joined to their activity entries with more than ``threshold`` study hours.

    One row per entry, so the join cannot aggregate first; a student whose
    device re-sends heavily is split across tasks by ``skew_safe_join``.
    """
    students = changed_levels(normalize(read_current_rows(spark, data_dir)))
    entries = study_hours_above(read_table(spark, data_dir, "activity_log"), threshold)
    joined = skew_safe_join(entries.select("entry_id", "student_id", "study_hours"),
                            students.select("student_id", "stress_level"), "student_id")
    return joined.select("student_id", "study_hours", "stress_level")


def join_student_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students x activities x genders, left-joined to grades, before grouping."""
    norm, students = changed_students(spark, data_dir)
    return (students.join(norm.activities_without_ids().select("student_id", "study_hours"), "student_id")
            .join(norm.genders, "gender_id")
            .join(norm.grades_without_ids(), "student_id", "left")
            .select("student_id", "gender_name", "stress_level", "study_hours", "grade_value"))


def _summary(spark: SparkSession, data_dir: str, fan_out: bool) -> DataFrame:
    current = read_current_rows(spark, data_dir)
    named = apply_changes(current.select(
        F.col("Student_ID").alias("student_id"), F.lit(None).cast("long").alias("gender_id"),
        F.col("Stress_Level").alias("stress_level"), F.col("Gender").alias("gender_name")))
    acts = (_activity_log(spark, data_dir).groupBy("student_id")
            .agg(exact_sum("study_hours").alias("study_sum")))
    grades = (read_table(spark, data_dir, "grade_reports")
              .where(F.col("student_id").isNotNull())
              .withColumn("grade_value", nan_to_null("grade_value"))
              .groupBy("student_id")
              .agg(F.count(F.lit(1)).alias("n_grades"), exact_mean("grade_value").alias("average_grade")))
    joined = named.join(acts, "student_id").join(grades, "student_id", "left")
    total = F.col("study_sum")
    if fan_out:
        total = F.when(F.col("n_grades") > 0, total * F.col("n_grades")).otherwise(total)
    return joined.select("student_id", "gender_name", "stress_level",
                         total.alias("total_study_hours"), "average_grade")


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: study hours summed over every activity x grade pairing, mean grade.

    Each child table is aggregated per student first and the pairing count is
    applied as a product, so the fan-out is never materialized.
    """
    return _summary(spark, data_dir, fan_out=True)


def student_summary_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: study hours and mean grade, each child table aggregated on its own."""
    return _summary(spark, data_dir, fan_out=False)


def sort_by_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student summary ranked by total study hours, highest first."""
    summary = student_summary(spark, data_dir)
    order = [F.col("total_study_hours").desc_nulls_last(), F.col("student_id").asc()]
    return with_position(summary, order, "position")


def check_student_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student_ID values that are NULL or on more than one survey row."""
    survey = read_table(spark, data_dir, "survey_records")
    return key_violations(survey, "Student_ID").select(
        F.col("Student_ID").alias("student_id"), "n_rows", "n_distinct")


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and grade rows whose student has no survey row, counted per id."""
    parents = read_table(spark, data_dir, "survey_records").select(
        F.col("Student_ID").alias("student_id"))
    out = None
    for table in ("activity_log", "grade_reports"):
        child = read_table(spark, data_dir, table).select("student_id")
        found = orphans(child, parents, "student_id").select(
            F.lit(table).alias("child_table"), "student_id", "n_rows")
        out = found if out is None else out.unionByName(found)
    return out


LOOKUP_STUDENT_SQL = CURRENT_ROWS_CTE + """
SELECT Student_ID AS student_id, Study_Hours_Per_Day AS study_hours_per_day,
       Extracurricular_Hours_Per_Day AS extracurricular_hours_per_day,
       Sleep_Hours_Per_Day AS sleep_hours_per_day, Social_Hours_Per_Day AS social_hours_per_day,
       Physical_Activity_Hours_Per_Day AS physical_activity_hours_per_day,
       Stress_Level AS stress_level, Gender AS gender, Grades AS grades
FROM current_rows WHERE Student_ID = 1
"""

BUILD_GENDER_DIMENSION_SQL = RELATIONAL_CTES + """
SELECT gender_id, gender_name FROM genders
"""

NORMALIZE_TABLES_SQL = RELATIONAL_CTES + """
SELECT student_id, study_hours_per_day, extracurricular_hours_per_day, sleep_hours_per_day,
       social_hours_per_day, physical_activity_hours_per_day, stress_level, gender, grades, gender_id
FROM cleaned
"""

APPLY_CRUD_SEQUENCE_SQL = RELATIONAL_CTES + """
SELECT student_id, gender_id, stress_level FROM students
"""

FILTER_STUDY_HOURS_SQL = """
SELECT * FROM activity_log WHERE study_hours > 5 AND NOT isnan(study_hours)
"""

JOIN_STUDY_HOURS_SQL = RELATIONAL_CTES + """
SELECT s.student_id, a.study_hours, s.stress_level
FROM students s JOIN activity_log a ON a.student_id = s.student_id
WHERE a.study_hours > 5 AND NOT isnan(a.study_hours)
"""

JOIN_STUDENT_STAR_SQL = RELATIONAL_CTES + """
SELECT s.student_id, g.gender_name, s.stress_level, c.study_hours_per_day AS study_hours,
       c.grades AS grade_value
FROM students s
JOIN cleaned c ON c.student_id = s.student_id
JOIN genders g ON g.gender_id = s.gender_id
"""

_SUMMARY_SQL = RELATIONAL_CTES + """, acts AS (
  SELECT student_id, """ + exact_sum_sql("CASE WHEN isnan(study_hours) THEN NULL ELSE study_hours END") + """ AS s
  FROM activity_log GROUP BY student_id
), grs AS (
  SELECT student_id, COUNT(*) AS g,
         """ + exact_avg_sql("CASE WHEN isnan(grade_value) THEN NULL ELSE grade_value END") + """ AS a
  FROM grade_reports WHERE student_id IS NOT NULL GROUP BY student_id
), summary AS (
  SELECT s.student_id, gd.gender_name, s.stress_level,
         {total} AS total_study_hours, gr.a AS average_grade
  FROM students s JOIN genders gd ON gd.gender_id = s.gender_id
  JOIN acts a ON a.student_id = s.student_id
  LEFT JOIN grs gr ON gr.student_id = s.student_id
)"""

STUDENT_SUMMARY_SQL = _SUMMARY_SQL.format(
    total="CASE WHEN gr.g > 0 THEN a.s * gr.g ELSE a.s END") + "\nSELECT * FROM summary\n"

STUDENT_SUMMARY_PER_TABLE_SQL = _SUMMARY_SQL.format(total="a.s") + "\nSELECT * FROM summary\n"

SORT_BY_AGGREGATE_SQL = _SUMMARY_SQL.format(
    total="CASE WHEN gr.g > 0 THEN a.s * gr.g ELSE a.s END") + """
SELECT *, row_number() OVER (ORDER BY total_study_hours DESC NULLS LAST, student_id) AS position
FROM summary
"""

CHECK_STUDENT_KEYS_SQL = """
WITH d AS (SELECT *, COUNT(*) AS n FROM survey_records GROUP BY ALL)
SELECT Student_ID AS student_id, SUM(n) AS n_rows, COUNT(*) AS n_distinct
FROM d GROUP BY Student_ID HAVING Student_ID IS NULL OR SUM(n) > 1
"""

CHECK_ORPHANS_SQL = """
WITH parents AS (SELECT DISTINCT Student_ID AS student_id FROM survey_records WHERE Student_ID IS NOT NULL)
SELECT 'activity_log' AS child_table, student_id, COUNT(*) AS n_rows FROM activity_log
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM parents) GROUP BY student_id
UNION ALL
SELECT 'grade_reports', student_id, COUNT(*) FROM grade_reports
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM parents) GROUP BY student_id
"""

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "normalize_tables",
    "apply_crud_sequence",
    "build_gender_dimension",
    "lookup_student",
    "filter_study_hours",
    "join_study_hours",
    "join_student_star",
    "student_summary",
    "student_summary_per_table",
    "sort_by_aggregate",
    "check_student_keys",
    "check_orphans",
)
