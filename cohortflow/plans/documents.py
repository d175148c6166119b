"""Jobs over the stored student documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.functions import is_true
from cohortflow.operators.latest import latest_by
from cohortflow.plans.survey_sql import CURRENT_ROWS_CTE
from cohortflow.session import new_run_dir
from cohortflow.sources.documents import (
    TYPED_COLUMNS,
    TYPED_DOCUMENT,
    parse_documents,
    quarantined_documents,
    read_documents,
    typed_documents,
)
from cohortflow.sources.json_fields import field_counts
from cohortflow.sources.store import publish_version, read_json_lines, write_json_lines, write_text_file
from cohortflow.sources.survey import read_current_rows
from cohortflow.sources.tables import read_table


def document_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that occurs in the stored documents, with its types and how many documents have it.

    ``share`` is that number over all valid documents. It shows what a declared field list would miss.
    """
    counts = field_counts(read_table(spark, data_dir, "student_docs")).checkpoint()
    valid = counts.where("field IS NULL").agg(F.max("n_docs")).first()[0]
    return counts.where("field IS NOT NULL").withColumn("share", F.col("n_docs") / F.lit(valid))


def load_student_docs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses stored documents into typed rows; malformed ones go to a quarantine table."""
    out_dir = out_dir or new_run_dir(spark, "load_student_docs")
    parsed = parse_documents(read_table(spark, data_dir, "student_docs")).checkpoint(eager=True)
    quarantined_documents(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    typed_documents(parsed).write.mode("overwrite").parquet(f"{out_dir}/documents")
    return spark.read.schema(TYPED_DOCUMENT).parquet(f"{out_dir}/documents")


def scholarship_cohort(spark: SparkSession, data_dir: str,
                       min_grade: float = schemas.SCHOLARSHIP_MIN_GRADE) -> DataFrame:
    """Documents of students with grades of at least ``min_grade``."""
    docs = read_documents(spark, data_dir)
    return docs.where(F.col("grades") >= F.lit(min_grade)).select("doc_id", "student_id", "grades")


def counseling_cohort(spark: SparkSession, data_dir: str,
                      levels: tuple[str, ...] = schemas.COUNSELING_LEVELS) -> DataFrame:
    """Documents whose stress level is exactly one of ``levels``."""
    docs = read_documents(spark, data_dir)
    return docs.where(F.col("stress_level").isin(*levels)).select("doc_id", "student_id", "stress_level")


def sports_cohort(spark: SparkSession, data_dir: str,
                  min_hours: float = schemas.SPORTS_MIN_HOURS) -> DataFrame:
    """Documents with at least ``min_hours`` of physical activity a day."""
    docs = read_documents(spark, data_dir)
    return (docs.where(F.col("physical_activity_hours_per_day") >= F.lit(min_hours))
            .select("doc_id", "student_id", "physical_activity_hours_per_day"))


def purge_low_grades(docs: DataFrame, max_grade: float = schemas.PURGE_MAX_GRADE) -> DataFrame:
    """Removes documents with grades <= ``max_grade``; NULL grades stay."""
    return docs.where(~is_true(F.col("grades") <= F.lit(max_grade)))


def purge_low_grade_docs(spark: SparkSession, data_dir: str,
                         max_grade: float = schemas.PURGE_MAX_GRADE,
                         out_dir: str | None = None) -> DataFrame:
    """Rewrites the document collection without low-grade documents.

    The purged collection is written as JSON Lines to a new folder, then made
    current; the counts before and after go to ``counts``.
    """
    out_dir = out_dir or new_run_dir(spark, "purge_low_grade_docs")
    docs = read_documents(spark, data_dir).checkpoint(eager=True)
    write_json_lines(docs, f"{out_dir}/collection/v-loaded")
    loaded = read_json_lines(spark, f"{out_dir}/collection/v-loaded", TYPED_DOCUMENT)
    write_text_file(spark, f"{out_dir}/collection/_current", f"{out_dir}/collection/v-loaded")
    purged_path = write_json_lines(purge_low_grades(loaded, max_grade), f"{out_dir}/collection/v-purged")
    write_text_file(spark, f"{out_dir}/collection/_current", purged_path)
    purged = read_json_lines(spark, purged_path, TYPED_DOCUMENT)
    counts = (loaded.agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit("before"))
              .unionByName(purged.agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit("after"))))
    publish_version(counts, f"{out_dir}/counts")
    return purged.select(*TYPED_COLUMNS)


def latest_document_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's most recently stored document (greatest stored_at, then doc_id)."""
    docs = read_documents(spark, data_dir).where(F.col("student_id").isNotNull())
    return latest_by(docs, ["student_id"], ["stored_at", "doc_id"], TYPED_COLUMNS)


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies stored under two or more doc_ids: the smallest id and the count.

    Bodies are grouped by their SHA-256 digest, so the shuffle carries 32-byte
    keys instead of bodies of many kilobytes; equal digests mean equal text.
    """
    docs = read_table(spark, data_dir, "student_docs")
    return (docs.groupBy(F.sha2("body", 256).alias("digest"))
            .agg(F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("n_docs"))
            .where(F.col("n_docs") >= 2).select("first_doc_id", "n_docs"))


def document_survey_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student on either side: survey presence, document count, and grade agreement."""
    docs = read_documents(spark, data_dir).where(F.col("student_id").isNotNull())
    per_student = docs.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.max(F.struct("stored_at", "doc_id", "grades")).getField("grades").alias("doc_grades"))
    survey = read_current_rows(spark, data_dir).select(
        F.col("Student_ID").alias("student_id"), F.col("Grades").alias("survey_grades"),
        F.lit(True).alias("in_survey"))
    joined = survey.join(per_student, "student_id", "full")
    return joined.select(
        "student_id", F.coalesce("in_survey", F.lit(False)).alias("in_survey"),
        F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"), "survey_grades", "doc_grades",
        (F.col("survey_grades") == F.col("doc_grades")).alias("grades_match"))


_DOCS_SQL = """docs_raw AS (
  SELECT doc_id, stored_at, json_valid(body) AND json_type(body) = 'OBJECT' AS is_object,
         json_extract_string(body, '$.student_id') AS sid_text,
         TRY_CAST(json_extract_string(body, '$.student_id') AS DECIMAL(38, 6)) AS sid_dec,
         TRY_CAST(json_extract_string(body, '$.study_hours_per_day') AS DOUBLE) AS study_hours_per_day,
         TRY_CAST(json_extract_string(body, '$.extracurricular_hours_per_day') AS DOUBLE)
             AS extracurricular_hours_per_day,
         TRY_CAST(json_extract_string(body, '$.sleep_hours_per_day') AS DOUBLE) AS sleep_hours_per_day,
         TRY_CAST(json_extract_string(body, '$.social_hours_per_day') AS DOUBLE) AS social_hours_per_day,
         TRY_CAST(json_extract_string(body, '$.physical_activity_hours_per_day') AS DOUBLE)
             AS physical_activity_hours_per_day,
         json_extract_string(body, '$.stress_level') AS stress_level,
         json_extract_string(body, '$.gender') AS gender,
         TRY_CAST(json_extract_string(body, '$.grades') AS DOUBLE) AS grades
  FROM student_docs
), docs AS (
  SELECT doc_id, CAST(sid_dec AS BIGINT) AS student_id, study_hours_per_day,
         extracurricular_hours_per_day, sleep_hours_per_day, social_hours_per_day,
         physical_activity_hours_per_day, stress_level, gender, grades, stored_at
  FROM docs_raw WHERE is_object AND sid_dec IS NOT NULL AND sid_dec = floor(sid_dec)
)"""

LOAD_STUDENT_DOCS_SQL = "WITH " + _DOCS_SQL + "\nSELECT * FROM docs\n"
SCHOLARSHIP_COHORT_SQL = "WITH " + _DOCS_SQL + "\nSELECT doc_id, student_id, grades FROM docs WHERE grades >= 7\n"
COUNSELING_COHORT_SQL = "WITH " + _DOCS_SQL + """
SELECT doc_id, student_id, stress_level FROM docs WHERE stress_level IN ('Moderate', 'High')
"""
SPORTS_COHORT_SQL = "WITH " + _DOCS_SQL + """
SELECT doc_id, student_id, physical_activity_hours_per_day FROM docs
WHERE physical_activity_hours_per_day >= 5
"""
PURGE_LOW_GRADE_DOCS_SQL = "WITH " + _DOCS_SQL + "\nSELECT * FROM docs WHERE grades IS NULL OR grades > 2\n"
LATEST_DOCUMENT_PER_STUDENT_SQL = "WITH " + _DOCS_SQL + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY stored_at DESC, doc_id DESC) AS rn
  FROM docs WHERE student_id IS NOT NULL) WHERE rn = 1
"""
REPEATED_DOCUMENTS_SQL = """
SELECT MIN(doc_id) AS first_doc_id, COUNT(*) AS n_docs FROM student_docs GROUP BY body HAVING COUNT(*) >= 2
"""
DOCUMENT_SURVEY_RECONCILE_SQL = CURRENT_ROWS_CTE + ", " + _DOCS_SQL + """, per_student AS (
  SELECT student_id, COUNT(*) AS n_docs,
         arg_max(grades, (stored_at, doc_id)) AS doc_grades
  FROM docs GROUP BY student_id
)
SELECT COALESCE(c.Student_ID, p.student_id) AS student_id, c.Student_ID IS NOT NULL AS in_survey,
       COALESCE(p.n_docs, 0) AS n_docs, c.Grades AS survey_grades, p.doc_grades,
       c.Grades = p.doc_grades AS grades_match
FROM current_rows c FULL OUTER JOIN per_student p ON p.student_id = c.Student_ID
"""

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "document_field_report",
    "load_student_docs",
    "scholarship_cohort",
    "counseling_cohort",
    "sports_cohort",
    "purge_low_grade_docs",
    "latest_document_per_student",
    "repeated_documents",
    "document_survey_reconcile",
)
