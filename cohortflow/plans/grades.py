"""Jobs over the course grade reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.functions import exact_mean, exact_sum, nan_to_null
from cohortflow.plans.survey_sql import CURRENT_ROWS_CTE, exact_avg_sql
from cohortflow.operators.positions import with_position
from cohortflow.operators.ranks import value_ranks
from cohortflow.sources.survey import read_current_rows
from cohortflow.sources.tables import read_table


def valid_grade(c: str | Column = "grade_value") -> Column:
    """The grade if it is a number on the ten-point scale, else NULL."""
    g = F.col(c) if isinstance(c, str) else c
    low, high = schemas.GRADE_SCALE
    return F.when(~F.isnan(g) & (g >= low) & (g <= high), g)


def term_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student and term: distinct reports, invalid ones, and valid-grade statistics.

    Repeated deliveries of a report are folded by a first aggregation on
    (student, term, report); the second sees one row per report.
    """
    reports = read_table(spark, data_dir, "grade_reports").where(F.col("student_id").isNotNull())
    per_report = (reports.groupBy("student_id", "term", "report_id")
                  .agg(F.max(valid_grade()).alias("g")))
    return per_report.groupBy("student_id", "term").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count(F.when(F.col("g").isNull(), 1)).alias("n_invalid"),
        exact_mean("g").alias("avg_grade"), F.min("g").alias("min_grade"),
        F.max("g").alias("max_grade"))


# Order of the seasons within a year, for terms written '<year>-<season>'.
SEASON_ORDER = {"spring": 1, "summer": 2, "fall": 3}


def term_rank(term: Column) -> Column:
    """A sortable number for '<year>-<season>' terms; NULL for other texts."""
    year = F.regexp_extract(term, r"^([0-9]{4})-", 1)
    season = F.regexp_extract(term, r"^[0-9]{4}-([a-z]+)$", 1)
    season_rank = F.create_map(*[x for k, v in SEASON_ORDER.items() for x in (F.lit(k), F.lit(v))])[season]
    return F.when((year != "") & season_rank.isNotNull(), year.cast("int") * 10 + season_rank)


def grade_trend_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student and term: mean valid grade and its change from the student's previous term.

    Built on the term summary (one row per student and term), so the window
    per student spans only that student's terms. Terms not written as
    '<year>-<season>' cannot be ordered: they stay, without a previous term.
    """
    terms = (term_grade_summary(spark, data_dir).where(F.col("avg_grade").isNotNull())
             .withColumn("term_order", term_rank(F.col("term"))))
    w = Window.partitionBy("student_id", F.col("term_order").isNull()).orderBy("term_order", "term")
    ordered = F.col("term_order").isNotNull()
    before = F.when(ordered, F.lag("avg_grade").over(w))
    return terms.select(
        "student_id", "term", "avg_grade", F.when(ordered, F.lag("term").over(w)).alias("previous_term"),
        before.alias("previous_avg_grade"), (F.col("avg_grade") - before).alias("change"))


def distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report_id (repeated deliveries are identical copies)."""
    return read_table(spark, data_dir, "grade_reports").dropDuplicates(["report_id"])


def assign_grade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free grade ids 1..n in report order (reported_at, then report_id)."""
    reports = distinct_reports(spark, data_dir).select(
        "report_id", "student_id", nan_to_null("grade_value").alias("grade_value"), "reported_at")
    numbered = with_position(reports, [F.col("reported_at").asc(), F.col("report_id").asc()], "grade_id")
    return numbered.select("grade_id", "report_id", "student_id", "grade_value")


def course_grade_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid report with its rank and percentile in its course, over all terms.

    The best grade of a course has rank 1 and percentile 100, and equal grades share both.
    """
    reports = distinct_reports(spark, data_dir).withColumn("_grade", valid_grade()).where(
        F.col("_grade").isNotNull()).drop("_grade", "reported_at").checkpoint()
    ranks = value_ranks(reports, "course_code", "grade_value").select(
        F.col("course_code").alias("_course"), F.col("grade_value").alias("_grade"), "n_group", "n_above")
    ranked = reports.join(ranks, F.col("course_code").eqNullSafe(F.col("_course")) & (F.col("grade_value") == F.col("_grade")))
    return ranked.select("report_id", "student_id", "course_code", "term", "grade_value", F.col("n_group").alias("n_reports"),
                         (F.col("n_above") + 1).alias("course_rank"),
                         (100 * (F.col("n_group") - F.col("n_above")) / F.col("n_group")).alias("percentile"))


CUBE = ("gender", "stress_level", "term")


def grade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean course grades by gender, stress level and term, with every subtotal and the grand total.

    ``by_gender``, ``by_stress`` and ``by_term`` say what a row is grouped by, so a subtotal differs
    from a missing label. Reports are added up per student and term first, so the eight groupings
    work on few rows; those of students without a survey form are left out.
    """
    reports = distinct_reports(spark, data_dir).withColumn("grade", valid_grade()).where("grade IS NOT NULL")
    sums = reports.groupBy("student_id", "term").agg(F.count(F.lit(1)).alias("n"), exact_sum("grade").alias("total"))
    people = read_current_rows(spark, data_dir).select(
        F.col("Student_ID").alias("student_id"), F.col("Gender").alias("gender"), F.col("Stress_Level").alias("stress_level"))
    by = [(F.grouping(c) == 0).alias(name) for c, name in zip(CUBE, ("by_gender", "by_stress", "by_term"), strict=True)]
    cube = sums.join(people, "student_id").cube(*CUBE).agg(
        *by, F.count_distinct("student_id").alias("n_students"), F.sum("n").alias("n_reports"),
        (exact_sum("total") / F.sum("n")).alias("avg_grade"))
    return cube.where("n_reports > 0").select("by_gender", "by_stress", "by_term", *CUBE, "n_students", "n_reports", "avg_grade")


TERM_GRADE_SUMMARY_SQL = """
WITH r AS (
  SELECT DISTINCT report_id, student_id, term,
         CASE WHEN NOT isnan(grade_value) AND grade_value BETWEEN 0 AND 10 THEN grade_value END AS g
  FROM grade_reports WHERE student_id IS NOT NULL
)
SELECT student_id, term, COUNT(*) AS n_reports, COUNT(*) - COUNT(g) AS n_invalid,
       """ + exact_avg_sql("g") + """ AS avg_grade, MIN(g) AS min_grade, MAX(g) AS max_grade
FROM r GROUP BY student_id, term
"""

ASSIGN_GRADE_IDS_SQL = """
WITH r AS (SELECT DISTINCT report_id, student_id, grade_value, reported_at FROM grade_reports)
SELECT row_number() OVER (ORDER BY reported_at, report_id) AS grade_id, report_id, student_id,
       CASE WHEN isnan(grade_value) THEN NULL ELSE grade_value END AS grade_value
FROM r
"""

GRADE_TREND_BY_TERM_SQL = """
WITH r AS (
  SELECT DISTINCT report_id, student_id, term,
         CASE WHEN NOT isnan(grade_value) AND grade_value BETWEEN 0 AND 10 THEN grade_value END AS g
  FROM grade_reports WHERE student_id IS NOT NULL
), t AS (
  SELECT student_id, term, """ + exact_avg_sql("g") + """ AS avg_grade,
         TRY_CAST(regexp_extract(term, '^([0-9]{4})-', 1) AS INTEGER) * 10
           + CASE regexp_extract(term, '^[0-9]{4}-([a-z]+)$', 1)
               WHEN 'spring' THEN 1 WHEN 'summer' THEN 2 WHEN 'fall' THEN 3 END AS term_order
  FROM r GROUP BY student_id, term HAVING COUNT(g) > 0
)
SELECT student_id, term, avg_grade,
       lag(term) OVER w AS previous_term, lag(avg_grade) OVER w AS previous_avg_grade,
       avg_grade - lag(avg_grade) OVER w AS change
FROM t WHERE term_order IS NOT NULL
WINDOW w AS (PARTITION BY student_id ORDER BY term_order)
UNION ALL
SELECT student_id, term, avg_grade, NULL, NULL, NULL FROM t WHERE term_order IS NULL
"""

_VALID_REPORTS = """r AS (
  SELECT DISTINCT report_id, student_id, course_code, term, grade_value FROM grade_reports
  WHERE NOT isnan(grade_value) AND grade_value BETWEEN 0 AND 10
)"""

COURSE_GRADE_RANKS_SQL = "WITH " + _VALID_REPORTS + """
SELECT *, COUNT(*) OVER (PARTITION BY course_code) AS n_reports,
       rank() OVER (PARTITION BY course_code ORDER BY grade_value DESC) AS course_rank,
       100 * cume_dist() OVER (PARTITION BY course_code ORDER BY grade_value) AS percentile
FROM r
"""

GRADE_CUBE_SQL = CURRENT_ROWS_CTE + ", " + _VALID_REPORTS + """
SELECT GROUPING(gender) = 0 AS by_gender, GROUPING(stress_level) = 0 AS by_stress, GROUPING(term) = 0 AS by_term,
       gender, stress_level, term, COUNT(DISTINCT student_id) AS n_students, COUNT(*) AS n_reports,
       """ + exact_avg_sql("grade_value") + """ AS avg_grade
FROM (SELECT r.*, c.Gender AS gender, c.Stress_Level AS stress_level FROM r JOIN current_rows c ON r.student_id = c.Student_ID)
GROUP BY CUBE (gender, stress_level, term)
"""

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "course_grade_ranks",
    "grade_cube",
    "term_grade_summary",
    "assign_grade_ids",
    "grade_trend_by_term",
)
