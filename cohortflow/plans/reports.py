"""Reports over the current survey rows and the raw survey input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.functions import exact_mean, exact_sum, is_true
from cohortflow.operators.ranks import exact_median, value_ranks
from cohortflow.plans.survey_sql import CURRENT_ROWS_CTE, exact_avg_sql
from cohortflow.session import new_run_dir
from cohortflow.sources.store import read_csv, write_csv
from cohortflow.sources.survey import read_current_rows
from cohortflow.sources.tables import read_table


def cohort_flags(current: DataFrame) -> dict[str, Column]:
    """The three cohort tests on a current row; NULL values pass none."""
    return {
        "scholarship": is_true(F.col("Grades") >= F.lit(schemas.SCHOLARSHIP_MIN_GRADE)),
        "counseling": is_true(F.col("Stress_Level").isin(*schemas.COUNSELING_LEVELS)),
        "sports": is_true(F.col("Physical_Activity_Hours_Per_Day") >= F.lit(schemas.SPORTS_MIN_HOURS)),
    }


def cohort_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current students per combination of scholarship, counseling and sports membership."""
    current = read_current_rows(spark, data_dir)
    return (current.select(*[c.alias(n) for n, c in cohort_flags(current).items()])
            .groupBy("scholarship", "counseling", "sports")
            .agg(F.count(F.lit(1)).alias("n_students")))


def gender_stress_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current students per raw (gender, stress level) pair, NULL its own value."""
    return (read_current_rows(spark, data_dir)
            .groupBy(F.col("Gender").alias("gender"), F.col("Stress_Level").alias("stress_level"))
            .agg(F.count(F.lit(1)).alias("n_students")))


def survey_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey column: rows, NULLs, NaNs and values outside the valid scale.

    One pass over the input: every count is a conditional aggregate, and the
    single result row is turned into one row per column.
    """
    survey = read_table(spark, data_dir, "survey_records")
    scales = {c: schemas.HOURS_SCALE for c in schemas.SURVEY_HOURS}
    scales["Grades"] = schemas.GRADE_SCALE
    zero = F.lit(0).cast("long")
    rows = []
    for name in schemas.SURVEY_VALUES:
        c = F.col(name)
        n_null = F.count(F.when(c.isNull(), 1))
        if name in schemas.SURVEY_DOUBLES:
            n_nan = F.count(F.when(F.isnan(c), 1))
            low, high = scales[name]
            n_out = F.count(F.when(~F.isnan(c) & ((c < low) | (c > high)), 1))
        else:
            n_nan, n_out = zero, zero
        rows.append(F.struct(F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
                             n_null.alias("n_null"), n_nan.alias("n_nan"),
                             n_out.alias("n_out_of_range")))
    return survey.agg(F.array(*rows).alias("r")).select(F.inline("r"))


def grade_by_sleep_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean grade of current students per whole hour of daily sleep."""
    current = read_current_rows(spark, data_dir).where(
        F.col("Sleep_Hours_Per_Day").isNotNull() & F.col("Grades").isNotNull())
    return (current.groupBy(F.floor("Sleep_Hours_Per_Day").cast("long").alias("sleep_band"))
            .agg(F.count(F.lit(1)).alias("n_students"), exact_mean("Grades").alias("avg_grade")))


def _graded(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_current_rows(spark, data_dir).where(
        F.col("Grades").isNotNull() & F.col("Stress_Level").isNotNull())


def grade_median_by_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, minimum and maximum of current grades per stress level."""
    ranks = value_ranks(_graded(spark, data_dir), "Stress_Level", "Grades")
    return exact_median(ranks, "Stress_Level", "Grades").toDF("stress_level", "n_students", "median_grade", "min_grade", "max_grade")


# Rank accuracy of the quantile sketch: relative rank error about 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_grade_quantiles_by_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of current grades per stress level from a mergeable quantile sketch."""
    q = F.percentile_approx("Grades", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                            QUANTILE_ACCURACY)
    return (_graded(spark, data_dir).groupBy(F.col("Stress_Level").alias("stress_level"))
            .agg(F.count(F.lit(1)).alias("n_students"), q.alias("q"))
            .select("stress_level", "n_students", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


def preview_top_grades(spark: SparkSession, data_dir: str, n: int = schemas.PREVIEW_ROWS) -> DataFrame:
    """The ``n`` highest-graded current students with their positions.

    ``orderBy().limit()`` plans as a top-k on every task, so only ``n`` rows
    per task reach the final merge.
    """
    order = [F.col("grades").desc_nulls_last(), F.col("student_id").asc()]
    top = (read_current_rows(spark, data_dir)
           .select(F.col("Student_ID").alias("student_id"), F.col("Grades").alias("grades"))
           .orderBy(*order).limit(n))
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


#: Widths in hours of the groups that a release tries, narrow ones first; each is a multiple of the one before.
RELEASE_BANDS = (1, 2, 4, 8, 24)
#: Hour columns of a release and the survey values that they round down.
RELEASED_HOURS = dict(zip(("study_from", "extracurricular_from", "sleep_from", "social_from", "physical_activity_from"),
                          schemas.SURVEY_HOURS, strict=True))


def release_anonymous_survey(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """The survey in groups of at least ``k`` students with like answers, without ids, written as CSV.

    Students are grouped by gender, stress level and their daily hours in bands of one hour. Groups that
    are too small are merged in wider bands, so nobody is in two groups. Who is in none at the end, or
    has an hour value missing or outside 0 to 24, is withheld; so is a mean of fewer than ``k`` grades.
    """
    out_dir = out_dir or new_run_dir(spark, "release_anonymous_survey")
    current = read_current_rows(spark, data_dir)
    for hours in schemas.SURVEY_HOURS:
        current = current.where(F.col(hours).between(*schemas.HOURS_SCALE))
    left = current.select(F.col("Gender").alias("gender"), F.col("Stress_Level").alias("stress_level"),
                          *[F.col(hours).alias(name) for name, hours in RELEASED_HOURS.items()], F.lit(1).alias("n_students"),
                          F.col("Grades").isNotNull().cast("int").alias("n_grades"), F.col("Grades").alias("grades"))
    released = None
    for band in RELEASE_BANDS:  # what is left are whole groups, which the next band merges
        groups = left.groupBy("gender", "stress_level",
                              *[(F.floor(F.col(name) / band) * band).cast("int").alias(name) for name in RELEASED_HOURS]).agg(
            F.sum("n_students").alias("n_students"), F.sum("n_grades").alias("n_grades"), exact_sum("grades").alias("grades"))
        own = groups.where(F.col("n_students") >= k).select(
            F.lit(band).alias("band_hours"), "gender", "stress_level", *RELEASED_HOURS, "n_students",
            F.when(F.col("n_grades") >= k, F.col("grades") / F.col("n_grades")).alias("avg_grade"))
        released = own if released is None else released.unionByName(own)
        left = groups.where(F.col("n_students") < k)
    return read_csv(spark, write_csv(released, f"{out_dir}/release"), released.schema)


COHORT_OVERLAP_COUNTS_SQL = CURRENT_ROWS_CTE + """
SELECT COALESCE(Grades >= 7, false) AS scholarship,
       COALESCE(Stress_Level IN ('Moderate', 'High'), false) AS counseling,
       COALESCE(Physical_Activity_Hours_Per_Day >= 5, false) AS sports,
       COUNT(*) AS n_students
FROM current_rows GROUP BY ALL
"""

GENDER_STRESS_COUNTS_SQL = CURRENT_ROWS_CTE + """
SELECT Gender AS gender, Stress_Level AS stress_level, COUNT(*) AS n_students
FROM current_rows GROUP BY ALL
"""

SURVEY_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT({c}) AS n_null, "
    + (f"COUNT(CASE WHEN isnan({c}) THEN 1 END) AS n_nan, "
       f"COUNT(CASE WHEN NOT isnan({c}) AND ({c} < 0 OR {c} > {24 if c != 'Grades' else 10}) THEN 1 END)"
       if c in schemas.SURVEY_DOUBLES else "0 AS n_nan, 0")
    + f" AS n_out_of_range FROM survey_records" for c in schemas.SURVEY_VALUES)

GRADE_BY_SLEEP_BAND_SQL = CURRENT_ROWS_CTE + """
SELECT CAST(floor(Sleep_Hours_Per_Day) AS BIGINT) AS sleep_band, COUNT(*) AS n_students,
       """ + exact_avg_sql("Grades") + """ AS avg_grade
FROM current_rows WHERE Sleep_Hours_Per_Day IS NOT NULL AND Grades IS NOT NULL GROUP BY 1
"""

GRADE_MEDIAN_BY_STRESS_SQL = CURRENT_ROWS_CTE + """
SELECT Stress_Level AS stress_level, COUNT(*) AS n_students, median(Grades) AS median_grade,
       MIN(Grades) AS min_grade, MAX(Grades) AS max_grade
FROM current_rows WHERE Grades IS NOT NULL AND Stress_Level IS NOT NULL GROUP BY 1
"""

PREVIEW_TOP_GRADES_SQL = CURRENT_ROWS_CTE + """
SELECT Student_ID AS student_id, Grades AS grades,
       row_number() OVER (ORDER BY Grades DESC NULLS LAST, Student_ID) AS position
FROM current_rows ORDER BY position LIMIT 20
"""

_BANDS = [", ".join(f"floor({h} / {b}) * {b}" for h in schemas.SURVEY_HOURS) for b in RELEASE_BANDS]
_LEFT = ["current_rows WHERE " + " AND ".join(f"{h} BETWEEN 0 AND 24" for h in schemas.SURVEY_HOURS),
         *[f"counted_{b} WHERE n_{b} < 5" for b in RELEASE_BANDS]]
RELEASE_ANONYMOUS_SURVEY_SQL = CURRENT_ROWS_CTE + "".join(
    f", counted_{b} AS (SELECT *, COUNT(*) OVER (PARTITION BY Gender, Stress_Level, {bands}) AS n_{b} FROM {left})\n"
    for b, bands, left in zip(RELEASE_BANDS, _BANDS, _LEFT)) + " UNION ALL ".join(
    f"SELECT {b} AS band_hours, Gender AS gender, Stress_Level AS stress_level, "
    + ", ".join(f"floor({h} / {b}) * {b} AS {name}" for name, h in RELEASED_HOURS.items())
    + f", COUNT(*) AS n_students, CASE WHEN COUNT(Grades) >= 5 THEN {exact_avg_sql('Grades')} END AS avg_grade\n"
    f"FROM counted_{b} WHERE n_{b} >= 5 GROUP BY ALL\n" for b in RELEASE_BANDS)

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "cohort_overlap_counts",
    "gender_stress_counts",
    "survey_quality_report",
    "grade_by_sleep_band",
    "grade_median_by_stress",
    "approx_grade_quantiles_by_stress",
    "preview_top_grades",
    "release_anonymous_survey",
)
