"""Shared SQL (DuckDB dialect) stating the current survey rows, for tests.

``CURRENT_ROWS_CTE`` opens a WITH clause defining ``survey_clean`` (NaN as
NULL) and ``current_rows`` (each student's last form). Query texts elsewhere
append further CTEs and a final SELECT to it.
"""

_HOURS = [
    "Study_Hours_Per_Day", "Extracurricular_Hours_Per_Day", "Sleep_Hours_Per_Day",
    "Social_Hours_Per_Day", "Physical_Activity_Hours_Per_Day",
]


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


CURRENT_ROWS_CTE = (
    "WITH survey_clean AS (\n  SELECT Student_ID, "
    + ", ".join(_nan_null(c) for c in _HOURS)
    + ", Stress_Level, Gender, " + _nan_null("Grades")
    + ", Source_File, Received_At\n  FROM survey_records\n), current_rows AS (\n"
    "  SELECT * EXCLUDE (rn) FROM (\n    SELECT *, row_number() OVER (PARTITION BY Student_ID ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in
                ["Received_At", "Source_File", *_HOURS, "Stress_Level", "Gender", "Grades"])
    + ") AS rn\n    FROM survey_clean WHERE Student_ID IS NOT NULL) WHERE rn = 1\n)"
)

# Adds genders (first-seen numbering), the students table after the fixed
# change list, and the cleaned rows with gender ids.
RELATIONAL_CTES = CURRENT_ROWS_CTE + """, gender_first AS (
  SELECT Gender, Received_At, Source_File, Student_ID,
         row_number() OVER (PARTITION BY Gender ORDER BY Received_At, Source_File, Student_ID) AS r
  FROM current_rows
), genders AS (
  SELECT row_number() OVER (ORDER BY Received_At, Source_File, Student_ID) AS gender_id,
         Gender AS gender_name
  FROM gender_first WHERE r = 1
), cleaned AS (
  SELECT c.Student_ID AS student_id, c.Study_Hours_Per_Day AS study_hours_per_day,
         c.Extracurricular_Hours_Per_Day AS extracurricular_hours_per_day,
         c.Sleep_Hours_Per_Day AS sleep_hours_per_day, c.Social_Hours_Per_Day AS social_hours_per_day,
         c.Physical_Activity_Hours_Per_Day AS physical_activity_hours_per_day,
         c.Stress_Level AS stress_level, c.Gender AS gender, c.Grades AS grades, g.gender_id,
         row_number() OVER (ORDER BY c.Received_At, c.Source_File, c.Student_ID) AS load_pos
  FROM current_rows c JOIN genders g ON c.Gender IS NOT DISTINCT FROM g.gender_name
), students AS (
  SELECT student_id, gender_id,
         CASE WHEN student_id = 1 THEN 'Medium' ELSE stress_level END AS stress_level
  FROM cleaned WHERE student_id <> 2001
)"""


def exact_sum_sql(x: str) -> str:
    """Sum of non-NULL values of ``x`` as the jobs compute it: exact to six decimals."""
    return f"(CAST(SUM(CAST(round(({x}) * 1000000) AS BIGINT)) AS DOUBLE) / 1000000)"


def exact_avg_sql(x: str) -> str:
    """Mean of non-NULL values of ``x`` from the exact sum."""
    return f"({exact_sum_sql(x)} / COUNT({x}))"
