"""The four-phase student pipeline, rebuilt as one Spark application.

1. Relational: split the current survey rows into keyed tables and apply the
   fixed change list (see ``relational``).
2. Documents: reload the document collection from the current rows, select
   the scholarship, counseling and sports cohorts, then purge low grades.
3. Grade outputs: three independent CSV folders -- top performers, ids with
   grades, and every row sorted by grade.
4. Integration: join the changed tables, the purged documents and the
   top-performer flag into one 20-column table, export it and report means.

Phases 2 and 3 start from the rows as loaded, not from the changed students
table: the update to student 1 reaches only the relational branch, and the
purge only the document branch. Each phase writes its outputs under one run
folder; ``StudentPipeline`` keeps the paths so later phases read them back.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow import schemas
from cohortflow.functions import exact_mean, is_true, mean_half_even, shortest_decimal
from cohortflow.operators.frames import union_by_name
from cohortflow.operators.integrity import require_unique_key
from cohortflow.operators.positions import with_position
from cohortflow.plans.relational import Normalized, apply_changes, normalize, normalize_tables
from cohortflow.plans.survey_sql import RELATIONAL_CTES, exact_avg_sql
from cohortflow.session import new_run_dir
from cohortflow.sources.store import (
    publish_version,
    read_csv,
    read_csv_dirs,
    read_current,
    read_json_lines,
    write_csv,
    write_json_lines,
    write_text_file,
)
from cohortflow.sources.survey import read_current_rows

COHORT_COLUMNS = ["cohort", "student_id", "grades", "stress_level", "physical_activity_hours_per_day"]
GRADES_ONLY = T.StructType([T.StructField("student_id", T.LongType()),
                            T.StructField("grades", T.DoubleType())])


def cohort_tests() -> dict[str, Column]:
    """The condition of each cohort on the lower-case survey fields."""
    return {
        "scholarship": F.col("grades") >= F.lit(schemas.SCHOLARSHIP_MIN_GRADE),
        "counseling": F.col("stress_level").isin(*schemas.COUNSELING_LEVELS),
        "sports": F.col("physical_activity_hours_per_day") >= F.lit(schemas.SPORTS_MIN_HOURS),
    }


def cohort_rows(docs: DataFrame) -> DataFrame:
    """One row per (cohort, document) for the three cohorts; NULL passes no test.

    One pass: each document expands to the labels of the cohorts it passes.
    """
    labels = F.array(*[F.when(is_true(test), F.lit(name)) for name, test in cohort_tests().items()])
    return (docs.withColumn("cohort", F.explode(F.filter(labels, lambda x: x.isNotNull())))
            .select(*COHORT_COLUMNS))


def cohort_lines(cohorts: DataFrame) -> DataFrame:
    """One labelled report line per cohort member."""
    sid = F.col("student_id").cast("string")
    line = (F.when(F.col("cohort") == "scholarship",
                   F.concat(F.lit("Student ID: "), sid, F.lit(", GPA: "), shortest_decimal("grades")))
            .when(F.col("cohort") == "counseling",
                  F.concat(F.lit("Student ID: "), sid, F.lit(", Stress Level: "), F.col("stress_level")))
            .otherwise(F.concat(F.lit("Student ID: "), sid, F.lit(", Physical Activity: "),
                                shortest_decimal("physical_activity_hours_per_day"), F.lit(" hours"))))
    return cohorts.select("cohort", "student_id", line.alias("line"))


def mean_grade_by_level(df: DataFrame, level: str, grade: str, rounded: bool) -> DataFrame:
    """Mean of non-NULL grades per non-NULL level; optionally to 2 places, ties to even."""
    grouped = df.where(F.col(level).isNotNull()).groupBy(F.col(level).alias("stress_level"))
    if rounded:
        return grouped.agg(mean_half_even(grade).alias("average_grade"))
    return grouped.agg(exact_mean(grade).alias("average_grade"))


class StudentPipeline:
    """Runs the phases over one survey input, writing under ``out_dir``.

    The current rows with gender ids and load-order ids are written once
    (``cleaned``), or read from ``tables_dir`` if ``normalize_tables`` has written
    them there; every later phase reads that table.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 purge_max_grade: float = schemas.PURGE_MAX_GRADE, tables_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir or new_run_dir(spark, "student_pipeline")
        self.purge_max_grade = purge_max_grade
        self.tables_dir = tables_dir

    #: Whether the combined table is exported as one CSV file instead of a folder of parts.
    single_csv = False

    # Phase 1 -------------------------------------------------------------
    @cached_property
    def normalized(self) -> Normalized:
        return normalize(read_current_rows(self.spark, self.data_dir))

    @cached_property
    def cleaned_with_ids(self) -> DataFrame:
        """Nine lower-case values, gender_id and load_pos; written once."""
        if self.tables_dir:
            return read_current(self.spark, f"{self.tables_dir}/cleaned")
        path = publish_version(self.normalized.positioned(), f"{self.out_dir}/cleaned")
        return self.spark.read.parquet(path)

    @property
    def cleaned(self) -> DataFrame:
        return self.cleaned_with_ids.select(*schemas.STUDENT_FIELDS, "gender_id")

    @property
    def genders(self) -> DataFrame:
        return self.normalized.genders

    @property
    def grades(self) -> DataFrame:
        return self.cleaned_with_ids.select(F.col("load_pos").alias("grade_id"), "student_id",
                                            F.col("grades").alias("grade_value"))

    @property
    def daily_activities(self) -> DataFrame:
        return self.cleaned_with_ids.select(
            F.col("load_pos").alias("activity_id"), "student_id",
            *[F.col(s).alias(d) for s, d in zip(schemas.HOURS_PER_DAY, schemas.ACTIVITY_HOURS)])

    @cached_property
    def students(self) -> DataFrame:
        """The students table after the fixed change list, checked and published."""
        changed = apply_changes(self.cleaned_with_ids.select("student_id", "gender_id", "stress_level"))
        path = publish_version(changed, f"{self.out_dir}/students",
                               check=lambda df: require_unique_key(df, "student_id", "students"))
        return self.spark.read.parquet(path)

    # Phase 2 -------------------------------------------------------------
    @cached_property
    def loaded_documents(self) -> DataFrame:
        """The collection emptied and reloaded with one document per current row."""
        self._loaded_count = Observation("loaded")
        path = write_json_lines(self.cleaned.select(*schemas.STUDENT_FIELDS)
                                .observe(self._loaded_count, F.count(F.lit(1)).alias("n")),
                                f"{self.out_dir}/documents/v-loaded")
        write_text_file(self.spark, f"{self.out_dir}/documents/_current", path)
        return read_json_lines(self.spark, path, schemas.STUDENT_DOCUMENT)

    @cached_property
    def cohorts(self) -> DataFrame:
        """Cohorts selected from the loaded collection, before the purge."""
        path = f"{self.out_dir}/cohorts"
        cohort_rows(self.loaded_documents).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def purged_documents(self) -> DataFrame:
        """The collection after the purge, written as a new folder; counts reported."""
        loaded = self.loaded_documents
        purged_count = Observation("purged")
        purged = loaded.where(~is_true(F.col("grades") <= F.lit(self.purge_max_grade)))
        path = write_json_lines(purged.observe(purged_count, F.count(F.lit(1)).alias("n")),
                                f"{self.out_dir}/documents/v-purged")
        write_text_file(self.spark, f"{self.out_dir}/documents/_current", path)
        write_text_file(self.spark, f"{self.out_dir}/document_counts.json", json.dumps(
            {"loaded": self._loaded_count.get["n"], "purged": purged_count.get["n"]}))
        return read_json_lines(self.spark, path, schemas.STUDENT_DOCUMENT)

    def purge(self) -> str:
        """Writes the purged collection and the counts, and returns the folder of the collection."""
        _ = self.purged_documents
        return f"{self.out_dir}/documents/v-purged"

    # Phase 3 -------------------------------------------------------------
    @cached_property
    def _sorted(self) -> DataFrame:
        order = [F.col("grades").desc_nulls_last(), F.col("student_id").asc()]
        return with_position(self.cleaned, order, "position")

    def _write_grade_output(self, name: str) -> str:
        path = f"{self.out_dir}/grade_outputs/{name}"
        if name == "top":
            write_csv(self.cleaned.where(F.col("grades") >= F.lit(schemas.TOP_PERFORMER_MIN_GRADE)), path)
        elif name == "grades":
            write_csv(self.cleaned.select("student_id", "grades"), path)
        else:
            write_csv(self._sorted.drop("position"), path)
        return path

    @cached_property
    def _grade_output_paths(self) -> dict[str, str]:
        return {}

    def grade_output_dir(self, name: str) -> str:
        """The CSV folder of one grade output, written on first use."""
        if name not in self._grade_output_paths:
            self._grade_output_paths[name] = self._write_grade_output(name)
        return self._grade_output_paths[name]

    @property
    def grade_output_dirs(self) -> dict[str, str]:
        return {name: self.grade_output_dir(name) for name in ("top", "grades", "sorted")}

    def grade_output(self, name: str) -> DataFrame:
        schema = GRADES_ONLY if name == "grades" else schemas.CLEANED_ROW
        return read_csv(self.spark, self.grade_output_dir(name), schema)

    @property
    def grade_output_rows(self) -> DataFrame:
        none = F.lit(None).cast("long").alias("position")
        for name in ("top", "grades", "sorted"):
            self.grade_output_dir(name)
        return (self.grade_output("top").select(F.lit("top").alias("output"), "student_id", "grades", none)
                .unionByName(self.grade_output("grades").select(
                    F.lit("grades").alias("output"), "student_id", "grades", none))
                .unionByName(self._sorted.select(F.lit("sorted").alias("output"), "student_id", "grades",
                                                 "position")))

    def stacked_grade_outputs(self) -> DataFrame:
        """The output folders stacked by column name, duplicates kept.

        Each folder is read on its own (a single multi-folder read would match
        columns by position across folders of different widths); a folder
        holding no CSV part is skipped.
        """
        names = ("top", "grades", "sorted")
        frames = read_csv_dirs(self.spark, {n: self.grade_output_dir(n) for n in names},
                               {n: GRADES_ONLY if n == "grades" else schemas.CLEANED_ROW for n in names})
        stacked = union_by_name(frames.values(), self.spark, schemas.CLEANED_ROW)
        return stacked.select(*schemas.CLEANED_ROW.fieldNames())

    # Phase 4 -------------------------------------------------------------
    @cached_property
    def combined(self) -> DataFrame:
        # a student's grade and activity rows come from the same form, so the changes carry them along
        relational = apply_changes(self.cleaned_with_ids.select(
            "student_id", "gender_id", "stress_level", F.col("load_pos").alias("grade_id"),
            F.col("grades").alias("grade_value"), F.col("load_pos").alias("activity_id"),
            *[F.col(s).alias(d) for s, d in zip(schemas.HOURS_PER_DAY, schemas.ACTIVITY_HOURS)]))
        docs = self.purged_documents.select(
            "student_id", *schemas.HOURS_PER_DAY, F.col("stress_level").alias("stress_level_nosql"),
            "gender", "grades")
        merged = relational.join(docs, "student_id", "full")
        top_ids = self.grade_output("top").select("student_id").distinct().withColumn("_top", F.lit(True))
        flagged = merged.join(top_ids, "student_id", "left").withColumn(
            "top_performer", F.coalesce(F.col("_top"), F.lit(False)))
        columns = ["student_id", "gender_id", "stress_level", "grade_id", "grade_value", "activity_id",
                   *schemas.ACTIVITY_HOURS, *schemas.HOURS_PER_DAY, "stress_level_nosql", "gender",
                   "grades", "top_performer"]
        path = publish_version(flagged.select(*columns), f"{self.out_dir}/combined")
        combined = self.spark.read.parquet(path)
        write_csv(combined, f"{self.out_dir}/combined_csv", single_file=self.single_csv)
        publish_version(self.mean_grade_by_stress(combined), f"{self.out_dir}/mean_grade_by_stress")
        return combined

    @staticmethod
    def mean_grade_by_stress(combined: DataFrame) -> DataFrame:
        return mean_grade_by_level(combined, "stress_level", "grade_value", rounded=True)

    def document_means(self) -> DataFrame:
        return mean_grade_by_level(self.purged_documents, "stress_level", "grades", rounded=False)

    # Dashboard -----------------------------------------------------------
    def dashboard(self) -> dict[str, DataFrame]:
        return {
            "students": self.students,
            "documents": self.purged_documents,
            "grade_outputs": self.stacked_grade_outputs(),
            "combined": self.combined,
            "mean_grade_by_stress": self.document_means(),
        }


def document_cohorts(spark: SparkSession, data_dir: str,
                     purge_max_grade: float = schemas.PURGE_MAX_GRADE, out_dir: str | None = None) -> DataFrame:
    """Reloads the document collection, selects the cohorts, then purges low grades.

    Returns the cohorts. The purged collection and the numbers of documents
    before and after the purge are written beside them.
    """
    pipe = StudentPipeline(spark, data_dir, out_dir, purge_max_grade)
    cohorts = pipe.cohorts
    pipe.purge()
    return cohorts


def cohort_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One formatted line per cohort member."""
    return cohort_lines(StudentPipeline(spark, data_dir).cohorts)


def document_avg_by_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean grade per stress level over the purged documents."""
    return StudentPipeline(spark, data_dir).document_means()


def grade_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the three grade CSV folders and returns their rows, labelled."""
    return StudentPipeline(spark, data_dir).grade_output_rows


def stack_grade_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three grade output folders stacked by column name."""
    return StudentPipeline(spark, data_dir).stacked_grade_outputs()


def combined_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None, single_csv: bool = False) -> DataFrame:
    """The 20-column integration of tables, documents and the top-performer flag.

    It is exported as CSV too: a folder of part files, or with ``single_csv`` one file, which one
    task writes, so that is for tables that one machine can hold.
    """
    pipe = StudentPipeline(spark, data_dir, out_dir)
    pipe.single_csv = single_csv
    return pipe.combined


def avg_grade_by_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean grade_value per relational stress level of the combined table, 2 places."""
    return StudentPipeline.mean_grade_by_stress(StudentPipeline(spark, data_dir).combined)


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dashboard datasets, stacked as (dataset, row as JSON)."""
    out = None
    for name, df in StudentPipeline(spark, data_dir).dashboard().items():
        part = df.select(F.lit(name).alias("dataset"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def run_all_phases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs every job of the pipeline and returns, per output, its row count and a content checksum.

    The jobs are: the keyed tables with their quarantine and orphan report, the
    change list, the documents, the grade outputs, the integrated table and the
    dashboard's datasets. All of them are written under ``out_dir``.

    The checksum is a sum of row hashes, independent of row order and
    partitioning, so two runs over the same input give the same table.
    """
    out_dir = out_dir or new_run_dir(spark, "run_all_phases")
    tables = f"{out_dir}/tables"
    normalize_tables(spark, data_dir, tables)
    pipe = StudentPipeline(spark, data_dir, out_dir, tables_dir=tables)
    dashboard = f"{pipe.out_dir}/dashboard"
    for name, df in pipe.dashboard().items():
        publish_version(df, f"{dashboard}/{name}")
    outputs = {
        "quarantined_forms": spark.read.parquet(f"{tables}/quarantine"),
        "orphans": spark.read.parquet(f"{tables}/orphans"),
        "stacked_grade_outputs": read_current(spark, f"{dashboard}/grade_outputs"),
        "cleaned": pipe.cleaned,
        "genders": read_current(spark, f"{tables}/genders"),
        "students": pipe.students,
        "grades": read_current(spark, f"{tables}/grades"),
        "daily_activities": read_current(spark, f"{tables}/daily_activities"),
        "cohorts": pipe.cohorts,
        "documents": pipe.purged_documents,
        "grade_output_top": pipe.grade_output("top"),
        "grade_output_grades": pipe.grade_output("grades"),
        "grade_output_sorted": pipe.grade_output("sorted"),
        "combined": pipe.combined,
        "mean_grade_by_stress": pipe.mean_grade_by_stress(pipe.combined),
        "document_mean_grade_by_stress": pipe.document_means(),
    }
    out = None
    for name, df in outputs.items():
        part = df.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")),
                                 F.lit(0).cast("decimal(38,0)")).cast("string").alias("checksum")
                      ).select(F.lit(name).alias("output"), "n_rows", "checksum")
        out = part if out is None else out.unionByName(part)
    return out


_CURRENT_DOCS_CTE = RELATIONAL_CTES + """, docs AS (
  SELECT student_id, study_hours_per_day, extracurricular_hours_per_day, sleep_hours_per_day,
         social_hours_per_day, physical_activity_hours_per_day, stress_level, gender, grades
  FROM cleaned
), cohorts AS (
  SELECT 'scholarship' AS cohort, student_id, grades, stress_level, physical_activity_hours_per_day
  FROM docs WHERE grades >= 7
  UNION ALL
  SELECT 'counseling', student_id, grades, stress_level, physical_activity_hours_per_day
  FROM docs WHERE stress_level IN ('Moderate', 'High')
  UNION ALL
  SELECT 'sports', student_id, grades, stress_level, physical_activity_hours_per_day
  FROM docs WHERE physical_activity_hours_per_day >= 5
), purged AS (
  SELECT * FROM docs WHERE grades IS NULL OR grades > 2
)"""

DOCUMENT_COHORTS_SQL = _CURRENT_DOCS_CTE + "\nSELECT * FROM cohorts\n"

DOCUMENT_AVG_BY_STRESS_SQL = _CURRENT_DOCS_CTE + """
SELECT stress_level, """ + exact_avg_sql("grades") + """ AS average_grade FROM purged
WHERE stress_level IS NOT NULL GROUP BY stress_level
"""

GRADE_OUTPUTS_SQL = RELATIONAL_CTES + """
SELECT 'top' AS output, student_id, grades, CAST(NULL AS BIGINT) AS position FROM cleaned WHERE grades >= 9.75
UNION ALL
SELECT 'grades', student_id, grades, NULL FROM cleaned
UNION ALL
SELECT 'sorted', student_id, grades,
       row_number() OVER (ORDER BY grades DESC NULLS LAST, student_id) FROM cleaned
"""

STACK_GRADE_OUTPUTS_SQL = RELATIONAL_CTES + """, ten AS (
  SELECT student_id, study_hours_per_day, extracurricular_hours_per_day, sleep_hours_per_day,
         social_hours_per_day, physical_activity_hours_per_day, stress_level, gender, grades, gender_id
  FROM cleaned
)
SELECT * FROM ten WHERE grades >= 9.75
UNION ALL
SELECT student_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, grades, NULL FROM ten
UNION ALL
SELECT * FROM ten
"""

_COMBINED_CTE = _CURRENT_DOCS_CTE + """, combined AS (
  SELECT COALESCE(s.student_id, p.student_id) AS student_id, s.gender_id, s.stress_level,
         CASE WHEN s.student_id IS NOT NULL THEN c.load_pos END AS grade_id,
         CASE WHEN s.student_id IS NOT NULL THEN c.grades END AS grade_value,
         CASE WHEN s.student_id IS NOT NULL THEN c.load_pos END AS activity_id,
         CASE WHEN s.student_id IS NOT NULL THEN c.study_hours_per_day END AS study_hours,
         CASE WHEN s.student_id IS NOT NULL THEN c.extracurricular_hours_per_day END AS extracurricular_hours,
         CASE WHEN s.student_id IS NOT NULL THEN c.sleep_hours_per_day END AS sleep_hours,
         CASE WHEN s.student_id IS NOT NULL THEN c.social_hours_per_day END AS social_hours,
         CASE WHEN s.student_id IS NOT NULL THEN c.physical_activity_hours_per_day END AS physical_activity_hours,
         p.study_hours_per_day, p.extracurricular_hours_per_day, p.sleep_hours_per_day,
         p.social_hours_per_day, p.physical_activity_hours_per_day,
         p.stress_level AS stress_level_nosql, p.gender, p.grades,
         COALESCE(s.student_id, p.student_id) IN (SELECT student_id FROM cleaned WHERE grades >= 9.75)
             AS top_performer
  FROM students s
  LEFT JOIN cleaned c ON c.student_id = s.student_id
  FULL OUTER JOIN purged p ON p.student_id = s.student_id
)"""

COMBINED_DATASET_SQL = _COMBINED_CTE + "\nSELECT * FROM combined\n"

AVG_GRADE_BY_STRESS_SQL = _COMBINED_CTE + """
SELECT stress_level, round_even(""" + exact_avg_sql("grade_value") + """ * 100, 0) / 100 AS average_grade
FROM combined WHERE stress_level IS NOT NULL GROUP BY stress_level
"""

COHORT_REPORT_LINES_SQL = _CURRENT_DOCS_CTE + """
SELECT cohort, student_id,
       CASE cohort
         WHEN 'scholarship' THEN 'Student ID: ' || student_id || ', GPA: ' || CAST(grades AS VARCHAR)
         WHEN 'counseling' THEN 'Student ID: ' || student_id || ', Stress Level: ' || stress_level
         ELSE 'Student ID: ' || student_id || ', Physical Activity: '
              || CAST(physical_activity_hours_per_day AS VARCHAR) || ' hours'
       END AS line
FROM cohorts
"""

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "document_cohorts",
    "cohort_report_lines",
    "document_avg_by_stress",
    "grade_outputs",
    "stack_grade_outputs",
    "combined_dataset",
    "avg_grade_by_stress",
    "dashboard_datasets",
    "run_all_phases",
)
