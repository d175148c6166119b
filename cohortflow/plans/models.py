"""Learned segments and predictions over the current survey rows (Spark MLlib)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.operators.kmeans import kmeans
from cohortflow.sources.survey import read_current_rows

STRESS_LABELS = ("High", "Moderate", "Low")
SEGMENTS = 4


def _with_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows whose five hour values are all known."""
    current = read_current_rows(spark, data_dir)
    cond = None
    for c in schemas.SURVEY_HOURS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return current.where(cond)


def _is_training(student_id: str = "Student_ID"):
    return F.col(student_id) % 2 == 0


def daily_hours_segments_kmeans(spark: SparkSession, data_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Four k-means segments of current students by their five daily hour values."""
    points = _with_hours(spark, data_dir)
    assigned, _ = kmeans(points, "Student_ID", schemas.SURVEY_HOURS, k)
    return assigned.select(F.col("Student_ID").alias("student_id"), "cluster")


def _in_scale(c: str, scale: tuple[float, float]):
    return (F.col(c) >= scale[0]) & (F.col(c) <= scale[1])


def grade_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted grade from the five daily hours, trained on even student ids.

    Least-squares linear regression. Impossible values (hours outside 0..24,
    grades outside 0..10) are typing errors that would drag a squared-error
    fit, so training uses only rows inside both scales and predictions see
    hours clipped to 0..24. Odd ids are held out to measure the model. Without
    training rows there are no predictions (NULL).
    """
    low, high = schemas.HOURS_SCALE
    clipped = [f"clipped_{c}" for c in schemas.SURVEY_HOURS]
    rows = _with_hours(spark, data_dir).withColumns(
        {n: F.least(F.greatest(F.col(c), F.lit(low)), F.lit(high))
         for n, c in zip(clipped, schemas.SURVEY_HOURS)})
    valid = _in_scale("Grades", schemas.GRADE_SCALE)
    for c in schemas.SURVEY_HOURS:
        valid = valid & _in_scale(c, schemas.HOURS_SCALE)
    train = rows.where(_is_training() & valid)
    if train.isEmpty():
        return rows.select(F.col("Student_ID").alias("student_id"), F.lit(None).cast("double").alias("predicted_grade"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=clipped, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="Grades", predictionCol="predicted_grade"),
    ]).fit(train)
    return model.transform(rows).select(F.col("Student_ID").alias("student_id"), "predicted_grade")


def stress_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted stress level (High, Moderate, Low) from the five daily hours.

    A decision tree trained on even student ids whose label is exactly one of
    the three levels; other spellings are not labels. Hour values are
    one-decimal, so with enough bins every observed value is a split candidate.
    Without training rows there are no predictions (NULL).
    """
    rows = _with_hours(spark, data_dir)
    train = rows.where(_is_training() & F.col("Stress_Level").isin(*STRESS_LABELS))
    if train.isEmpty():
        return rows.select(F.col("Student_ID").alias("student_id"), F.lit(None).cast("string").alias("predicted_stress"))
    indexer = StringIndexer(inputCol="Stress_Level", outputCol="label").fit(train)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=schemas.SURVEY_HOURS, outputCol="features"),
        DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=6, maxBins=256,
                               predictionCol="prediction"),
        IndexToString(inputCol="prediction", outputCol="predicted_stress", labels=indexer.labels),
    ]).fit(indexer.transform(train))
    return model.transform(rows).select(F.col("Student_ID").alias("student_id"), "predicted_stress")

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "daily_hours_segments_kmeans",
    "grade_regression",
    "stress_classifier",
)
