"""Model jobs: held-out quality, and k-means against a brute-force Lloyd's."""

import duckdb
import numpy as np

from cohortflow.plans import models
from cohortflow.plans.survey_sql import CURRENT_ROWS_CTE

HOURS = ["Study_Hours_Per_Day", "Extracurricular_Hours_Per_Day", "Sleep_Hours_Per_Day",
         "Social_Hours_Per_Day", "Physical_Activity_Hours_Per_Day"]


def _current(data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW survey_records AS SELECT * FROM read_parquet('{data_dir}/survey_records.parquet')")
    return con.execute(CURRENT_ROWS_CTE + " SELECT * FROM current_rows").fetchdf()


def test_grade_regression_beats_the_mean_on_held_out_ids(spark, sf_small):
    cur = _current(sf_small)
    pred = models.grade_regression(spark, sf_small).toPandas()
    assert len(pred) == len(cur.dropna(subset=HOURS))
    m = cur.merge(pred, left_on="Student_ID", right_on="student_id").dropna(subset=["Grades"])
    odd, even = m[m.Student_ID % 2 == 1], m[m.Student_ID % 2 == 0]
    model_mae = np.abs(odd.predicted_grade - odd.Grades).mean()
    mean_mae = np.abs(even.Grades.mean() - odd.Grades).mean()
    assert model_mae <= 0.8 * mean_mae


def test_stress_classifier_held_out_accuracy(spark, sf_small):
    cur = _current(sf_small)
    pred = models.stress_classifier(spark, sf_small).toPandas()
    assert set(pred.predicted_stress) <= {"High", "Moderate", "Low"}
    m = cur.merge(pred, left_on="Student_ID", right_on="student_id")
    odd = m[(m.Student_ID % 2 == 1) & m.Stress_Level.isin(["High", "Moderate", "Low"])]
    assert (odd.predicted_stress == odd.Stress_Level).mean() >= 0.85


def _lloyd(points: np.ndarray, k: int = 4, rounds: int = 50) -> np.ndarray:
    centers = []
    for x in points:
        if not any((x == c).all() for c in centers):
            centers.append(x.copy())
        if len(centers) == k:
            break
    centers = np.array(centers)
    previous = None
    for _ in range(rounds):
        labels = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(-1).argmin(1)
        if previous is not None and (labels == previous).all():
            break
        previous = labels
        for j in range(k):
            if (labels == j).any():
                centers[j] = points[labels == j].mean(0)
    return labels


def test_kmeans_matches_brute_force(spark, sf_tiny):
    cur = _current(sf_tiny).dropna(subset=HOURS).sort_values("Student_ID")
    expected = dict(zip(cur.Student_ID, _lloyd(cur[HOURS].to_numpy(float))))
    got = models.daily_hours_segments_kmeans(spark, sf_tiny).toPandas()
    assert dict(zip(got.student_id, got.cluster)) == expected
