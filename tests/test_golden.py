"""The pipeline on fifteen golden survey rows, and hand-built edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from cohortflow.plans import phases, relational, reports
from tests.tables import survey_rows, write_table

# Fifteen sample survey rows whose hours sum to 24 (ids 1-10, then five top performers).
GOLDEN = [
    (1, 6.9, 3.8, 8.7, 2.8, 1.8, "Moderate", "Male", 7.48),
    (2, 5.3, 3.5, 8.0, 4.2, 3.0, "Low", "Female", 6.88),
    (3, 5.1, 3.9, 9.2, 1.2, 4.6, "Low", "Male", 6.68),
    (4, 6.5, 2.1, 7.2, 1.7, 6.5, "Moderate", "Male", 7.2),
    (5, 8.1, 0.6, 6.5, 2.2, 6.6, "High", "Male", 8.78),
    (6, 6.0, 2.1, 8.0, 0.3, 7.6, "Moderate", "Female", 7.12),
    (7, 8.0, 0.7, 5.3, 5.7, 4.3, "High", "Male", 7.7),
    (8, 8.4, 1.8, 5.6, 3.0, 5.2, "High", "Male", 8.0),
    (9, 5.2, 3.6, 6.3, 4.0, 4.9, "Low", "Male", 7.05),
    (10, 7.7, 0.7, 9.8, 4.5, 1.3, "Moderate", "Female", 6.9),
    (52, 9.0, 2.6, 8.5, 3.1, 0.8, "High", "Female", 10.0),
    (871, 9.7, 0.1, 5.8, 5.3, 3.1, "High", "Male", 9.8),
    (1230, 9.8, 1.9, 5.3, 3.3, 3.7, "High", "Male", 9.82),
    (1455, 9.4, 1.8, 9.5, 2.5, 0.8, "High", "Male", 9.78),
    (1589, 9.8, 3.0, 9.1, 0.1, 2.0, "High", "Male", 9.75),
]


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return write_table(str(tmp_path_factory.mktemp("golden")), "survey_records", survey_rows(GOLDEN))


@pytest.fixture(scope="module")
def pipeline(spark, golden, tmp_path_factory):
    return phases.StudentPipeline(spark, golden, str(tmp_path_factory.mktemp("golden-out")))


def _ids(df, col="student_id"):
    return sorted(r[col] for r in df.collect())


def test_gender_ids_are_first_seen(spark, golden):
    dim = {r["gender_name"]: r["gender_id"] for r in relational.build_gender_dimension(spark, golden).collect()}
    assert dim == {"Male": 1, "Female": 2}


def test_cohorts_before_purge(pipeline):
    cohorts = pipeline.cohorts
    by = lambda c: sorted(r["student_id"] for r in cohorts.where(F.col("cohort") == c).collect())
    everyone = sorted(r[0] for r in GOLDEN)
    assert by("scholarship") == [i for i in everyone if i not in (2, 3, 10)]
    assert by("counseling") == [i for i in everyone if i not in (2, 3, 9)]
    assert by("sports") == [4, 5, 6, 8]


def test_top_performers_and_sort_order(spark, pipeline):
    top = pipeline.grade_output("top")
    assert _ids(top) == [52, 871, 1230, 1455, 1589]
    rows = pipeline.grade_output_rows.where(F.col("output") == "sorted").orderBy("position").collect()
    assert [r["student_id"] for r in rows] == [52, 1230, 871, 1455, 1589, 5, 8, 7, 1, 4, 6, 9, 10, 2, 3]


def test_sorted_folder_reads_in_order(spark, pipeline):
    import glob

    import pandas as pd
    files = sorted(glob.glob(pipeline.grade_output_dirs["sorted"] + "/*.csv"))
    ids = [i for f in files for i in pd.read_csv(f)["student_id"].tolist()]
    assert ids == [52, 1230, 871, 1455, 1589, 5, 8, 7, 1, 4, 6, 9, 10, 2, 3]


def test_stacked_outputs_keep_duplicates(pipeline):
    stacked = pipeline.stacked_grade_outputs()
    assert stacked.count() == 35 and len(stacked.columns) == 10


def test_combined_table(pipeline):
    combined = {r["student_id"]: r for r in pipeline.combined.collect()}
    assert len(combined) == 15 and len(pipeline.combined.columns) == 20
    assert combined[1]["stress_level"] == "Medium" and combined[1]["stress_level_nosql"] == "Moderate"
    assert {i for i, r in combined.items() if r["top_performer"]} == {52, 871, 1230, 1455, 1589}


def test_mean_grades_by_stress(pipeline):
    relational_means = {r[0]: r[1] for r in pipeline.mean_grade_by_stress(pipeline.combined).collect()}
    assert relational_means == {"High": 9.2, "Low": 6.87, "Medium": 7.48, "Moderate": 7.07}
    doc_means = {r[0]: r[1] for r in pipeline.document_means().collect()}
    assert set(doc_means) == {"High", "Low", "Moderate"}
    for level, value in {"High": 9.20375, "Low": 6.87, "Moderate": 7.175}.items():
        assert math.isclose(doc_means[level], value, rel_tol=1e-12)


# Edge rows made up for the test: thresholds hit exactly, NULL and NaN values, repeated forms.
EDGE = [
    (101, 5.0, 1.0, 8.0, 2.0, 5.0, "Moderate", "Male", 7.0),
    (102, 5.1, 1.0, 8.0, 2.0, 4.9, "High", None, 9.75),
    (103, 6.0, 1.0, 8.0, 2.0, 6.0, None, "Female", 2.0),
    (104, 6.0, 1.0, 8.0, 2.0, 6.0, "Low", "Female", 3.0),
    (105, 6.0, 1.0, 8.0, 2.0, 6.0, "Low", "Female", None),
    (106, 6.0, 1.0, 8.0, 2.0, 6.0, "high", "male", float("nan")),
]


@pytest.fixture(scope="module")
def edge(tmp_path_factory):
    rows = survey_rows(EDGE)
    rows.append(dict(rows[0]))                                     # an exact repeat of 101
    newer = dict(rows[1], Grades=8.5, Received_At=rows[-1]["Received_At"].replace(hour=23))
    rows.append(newer)                                             # 102 resubmits later
    rows.append(dict(rows[2], Student_ID=None))                    # a row without an id
    return write_table(str(tmp_path_factory.mktemp("edge")), "survey_records", rows)


def test_current_rows_take_the_last_form(spark, edge):
    row = relational.lookup_student(spark, edge, 102).collect()
    assert len(row) == 1 and row[0]["grades"] == 8.5
    assert relational.lookup_student(spark, edge, 999).count() == 0


def test_null_gender_gets_an_id_and_variants_are_distinct(spark, edge):
    names = [r["gender_name"] for r in relational.build_gender_dimension(spark, edge).orderBy("gender_id").collect()]
    # 102's current row is its later resubmission, so NULL is seen last.
    assert names == ["Male", "Female", "male", None]


def test_thresholds_and_nulls_in_cohorts(spark, edge, tmp_path):
    pipe = phases.StudentPipeline(spark, edge, str(tmp_path))
    cohorts = {(r["cohort"], r["student_id"]) for r in pipe.cohorts.collect()}
    assert ("scholarship", 101) in cohorts and ("sports", 101) in cohorts
    assert ("sports", 102) not in cohorts and ("counseling", 102) in cohorts
    assert not any(sid in (105, 106) for c, sid in cohorts if c == "scholarship")
    assert ("counseling", 106) not in cohorts                       # 'high' is not 'High'
    kept = _ids(pipe.purged_documents)
    assert 103 not in kept and 104 in kept and 105 in kept and 106 in kept


def test_purge_threshold_is_a_parameter(spark, edge, tmp_path):
    pipe = phases.StudentPipeline(spark, edge, str(tmp_path), purge_max_grade=3.0)
    kept = _ids(pipe.purged_documents)
    assert 103 not in kept and 104 not in kept and 105 in kept


def test_key_report_finds_repeats_and_nulls(spark, edge):
    rows = {r["student_id"]: (r["n_rows"], r["n_distinct"]) for r in
            relational.check_student_keys(spark, edge).collect()}
    assert rows == {101: (2, 1), 102: (2, 2), None: (1, 1)}


def test_quality_report_counts(spark, edge):
    rows = {r["column_name"]: r for r in reports.survey_quality_report(spark, edge).collect()}
    assert rows["Grades"]["n_nan"] == 1 and rows["Grades"]["n_null"] == 1
    assert rows["Student_ID"]["n_null"] == 1 and rows["Gender"]["n_nan"] == 0
