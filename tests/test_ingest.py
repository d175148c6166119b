"""Loading jobs: change feed against a sequential replay, history law, intake, parsing."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortflow.plans import ingest
from cohortflow.sources.documents import parse_documents
from cohortflow.sources.tables import read_table
from tests.tables import survey_rows, write_table


def _nn(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    return None if isinstance(v, float) and math.isnan(v) else v


def _replay(spark, data_dir):
    """Applies the change feed one change at a time, in order, to the current rows."""
    start = ingest.current_student_rows(read_table(spark, data_dir, "survey_records")).toPandas()
    table = {int(r.student_id): {"stress_level": _nn(r.stress_level), "gender": _nn(r.gender),
                                 "grades": _nn(r.grades)} for r in start.itertuples()}
    changes = read_table(spark, data_dir, "record_changes").dropDuplicates().toPandas()
    changes["opn"] = changes.op.str.strip().str.lower()
    changes = changes[changes.opn.isin(["insert", "update", "delete"])].sort_values(["changed_at", "change_id"])
    for r in changes.itertuples():
        sid = int(r.student_id)
        values = {"stress_level": _nn(r.stress_level), "gender": _nn(r.gender), "grades": _nn(r.grades)}
        if r.opn == "insert":
            table[sid] = values
        elif r.opn == "update" and sid in table:
            table[sid].update({k: v for k, v in values.items() if v is not None})
        elif r.opn == "delete":
            table.pop(sid, None)
    return {sid: (v["stress_level"], v["gender"], v["grades"]) for sid, v in table.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_feed_equals_sequential_replay(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r["student_id"]: (r["stress_level"], r["gender"], _nn(r["grades"]))
           for r in ingest.apply_change_feed(spark, data_dir, scratch).collect()}
    assert got == _replay(spark, data_dir)
    again = {r["student_id"]: (r["stress_level"], r["gender"], _nn(r["grades"]))
             for r in ingest.apply_change_feed(spark, data_dir, scratch).collect()}
    assert again == got


def test_grade_history_split_loads_equal_one_load(spark, sf_tiny, tmp_path):
    survey = read_table(spark, sf_tiny, "survey_records")
    cut = survey.agg(F.percentile_approx("Received_At", 0.5)).first()[0]
    split_dir, whole_dir = str(tmp_path / "split"), str(tmp_path / "whole")
    first = ingest.load_grade_history(spark, survey.where(F.col("Received_At") < F.lit(cut)), split_dir)
    second = ingest.load_grade_history(spark, survey, split_dir)
    assert first > 0 and second > 0
    assert ingest.load_grade_history(spark, survey, split_dir) == 0   # a rerun adds nothing
    ingest.load_grade_history(spark, survey, whole_dir)
    split = sorted(map(tuple, ingest.read_grade_history(spark, split_dir).collect()))
    whole = sorted(map(tuple, ingest.read_grade_history(spark, whole_dir).collect()))
    assert split == whole
    assert [r[0] for r in split] == list(range(1, len(split) + 1))


def test_survey_intake_rerun_changes_nothing(spark, sf_tiny, scratch):
    first = sorted(map(tuple, ingest.ingest_survey_records(spark, sf_tiny, scratch).collect()), key=str)
    second = sorted(map(tuple, ingest.ingest_survey_records(spark, sf_tiny, scratch).collect()), key=str)
    assert first == second


def test_survey_intake_quarantines_impossible_values(spark, tmp_path):
    rows = survey_rows([
        (1, 5.0, 1.0, 8.0, 2.0, 3.0, "Low", "Male", 7.0),
        (2, 25.0, 1.0, 8.0, 2.0, 3.0, "Low", "Male", 7.0),
        (3, 5.0, 1.0, 8.0, 2.0, 3.0, "Low", "Male", 12.5),
        (4, float("nan"), None, 8.0, 2.0, 3.0, " Low", "Male", None),
    ])
    data = write_table(str(tmp_path / "in"), "survey_records", rows)
    clean = ingest.ingest_survey_records(spark, data, str(tmp_path / "out"))
    assert sorted(r["student_id"] for r in clean.collect()) == [1, 4]
    assert clean.where("student_id = 4").first()["stress_level"] == " Low"
    quarantine = spark.read.parquet(ingest.current_version_path(spark, str(tmp_path / "out" / "quarantine")))
    assert sorted(r["student_id"] for r in quarantine.collect()) == [2, 3]


def test_document_parsing(spark):
    # Made-up document bodies for the test.
    bodies = [
        (1, '{"student_id": 7, "grades": "7.48", "sleep_hours_per_day": 8}'),
        (2, '{"student_id": "8", "grades": 6.5, "note": "Ünïcode ✓"}'),
        (3, '{"student_id": 9.0, "stress_level": "High"}'),
        (4, '{"student_id": 10, "grades": 8.5'),
        (5, '[1, 2]'),
        (6, '{"grades": 5.0}'),
        (7, '{"student_id": "abc"}'),
        (8, '{"student_id": 11, "grades": "n/a", "gender": null}'),
    ]
    docs = spark.createDataFrame([(i, b, dt.datetime(2026, 1, 1)) for i, b in bodies],
                                 "doc_id bigint, body string, stored_at timestamp_ntz")
    parsed = {r["doc_id"]: r for r in parse_documents(docs).collect()}
    assert parsed[1]["reason"] is None and parsed[1]["grades"] == 7.48 and parsed[1]["sleep_hours_per_day"] == 8.0
    assert parsed[2]["student_id"] == 8 and parsed[3]["student_id"] == 9
    assert parsed[3]["stress_level"] == "High" and parsed[3]["grades"] is None
    assert [i for i, r in parsed.items() if r["reason"] is not None] == [4, 5, 6, 7]
    assert parsed[8]["reason"] is None and parsed[8]["grades"] is None and parsed[8]["gender"] is None


def test_text_lines_typing(spark, tmp_path):
    # Made-up typed form lines for the test.
    lines = [
        ("f.csv", 2, " 12 ", "7.5", "1", "8", "2", "5", "High", " Male ", "10"),
        ("f.csv", 3, "13.0", "", "NA", "8", "2", "5", "", "Female", "9.50"),
        ("f.csv", 4, "14", "7,5", "1", "8", "2", "5", "Low", "Male", "7"),
        ("f.csv", 5, "", "7.5", "1", "8", "2", "5", "Low", "Male", "7"),
        ("f.csv", 6, "16", "7.5", "1", "8", "2", "5", "Low", "Male", "1e1"),
        ("f.csv", 7, "17.5", "7.5", "1", "8", "2", "5", "Low", "Male", "7"),
        ("f.csv", 8, "18", "-1", "+2", ".5", "2.", "5", "Low", "Male", "seven"),
    ]
    cols = ["file_name", "line_no", "student_id", "study_hours_per_day", "extracurricular_hours_per_day",
            "sleep_hours_per_day", "social_hours_per_day", "physical_activity_hours_per_day",
            "stress_level", "gender", "grades"]
    rows = [dict(zip(cols, line)) for line in lines]
    data = write_table(str(tmp_path / "in"), "survey_text_rows", rows)
    typed = {r["line_no"]: r for r in ingest.ingest_survey_text(spark, data, str(tmp_path / "out")).collect()}
    assert sorted(typed) == [2, 3]
    assert typed[2]["student_id"] == 12 and typed[2]["grades"] == 10.0 and typed[2]["gender"] == " Male "
    assert typed[3]["student_id"] == 13 and typed[3]["study_hours_per_day"] is None
    assert typed[3]["extracurricular_hours_per_day"] is None and typed[3]["stress_level"] is None
    bad = {r["line_no"]: r["failing_column"] for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()}
    assert bad == {4: "study_hours_per_day", 5: "student_id", 6: "grades", 7: "student_id", 8: "grades"}
