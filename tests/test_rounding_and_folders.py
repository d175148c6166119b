"""Hand-worked cases: sums and rounding, invalid documents, lossless CSV, and streams over table folders."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.functions import exact_mean, exact_sum, mean_half_even
from cohortflow.operators import layout
from cohortflow.operators.integrity import KeyViolation, require_unique_key
from cohortflow.plans import activity as activity_jobs
from cohortflow.plans import models, phases
from cohortflow.sources.documents import parse_documents
from cohortflow.sources.store import publish_version, read_csv, read_current, write_csv
from cohortflow.streaming import activity, changes, documents, grades, survey
from tests.tables import survey_rows, write_table


def _one(spark, values, column):
    return spark.createDataFrame([(v,) for v in values], "x double").agg(column.alias("y")).first()["y"]


@pytest.mark.parametrize(("values", "expected"), [
    ([7.125], 7.12), ([8.345], 8.35), ([7.12, 7.13], 7.12), ([7.13, 7.14], 7.14), ([8.345, 8.3450001], 8.35), ([None], None),
    ([7.1250000001], 7.13), ([float("inf"), 1.0], float("inf")), ([-7.125], -7.12)])
def test_means_round_ties_to_even(spark, values, expected):
    assert _one(spark, values, mean_half_even("x")) == expected


def test_sums_keep_digits_and_large_values(spark):
    assert _one(spark, [0.1] * 10 + [None], exact_sum("x")) == 1.0
    assert _one(spark, [0.0000001, 0.0000002], exact_sum("x")) == pytest.approx(3e-7, abs=1e-15)
    assert _one(spark, [1e13, 0.5], exact_sum("x")) == 1e13 + 0.5
    assert _one(spark, [float("inf"), 1.0], exact_sum("x")) == float("inf")
    assert _one(spark, [None], exact_mean("x")) is None


def test_invalid_documents_go_to_quarantine(spark):
    bodies = {  # made up for the test, broken on purpose
        '{"student_id": 7} trailing': False, '{"student_id": 7}{"student_id": 8}': False, "{'student_id': 7}": False,
        '{"student_id": 7}] [{"student_id": 8}': False, '{"student_id": 7}, {"student_id": 8}': False,
        '{"student_id": 7}], "x": [{"student_id": 8}': False, '{"student_id": 7, "grades": NaN}': False,
        '{"student_id": 7, "note": "a ] b [", "x": [1, {"y": []}]}': True, '{"student_id": 9.0000001}': False, '{"student_id": 7': False, "[1]": False, "7": False, "": False, "null": False,
        '{"student_id": "7", "grades": "7.5"}': True, ' {"student_id": 7.0, "note": "a } b"} ': True}
    rows = spark.createDataFrame([(i, b, dt.datetime(2026, 1, 1)) for i, b in enumerate(bodies)],
                                 "doc_id long, body string, stored_at timestamp_ntz")
    parsed = {r["body"]: r for r in parse_documents(rows).collect()}
    assert {b: parsed[b]["reason"] is None for b in bodies} == bodies
    odd = rows.limit(1).withColumn("body", F.lit('{"student_id": 1, "grades": "7.5d", "sleep_hours_per_day": "Infinity"}'))
    row = parse_documents(odd).first()
    assert row["grades"] is None and row["sleep_hours_per_day"] is None


def test_csv_gives_back_every_text(spark, scratch):
    texts = ["", None, "a\nb", 'q"uo"te', "back\\slash", " space ", "comma,", "line\r\nbreak", '"', "\\"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, t string").repartition(3)
    write_csv(rows, f"{scratch}/csv")
    assert dict(map(tuple, read_csv(spark, f"{scratch}/csv", rows.schema).collect())) == dict(enumerate(texts))


STREAMS = [survey.stream_top_performers, survey.stream_grades, survey.stream_sorted_snapshot, survey.stream_cohort_counts,
           activity.stream_latest_activity, activity.stream_activity_daily_totals, activity.stream_late_entries,
           grades.stream_grade_report_means, documents.stream_document_intake, changes.stream_change_feed]


@pytest.fixture(scope="module")
def folder_tables(spark, data_root, tmp_path_factory):
    """The small tables as folders of three part files each."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in schemas.TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("stream", STREAMS, ids=lambda f: f.__name__)
def test_streams_read_folders_of_part_files(spark, sf_tiny, folder_tables, stream):
    single, folder = stream(spark, sf_tiny), stream(spark, folder_tables)
    assert single.count() > 0
    assert folder.exceptAll(single).isEmpty() and single.exceptAll(folder).isEmpty()


def test_cohort_counts_follow_newer_forms(spark, scratch):
    def forms(n, *rows):
        values = [(s, 1.0, 1.0, 1.0, 1.0, sport, stress, "F", grade, f"f{n}", dt.datetime(2026, 1, day))
                  for s, sport, stress, grade, day in rows]
        spark.createDataFrame(values, schemas.SURVEY_RECORDS).write.parquet(f"{scratch}/in/{n}")
        return {r["cohort"]: r["n_students"] for r in _counts(spark, f"{scratch}/in", f"{scratch}/out")}

    assert forms(1, (1, 6.0, "High", 9.0, 5), (2, 1.0, "Low", 8.0, 5)) == {"scholarship": 2, "counseling": 1, "sports": 1}
    assert forms(2, (1, 0.0, "Low", 9.0, 6), (2, 9.0, "High", 1.0, 4)) == {"scholarship": 2, "counseling": 0, "sports": 0}


def _counts(spark, source, out):
    from cohortflow.streaming.common import run_until_caught_up
    run_until_caught_up(survey.start_cohort_counts(spark, f"{source}/*", out, pattern="*.parquet"))
    return survey.read_current(spark, f"{out}/cohort_counts").collect()


def test_the_document_job_purges_and_counts(spark, sf_tiny, scratch):
    phases.document_cohorts(spark, sf_tiny, out_dir=scratch)
    with open(f"{scratch}/document_counts.json") as file:
        counts = json.load(file)
    purged = spark.read.json(f"{scratch}/documents/v-purged")
    assert counts["purged"] == purged.count() < counts["loaded"] and purged.where("grades <= 2").isEmpty()


def test_the_full_run_writes_all_jobs(spark, sf_tiny, scratch):
    rows = {r["output"]: r["n_rows"] for r in phases.run_all_phases(spark, sf_tiny, scratch).collect()}
    assert {"genders", "orphans", "quarantined_forms", "stacked_grade_outputs", "combined"} <= set(rows)
    assert set(os.listdir(f"{scratch}/dashboard")) == {"students", "documents", "grade_outputs", "combined", "mean_grade_by_stress"}


def test_only_a_value_too_large_for_a_file_stands_in_several(spark, scratch, monkeypatch):
    rows = spark.range(4000).select(F.when(F.col("id") % 4 > 0, F.lit(5.5)).otherwise((F.col("id") % 60) / 10).alias("x"), "id")

    def ranges(name):
        path = layout.write_range_clustered(rows, "x", f"{scratch}/{name}", 8)
        files = spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("x"))
        found = sorted(tuple(r)[1:] for r in files.collect())
        assert sum(n for _, _, n in found) == 4000
        return found

    whole = ranges("whole")
    assert len(whole) > 2 and all(a[1] < b[0] for a, b in zip(whole, whole[1:]))
    monkeypatch.setattr(layout, "files_for", lambda df: 8)  # as if the rows filled eight files of the target size
    split = ranges("split")
    assert all(a[1] < b[0] or a[1] == b[0] == 5.5 for a, b in zip(split, split[1:]))
    assert max(n for _, _, n in split) < 3000


def test_infinite_hours_do_not_fail_weekly_means(spark, scratch):
    write_table(scratch, "survey_records", survey_rows([(1, 1.0, 1.0, 1.0, 1.0, 1.0, "High", "F", 5.0)]))
    folder = write_table(scratch, "activity_log", [
        {"entry_id": i, "student_id": 1, "activity_date": dt.date(2026, 1, 5 + i), "study_hours": h, "recorded_at": dt.datetime(2026, 2, 1)}
        for i, h in enumerate([1.0000001, 2.0000002, None])] + [
        {"entry_id": 9, "student_id": 1, "activity_date": dt.date(2026, 1, 12), "study_hours": float("inf"), "recorded_at": dt.datetime(2026, 2, 1)}])
    means = [r["avg_study_hours"] for r in activity_jobs.weekly_study_by_stress(spark, folder).orderBy("week_start").collect()]
    assert means == [pytest.approx(1.50000015, abs=1e-12), float("inf")]


def test_a_repeated_key_keeps_the_old_version_of_a_table(spark, scratch):
    def check(rows):
        require_unique_key(rows, "k", "things")

    publish_version(spark.range(3).toDF("k"), f"{scratch}/t", check)
    for keys in ([1, 1], [None, 2]):
        with pytest.raises(KeyViolation):
            publish_version(spark.createDataFrame([(k,) for k in keys], "k long"), f"{scratch}/t", check)
    assert read_current(spark, f"{scratch}/t").count() == 3


def test_models_without_enough_rows_give_a_defined_result(spark, scratch):
    folder = write_table(scratch, "survey_records", survey_rows([(i, 1.0, 1.0, 1.0, 1.0, float(i == 3), "High", "F", 5.0) for i in (1, 3, 5)]))
    assert {tuple(r) for r in models.daily_hours_segments_kmeans(spark, folder).collect()} == {(1, 0), (3, 1), (5, 0)}
    assert {tuple(r) for r in models.grade_regression(spark, folder).collect()} == {(1, None), (3, None), (5, None)}
    assert {tuple(r) for r in models.stress_classifier(spark, folder).collect()} == {(1, None), (3, None), (5, None)}
    empty = write_table(f"{scratch}/empty", "survey_records", [])
    assert models.daily_hours_segments_kmeans(spark, empty).count() == 0


def test_the_combined_table_can_be_one_csv_file(spark, sf_tiny, scratch):
    rows = phases.combined_dataset(spark, sf_tiny, scratch, single_csv=True)
    files = [f for f in os.listdir(f"{scratch}/combined_csv") if f.endswith(".csv")]
    assert len(files) == 1 and read_csv(spark, f"{scratch}/combined_csv", rows.schema).count() == rows.count()
