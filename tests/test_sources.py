"""Sources and sinks: CSV and JSON Lines round trips, versioned tables, SQL, helpers."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow import schemas
from cohortflow.operators.frames import run_sql, union_by_name
from cohortflow.operators.mutations import insert_rows
from cohortflow.sources import store
from cohortflow.sources.documents import document_text, to_documents

ROWS = [(1, 6.9, 3.8, 8.7, 2.8, 1.8, "Moderate", " Female", 7.48),
        (2, None, 3.5, 8.0, 4.2, 3.0, "Low", "Male, junior", 10.0),
        (3, 5.1, 3.9, 9.2, 1.2, 4.6, None, "", None)]


def _docs(spark):
    return spark.createDataFrame(ROWS, schemas.STUDENT_DOCUMENT)


def test_csv_round_trip_keeps_spaces_commas_and_nulls(spark, scratch):
    docs = _docs(spark)
    store.write_csv(docs, f"{scratch}/with_header")
    back = store.read_csv(spark, f"{scratch}/with_header", schemas.STUDENT_DOCUMENT)
    expected = docs.collect()
    assert [tuple(r) for r in sorted(back.collect(), key=lambda r: r[0])] == \
        [tuple(r.values()) if isinstance(r, dict) else tuple(r) for r in expected]
    store.write_csv(docs, f"{scratch}/no_header", header=False)
    plain = store.read_csv(spark, f"{scratch}/no_header", schemas.STUDENT_DOCUMENT, header=False)
    assert plain.count() == 3


def test_csv_inferred_and_string_scans(spark, scratch):
    store.write_csv(_docs(spark).coalesce(1), f"{scratch}/csv")
    assert len([f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]) == 1
    inferred = store.read_csv_inferred(spark, f"{scratch}/csv")
    assert dict(inferred.dtypes)["grades"] == "double" and dict(inferred.dtypes)["student_id"] == "int"
    strings = store.read_csv_strings(spark, f"{scratch}/csv")
    assert set(dict(strings.dtypes).values()) == {"string"}


def test_csv_folders_read_one_by_one_and_empty_ones_skipped(spark, scratch):
    store.write_csv(_docs(spark), f"{scratch}/ten")
    store.write_csv(_docs(spark).select("student_id", "grades"), f"{scratch}/two")
    os.makedirs(f"{scratch}/empty")
    narrow = T.StructType([T.StructField("student_id", T.LongType()), T.StructField("grades", T.DoubleType())])
    frames = store.read_csv_dirs(spark, {"ten": f"{scratch}/ten", "two": f"{scratch}/two",
                                         "empty": f"{scratch}/empty"},
                                 {"ten": schemas.STUDENT_DOCUMENT, "two": narrow, "empty": narrow})
    assert set(frames) == {"ten", "two"}
    stacked = union_by_name(frames.values())
    assert stacked.count() == 6 and stacked.where("gender IS NULL").count() == 3
    assert union_by_name([], spark, narrow).count() == 0


def test_json_lines_round_trip_and_append(spark, scratch):
    docs = _docs(spark)
    store.write_json_lines(docs, f"{scratch}/docs")
    store.append_json_lines(docs.where("student_id = 1"), f"{scratch}/docs")
    back = store.read_json_lines(spark, f"{scratch}/docs", schemas.STUDENT_DOCUMENT)
    assert back.count() == 4 and back.where("student_id = 1").count() == 2
    assert back.where("student_id = 3").first()["grades"] is None


def test_versioned_table_keeps_old_version_when_check_fails(spark, scratch):
    table = f"{scratch}/t"
    first = store.create_empty_table(spark, schemas.STUDENT_DOCUMENT, table)
    assert store.current_version(spark, table) == first
    second = store.publish_version(_docs(spark), table)
    assert store.read_current(spark, table).count() == 3

    def reject(df):
        raise ValueError("rejected")

    try:
        store.publish_version(_docs(spark), table, check=reject)
    except ValueError:
        pass
    assert store.current_version(spark, table) == second


def test_documents_as_json_text_leave_out_nulls(spark):
    extra = _docs(spark).withColumn("gender_id", F.lit(1))
    assert to_documents(extra).columns == schemas.STUDENT_DOCUMENT.fieldNames()
    texts = {r[0] for r in document_text(extra).collect()}
    assert any('"student_id":3' in t and "grades" not in t for t in texts)


def test_sql_over_named_frames_and_inserts(spark):
    docs = _docs(spark)
    more = insert_rows(docs, spark.createDataFrame([(4, None, None, None, None, None, "High", "F", 9.9)],
                                                   schemas.STUDENT_DOCUMENT))
    out = run_sql(spark, "SELECT COUNT(*) AS n FROM students WHERE grades >= 7", {"students": more})
    assert out.first()["n"] == 3


def test_every_job_is_listed_once():
    from cohortflow import jobs
    listed = [name for module in jobs._MODULES for name in module.JOBS]
    assert sorted(listed) == sorted(jobs.all_jobs()) and all(callable(f) for f in jobs.all_jobs().values())


def test_command_line_runs_a_job(spark, sf_tiny, scratch):
    from cohortflow.__main__ import main
    assert main(["gender_stress_counts", "--data-dir", sf_tiny, "--output", f"{scratch}/out",
                 "--format", "json"]) == 0
    assert spark.read.json(f"{scratch}/out").count() > 0
