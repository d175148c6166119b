"""Merged records, forms in force, change history and erasure, on small tables made up for the tests."""

import datetime as dt

from cohortflow import schemas
from cohortflow.plans import student_records
from tests.tables import survey_rows, write_table

DAY = dt.datetime(2026, 3, 1, 9)


def form(sid, stress, grades, at):
    return survey_rows([(sid, 1.0, None, 8.0, 2.0, 1.0, stress, "Female", grades)], at)[0]


def change(number, op, sid=1, stress=None, grades=None):
    return {"change_id": number, "changed_at": DAY + dt.timedelta(minutes=number), "op": op, "student_id": sid,
            "stress_level": stress, "grades": grades}


def test_history_of_a_student_with_most_changes(spark, tmp_path):
    """Over several ranges of changes, the row after each change is the row before the next one."""
    changes = [change(i, "delete" if i % 50 == 0 else "insert" if i % 50 == 1 else "update", grades=float(i % 7) or None)
               for i in range(1, 400)]
    changes += [change(1000, " UPDATE ", sid=2, stress="Low"), change(1001, "merge", sid=2, stress="High"),
                change(1002, "update", sid=3, stress="Low"), change(1000, " UPDATE ", sid=2, stress="Low")]
    write_table(str(tmp_path), "record_changes", changes)
    write_table(str(tmp_path), "survey_records", [form(1, "High", 5.0, DAY), form(2, "High", 6.0, DAY)])
    rows = {r["change_id"]: r for r in student_records.audit_record_changes(spark, str(tmp_path)).collect()}
    assert len(rows) == 402
    present, grades = True, 5.0
    for c in changes[:399]:
        row = rows[c["change_id"]]
        assert (row["existed_before"], row["old_grades"]) == (present, grades)
        if c["op"] == "update":
            grades = c["grades"] or grades if present else None
        else:
            present, grades = c["op"] == "insert", c["grades"] if c["op"] == "insert" else None
        assert (row["exists_after"], row["new_grades"]) == (present, grades)
    assert (rows[1000]["old_stress_level"], rows[1000]["new_stress_level"]) == ("High", "Low")
    assert (rows[1001]["op"], rows[1001]["new_stress_level"], rows[1001]["new_grades"]) == ("merge", "Low", 6.0)
    assert not rows[1002]["existed_before"] and not rows[1002]["exists_after"]


def test_later_forms_leave_earlier_days_alone(spark, tmp_path):
    entries = [{"entry_id": i, "student_id": 1, "activity_date": (DAY + dt.timedelta(days=i)).date(), "study_hours": 2.0,
                "recorded_at": DAY} for i in range(-1, 4)]
    write_table(str(tmp_path), "activity_log", entries)
    forms = [form(1, "Low", 5.0, DAY), form(1, "High", None, DAY + dt.timedelta(hours=2)),
             form(1, "Moderate", 7.0, DAY + dt.timedelta(days=2))]
    write_table(str(tmp_path), "survey_records", forms)
    rows = student_records.match_activity_to_form(spark, str(tmp_path)).orderBy("activity_date").collect()
    assert [(r["stress_level"], r["grades"]) for r in rows] == [
        (None, None), ("High", None), ("High", None), ("Moderate", 7.0), ("Moderate", 7.0)]


def test_sources_fill_each_others_gaps(spark, tmp_path):
    write_table(str(tmp_path), "survey_records", [form(1, None, None, DAY)])
    write_table(str(tmp_path), "student_docs", [
        {"doc_id": 1, "stored_at": DAY, "body": '{"student_id": 1, "grades": 4}'},
        {"doc_id": 2, "stored_at": DAY, "body": '{"student_id": 1, "stress_level": "Low"}'},
        {"doc_id": 3, "stored_at": DAY, "body": '{"student_id": 9'}])
    write_table(str(tmp_path), "survey_text_rows", [
        {"file_name": "a", "line_no": 2, "student_id": " 1", "grades": "7.5", "stress_level": "High"},
        {"file_name": "a", "line_no": 3, "student_id": "2", "grades": "seven"}, {"file_name": "a", "line_no": 4, "student_id": "3"}])
    rows = {r["student_id"]: r for r in student_records.merge_student_sources(spark, str(tmp_path)).collect()}
    assert set(rows) == {1, 3}
    assert (rows[1]["stress_level"], rows[1]["grades"], rows[1]["gender"]) == ("Low", 7.5, "Female")
    assert [rows[3][c] for c in ("in_survey", "in_documents", "in_typed")] == [False, False, True]


def test_erasing_again_removes_nothing(spark, sf_small, tmp_path):
    removed = student_records.erase_deleted_students(spark, sf_small, f"{tmp_path}/clean")
    total = {r["table_name"]: r["n"] for r in removed.groupBy("table_name").agg({"n_removed": "sum"}).toDF("table_name", "n").collect()}
    assert total
    for name in set(schemas.TABLES) - {"record_changes"}:
        before, after = (spark.read.parquet(f"{d}/{name}.parquet").count() for d in (sf_small, f"{tmp_path}/clean"))
        assert before - after == total.get(name, 0)
    assert student_records.erase_deleted_students(spark, f"{tmp_path}/clean", f"{tmp_path}/again").isEmpty()


def test_history_by_hand(spark, scratch):
    minute = dt.timedelta(minutes=1)
    forms = [form(1, "Low", 7.0, DAY), form(1, "Low", 7.0, DAY + 2 * minute), form(1, None, float("nan"), DAY + 9 * minute),
             form(2, "High", 5.0, DAY + 4 * minute), form(None, "High", 5.0, DAY)]
    changes = [change(1, "update"), change(3, " Update ", grades=8.0), change(5, "DELETE"), change(6, "update", grades=1.0),
               change(7, "archive"), change(4, "delete", sid=2), change(8, "update", sid=3, grades=2.0)]
    write_table(scratch, "survey_records", survey_rows([]) + forms)
    write_table(scratch, "record_changes", changes + changes[2:4])
    rows = student_records.student_history(spark, scratch).orderBy("student_id", "valid_from").collect()
    assert [tuple(r) for r in rows] == [
        (1, DAY, DAY + 3 * minute, "Low", "Female", 7.0), (1, DAY + 3 * minute, DAY + 5 * minute, "Low", "Female", 8.0),
        (1, DAY + 9 * minute, None, None, "Female", None)]


def test_history_of_one_busy_student_is_the_same_over_many_ranges(spark, scratch):
    minute = dt.timedelta(minutes=1)
    write_table(scratch, "survey_records", [form(1, "Low", 0.0, DAY)])
    write_table(scratch, "record_changes", [change(n, "update", grades=float(n // 10)) for n in range(1, 4000)])
    rows = student_records.student_history(spark, scratch).orderBy("valid_from").collect()
    assert [(r["valid_from"], r["grades"]) for r in rows] == [(DAY + 10 * n * minute, float(n)) for n in range(400)]
    assert [r["valid_to"] for r in rows] == [r["valid_from"] for r in rows[1:]] + [None]
