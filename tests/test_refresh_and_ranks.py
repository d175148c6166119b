"""Tables kept current by appending, the refreshed combined table, and ranks within groups."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import types as T

from cohortflow.operators.ranks import exact_median, value_ranks
from cohortflow.plans import grades, refresh
from cohortflow.plans.phases import combined_dataset
from cohortflow.sources import appended
from tests.tables import survey_rows, write_table

KV = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_appended_rows_replace_older_ones_also_after_merges(spark, scratch, monkeypatch):
    monkeypatch.setattr(appended, "MERGE_AFTER", 3)
    expected = {}
    assert appended.newest_rows(spark, f"{scratch}/t", ["k"], KV).count() == 0
    for n in range(8):
        rows = {k: f"{n}-{k}" if k % 3 else None for k in range(n, 12, n + 1)}
        assert appended.next_number(spark, f"{scratch}/t") == n
        for _ in range(2):  # a repeated write changes nothing
            appended.append_rows(spark.createDataFrame(list(rows.items()), KV), f"{scratch}/t", ["k"], KV, n)
        expected |= rows
        assert {r["k"]: r["v"] for r in appended.newest_rows(spark, f"{scratch}/t", ["k"], KV).collect()} == expected
    only = spark.createDataFrame([(2, ""), (2, ""), (99, "")], KV)
    assert [tuple(r) for r in appended.newest_rows(spark, f"{scratch}/t", ["k"], KV, only).collect()] == [(2, expected[2])]
    os.remove(f"{scratch}/t/_write=000000000007/_SUCCESS")  # an unfinished write doesn't count
    assert appended.next_number(spark, f"{scratch}/t") == 7


def _forms(records, day):
    """Made-up forms: (id, stress level, gender, grade)."""
    return survey_rows([(i, 5.0, 1.0, 7.0, 2.0, 1.0, stress, gender, grade) for i, stress, gender, grade in records],
                       dt.datetime(2026, 5, day, 8))


def test_refreshes_equal_a_full_rebuild(spark, scratch):
    arrivals = [
        _forms([(1, "High", "Male", 9.9), (2, "Low", "Female", 1.5), (3, None, None, None), (2001, "Low", "M", 7.0)], 1),
        _forms([(2, "Low", "Female", 1.5), (3, None, None, float("nan")), (None, "Low", "M", 4.0)], 2),  # nothing new
        _forms([(1, "Low", "Male", 9.9), (4, "High", "F", 9.75), (2001, "Low", "M", 2.0), (2, "Low", "Female", 3.0)], 4),
        _forms([(2, "High", "Female", 8.0), (5, "Low", "M", 5.0)], 3),  # arrives late
        [],
    ]
    seen, table = [], f"{scratch}/combined"
    expected = [{1: "added", 2: "added", 3: "added", 2001: "added"}, {}, {1: "changed", 2: "changed", 4: "added", 2001: "removed"}, {5: "added"}, {}]
    for i, forms in enumerate(arrivals):
        seen += forms
        before = _files(table)
        folder = write_table(f"{scratch}/{i}", "survey_records", forms)
        changes = refresh.refresh_combined(refresh.read_table(spark, folder, "survey_records"), table)
        assert {r["student_id"]: r["change"] for r in changes.collect()} == expected[i]
        assert before.items() <= _files(table).items(), "files of other students must stay as they are"
        rebuilt = combined_dataset(spark, write_table(f"{scratch}/all{i}", "survey_records", seen))
        names = refresh.COMBINED_ROW.fieldNames()
        assert sorted(map(str, refresh.read_combined(spark, table).select(names).collect())) == sorted(map(str, rebuilt.select(names).collect()))


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_ranks_and_medians_equal_a_plain_sort(spark, partitions):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, -0.0, 0.0, *(rng.randint(0, 900) / 100 for _ in range(9))])) for _ in range(3000)]
    rows += [("one", 4.0), ("none", None)]
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        ranks = value_ranks(spark.createDataFrame(rows, "g string, x double"), "g", "x").checkpoint()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    groups = {g: sorted(x + 0.0 for h, x in rows if h == g and x is not None) for g in ("a", "b", None, "one")}
    expected = {(g, x, own.count(x), sum(y > x for y in own), len(own)) for g, own in groups.items() for x in own}
    assert {(r["g"], r["x"] + 0.0, *r[2:]) for r in ranks.collect()} == expected
    medians = {r["g"]: tuple(r)[1:] for r in exact_median(ranks, "g", "x").collect()}
    assert medians == {g: (len(own), (own[(len(own) - 1) // 2] + own[len(own) // 2]) / 2, own[0], own[-1]) for g, own in groups.items()}


def test_course_ranks_by_hand(spark, scratch):
    reports = [(1, "MATH", 9.0), (2, "MATH", 7.5), (3, "MATH", 9.0), (4, "MATH", 2.0), (5, "ART", 3.0), (6, "ART", float("nan")),
               (7, "ART", 12.5), (8, "ART", None), (2, "MATH", 7.5)]
    folder = write_table(scratch, "grade_reports", [
        {"report_id": i, "student_id": i % 2 or None, "term": "2026-spring", "course_code": c, "grade_value": g} for i, c, g in reports])
    found = {r["report_id"]: (r["n_reports"], r["course_rank"], r["percentile"]) for r in grades.course_grade_ranks(spark, folder).collect()}
    assert found == {1: (4, 1, 100.0), 3: (4, 1, 100.0), 2: (4, 3, 50.0), 4: (4, 4, 25.0), 5: (1, 1, 100.0)}


def test_subtotals_differ_from_missing_labels(spark, scratch):
    write_table(scratch, "survey_records", _forms([(1, "High", None, 5.0), (2, "High", "F", 5.0)], 1))
    folder = write_table(scratch, "grade_reports", [
        {"report_id": i, "student_id": s, "term": t, "course_code": "ART", "grade_value": g}
        for i, s, t, g in [(1, 1, "s", 4.0), (2, 1, "f", 6.0), (3, 2, "s", 9.0), (4, 9, "s", 1.0), (1, 1, "s", 4.0)]])
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in grades.grade_cube(spark, folder).collect()}
    assert rows[(False, False, False, None, None, None)] == (2, 3, pytest.approx(19 / 3))
    assert rows[(True, False, False, None, None, None)] == (1, 2, 5.0)
    assert rows[(True, True, True, "F", "High", "s")] == (1, 1, 9.0)
    assert len(rows) == 1 + 2 + 1 + 2 + 2 + 3 + 2 + 3
