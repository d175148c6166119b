"""Property tests: order-free change merge, gap-free ids, lossless split, repeatable runs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortflow.operators.changes import merge_changes
from cohortflow.operators.positions import with_position
from cohortflow.plans import phases, relational
from cohortflow.sources.survey import read_current_rows

FIELDS = ["stress_level", "gender", "grades"]
SLOW = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

levels = st.sampled_from([None, "High", "Low", "Medium"])
genders = st.sampled_from([None, "Male", "Female"])
grades = st.sampled_from([None, 2.0, 7.5, 9.75])
change = st.tuples(st.sampled_from(["insert", "update", "delete", " UPDATE", "merge"]),
                   st.integers(1, 4), st.integers(0, 5), levels, genders, grades)
start_row = st.tuples(st.integers(1, 4), levels, genders, grades)


def _replay(start, changes):
    table = {}
    for sid, level, gender, grade in start:
        table[sid] = {"stress_level": level, "gender": gender, "grades": grade}
    for cid, (op, sid, minute, level, gender, grade) in sorted(
            enumerate(changes), key=lambda c: (c[1][2], c[0])):
        op = op.strip().lower()
        values = {"stress_level": level, "gender": gender, "grades": grade}
        if op == "insert":
            table[sid] = values
        elif op == "update" and sid in table:
            table[sid].update({k: v for k, v in values.items() if v is not None})
        elif op == "delete":
            table.pop(sid, None)
    return {sid: (v["stress_level"], v["gender"], v["grades"]) for sid, v in table.items()}


@SLOW
@given(st.lists(start_row, max_size=4, unique_by=lambda r: r[0]), st.lists(change, max_size=12),
       st.booleans())
def test_merge_equals_replay_in_any_order(spark, start, changes, deliver_twice):
    base = dt.datetime(2026, 1, 1)
    rows = [(cid, base + dt.timedelta(minutes=m), op, sid, level, gender, grade)
            for cid, (op, sid, m, level, gender, grade) in enumerate(changes)]
    feed = list(reversed(rows)) + (rows[:3] if deliver_twice else [])
    schema = ("change_id bigint, changed_at timestamp_ntz, op string, student_id bigint, "
              "stress_level string, gender string, grades double")
    start_df = spark.createDataFrame(start, "student_id bigint, stress_level string, gender string, grades double")
    merged = merge_changes(start_df, spark.createDataFrame(feed, schema), "student_id", FIELDS)
    got = {r["student_id"]: (r["stress_level"], r["gender"], r["grades"]) for r in merged.collect()}
    assert got == _replay(start, changes)


@SLOW
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 10**6)), min_size=1, max_size=60,
                unique_by=lambda r: r[1]), st.integers(1, 6))
def test_positions_follow_the_order_at_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "g int, k bigint").repartition(parts)
    got = {r["k"]: r["p"] for r in with_position(df, [F.col("g").desc(), "k"], "p").collect()}
    expected = {k: i + 1 for i, (g, k) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))}
    assert got == expected


def test_split_tables_join_back_to_the_current_rows(spark, sf_tiny):
    norm = relational.normalize(read_current_rows(spark, sf_tiny))
    rebuilt = (norm.students.join(norm.genders, "gender_id")
               .join(norm.grades, "student_id").join(norm.daily_activities, "student_id")
               .select("student_id", "study_hours", "extracurricular_hours", "sleep_hours", "social_hours",
                       "physical_activity_hours", "stress_level", F.col("gender_name").alias("gender"),
                       F.col("grade_value").alias("grades")))
    source = norm.cleaned.drop("gender_id")
    assert sorted(map(tuple, rebuilt.collect()), key=str) == sorted(map(tuple, source.collect()), key=str)
    ids = sorted(r["grade_id"] for r in norm.grades.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_whole_run_is_repeatable(spark, sf_tiny, tmp_path):
    first = sorted(map(tuple, phases.run_all_phases(spark, sf_tiny, str(tmp_path / "a")).collect()))
    again = sorted(map(tuple, phases.run_all_phases(spark, sf_tiny, str(tmp_path / "a")).collect()))
    other = sorted(map(tuple, phases.run_all_phases(spark, sf_tiny, str(tmp_path / "b")).collect()))
    assert first == again == other
