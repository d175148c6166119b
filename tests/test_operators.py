"""Operators: gap-free ids, clustered layout, sketches, key checks, row changes."""

import glob
import os

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortflow.operators.mutations import delete_where, replace_by_key, update_where
from cohortflow.operators.positions import with_position
from cohortflow.plans import activity, grades, relational, reports
from cohortflow.plans.survey_sql import CURRENT_ROWS_CTE


def test_positions_are_gap_free_and_partition_independent(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    order = [F.col("g").desc(), F.col("k").asc()]
    one = {r["k"]: r["p"] for r in with_position(base.coalesce(1), order, "p").collect()}
    many = {r["k"]: r["p"] for r in with_position(base.repartition(8), order, "p").collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 5001))


def test_positions_can_continue_from_an_offset(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    ids = sorted(r["p"] for r in with_position(df, ["k"], "p", start=101).collect())
    assert ids == list(range(101, 111))


def test_grade_ids_same_at_any_parallelism(spark, sf_small):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = {r["report_id"]: r["grade_id"] for r in grades.assign_grade_ids(spark, sf_small).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = {r["report_id"]: r["grade_id"] for r in grades.assign_grade_ids(spark, sf_small).collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))


def test_clustered_files_share_at_most_one_value(spark, sf_small, scratch):
    df = activity.cluster_activities_by_study_hours(spark, sf_small, out_dir=scratch, n_files=6)
    assert df.count() == spark.read.parquet(f"{sf_small}/activity_log.parquet").count()
    ranges, special = [], 0
    for path in glob.glob(os.path.join(scratch, "activity_log", "*.parquet")):
        col = pq.read_table(path, columns=["study_hours"]).column(0).to_pylist()
        values = [v for v in col if v is not None and v == v]
        if len(values) != len(col):
            assert not values, f"{path} mixes NULL/NaN with numbers"
            special += 1
            continue
        if values:
            ranges.append((min(values), max(values)))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:])), ranges
    assert special >= 1


def test_range_filter_reads_only_matching_files(spark, sf_small, scratch):
    activity.cluster_activities_by_study_hours(spark, sf_small, out_dir=scratch, n_files=8)
    clustered = spark.read.parquet(os.path.join(scratch, "activity_log"))
    selective = relational.study_hours_above(clustered, 9.5)
    plan = selective._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(study_hours,9.5)" in plan.replace(" ", "")
    skippable = total = 0
    for path in glob.glob(os.path.join(scratch, "activity_log", "*.parquet")):
        meta = pq.ParquetFile(path).metadata
        index = meta.schema.to_arrow_schema().get_field_index("study_hours")
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(index).statistics
            total += 1
            if stats is None or not stats.has_min_max or stats.max <= 9.5:
                skippable += 1
    assert skippable >= total // 2, (skippable, total)
    original = relational.filter_study_hours(spark, sf_small, 9.5)
    assert sorted(map(tuple, selective.collect())) == sorted(map(tuple, original.collect()))


def test_approx_active_students_within_five_percent(spark, sf_small):
    exact = dict(duckdb.sql(
        f"SELECT activity_date, COUNT(DISTINCT student_id) FROM read_parquet('{sf_small}/activity_log.parquet') "
        "GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in activity.approx_active_students_per_day(spark, sf_small).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_top_loggers_bounds(spark, sf_small):
    counts = dict(duckdb.sql(
        f"SELECT student_id, COUNT(*) FROM read_parquet('{sf_small}/activity_log.parquet') GROUP BY 1").fetchall())
    n = sum(counts.values())
    top = activity.approx_top_loggers(spark, sf_small).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    assert all(abs(r["approx_rows"] - counts[r["student_id"]]) <= 0.001 * n for r in top)
    heavy = {s for s, c in counts.items() if c > 0.01 * n}
    assert heavy <= {r["student_id"] for r in top}


def test_approx_quantiles_rank_error(spark, sf_small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW survey_records AS SELECT * FROM read_parquet('{sf_small}/survey_records.parquet')")
    rows = con.execute(CURRENT_ROWS_CTE + " SELECT Stress_Level, Grades FROM current_rows "
                       "WHERE Grades IS NOT NULL AND Stress_Level IS NOT NULL").fetchall()
    groups = {}
    for level, g in rows:
        groups.setdefault(level, []).append(g)
    got = {r["stress_level"]: r for r in reports.approx_grade_quantiles_by_stress(spark, sf_small).collect()}
    assert set(got) == set(groups)
    for level, values in groups.items():
        values.sort()
        n = len(values)
        assert got[level]["n_students"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[level][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_row_changes_skip_null_conditions(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k bigint, v string")
    updated = update_where(df, F.col("k") == 1, {"v": "z"})
    assert sorted(updated.collect(), key=str) == sorted([(1, "z"), (2, "b"), (None, "c")], key=str)
    kept = delete_where(df, F.col("k") == 2)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "a"), (None, "c")], key=str)
    rows = spark.createDataFrame([(2, "new"), (5, "five")], "k bigint, v string")
    replaced = replace_by_key(df, rows, ["k"])
    assert replaced.count() == 4 and replaced.where("k = 2").first()["v"] == "new"
    assert replace_by_key(replaced, rows, ["k"]).count() == 4


def test_crud_sequence_is_repeatable(spark, sf_tiny, scratch):
    first = sorted(map(tuple, relational.apply_crud_sequence(spark, sf_tiny, scratch).collect()))
    second = sorted(map(tuple, relational.apply_crud_sequence(spark, sf_tiny, scratch).collect()))
    assert first == second
    assert not [r for r in first if r[0] == 2001]


def test_plans_stay_in_the_jvm_and_push_filters(spark, sf_small):
    for job in (relational.student_summary, activity.latest_activity_per_day, activity.daily_activity_totals,
                reports.grade_median_by_stress):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    plan = relational.filter_study_hours(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(study_hours), GreaterThan(study_hours,5.0)]" in plan
    scan = relational.join_study_hours(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<entry_id:bigint,student_id:bigint,study_hours:double>" in scan


def test_gender_ids_are_gap_free_at_any_partitioning(spark, sf_small):
    from cohortflow.sources.survey import read_current_rows
    current = read_current_rows(spark, sf_small)
    one, many = ({r["gender_name"]: r["gender_id"] for r in relational.gender_dimension(current.repartition(n)).collect()}
                 for n in (1, 7))
    assert one == many and sorted(one.values()) == list(range(1, len(one) + 1))


def test_file_count_follows_input_size(spark, sf_small):
    from cohortflow.operators.layout import files_for
    log = spark.read.parquet(f"{sf_small}/activity_log.parquet")
    assert files_for(log) == 1
    assert files_for(log, target_bytes=1024) > 10


def test_skew_safe_join_spreads_a_key_with_a_third_of_the_rows(spark):
    from cohortflow.operators.joins import hot_keys, skew_safe_join
    facts = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).cast("long").alias("k"),
        F.col("id").alias("v"))
    dim = spark.range(1, 1000).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    assert [tuple(r) for r in hot_keys(facts, "k", 8).collect()] == [(1, 3)]
    joined = skew_safe_join(facts, dim, "k", parts=8)
    plain = facts.join(dim, "k")
    assert sorted(map(tuple, joined.select("k", "v", "w").collect())) == \
        sorted(map(tuple, plain.select("k", "v", "w").collect()))
    assert hot_keys(dim, "k", 8).isEmpty()
    saved = {k: spark.conf.get(k, None) for k in ("spark.sql.adaptive.coalescePartitions.enabled",
                                                  "spark.sql.autoBroadcastJoinThreshold",
                                                  "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        joined = skew_safe_join(facts, dim, "k", parts=8)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "_salt" in plan
        spread = joined.where("k = 1").select(F.spark_partition_id().alias("p")).distinct().count()
        assert spread > 1
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
