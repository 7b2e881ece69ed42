"""Physical plans: filters reach the scan, columns are pruned, aggregations combine
before the shuffle, and no Python runs where a built-in form exists."""

from __future__ import annotations

import pytest

from tidemark.plans import patterns, sensor_windows, sensors, traffic

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInArrow", "MapInArrow")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_reaches_the_scan(spark, smoke_dir):
    p = plan(sensors.sensor_select_where(spark, smoke_dir))
    assert "EqualTo(id,st_east_000007)" in p


def test_columns_are_pruned(spark, smoke_dir):
    p = plan(sensors.sensor_group_sum(spark, smoke_dir))
    assert "ReadSchema: struct<id:string,vc:int>" in p


def test_window_counts_combine_before_the_shuffle(spark, smoke_dir):
    p = plan(sensor_windows.sensor_window_tumbling(spark, smoke_dir))
    assert "partial_count" in p and "partial_sum" in p


def test_top_two_is_cut_before_the_shuffle(spark, smoke_dir):
    p = plan(sensors.sensor_top2_table_agg(spark, smoke_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_global_running_count_is_split_in_buckets(spark, smoke_dir):
    p = plan(traffic.page_views_rolling(spark, smoke_dir))
    assert "hashpartitioning(_bucket" in p


@pytest.mark.parametrize("job", [sensors.sensor_rolling_sum, sensors.sensor_jump_alert,
                                 sensor_windows.sensor_over_rows, sensor_windows.sensor_lateness_audit,
                                 patterns.pattern_next, patterns.pattern_one_or_more,
                                 sensor_windows.sensor_window_session])
def test_no_python_in_built_in_operators(spark, smoke_dir, job):
    p = plan(job(spark, smoke_dir))
    assert not any(node in p for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [sensors.sensor_rolling_sum, sensor_windows.sensor_window_session,
                                 patterns.pattern_until])
def test_cut_sequences_are_not_read_again_and_again(spark, smoke_dir, job):
    spark.conf.set("spark.tidemark.scan.rowsPerBucket", "100")
    try:
        lines = plan(job(spark, smoke_dir)).splitlines()
        # The small table of hot keys, which has their cuts, does not count.
        assert sum("FileScan" in line and "_cuts" not in line for line in lines) <= 3
    finally:
        spark.conf.unset("spark.tidemark.scan.rowsPerBucket")


def test_runs_until_a_stop_shuffle_only_high_readings(spark, smoke_dir):
    before_first_shuffle = plan(patterns.pattern_until(spark, smoke_dir)).rsplit("Exchange", 1)[1]
    assert "Filter (" in before_first_shuffle


def test_runs_until_a_stop_with_copies_and_missing_values(spark, tmp_path):
    rows = [("a", 10, 295, 1), ("a", 10, 100, 2), ("a", 11, 291, 3), ("a", 11, None, 4), ("a", 11, 300, 5),
            ("a", 12, 290, 6), ("a", 12, 290, 6), ("a", 15, 295, 7), ("", 10, 299, 8), ("", 12, 299, 9),
            (None, 10, 295, 10), (None, 10, 295, 11)]
    df = spark.createDataFrame(rows, "id string, ts bigint, vc int, seq bigint")
    df.selectExpr("*", "timestamp_seconds(ts) AS arrival_time").write.parquet(f"{tmp_path}/sensor_readings.parquet")
    found = patterns.pattern_until(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [("", [8, 9], 10, 12), ("a", [1, 3], 10, 11), ("a", [6, 6], 12, 12)]


def test_one_step_pattern_starts_no_job_while_it_is_built(spark, smoke_dir):
    spark.sparkContext.setJobGroup("one-step-pattern", "")
    patterns.pattern_single(spark, smoke_dir)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("one-step-pattern")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not jobs


def test_split_sends_plain_rows(spark, smoke_dir):
    p = plan(sensors.sensor_id_split_lateral(spark, smoke_dir))
    assert "BatchEvalPythonUDTF" in p and "ArrowEvalPythonUDTF" not in p


@pytest.mark.parametrize("job", [patterns.pattern_next, patterns.pattern_greedy, sensor_windows.sensor_over_rows])
def test_neighbours_take_one_shuffle(spark, smoke_dir, job):
    assert plan(job(spark, smoke_dir)).count("Exchange hashpartitioning") == 1


def test_session_bounds_take_one_shuffle(spark, smoke_dir):
    assert plan(sensor_windows.sensor_window_session_dynamic(spark, smoke_dir)).count("Exchange hashpartitioning") == 1


def test_running_top_values_store_nothing_between_scans(spark, smoke_dir):
    spark.conf.set("spark.tidemark.scan.rowsPerBucket", "100")
    try:
        assert "/scan-" not in plan(sensors.sensor_top3_rolling(spark, smoke_dir))
    finally:
        spark.conf.unset("spark.tidemark.scan.rowsPerBucket")


def test_carried_values_are_not_shuffled_with_the_rows(spark, smoke_dir):
    spark.conf.set("spark.tidemark.scan.rowsPerBucket", "100")
    try:
        p = plan(sensors.sensor_rolling_sum(spark, smoke_dir))
        assert p.index("_c_bucket") < p.index("Window")
    finally:
        spark.conf.unset("spark.tidemark.scan.rowsPerBucket")


@pytest.mark.parametrize("job", [patterns.pattern_next, sensor_windows.sensor_over_rows])
def test_neighbours_copy_no_rows(spark, smoke_dir, job):
    assert "Generate" not in plan(job(spark, smoke_dir))


def test_new_sessions_of_a_batch_are_found_once(spark):
    from tidemark.plans.live import session_step

    batch = spark.createDataFrame([("a", 1, 2, 1), ("a", 4, 3, 2), ("a", 20, 5, 3)], "id string, ts bigint, vc int, seq bigint")
    table = spark.createDataFrame(
        [("a", 8, 9, 1, 7)], "id string, session_first bigint, session_last bigint, n bigint, vc_sum bigint")
    new, merged = session_step(batch, table)
    assert "Window" not in plan(new)  # read back, not searched for again
    assert sorted(map(tuple, new.collect())) == [("a", 1, 4, 2, 5), ("a", 20, 20, 1, 5)]
    assert sorted(map(tuple, merged.collect())) == [("a", 1, 9, 3, 12), ("a", 20, 20, 1, 5)]
