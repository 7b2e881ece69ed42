"""Live jobs, stopped halfway and resumed, give what SQL over the whole log gives."""

from __future__ import annotations

import re

import pytest

from compare import assert_same
from tidemark.plans import live, orders, sensor_windows, sensors

CASES = [
    (live.sensor_jump_alert_stream, sensors.JUMP_ALERT_SQL),
    (live.sensor_count_sliding_stream, sensor_windows.COUNT_SLIDING_SQL),
    (live.sensor_running_profile_stream, live.RUNNING_PROFILE_SQL),
    (live.sensor_control_routing_stream, sensors.CONTROL_ROUTING_SQL),
    (live.sensor_late_windows_stream, live.LATE_WINDOWS_SQL),
    (live.sensor_over_range_stream, live.OVER_RANGE_SQL),
    (live.sensor_window_session_stream, sensor_windows.WINDOW_SESSION_SQL),
    (orders.order_pay_outcomes_stream, orders.PAY_OUTCOMES_SQL),
    (orders.login_fail_detect_stream, orders.LOGIN_FAIL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["smoke_dir", "odd_dir"])
def test_resumed_stream_equals_sql(spark, request, tables, job, sql):
    base = request.getfixturevalue(tables)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("tables", ["smoke_dir", "odd_dir"])
def test_resumed_rising_alert_equals_batch(spark, request, tables):
    from compare import rows_of_spark

    base = request.getfixturevalue(tables)
    got = rows_of_spark(live.sensor_rising_alert_stream(spark, base))
    assert got == rows_of_spark(sensors.sensor_rising_alert(spark, base))


def test_late_rows_add_and_withdraw_results(spark, tmp_path):
    from tidemark.streaming.revised import RevisedResults

    schema = "user_id long, ip string, event_type string, event_time long, seq long"
    day = 86_400
    # Made-up logins.  The late success parts the first two failures; the late failure joins
    # another one across midnight.
    on_time = [(1, None, "fail", 100, 1), (1, None, "fail", 101, 4), (2, None, "fail", day - 1, 5)]
    late = [(1, None, "success", 100, 7), (2, None, "fail", day, 8)]
    results = RevisedResults(str(tmp_path), "user_id", "event_time", 2, orders.login_failures, "first_time")

    def bursts():
        return {(r["user_id"], tuple(r["seqs"])) for r in results.read(spark).collect()}

    results.write_batch(spark.createDataFrame(on_time, schema), 0)
    assert bursts() == {(1, (1, 4))}
    for _ in range(2):  # a repeated batch changes nothing
        results.write_batch(spark.createDataFrame(late, schema), 1)
        assert bursts() == {(2, (5, 8))}


@pytest.mark.parametrize("cuts", [(1, 2, 3, 4, 5, 6, 7), (3, 5), ()])
def test_rising_alert_is_the_same_however_batches_are_cut(spark, cuts):
    import datetime as dt

    start = dt.datetime(2026, 3, 2)
    levels = [(0, 5), (1, 6), (5, 7), (6, 9), (12, 8), (13, 9), (14, 9)]
    rows = [("a", i + 1, vc, start + dt.timedelta(seconds=s)) for i, (s, vc) in enumerate(levels)]
    schema = "id string, seq long, vc int, arrival_time timestamp"
    state, fired = spark.createDataFrame([], live.RISING_STATE), []
    for lo, hi in zip((0, *cuts), (*cuts, len(rows))):
        if rows[lo:hi]:
            found, state = live.rising_step(spark.createDataFrame(rows[lo:hi], schema), state)
            fired += [r["arm_seq"] for r in found.collect()]
    fired += [r["arm_seq"] for r in state.where("arm_seq IS NOT NULL").collect()]
    # The first reading's timer fires at 5 s, just before the third reading arms the next.
    assert sorted(fired) == [1, 3]


def test_partial_results_count_late_rows_and_repeated_batches_once(spark, tmp_path):
    from tidemark.plans.streams import add_windows, tumbling_stream_counts
    from tidemark.sinks.partials import PartialResults

    schema = "id string, ts long, vc int"
    parts = PartialResults(str(tmp_path), tumbling_stream_counts, add_windows)
    parts.write_batch(spark.createDataFrame([("a", 1, 5), ("a", 50, 1)], schema), 0)
    for _ in range(2):
        parts.write_batch(spark.createDataFrame([("a", 2, 7), ("a", 3, None)], schema), 1)
    got = {(r["n"], r["vc_sum"]) for r in parts.read(spark).collect()}
    assert got == {(3, 12), (1, 1)}


def test_windows_fire_once_and_again_for_late_copies_of_a_reading(spark):
    def batch(*rows):
        return spark.createDataFrame([(*r, None) for r in rows], "id string, seq long, ts long, vc int")

    first = batch(("a", 1, 0), ("a", 2, 8), ("a", 3, 2), ("a", 3, 2), (None, 4, 1))
    second = batch(("a", 5, 3), ("a", 6, 20), ("a", 7, 4), (None, 8, 21), (None, 9, 0))

    def firings(found):
        rows = found.selectExpr("kind", "id", "unix_seconds(window_start)", "n", "seq").collect()
        return sorted(map(tuple, rows), key=str)

    found, state = live.late_windows_step(first, spark.createDataFrame([], live.LATE_STATE))
    assert firings(found) == [("late", "a", 0, 2, 3), ("late", "a", 0, 3, 3), ("on_time", "a", 0, 1, None)]
    found, state = live.late_windows_step(second, state)
    assert firings(found) == [("late", "a", 0, 4, 5), ("on_time", "a", 5, 1, None), ("too_late", "a", 0, None, 7),
                              ("too_late", None, 0, None, 9)]
    assert sorted(map(tuple, state.collect()), key=str) == [("a", 20, 25, 1, 0, 21), (None, 20, 25, 1, 0, 21)]


def test_firings_of_a_batch_count_its_windows_once(spark):
    batch = spark.createDataFrame([("a", 1, 0, 5), ("a", 2, 8, 5), ("a", 3, 2, 5)], "id string, seq long, ts long, vc int")
    found, _ = live.late_windows_step(batch, spark.createDataFrame([], live.LATE_STATE))
    assert found._jdf.queryExecution().executedPlan().toString().count("partial_sum(on_time") == 1


PROFILE_STATE = "id string, vc int, seq bigint, ts bigint, n bigint"


@pytest.mark.parametrize("rows_per_bucket", ["2", "1000"])
def test_profiles_of_copies_and_missing_values(spark, rows_per_bucket):
    schema = "id string, seq long, ts long, vc int"
    first = [("a", 1, 10, 5), ("a", 2, 11, None), ("a", 3, 12, 7), ("a", 3, 12, 7), (None, 4, 13, 9), (None, 5, 14, 9)]
    second = [("a", 6, 15, 7), ("a", 7, 16, None), ("a", 8, 17, 8), ("a", 8, 17, 8), (None, 9, 18, 9), ("b", 10, 19, None)]
    spark.conf.set("spark.tidemark.scan.rowsPerBucket", rows_per_bucket)
    try:
        state, got = spark.createDataFrame([], PROFILE_STATE), []
        for rows in (first, second):
            found, state = live.profile_step(spark.createDataFrame(rows, schema), state)
            got += map(tuple, found.collect())
    finally:
        spark.conf.unset("spark.tidemark.scan.rowsPerBucket")
    # Readings without an id are not followed from batch to batch.
    assert sorted(got, key=lambda r: (r[1], r[5] or 0)) == [
        ("a", 1, 5, 10, 1, 5.0, [5], True), ("a", 2, 5, 10, 1, 5.0, [5], True),
        ("a", 3, 7, 12, 3, 6.0, [7, 5], True), ("a", 3, 7, 12, 3, 19 / 3, [7, 7, 5], False),
        (None, 4, 9, 13, 4, 9.0, [9], True), (None, 5, 9, 13, 4, 9.0, [9, 9], False),
        ("a", 6, 7, 12, 3, 6.5, [7, 7, 7], False), ("a", 7, 7, 12, 3, 6.5, [7, 7, 7], False),
        ("a", 8, 8, 17, 8, 6.8, [8, 7, 7], True), ("a", 8, 8, 17, 8, 7.0, [8, 8, 7], False),
        (None, 9, 9, 18, 9, 9.0, [9], True), ("b", 10, None, None, None, None, [], True)]


def test_profiles_shuffle_readings_by_sensor_alone(spark):
    batch = spark.createDataFrame([("a", 1, 0, 5), ("b", 2, 8, 5)], "id string, seq long, ts long, vc int")
    found, _ = live.profile_step(batch, spark.createDataFrame([("a", 5, 0, 0, 1)], PROFILE_STATE))
    shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", found._jdf.queryExecution().executedPlan().toString())
    assert shuffles and not any("," in columns for columns in shuffles)
