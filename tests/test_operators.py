"""Operators on small rows built here, with answers worked out by hand or by brute force.

Rows are invented for the tests: a few sensors, logins and payments whose
times and levels make each boundary case visible.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same, duck, norm
from tidemark.operators import alerts, frames, joins, lateness, patterns as pat, rolling
from tidemark.operators.scan import Running, keyed_running
from tidemark.operators.windows import session_starts
from tidemark.plans import orders, sensor_windows, sensors

READING = "id string, ts bigint, vc int, seq bigint"


def rows(df, *cols):
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def abab(spark):
    """A A B A B A at times 1..6, level ten times the time, one key."""
    ids = ["s1", "s1", "s2", "s1", "s2", "s1"]
    data = [("k", t, 10 * t, t, ids[t - 1]) for t in range(1, 7)]
    df = spark.createDataFrame(data, "k string, ts bigint, vc int, seq bigint, sid string")
    return pat.Sequence.of(df, "k", "ts", "seq", {"A": F.col("sid") == "s1", "B": F.col("sid") == "s2"})


def seqs(df):
    return sorted(tuple(r["seqs"]) for r in df.collect())


def test_single_and_loops(abab):
    assert seqs(pat.single(abab, "A")) == [(1,), (2,), (4,), (6,)]
    assert seqs(pat.loops(abab, "A", 2, 2)) == [(1, 2), (2, 4), (4, 6)]
    assert seqs(pat.loops(abab, "A", 2, 4)) == sorted([(1, 2), (2, 4), (4, 6), (1, 2, 4), (2, 4, 6), (1, 2, 4, 6)])
    assert seqs(pat.loops(abab, "A", 3, None, within=100)) == sorted([(1, 2, 4), (2, 4, 6), (1, 2, 4, 6)])
    one_or_more = seqs(pat.loops(abab, "A", 1, None, within=100))
    assert len(one_or_more) == 10


def test_next_and_followed_by(abab):
    g = pat.next_rows(abab, 1, ["seq", "A", "B"]).select(
        F.col(pat.SELF).alias("a"), F.get(F.col(pat.NEXT), 0).alias("b"))
    nxt = sorted((r["a"]["seq"], r["b"]["seq"]) for r in g.where("a.A AND b.B").collect())
    assert nxt == [(2, 3), (4, 5)]
    not_next = sorted(r["a"]["seq"] for r in g.where("a.A AND b IS NOT NULL AND NOT b.B").collect())
    assert not_next == [1]
    assert rows(pat.first_following(abab, "A", "B"), "a_seq", "b_seq") == [(1, 3), (2, 3), (4, 5)]
    anyb = rows(pat.pairs_within(abab, "A", "B", 100), "a_seq", "b_seq")
    assert anyb == [(1, 3), (1, 5), (2, 3), (2, 5), (4, 5)]
    combos = rows(pat.pairs_within(abab, "A", "A", 100), "a_seq", "b_seq")
    assert combos == [(1, 2), (1, 4), (1, 6), (2, 4), (2, 6), (4, 6)]


def test_within_is_strict(spark):
    df = spark.createDataFrame([("k", 1, 1, "a"), ("k", 4, 2, "b"), ("k", 5, 3, "a"), ("k", 7, 4, "b")],
                               "k string, ts bigint, seq bigint, sid string")
    seq = pat.Sequence.of(df, "k", "ts", "seq", {"A": F.col("sid") == "a", "B": F.col("sid") == "b"})
    assert rows(pat.pairs_within(seq, "A", "B", 3), "a_seq", "b_seq") == [(3, 4)]


def trace(spark):
    """One sensor: seconds 1..4 with levels 15, 30, 30, 20 in arrival order."""
    return spark.createDataFrame([("s", 1, 15, 1), ("s", 2, 30, 2), ("s", 3, 30, 3), ("s", 4, 20, 4)], READING)


def test_rolling_trace(spark):
    df = trace(spark)
    assert rows(rolling.rolling_sum(df, "id", "seq", "vc", "ts"), "seq", "first_ts", "vc_sum") == \
        [(1, 1, 15), (2, 1, 45), (3, 1, 75), (4, 1, 95)]
    assert [r[1] for r in rows(rolling.rolling_max(df, "id", "seq", "vc", "ts"), "seq", "vc_max")] == [15, 30, 30, 30]
    assert [r[1] for r in rows(rolling.rolling_max_by(df, "id", "seq", "vc", "ts"), "seq", "max_ts")] == [1, 2, 2, 2]
    assert rows(rolling.rolling_reduce(df, "id", "seq", "vc", "ts"), "ts", "vc_max") == \
        [(1, 15), (2, 30), (3, 30), (4, 30)]
    assert [r[1] for r in rows(rolling.rolling_top_n(df, "id", "seq", "vc", 3), "seq", "top")] == \
        [(15,), (30, 15), (30, 30, 15), (30, 30, 20)]
    assert [r[0] for r in rows(rolling.jump_alerts(df, "id", "seq", "vc", "ts", 10), "seq")] == [1, 2]
    assert [r[1] for r in rows(rolling.rolling_avg(df, "id", "seq", "vc"), "seq", "vc_avg")] == [15, 22.5, 25, 23.75]
    assert [r[0] for r in rows(rolling.dedup_first(df, ["id", "vc"], "seq", ["ts"]), "seq")] == [1, 2, 4]


def test_changelog_with_copies_and_zero(spark):
    df = spark.createDataFrame([("s", 1, 5, 1), ("s", 1, 5, 1), ("s", 2, 0, 2), ("s", 3, None, 3)], READING)
    got = Counter(tuple(r) for r in rolling.sum_changelog(df, "id", "seq", "vc").select("is_add", "vc_sum").collect())
    assert got == Counter({(True, 5): 1, (False, 5): 1, (True, 10): 1})


def test_count_sliding(spark):
    df = spark.createDataFrame([("s", i, 1, i) for i in range(1, 9)], READING)
    got = rows(frames.count_sliding(df, ["id"], "seq", "vc", 5, 2, full_only=False), "seq", "n", "vc_sum")
    assert got == [(2, 2, 2), (4, 4, 4), (6, 5, 5), (8, 5, 5)]
    full = rows(frames.count_sliding(df, ["id"], "seq", "vc", 4, 2, full_only=True), "seq", "vc_sum")
    assert full == [(4, 4), (6, 4), (8, 4)]


def test_rising_alert_trace(spark):
    data = [("s", t, v, i + 1) for i, (t, v) in enumerate([(0, 10), (2, 20), (6, 30), (8, 25), (9, 40)])]
    df = spark.createDataFrame(data, READING).withColumn("arrival", F.timestamp_seconds("ts"))
    got = rows(alerts.rising_alerts(df, "id", "seq", "vc", "arrival", 5), "arm_seq", "fire_time")
    assert got == [(1, ("ts", 5_000_000)), (5, ("ts", 14_000_000))]


def test_rising_alert_reading_at_deadline_comes_after_firing(spark):
    df = spark.createDataFrame([("s", 0, 10, 1), ("s", 5, 5, 2)], READING) \
        .withColumn("arrival", F.timestamp_seconds("ts"))
    got = rows(alerts.rising_alerts(df, "id", "seq", "vc", "arrival", 5), "arm_seq", "fire_time")
    assert got == [(1, ("ts", 5_000_000))]


def test_late_firings_trace(spark):
    times = [1, 4, 7, 3, 9, 2]
    df = spark.createDataFrame([("s", t, 1, i + 1) for i, t in enumerate(times)], READING)
    audited = lateness.lateness_audit(df, "ts", "seq", 5, 2, 2)
    status = {r["seq"]: r["status"] for r in audited.collect()}
    assert status == {1: "on_time", 2: "on_time", 3: "on_time", 4: "late", 5: "on_time", 6: "too_late"}
    fired = rows(lateness.firings(audited, ["id"], "seq"), "_wstart", "n", "late")
    assert fired == [(0, 2, False), (0, 3, True), (5, 2, False)]


def test_copies_see_their_twin(spark):
    df = spark.createDataFrame([("s", 10, 1, 1), ("s", 10, 1, 1)], READING)
    marks = sorted(r["watermark"] if r["watermark"] is not None else -1
                   for r in lateness.with_watermark_before(df, "ts", "seq", 2).collect())
    assert marks == [-1, 8]


def test_sessions_merge_at_exact_gap(spark):
    df = spark.createDataFrame([("s1", 1, 10, 1), ("s1", 2, 20, 2), ("s1", 7, 40, 3), ("s1", 6, 50, 4),
                                ("s2", 3, 30, 5), ("s2", 6, 60, 6)], READING)
    got = rows(sensor_windows.sessions(df, 3), "id", "window_start", "window_end", "vc_sum")
    s = lambda x: ("ts", x * 1_000_000)
    assert got == [("s1", s(1), s(5), 30), ("s1", s(6), s(10), 90), ("s2", s(3), s(9), 90)]


@pytest.mark.parametrize("limit", [0, 1000])
def test_latest_control_both_paths(spark, limit):
    readings = spark.createDataFrame([("s", i) for i in range(1, 8)], "id string, seq bigint")
    controls = spark.createDataFrame([(2, 0, "1"), (4, 0, "2"), (5, 0, " 1"), (6, 0, None)],
                                     "seq bigint, ts bigint, value string")
    out = sensors.control_branches(readings, controls) if limit else \
        joins.latest_control(readings, controls, "seq", "value", "_switch", max_broadcast=0)
    col = "branch" if limit else "_switch"
    got = [r[col] for r in out.orderBy("seq").collect()]
    want = ["default", "default", "1", "1", "2", "default", "default"] if limit else \
        [None, None, "1", "1", "2", " 1", None]
    assert got == want


def simulate_reconcile(order_rows, receipt_rows):
    """Brute force: replay arrivals one by one with one waiting row per side and key."""
    events = [(r["seq"], 0, r) for r in order_rows if r["tx_id"]] + [(r["seq"], 1, r) for r in receipt_rows]
    events.sort(key=lambda e: (e[0], e[1]))
    waiting, out = {}, Counter()
    for _, side, r in events:
        key = r["tx_id"]
        w = waiting.get(key)
        if w is not None and w[0] != side:
            o, rc = (r, w[1]) if side == 0 else (w[1], r)
            out[(key, o["order_id"], o["seq"], rc["seq"], rc["pay_channel"], o["event_time"], rc["event_time"])] += 1
            del waiting[key]
        else:
            waiting[key] = (side, r)
    return out


def test_reconcile_small_cases(spark):
    o = spark.createDataFrame([(1, "pay", "t1", 10, 1), (2, "pay", "t1", 11, 2), (3, "pay", "t1", 14, 5),
                               (4, "pay", "t2", 20, 7), (5, "pay", "t2", 22, 9), (6, "create", "", 1, 10)],
                              "order_id bigint, event_type string, tx_id string, event_time bigint, seq bigint")
    r = spark.createDataFrame([("t1", "card", 12, 3), ("t1", "card", 13, 4), ("t2", "wallet", 21, 8),
                               ("t2", "wallet", 23, 9), ("t3", "card", 1, 11)],
                              "tx_id string, pay_channel string, event_time bigint, seq bigint")
    got = Counter(tuple(x) for x in orders.reconcile_payments(o, r).collect())
    assert got == simulate_reconcile(o.collect(), r.collect())
    assert sum(got.values()) == 4


def test_reconcile_matches_brute_force(spark, odd_dir):
    o = orders.orders_log(spark, odd_dir)
    r = orders.receipts_log(spark, odd_dir)
    got = Counter(tuple(x) for x in orders.reconcile_payments(o, r).collect())
    assert got == simulate_reconcile(o.collect(), r.collect())


def test_partitioning_properties(spark, smoke_dir):
    base = sensors.readings(spark, smoke_dir).select("id", "ts", "vc", "seq")
    by_key = sensors.by_key(base).select("id", F.spark_partition_id().alias("p"))
    assert by_key.groupBy("id").agg(F.countDistinct("p").alias("k")).where("k > 1").count() == 0
    sizes = [r["n"] for r in sensors.rebalance(base, 8).groupBy(F.spark_partition_id()).agg(
        F.count(F.lit(1)).alias("n")).collect()]
    assert max(sizes) - min(sizes) <= 8
    place = lambda: rows(sensors.spread_randomly(base, 7, 8).select(
        "seq", F.spark_partition_id().alias("p")), "seq", "p")
    assert place() == place()


QUERIES_WITH_SQL = [
    (sensors.sensor_rolling_sum, sensors.ROLLING_SUM_SQL),
    (sensors.sensor_jump_alert, sensors.JUMP_ALERT_SQL),
    (sensors.sensor_top3_rolling, sensors.TOP3_ROLLING_SQL),
    (sensor_windows.sensor_over_rows, sensor_windows.OVER_ROWS_SQL),
    (sensor_windows.sensor_over_unbounded, sensor_windows.OVER_UNBOUNDED_SQL),
    (sensor_windows.sensor_count_tumbling, sensor_windows.COUNT_TUMBLING_SQL),
    (sensor_windows.sensor_window_session, sensor_windows.WINDOW_SESSION_SQL),
    (sensor_windows.sensor_window_session_dynamic, sensor_windows.WINDOW_SESSION_DYNAMIC_SQL),
    (sensor_windows.sensor_lateness_audit, sensor_windows.LATENESS_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES_WITH_SQL, ids=[q[0].__name__ for q in QUERIES_WITH_SQL])
def test_split_sequences_give_the_same_answer(spark, odd_dir, job, sql):
    """With tiny buckets, every hot key's sequence is cut in many pieces; results must not change."""
    spark.conf.set("spark.tidemark.scan.rowsPerBucket", "400")
    try:
        assert_same(job(spark, odd_dir), odd_dir, sql, duck(odd_dir))
    finally:
        spark.conf.unset("spark.tidemark.scan.rowsPerBucket")


@pytest.mark.parametrize("keys", [["k"], []])
def test_sessions_reach_across_ranges(spark, keys):
    """Long covers span many ranges of a cut sequence; bounds equal those of merging row by row."""
    rng = random.Random(5)
    data = []
    for _ in range(1_000):
        start = rng.randrange(7_000)
        data.append((rng.choice("aaab") if keys else "a", start, start + rng.choice([1, 2, 5, 5, 20, rng.choice([5, 1_500])])))
    want, session = [], []
    for row in [*sorted(data), None]:
        if session and (row is None or row[0] != session[0][0] or row[1] > max(r[2] for r in session)):
            want += [(*r, session[0][1], max(r[2] for r in session)) for r in session]
            session = []
        session.append(row)
    df = spark.createDataFrame(data, "k string, s bigint, e bigint")
    spark.conf.set("spark.tidemark.scan.rowsPerBucket", "50")
    try:
        got = session_starts(df, keys, "s", "e", "first", last="last")
        assert sorted(map(tuple, got.collect())) == sorted(want)
    finally:
        spark.conf.unset("spark.tidemark.scan.rowsPerBucket")


def test_split_reconcile_and_patterns(spark, odd_dir):
    from tidemark.plans import patterns

    spark.conf.set("spark.tidemark.scan.rowsPerBucket", "400")
    try:
        o, r = orders.orders_log(spark, odd_dir), orders.receipts_log(spark, odd_dir)
        got = Counter(tuple(x) for x in orders.reconcile_payments(o, r).collect())
        assert got == simulate_reconcile(o.collect(), r.collect())
        assert_same(patterns.pattern_followed_by(spark, odd_dir), odd_dir, patterns.FOLLOWED_BY_SQL)
        assert_same(patterns.pattern_greedy(spark, odd_dir), odd_dir, patterns.GREEDY_SQL)
    finally:
        spark.conf.unset("spark.tidemark.scan.rowsPerBucket")


def test_parse_fields_ignores_extra_fields_and_fails_on_bad_ones(spark):
    from tidemark.functions.parse import parse_fields

    df = spark.createDataFrame([("s1,1,10,extra",)], "line string")
    got = df.select(parse_fields(F.col("line"), ",", [("id", "string"), ("ts", "bigint"),
                                                       ("vc", "int")]).alias("r")).first()["r"]
    assert tuple(got) == ("s1", 1, 10)
    bad = spark.createDataFrame([("s1,x,10",)], "line string")
    with pytest.raises(Exception):
        bad.select(parse_fields(F.col("line"), ",", [("id", "string"), ("ts", "bigint")])).collect()


def test_text_stream_word_count(spark, tmp_path):
    from tidemark.plans.words import count_words
    from tidemark.sources.files import stream_lines
    from tidemark.streaming.runner import each_batch, run_available
    from tidemark.sinks.upsert import UpsertTable

    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_text("a b a\n\nb  c \n")
    table = UpsertTable(str(tmp_path / "out"), ["word"])
    counts = count_words(stream_lines(spark, str(folder)), "value")
    run_available(each_batch(counts, table.write_batch, "update"), str(tmp_path / "ck"))
    got = {r["word"]: r["n"] for r in table.read(spark).collect()}
    assert got == {"a": 2, "b": 2, "": 2, "c": 1}


def test_bag_union_keeps_duplicates(spark):
    from tidemark.operators.joins import bag_union

    a = spark.createDataFrame([(1,), (1,)], "x int")
    assert bag_union([a, a, a]).count() == 6


def test_only_hot_keys_are_cut_into_buckets(spark):
    from tidemark.operators.scan import BUCKET, keyed_buckets

    hot = [("hot", i, i % 7) for i in range(1000)]
    cold = [(f"k{k}", i, i) for k in range(50) for i in range(5)]
    odd = [(None, 3, 1), (None, 3, 2)]  # a null key and a repeated position
    df = spark.createDataFrame(hot + cold + odd, "id string, seq long, vc int")
    bucketed, cut = keyed_buckets(df, ["id"], "seq", target_rows=100)
    assert cut == 1
    per_key = {r["id"]: (r["lo"], r["hi"], r["n"]) for r in bucketed.groupBy("id").agg(
        F.min(BUCKET).alias("lo"), F.max(BUCKET).alias("hi"),
        F.countDistinct(BUCKET).alias("n")).collect()}
    assert all(v == (0, 0, 1) for k, v in per_key.items() if k != "hot")
    assert per_key["hot"][2] >= 10
    ordered = [r[BUCKET] for r in bucketed.where("id = 'hot'").orderBy("seq").collect()]
    assert ordered == sorted(ordered)

    spark.conf.set("spark.tidemark.scan.rowsPerBucket", "100")
    try:
        got = keyed_running(df, ["id"], ["seq"], [Running("s", F.col("vc"), "sum")])
        w = Window.partitionBy("id").orderBy("seq").rangeBetween(Window.unboundedPreceding, 0)
        want = df.withColumn("s", F.sum("vc").over(w))
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    finally:
        spark.conf.unset("spark.tidemark.scan.rowsPerBucket")


def test_one_stray_value_does_not_fill_one_bucket(spark):
    from tidemark.operators.scan import BUCKET, sequence_ranges

    df = spark.range(1_000_000, 1_020_000).selectExpr("'k' AS id", "id AS ts").unionByName(
        spark.createDataFrame([("k", 0)], "id string, ts long"))
    for keys in (["id"], []):
        rows = sequence_ranges(df, keys, "ts", target_rows=1000).bucketed(df, "ts")
        assert max(r["count"] for r in rows.groupBy(BUCKET).count().collect()) <= 3000


def test_late_outputs_cover_the_input(spark, odd_dir):
    checked = sensor_windows.audited(spark, odd_dir, 2, 2).cache()
    fired, missed = sensor_windows.late_outputs(checked)
    last = fired.groupBy("id", "window_start").agg(F.max("n").alias("n")).agg(F.sum("n")).first()[0]
    assert last + missed.count() == sensors.readings(spark, odd_dir).count()


def test_window_function_sees_whole_readings(spark):
    import pandas as pd

    def medians(w):
        return pd.DataFrame({"id": w["id"], "mid": [float(pd.Series(v).median()) for v in w["vc"]]})

    df = spark.createDataFrame([("s", 1, 9, 1), ("s", 2, 1, 2), ("s", 3, 4, 3), ("s", 7, 6, 4)], READING)
    got = sensor_windows.process_windows(df, "5 seconds", medians, "id string, mid double")
    assert rows(got, "mid") == [(4.0,), (6.0,)]


def test_lookup_keeps_the_type_on_both_paths(spark):
    left = spark.createDataFrame([("s", i) for i in range(3)], "id string, seq bigint")
    right = spark.createDataFrame([(0, 1.5)], "seq bigint, value double")
    for limit in (0, 10):
        out = joins.latest_control(left, right, "seq", "value", "v", max_broadcast=limit)
        assert out.schema["v"].dataType.simpleString() == "double"
        assert [r["v"] for r in out.orderBy("seq").collect()] == [None, 1.5, 1.5]


def test_task_sizes_replace_only_spark_defaults(spark):
    from tidemark.session import configure

    key = "spark.sql.files.maxPartitionBytes"
    try:
        spark.conf.unset(key)
        assert configure(spark).conf.get(key) == "33554432b"
        spark.conf.set(key, "64m")
        assert configure(spark).conf.get(key) == "64m"
    finally:
        spark.conf.unset(key)
