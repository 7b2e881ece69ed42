"""Sources, sinks and streams: round trips, restarts and brute-force checks in plain Python."""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import norm
from tidemark.plans import sensors, streams, words
from tidemark.sinks import keyvalue
from tidemark.sources.tables import read_table

INT = re.compile(r"[+-]?[0-9]+")


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def topic_rows(spark, base, topic):
    return read_table(spark, base, "bus_messages").where(F.col("topic") == topic).collect()


def py_csv(value):
    parts = value.split(",")
    if len(parts) >= 3 and parts[0] != "" and INT.fullmatch(parts[1]) and INT.fullmatch(parts[2]):
        ts, vc = int(parts[1]), int(parts[2])
        if -2**63 <= ts < 2**63 and -2**31 <= vc < 2**31:
            return parts[0], ts, vc, "ok"
    return None, None, None, "bad"


def py_json(value):
    try:
        obj = json.loads(value)
    except ValueError:
        return None, None, None, "bad"
    if not isinstance(obj, dict) or not {"id", "ts", "vc"} <= obj.keys():
        return None, None, None, "bad"
    i, t, v = obj["id"], obj["ts"], obj["vc"]
    if not isinstance(i, str) or isinstance(t, bool) or not isinstance(t, int) or not -2**63 <= t < 2**63:
        return None, None, None, "bad"
    if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31):
        return None, None, None, "bad"
    return i, t, v, "ok"


def test_text_after_a_value_is_not_ignored(spark):
    from tidemark.functions.parse import csv_reading, json_reading
    from tidemark.functions.tokens import space_tokens

    one = '{"id": "a", "ts": 1, "vc": 2}'
    # Made-up message values with line ends and text after the object.
    values = ["a,1,5", "a,1,5\r", "a,1\n,5", "a,1,5\n"]
    objects = [one, f" {one} ", one + " garbage", one + one, one + ",1", one + "]", one + "}"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(csv_reading(F.col("v"))["status"]).collect()] == ["ok", "bad", "bad", "bad"]
    df = spark.createDataFrame([(v,) for v in objects], "v string")
    assert [r[0] for r in df.select(json_reading(F.col("v"))["status"]).collect()] == ["ok"] * 2 + ["bad"] * 5
    df = spark.createDataFrame([("a \r",), ("a \n",), ("a  ",)], "v string")
    assert [r[0] for r in df.select(space_tokens(F.col("v"))).collect()] == [["a", "\r"], ["a", "\n"], ["a"]]


def test_delimited_table_returns_every_text(spark, tmp_path):
    from tidemark.sinks import files

    # Made-up ids with every character that the format uses itself.
    ids = ["", None, "a\nb", "\r", "\\", "\\n", "\\\n", r"\N", 'q"u,o"', " x ", '""', "\\\\r"]
    rows = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "id string, n int")
    files.write_delimited(rows, str(tmp_path / "t"))
    files.declare_table(spark, "exact_texts", "id string, n int", str(tmp_path / "t"))
    assert [r["id"] for r in spark.table("exact_texts").orderBy("n").collect()] == ids


def latest_rows(spark, base):
    r = sensors.readings(spark, base)
    latest = r.groupBy("id").agg(F.max(F.struct("seq", "ts", "vc")).alias("l"))
    return bag(latest.select("id", "l.ts", "l.vc", "l.seq"))


def test_kv_replay_of_older_rows_changes_nothing(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "kv")
    r = sensors.readings(spark, odd_dir)
    all_rows = keyvalue.latest_per_key(r, "id", "seq", ["ts", "vc"])
    keyvalue.upsert(all_rows, lambda: keyvalue.VersionedFileStore(folder))
    before = bag(keyvalue.VersionedFileStore.read(spark, folder))
    lo, hi = r.agg(F.min("seq"), F.max("seq")).first()
    older = keyvalue.latest_per_key(r.where(F.col("seq") < (lo + hi) // 2), "id", "seq", ["ts", "vc"])
    keyvalue.upsert(older, lambda: keyvalue.VersionedFileStore(folder))
    keyvalue.upsert(all_rows, lambda: keyvalue.VersionedFileStore(folder))
    assert bag(keyvalue.VersionedFileStore.read(spark, folder)) == before


def test_custom_sink_closes_on_failure(tmp_path):
    from tidemark.sinks.writers import JsonLinesWriter

    w = JsonLinesWriter(str(tmp_path))
    w.open(0, 0)
    w.close(RuntimeError("task failed"))
    assert os.listdir(tmp_path) == []


def test_overlapping_files_are_read_once(spark, tmp_path):
    from tidemark.sources import replay

    path = str(tmp_path / "log")
    for k in range(6):  # every file spans the whole log
        spark.range(k, 600, 6).withColumnRenamed("id", "seq").coalesce(1).write.mode("append").parquet(path)
    groups = replay._row_groups(path, "seq")
    parts = replay._split(groups, -1, 599, 200)
    assert len(parts) == 3
    assert sorted(g.file for p in parts for g in p.groups) == sorted(g.file for g in groups)
    for rows in (30, 200):  # with 30, row groups are cut by position
        found = [n for p in replay._split(groups, 99, 499, rows) for b in replay._read_range("seq", ["seq"], p)
                 for n in b["seq"].to_pylist()]
        assert sorted(found) == list(range(100, 500))


def test_a_large_row_group_is_not_unpacked_whole(tmp_path):
    from tidemark.sources import replay

    n, path = 2_000_000, str(tmp_path / "log.parquet")
    table = pa.table({"seq": range(n), "level": pa.array(range(n), pa.int64())})
    size = table.nbytes
    pq.write_table(table, path, row_group_size=n)
    del table
    (part,) = replay._split(replay._row_groups(path, "seq"), -1, n, n)
    held, rows, most = pa.total_allocated_bytes(), 0, 0
    for batch in replay._read_range("seq", ["level", "seq"], part):
        assert batch.schema.names == ["level", "seq"]
        rows, most = rows + batch.num_rows, max(most, pa.total_allocated_bytes() - held)
    assert rows == n
    assert most < size / 3


def test_count_restart_equals_one_run(spark, odd_dir):
    got = bag(streams.sensor_count_restart(spark, odd_dir))
    want = bag(sensors.readings(spark, odd_dir).groupBy("id").agg(F.count(F.lit(1)).alias("n")))
    assert got == want


def test_stream_forms_equal_batch(spark, odd_dir):
    assert bag(streams.word_count_auto_mode(spark, odd_dir)) == bag(words.word_count(spark, odd_dir))
    assert bag(streams.sensor_group_sum_stream(spark, odd_dir)) == bag(sensors.sensor_group_sum(spark, odd_dir))


def test_traffic_and_window_streams_equal_batch(spark, odd_dir):
    from tidemark.plans import sensor_windows, traffic

    assert bag(streams.marketing_by_channel_stream(spark, odd_dir)) == \
        bag(traffic.marketing_by_channel(spark, odd_dir))
    assert bag(streams.ad_clicks_by_province_stream(spark, odd_dir)) == \
        bag(traffic.ad_clicks_by_province(spark, odd_dir))
    assert bag(streams.sensor_window_tumbling_stream(spark, odd_dir)) == \
        bag(sensor_windows.sensor_window_tumbling(spark, odd_dir))
    assert bag(streams.sensor_window_sliding_stream(spark, odd_dir)) == \
        bag(sensor_windows.sensor_window_sliding(spark, odd_dir))
    assert bag(streams.marketing_by_behavior_stream(spark, odd_dir)) == \
        bag(traffic.marketing_by_behavior(spark, odd_dir))
    assert bag(streams.page_views_stream(spark, odd_dir)) == bag(traffic.page_views(spark, odd_dir))
    assert bag(streams.unique_visitors_stream(spark, odd_dir)) == \
        bag(traffic.unique_visitors(spark, odd_dir))
    assert bag(streams.sensor_event_timer_stream(spark, odd_dir)) == \
        bag(sensors.sensor_event_timer(spark, odd_dir))
    assert bag(streams.sensor_select_where_stream(spark, odd_dir)) == \
        bag(sensors.sensor_select_where(spark, odd_dir))
    assert bag(streams.sensor_level_split_stream(spark, odd_dir)) == \
        bag(sensors.sensor_level_split(spark, odd_dir))


def test_tumbling_stream_watermark_drops_passed_windows(spark, tmp_path):
    from tidemark.sinks.upsert import UpsertTable

    folder = tmp_path / "readings"
    schema = "id string, ts long, vc int, seq long, arrival_time timestamp"
    # Two files arrive in order; the second holds a reading 20 s behind the first file's times.
    spark.createDataFrame([("s1", 100, 5, 1, None), ("s1", 101, 7, 2, None)], schema) \
        .write.parquet(str(folder / "a"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .parquet(str(folder / "*"))
    table = UpsertTable(str(tmp_path / "table"), ["id", "window_start"])
    streams.upsert_stream(streams.tumbling_stream_counts(stream, delay="2 seconds"),
                          ["id", "window_start"], "tumbling-wm", str(tmp_path / "ck"), table)
    spark.createDataFrame([("s1", 80, 100, 3, None), ("s1", 102, 1, 4, None)], schema) \
        .write.parquet(str(folder / "b"))
    streams.upsert_stream(streams.tumbling_stream_counts(stream, delay="2 seconds"),
                          ["id", "window_start"], "tumbling-wm", str(tmp_path / "ck"), table)
    got = {(r["n"], r["vc_sum"]) for r in table.read(spark).collect()}
    assert got == {(3, 13)}


def test_task_lifecycle_tokens_equal_built_in(spark, odd_dir):
    a = words.word_tokens_task_lifecycle(spark, odd_dir)
    assert bag(a) == bag(words.word_tokens(spark, odd_dir))
    assert bag(words.word_tokens_task_lifecycle(spark, odd_dir).repartition(3)) == bag(a)


def test_rolling_streams_equal_batch(spark, odd_dir):
    assert bag(streams.sensor_rolling_sum_stream(spark, odd_dir)) == \
        bag(sensors.sensor_rolling_sum(spark, odd_dir))
    assert bag(streams.word_count_rolling_stream(spark, odd_dir)) == \
        bag(words.word_count_rolling(spark, odd_dir))


def test_reconcile_stream_equals_batch(spark, odd_dir):
    from tidemark.plans import orders

    got = bag(streams.order_receipt_reconcile_stream(spark, odd_dir))
    assert got == bag(orders.order_receipt_reconcile(spark, odd_dir))


def test_view_query_runs_on_a_stream(spark, odd_dir, tmp_path):
    from tidemark.plans.streams import stream_log
    from tidemark.sources.tables import table_path
    from tidemark.streaming.runner import run_available, to_files

    stream = stream_log(spark, table_path(odd_dir, "sensor_readings"), "sensor_readings")
    out = str(tmp_path / "view")
    run_available(to_files(sensors.query_view(stream), out), str(tmp_path / "ck"))
    assert bag(spark.read.parquet(out)) == bag(sensors.sensor_sql_view(spark, odd_dir))


def test_level_split_outputs_are_separate(spark, odd_dir, tmp_path):
    routed = sensors.level_routes(sensors.readings(spark, odd_dir))
    paths = sensors.write_routes(routed, str(tmp_path))
    main, side = spark.read.parquet(paths["main"]), spark.read.parquet(paths["side"])
    assert main.where("route <> 'main'").count() == 0 and side.where("route <> 'side'").count() == 0
    assert main.count() + side.count() == sensors.readings(spark, odd_dir).count()
