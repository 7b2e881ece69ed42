"""Jobs that run as Structured Streaming queries until their input is exhausted.

Each job states its logic once as a ``DataFrame -> DataFrame`` function that
also runs on a bounded read, and writes through an idempotent sink, so a
micro-batch replayed after a failure or a restart is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.alerts import event_timers
from tidemark.plans.connectors import CSV_TOPIC, bus_dump
from tidemark.plans.sensors import group_sum, level_routes, readings, select_sensor
from tidemark.plans.traffic import count_by, is_page_view, page_view_total
from tidemark.plans.words import count_words
from tidemark.session import configure, scratch_path
from tidemark.sinks.partials import PartialResults
from tidemark.sinks.upsert import UpsertTable
from tidemark.sources import topics
from tidemark.sources.files import stream_lines
from tidemark.sources.tables import SCHEMAS, file_stream, table_path
from tidemark.streaming.runner import (each_batch, new_checkpoint, replayed, run_available, to_files,
                                       two_runs, with_clock)


def stream_log(spark: SparkSession, path: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored log read as a stream of its files, with the table's declared schema."""
    configure(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return file_stream(reader, path)


def upsert_stream(result: DataFrame, keys: list[str], name: str,
                  checkpoint: str | None = None, table: UpsertTable | None = None) -> UpsertTable:
    """Run an update-mode aggregate into an upsert table keyed by ``keys``."""
    spark = result.sparkSession
    table = table or UpsertTable(scratch_path(spark, f"{name}-table"), keys)
    run_available(each_batch(result, table.write_batch, "update"),
                  checkpoint or new_checkpoint(result, name))
    return table


# ---------------------------------------------------------------- word count

def word_count_auto_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word-count definition of the bounded job, run on the lines read as a stream."""
    lines = stream_log(spark, table_path(base_dir, "text_lines"), "text_lines")
    return upsert_stream(count_words(lines), ["word"], "word-count").read(spark)


def count_arriving_words(spark: SparkSession, folder: str, checkpoint: str, table: UpsertTable) -> UpsertTable:
    """Count the words of the files that have arrived in ``folder`` since the last call.

    The checkpoint remembers which files are counted, so each counts exactly once.
    """
    return upsert_stream(count_words(stream_lines(spark, folder), "value"), ["word"], "folder-words",
                         checkpoint, table)


# ---------------------------------------------------------------- processing time

def sensor_clock_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with the clock time at which the stream took it up, stopped halfway and resumed."""
    path = scratch_path(spark, "clocked-readings")

    def build(end_seq: int | None):
        rows = replayed(spark, base_dir, "sensor_readings", "seq", end_seq).select("id", "ts", "vc", "seq")
        return to_files(with_clock(rows, "proc_time"), path)

    build.log = "sensor_readings", "seq"
    two_runs(spark, base_dir, build, "clocked-readings")
    return spark.read.schema("id string, ts bigint, vc int, seq bigint, proc_time timestamp").parquet(path)


# ---------------------------------------------------------------- keyed counts with restart

def counts_per_sensor(df: DataFrame) -> DataFrame:
    """Readings per sensor, copies counted."""
    return df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))


def sensor_count_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed reading count stopped after part of the input and resumed from its checkpoint.

    The log arrives in a landing folder in two parts.  The first run counts
    what has arrived and stops; the second run, on the same checkpoint, picks
    up only the files that arrived since and updates the same table.
    """
    rows = readings(spark, base_dir)
    lo, hi = rows.agg(F.min("seq"), F.max("seq")).first()
    cut = (lo + hi) // 2 if lo is not None else 0
    landing = scratch_path(spark, "sensor-landing")
    rows.where(F.col("seq") <= cut).write.parquet(landing)
    checkpoint = new_checkpoint(rows, "sensor-count")
    table = UpsertTable(scratch_path(spark, "sensor-count-table"), ["id"])
    upsert_stream(counts_per_sensor(stream_log(spark, landing, "sensor_readings")), ["id"],
                  "sensor-count", checkpoint, table)
    rows.where(F.col("seq") > cut).write.mode("append").parquet(landing)
    upsert_stream(counts_per_sensor(stream_log(spark, landing, "sensor_readings")), ["id"],
                  "sensor-count", checkpoint, table)
    return table.read(spark)


def sensor_group_sum_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The relational level sum per sensor kept current by a stream in update mode."""
    stream = stream_log(spark, table_path(base_dir, "sensor_readings"), "sensor_readings")
    return upsert_stream(group_sum(stream), ["id"], "sensor-sum").read(spark)


# ---------------------------------------------------------------- traffic counts and windows

def marketing_by_channel_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events per channel and behaviour, kept current by a stream in update mode.

    The same ``count_by`` as the bounded job; its final table equals it.
    """
    events = stream_log(spark, table_path(base_dir, "marketing_events"), "marketing_events")
    keys = ["channel", "behavior"]
    return upsert_stream(count_by(events, keys), keys, "marketing-by-channel").read(spark)


def ad_clicks_by_province_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per ad and province, kept current by a stream in update mode."""
    clicks = stream_log(spark, table_path(base_dir, "ad_click_log"), "ad_click_log")
    keys = ["ad_id", "province"]
    return upsert_stream(count_by(clicks, keys), keys, "ad-clicks-by-province").read(spark)


def marketing_by_behavior_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events per behaviour over all channels, kept current by a stream."""
    events = stream_log(spark, table_path(base_dir, "marketing_events"), "marketing_events")
    return upsert_stream(count_by(events, ["behavior"]), ["behavior"],
                         "marketing-by-behavior").read(spark)


def page_views_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total page views kept current by a stream; partial counts are merged per batch."""
    rows = stream_log(spark, table_path(base_dir, "user_behavior"), "user_behavior")
    return upsert_stream(page_view_total(rows), ["behavior"], "page-views").read(spark)


def unique_visitor_stream_total(rows: DataFrame) -> DataFrame:
    """Exact distinct page-viewing users of a stream.

    Streams cannot count distinct values directly, so each user's first page
    view is kept by the streaming de-duplication (its state holds one entry per
    user) and those rows are counted.
    """
    viewers = rows.where(is_page_view()).select("user_id").dropDuplicates(["user_id"])
    return viewers.agg(F.count("user_id").alias("uv"))


def unique_visitors_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct page-viewing users, kept current by a stream."""
    rows = stream_log(spark, table_path(base_dir, "user_behavior"), "user_behavior")
    return upsert_stream(unique_visitor_stream_total(rows), [], "unique-visitors").read(spark)


def tumbling_stream_counts(readings_df: DataFrame, delay: str | None = None,
                           size: str = "5 seconds", slide: str | None = None) -> DataFrame:
    """Readings and level sum per sensor and event-time window, for update mode.

    Windows are tumbling, or sliding every ``slide`` when it is given.

    Without ``delay`` every reading counts, however late, and the state keeps
    every window.  With ``delay`` a watermark of that lag lets Spark drop the
    state of windows it has passed; readings for those windows are dropped.
    """
    events = readings_df.withColumn("event_time", F.timestamp_seconds("ts"))
    if delay:
        events = events.withWatermark("event_time", delay)
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return (events.groupBy("id", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))
            .select("id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n", "vc_sum"))


def add_windows(parts: DataFrame) -> DataFrame:
    """Counts and sums of the same window added up."""
    return parts.groupBy("id", "window_start", "window_end").agg(F.sum("n").alias("n"), F.sum("vc_sum").alias("vc_sum"))


def _combined(spark: SparkSession, base_dir: str, name: str, partial, combine) -> DataFrame:
    """``partial`` of every micro-batch of readings, combined; no state is kept between batches."""
    stream = stream_log(spark, table_path(base_dir, "sensor_readings"), "sensor_readings")
    parts = PartialResults(scratch_path(spark, name), partial, combine)
    run_available(each_batch(stream, parts.write_batch, "append"), new_checkpoint(stream, name))
    return parts.read(spark)


def sensor_window_tumbling_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """sensor_window_tumbling from readings read as a stream; every reading counts, however late."""
    return _combined(spark, base_dir, "sensor-window-tumbling", tumbling_stream_counts, add_windows)


def sensor_window_sliding_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """sensor_window_sliding (6-second windows every 2 seconds) from readings read as a stream."""
    return _combined(spark, base_dir, "sensor-window-sliding",
                     lambda batch: tumbling_stream_counts(batch, size="6 seconds", slide="2 seconds"), add_windows)


def sensor_event_timer_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """sensor_event_timer from readings read as a stream.

    Each batch stores its distinct timers ``(id, ts + 5 s)``; a timer that several
    batches register fires once.
    """
    return _combined(spark, base_dir, "sensor-event-timer",
                     lambda batch: event_timers(batch, "id", "ts", 5), DataFrame.distinct)


# ---------------------------------------------------------------- projections and routing

def _append_to_files(spark: SparkSession, rows: DataFrame, name: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    out = scratch_path(spark, name)
    run_available(to_files(rows, out, partition_by=partition_by), new_checkpoint(rows, name))
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def sensor_select_where_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sensor's readings by equality filter and projection, as an append stream."""
    stream = stream_log(spark, table_path(base_dir, "sensor_readings"), "sensor_readings")
    return _append_to_files(spark, select_sensor(stream), "sensor-select-where")


def sensor_level_split_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every streamed reading routed to the main or the side output by level.

    One pass writes both outputs as sub-folders ``route=main`` and
    ``route=side`` of one append-mode file sink.
    """
    stream = stream_log(spark, table_path(base_dir, "sensor_readings"), "sensor_readings")
    return _append_to_files(spark, level_routes(stream), "sensor-level-split", ["route"])


# ---------------------------------------------------------------- topic window sums

def window_sums(readings_df: DataFrame) -> DataFrame:
    """Level sum and count per sensor and 5-second event-time window."""
    w = F.window(F.timestamp_seconds("ts"), "5 seconds")
    return (readings_df.groupBy("id", w.alias("w"))
            .agg(F.sum(F.col("vc").cast("long")).alias("vc_sum"), F.count(F.lit(1)).alias("n"))
            .select("id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "vc_sum", "n"))


def sensor_topic_window_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV topic parsed as a stream, summed per sensor and 5-second window, upserted by key.

    Bad values go to a quarantine folder by a second query on the same
    topic.  Late readings still update their window.
    """
    parsed = topics.parsed(topics.subscribe(spark, CSV_TOPIC, dump_path=bus_dump(base_dir)), "csv")
    quarantine = scratch_path(spark, "sensor-csv-quarantine")
    run_available(to_files(topics.quarantined(parsed), quarantine),
                  new_checkpoint(parsed, "sensor-csv-quarantine"))
    table = upsert_stream(window_sums(topics.good(parsed)), ["id", "window_start"], "topic-window-sums")
    return table.read(spark).select("id", "window_start", "window_end", "vc_sum", "n")


# ---------------------------------------------------------------- per-row updates from a stream

def rolling_sum_step(out: str, state_path: str):
    """``foreachBatch`` body: running level sums of one batch, continued from the state before it."""
    from tidemark.operators.scan import Running, keyed_running
    from tidemark.streaming.carried import BatchState, batch_output

    state = BatchState(state_path)
    schema = "id string, _first struct<o:bigint,t:bigint>, _total bigint"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("id", "ts", "vc", "seq").persist()
        first = F.struct(F.col("seq").alias("o"), F.col("ts").alias("t"))
        cur = keyed_running(batch, ["id"], ["seq"], [Running("_f", first, "min"),
                                                      Running("_s", F.col("vc").cast("long"), "sum")],
                            frame="range")
        totals = batch.groupBy("id").agg(F.min(first).alias("_first"),
                                         F.sum(F.col("vc").cast("long")).alias("_total"))
        prev = state.before(spark, batch_id, schema)
        if prev is None:
            rows = cur.select("id", "seq", F.col("_f.t").alias("first_ts"), F.col("_s").alias("vc_sum"))
            new_state = totals
        else:
            j = cur.join(prev, "id", "left")
            carried = Running("vc_sum", F.lit(None), "sum").combine(F.col("_total"), F.col("_s"))
            rows = j.select("id", "seq", F.least("_first", "_f")["t"].alias("first_ts"),
                            carried.alias("vc_sum"))
            new_state = prev.unionByName(totals).groupBy("id").agg(
                F.min("_first").alias("_first"), F.sum("_total").alias("_total"))
        rows.write.mode("overwrite").parquet(batch_output(out, batch_id))
        state.write(new_state, batch_id)
        batch.unpersist()

    return step


def sensor_rolling_sum_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running level sums from readings streamed in arrival order, one update per reading.

    The stream is stopped halfway through the log and resumed from its
    checkpoint; the running sums continue from the carried state.
    """
    out = scratch_path(spark, "rolling-sum-out")
    step = rolling_sum_step(out, scratch_path(spark, "rolling-sum-state"))

    def build(end_seq):
        return each_batch(replayed(spark, base_dir, "sensor_readings", "seq", end_seq), step, "append")

    build.log = ("sensor_readings", "seq")
    two_runs(spark, base_dir, build, "rolling-sum")
    return spark.read.parquet(out).select("id", "seq", "first_ts", "vc_sum")


def rolling_word_count_step(out: str, state_path: str):
    """``foreachBatch`` body: word counts so far per token of one batch of lines."""
    from tidemark.functions.tokens import tokenize
    from tidemark.operators.scan import Running, keyed_running
    from tidemark.streaming.carried import BatchState, batch_output

    state = BatchState(state_path)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        toks = tokenize(batch, "line", ["line_id"]).persist()
        cur = keyed_running(toks, ["word"], ["line_id", "pos"], [Running("_n", F.lit(1), "count")],
                            frame="rows", bucket_on="line_id")
        totals = toks.groupBy("word").agg(F.count(F.lit(1)).alias("_total"))
        prev = state.before(spark, batch_id, "word string, _total bigint")
        if prev is None:
            rows, new_state = cur.select("line_id", "pos", "word", F.col("_n").alias("n")), totals
        else:
            rows = cur.join(prev, "word", "left").select(
                "line_id", "pos", "word", (F.coalesce("_total", F.lit(0)) + F.col("_n")).alias("n"))
            new_state = prev.unionByName(totals).groupBy("word").agg(F.sum("_total").alias("_total"))
        rows.write.mode("overwrite").parquet(batch_output(out, batch_id))
        state.write(new_state, batch_id)
        toks.unpersist()

    return step


def word_count_rolling_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts so far at every token, from lines streamed in order and resumed halfway."""
    out = scratch_path(spark, "rolling-words-out")
    step = rolling_word_count_step(out, scratch_path(spark, "rolling-words-state"))

    def build(end_seq):
        return each_batch(replayed(spark, base_dir, "text_lines", "line_id", end_seq), step, "append")

    build.log = ("text_lines", "line_id")
    two_runs(spark, base_dir, build, "rolling-words")
    return spark.read.parquet(out).select("line_id", "pos", "word", "n")


# ---------------------------------------------------------------- reconciliation from streams

WAITING_SCHEMA = ("tx_id string, seq bigint, _side int, "
                  "_ra struct<order_id:bigint,seq:bigint,event_time:bigint>, "
                  "_rb struct<pay_channel:string,seq:bigint,event_time:bigint>")


def reconcile_step(out: str, state_path: str):
    """``foreachBatch`` body: matches of one batch, with the rows left waiting by the batch before."""
    from tidemark.operators.joins import reconcile_merged
    from tidemark.plans.orders import matched_columns
    from tidemark.streaming.carried import BatchState, batch_output

    state = BatchState(state_path)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = state.before(spark, batch_id, WAITING_SCHEMA)
        merged = batch if prev is None else prev.unionByName(batch)
        merged = merged.persist()
        matches, waiting = reconcile_merged(merged, "tx_id", "seq")
        matched_columns(matches).write.mode("overwrite").parquet(batch_output(out, batch_id))
        state.write(waiting, batch_id)
        merged.unpersist()

    return step


def order_receipt_reconcile_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciliation reading both logs as streams; waiting rows are state across a restart."""
    from tidemark.operators.joins import merge_sides
    from tidemark.plans.orders import payment_rows, receipt_rows

    out = scratch_path(spark, "reconcile-out")
    step = reconcile_step(out, scratch_path(spark, "reconcile-state"))

    def build(end_seq):
        o = payment_rows(replayed(spark, base_dir, "order_log", "seq", end_seq))
        r = receipt_rows(replayed(spark, base_dir, "receipt_log", "seq", end_seq))
        return each_batch(merge_sides(o, r, "tx_id", "seq"), step, "append")

    build.log = ("order_log", "seq")
    two_runs(spark, base_dir, build, "reconcile")
    return spark.read.parquet(out).drop("_batch")


# ---------------------------------------------------------------- reference SQL

COUNT_RESTART_SQL = "SELECT id, count(*) AS n FROM sensor_readings GROUP BY id"
