"""Jobs that run a function per key on a stream, with timers and partial matches as keyed state."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.automaton import LATER, NEXT, Matcher, Pattern, Step
from tidemark.operators.patterns import flag
from tidemark.plans.orders import PAY_WINDOW
from tidemark.plans.patterns import is_high, is_low
from tidemark.session import scratch_path
from tidemark.sinks.storage import open_folder
from tidemark.sources.tables import read_table
from tidemark.streaming.carried import BatchState, continued
from tidemark.streaming.keyed import AT, Context, KeyedFunction, per_key, state_schema
from tidemark.streaming.runner import each_batch, replayed, run_available

# Events come up to half a day late; results wait for them.
DISORDER = dt.timedelta(hours=13)
RELAPSE_SECONDS = 60


def run_keyed(spark: SparkSession, base_dir: str, log: str, time: str, function: KeyedFunction, keys: list[str],
              output: str, prepare=lambda rows: rows, disorder: dt.timedelta = DISORDER, parts: int = 3) -> DataFrame:
    """Results of ``function`` over a log served in ``parts`` micro-batches, stopped and resumed between them.

    ``time`` is a column of epoch seconds.  The end of the log fires all timers that are still set.
    """
    name = log.replace("_", "-")
    out, checkpoint = scratch_path(spark, f"{name}-results"), scratch_path(spark, f"{name}-checkpoint")
    state = BatchState(scratch_path(spark, f"{name}-state"))
    open_folder(out)  # an empty log has no batches

    def source(end_seq: int | None) -> DataFrame:
        return prepare(replayed(spark, base_dir, log, "seq", end_seq)).withColumn(AT, F.col(time) * 1000)

    def step(batch: DataFrame, before: DataFrame, delay: dt.timedelta = disorder) -> tuple[DataFrame, DataFrame]:
        return per_key(batch, before, function, keys, ["seq"], output, delay)

    columns = source(None).schema
    body = continued(step, state, state_schema(columns), out)
    first, last = read_table(spark, base_dir, log).agg(F.min("seq"), F.max("seq")).first()
    for part in range(1, parts + 1):
        end = None if part == parts else first + (last - first) * part // parts if first is not None else 0
        run_available(each_batch(source(end), body, "append"), checkpoint)
    # Far enough ahead for every timer of the functions below.
    rest = step(spark.createDataFrame([], columns), state.latest(spark, state_schema(columns)), -dt.timedelta(days=1))[0]
    return spark.read.schema(output).parquet(out).select(*rest.columns).unionByName(rest)


class UnpaidOrders(KeyedFunction):
    """Each create sets a timer for the payment deadline; the order's next event cancels it."""

    def on_row(self, context: Context, row: Mapping) -> Iterable[tuple]:
        if context.value:
            context.cancel_timer(context.value["deadline"])
        context.value = None
        if row["event_type"] == "create":
            context.value = {"seq": row["seq"], "time": row["event_time"], "deadline": context.clock + PAY_WINDOW * 1000}
            context.set_timer(context.value["deadline"])
        return ()

    def on_timer(self, context: Context) -> Iterable[tuple]:
        created, context.value = context.value, None
        yield (*context.key, created["seq"], created["time"], created["time"] + PAY_WINDOW)


def order_pay_timeout_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates without a payment within 15 minutes, reported by a timer when the deadline has passed."""
    return run_keyed(spark, base_dir, "order_log", "event_time", UnpaidOrders(), ["order_id"],
                     "order_id bigint, create_seq bigint, create_time bigint, timeout_time bigint")


RELAPSE = Pattern([Step("high"), Step("low", after=NEXT), Step("high", after=LATER)], within=RELAPSE_SECONDS * 1000)


def sensor_relapse_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """High readings that fall at once but are back within a minute: a three-step pattern on a stream."""
    def flagged(rows: DataFrame) -> DataFrame:
        return rows.select("id", "ts", "seq", flag(is_high()).alias("high"), flag(is_low()).alias("low"))

    found = run_keyed(spark, base_dir, "sensor_readings", "ts", Matcher(RELAPSE, "seq"), ["id"],
                      f"id string, {Matcher.OUTPUT}", flagged)
    at = F.get("rows", F.lit(0)), F.get("rows", F.lit(1)), F.get("rows", F.lit(2))
    return found.select("id", at[0].alias("high_seq"), at[1].alias("low_seq"), at[2].alias("again_seq"))


# ---------------------------------------------------------------- reference SQL

RELAPSE_SQL = """
WITH o AS (
  SELECT id, ts, seq, vc, row_number() OVER w AS rn, lead(vc) OVER w AS n_vc, lead(seq) OVER w AS n_seq
  FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
f AS (
  SELECT *, min(CASE WHEN vc >= 290 THEN rn END) OVER (
              PARTITION BY id ORDER BY rn ROWS BETWEEN 2 FOLLOWING AND UNBOUNDED FOLLOWING) AS again FROM o)
SELECT f.id, f.seq AS high_seq, f.n_seq AS low_seq, o.seq AS again_seq
FROM f JOIN o ON o.id = f.id AND o.rn = f.again
WHERE f.vc >= 290 AND f.n_vc < 290 AND o.ts - f.ts < 60"""
