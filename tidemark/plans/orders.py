"""Business jobs over order, receipt and login logs: reconciliation, merged
streams, paid and timed-out orders, and login-failure detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import bag_union, reconcile
from tidemark.operators.patterns import NEXT, SELF, Sequence, loops, next_rows
from tidemark.operators.scan import Running, keyed_running
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table
from tidemark.streaming.revised import RevisedResults
from tidemark.streaming.runner import each_batch, replayed, two_runs

PAY_WINDOW = 900
LOGIN_WINDOW = 2


def orders_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_log")


def receipts_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "receipt_log")


def payment_rows(orders: DataFrame) -> DataFrame:
    """Order events that carry a transaction id, as ``tx_id, seq, _row``.

    Rows with a null or empty transaction id are dropped; that removes every
    ``create`` row, which would otherwise all share one key.
    """
    return orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != "")).select(
        "tx_id", "seq", F.struct("order_id", "seq", "event_time").alias("_row"))


def receipt_rows(receipts: DataFrame) -> DataFrame:
    return receipts.select("tx_id", "seq", F.struct("pay_channel", "seq", "event_time").alias("_row"))


def reconcile_payments(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Match order events and receipts on transaction id, whichever arrives first."""
    return matched_columns(reconcile(payment_rows(orders), receipt_rows(receipts), "tx_id", "seq"))


def matched_columns(m: DataFrame) -> DataFrame:
    """Matches as ``tx_id, order_id, order_seq, receipt_seq, pay_channel, pay_time, receipt_time``."""
    return m.select("tx_id", F.col("_order_row.order_id").alias("order_id"),
                    F.col("_order_row.seq").alias("order_seq"),
                    F.col("_receipt_row.seq").alias("receipt_seq"),
                    F.col("_receipt_row.pay_channel").alias("pay_channel"),
                    F.col("_order_row.event_time").alias("pay_time"),
                    F.col("_receipt_row.event_time").alias("receipt_time"))


def order_receipt_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments matched with provider receipts on transaction id, with no time bound."""
    return reconcile_payments(orders_log(spark, base_dir), receipts_log(spark, base_dir))


def co_map(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Two differently typed streams merged into one tagged stream, one mapping per side."""
    o = orders.select(F.lit("order").alias("side"), "seq", "tx_id", "event_time", "order_id",
                      "event_type", F.lit(None).cast("string").alias("pay_channel"))
    r = receipts.select(F.lit("receipt").alias("side"), "seq", "tx_id", "event_time",
                        F.lit(None).cast("bigint").alias("order_id"),
                        F.lit(None).cast("string").alias("event_type"), "pay_channel")
    return o.unionByName(r)


def order_receipt_co_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events and receipts as one tagged stream."""
    return co_map(orders_log(spark, base_dir), receipts_log(spark, base_dir))


def _create_next(orders: DataFrame) -> DataFrame:
    seq = Sequence.of(orders, "order_id", "event_time", "seq",
                      {"CREATE": F.col("event_type") == "create",
                       "PAY": F.col("event_type") == "pay"}, keep=["tx_id"])
    g = next_rows(seq, 1, ["seq", "event_time", "tx_id", "CREATE", "PAY"])
    return g.where(F.col(f"{SELF}.CREATE")).select(
        "order_id", F.col(SELF).alias("c"), F.get(F.col(NEXT), 0).alias("p"))


def paid_and_timeouts(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Main output (paid in time) and side output (timed out) of the order pattern.

    A create matches when the order's very next event is a pay less than 15
    minutes later.  It times out when the order has no next event, or the next
    event comes at or after the deadline; an earlier non-pay event discards it.
    """
    g = _create_next(orders)
    deadline = F.col("c.event_time") + F.lit(PAY_WINDOW)
    paid = g.where(F.col("p.PAY") & (F.col("p.event_time") < deadline)).select(
        "order_id", F.col("c.seq").alias("create_seq"), F.col("p.seq").alias("pay_seq"),
        F.col("c.event_time").alias("create_time"), F.col("p.event_time").alias("pay_time"),
        F.col("p.tx_id").alias("tx_id"))
    late = g.where(F.col("p").isNull() | (F.col("p.event_time") >= deadline)).select(
        "order_id", F.col("c.seq").alias("create_seq"), F.col("c.event_time").alias("create_time"),
        deadline.alias("timeout_time"))
    return paid, late


def order_pay_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders created and then paid within 15 minutes."""
    return paid_and_timeouts(orders_log(spark, base_dir))[0]


def order_pay_timeout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates not followed by a pay within 15 minutes, stamped with the deadline."""
    return paid_and_timeouts(orders_log(spark, base_dir))[1]


def login_failures(logins: DataFrame, within: int = LOGIN_WINDOW) -> DataFrame:
    """Runs of two or more adjacent failed logins per user spanning less than ``within`` seconds."""
    seq = Sequence.of(logins, "user_id", "event_time", "seq",
                      {"FAIL": F.col("event_type") == "fail"})
    runs = loops(seq, "FAIL", 2, None, within=within, segment=F.col("rn") - F.col("pos"))
    return runs.select(F.col("id").alias("user_id"), "seqs",
                       F.col("first_ts").alias("first_time"), F.col("last_ts").alias("last_time"),
                       F.size("seqs").cast("int").alias("n"))


def login_fail_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, runs of two or more adjacent failed logins spanning less than 2 seconds."""
    return login_failures(read_table(spark, base_dir, "login_log"))


def break_in_candidates(logins: DataFrame, within: int = LOGIN_WINDOW) -> DataFrame:
    """The first success after each run of failed logins, if two neighbouring failures are close.

    The failures of a run and the row that ends it share the number of other rows
    before them, so one scan and one hash aggregation find every run, however long.
    Delivered copies of an event count once.
    """
    fail = F.col("event_type") == "fail"
    rows = logins.dropDuplicates(["seq"]).withColumn("_fail", fail)
    before = F.struct(F.col("event_time").alias("t"), F.col("seq").alias("s"), F.col("_fail").alias("f"))
    rows = keyed_running(rows, ["user_id"], ["event_time", "seq"], [
        Running("_run", (~F.col("_fail")).cast("long"), "sum"), Running("_prev", before, "max")], frame="before")
    close = F.col("_fail") & F.col("_prev.f") & (F.col("event_time") - F.col("_prev.t") < within)
    runs = rows.groupBy("user_id", F.coalesce("_run", F.lit(0)).alias("_run")).agg(
        F.count_if("_fail").alias("fails"), F.bool_or(close).alias("_close"),
        F.min(F.when(F.col("_fail"), F.col("event_time"))).alias("first_fail_time"),
        F.max(F.when(F.col("_fail"), F.col("event_time"))).alias("last_fail_time"),
        F.max(F.when(F.col("event_type") == "success", F.struct("seq", "event_time", "ip"))).alias("_s"))
    return runs.where(F.col("_close") & F.col("_s").isNotNull()).select(
        "user_id", "_s.seq", "_s.event_time", "_s.ip", "fails", "first_fail_time", "last_fail_time")


def login_after_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful logins right after a burst of failures, to review for broken-into accounts."""
    return break_in_candidates(read_table(spark, base_dir, "login_log"))


def open_items(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments without a receipt and receipts without a payment, each event once.

    A missing or empty transaction id matches nothing; such rows skip the joins,
    where they would all share one key.
    """
    payments = orders.where(F.col("event_type") == "pay").select(
        F.lit("payment").alias("side"), "seq", "tx_id", "order_id",
        F.lit(None).cast("string").alias("pay_channel"), "event_time")
    received = receipts.select(F.lit("receipt").alias("side"), "seq", "tx_id",
                               F.lit(None).cast("long").alias("order_id"), "pay_channel", "event_time")
    named = F.coalesce(F.col("tx_id") != "", F.lit(False))
    left, right = payments.where(named), received.where(named)
    found = [left.join(right.select("tx_id"), "tx_id", "left_anti"),
             right.join(left.select("tx_id"), "tx_id", "left_anti"),
             payments.where(~named), received.where(~named)]
    return bag_union(found).dropDuplicates(["side", "seq"]).select(*payments.columns)


def payment_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The open items of payment reconciliation."""
    return open_items(orders_log(spark, base_dir), receipts_log(spark, base_dir))


# ---------------------------------------------------------------- live forms

def order_outcomes(orders: DataFrame) -> DataFrame:
    """Paid and timed-out orders in one table."""
    paid, late = paid_and_timeouts(orders)
    return paid.select("order_id", "create_seq", "create_time", F.lit("paid").alias("outcome"), "pay_seq",
                       F.col("pay_time").alias("end_time")).unionByName(
        late.select("order_id", "create_seq", "create_time", F.lit("timeout").alias("outcome"),
                    F.lit(None).cast("long").alias("pay_seq"), F.col("timeout_time").alias("end_time")))


def _revised_stream(spark: SparkSession, base_dir: str, log: str, results: RevisedResults) -> DataFrame:
    """Run ``results`` over a log served as a stream, stopped halfway and resumed."""
    def build(end_seq: int | None):
        return each_batch(replayed(spark, base_dir, log, "seq", end_seq), results.write_batch, "append")

    build.log = (log, "seq")
    two_runs(spark, base_dir, build, log)
    return results.read(spark)


def order_pay_outcomes_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders streamed to their outcome; a late event corrects the outcomes it affects.

    The table is stored by outcome: paid orders are the main output, timeouts the side output.
    """
    results = RevisedResults(scratch_path(spark, "order-outcomes"), "order_id", "event_time", PAY_WINDOW,
                             order_outcomes, anchor="create_time", outputs=["outcome"])
    return _revised_stream(spark, base_dir, "order_log", results)


def login_fail_detect_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of failed logins found on a stream; a late event adds or withdraws bursts."""
    results = RevisedResults(scratch_path(spark, "login-bursts"), "user_id", "event_time", LOGIN_WINDOW,
                             login_failures, anchor="first_time")
    return _revised_stream(spark, base_dir, "login_log", results)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over views named like the
# tables; the tests compare each job with its statement.

CO_MAP_SQL = """
SELECT 'order' AS side, seq, tx_id, event_time, order_id, event_type, NULL::VARCHAR AS pay_channel
FROM order_log
UNION ALL
SELECT 'receipt', seq, tx_id, event_time, NULL::BIGINT, NULL::VARCHAR, pay_channel FROM receipt_log"""

_ORDER_NEXT = """
WITH n AS (
  SELECT *, lead(event_type) OVER w AS n_type, lead(event_time) OVER w AS n_time,
         lead(seq) OVER w AS n_seq, lead(tx_id) OVER w AS n_tx,
         lead(seq) OVER w IS NOT NULL AS has_next
  FROM order_log WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq))"""

PAY_MATCH_SQL = _ORDER_NEXT + """
SELECT order_id, seq AS create_seq, n_seq AS pay_seq, event_time AS create_time,
       n_time AS pay_time, n_tx AS tx_id
FROM n WHERE event_type = 'create' AND n_type = 'pay' AND n_time < event_time + 900"""

PAY_TIMEOUT_SQL = _ORDER_NEXT + """
SELECT order_id, seq AS create_seq, event_time AS create_time, event_time + 900 AS timeout_time
FROM n WHERE event_type = 'create' AND (NOT has_next OR n_time >= event_time + 900)"""

PAY_OUTCOMES_SQL = f"""
SELECT order_id, create_seq, create_time, 'paid' AS outcome, pay_seq, pay_time AS end_time FROM ({PAY_MATCH_SQL})
UNION ALL
SELECT order_id, create_seq, create_time, 'timeout', NULL, timeout_time FROM ({PAY_TIMEOUT_SQL})"""

LOGIN_FAIL_SQL = """
WITH o AS (
  SELECT user_id, seq, event_time AS ts, event_type = 'fail' AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS rn
  FROM login_log),
h AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rn) AS pos FROM o WHERE f),
lists AS (
  SELECT s.user_id, s.pos, list(m.seq ORDER BY m.pos) AS l_seq, list(m.ts ORDER BY m.pos) AS l_ts
  FROM h s JOIN h m ON s.user_id = m.user_id AND m.pos >= s.pos AND m.rn - m.pos = s.rn - s.pos
                   AND m.ts - s.ts < 2
  GROUP BY s.user_id, s.pos)
SELECT user_id, list_slice(l_seq, 1, k) AS seqs, l_ts[1] AS first_time, l_ts[k] AS last_time,
       CAST(k AS INTEGER) AS n
FROM lists, LATERAL (SELECT unnest(generate_series(2, len(l_seq))) AS k) g"""

LOGIN_AFTER_FAILURES_SQL = """
WITH e AS (SELECT DISTINCT user_id, seq, event_time, ip, event_type FROM login_log),
o AS (
  SELECT *, row_number() OVER w AS rn, lag(event_time) OVER w AS prev_time
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq)),
s AS (
  SELECT *, coalesce((SELECT max(b.rn) FROM o b WHERE b.user_id = o.user_id AND b.rn < o.rn
                      AND b.event_type <> 'fail'), 0) AS last_other
  FROM o WHERE event_type = 'success')
SELECT s.user_id, s.seq, s.event_time, s.ip, count(*) AS fails,
       min(f.event_time) AS first_fail_time, max(f.event_time) AS last_fail_time
FROM s JOIN o f ON f.user_id = s.user_id AND f.rn > s.last_other AND f.rn < s.rn
GROUP BY s.user_id, s.seq, s.event_time, s.ip, s.last_other
HAVING bool_or(f.rn > s.last_other + 1 AND f.event_time - f.prev_time < 2)"""

PAYMENT_EXCEPTIONS_SQL = """
SELECT DISTINCT 'payment' AS side, seq, tx_id, order_id, NULL::VARCHAR AS pay_channel, event_time
FROM order_log WHERE event_type = 'pay' AND (coalesce(tx_id, '') = '' OR NOT EXISTS (
  SELECT 1 FROM receipt_log r WHERE r.tx_id = order_log.tx_id))
UNION ALL
SELECT DISTINCT 'receipt', seq, tx_id, NULL::BIGINT, pay_channel, event_time
FROM receipt_log WHERE coalesce(tx_id, '') = '' OR NOT EXISTS (
  SELECT 1 FROM order_log o WHERE o.tx_id = receipt_log.tx_id AND o.event_type = 'pay')"""
