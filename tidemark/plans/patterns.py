"""Sequence-pattern jobs over sensor readings.

Per sensor (exact id), readings are taken in ``(ts, seq)`` order.  ``A`` is a
high reading (level at least 290) and ``B`` a lower one (below 290); a reading
with no level meets neither.  Every match is reported, overlaps included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.patterns import (NEXT, SELF, Sequence, first_following, loops,
                                         next_rows, pairs_within, single)
from tidemark.operators.scan import Running, keyed_running, settled
from tidemark.plans.sensors import readings

HIGH = 290
STOP_LEVEL = 300
BOUND = 3


class Condition:
    """Pattern conditions: chained ``where`` is AND; ``or_`` applies to everything before it."""

    def __init__(self, col: Column):
        self.col = col

    def where(self, cond: Column) -> "Condition":
        return Condition(self.col & cond)

    def or_(self, cond: Column) -> "Condition":
        return Condition(self.col | cond)


def is_high() -> Column:
    return F.col("vc") >= HIGH


def is_low() -> Column:
    return F.col("vc") < HIGH


def sensor_sequence(spark: SparkSession, base_dir: str, extra: dict[str, Column] | None = None,
                    keep: list[str] | None = None) -> Sequence:
    conds = {"A": is_high(), "B": is_low(), **(extra or {})}
    return Sequence.of(readings(spark, base_dir), "id", "ts", "seq", conds, keep=keep)


def _pair(df: DataFrame, a: str, b: str, names=("a_seq", "b_seq")) -> DataFrame:
    return df.select(F.col("id"), F.col(a).alias(names[0]), F.col(b).alias(names[1]))


def pattern_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every high reading as a one-step match."""
    return single(sensor_sequence(spark, base_dir), "A")


def pattern_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(high and at or after 2026-03-05 00:00 UTC) or level below 10."""
    cond = Condition(F.col("vc") >= HIGH).where(F.col("ts") >= 1772668800).or_(F.col("vc") < 10)
    return single(sensor_sequence(spark, base_dir, {"C": cond.col}), "C")


def pattern_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly two successive high readings."""
    return loops(sensor_sequence(spark, base_dir), "A", 2, 2)


def pattern_times_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of 2 to 4 successive high readings, every length from every start."""
    return loops(sensor_sequence(spark, base_dir), "A", 2, 4)


def pattern_one_or_more(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of one or more successive high readings within 3 seconds."""
    return loops(sensor_sequence(spark, base_dir), "A", 1, None, within=BOUND)


def pattern_times_or_more(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of three or more successive high readings within 3 seconds."""
    return loops(sensor_sequence(spark, base_dir), "A", 3, None, within=BOUND)


def pattern_until(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of two or more high readings within 3 seconds that stop at a level of exactly 300."""
    seq = sensor_sequence(spark, base_dir, {"STOP": F.col("vc") == STOP_LEVEL})
    # The other readings neither belong to a run nor end one.
    seq = Sequence(seq.rows.where(F.col("A") | F.col("STOP")), "id", "ts", "seq", numbered=False)
    stops = keyed_running(seq.df, ["id"], ["rn"],
                          [Running("_stops", F.col("STOP").cast("int"), "sum")], frame="rows",
                          bucket_on="ts", ranges=seq.ranges)
    stops = settled(stops, seq.ranges)
    marked = Sequence(stops.withColumn("M", F.col("A") & ~F.col("STOP")), "id", "ts", "seq")
    return loops(marked, "M", 2, None, within=BOUND, segment=F.col("_stops"))


def _next1(spark, base_dir) -> DataFrame:
    seq = sensor_sequence(spark, base_dir)
    g = next_rows(seq, 1, ["seq", "ts", "A", "B"])
    return g.select("id", F.col(SELF).alias("a"), F.get(F.col(NEXT), 0).alias("b"))


def pattern_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """A high reading immediately followed by a lower one."""
    g = _next1(spark, base_dir)
    return _pair(g.where(F.col("a.A") & F.col("b.B")), "a.seq", "b.seq")


def pattern_within(spark: SparkSession, base_dir: str) -> DataFrame:
    """A high reading immediately followed by a lower one less than 3 seconds later."""
    g = _next1(spark, base_dir)
    ok = F.col("a.A") & F.col("b.B") & (F.col("b.ts") < F.col("a.ts") + BOUND)
    return _pair(g.where(ok), "a.seq", "b.seq")


def pattern_not_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """High readings whose next reading exists and is not lower (high or unreadable)."""
    g = _next1(spark, base_dir)
    ok = F.col("a.A") & F.col("b").isNotNull() & ~F.col("b.B")
    return _pair(g.where(ok), "a.seq", "b.seq", ("a_seq", "next_seq"))


def pattern_consecutive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two high readings with no other reading between them."""
    g = _next1(spark, base_dir).where(F.col("a.A") & F.col("b.A"))
    return g.select("id", F.array("a.seq", "b.seq").alias("seqs"),
                    F.col("a.ts").alias("first_ts"), F.col("b.ts").alias("last_ts"))


def pattern_followed_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each high reading with the first later lower reading."""
    return first_following(sensor_sequence(spark, base_dir), "A", "B")


def pattern_followed_by_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each high reading with every later lower reading within 3 seconds."""
    pairs = pairs_within(sensor_sequence(spark, base_dir), "A", "B", BOUND)
    return pairs.select("id", "a_seq", "b_seq")


def pattern_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any two high readings in order within 3 seconds, skipping high readings between."""
    pairs = pairs_within(sensor_sequence(spark, base_dir), "A", "A", BOUND)
    return pairs.select("id", F.array("a_seq", "b_seq").alias("seqs"),
                        F.col("a_ts").alias("first_ts"), F.col("b_ts").alias("last_ts"))


def _high_with_next(spark: SparkSession, base_dir: str, extra: dict[str, Column]) -> Sequence:
    """High readings, each carrying the row right after it."""
    seq = sensor_sequence(spark, base_dir, extra)
    g = next_rows(seq, 1, ["seq", "ts", "A", "B", *extra])
    rows = g.where(F.col(f"{SELF}.A")).select(
        "id", F.col(f"{SELF}.seq").alias("seq"), F.col(f"{SELF}.ts").alias("ts"), F.get(F.col(NEXT), 0).alias("nx"))
    high = Sequence(settled(rows, seq.ranges), "id", "ts", "seq")
    high.ranges = seq.ranges  # they hold for any part of the rows
    return high


def pattern_greedy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two or three successive high readings taken greedily, then a reading of at least 280.

    A loop of two does not match when the reading right after it is high too,
    since the loop takes that reading while it has room.
    """
    g = next_rows(_high_with_next(spark, base_dir, {"C": F.col("vc") >= 280}), 2, ["seq", "nx"])
    s, m = F.col(SELF), F.col(NEXT)
    two_ok = (F.size(m) >= 1) & F.get(m, 0)["nx"]["C"] & ~F.get(m, 0)["nx"]["A"]
    three_ok = (F.size(m) >= 2) & F.get(m, 1)["nx"]["C"]
    # Both loop lengths come from the same gathered rows: one pass, no union.
    two = F.when(two_ok, F.struct(F.array(s["seq"], F.get(m, 0)["seq"]).alias("loop_seqs"),
                                  F.get(m, 0)["nx"]["seq"].alias("c_seq")))
    three = F.when(three_ok, F.struct(
        F.array(s["seq"], F.get(m, 0)["seq"], F.get(m, 1)["seq"]).alias("loop_seqs"),
        F.get(m, 1)["nx"]["seq"].alias("c_seq")))
    found = F.filter(F.array(two, three), lambda x: x.isNotNull())
    return (g.where(two_ok | three_ok).select("id", F.explode(found).alias("_m"))
            .select("id", "_m.loop_seqs", "_m.c_seq"))


def pattern_optional(spark: SparkSession, base_dir: str) -> DataFrame:
    """An optional pair of high readings, then a lower reading right after."""
    g = next_rows(_high_with_next(spark, base_dir, {}), 1, ["seq", "nx"])
    s, m = F.col(SELF), F.col(NEXT)
    pair = g.where((F.size(m) >= 1) & F.get(m, 0)["nx"]["B"]).select(
        "id", F.array(s["seq"], F.get(m, 0)["seq"]).alias("loop_seqs"), F.get(m, 0)["nx"]["seq"].alias("b_seq"))
    lone = sensor_sequence(spark, base_dir).rows.where(F.col("B")).select(
        "id", F.array().cast("array<bigint>").alias("loop_seqs"), F.col("seq").alias("b_seq"))
    return pair.unionByName(lone)


def pattern_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """High then lower right after, twice in a row, as one repeated group."""
    g = next_rows(sensor_sequence(spark, base_dir), 3, ["seq", "A", "B"])
    s, m = F.col(SELF), F.col(NEXT)
    ok = (F.size(m) == 3) & s["A"] & F.get(m, 0)["B"] & F.get(m, 1)["A"] & F.get(m, 2)["B"]
    return g.where(ok).select("id", F.array(s["seq"], F.get(m, 1)["seq"]).alias("a_seqs"),
                              F.array(F.get(m, 0)["seq"], F.get(m, 2)["seq"]).alias("b_seqs"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over views named like the
# tables; the tests compare each job with its statement.

_ORDERED = """
WITH o AS (
  SELECT id, ts, vc, seq, coalesce(vc >= 290, false) AS a, coalesce(vc < 290, false) AS b,
         row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS rn
  FROM sensor_readings),
n AS (
  SELECT *, lead(seq) OVER w AS n_seq, lead(ts) OVER w AS n_ts, lead(a) OVER w AS n_a,
         lead(b) OVER w AS n_b, lead(vc) OVER w AS n_vc,
         lead(seq, 2) OVER w AS n2_seq, lead(a, 2) OVER w AS n2_a, lead(b, 2) OVER w AS n2_b,
         lead(seq, 3) OVER w AS n3_seq, lead(b, 3) OVER w AS n3_b
  FROM o WINDOW w AS (PARTITION BY id ORDER BY rn)),
h AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY rn) AS pos FROM n WHERE a)"""

SINGLE_SQL = _ORDERED + " SELECT id, [seq] AS seqs, ts AS first_ts, ts AS last_ts FROM o WHERE a"

CONDITIONS_SQL = """
SELECT id, [seq] AS seqs, ts AS first_ts, ts AS last_ts FROM sensor_readings
WHERE (vc >= 290 AND ts >= 1772668800) OR vc < 10"""


def runs_sql(min_len: int, max_len: int | None, within: int | None, members: str = "h",
             segment: str = "0") -> str:
    """Runs of consecutive member rows from every start, by brute-force self-join."""
    bound = f"AND m.ts - s.ts < {within}" if within is not None else ""
    top = f"AND m.pos < s.pos + {max_len}" if max_len is not None else ""
    return f"""
, lists AS (
  SELECT s.id, s.pos, list(m.seq ORDER BY m.pos) AS l_seq, list(m.ts ORDER BY m.pos) AS l_ts
  FROM {members} s JOIN {members} m ON s.id = m.id AND m.pos >= s.pos AND m.seg = s.seg {bound} {top}
  GROUP BY s.id, s.pos)
SELECT id, list_slice(l_seq, 1, k) AS seqs, l_ts[1] AS first_ts, l_ts[k] AS last_ts
FROM lists, LATERAL (SELECT unnest(generate_series({min_len}, len(l_seq))) AS k) g"""


TIMES_SQL = _ORDERED + ", hs AS (SELECT *, 0 AS seg FROM h)" + runs_sql(2, 2, None, "hs")
TIMES_RANGE_SQL = _ORDERED + ", hs AS (SELECT *, 0 AS seg FROM h)" + runs_sql(2, 4, None, "hs")
ONE_OR_MORE_SQL = _ORDERED + ", hs AS (SELECT *, 0 AS seg FROM h)" + runs_sql(1, None, 3, "hs")
TIMES_OR_MORE_SQL = _ORDERED + ", hs AS (SELECT *, 0 AS seg FROM h)" + runs_sql(3, None, 3, "hs")
UNTIL_SQL = _ORDERED + """
, st AS (SELECT *, sum(CASE WHEN vc = 300 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY rn
                  ROWS UNBOUNDED PRECEDING) AS seg FROM o),
hs AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY rn) AS pos FROM st WHERE a AND vc <> 300)
""" + runs_sql(2, None, 3, "hs")

NEXT_SQL = _ORDERED + " SELECT id, seq AS a_seq, n_seq AS b_seq FROM n WHERE a AND n_b"
WITHIN_SQL = _ORDERED + " SELECT id, seq AS a_seq, n_seq AS b_seq FROM n WHERE a AND n_b AND n_ts < ts + 3"
NOT_NEXT_SQL = _ORDERED + """
 SELECT id, seq AS a_seq, n_seq AS next_seq FROM n WHERE a AND n_seq IS NOT NULL AND NOT n_b"""
CONSECUTIVE_SQL = _ORDERED + """
 SELECT id, [seq, n_seq] AS seqs, ts AS first_ts, n_ts AS last_ts FROM n WHERE a AND n_a"""
FOLLOWED_BY_SQL = _ORDERED + """
, f AS (SELECT id, seq, a, first_value(CASE WHEN b THEN seq END IGNORE NULLS) OVER (
          PARTITION BY id ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b_seq FROM o)
SELECT id, seq AS a_seq, b_seq FROM f WHERE a AND b_seq IS NOT NULL"""
FOLLOWED_BY_ANY_SQL = _ORDERED + """
 SELECT x.id, x.seq AS a_seq, y.seq AS b_seq FROM o x JOIN o y
 ON x.id = y.id AND x.a AND y.b AND y.rn > x.rn AND y.ts - x.ts < 3"""
COMBINATIONS_SQL = _ORDERED + """
 SELECT x.id, [x.seq, y.seq] AS seqs, x.ts AS first_ts, y.ts AS last_ts FROM o x JOIN o y
 ON x.id = y.id AND x.a AND y.a AND y.rn > x.rn AND y.ts - x.ts < 3"""
GREEDY_SQL = _ORDERED + """
, g AS (SELECT *, lead(seq) OVER w AS m1, lead(seq, 2) OVER w AS m2,
               lead(n_vc) OVER w AS m1_nvc, lead(n_seq) OVER w AS m1_nseq,
               lead(n_vc, 2) OVER w AS m2_nvc, lead(n_seq, 2) OVER w AS m2_nseq
        FROM h WINDOW w AS (PARTITION BY id ORDER BY pos))
SELECT id, [seq, m1] AS loop_seqs, m1_nseq AS c_seq FROM g
 WHERE m1 IS NOT NULL AND m1_nvc >= 280 AND m1_nvc < 290
UNION ALL
SELECT id, [seq, m1, m2], m2_nseq FROM g WHERE m2 IS NOT NULL AND m2_nvc >= 280"""
OPTIONAL_SQL = _ORDERED + """
, g AS (SELECT *, lead(seq) OVER w AS m1, lead(n_b) OVER w AS m1_nb, lead(n_seq) OVER w AS m1_nseq
        FROM h WINDOW w AS (PARTITION BY id ORDER BY pos))
SELECT id, [seq, m1] AS loop_seqs, m1_nseq AS b_seq FROM g WHERE m1 IS NOT NULL AND m1_nb
UNION ALL SELECT id, []::BIGINT[], seq FROM o WHERE b"""
GROUP_SQL = _ORDERED + """
 SELECT id, [seq, n2_seq] AS a_seqs, [n_seq, n3_seq] AS b_seqs FROM n
 WHERE a AND n_b AND n2_a AND n3_b"""
