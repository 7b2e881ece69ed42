"""Sequence patterns over each key's rows in event-time order.

Every condition reads only the current row, so conditions are Spark
``Column`` predicates evaluated before any matching.  Rows are ordered by
``(time, order)`` per key and numbered once (``rn``); a *loop* over a condition
skips rows that fail it, so its members are consecutive rows among the key's
rows that meet it, numbered separately.

Every match is reported, overlaps included.  The building blocks are

* :func:`next_rows` -- a row with the rows right after it (strict contiguity);
* :func:`loops` -- runs of ``min_len .. max_len`` consecutive members from every
  start, with an optional time bound (``within``) and optional segments that
  a run may not cross;
* :func:`pairs_within` -- every later row meeting a condition, within a bound
  (``followedByAny`` and combinations);
* :func:`first_following` -- the first later row meeting a condition
  (relaxed ``followedBy``), by a reversed prefix scan.

None of them sorts a whole key in one task: see
:mod:`tidemark.operators.neighbors`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.neighbors import NEXT, SELF, band_pairs, number_rows, with_neighbours
from tidemark.operators.scan import Ranges, Running, keyed_running, sequence_ranges, settled


def flag(cond: Column) -> Column:
    """A condition as a non-null boolean: rows whose fields are null never meet it."""
    return F.coalesce(cond, F.lit(False))


@dataclass
class Sequence:
    """Rows of each key along ``(time, order)``, with condition flags.

    Patterns that need no row numbers read ``rows``; ``df`` has the same rows
    numbered as ``rn``, which takes a scan unless ``numbered`` says that they are.
    """

    rows: DataFrame
    key: str
    time: str
    order: str
    numbered: bool = True

    @cached_property
    def ranges(self) -> Ranges:
        return sequence_ranges(self.rows, [self.key], self.time)

    @cached_property
    def df(self) -> DataFrame:
        return self.rows if self.numbered else self._numbered(self.rows, "rn")

    def _numbered(self, rows: DataFrame, name: str) -> DataFrame:
        return settled(number_rows(rows, [self.key], [self.time, self.order], name, bucket_on=self.time,
                                   ranges=self.ranges), self.ranges)

    @staticmethod
    def of(df: DataFrame, key: str, time: str, order: str, conds: dict[str, Column],
           keep: list[str] | None = None) -> "Sequence":
        cols = [key, time, order, *(keep or [])]
        flagged = df.select(*dict.fromkeys(cols), *[flag(c).alias(n) for n, c in conds.items()])
        return Sequence(flagged, key, time, order, numbered=False)

    def members(self, name: str, pos: str = "pos") -> DataFrame:
        """Rows meeting flag ``name``, numbered 1, 2, ... per key as ``pos``."""
        return self._numbered(self.rows.where(F.col(name)), pos)


def single(seq: Sequence, name: str) -> DataFrame:
    """One-step pattern: ``id, seqs, first_ts, last_ts`` for every row meeting ``name``."""
    return seq.rows.where(F.col(name)).select(
        F.col(seq.key).alias("id"), F.array(F.col(seq.order)).alias("seqs"),
        F.col(seq.time).alias("first_ts"), F.col(seq.time).alias("last_ts"))


def next_rows(seq: Sequence, depth: int, cols: list[str]) -> DataFrame:
    """Every row with ``_self`` and the ``depth`` rows right after it (``_next``)."""
    return with_neighbours(seq.rows, [seq.key], [seq.time, seq.order], depth, cols, seq.ranges)


def _runs_from_lists(lists: DataFrame, key: str, min_len: int, max_len: int | None) -> DataFrame:
    size = F.size("_m")
    top = size if max_len is None else F.least(size, F.lit(max_len))
    lengths = F.explode(F.sequence(F.lit(min_len), top))
    return (lists.where(size >= min_len)
            .select(key, "_m", lengths.alias("_len"))
            .select(F.col(key).alias("id"), F.slice("_m", 1, F.col("_len")).alias("_run"))
            .select("id", F.transform("_run", lambda e: e["s"]).alias("seqs"),
                    F.col("_run")[0]["t"].alias("first_ts"),
                    F.element_at("_run", -1)["t"].alias("last_ts")))


def loops(seq: Sequence, name: str, min_len: int, max_len: int | None = None,
          within: int | None = None, segment: Column | None = None) -> DataFrame:
    """Runs of consecutive members of flag ``name``: ``id, seqs, first_ts, last_ts``.

    From every member, every run of ``min_len`` to ``max_len`` members
    (unbounded if ``max_len`` is None) is a match.  ``within`` requires the
    last time minus the first to be below it; without ``within`` a
    ``max_len`` is required, as the output would otherwise be quadratic.
    ``segment`` is an expression over the member rows; a run never spans two
    segment values.
    """
    if segment is not None:  # it may read the row numbers
        seq = Sequence(seq.df, seq.key, seq.time, seq.order)
    key, time, order = seq.key, seq.time, seq.order
    seg = segment if segment is not None else F.lit(0)
    if within is None:
        if max_len is None:
            raise ValueError("an unbounded loop needs a time bound (within)")
        members = seq.rows.where(F.col(name)).withColumn("_seg", seg)
        gathered = with_neighbours(members, [key], [time, order], max_len - 1, [order, time, "_seg"], seq.ranges)
        entries = F.concat(F.array(F.col(SELF)), F.col(NEXT))
        seg0 = F.col(SELF)["_seg"]
        same = F.filter(entries, lambda e: e["_seg"] == seg0)
        lists = gathered.select(key, F.transform(same, lambda e: F.struct(
            e[order].alias("s"), e[time].alias("t"))).alias("_m"))
        return _runs_from_lists(lists, key, min_len, max_len)

    members = seq.members(name).withColumn("_seg", seg)
    left = members.select(key, "_seg", F.col("pos").alias("_lp"), F.col(time).alias("_lt"))
    right = members.select(key, "_seg", F.col("pos").alias("_rp"), F.col(time).alias("_rt"),
                           F.col(order).alias("_rs"))
    pairs = band_pairs(left, right, [key, "_seg"], "_lt", "_rt", within,
                       cond=lambda lb, rb: rb["_rp"] >= lb["_lp"])
    lists = pairs.groupBy(key, "_seg", "_lp").agg(F.array_sort(F.collect_list(F.struct(
        F.col("_rp").alias("p"), F.col("_rs").alias("s"), F.col("_rt").alias("t")))).alias("_m"))
    return _runs_from_lists(lists, key, min_len, max_len)


def pairs_within(seq: Sequence, first: str, second: str, within: int) -> DataFrame:
    """Every row meeting ``first`` with every later row meeting ``second`` less than ``within`` later.

    Returns ``id``, ``a_seq``, ``b_seq``, ``a_ts``, ``b_ts``.  "Later" is along
    ``(time, order)``; exact copies are ordered by their row numbers.
    """
    key, time, order = seq.key, seq.time, seq.order
    left = seq.df.where(F.col(first)).select(
        key, F.col("rn").alias("_lr"), F.col(time).alias("a_ts"), F.col(order).alias("a_seq"))
    right = seq.df.where(F.col(second)).select(
        key, F.col("rn").alias("_rr"), F.col(time).alias("b_ts"), F.col(order).alias("b_seq"))
    pairs = band_pairs(left, right, [key], "a_ts", "b_ts", within,
                       cond=lambda lb, rb: rb["_rr"] > lb["_lr"])
    return pairs.select(F.col(key).alias("id"), "a_seq", "b_seq", "a_ts", "b_ts")


def first_following(seq: Sequence, first: str, second: str) -> DataFrame:
    """Each row meeting ``first`` with the first later row meeting ``second``: ``id, a_seq, b_seq``.

    A prefix scan in reverse row order carries the nearest ``second`` row,
    so several ``first`` rows can share one; rows with none give nothing.
    """
    key, order = seq.key, seq.order
    # Reversed row order; the negated time is non-decreasing along it, so it can
    # cut the buckets without computing the row numbers twice.
    rev = seq.df.select(key, order, first, second, (-F.col("rn")).alias("_neg"),
                        (-F.col(seq.time)).alias("_neg_t"))
    nearest = F.when(F.col(second), F.struct(F.col("_neg").alias("neg"), F.col(order).alias("s")))
    scanned = keyed_running(rev, [key], ["_neg"], [Running("_b", nearest, "max")],
                            frame="before", bucket_on="_neg_t")
    return scanned.where(F.col(first) & F.col("_b").isNotNull()).select(
        F.col(key).alias("id"), F.col(order).alias("a_seq"), F.col("_b.s").alias("b_seq"))
