"""Patterns matched row by row give the matches of the pattern jobs; functions per key see rows in order."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from compare import assert_same
from tidemark.operators.automaton import ANY, LATER, NEXT, Pattern, Step, repeat
from tidemark.plans import keyed, orders, patterns
from tidemark.plans.sensors import readings
from tidemark.streaming.keyed import AT, Context, KeyedFunction, advance, per_key, state_schema

A, B = Step("A"), Step("B")
JOBS = [
    (patterns.pattern_single, Pattern([A])),
    (patterns.pattern_conditions, Pattern([Step("D")])),
    (patterns.pattern_times, Pattern([Step("A", least=2, most=2)])),
    (patterns.pattern_times_range, Pattern([Step("A", least=2, most=4)])),
    (patterns.pattern_one_or_more, Pattern([Step("A", most=None)], within=3)),
    (patterns.pattern_times_or_more, Pattern([Step("A", least=3, most=None)], within=3)),
    (patterns.pattern_until, Pattern([Step("A", least=2, most=None, until="STOP")], within=3)),
    (patterns.pattern_next, Pattern([A, Step("B", NEXT)])),
    (patterns.pattern_within, Pattern([A, Step("B", NEXT)], within=3)),
    (patterns.pattern_not_next, Pattern([A, Step("notB", NEXT)])),
    (patterns.pattern_consecutive, Pattern([Step("A", least=2, most=2, inside=NEXT)])),
    (patterns.pattern_followed_by, Pattern([A, B])),
    (patterns.pattern_followed_by_any, Pattern([A, Step("B", ANY)], within=3)),
    (patterns.pattern_combinations, Pattern([Step("A", least=2, most=2, inside=ANY)], within=3)),
    (patterns.pattern_greedy, Pattern([Step("A", least=2, most=3, greedy=True), Step("C", NEXT)])),
    (patterns.pattern_optional, Pattern([Step("A", least=2, most=2, optional=True), Step("B", NEXT)])),
    (patterns.pattern_group, Pattern(repeat([Step("A", NEXT), Step("B", NEXT)], 2))),
]


def flags(r) -> dict:
    level = r["vc"]
    known = level is not None
    return {"A": known and level >= 290, "B": known and level < 290, "C": known and level >= 280,
            "D": known and (level >= 290 and r["ts"] >= 1772668800 or level < 10), "STOP": known and level == 300,
            "notB": not (known and level < 290)}


def matches(rows, pattern: Pattern) -> Counter:
    """Every match as its key and sorted row numbers."""
    partial, found = {}, Counter()
    for r in rows:
        done, partial[r["id"]] = pattern.feed(partial.get(r["id"], []), flags(r), r["ts"], r["seq"])
        found.update((r["id"], *sorted(n for _, n in match["rows"])) for match in done)
    return found


@pytest.fixture(scope="module", params=["smoke_dir", "odd_dir"])
def log(request, spark):
    base = request.getfixturevalue(request.param)
    return base, sorted(readings(spark, base).collect(), key=lambda r: (r["id"], r["ts"], r["seq"]))


@pytest.mark.parametrize("job,pattern", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_automaton_gives_the_matches_of_the_job(spark, log, job, pattern):
    base, rows = log
    expected = Counter()
    for r in job(spark, base).collect():
        numbers = [n for c in r.__fields__ if "seq" in c for n in (r[c] if isinstance(r[c], list) else [r[c]])]
        expected[(r["id"], *sorted(numbers))] += 1
    assert matches(rows, pattern) == expected


def test_long_chains_report_every_way():
    steps = [Step("x"), Step("y", ANY), Step("x", LATER), Step("z", NEXT)]
    partial, found = [], []
    for number, sign in enumerate("xyyxzxz"):
        done, partial = Pattern(steps).feed(partial, {s: s == sign for s in "xyz"}, number, number)
        found += [tuple(n for _, n in match["rows"]) for match in done]
    assert sorted(found) == [(0, 1, 3, 4), (0, 2, 3, 4)]


class Reminder(KeyedFunction):
    """Reminds 10 after a row unless another one comes first; then once more."""

    def on_row(self, context, row):
        if context.value:
            context.cancel_timer(context.value)
        context.value = context.clock + 10
        context.set_timer(context.value)
        yield ("row", context.clock)

    def on_timer(self, context):
        yield ("timer", context.clock)
        if context.value == context.clock:
            context.value = context.clock + 100
            context.set_timer(context.value)


@pytest.mark.parametrize("cuts", [(), (2,), (1, 2, 3)])
def test_timers_fire_between_rows_wherever_batches_are_cut(cuts):
    times, found, value, timers = [0, 5, 15, 40], [], None, []
    for lo, hi in zip((0, *cuts), (*cuts, len(times))):
        context = Context(("k",), value, timers)
        found += advance(Reminder(), context, [{AT: t} for t in times[lo:hi]], times[hi - 1] if hi < 4 else 60)
        value, timers = context.value, sorted(context.timers)
    # The timer due at 15 fires before the row of that time, which cancels the next one.
    assert found == [("row", 0), ("row", 5), ("timer", 15), ("row", 15), ("timer", 25), ("row", 40), ("timer", 50)]


def test_only_waiting_rows_and_one_row_per_key_are_carried(spark):
    class Visits(KeyedFunction):
        """Counts a key's rows and reports the count 10 ms after each one, unless another row comes first."""

        def on_row(self, context, row):
            context.timers.clear()
            context.value = (context.value or 0) + 1
            context.set_timer(row[AT] + 10)
            return ()

        def on_timer(self, context):
            yield (*context.key, context.clock, context.value)

    def batch(*rows):
        return spark.createDataFrame(rows, f"k string, seq bigint, {AT} bigint")

    def step(rows, state, delay):
        found, state = per_key(rows, state, Visits(), ["k"], ["seq"], "k string, at bigint, n int",
                               dt.timedelta(milliseconds=delay))
        return Counter(map(tuple, found.collect())), state

    start = spark.createDataFrame([], state_schema(batch().schema))
    found, state = step(batch(("a", 1, 30), ("a", 2, 5), (None, 3, 0), ("a", 4, 100), *[("b", n, 50) for n in range(99)]),
                        start, 40)
    assert found == Counter([("a", 15, 1), ("a", 40, 2), (None, 10, 1), ("b", 60, 99)])
    assert Counter(r["k"] for r in state.collect()) == Counter(["a", "a", "b", None])
    # The row at 60 comes behind the watermark; the one at 70 comes late but in time.
    found, state = step(batch(("a", 5, 60), ("a", 6, 70)), state, 40)
    assert not found
    found, _ = step(batch(), state, -1000)
    assert found == Counter([("a", 80, 3), ("a", 110, 4)])


def test_paid_orders_leave_nothing_to_carry(spark):
    rows = spark.createDataFrame([(o, kind, at, seq, at * 1000) for o in range(50) for kind, at, seq in
                                  [("create", 100, 2 * o), ("pay", 200, 2 * o + 1)][:1 if o == 7 else 2]],
                                 f"order_id bigint, event_type string, event_time bigint, seq bigint, {AT} bigint")
    found, state = per_key(rows, spark.createDataFrame([], state_schema(rows.schema)), keyed.UnpaidOrders(), ["order_id"],
                           ["seq"], "order_id bigint, seq bigint, at bigint, due bigint", dt.timedelta(0))
    assert found.count() == 0
    assert [r["order_id"] for r in state.collect()] == [7]


@pytest.mark.parametrize("tables", ["smoke_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(keyed.order_pay_timeout_stream, orders.PAY_TIMEOUT_SQL),
                                     (keyed.sensor_relapse_stream, keyed.RELAPSE_SQL)])
def test_resumed_stream_equals_sql(spark, request, tables, job, sql):
    base = request.getfixturevalue(tables)
    assert_same(job(spark, base), base, sql)
