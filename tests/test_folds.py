"""User-written aggregates and folds equal plain loops, however the work is split."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from tidemark.operators.fold import fold


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented readings; one key has most of them, one is null."""
    rng = random.Random(6)
    keys = ["hot"] * 8 + ["a", "b", None]
    return [(rng.choice(keys), rng.randint(0, 500), i, rng.randint(0, 300)) for i in range(3000)]


@pytest.mark.parametrize("target_rows", [None, 150])
def test_fold_that_is_not_associative_equals_a_loop(spark, rows, target_rows):
    def step(state, seq, vc):
        state = vc if state is None else abs(state * 3 - vc) % 1009
        return state, [(seq, state)] if seq % 2 else []

    states, expected = {}, Counter()
    for key, _, seq, vc in sorted(rows, key=lambda r: (r[1], r[2])):
        states[key], found = step(states.get(key), seq, vc)
        expected.update((key, *f) for f in found)
    table = spark.createDataFrame(rows, "k string, ts long, seq long, vc long").repartition(4)
    got = fold(table, ["k"], ["ts", "seq"], ["seq", "vc"], step, "seq bigint, state bigint", target_rows)
    assert got.columns == ["k", "seq", "state"]
    assert Counter(map(tuple, got.collect())) == expected
