"""User functions per key on a stream, with state, timers and rows in event-time order.

A :class:`KeyedFunction` gets the rows of one key one by one and may keep a value,
set timers and cancel them.  Rows wait until the watermark has passed them, so the
function sees them in order of time however they arrived and wherever the micro-batches
were cut; timers fire between the rows at their exact time.

:func:`per_key` is the step of one micro-batch.  Waiting rows, values and timers are
carried to the next one (:func:`tidemark.streaming.carried.continued`) and survive a
restart.  Spark sorts the rows by key and time and streams them through the function, so
a task holds one row and one key's state at a time.  All rows of a key are handled by
one task of a micro-batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from datetime import timedelta
from itertools import chain, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.arrow_rows import arrow_schema, to_batches, to_rows
from tidemark.session import stored

AT = "_at"
MEMORY = "_memory"
TOP = "_top"


class Context:
    """What a function may use for one key: its ``value``, the ``clock`` and its timers, in epoch milliseconds."""

    def __init__(self, key: tuple, value: Any, timers: Iterable[int]):
        self.key, self.value, self.timers, self.clock = key, value, set(timers), 0

    def set_timer(self, at: int) -> None:
        """Call ``on_timer`` at ``at``; several requests for one time are one timer."""
        self.timers.add(at)

    def cancel_timer(self, at: int) -> None:
        self.timers.discard(at)


class KeyedFunction:
    """Base of functions that :func:`per_key` runs; ``context.value`` is None at first and must fit JSON."""

    def on_row(self, context: Context, row: Mapping) -> Iterable[tuple]:
        """Results of one row, in the columns of the output."""
        return ()

    def on_timer(self, context: Context) -> Iterable[tuple]:
        """Results of the timer that is due at ``context.clock``."""
        return ()


def advance(function: KeyedFunction, context: Context, rows: Iterable[Mapping], until: int | None) -> Iterator[tuple]:
    """Hand over ``rows`` (in order) and fire the timers due up to ``until`` (None: all of them).

    A timer that is due at a row's own time fires before the row.
    """
    def due(at: int | None) -> Iterator[tuple]:
        while context.timers and (at is None or min(context.timers) <= at):
            context.clock = min(context.timers)
            context.timers.discard(context.clock)
            yield from function.on_timer(context)

    for row in rows:
        if context.timers:
            yield from due(row[AT])
        context.clock = row[AT]
        yield from function.on_row(context, row)
    yield from due(until)


def state_schema(rows: StructType) -> StructType:
    """Columns of the state that :func:`per_key` carries for a stream of ``rows``.

    A state row is a waiting row or, with ``_memory`` set, a key's value and timers.
    """
    fields = StructType()
    for field in rows.fields:
        fields.add(field.name, field.dataType)
    return fields.add(MEMORY, "string").add(TOP, "long")


def per_key(batch: DataFrame, before: DataFrame, function: KeyedFunction, keys: list[str], order: list[str], output: str,
            delay: timedelta) -> tuple[DataFrame, DataFrame]:
    """Results of ``function`` in the columns of the schema ``output``, and the state after a micro-batch.

    The column ``_at`` holds a row's time in epoch milliseconds; rows of one time follow
    ``order``.  ``delay`` says how far rows may be out of order: the watermark is the latest
    time so far less ``delay``, and rows that arrive behind it are dropped.  With an empty batch and a negative
    ``delay`` the watermark moves beyond the last row, which ends a stream.
    """
    wait = int(delay.total_seconds() * 1000)
    last, top = before.agg(F.max(TOP)).first()[0], batch.agg(F.max(AT)).first()[0]
    new = batch if last is None else batch.where(F.col(AT) > last - wait)
    top = max((t for t in (last, top) if t is not None), default=0)
    until = top - wait

    columns = [*keys, MEMORY, *[c for c in batch.columns if c not in keys]]
    kept_keys = [f"_k{i}" for i in range(len(keys))]
    kinds = ", ".join(f"{k} {batch.schema[key].dataType.simpleString()}" for k, key in zip(kept_keys, keys))
    ddl = f"{output}, {kinds}, {MEMORY} string"
    schema = arrow_schema(ddl)
    no_key, no_result = (None,) * (len(keys) + 1), (None,) * len(StructType.fromDDL(output))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for key, of_key in groupby(to_rows(batches, columns), key=lambda row: row[:len(keys)]):
                first = next(of_key)
                if first[len(keys)] is None:
                    context, of_key = Context(key, None, ()), chain([first], of_key)
                else:
                    context = Context(key, **json.loads(first[len(keys)]))
                named = (dict(zip(columns, row)) for row in of_key)
                for found in advance(function, context, named, until):
                    yield (*found, *no_key)
                if context.value is not None or context.timers:
                    yield (*no_result, *key, json.dumps({"value": context.value, "timers": sorted(context.timers)}))

        return to_batches(results(), schema)

    rows = before.drop(TOP).unionByName(new.withColumn(MEMORY, F.lit(None).cast("string")))
    ready = rows.where(F.col(MEMORY).isNotNull() | (F.col(AT) <= until))
    handled = stored(ready.repartition(*keys).sortWithinPartitions(*keys, F.col(MEMORY).isNull(), AT, *order)
                     .mapInArrow(run, ddl), "per-key")
    remembered = handled.where(F.col(MEMORY).isNotNull()).select(
        *[F.col(k).alias(key) for k, key in zip(kept_keys, keys)], MEMORY)
    after = rows.where(F.col(AT) > until).unionByName(remembered, allowMissingColumns=True)
    return handled.where(F.col(MEMORY).isNull()).drop(*kept_keys, MEMORY), after.withColumn(TOP, F.lit(top).cast("long"))
