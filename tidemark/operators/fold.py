"""A left fold over each key's rows in order, by any Python function.

The function need not be associative, so a key's rows must be taken one after the
other.  They are sorted by Spark and streamed through the function, which holds one
row and its state at a time.  A key with very many rows is cut into ranges: one pass
folds the next range of every such key from the state that the range before handed
on, so no task runs longer than one range takes and a lost one repeats only that.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.arrow_rows import arrow_schema, to_batches, to_rows
from tidemark.operators.scan import BUCKET, keyed_buckets
from tidemark.session import stored


def fold(df: DataFrame, keys: list[str], order: list[str], columns: list[str],
         step: Callable[..., tuple[Any, Iterable[tuple]]], output: str, target_rows: int | None = None) -> DataFrame:
    """The keys and the columns of the schema ``output`` for whatever ``step`` returns.

    ``step(state, *values)`` gets the state (None at first; any value that can be
    pickled) and a row's ``columns``, and returns the next state and result rows.
    Keys with more than ``target_rows`` rows are cut along the first column of ``order``.
    """
    kinds = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    fields = StructType.fromDDL(output).fields
    names = [f"_r{i}" for i in range(len(fields))]
    found_ddl = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, fields))
    # A row is a result or, with ``_state`` set, what its key hands on to the next range.
    ddl = f"{kinds}, {found_ddl}, _state binary"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            rows = to_rows(batches, [*keys, "_from", *columns])
            for key, of_key in groupby(rows, key=lambda row: row[:len(keys)]):
                state = None
                for row in of_key:
                    before, values = row[len(keys)], row[len(keys) + 1:]
                    if before is not None:  # the first row of a range, which carries the state before it
                        state = pickle.loads(before)
                        continue
                    state, found = step(state, *values)
                    yield from ((*key, *result, None) for result in found)
                yield (*key, *[None] * len(names), pickle.dumps(state))

        return to_batches(results(), schema)

    def folded(rows: DataFrame) -> DataFrame:
        return rows.repartition(*keys).sortWithinPartitions(*keys, F.col("_from").isNull(), *order).mapInArrow(run, ddl)

    wanted = list(dict.fromkeys([*keys, *order, *columns]))
    data, hot = keyed_buckets(df.select(*wanted), keys, order[0], target_rows)
    data = data.withColumn("_from", F.lit(None).cast("binary"))
    parts = [folded(data.where(F.col(BUCKET) == 0) if hot else data)]
    if hot:
        ranges = stored(data.where(F.col(BUCKET) > 0), "fold-ranges")
        carried = None
        for (number,) in ranges.select(BUCKET).distinct().orderBy(BUCKET).toLocalIterator():
            now = ranges.where(F.col(BUCKET) == number)
            if carried is not None:
                now = now.unionByName(carried.select(*keys, F.col("_state").alias("_from")), allowMissingColumns=True)
            part = stored(folded(now), "fold")
            carried = part.where(F.col("_state").isNotNull())
            parts.append(part)
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole.where(F.col("_state").isNull()).select(
        *keys, *[F.col(n).alias(f.name) for n, f in zip(names, fields)])
