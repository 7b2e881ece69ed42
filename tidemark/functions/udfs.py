"""User-defined functions: scalar, table-valued and aggregate.

* Scalar functions are Arrow-batched ``pandas_udf`` s that can be registered
  under a name for SQL.
* Table functions are Python UDTFs joined to each row with ``LATERAL``.
* User aggregates are described by their accumulator: partial aggregates over
  the input (accumulate), which Spark combines before and after the shuffle
  (merge), and a finishing expression (result).  They therefore run as
  ordinary partial/final aggregations and never gather a group in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf


@pandas_udf(T.IntegerType())
def char_length(text: pd.Series) -> pd.Series:
    """Number of characters (code points) of each string, spaces included."""
    return text.str.len().astype("Int32")


@udtf(returnType=T.StructType([T.StructField("pos", T.IntegerType()),
                                 T.StructField("piece", T.StringType())]), useArrow=False)
class SplitPieces:
    """Cut a text at every separator and yield ``(pos, piece)``, 1-based.

    Empty pieces at the end are dropped and other empty pieces are kept; a
    text made only of separators (or empty) yields nothing.

    Results are sent as plain rows: with Arrow each input row would build a table of its own.
    """

    def eval(self, text: str, sep: str):
        if text is None:
            return
        parts = text.split(sep)
        while parts and parts[-1] == "":
            parts.pop()
        for i, piece in enumerate(parts, start=1):
            yield i, piece


def register_functions(spark: SparkSession) -> None:
    """Register the library's functions under their SQL names."""
    spark.udf.register("char_length_udf", char_length)
    spark.udtf.register("split_pieces", SplitPieces)


@dataclass(frozen=True)
class Accumulator:
    """A user aggregate: named partial aggregates and a finishing expression."""

    parts: dict[str, Callable[[Column], Column]]
    result: Callable[[dict[str, Column]], Column]

    def over(self, value: Column, name: str) -> tuple[list[Column], Column]:
        """Aggregates for ``groupBy().agg`` and the column that finishes them."""
        aggs = [fn(value).alias(f"_{name}_{part}") for part, fn in self.parts.items()]
        done = self.result({part: F.col(f"_{name}_{part}") for part in self.parts})
        return aggs, done.alias(name)


def _mean_result(p: dict[str, Column]) -> Column:
    return F.when(p["count"] > 0, p["sum"].cast("double") / p["count"])


# Mean from a (sum, count) accumulator; nulls are not accumulated.
MEAN = Accumulator(parts={"sum": lambda v: F.sum(v.cast("long")), "count": F.count},
                   result=_mean_result)
