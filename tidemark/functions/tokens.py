"""Space tokenising with the rules of a Java-style ``split(" ")``.

The line is cut at every U+0020 character.  Empty pieces at the end are
dropped and other empty pieces are kept, so ``"a  b "`` gives ``a, '', b``;
an empty line gives one empty word and a line of only spaces gives none.
Tabs are ordinary characters and the text is not normalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Array of the line's space-separated tokens."""
    body = F.regexp_replace(line, r" +\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, " ", -1)))


def tokenize(df: DataFrame, line_col: str, keep: list[str]) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (1-based) and ``word``."""
    return df.select(*keep, F.posexplode(space_tokens(F.col(line_col))).alias("pos0", "word")) \
        .select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "word")
