"""Word counting over the lines of word files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.tokens import tokenize
from tidemark.operators.scan import Running, keyed_running
from tidemark.operators.windows import gap_sessions, window_aggregate
from tidemark.sources.tables import read_table

# Tokens of every line: cut at U+0020, trailing empty pieces dropped.
TOKENS_SQL_CTE = """
tokens AS (
  SELECT line_id, arrival_time, CAST(i AS INTEGER) AS pos, parts[i] AS word
  FROM (
    SELECT line_id, arrival_time,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS parts
    FROM text_lines) t,
  LATERAL (SELECT unnest(generate_series(1, len(parts))) AS i) g
)"""

WORD_TOKENS_SQL = f"WITH {TOKENS_SQL_CTE} SELECT line_id, pos, word FROM tokens"

WORD_COUNT_SQL = f"""WITH {TOKENS_SQL_CTE}
SELECT word, count(*) AS n FROM tokens GROUP BY word"""

WORD_COUNT_ROLLING_SQL = f"""WITH {TOKENS_SQL_CTE}
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM tokens"""

WORD_COUNT_PROC_TUMBLING_SQL = f"""WITH {TOKENS_SQL_CTE},
t AS (SELECT word, epoch_us(arrival_time) // 3000000 * 3 AS s FROM tokens)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3) * 1000000) AS window_end,
       word, count(*) AS n
FROM t GROUP BY s, word"""

WORD_COUNT_PROC_SLIDING_SQL = f"""WITH {TOKENS_SQL_CTE},
t AS (SELECT word, epoch_us(arrival_time) // 2000000 * 2 AS s FROM tokens),
w AS (SELECT word, s - k * 2 AS start FROM t, (SELECT unnest([0, 1, 2]) AS k) ks)
SELECT make_timestamp(start * 1000000) AS window_start, make_timestamp((start + 6) * 1000000) AS window_end,
       word, count(*) AS n
FROM w GROUP BY start, word"""

WORD_COUNT_PROC_SESSION_SQL = f"""WITH {TOKENS_SQL_CTE},
t AS (SELECT word, epoch_us(arrival_time) AS us, count(*) AS c FROM tokens GROUP BY word, us),
f AS (SELECT word, us, c,
        CASE WHEN us - lag(us) OVER (PARTITION BY word ORDER BY us) <= 5000000 THEN 0 ELSE 1 END AS brk
      FROM t),
g AS (SELECT word, us, c, sum(brk) OVER (PARTITION BY word ORDER BY us) AS sid FROM f)
SELECT word, make_timestamp(min(us)) AS window_start, make_timestamp(max(us) + 5000000) AS window_end,
       CAST(sum(c) AS BIGINT) AS n
FROM g GROUP BY word, sid"""


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of every line: line_id, pos (1-based) and word."""
    return tokenize(lines(spark, base_dir), "line", ["line_id"])


def count_words(lines_df: DataFrame, line_col: str = "line") -> DataFrame:
    """Final count per distinct word; the same definition serves batch and streaming input."""
    return (tokenize(lines_df, line_col, []).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of occurrences of each distinct word over all lines, written to a table."""
    from tidemark.session import scratch_path

    path = scratch_path(spark, "word-counts")
    count_words(lines(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def rolling_word_counts(tokens: DataFrame) -> DataFrame:
    """After each token occurrence (in line_id, pos order), the word's count so far."""
    return keyed_running(tokens, ["word"], ["line_id", "pos"],
                         [Running("n", F.lit(1), "count")], frame="rows",
                         bucket_on="line_id")


def word_count_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count so far at each token occurrence (batch replay of the stream form)."""
    return rolling_word_counts(word_tokens(spark, base_dir)).select("line_id", "pos", "word", "n")


def _timed_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return tokenize(lines(spark, base_dir), "line", ["arrival_time"])


def word_count_proc_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 3 seconds of processing (arrival) time."""
    out = window_aggregate(_timed_tokens(spark, base_dir), ["word"], F.col("arrival_time"),
                           "3 seconds", {"n": F.count(F.lit(1))})
    return out.select("window_start", "window_end", "word", "n")


def word_count_proc_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over 6 seconds of processing time, every 2 seconds."""
    out = window_aggregate(_timed_tokens(spark, base_dir), ["word"], F.col("arrival_time"),
                           "6 seconds", {"n": F.count(F.lit(1))}, slide="2 seconds")
    return out.select("window_start", "window_end", "word", "n")


def word_count_proc_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per burst of a word, ended by 5 seconds of processing time without it."""
    toks = _timed_tokens(spark, base_dir).withColumn("us", F.unix_micros("arrival_time"))
    sess = gap_sessions(toks, ["word"], "us", 5_000_000)
    return sess.select(
        "word", F.timestamp_micros("session_first").alias("window_start"),
        F.timestamp_micros(F.col("session_last") + 5_000_000).alias("window_end"), "n")


def _split_line(line: str) -> list[str]:
    """Tokens of one line under the same rules as :func:`tidemark.functions.tokens.space_tokens`."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokenize_per_task(batches):
    """``mapInPandas`` body: set up once per task, tokenise every batch, tear down at the end.

    The tear-down runs after the task's last batch and also when the task
    fails.  The task's partition id is read from its context during set-up.
    """
    import pandas as pd
    from pyspark import TaskContext

    context = TaskContext.get()
    state = {"partition": context.partitionId() if context else -1, "lines": 0}
    try:
        for pdf in batches:
            ids, poss, words_out = [], [], []
            for line_id, line in zip(pdf["line_id"].to_numpy(), pdf["line"].to_numpy()):
                for pos, word in enumerate(_split_line(line), start=1):
                    ids.append(int(line_id))
                    poss.append(pos)
                    words_out.append(word)
            state["lines"] += len(pdf)
            yield pd.DataFrame({"line_id": pd.Series(ids, dtype="int64"),
                                "pos": pd.Series(poss, dtype="int32"),
                                "word": pd.Series(words_out, dtype="object")})
    finally:
        state.clear()


def word_tokens_task_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line from a row function with per-task set-up and tear-down."""
    return lines(spark, base_dir).select("line_id", "line").mapInPandas(
        tokenize_per_task, "line_id bigint, pos int, word string")
