"""Text quality by positive-unlabelled learning.

Only texts marked good are trusted; the others are web text of unknown quality.  A
small network over features of layout and wording is fitted by the non-negative
unbiased risk: what the unlabelled text would cost as bad text, less the share that
good text has in it, never below zero.  The class prior is the share of good text
among the labelled rows that may be learnt from.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import packed, texts

SIGNS = np.array([c for c in range(0x21, 0x7F) if not chr(c).isalnum()])


def features(text: str) -> np.ndarray:
    """Numbers that describe how a text is laid out and worded, whatever its language."""
    data = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    size = max(1, int(data.sum()))
    words = text.split()
    n = max(1, len(words))
    seen = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    m = max(1, len(lines))
    letters = max(1, int(data[65:91].sum() + data[97:123].sum() + data[128:].sum()))
    shapes = [
        math.log1p(len(words)), size / n / 10, len(seen) / n, len(seen) / n ** 0.8, max(seen.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n, sum(not any(map(str.isalnum, w)) for w in seen) / len(seen or "1"),
        len(set(lines)) / m, n / m / 50, math.log1p(m), data[65:91].sum() / letters, data[48:58].sum() / size,
        data[128:].sum() / size, data[10] / size, data[9] / size, data[SIGNS].sum() / n,
    ]
    return np.concatenate([shapes, np.minimum(data[SIGNS] / n, 1.0)]).astype(np.float32)


@dataclass
class QualityModel:
    """Scaling and weights of a network with one hidden layer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.weights[0] + self.weights[1])

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -6, 6)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.hidden(self.scaled(x)) @ self.weights[2] + self.weights[3])[:, 0]))


def fit_network(good: np.ndarray, unlabelled: np.ndarray, prior: float, width: int = 24, steps: int = 600,
                rate: float = 0.01, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk over trusted good rows and unlabelled rows."""
    random = np.random.default_rng(0)
    both = np.concatenate([good, unlabelled])
    model = QualityModel(both.mean(0), both.std(0) + 1e-3, [
        random.normal(0, both.shape[1] ** -0.5, (both.shape[1], width)), np.zeros(width),
        random.normal(0, width ** -0.5, (width, 1)), np.zeros(1)])
    x = model.scaled(both)
    is_good = np.arange(len(both)) < len(good)
    first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        h = model.hidden(x)
        z = (h @ model.weights[2] + model.weights[3])[:, 0]
        p = 1 / (1 + np.exp(-z))
        as_bad = np.logaddexp(0, z)  # loss of a row taken as bad text
        bad_risk = as_bad[~is_good].mean() - prior * as_bad[is_good].mean()
        slope = np.where(is_good, -prior * p / len(good), p / len(unlabelled))
        if bad_risk < 0:  # the risk of bad text can't be negative: undo what went below zero
            slope = -slope
        else:
            slope = slope + np.where(is_good, -prior * (1 - p) / len(good), 0)
        slope = slope[:, None]
        back = (slope @ model.weights[2].T) * (1 - h * h)
        gradients = [x.T @ back, back.sum(0), h.T @ slope, slope.sum(0)]
        for i, g in enumerate(gradients):
            g = g + decay * model.weights[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            model.weights[i] = model.weights[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return model


def held_out(doc_id: F.Column, folds: int = 5) -> F.Column:
    """Rows whose labels are never learnt from: CRC-32 of the id as text, modulo ``folds``, is 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 0


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample_size: int = 12_000) -> QualityModel | None:
    """Fit on at most ``sample_size`` good and as many unlabelled texts, those with the smallest id hashes.

    ``docs`` has ``doc_id`` and ``text``.  None if no good text may be learnt from.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label_col).alias("y")).where(
        ~held_out(F.col("doc_id")) & F.col("y").isNotNull() & F.col("doc_id").isNotNull())
    prior = usable.agg(F.avg((F.col("y") == 1).cast("double"))).first()[0]

    def some(ids: DataFrame, good: bool) -> DataFrame:
        ids = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
        return ids.withColumn("good", F.lit(good))

    @F.pandas_udf("array<float>")
    def described(column: pd.Series) -> pd.Series:
        return column.map(features)

    wanted = some(usable.where("y = 1"), True).unionByName(some(docs.where(~held_out(F.col("doc_id"))), False))
    # At most 2 * sample_size ids, so they can be broadcast.
    rows = docs.join(F.broadcast(wanted), "doc_id").dropDuplicates(["doc_id", "good"]).select(
        "good", described("text").alias("x")).toPandas()
    good = rows["good"].to_numpy(dtype=bool)
    if not good.any() or good.all():
        return None
    x = np.stack(rows["x"].to_numpy())
    order = np.lexsort(x.T)  # the same sums whatever the order of arrival
    return fit_network(x[order][good[order]], x[order][~good[order]], float(prior))


def scores(text: F.Column, model: QualityModel | None) -> F.Column:
    """Score from 0 to 1 of a text column, higher for good text; 0.5 without a model."""
    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        if model is None or not len(column):
            return pd.Series(0.5, index=column.index)
        return pd.Series(model.score(np.stack([features(text) for text in column])).astype(float))

    return score(text)


def rate(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         sample_size: int = 12_000) -> DataFrame:
    """Every row's ``doc_id`` and ``score``.  Null text counts as empty and is scored like any other."""
    rows = texts(docs, id_col, text_col)
    return rows.select("doc_id", scores(F.col("text"), fit(rows, labels, sample_size=sample_size)).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3, id_col: str = "doc_id", text_col: str = "text",
              sample_size: int = 12_000) -> DataFrame:
    """``docs`` with all its columns, without the rows that score below ``least``."""
    rows = packed(docs, id_col, text_col)
    model = fit(rows.select("doc_id", "text"), labels, sample_size=sample_size)
    return rows.withColumn("score", scores(F.col("text"), model)).where(F.col("score") >= least).select("row.*")
