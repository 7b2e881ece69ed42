"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are turned by fast pseudo-random rotations (sign flips and Hadamard
transforms) and hashed to the nearest signed axis.  Each table has its own rotation,
and each of its axes is a bucket.  A query probes the buckets whose axes lie nearest to
it, over all tables.  Vectors and probes are shuffled to their buckets and joined there,
so only vectors that share a bucket with a query are compared with it, exactly.

Hashing compares angles, but the result is ranked by inner product.  Vectors below the
median length therefore get one more coordinate that brings them up to it.  Queries have
zero there, so short vectors, with their small products, lie at wider angles.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

RESULT = "query_id long, vec_id long, score double"


def rotations(size: int, tables: int) -> np.ndarray:
    """Sign flips, three for each table."""
    return np.random.default_rng(7).choice(np.array([-1.0, 1.0]), (tables, 3, size))


def rotate(vectors: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and a Hadamard transform; the width is a power of two."""
    x, n = vectors, vectors.shape[1]
    for signs in flips:
        x, h = x * signs, 1
        while h < n:
            x = x.reshape(-1, n // (2 * h), 2, h)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(-1, n)
            h *= 2
        x = x / np.sqrt(n)
    return x


def signed_axes(x: np.ndarray) -> np.ndarray:
    """Coordinates along all signed axes: positive ones, then negative ones."""
    return np.concatenate([x, -x], axis=1)


def unit(vectors: np.ndarray, width: int) -> np.ndarray:
    """Unit vectors, padded with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / scale
    out[:, :vectors.shape[1]] = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    return out


def lifted(vectors: np.ndarray, usual: float, width: int) -> np.ndarray:
    """Unit vectors; those shorter than ``usual`` get one more coordinate in place of what they lack."""
    out, size = unit(vectors, width), vectors.shape[1]
    share = np.minimum(1, np.linalg.norm(vectors / usual, axis=1))
    out[:, :size] *= share[:, None]
    out[:, size] = np.sqrt(1 - share ** 2)
    return out


def along_axes(x: np.ndarray, tables: int) -> np.ndarray:
    """Coordinates of each vector along the signed axes of every table; the last dimension numbers the axes."""
    return np.stack([signed_axes(rotate(x, flips)) for flips in rotations(x.shape[1], tables)], axis=1)


def own_buckets(x: np.ndarray, tables: int) -> np.ndarray:
    """The bucket of each vector in every table."""
    near = along_axes(x, tables)
    return near.argmax(axis=2) + np.arange(tables) * near.shape[2]


def probed_buckets(x: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """The ``probes`` buckets nearest to each vector."""
    near = along_axes(x, tables).reshape(len(x), -1)
    probes = min(probes, near.shape[1])
    return np.argpartition(-near, probes - 1, axis=1)[:, :probes]


def best_in_bucket(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and exact inner product of each query's best ``k``, its own id left out."""
    out = []
    for i in range(0, len(queries), 256):
        block = slice(i, i + 256)
        score = np.where(query_ids[block, None] != ids, queries[block] @ vectors.T, -np.inf)
        least = np.partition(score, -k, axis=1)[:, -k, None] if len(ids) > k else np.full((len(score), 1), -np.inf)
        # Sums may round in another order than below, so near ties stay in until they are computed alike.
        q, v = np.nonzero((score > -np.inf) & ~(score < least - 1e-9 * np.abs(least)))
        exact = np.einsum("ij,ij->i", queries[block][q], vectors[v])
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        out.append((query_ids[block][q[top]], ids[v[top]], exact[top]))
    return tuple(np.concatenate(c) for c in zip(*out))


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = [c.flatten().to_numpy(zero_copy_only=False) for c in chunks]
    return np.concatenate([np.zeros(0), *flat]).reshape(-1, size)


def _in_buckets(rows: DataFrame, size: int, find: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``rows`` (``id``, ``v``) once for every bucket that ``find`` gives for the vectors."""
    @F.arrow_udf("array<int>")
    def found(column: pa.Array) -> pa.Array:
        buckets = find(_matrix(column, size)).astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(len(buckets) + 1, dtype=np.int32) * buckets.shape[1], buckets.ravel())

    return rows.select("id", "v", F.explode(found("v")).alias("bucket"))


def _joined(points: DataFrame, asked: DataFrame, size: int, k: int, part_rows: int) -> DataFrame:
    """Each query's best ``k`` of every bucket it probes; buckets above ``part_rows`` are spread over tasks."""
    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg((F.count("*") / part_rows + 1).cast("int").alias(name))

    # One row for each bucket, and their number depends on the settings alone.
    cuts = F.broadcast(parts(points, "parts").join(parts(asked, "blocks"), "bucket"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part of the bucket, once for every part of the other side."""
        return rows.join(cuts, "bucket").select("bucket", "id", "v", F.pmod(F.xxhash64("id"), own).cast("int").alias(own),
                                                F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    def search(near: pa.Table, queries: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(near) and len(queries):
            found = best_in_bucket(near["id"].to_numpy(), _matrix(near["v"], size),
                                   queries["id"].to_numpy(), _matrix(queries["v"], size), k)
        return pa.Table.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    key = ["bucket", "parts", "blocks"]
    return (dealt(points, "parts", "blocks").groupBy(*key)
            .cogroup(dealt(asked, "blocks", "parts").groupBy(*key)).applyInArrow(search, RESULT))


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = 8, probes: int = 112, part_rows: int = 16_384) -> DataFrame:
    """Rows ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: each query's ``k`` nearest by inner product.

    All rows but the query's own are candidates.  Ties go to the smaller id.  A query whose
    buckets hold fewer than ``k`` others is compared with all vectors.
    Vectors that are null, zero, of another length than most, or hold a null or
    non-finite component take no part, nor do rows without an id; rows that repeat
    an id and vector count once.
    """
    kind = vectors.schema[vector_col].dataType.simpleString()
    v = F.col(vector_col).cast(kind if kind == "array<float>" else "array<double>")
    usable = (v.isNotNull() & F.col(id_col).isNotNull() & F.exists(v, lambda x: x != 0) &
              F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = stored(vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), v.alias("v"), is_query.alias("asks"))
                  .dropDuplicates(["id", "v"]), "vectors")
    lengths = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    rows = rows.where(F.size("v") == size)
    largest = F.array_max(F.transform("v", F.abs)).cast("double")
    length = largest * F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + (x / largest) * (x / largest)))
    usual = rows.agg(F.percentile_approx(length, 0.5)).first()[0]
    width = 1 << size.bit_length()

    # Of equal vectors only the smallest ids can be among the nearest, one more than k as a query leaves itself out.
    copies = Window.partitionBy("v").orderBy("id")
    points = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "v"),
                    "points")
    asked = rows.where("asks").select("id", "v")
    found = stored(_joined(_in_buckets(points, size, lambda x: own_buckets(lifted(x, usual, width), tables)),
                           _in_buckets(asked, size, lambda x: probed_buckets(unit(x, width), tables, probes)),
                           size, k, part_rows).distinct(), "neighbours")
    enough = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= k)
    short = stored(asked.join(enough, "id", "left_anti"), "short")
    everything = F.lit(0).alias("bucket")
    rest = _joined(points.select("*", everything), short.select("*", everything), size, k, part_rows)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.unionByName(rest).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
