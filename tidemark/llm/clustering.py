"""k-means on an integer grid with bounds that skip vectors whose centroid cannot change.

Every vector keeps, for each centroid, its distance when it was last computed and
the round of that computation.  All earlier centroids are kept too, so a bound is
loosened by how far the centroid now lies from where it was then.  That is never more
than the sum of its single steps, and often much less: a centroid that moves back and
forth loosens nothing.  Where the bounds cannot prove that the nearest centroid is the
same, all distances are computed anew.  Arithmetic on the grid is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored

# Larger grid components could overflow a squared distance.
MAX_COMPONENT = 1 << 27
STATE = "id long, v array<int>, cluster int, seen array<double>, at array<int>, rescanned boolean"


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to each centroid."""
    return (points ** 2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(axis=1)


def assign(points: np.ndarray, cluster: np.ndarray, seen: np.ndarray, at: np.ndarray,
           history: np.ndarray) -> np.ndarray:
    """Move each point to its nearest centroid, the last of ``history``; ties go to the smaller number.

    ``cluster`` (-1: none yet), ``seen`` and ``at`` are brought up to date in place.  Returns which
    points had to be compared with all centroids.
    """
    now = len(history) - 1
    moved = np.sqrt(((history - history[now]) ** 2).sum(axis=2).astype(float))  # [round, centroid]
    drift = moved[at, np.arange(history.shape[1])]
    row = np.arange(len(points))
    farthest_own = seen[row, cluster] + drift[row, cluster]
    nearest_other = seen - drift
    nearest_other[row, cluster] = np.inf
    # A margin for rounding: near ties are compared exactly.
    unsure = (cluster < 0) | ~(farthest_own * (1 + 1e-9) + 1e-9 < nearest_other.min(axis=1, initial=np.inf))
    exact = squared_distances(points[unsure], history[now])
    cluster[unsure] = exact.argmin(axis=1)
    seen[unsure], at[unsure] = np.sqrt(exact.astype(float)), now
    return unsure


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """``state`` after one round of assignment, written to the shared folder."""
    _, clusters, width = history.shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch["cluster"].to_numpy().copy()
            seen, at = _matrix(batch["seen"], clusters).copy(), _matrix(batch["at"], clusters).copy()
            points = _matrix(batch["v"], width).astype(np.int64)
            unsure = assign(points, cluster, seen, at, history)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], pa.array(cluster), _lists(seen), _lists(at),
                                              pa.array(unsure)], ["id", "v", "cluster", "seen", "at", "rescanned"])

    return stored(state.mapInArrow(step, STATE), "clusters")


def _means(state: DataFrame, before: np.ndarray) -> np.ndarray:
    """Floored mean of each cluster's vectors; empty clusters keep their centroid."""
    after = before.copy()
    sums = state.select("cluster", F.posexplode("v").alias("i", "x")).groupBy("cluster", "i").agg(
        F.sum("x").alias("sum"), F.count("x").alias("n"))
    for row in sums.collect():  # one row for each centroid and component
        after[row["cluster"], row["i"]] = row["sum"] // row["n"]
    return after


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, components: int = 64,
            seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows ``id_col``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia``, ``centroid``.

    Components are multiplied by ``scale`` and floored.  Centroids start as the vectors
    whose hashed ids come first, and take ``rounds`` rounds of assignment and floored means
    before the last assignment.  Vectors that are null, have another number of components,
    null or non-finite ones, or some beyond 2**27 on the grid take no part.  Repeated rows
    count one by one, and null ids are hashed as empty text.  With fewer vectors than
    ``clusters`` each starts a cluster; without any the result is empty.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = F.coalesce((F.size(v) == components) & F.forall(v, lambda x: F.coalesce(
        F.abs(x) * scale < MAX_COMPONENT, F.lit(False))), F.lit(False))
    grid = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"),
                                        F.transform(v, lambda x: F.floor(x * scale).cast("int")).alias("v"))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    start = [row["v"] for row in grid.orderBy(name, "v").limit(clusters).collect()]
    history = np.array(start, np.int64).reshape(1, -1, components)
    count = history.shape[1]
    state = grid.select("id", "v", F.lit(-1).alias("cluster"), F.array_repeat(F.lit(0.0), count).alias("seen"),
                        F.array_repeat(F.lit(0), count).alias("at"))
    for _ in range(rounds if count else 0):
        state = _assigned(state, history)
        history = np.concatenate([history, _means(state, history[-1])[None]])
    if count:
        state = _assigned(state, history)

    def per_cluster(rows: list[tuple], schema: str) -> DataFrame:
        return F.broadcast(vectors.sparkSession.createDataFrame(rows, f"cluster int, {schema}"))

    far = F.aggregate(F.zip_with("v", "centroid", lambda x, c: (x - c) * (x - c)), F.lit(0).cast("long"), lambda s, d: s + d)
    centroids = history[-1].tolist()
    placed = state.join(per_cluster(list(enumerate(centroids)), "centroid array<long>"), "cluster").select(
        F.col("id").alias(id_col), "cluster", far.alias("distance"), "centroid")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    sums = [(i, n, sum(inertia.values())) for i, n in inertia.items()]
    return placed.join(per_cluster(sums, "cluster_inertia long, inertia long"), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
