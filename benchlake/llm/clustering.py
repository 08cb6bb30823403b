"""Centroid clustering with exact integer arithmetic and a table of pivot distances.

Every vector's distance to a few fixed pivots is stored once. In each round the
centroids' own distances to the pivots give, by the triangle inequality, a lower
bound for every pair of vector and centroid; only centroids whose bound does not
exceed the nearest distance found so far get an exact distance. Vectors stay
where they are stored: a round moves one sum per cluster and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import release, store

SIZE = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
PIVOTS = 8
#: Largest component of an integer vector; squared distances of 64 such components fit into 64 bits.
LARGEST = 1 << 27
_PER_CLUSTER = "cluster_inertia long, inertia long, centroid_sha256 string"


def whole_vectors(vectors: DataFrame, column: str, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """vec_id and ``v``, the vector's components times ``scale`` as integers, rounded down.

    Vectors that are null, of another size, or hold a null, a NaN, an infinity
    or a component beyond ``LARGEST`` / ``scale`` are left out.
    """
    def usable(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) <= LARGEST / scale, F.lit(False))  # NaN counts as largest

    kept = vectors.where(F.coalesce(F.size(column) == size, F.lit(False))).where(F.forall(column, usable))
    return kept.select(F.col("vec_id").cast("long"), F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v"))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest checksums of seed and id; equal ones by their components."""
    checksum = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = whole.select(checksum.alias("checksum"), "v").orderBy("checksum", "v").limit(clusters).collect()
    return np.array([r.v for r in rows], np.int64)


def spread_pivots(points: np.ndarray, pivots: int) -> np.ndarray:
    """Some of the points, each the one farthest in all from those taken before."""
    taken: list[int] = []
    total = np.zeros(len(points))
    while len(taken) < min(pivots, len(points)):
        total[taken] = -1
        taken.append(int(total.argmax()))
        total = np.where(total < 0, total, total + distances(points, points[taken[-1:]])[:, 0])
    return points[taken]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` to the few rows of ``b``."""
    return np.sqrt(np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1).astype(float))


def nearest(v: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, centroid_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and exact squared distance to each row's nearest centroid; the smaller number wins ties."""
    bound = np.zeros((len(v), len(centroids)))
    for p in range(to_pivots.shape[1]):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - centroid_pivots[None, :, p]), out=bound)
    # Roots are rounded: the bound gives way by more than that, so that no nearest centroid is lost.
    slack = 1e-12 * (to_pivots.max(axis=1)[:, None] + centroid_pivots.max(axis=1)[None, :])
    bound = np.maximum(bound - slack, 0) ** 2 * (1 - 1e-12)
    best = bound.argmin(axis=1)
    distance = ((v - centroids[best]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(bound[:, number] <= distance)
        exact = ((v[rows] - centroid) ** 2).sum(axis=1)
        closer = (exact < distance[rows]) | ((exact == distance[rows]) & (number < best[rows]))
        best[rows[closer]], distance[rows[closer]] = number, exact[closer]
    return best, distance


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _measured(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            table = distances(_matrix(batch["v"], batch.num_rows).astype(np.int64), pivots)
            cells = pa.ListArray.from_arrays(np.arange(0, table.size + 1, table.shape[1], dtype=np.int32), table.ravel())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], cells], ["vec_id", "v", "to_pivots"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray):
    centroid_pivots = distances(centroids, pivots)
    for batch in batches:
        if batch.num_rows:
            v = _matrix(batch["v"], batch.num_rows).astype(np.int64)
            yield batch, v, *nearest(v, _matrix(batch["to_pivots"], len(v)), centroids, centroid_pivots)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per cluster and task; components stay below 2 ** 27, so a task's sums fit into 64 bits."""
    n, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for _, v, cluster, _ in _assigned(batches, centroids, pivots):
        n += np.bincount(cluster, minlength=len(n))
        for number in np.unique(cluster):
            total[number] += v[cluster == number].sum(axis=0)
    used = np.flatnonzero(n)
    yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": n[used], "total": pa.array(list(total[used]), pa.list_(pa.int64()))})


def _labels(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, _, cluster, distance in _assigned(batches, centroids, pivots):
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])


def moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the exact mean of its vectors, rounded down; empty ones stay."""
    parts = table.mapInArrow(lambda b: _sums(b, centroids, pivots), "cluster int, n long, total array<long>")
    each = parts.select("cluster", "n", F.posexplode("total").alias("place", "total"))
    sums = each.groupBy("cluster", "place").agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)")))
    out = centroids.copy()
    for cluster, place, n, total in sums.collect():  # one row for each component of each centroid
        out[cluster, place] = int(total) // n
    return out


def cluster_vectors(
    vectors: DataFrame, column: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
    size: int = SIZE, scale: int = SCALE, pivots: int = PIVOTS,
) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every usable vector.

    Which vectors are usable, ``whole_vectors`` says. Distances are squared and
    exact. Each round assigns all vectors and moves the centroids; then the
    vectors are assigned once more. Repeated rows count each for itself, a null
    vec_id like the empty text in the choice of first centroids. With fewer
    vectors than ``clusters``, each starts a cluster; an empty table gives no rows.
    """
    whole = whole_vectors(vectors, column, size, scale)
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], f"vec_id long, cluster int, distance long, {_PER_CLUSTER}")
    fixed = spread_pivots(centroids, pivots)
    table = store(whole.mapInArrow(lambda b: _measured(b, fixed), "vec_id long, v array<int>, to_pivots array<double>"), "pivot-distances")
    for _ in range(rounds):
        before, centroids = centroids, moved(table, centroids, fixed)
        if np.array_equal(before, centroids):
            break  # further rounds would repeat this one
    found = store(table.mapInArrow(lambda b: _labels(b, centroids, fixed), "vec_id long, cluster int, distance long"), "clusters")
    release(table)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [
        (number, inertia.get(number), sum(inertia.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
        for number, c in enumerate(centroids)
    ]
    named = vectors.sparkSession.createDataFrame(rows, f"cluster int, {_PER_CLUSTER}")
    return found.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding of a dataset folder."""
    return cluster_vectors(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
