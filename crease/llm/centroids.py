"""k-means over integer vectors, with a pivot table that saves distances.

Vectors are scaled and rounded down to integers, so that every distance, sum and
mean is exact and the result does not depend on how the rows are spread. The
distances of every vector to a few fixed pivots are computed once and stored with
it (LAESA). In each round, the difference between a vector's and a centroid's
distance to a pivot is a lower bound of the distance between the two. Only
centroids whose bound does not exceed the best distance so far are compared
component by component.

Each round is one pass over the stored vectors. Tasks add up their own vectors by
cluster, and only k sums reach the driver.

Rows are left out if their vector is null, has another length, or has a component
that is null or not finite. Repeated rows and ids count again. Integers beyond
+-2^27 are set to that limit, so that squared distances fit 64 bits; total
distances that do not are null. Without any vector the result is empty; with fewer
than k, there are fewer clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.shared_files import stored
from crease.llm.workers import with_package

SCALE, DIMENSIONS = 256, 64
LIMIT = 1 << 27
PIVOTS = 8
BLOCK = 4096  # vectors compared at a time


def scaled(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, v) for each usable row of `vectors` (vec_id, embedding), v as integers."""
    x = F.col("embedding").cast("array<double>")
    whole = F.transform(x, lambda c: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(c * scale))).cast("int"))
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.where((F.size(x) == dimensions) & finite).select("vec_id", whole.alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose ids have the smallest hashes with `seed`, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(key.alias("key"), "v").orderBy("key", "v").limit(k).collect()
    return np.array([r["v"] for r in rows], np.int64)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of `a` and `b`, row by row or to a single one."""
    d = a - b
    return np.einsum("ij,ij->i", d, d)


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """n of the points, each as far as possible from those chosen before it."""
    chosen, nearest = [0], squared(points, points[0])
    while len(chosen) < min(n, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(points, points[chosen[-1]]))
    return points[chosen]


def pivot_distances(v: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(v, p) for p in pivots], 1).astype(float))


def nearest(v: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(number of the nearest centroid, squared distance, distances computed) for each vector; ties go to the smaller number."""
    own = pivot_distances(centroids, pivots)
    bounds = np.abs(to_pivots[:, None, :] - own[None]).max(2) * (1 - 1e-9)  # the roots are rounded
    cluster = bounds.argmin(1)
    best = squared(v, centroids[cluster])
    computed = len(v)
    for c in range(len(centroids)):
        left = np.flatnonzero((bounds[:, c] ** 2 <= best) & (cluster != c))
        distance = squared(v[left], centroids[c])
        closer = (distance < best[left]) | (distance == best[left]) & (c < cluster[left])
        best[left[closer]], cluster[left[closer]] = distance[closer], c
        computed += len(left)
    return cluster, best, computed


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), dimensions)


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(vec_id, v, p): the vectors with their distances to the pivots, stored in the shared folder."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1), pivots.shape[1]).astype(np.int64)
            p = pivot_distances(v, pivots)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1, dtype=np.int32) * p.shape[1]), pa.array(p.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "v", "p"])

    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, v array<int>, p array<double>"
    return stored(vectors.transform(with_package).mapInArrow(measure, schema), "pivot-table")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for whole in batches:
        for at in range(0, len(whole), BLOCK):
            batch = whole.slice(at, BLOCK)
            v = _matrix(batch.column("v"), pivots.shape[1]).astype(np.int64)
            cluster, distance, _ = nearest(v, _matrix(batch.column("p"), len(pivots)), centroids, pivots)
            yield batch, v, cluster, distance


def moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: exact means, rounded down, of the vectors nearest to each."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, v, cluster, _ in _assigned(batches, centroids, pivots):
            np.add.at(sums, cluster, v)
            counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used.astype(np.int32)), "n": counts[used], "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))})

    parts = table.select("v", "p").transform(with_package).mapInArrow(add_up, "cluster int, n long, sums array<long>")
    total = F.array(*[F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])])
    new = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("sums")).collect():  # k rows
        new[row["cluster"]] = [s // row["n"] for s in row["sums"]]
    return new


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for each usable row of `vectors` (vec_id, embedding).

    `distance` is squared, `cluster_inertia` and `inertia` are its sums over the
    cluster and over all rows, and `centroid` holds the cluster's final integers.
    """
    usable = scaled(vectors, dimensions, scale)
    centroids = first_centroids(usable, k, seed)
    if not len(centroids):
        columns = "0 as cluster, 0L as distance, 0L as cluster_inertia, 0L as inertia, v as centroid"
        return usable.selectExpr("vec_id", *columns.split(", ")).limit(0)
    pivots = spread_out(centroids, PIVOTS)
    table = pivot_table(usable, pivots)
    for _ in range(rounds):
        centroids = moved(table, centroids, pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, number, distance in _assigned(batches, centroids, pivots):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    schema = f"vec_id {table.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    placed = stored(table.transform(with_package).mapInArrow(place, schema), "clusters")
    sums = {r["cluster"]: int(r["total"]) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38, 0)")).alias("total")).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    rows = [(i, fits(sums[i]), fits(sum(sums.values())), centroids[i].tolist()) for i in sums]  # k at most
    finals = table.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return placed.join(F.broadcast(finals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
