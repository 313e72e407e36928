"""K-means over whole numbers, with distance bounds that follow the centroids' movement.

For each vector a lower bound of its distance to all centroids but its own is kept. After the
centroids have moved, one exact distance to the own centroid often shows that no other can be
nearer. Such a vector stays where it is; the others are compared with all centroids.

A moved centroid can come nearer to a vector by its whole *drift* only if it moves straight at
it. The vectors of a cluster lie in a sphere around their centroid. In the plane of that centre
and the drift, the angle at which the sphere is seen limits how much of the drift can point at
any of its vectors. Bounds are loosened by that part alone, so fewer vectors are ambiguous.

All distances and means are exact integers, so results don't depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import remove, saved_at
from quayside.llm.words import list_column

#: Numbers beyond this have squared distances of more than 64 bits.
LARGEST = 1 << 27
#: Up to here, squared distances are exact in doubles.
EXACT_IN_DOUBLES = 1 << 21
PART_ROWS = 4096
STATE = "vec_id bigint, vector array<int>, cluster int, lower double, distance bigint"


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if one is null, not finite or too large."""
    numbers = F.transform(embedding, lambda x: F.floor(F.lit(float(scale)) * F.when(F.abs(x) < LARGEST / scale, x.cast("double"))))
    return F.when(F.forall(numbers, lambda x: x.isNotNull()), numbers.cast("array<int>"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all pairs."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) <= EXACT_IN_DOUBLES:
        x, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(axis=1)[:, None] + (c * c).sum(axis=1) - 2 * (x @ c.T)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def loosening(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to its vectors.

    A vector ``x`` at angle ``t`` from the direction of a drift ``d``, seen from the drift's middle,
    loses at most ``d * cos(t)``. The sphere around the cluster's old centroid covers ``t`` to within
    the angle at which its radius is seen from there.
    """
    before, after = before.astype(np.float64), after.astype(np.float64)
    drift = np.linalg.norm(after - before, axis=1)
    middle = (before + after) / 2
    apart = before[:, None] - middle                                   # cluster, other centroid
    far = np.linalg.norm(apart, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        towards = np.arccos(np.clip(np.einsum("ijd,jd->ij", apart, after - before) / (far * drift), -1, 1))
        seen = np.arcsin(np.clip(radius[:, None] / far, 0, 1))
    part = np.where(radius[:, None] < far, np.clip(np.cos(np.maximum(towards - seen, 0)), 0, 1), 1)
    nearer = np.where(drift > 0, drift * part, 0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1, initial=0)


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, loosened: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PART_ROWS):
            part = batch.slice(start, PART_ROWS)
            vectors = list_column(part.column("vector"))[0].reshape(part.num_rows, -1).astype(np.int64)
            cluster = part.column("cluster").to_numpy().copy()
            lower = part.column("lower").to_numpy() - loosened[cluster]
            distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            # A little room for rounding. Equally distant centroids count as ambiguous.
            unsure = np.flatnonzero(np.sqrt(distance) * (1 + 1e-9) + 1e-6 >= lower)
            if len(unsure):
                every = squared_distances(vectors[unsure], centroids)
                cluster[unsure] = every.argmin(axis=1)
                distance[unsure] = every.min(axis=1)
                lower[unsure] = np.sqrt(np.partition(every, 1, axis=1)[:, 1]) if len(centroids) > 1 else np.inf
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), part.column("vector"), pa.array(cluster), pa.array(lower), pa.array(distance)],
                names=["vec_id", "vector", "cluster", "lower", "distance"])


def _sums(batches: Iterator[pa.RecordBatch], k: int, size: int) -> Iterator[pa.RecordBatch]:
    """Counts and sums of this task's vectors for each cluster."""
    n, farthest, inertia = (np.zeros(k, dtype=np.int64) for _ in range(3))
    total = np.zeros((k, size), dtype=np.int64)
    for batch in batches:
        vectors = list_column(batch.column("vector"))[0].reshape(batch.num_rows, -1)
        cluster, distance = batch.column("cluster").to_numpy(), batch.column("distance").to_numpy()
        n += np.bincount(cluster, minlength=k)
        np.maximum.at(farthest, cluster, distance)
        np.add.at(inertia, cluster, distance)
        order = np.argsort(cluster, kind="stable")
        first = np.flatnonzero(np.diff(cluster[order], prepend=-1))
        if len(order):
            total[cluster[order[first]]] += np.add.reduceat(vectors[order], first, axis=0, dtype=np.int64)
    yield pa.RecordBatch.from_pydict({"cluster": np.arange(k, dtype=np.int32), "n": n, "farthest": farthest, "inertia": inertia,
                                      "total": pa.array(list(total), type=pa.list_(pa.int64()))})


def _statistics(state: DataFrame, k: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[int]]]:
    """Number of vectors, farthest and summed distance, and componentwise sums of each cluster."""
    parts = state.select("vector", "cluster", "distance").mapInArrow(
        lambda batches: _sums(batches, k, size), "cluster int, n bigint, farthest bigint, inertia bigint, total array<bigint>")
    facts = np.zeros((3, k), dtype=np.int64)
    total = [[0] * size for _ in range(k)]
    for row in parts.select("cluster", "n", "farthest", "inertia", F.posexplode("total").alias("place", "part")).groupBy("cluster", "place").agg(
            F.sum("n").alias("n"), F.max("farthest").alias("farthest"), F.sum("inertia").alias("inertia"),
            F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect():
        facts[:, row.cluster] = row.n, row.farthest, row.inertia
        total[row.cluster][row.place] = int(row.total)
    return *facts, total


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed_order: Column) -> DataFrame:
    """Assign each vector to one of ``k`` centroids after ``rounds`` of moving them to their means.

    Takes ``vec_id`` and ``vector``, whole numbers of one size for all. The first centroids are the
    ``k`` vectors that come first by ``seed_order``, or all if there are fewer; rows for which it is
    null are no centroids. Equally near centroids go by the smaller number, and a centroid without
    vectors stays. Means are rounded down. Gives ``vec_id, cluster, distance, cluster_inertia,
    inertia, centroid``; distances are squared.
    """
    spark = vectors.sparkSession
    seeds = vectors.withColumn("seed", seed_order).where("seed is not null").orderBy("seed", "vector").limit(k).collect()
    result = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<int>"
    if not seeds:
        return spark.createDataFrame([], result)
    centroids = np.array([row.vector for row in seeds], dtype=np.int64)
    k, size = centroids.shape
    state = vectors.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(0.0).alias("lower"), F.lit(0).cast("bigint").alias("distance"))
    loosened, path = np.zeros(k), None
    for number in range(rounds + 1):
        moved = state.mapInArrow(lambda batches, c=centroids, l=loosened: _assign(batches, c, l), STATE)
        state, path, last = *saved_at(moved), path
        if last:
            remove(spark, last)                    # the table of the round before has been read for the last time
        n, farthest, inertia, total = _statistics(state, k, size)
        if number < rounds:
            before = centroids
            centroids = np.array([[x // count for x in row] if count else old for row, count, old in zip(
                total, n.tolist(), before.tolist())], dtype=np.int64)
            loosened = loosening(before, centroids, np.sqrt(farthest))
    facts = spark.createDataFrame(
        [(i, one, sum(inertia.tolist()), c) for i, (one, c) in enumerate(zip(inertia.tolist(), centroids.tolist()))],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<int>")
    return state.join(F.broadcast(facts), "cluster").select(*(x.split()[0] for x in result.split(", ")))
