"""Clustering of vectors around centroids, in whole numbers.

Vectors are scaled and rounded down to integers, so that every distance, sum
and mean is exact and a rerun gives the same clusters. The nearest centroid is
found by an equal-average equal-variance search: centroids are sorted by their
mean component, and each vector looks at them outward from its own mean. With
d components, the squared distance is at least d times the squared difference
of the means. So once a centroid's mean is too far off, all further ones are too.
Adding the squared difference of the deviations rejects most others that are
left; only the rest are compared in full.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.session import cut_lineage

CENTROIDS, ROUNDS, COMPONENTS, SCALE = 8, 10, 64, 1024
LARGEST = 1 << 27  # squared distances of 64 such components still fit in 63 bits
SLACK = 1e-9  # bounds are computed in floating point; this covers their rounding


def _spread(points: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """d times the standard deviation of the components of each point."""
    squares = np.einsum("ij,ij->i", points, points, dtype=np.float64)
    return np.sqrt(np.maximum(points.shape[1] * squares - sums.astype(np.float64) ** 2, 0))


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller number) and exact squared distance of each point; 64-bit integers."""
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    ranked = centroids[order]
    mean, deviation = ranked.sum(axis=1), _spread(ranked, ranked.sum(axis=1))
    sums = points.sum(axis=1)
    spread = _spread(points, sums)
    best = np.full(len(points), np.iinfo(np.int64).max)
    label = np.full(len(points), len(order))
    above = np.searchsorted(mean, sums)
    below, rows = above - 1, np.arange(len(points))
    edges = np.r_[-np.inf, mean, np.inf]
    while len(rows):
        down, up = sums[rows] - edges[below[rows] + 1], edges[above[rows] + 1] - sums[rows]
        lower = down <= up
        gap = np.minimum(down, up) ** 2
        limit = points.shape[1] * best[rows].astype(np.float64) * (1 + SLACK) + 1
        near = gap <= limit  # false for good once it is false, and where no centroid is left
        near &= np.isfinite(gap)
        rows, lower, gap, limit = rows[near], lower[near], gap[near], limit[near]
        at = np.where(lower, below[rows], above[rows])
        below[rows] -= lower
        above[rows] += ~lower
        close = gap + (spread[rows] - deviation[at]) ** 2 * (1 - SLACK) <= limit
        chosen, at = rows[close], at[close]
        apart = points[chosen] - ranked[at]
        distance, number = np.einsum("ij,ij->i", apart, apart), order[at]
        better = (distance < best[chosen]) | ((distance == best[chosen]) & (number < label[chosen]))
        best[chosen[better]], label[chosen[better]] = distance[better], number[better]
    return label, best


def whole_vectors(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id, v``: the vectors with exactly ``components`` finite numbers, each multiplied by ``scale`` and rounded down.

    Other vectors are left out. A number of ``LARGEST`` or more after scaling raises an error, since its distances fit no long.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.transform(F.col(vector), lambda x: x.cast("double")).alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    scaled = F.transform("v", lambda x: F.floor(x * scale))
    fits = F.forall("v", lambda x: F.abs(x * scale) < LARGEST)
    kept = rows.where((F.size("v") == components) & finite)
    return kept.select("vec_id", F.when(fits, scaled).otherwise(F.raise_error(F.lit("a vector is too large to cluster"))).cast("array<int>").alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _totals(centroids: np.ndarray):
    """Per partition and cluster: number of vectors and sum of each component."""

    def run(batches):
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column("v"))
                label, _ = nearest(points, centroids)
                count += np.bincount(label, minlength=len(centroids))
                by_label = np.argsort(label, kind="stable")
                starts = np.flatnonzero(np.diff(label[by_label], prepend=-1))
                total[label[by_label][starts]] += np.add.reduceat(points[by_label], starts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(np.arange(len(centroids)), pa.int32()), "n": count, "total": list(total)})

    return run


def _assigned(centroids: np.ndarray):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                label, distance = nearest(_matrix(batch.column("v")), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(label, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", centroids: int = CENTROIDS, rounds: int = ROUNDS,
                    components: int = COMPONENTS, scale: int = SCALE, seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` per vector that ``whole_vectors`` keeps.

    The first centroids are the vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256 (a null identifier
    counts as empty, equal ones go by their components). Each round moves every centroid to the mean of its vectors, rounded
    down; one without vectors stays. With fewer vectors than ``centroids``, each is a centroid; without any,
    the result is empty. Per round only one sum per centroid and component reaches Spark's driver.
    """
    rows = cut_lineage(whole_vectors(vectors, vector, vec_id, components, scale))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.select(draw.alias("draw"), "v").orderBy("draw", "v").limit(centroids).collect()
    at = np.array([r.v for r in first], np.int64).reshape(len(first), components)
    kind = rows.schema["vec_id"].dataType.simpleString()
    if len(at):
        for _ in range(rounds):
            parts = rows.mapInArrow(_totals(at), "cluster int, n long, total array<long>")
            sums = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(components)]).alias("total"))
            for r in sums.where("n > 0").collect():
                at[r.cluster] = [t // r.n for t in r.total]
    found = cut_lineage(rows.mapInArrow(_assigned(at), f"vec_id {kind}, cluster int, distance long"))
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in at.tolist()]
    clusters = vectors.sparkSession.createDataFrame(
        [(c, own, sum(inertia.values()), digest[c]) for c, own in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return found.join(F.broadcast(clusters), "cluster").select(F.col("vec_id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
