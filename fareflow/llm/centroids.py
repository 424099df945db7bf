"""Clusters of vectors around centroids, in exact integers (PCA-rotated filtering).

Every vector component is turned into an integer once, so sums and squared
distances are exact and a run gives the same clusters on any cluster of machines.

Most centroids are ruled out without a full distance. The vectors are turned by
their principal axes, and next to each one are stored its coordinates on the
leading axes and the length of the rest. The squared distance on those axes plus
the squared difference of the two rests is never above the true squared
distance, so a centroid whose bound lies above the best distance found so far
can't be the nearest. The others are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import stored

# Leading axes whose coordinates are stored with each vector.
LEADING = 16
# Components up to this size keep squared distances of up to 4096 dimensions within 64 bits.
LARGEST = 1 << 24


def _integers(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _scaled(batches: Iterator[pa.RecordBatch], dims: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.floor(scale * _integers(batch.column("vector"), dims))
        if len(x) and np.abs(x).max() > LARGEST:
            raise ValueError(f"a vector component is larger than {LARGEST // scale}, too large for exact 64-bit distances")
        yield pa.record_batch([batch.column("vec_id"), _lists(x.astype(np.int32))], ["vec_id", "vector"])


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel()))


def _moments(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    """Sums of the products of all pairs of components (the last one is constant), for this task."""
    total = np.zeros((dims + 1, dims + 1))
    for batch in batches:
        x = _integers(batch.column("vector"), dims).astype(float)
        x = np.hstack([x, np.ones((len(x), 1))])
        total += x.T @ x
    yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Orthogonal axes (columns), widest spread first."""
    rows = vectors.mapInArrow(partial(_moments, dims=dims), "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((dims + 1) ** 2)
    for r in rows:
        total[r.at] = r.value
    total = total.reshape(dims + 1, dims + 1)
    mean = total[-1, :-1] / max(total[-1, -1], 1)
    spread = total[:-1, :-1] / max(total[-1, -1], 1) - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1]


def _turned(x: np.ndarray, axes: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    y = x @ axes
    return y[:, :leading], np.sqrt((y[:, leading:] ** 2).sum(axis=1))


def _with_bounds(batches: Iterator[pa.RecordBatch], axes: np.ndarray, leading: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            y, rest = _turned(_integers(batch.column("vector"), len(axes)).astype(float), axes, leading)
            yield pa.record_batch([*batch.columns, _lists(y), pa.array(rest)], ["vec_id", "vector", "leading", "rest"])


def nearest_centroids(x: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid, and how many full distances were taken."""
    lead, other = _turned(centroids.astype(float), axes, leading.shape[1])
    bound = ((leading[:, None, :] - lead[None]) ** 2).sum(axis=2) + (rest[:, None] - other[None]) ** 2
    # Rounding errors of the turned coordinates stay far below this.
    size = (leading**2).sum(axis=1) + rest**2
    bound -= 1e-9 * (size[:, None] + (centroids.astype(float) ** 2).sum(axis=1)[None]) + 1e-6
    best = np.full(len(x), np.iinfo(np.int64).max)
    cluster = np.zeros(len(x), np.int32)
    compared = 0
    order = np.argsort(bound, axis=1, kind="stable")
    for place in range(len(centroids)):
        rows = np.flatnonzero(bound[np.arange(len(x)), order[:, place]] <= best)
        if not len(rows):
            break
        which = order[rows, place]
        distance = ((x[rows].astype(np.int64) - centroids[which]) ** 2).sum(axis=1)
        nearer = (distance < best[rows]) | ((distance == best[rows]) & (which < cluster[rows]))
        best[rows[nearer]], cluster[rows[nearer]] = distance[nearer], which[nearer]
        compared += len(rows)
    return cluster, best, compared


def _columns(batch: pa.RecordBatch, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lead = batch.column("leading").flatten().to_numpy().reshape(batch.num_rows, -1)
    return _integers(batch.column("vector"), len(axes)), lead, batch.column("rest").to_numpy()


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per centroid the number of its vectors in this task and the sum of each component."""
    total = np.zeros((len(centroids), len(axes) + 1), np.int64)
    for batch in batches:
        if batch.num_rows:
            x, lead, rest = _columns(batch, axes)
            cluster, _, _ = nearest_centroids(x, lead, rest, centroids, axes)
            for c in np.unique(cluster):
                mine = x[cluster == c]
                total[c, :-1] += mine.sum(axis=0, dtype=np.int64)
                total[c, -1] += len(mine)
    yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cluster, distance, _ = nearest_centroids(*_columns(batch, axes), centroids, axes)
            yield pa.record_batch([batch.column("vec_id"), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])


def centroid_clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dims: int = 64, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Clusters of all vectors with ``dims`` finite components.

    Each component x counts as the integer floor(scale * x). The first centroids
    are the k vectors whose SHA-256 of ``<seed>:<id>`` is smallest. Every round
    assigns each vector to its nearest centroid (ties: the one with the smaller
    number) and moves each centroid to the floor of its vectors' mean; one
    without vectors stays. Returns vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distances summed), and centroid_sha256.

    Vectors that are null, of another length, or hold null or non-finite
    components are left out. Repeated rows count each time. Fewer than k vectors
    make fewer clusters, and none an empty result. Components too large for
    exact 64-bit distances raise an error.
    """
    spark = vectors.sparkSession
    x = F.col(vector_col).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    # The length is checked first: a null vector has none, and so is left out.
    kept = vectors.where(F.size(x) == dims).where(~bad).select(F.col(id_col).cast("long").alias("vec_id"), x.alias("vector"))
    whole = stored(kept.mapInArrow(partial(_scaled, dims=dims, scale=scale), "vec_id long, vector array<int>"), "integer-vectors")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.select(name.alias("name"), "vector").orderBy("name", "vector").limit(k).collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.array([r.vector for r in first], np.int64)
    axes = principal_axes(whole, dims)
    bounded = stored(whole.mapInArrow(partial(_with_bounds, axes=axes, leading=min(LEADING, dims)), "vec_id long, vector array<int>, leading array<double>, rest double"), "turned-vectors")
    for _ in range(rounds):
        moved = bounded.mapInArrow(partial(_sums, centroids=centroids, axes=axes), "at long, value long")
        total = np.zeros((len(centroids), dims + 1), object)
        for r in moved.groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
            total[divmod(r.at, dims + 1)] = int(r.value)
        for c, (*sums, n) in enumerate(total):
            if n:
                centroids[c] = [s // n for s in sums]
    assigned = stored(bounded.mapInArrow(partial(_assigned, centroids=centroids, axes=axes), "vec_id long, cluster int, distance long"), "assigned")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
