"""Nearest neighbours by multiprobe p-stable hashing.

Every table projects vectors on a few random normal directions and cuts the
projections into intervals; one interval per direction makes a bucket. Near
vectors fall into the same or a neighbouring bucket. For a query, the changes
to its bucket are tried in the order in which they are likely to succeed: by
the squared distance from the query to the boundaries that they cross. The
vectors found in the visited buckets of all tables are merged and ranked by
exact distance. Queries that found too few are searched again with wider
intervals, and those that still lack some are compared with all vectors.

Queries are handled in slices of bounded size. Each slice meets the vectors
block by block, so no (query, candidate) rows are written: a block yields its
nearest few per query, and those are ranked again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.common import stored

# Queries that are sent to all tasks at once: at 64 floats, 5 MB.
QUERY_SLICE = 20_000
# Vectors from which the interval width is taken, chosen by a hash of their ids.
FIT_ROWS = 2_000
# How much wider the intervals are for queries that found too few.
WIDER = 4


@dataclass(frozen=True)
class Hashing:
    """``tables`` tables of ``directions`` projections, ``probes`` buckets visited in each.

    ``width`` is that of an interval in units of the projections' spread.
    """

    tables: int = 24
    directions: int = 6
    probes: int = 150
    width: float = 1.0
    seed: int = 7


def probe_order(offsets: np.ndarray, width: float, probes: int) -> np.ndarray:
    """Changes to each query's bucket, likeliest first.

    ``offsets`` (queries, directions) is how far each query lies above the lower
    end of its intervals. Returns (queries, probes, directions) of -1, 0 and 1.
    """
    changes = np.array(list(product((-1, 0, 1), repeat=offsets.shape[1])))
    cost = np.stack([offsets**2, np.zeros_like(offsets), (width - offsets) ** 2], axis=2)
    total = sum(cost[:, i, changes[:, i] + 1] for i in range(offsets.shape[1]))
    return changes[np.argsort(total, axis=1, kind="stable")[:, :probes]]


class Tables:
    """Random projections for vectors of one length, and the queries' buckets in them."""

    def __init__(self, queries: np.ndarray, spread: float, how: Hashing):
        rng = np.random.default_rng(how.seed)
        self.width = max(spread, 1e-300) * how.width
        self.axes = rng.normal(size=(how.tables, queries.shape[1], how.directions))
        self.shift = rng.uniform(0, self.width, (how.tables, how.directions))
        self.factors = rng.integers(1, 1 << 62, how.directions) | 1
        self.visited = []
        for t in range(how.tables):
            place = queries @ self.axes[t] + self.shift[t]
            cell = np.floor(place / self.width)
            near = probe_order(place - cell * self.width, self.width, how.probes)
            self.visited.append(self.bucket(cell[:, None, :] + near))

    def bucket(self, cells: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (cells.astype(np.int64) * self.factors).sum(axis=-1)

    def candidates(self, vectors: np.ndarray, queries: slice) -> np.ndarray:
        """Which vectors (columns) stand in a bucket that one of the queries (rows) visits."""
        found = np.zeros((len(self.visited[0][queries]), len(vectors)), bool)
        for axes, shift, table in zip(self.axes, self.shift, self.visited, strict=True):
            visited = table[queries]
            buckets, of = np.unique(self.bucket(np.floor((vectors @ axes + shift) / self.width)), return_inverse=True)
            at = np.minimum(np.searchsorted(buckets, visited), len(buckets) - 1)
            hit = np.zeros((len(found), len(buckets)), bool)
            rows, cols = np.nonzero(buckets[at] == visited)
            hit[rows, at[rows, cols]] = True
            found |= hit[:, of]
        return found


def usable(vector: Column) -> Column:
    """True for vectors that aren't null, empty or zero and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, spread: float, how: Hashing | None, k: int) -> Iterator[pa.RecordBatch]:
    tables = how and Tables(queries, spread, how)
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            vec_ids = part.column("vec_id").to_numpy()
            order = np.argsort(vec_ids, kind="stable")
            vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(order), -1)[order]
            vec_ids = vec_ids[order]
            for at in range(0, len(ids), 256):
                group = slice(at, at + 256)
                chosen = ids[group, None] != vec_ids
                if tables:
                    chosen &= tables.candidates(vectors, group)
                of, found, scores = [], [], []
                for q, row in enumerate(chosen, at):
                    c = np.flatnonzero(row)
                    far = np.sqrt(np.square(vectors[c] - queries[q]).sum(axis=1))
                    best = np.argsort(far, kind="stable")[:k]
                    of.append(np.full(len(best), ids[q]))
                    found.append(vec_ids[c[best]])
                    scores.append(far[best])
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in (of, found, scores)], ["query_id", "vec_id", "score"])


def _ranked(rows: DataFrame, queries: DataFrame, how: Hashing | None, k: int) -> DataFrame | None:
    """The ``k`` nearest of the rows in visited buckets, or of all rows if ``how`` is None; None without queries."""
    found = None
    for length, n in sorted(map(tuple, queries.groupBy("length").count().collect())):
        same = rows.where(F.col("length") == length).select("vec_id", "vector")
        spread = 0.0
        if how:
            sample = np.array([r.vector for r in same.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).collect()])
            spread = float(np.sqrt(np.square(sample - sample.mean(axis=0)).sum(axis=1).mean())) or float(np.abs(sample).max())
        slices = -(-n // QUERY_SLICE)
        for i in range(slices):
            part = queries.where((F.col("length") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == i)).orderBy("vec_id").collect()
            if not part:
                continue
            ids, points = np.array([r.vec_id for r in part]), np.array([r.vector for r in part])
            sent = rows.sparkSession.sparkContext.broadcast((ids, points, spread, how, k))
            near = same.mapInArrow(lambda batches, sent=sent: _search(batches, *sent.value), "query_id long, vec_id long, score double")
            found = near if found is None else found.union(near)
    if found is None:
        return None
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, how: Hashing = Hashing()) -> DataFrame:
    """The ``k`` nearest rows found for each row that ``is_query`` selects, itself left out.

    There are fewer than ``k`` only where the table has no more to compare.
    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller vec_id. Rows whose id is null or whose
    vector isn't ``usable`` take no part, and only vectors of equal length are
    compared. Repeated rows count as neighbours of their own.
    """
    good = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    as_double = F.col(vector_col).cast("array<double>").alias("vector")
    columns = F.col(id_col).cast("long").alias("vec_id"), as_double, F.size(vector_col).alias("length")
    rows = good.select(*columns)
    queries = stored(good.where(is_query).select(*columns).distinct(), "queries")
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for step in (how, replace(how, width=WIDER * how.width), None):
        ranked = _ranked(rows, queries, step, k)
        if ranked is None:
            break
        ranked = stored(ranked, "ranked")
        if step:
            full = ranked.where(F.col("rank") == k).select("query_id")
            ranked = ranked.join(full, "query_id", "left_semi")
            queries = stored(queries.join(full, queries["vec_id"] == full["query_id"], "left_anti"), "queries")
        found = found.union(ranked)
    return found
