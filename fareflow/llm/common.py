"""Shared pieces of the corpus operators: stored intermediates, hashing, components."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.session import new_work_dir

_MULTIPLIER = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(33)
# The folders that this run's stored tables lie in.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Later jobs start from the files, so a lost executor costs only the tasks
    it was running, and nothing before this point is computed twice.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[out] = path
    return out


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``stored`` returned and that nothing will read again."""
    for table in tables:
        spark, path = table.sparkSession, _written.pop(table)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of finished jobs now.

    It does so once the driver's JVM has collected their plans, which may
    otherwise take until long after the next large shuffles.
    """
    spark._jvm.System.gc()


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that equal bits no longer mean near values."""
    x = x ^ (x >> _SHIFT)
    x = x * _MULTIPLIER
    return x ^ (x >> _SHIFT)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20):
    """Cut Arrow batches into pieces of about ``most_bytes`` of text, so that long
    texts don't pile up in one Python step. Yields record batches."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column).cast(pa.large_binary())
        ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + batch.num_rows + 1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + most_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def list_column(parts: list[np.ndarray | None], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one NumPy array (or None for null) per row."""
    sizes = np.fromiter((0 if p is None else len(p) for p in parts), np.int64, len(parts))
    flat = np.concatenate([p for p in parts if p is not None and len(p)] or [np.empty(0, kind.to_pandas_dtype())])
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    mask = pa.array([p is None for p in parts])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind), mask=mask)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of the graph whose links are the rows (a, b) of long node ids.

    Returns (node, component) with the smallest node id of the component, one
    row per node that has a link. Labels travel along links and then jump to
    their own label's label, so long chains shorten fast. Nothing is collected:
    each step is a join and a partial aggregation written to the work folder.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component")),
        "labels",
    )
    made = [labels]
    while True:
        heard = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("heard"))
        )
        nearer = labels.join(heard, "node").select("node", F.col("component").alias("old"), F.least("component", "heard").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        step = stored(nearer.join(jump, "near", "left").select("node", "old", F.least("near", "far").alias("component")), "labels")
        changed = step.where("component <> old").limit(1).count()
        discard(*made)
        labels, made = step.select("node", "component"), [step]
        if not changed:
            discard(both)
            return labels
