"""Ranked lexical search of all documents for a set of query texts (bag deduplication).

Only the terms that some query uses matter for a score, so each document is cut
down to its bag: how often it has each of them. Documents with equal bags and
equal length weight get equal scores for every query. They form a class, which
is found by a hash of both, verified by comparing them, and scored once. A
query's best classes are then expanded to their documents, by ascending id.

The queries' terms are sent to every task. So queries are taken in blocks of at
most ``BLOCK_QUERIES`` queries and ``BLOCK_BYTES`` of text, however many there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.common import discard, stored, text_slices

BLOCK_QUERIES = 2000
BLOCK_BYTES = 16 << 20
# Numbers of a score table that a task holds at a time.
SCORES_AT_ONCE = 1 << 22

# ASCII letters and digits and all other characters beyond ASCII make terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | bytes | None) -> list[bytes]:
    """All terms of a text in order, repeats included."""
    raw = text.encode() if isinstance(text, str) else text or b""
    return raw.translate(_TERM_BYTES).split()


def _bags(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Length and bag of each document; a bag lists (term, count) pairs as 32-bit integers."""
    for batch in text_slices(batches, "text"):
        sizes, bags = [], []
        for text in batch.column("text").cast(pa.large_binary()).to_pylist():
            found = terms(text)
            sizes.append(len(found))
            known = np.fromiter((vocabulary[t] for t in found if t in vocabulary), np.int32)
            bags.append(np.stack(np.unique(known, return_counts=True), axis=1).astype("<i4").tobytes())
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])


def _document_counts(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[pa.RecordBatch]:
    """How many bags of this task hold each term."""
    counts = np.zeros(n_terms, np.int64)
    for batch in batches:
        pairs = np.frombuffer(b"".join(batch.column("bag").to_pylist()), "<i4").reshape(-1, 2)
        counts += np.bincount(pairs[:, 0], minlength=n_terms)
    held = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(held, pa.int64()), pa.array(counts[held])], ["term", "df"])


def _best(item: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Places of each item's k best rows: highest score first, then smallest first document."""
    order = np.lexsort((first, -score, item))
    starts = np.searchsorted(item[order], item[order], side="left")
    return order[np.arange(len(order)) - starts < k]


def _class_scores(batches: Iterator[pa.RecordBatch], uses: np.ndarray, weights: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Score classes for all items and keep each item's k best of this task.

    ``uses`` holds how often each item (column) uses each term (row). Classes
    whose first document has no id come last among equal scores.
    """
    n_items = uses.shape[1]
    least = np.zeros(n_items, np.int64)  # the k-th best score so far
    held: list[tuple] = []

    def settle() -> None:
        columns = [np.concatenate(x) for x in zip(*held, strict=True)]
        top = _best(*columns[:3], k)
        item, score, *_ = chosen = tuple(x[top] for x in columns)
        full = np.bincount(item, minlength=n_items) == k
        worst = np.full(n_items, np.iinfo(np.int64).max)
        np.minimum.at(worst, item, score)
        least[full] = worst[full]
        held[:] = [chosen]

    for batch in batches:
        bags, m, numbers = batch.column("bag").to_pylist(), batch.column("m").to_numpy(), batch.column("class").to_numpy()
        first = batch.column("first").fill_null(np.iinfo(np.int64).max).to_numpy()
        sizes = np.array([len(b) // 8 for b in bags])
        ends = np.cumsum(sizes)
        start = 0
        while start < len(bags):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SCORES_AT_ONCE // n_items, side="right")))
            pairs = np.frombuffer(b"".join(bags[start:stop]), "<i4").reshape(-1, 2).astype(np.int64)
            tf, length = pairs[:, 1], np.repeat(m[start:stop], sizes[start:stop])
            worth = weights[pairs[:, 0]] * ((1_000_000_000 * tf) // (1000 * tf + 12 * length))
            scores = np.zeros((stop - start, n_items), np.int64)
            step = max(1, SCORES_AT_ONCE // n_items)
            owner = np.repeat(np.arange(stop - start), sizes[start:stop])
            for i in range(0, len(pairs), step):  # a single long bag may need several steps
                part = owner[i : i + step]
                heads = np.flatnonzero(np.diff(part, prepend=-1))
                scores[part[heads]] += np.add.reduceat(uses[pairs[i : i + step, 0]] * worth[i : i + step, None], heads, axis=0)
            row, item = np.nonzero((scores > 0) & (scores >= least))
            held.append((item, scores[row, item], first[start:stop][row], numbers[start:stop][row]))
            if sum(len(h[0]) for h in held) > 4 * k * n_items:
                settle()
            start = stop
    if held:
        settle()
        yield pa.record_batch([*map(pa.array, held[0])], ["item", "score", "first", "class"])


def _search(docs: DataFrame, items: list[tuple[int, Counter]], k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, found in items for t in found}))}
    uses = np.zeros((len(vocabulary), len(items)), np.int64)
    for j, (_, found) in enumerate(items):
        for t, n in found.items():
            uses[vocabulary[t], j] = n
    sent = spark.sparkContext.broadcast(vocabulary)
    bags = stored(docs.select("doc_id", "text").mapInArrow(lambda b: _bags(b, sent.value), "doc_id long, n long, bag binary").where("n > 0"), "bags")
    n_docs, n_terms = bags.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the queries.
    df = np.zeros(len(vocabulary), np.int64)
    for r in bags.mapInArrow(partial(_document_counts, n_terms=len(vocabulary)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        df[r.term] = r.df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)

    known = bags.where(F.length("bag") > 0).withColumn("m", F.expr(f"75 + (25 * n * {n_docs}L) div {max(n_terms, 1)}L")).withColumn("bag_hash", F.xxhash64("bag", "m"))
    # The hash finds candidates for a class, and the comparison of bag and m verifies them.
    same = ["bag_hash", "bag", "m"]
    classes = stored(known.groupBy(*same).agg(F.min("doc_id").alias("first")).withColumn("class", F.monotonically_increasing_id()), "classes")
    table = spark.sparkContext.broadcast((uses, weights))
    best = classes.mapInArrow(lambda b: _class_scores(b, *table.value, k), "item long, score long, first long, class long")
    by_class = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    best = best.withColumn("place", F.row_number().over(by_class)).where(F.col("place") <= k)
    # At most k rows for each of the block's queries.
    best = stored(classes.select("class", *same).join(F.broadcast(best.select("item", "score", "class")), "class"), "best-classes")
    # A class can fill at most k places, with its k smallest ids.
    by_id = Window.partitionBy(*same).orderBy(F.asc_nulls_last("doc_id"))
    members = known.select("doc_id", *same).join(best.select(*same).distinct(), same, "left_semi")
    members = members.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k)
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.join(members, same).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(j, i) for j, (i, _) in enumerate(items)], "item long, item_id long")
    found = stored(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "found")
    discard(bags, classes, best)
    return found


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` has item_id and text. A term's
    weight falls with the share of documents that hold it; its occurrences in a
    document count less and less, and less in long documents. Equal scores go by
    ascending doc_id, missing ids last. Null texts have no terms. Rows of
    ``items`` that repeat an id make up one item with the terms of all of them,
    though a row that repeats as a whole counts once; rows without an id are
    left out. Repeated rows of ``docs`` are documents of their own.
    """
    spark = docs.sparkSession
    queries = stored(items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct(), "queries")
    found = []
    block: dict[int, Counter] = {}
    size = 0
    for r in queries.orderBy("item_id").toLocalIterator():
        if r.item_id not in block and (len(block) == BLOCK_QUERIES or size > BLOCK_BYTES):
            found.append(_search(docs, list(block.items()), k))
            block, size = {}, 0
        block.setdefault(r.item_id, Counter()).update(terms(r.text))
        size += len(r.text)
    if any(block.values()):
        found.append(_search(docs, list(block.items()), k))
    discard(queries)
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in found:
        out = out.union(part)
    return out
