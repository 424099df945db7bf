"""Passages that repeat across documents, found with a sparse suffix array.

A full suffix array has one entry per word of the corpus. Here only suffixes
that start at content-selected positions are kept: in every run of ``WINDOW``
neighbouring positions, the one whose next ``SEED_WORDS`` words have the
smallest hash (a minimiser), and one a few words before it. Any passage of
``MIN_WORDS`` words holds at least one such position with ``KEY_WORDS`` words
after it, and every copy of it holds the same one. Suffixes that begin alike in
several documents show where repeats may be. Every run of ``MIN_WORDS`` words
around them is then looked up among all others by its hash, so a passage is found
however many documents share its seed, and each run costs one row, not one per
pair of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.common import discard, mix64, stored, text_slices
from fareflow.llm.jaccard_join import WORD_FACTORS
from fareflow.operators.joins import broadcast_if_small

MIN_WORDS = 50
SEED_WORDS = 26
WINDOW = MIN_WORDS - SEED_WORDS + 1
# A passage goes on for this long from its seed, or from half the rest before the seed.
KEY_WORDS = SEED_WORDS + (MIN_WORDS - SEED_WORDS) // 2
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word (a run of characters other than ASCII white space)."""
    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def sparse_suffixes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the kept suffixes and the hashes of their first ``KEY_WORDS`` words."""
    n = len(hashes) - SEED_WORDS + 1
    if n < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    seeds = np.zeros(n, np.uint64)
    for j in range(SEED_WORDS):
        seeds += hashes[j : j + n] * WORD_FACTORS[j]
    seeds = mix64(seeds)
    least = np.lib.stride_tricks.sliding_window_view(seeds, WINDOW).argmin(axis=1)
    at = np.unique(least + np.arange(len(least)))
    at = np.unique(np.concatenate([at, at - (KEY_WORDS - SEED_WORDS)]))
    at = at[(at >= 0) & (at + KEY_WORDS <= len(hashes))]
    keys = np.zeros(len(at), np.uint64)
    for j in range(KEY_WORDS):
        keys += hashes[at + j] * WORD_FACTORS[j]
    return at, mix64(keys)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in text_slices(batches, "text"):
            found = [sparse_suffixes(word_hashes(t)) for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(at) for at, _ in found])
            yield pa.record_batch(
                [
                    pa.array(np.concatenate([s for _, s in found]).view(np.int64)),
                    pa.array(ids, pa.int64()),
                    pa.array(np.concatenate([at for at, _ in found]).astype(np.int32)),
                ],
                ["seed", "doc_id", "position"],
            )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and first word of every run of ``MIN_WORDS`` words that holds one of the document's ``positions``."""
    before = np.arange(KEY_WORDS - MIN_WORDS, 1)
    with np.errstate(over="ignore"):
        for batch in text_slices(batches, "text"):
            runs, starts = [], []
            for text, at in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("positions"), strict=True):
                hashes = word_hashes(text)
                start = np.unique(at.values.to_numpy()[:, None] + before)
                start = start[(start >= 0) & (start + MIN_WORDS <= len(hashes))]
                run = np.zeros(len(start), np.uint64)
                for j in range(MIN_WORDS):
                    run += hashes[start + j] * WORD_FACTORS[j]
                runs.append(mix64(run))
                starts.append(start)
            names = [c for c in batch.schema.names if c not in ("text", "positions")]
            ids = [np.repeat(batch.column(c).to_numpy(), [len(x) for x in starts]) for c in names]
            yield pa.record_batch([pa.array(np.concatenate(runs).view(np.int64)), pa.array(np.concatenate(starts).astype(np.int32)), *map(pa.array, ids)], ["run", "start", *names])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """Maximal passages of at least ``MIN_WORDS`` words that also stand in another document.

    One row per passage and document: doc_id, start (position of its first word,
    from 0), n_words, ``repeats_earlier`` (a document with a smaller id has it
    too; the others hold the copy to keep) and ``other_id``, the smallest id of
    another document that has some of it. Overlapping passages of a document are joined.
    Texts that are null or shorter, rows without an id, and repeats inside one
    document give nothing. If rows repeat an id with another text, ``row_col`` must
    name a unique column of longs; passages are then given per row, with it as ``row``.
    """
    rows = [F.col(row_col).alias("row")] if row_col else []
    row = "row" if row_col else "doc_id"
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), *rows, F.col(text_col).alias("text")).where("doc_id is not null")
    suffixes = stored(given.select("doc_id", "text").mapInArrow(_suffixes, "seed long, doc_id long, position int"), "suffixes")
    several = F.min("doc_id") < F.max("doc_id")
    shared = stored(suffixes.groupBy("seed").agg(several.alias("several")).where("several").select("seed"), "seeds")
    places = suffixes.join(broadcast_if_small(shared), "seed").groupBy("doc_id").agg(F.collect_list("position").alias("positions"))
    places = stored(places, "places")
    discard(suffixes, shared)
    runs = stored(given.join(broadcast_if_small(places), "doc_id").mapInArrow(_runs, "run long, start int, doc_id long" + ", row long" * len(rows)), "runs")
    discard(places)
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    # Stored, so that the join can split a run that very many documents have.
    firsts = stored(firsts.select("run", "first_id"), "firsts")
    met = stored(runs.join(firsts, "run"), "met")
    discard(runs, firsts)
    later = met.where("doc_id > first_id")
    seconds = later.groupBy("run").agg(F.min("doc_id").alias("other_id"))
    ids = ["doc_id", "row"][: 1 + len(rows)]
    repeats = later.select(*ids, "start", F.lit(True).alias("repeats_earlier"), F.col("first_id").alias("other_id"))
    kept = met.where("doc_id = first_id").join(seconds, "run").select(*ids, "start", F.lit(False).alias("repeats_earlier"), "other_id")
    ahead = Window.partitionBy(row, "repeats_earlier").orderBy("start")
    return (
        repeats.union(kept)
        .withColumn("new", F.coalesce(F.col("start") - F.lag("start").over(ahead) > MIN_WORDS, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("new").over(ahead))
        .groupBy(*ids, "repeats_earlier", "passage")
        .agg(F.min("start").alias("start"), (F.max("start") + MIN_WORDS).alias("stop"), F.min("other_id").alias("other_id"))
        .select("doc_id", "start", (F.col("stop") - F.col("start")).alias("n_words"), "repeats_earlier", "other_id", *ids[1:])
    )


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the given (start, n_words) spans and the space after them."""
    begins = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    out, at = [], 0
    for start, n in sorted(spans):
        out.append(text[at : begins[start]])
        at = begins[start + n]
    return b"".join([*out, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        texts = [
            t if t is None or not spans else cut_words(t, [(s["start"], s["n_words"]) for s in spans]).rstrip()
            for t, spans in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("_spans").to_pylist(), strict=True)
        ]
        names = [c for c in batch.schema.names if c != "_spans"]
        yield pa.record_batch([pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(batch.schema.field("text").type) if c == "text" else batch.column(c) for c in names], names)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", row_col: str | None = None) -> DataFrame:
    """Cut every passage that an earlier document has too out of the ``text`` column.

    The document with the smallest id keeps the passage. Documents of which no
    word is left are dropped; all other rows and columns stay as they are.
    """
    passages = repeated_passages(docs, id_col, row_col=row_col).where("repeats_earlier")
    spans = stored(passages.groupBy(F.col("row" if row_col else "doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "n_words")).alias("_spans")), "spans")
    kept = docs.join(broadcast_if_small(spans), docs[row_col or id_col] == spans["_id"], "left").drop("_id")
    touched = kept.mapInArrow(_cut, docs.schema)
    return touched.where("text is null or text rlike '[^ \\\\t-\\\\r]'")
