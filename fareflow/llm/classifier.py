"""Text quality classifier over learned subword vectors.

A text is the average of the vectors of its words and of their character
n-grams, hashed into a fixed table, followed by a softmax over two labels. The
vectors and the output layer are trained together by stochastic gradient
descent in NumPy on a bounded sample of labelled texts.

As the output layer is linear, it is applied to each table row once after
training. A word then has one number, which tasks remember, and a text costs one
lookup a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import mix64, text_slices

BUCKETS = 1 << 18
GRAMS = (3, 4)
DIMENSIONS = 8
EPOCHS = 6
RATE = 0.5
# Labelled texts that training takes at most, chosen by a hash of their ids.
MOST_LABELLED = 4_000
# Distinct words whose numbers a task remembers; when full, it starts anew.
MOST_WORDS = 400_000
_REPEAT = b"\t"
_END = b"\n"  # every text ends in this word, so an empty one has a feature too


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the words and of their n-grams, and the index of the word each belongs to."""
    marked = b"".join(b"<%b>" % w for w in words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    of_byte = np.repeat(np.arange(len(words)), lengths)
    data = np.frombuffer(marked, np.uint8).astype(np.uint64) + np.uint64(1)
    rows = [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))]
    owners = [np.arange(len(words))]
    with np.errstate(over="ignore"):
        for n in GRAMS:
            m = len(data) - n + 1
            if m <= 0:
                continue
            h = np.full(m, n, np.uint64)
            for j in range(n):
                h = h * np.uint64(0x100000001B3) + data[j : j + m]
            inside = of_byte[:m] == of_byte[n - 1 :]
            rows.append(mix64(h[inside]))
            owners.append(of_byte[:m][inside])
    return (np.concatenate(rows) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def words_of(text: bytes | None) -> list[bytes]:
    """The text's words and the end mark. A word that repeats the one before it is read as a repeat mark."""
    words = (text or b"").split()
    return [*(_REPEAT if w == before else w for w, before in zip(words, [b"", *words], strict=False)), _END]


@dataclass(frozen=True)
class Model:
    """For each table row, by how much it speaks for label 1 rather than 0."""

    weights: np.ndarray

    def scores(self, texts: list[bytes | None], memory: dict[bytes, complex]) -> np.ndarray:
        """Probability of label 1 for each text. ``memory`` holds each word's sum and number of features."""
        split = [words_of(t) for t in texts]
        if len(memory) > MOST_WORDS:
            memory.clear()
        new = list({w for words in split for w in words if w not in memory})
        for start in range(0, len(new), 50_000):
            part = new[start : start + 50_000]
            rows, owner = features(part)
            sums, counts = np.bincount(owner, self.weights[rows], len(part)), np.bincount(owner, minlength=len(part))
            memory.update(zip(part, (sums + 1j * counts).tolist(), strict=True))
        total = np.array([sum(map(memory.__getitem__, words)) for words in split], complex)
        return 1 / (1 + np.exp(-total.real / total.imag))


def train(texts: list[bytes | None], labels: list[int], seed: int = 11) -> Model:
    """Fit word vectors and output layer. With one label only, or none, every text scores alike."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out = np.zeros((DIMENSIONS, 2), np.float32)
    examples = []
    for text in texts:
        words, counts = np.unique(np.array(words_of(text), object), return_counts=True)
        rows, owner = features(words.tolist())
        rows, back = np.unique(rows, return_inverse=True)
        share = np.bincount(back, counts[owner])
        examples.append((rows, (share / share.sum()).astype(np.float32)))
    steps, done = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            rows, share = examples[i]
            mean = share @ vectors[rows]
            odds = np.exp(mean @ out - (mean @ out).max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            rate = RATE * (1 - done / steps)
            back = out @ error
            out -= rate * np.outer(mean, error)
            # Each row moves by its share; scaled up, as the shares of a long text are tiny.
            vectors[rows] -= rate * np.outer(share / share.max(), back)
            done += 1
    return Model((vectors @ (out[:, 1] - out[:, 0])).astype(np.float64))


def train_on(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = MOST_LABELLED) -> Model:
    """Train on at most ``most`` rows of ``labelled``, whole texts. Rows without a label are left out."""
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(text_col).cast("binary").alias("text"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("h"), F.col(id_col).alias("id"))
    rows = rows.orderBy("h", "id").limit(most).collect()
    return train([bytes(r.text) if r.text is not None else None for r in rows], [r.label for r in rows])


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score, the probability of label 1, for every row of ``docs``.

    Null and empty texts are scored by the end mark that all texts have.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[bytes, complex] = {}
        for batch in text_slices(batches, "text"):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            yield pa.record_batch([batch.column("doc_id"), pa.array(sent.value.scores(texts, memory))], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, score double")
