"""Token ids in as few bits as the vocabulary needs, readable from any position.

Each row of the written table is a block of whole documents. ``packed`` holds
their ids back to back, ``bits`` each, so the id at position i starts at bit
``i * bits`` and any range is unpacked with a few NumPy operations. The blocks
of one file follow each other in the order of the documents' ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.bpe import Encoder
from fareflow.llm.common import list_column, text_slices

BLOCK_IDS = 1 << 18
END_ID = 0
SCHEMA = "shard int, block_start long, n_ids long, bits int, packed binary, doc_ids array<long>, doc_starts array<long>"


def bits_for(n_vocab: int) -> int:
    """Bits that hold every id below ``n_vocab``."""
    return max(1, (n_vocab - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids' lowest ``bits`` bits (1 to 32), back to back from the lowest bit of the first byte."""
    n = len(ids)
    rows = np.zeros((-(-n // 8), 8), np.uint64)
    rows.ravel()[:n] = ids
    # Eight ids fill exactly `bits` bytes.
    out = np.zeros((len(rows), bits + 8), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        part = (rows[:, k] << np.uint64(shift)).astype("<u8").view(np.uint8).reshape(-1, 8)
        out[:, byte : byte + 5] |= part[:, :5]
    return out[:, :bits].tobytes()[: (n * bits + 7) // 8]


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start``."""
    first = start // 8
    rows = -(-(start + count) // 8) - first
    data = np.zeros(rows * bits, np.uint8)
    part = np.frombuffer(packed, np.uint8)[first * bits : (first + rows) * bits]
    data[: len(part)] = part
    data = np.pad(data.reshape(rows, bits), ((0, 0), (0, 8)))
    out = np.empty((rows, 8), np.uint32)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        word = np.ascontiguousarray(data[:, byte : byte + 8]).view("<u8").ravel()
        out[:, k] = (word >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.ravel()[start - 8 * first :][:count]


def _blocks(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    encoder, shard, written = Encoder.of(spec), TaskContext.get().partitionId(), 0
    bits = bits_for(encoder.tokenizer.get_vocab_size())
    docs: list[int | None] = []
    held: list[np.ndarray] = []
    end = np.array([END_ID], np.uint32)

    def block() -> pa.RecordBatch:
        lengths = np.array([len(x) + 1 for x in held])
        ids = np.concatenate([y for x in held for y in (x, end)])
        starts = np.cumsum(lengths) - lengths
        columns = [[shard], [written], [len(ids)], [bits], [pack(ids, bits)], [docs], [starts]]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in SCHEMA.split(", ")])

    for batch in text_slices(batches, "text", 1 << 20):
        docs += batch.column("doc_id").to_pylist()
        held += encoder.encode_batch([t or "" for t in batch.column("text").to_pylist()])
        if sum(map(len, held)) >= BLOCK_IDS:
            yield (out := block())
            written += out.column("n_ids")[0].as_py()
            docs, held = [], []
    if held:
        yield block()


def write_packed(docs: DataFrame, path: str, spec: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``END_ID`` to each, and write the ids in the order of the documents' ids.

    Null texts are empty. Rows without an id come first; rows that repeat an id
    follow each other. Extra columns are ignored.
    """
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    given.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(partial(_blocks, spec=spec), SCHEMA).write.parquet(path)


def read_packed(blocks: DataFrame) -> DataFrame:
    """The blocks with ``first``, the number of ids before each in the whole table."""
    # One row per written file: small enough for an ordered window and a broadcast.
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return blocks.join(F.broadcast(offsets), "shard").withColumn("first", F.col("offset") + F.col("block_start")).drop("offset")


def document_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack blocks of ``read_packed`` to one row per document: doc_id, start and ids."""
    for batch in batches:
        for row in batch.select(["first", "n_ids", "bits", "packed", "doc_ids", "doc_starts"]).to_pylist():
            ids = unpack(row["packed"], row["bits"], 0, row["n_ids"])
            starts = np.array(row["doc_starts"], np.int64)
            yield pa.record_batch(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]), list_column(np.split(ids.view(np.int32), starts[1:]), pa.int32())],
                ["doc_id", "start", "ids"],
            )
