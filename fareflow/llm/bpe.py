"""Byte-pair encoding of whole texts, with work shared between documents.

Texts are cut where a rolling hash of their bytes says so, so the same passage
gives the same chunks wherever it stands. Each task encodes a chunk once. At
the joins the words around the cut are encoded again, and the chunks' ids are
kept up to where both encodings agree. The result equals that of encoding the
whole text at once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fareflow.llm.common import list_column, text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
# Most entries of a task's memory of encoded words and chunks; when full, it starts anew.
MOST_WORDS = 500_000
MOST_CHUNKS = 30_000
RUN_WORDS = 2000  # new words that are encoded as one text
CHUNK_BITS = 11  # chunks of about 2 KB
_ROLL = 16
_UNIT = re.compile(r"[ \n\t]*[^ \n\t]+|[ \n\t]+")
_SPACED_WORD = re.compile(r" [^ \n\t]")
_OTHER_SPACE = re.compile(r"[^\S \n\t]")


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file's text, from ``folder`` or from the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts as the tokenizer does, remembering the ids of words.

    Byte-level tokenizers split a text before every space that follows another
    character, so pieces cut there can be encoded one by one. Texts with unusual
    white space, and all texts of other tokenizers, are encoded whole.
    """

    _made: dict[int, Encoder] = {}

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        split = parts.get("pre_tokenizer") or {}
        added = [t["content"] for t in parts.get("added_tokens", ())]
        self.by_word = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not parts.get("normalizer") and not any(re.search(r"\s", t) for t in added)
        vocab = self.tokenizer.get_vocab()
        # Byte-level vocabularies write a space as Ġ.
        self.opens_word = np.zeros(max(vocab.values(), default=0) + 1, bool)
        self.opens_word[[i for token, i in vocab.items() if token.startswith("Ġ")]] = True
        self.ids: dict[str, bytes] = {}
        self.chunks: dict[bytes, np.ndarray] = {}

    @classmethod
    def of(cls, spec: str) -> Encoder:
        """One encoder per Python worker, which serves many tasks."""
        key = hash(spec)
        if key not in cls._made:
            cls._made.clear()
            cls._made[key] = cls(spec)
        return cls._made[key]

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new pieces.

        Words after a single space are encoded many at a time, as one text, whose ids
        are cut where a token opens with a space. If that gives another number of
        words, they are encoded one by one.
        """
        spaced, single = [], []
        for piece in new:
            (spaced if self.by_word and _SPACED_WORD.match(piece) else single).append(piece)
        for start in range(0, len(spaced), RUN_WORDS):
            run = spaced[start : start + RUN_WORDS]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(run)], add_special_tokens=False)[0].ids, "<u4")
            cuts = (np.flatnonzero(self.opens_word[ids]) * ids.itemsize).tolist()
            if len(cuts) != len(run):
                single += run
                continue
            packed = ids.tobytes()
            self.ids.update(zip(run, map(packed.__getitem__, map(slice, cuts, [*cuts[1:], len(packed)])), strict=True))
        for start in range(0, len(single), 20_000):
            part = single[start : start + 20_000]
            for piece, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.ids[piece] = array("I", e.ids).tobytes()

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit numbers."""
        if len(self.ids) > MOST_WORDS:
            self.ids.clear()
        units = [_UNIT.findall(t) if self.by_word and not _OTHER_SPACE.search(t) else [t] if t else [] for t in texts]
        known = self.ids
        self._learn(set().union(*units).difference(known))
        return [np.frombuffer(b"".join(map(known.__getitem__, x)), "<u4") for x in units]


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 bytes at which the hash of the ``_ROLL`` bytes before ends in zeros."""
    if len(data) <= _ROLL:
        return np.empty(0, np.int64)
    n = len(data)
    hashed = np.zeros(n - _ROLL + 1, np.uint32)
    value = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    # The hash of a doubled stretch follows from those of its halves.
    width = 1
    hashed = value
    while width < _ROLL:
        hashed = hashed[:-width] * np.uint32(0x85EBCA6B) + hashed[width:]
        hashed ^= hashed >> np.uint32(15)
        width *= 2
    at = np.flatnonzero(hashed[:-1] >> np.uint32(32 - CHUNK_BITS) == 0) + _ROLL
    return at[(data[at] & 0xC0) != 0x80]


def encode_texts(texts: list[bytes], encoder: Encoder) -> list[np.ndarray]:
    """Ids of each UTF-8 text, encoding every distinct chunk once."""
    plans, wanted = [], {}
    if len(encoder.chunks) > MOST_CHUNKS:
        encoder.chunks.clear()
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        # Places where tokens never reach across: white space after a visible ASCII character.
        space = np.isin(data[1:], (9, 10, 32)) & (data[:-1] > 32) & (data[:-1] < 127)
        safe = np.flatnonzero(space) + 1 if len(data) > 1 else np.empty(0, np.int64)
        cuts, joins, start = cut_points(data), [], 0
        for c, k in zip(cuts.tolist(), np.searchsorted(safe, cuts, side="right").tolist(), strict=True):
            if k and k < len(safe) and int(safe[k - 1]) >= (joins[-1][2] if joins else 1):
                joins.append((int(safe[k - 1]), c, int(safe[k])))
        pieces = []
        for _, c, _ in [*joins, (0, len(text), 0)]:
            pieces.append(text[start:c])
            start = c
        plans.append((pieces, joins))
        for piece in pieces:
            if piece not in encoder.chunks:
                wanted[piece] = None
        for left, c, right in joins:
            for piece in (text[left:c], text[left:right], text[c:right]):
                wanted[piece] = None
    order = list(wanted)
    encoded = dict(zip(order, encoder.encode_batch([p.decode() for p in order]), strict=True))
    out = []
    for text, (pieces, joins) in zip(texts, plans, strict=True):
        found = [encoder.chunks[p] if p in encoder.chunks else encoded[p] for p in pieces]
        for k, (left, c, right) in enumerate(joins):
            tail, middle, head = encoded[text[left:c]], encoded[text[left:right]], encoded[text[c:right]]
            before, after = found[2 * k], found[2 * k + 1]
            if not (np.array_equal(before[len(before) - len(tail) :], tail) and np.array_equal(after[: len(head)], head)):
                found = encoder.encode_batch([text.decode()])  # no agreement near the cut
                break
            found[2 * k : 2 * k + 2] = [before[: len(before) - len(tail)], middle, after[len(head) :]]
        out.append(np.concatenate(found) if len(found) > 1 else found[0])
        for p in pieces:
            if len(pieces) > 1 and p in encoded:
                encoder.chunks[p] = encoded[p]
    return out


def encode_batches(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    """Record batches with ``ids`` (ints) in place of ``text``. A null text is empty."""
    encoder = Encoder.of(spec)
    for batch in text_slices(batches, "text", 4 << 20):
        ids = encode_texts([t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()], encoder)
        names = [c for c in batch.schema.names if c != "text"]
        yield pa.record_batch([*[batch.column(c) for c in names], list_column(ids, pa.int32())], [*names, "ids"])


def token_bytes(spec: str) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer.

    Its file writes a byte as the character of that number if that is visible,
    and the others, in order, as the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    parts = json.loads(spec)
    vocab = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts.get("added_tokens", ())}
    out = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        out[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return out


def decode_ids(ids: Iterable[int], table: list[bytes]) -> str:
    """The text of the ids; bytes that aren't UTF-8 become replacement characters."""
    return b"".join(map(table.__getitem__, ids)).decode("utf-8", "replace")
