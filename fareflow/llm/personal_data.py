"""Personal data in texts: e-mail and IP addresses, card and phone numbers (skip-chain random field).

Fixed patterns find the well-formed ones. They miss others: a phone number
repeated without its country code, two card numbers in a row, a card number run
into another number. A conditional random field adds those. Its nodes are a
text's tokens with a digit or an @; no other token can be part of such data.
Neighbouring tokens share potentials, and so do tokens that repeat or resemble
one another anywhere in the document, however far apart. Loopy message passing
then settles all labels of a document together, so that what is a phone number
in one place is one in the other places too.

The field learns from what the patterns find in a bounded sample of texts. Each
example counts three times: as it stands, with its telling features hidden, so
that its shape and neighbours matter too, and hidden in the same way but as a
repetition of the token as it stands, which has the same label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import text_slices

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
# Training takes this many texts that hold a digit or an @, and this many different examples from them.
MOST_TEXTS = 3000
MOST_EXAMPLES = 50_000

_TELLING = re.compile("[0-9@]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits does, as matches take runs whole.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile("[^0-9]+")
_TOKEN = re.compile(r"(?<![A-Za-z0-9@._%+()-])[A-Za-z0-9@._%+()-]++")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [2 * int(c) for c in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _card_check(digits: str) -> int:
    """1 if the digits can be a card number, 2 if only the check digit is wrong, else 0."""
    return 2 - passes_luhn(digits) if 12 <= len(digits) <= 19 else 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def _digits(text: str) -> str:
    return _NO_DIGIT.sub("", text)


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Spans (start, kind, end) that fit a pattern and its check, and the (start, end) of those that fail the check."""
    found = [(start, 0, end) for start, end in _emails(text)]
    failed = []
    for kind, pattern, fits in (
        (1, _IP, lambda m: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.split("."))),
        (2, _CARD, lambda m: len(m) <= 37 and 12 <= len(d := _digits(m)) <= 19 and passes_luhn(d)),
        (3, _PHONE, lambda m: 9 <= len(_digits(m)) <= 15),
    ):
        for match in pattern.finditer(text):
            if fits(match[0]):
                found.append((match.start(), kind, match.end()))
            else:
                failed.append(match.span())
    return sorted(found), sorted(failed)


# Features of a token, each with its number of values. Value 0 says nothing and has no weight.
FEATURES = {"form": 9, "digits": 22, "valid_ip": 2, "card_check": 3, "run_digits": 22, "run_plus": 2, "run_check": 3, "before": 9, "after": 9}
_OFFSETS = np.cumsum([0, *FEATURES.values()])[:-1]
_HIDDEN = [i for i, name in enumerate(FEATURES) if name not in ("form", "digits")]


def _form(token: str, digits: str) -> int:
    if "@" in token:
        return 1 if _DOMAIN.fullmatch(token.rpartition("@")[2]) else 2
    if len(digits) == len(token):
        return 3
    if any(c.isalpha() for c in token):
        return 4
    if token[0] == "+":
        return 5
    return 6 if _IP.fullmatch(token) else 7 if "-" in token else 8


@dataclass
class Tokens:
    """Tokens of one text: where they are, their features, and which earlier token each is tied to (-1: none)."""

    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    digits: np.ndarray
    neighbour: np.ndarray
    like: np.ndarray


def tokens_of(text: str) -> Tokens:
    """Every token of the text that holds a digit or an @."""
    rows, places, keys, runs = [], [], {}, []
    for match in _TOKEN.finditer(text):
        raw = match[0]
        if not _TELLING.search(raw):
            continue
        core = raw.lstrip("._%-()@").rstrip("._%+-()@")
        if not core:
            continue
        start = match.start() + raw.index(core)
        end = start + len(core)
        digits = _digits(core)
        form = _form(core, digits)
        numeric = form not in (1, 2, 4, 6)
        near = bool(places) and start - places[-1][1] <= 3 and not text[places[-1][1] : start].strip(" ().-")
        if numeric and near and runs[-1][0]:
            runs.append(runs[-1])
            runs[-1][1].append(digits)
        else:
            runs.append((numeric, [digits], core[0] == "+"))
        # Tokens are alike if their last seven digits are equal, or else all letters and digits, or an address's name.
        key = digits[-7:] if numeric and len(digits) >= 7 else core.partition("@")[0].lower()
        like = keys.get(key, -1) if len(key) >= 5 else -1
        keys[key] = len(rows)
        rows.append([form, min(len(digits), 20) + 1, int(form == 6 and all(len(p) <= 3 and int(p) <= 255 for p in core.split("."))), _card_check(digits), 0, 0, 0, 0, 0])
        places.append((start, end, len(digits), len(rows) - 2 if near else -1, like))
    checked: dict[int, tuple[int, int, int]] = {}
    for row, (numeric, parts, plus) in zip(rows, runs, strict=True):
        if id(parts) not in checked:
            n = sum(map(len, parts))
            checked[id(parts)] = (min(n, 20) + 1, int(plus and 9 <= n <= 15), _card_check("".join(parts))) if numeric else (0, 0, 0)
        row[4:7] = checked[id(parts)]
    for i, (*_, near, _) in enumerate(places):
        if near >= 0:
            rows[i][7], rows[near][8] = rows[near][0], rows[i][0]
    start, end, digits, neighbour, like = np.array(places, np.int64).reshape(-1, 5).T
    return Tokens(start, end, np.array(rows, np.int64).reshape(-1, len(FEATURES)), digits, neighbour, like)


@dataclass
class Field:
    """Weights of the random field, each for the labels of ``KINDS`` and for no personal data."""

    features: np.ndarray  # by feature value
    neighbours: np.ndarray  # by the labels of a token and the one after it
    alike: np.ndarray  # by the labels of two tokens that are alike


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features, labels around and label of each token whose label the patterns settle."""
    for batch in text_slices(batches, "text"):
        out = []
        for text in batch.column("text").to_pylist():
            t = tokens_of(text)
            found, failed = pattern_spans(text)
            label = np.full(len(t.start), OTHER)
            for start, kind, end in reversed(found):
                label[np.searchsorted(t.end, start, side="right") : np.searchsorted(t.start, end)] = kind
            unsure = np.zeros(len(label), bool)
            for start, end in failed:
                a, b = np.searchsorted(t.end, start, side="right"), np.searchsorted(t.start, end)
                unsure[a:b] |= (b - a > 1) & (label[a:b] == OTHER)
            around = np.full((len(label), 4), -1)
            for column, ties in ((0, t.neighbour), (2, t.like)):
                later = np.flatnonzero(ties >= 0)
                around[later, column] = label[ties[later]]
                around[ties[later], column + 1] = label[later]
            out.append(np.column_stack([t.features, around, label])[~unsure])
        rows = np.concatenate(out)
        if len(rows):
            yield pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel(), pa.int32()), rows.shape[1]).cast(pa.list_(pa.int32()))], ["example"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(examples: np.ndarray, counts: np.ndarray, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> Field:
    """Weights that make each token's label likely given the labels around it (pseudo-likelihood)."""
    n_labels, n_features = len(KINDS) + 1, sum(FEATURES.values())
    hidden = examples.copy()
    hidden[:, _HIDDEN] = 0
    repeated = hidden.copy()
    repeated[:, len(FEATURES) + 2] = examples[:, -1]
    x = np.concatenate([examples, hidden, repeated])
    weight = np.tile(np.sqrt(counts), 3)
    weight = weight / weight.sum()
    ids, around, label = x[:, : len(FEATURES)] + _OFFSETS, x[:, len(FEATURES) : -1], x[:, -1]
    # Rows of one weight table: features, then label before, label after, and label of a token alike; the last row stays 0.
    ids = np.where(x[:, : len(FEATURES)] > 0, ids, -1)
    tied = [np.where(around[:, i] >= 0, around[:, i] + n_features + block * n_labels, -1) for i, block in ((0, 0), (1, 1), (2, 2), (3, 2))]
    bias = np.full(len(x), n_features + 3 * n_labels)
    ids = np.column_stack([ids, *tied, bias])
    table = np.zeros((n_features + 3 * n_labels + 2, n_labels))
    mean, square = np.zeros_like(table), np.zeros_like(table)
    truth = np.eye(n_labels)[label]
    for step in range(1, steps + 1):
        error = (_softmax(table[ids].sum(axis=1)) - truth) * weight[:, None]
        slope = decay * table
        for column in ids.T:
            for k in range(n_labels):
                slope[:, k] += np.bincount(column % len(table), error[:, k], len(table))
        slope[-1] = 0
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        table -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    before, after, alike = (table[n_features + i * n_labels :][:n_labels] for i in range(3))
    features = np.vstack([table[:n_features], table[-2]])
    features[_OFFSETS] = 0
    return Field(features, (before + after.T) / 2, (alike + alike.T) / 2)


def train_on(docs: DataFrame) -> Field:
    """Learn the field from up to ``MOST_TEXTS`` texts of ``docs``, chosen by their hash."""
    texts = docs.select("text").where(F.col("text").rlike(_TELLING.pattern)).withColumn("key", F.xxhash64("text"))
    chosen = texts.select("key").distinct().orderBy("key").limit(MOST_TEXTS)
    sample = texts.join(F.broadcast(chosen), "key").dropDuplicates(["key"]).select("text")
    seen = sample.mapInArrow(_examples, "example array<int>").groupBy("example").agg(F.count(F.lit(1)).alias("n"))
    rows = seen.orderBy(F.xxhash64("example"), "example").limit(MOST_EXAMPLES).collect()
    width = len(FEATURES) + 5
    examples = np.array([r.example for r in rows], np.int64).reshape(-1, width)
    return fit(examples, np.array([r.n for r in rows], float)) if rows else Field(np.zeros((sum(FEATURES.values()) + 1, OTHER + 1)), np.zeros((OTHER + 1,) * 2), np.zeros((OTHER + 1,) * 2))


def label_tokens(t: Tokens, field: Field, most_rounds: int = 50) -> np.ndarray:
    """The likeliest label of each token, by loopy message passing over all ties of the text."""
    own = field.features[-1] + sum(field.features[column + offset] for column, offset in zip(t.features.T, _OFFSETS, strict=True))
    ends = [np.flatnonzero(ties >= 0) for ties in (t.neighbour, t.like)]
    if not sum(map(len, ends)):
        return own.argmax(axis=1)
    b = np.concatenate(ends)
    a = np.concatenate([t.neighbour[ends[0]], t.like[ends[1]]])
    shared = np.concatenate([np.broadcast_to(w, (len(e), *w.shape)) for w, e in zip((field.neighbours, field.alike), ends, strict=True)])
    # Messages from the earlier to the later token of a tie, and back.
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    shared = np.concatenate([shared, shared.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(a))
    sent = np.zeros((len(source), own.shape[1]))
    for _ in range(most_rounds):
        belief = own + np.stack([np.bincount(target, m, len(own)) for m in sent.T], axis=1)
        heard = (belief[source] - sent[back])[:, :, None] + shared
        top = heard.max(axis=1)
        new = top + np.log(np.exp(heard - top[:, None]).sum(axis=1))
        new -= new.max(axis=1, keepdims=True)
        moved = np.abs(new - sent).max()
        sent = (sent + new) / 2
        if moved < 1e-3:
            break
    return (own + np.stack([np.bincount(target, m, len(own)) for m in sent.T], axis=1)).argmax(axis=1)


# Fewest and most digits of a span that the field may add.
_SIZES = {0: (0, 1 << 30), 1: (4, 12), 2: (12, 19), 3: (7, 15)}


def added_spans(text: str, found: list[tuple[int, int, int]], field: Field) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) that only the field finds; none overlaps one of ``found``."""
    t = tokens_of(text)
    if not len(t.start):
        return []
    label, form = label_tokens(t, field), t.features[:, 0]
    # Numbers have no letters, and only phone numbers begin with a plus sign.
    label[(label >= 2) & np.isin(form, (1, 2, 4)) | (label == 2) & (form == 5)] = OTHER
    for start, _, end in found:
        label[np.searchsorted(t.end, start, side="right") : np.searchsorted(t.start, end)] = OTHER
    spans: list[list[int]] = []
    last = -2
    for i in np.flatnonzero(label != OTHER).tolist():
        kind, digits = int(label[i]), int(t.digits[i])
        if last == i - 1 == t.neighbour[i] and form[i] != 5 and kind > 1 and spans[-1][1] == kind and spans[-1][3] + digits <= _SIZES[kind][1]:
            spans[-1][2] = int(t.end[i])
            spans[-1][3] += digits
        else:
            spans.append([int(t.start[i]), kind, int(t.end[i]), digits])
        last = i
    fits = [_SIZES[k][0] <= n <= _SIZES[k][1] and (KINDS[k] != "card" or passes_luhn(_digits(text[s:e]))) for s, k, e, n in spans]
    return [(s, k, e) for (s, k, e, _), fit in zip(spans, fits, strict=True) if fit]


def _spans(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    names = pa.array(KINDS)
    for batch in text_slices(batches, "text"):
        rows, ends = [], [0]
        for text in batch.column("text").to_pylist():
            if text and _TELLING.search(text):
                found, _ = pattern_spans(text)
                rows += sorted([(*s, False) for s in found] + [(*s, True) for s in added_spans(text, found, field)])
            ends.append(len(rows))
        start, kind, end, added = zip(*rows, strict=True) if rows else ((), (), (), ())
        spans = pa.StructArray.from_arrays([names.take(pa.array(kind, pa.int32())), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(added, pa.bool_())], ["kind", "start", "end", "added"])
        yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)], ["doc_id", "spans"])


def personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Personal data of every text: doc_id and spans, an array of (kind, start, end, added).

    Positions are code points, ends exclusive. ``added`` tells spans that only
    the random field finds from those that fit a pattern. Spans come by start,
    then by the order of ``KINDS``. Null and empty texts have none. Repeated
    rows and rows without an id are searched like any others.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(lambda b: _spans(b, sent.value), "doc_id long, spans array<struct<kind: string, start: int, end: int, added: boolean>>")
