"""Main text of web pages by a recurrent labeller of their blocks.

A page is cut into leaf blocks: the stretches of text between block-level tags.
Each block is described by its tag path (tags, classes and ids around it) and
by its hashed words. A bidirectional LSTM in NumPy reads the blocks of a page
in order and labels each as main text or not, so what stands before and after
a block counts too.

It is trained on a bounded sample of pages. Their blocks are labelled by the
meaning of the containers around them, and each page is also shown in made-up
variants: with other names for the containers, and with sidebars, notices,
forms and reader comments put in between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import text_slices

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])[^>]*/>|<(script|style|noscript|template|svg|iframe|object|select|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN_TAGS = frozenset("article main".split())
MAIN_NAMES = frozenset("article content entry main post story".split())
OTHER_TAGS = frozenset("aside button dialog footer form header menu nav".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb comment comments consent cookie footer form header menu nav navigation newsletter notice promo related share sidebar social sponsor subscribe widget".split()
)
PATH_WIDTH, WORD_WIDTH, HIDDEN = 96, 32, 12
# Pages that training takes at most, chosen by a hash of their ids.
MOST_PAGES = 200
VARIANTS = 2
STEPS = 160
# Blocks, padding included, that are scored at once; a longer page is scored alone.
MOST_PADDED = 1 << 15


@dataclass(frozen=True)
class Block:
    path: tuple[str, ...]  # tags and, after a dot, the names around the text, outermost first
    text: str


def blocks_of(html: str) -> list[Block]:
    """Leaf blocks in page order, with character references decoded and white space made single.

    Comments, scripts, styles and other unseen parts are left out. Unclosed tags end with their parent.
    """
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            out.append(Block(tuple(n for _, names in stack for n in names), text))

    at = 0
    for m in _MARKUP.finditer(html):
        pieces.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        close_block()
        if m[2]:
            opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if opened is not None:
                del stack[opened:]
        elif tag not in VOID and not m[4].endswith("/"):
            while stack and stack[-1][0] in ("p", "li" if tag == "li" else "p"):
                stack.pop()
            names = re.split(r"[^a-z]+", " ".join(x for n in _NAMES.findall(m[4]) for x in n).lower()) if "=" in m[4] else []
            stack.append((tag, (tag, *(f".{n}" for n in names if n))))
    pieces.append(html[at:])
    close_block()
    return out


def container_label(path: tuple[str, ...]) -> int:
    """1 for text inside a main container and in no other kind of container, by tags and names."""
    main = any(p in MAIN_TAGS or p[1:] in MAIN_NAMES for p in path)
    return int(main and not any(p in OTHER_TAGS or p[0] == "." and p[1:] in OTHER_NAMES for p in path))


_buckets: dict[str, int] = {}


def _place(word: str, width: int) -> int:
    return crc32(word.encode("utf-8", "replace")) % width


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: which names its path has, the shares of its hashed words, and its length."""
    out = np.zeros((len(blocks), PATH_WIDTH + WORD_WIDTH + 2), np.float32)
    if len(_buckets) > 200_000:
        _buckets.clear()
    for row, b in zip(out, blocks, strict=True):
        for p in b.path:
            row[_place(p, PATH_WIDTH)] = 1
        words = b.text.split(" ")
        for w in words:
            if w not in _buckets:
                _buckets[w] = _place(w, WORD_WIDTH)
        counts = np.bincount([_buckets[w] for w in words], minlength=WORD_WIDTH)
        row[PATH_WIDTH:-2] = counts / len(words)
        row[-2:] = np.log1p(len(words)) / 5, 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _lstm(inputs: np.ndarray, u: np.ndarray, learning: bool = True) -> tuple[np.ndarray, list]:
    """Hidden states for (steps, pages, weighted inputs), and when learning, what going back needs."""
    steps, n, _ = inputs.shape
    h, c = np.zeros((n, HIDDEN), inputs.dtype), np.zeros((n, HIDDEN), inputs.dtype)
    out, kept = np.empty((steps, n, HIDDEN), inputs.dtype), []
    for t in range(steps):
        z = inputs[t] + h @ u
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = np.split(gates, 3, axis=1)
        before, last = c, h
        c = f * c + i * new
        bent = np.tanh(c)
        h = o * bent
        out[t] = h
        if learning:
            kept.append((i, f, o, new, before, bent, last))
    return out, kept


def _lstm_back(grad: np.ndarray, x: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights."""
    dz_all = np.empty((*grad.shape[:2], 4 * HIDDEN), x.dtype)
    dh, dc, du = np.zeros_like(grad[0]), np.zeros_like(grad[0]), np.zeros_like(u)
    for t in range(len(grad) - 1, -1, -1):
        i, f, o, new, before, bent, last = kept[t]
        dh = dh + grad[t]
        dc = dc + dh * o * (1 - bent**2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)], axis=1)
        dz_all[t] = dz
        du += last.T @ dz
        dh, dc = dz @ u.T, dc * f
    return np.tensordot(x, dz_all, ((0, 1), (0, 1))), du


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages as (steps, pages, inputs), the same back to front, and the index that turns one into the other."""
    lengths = np.array([len(p) for p in pages])
    steps = int(lengths.max())
    x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    for k, p in enumerate(pages):
        x[: len(p), k] = p
    turn = np.arange(steps)[:, None]
    turn = np.where(turn < lengths, lengths - 1 - turn, turn)
    return x, np.take_along_axis(x, turn[:, :, None], 0), turn


def _states(pages: list[np.ndarray], w: np.ndarray, u: np.ndarray) -> list[np.ndarray]:
    """Hidden states of each page's blocks, read from the first to the last."""
    inputs = np.zeros((max(map(len, pages)), len(pages), w.shape[1]), w.dtype)
    for k, p in enumerate(pages):
        inputs[: len(p), k] = p @ w
    found, _ = _lstm(inputs, u, learning=False)
    return [found[: len(p), k] for k, p in enumerate(pages)]


@dataclass
class Labeller:
    """Weights: forward and backward input and recurrent matrices, and the output's."""

    weights: list[np.ndarray]

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page's blocks, the probability of being main text."""
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        w, u, w2, u2, v = self.weights
        group: list[int] = []
        # Longest first, so that a group is padded to the length of its first page.
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: -len(pages[i]))
        for at, i in enumerate(order, 1):
            group.append(i)
            if at < len(order) and (len(group) + 1) * len(pages[group[0]]) <= MOST_PADDED:
                continue
            ahead = _states([pages[k] for k in group], w, u)
            behind = _states([pages[k][::-1] for k in group], w2, u2)
            for k, a, b in zip(group, ahead, behind, strict=True):
                out[k] = _sigmoid(a @ v[:HIDDEN] + b[::-1] @ v[HIDDEN:-1] + v[-1])
            group = []
        return out


def train(pages: list[list[Block]], seed: int = 5) -> Labeller:
    """Fit the labeller with Adam on the pages and their variants."""
    rng = np.random.default_rng(seed)
    shown = [p for page in pages if page for p in [page, *(varied(page, rng) for _ in range(VARIANTS))]]
    width = PATH_WIDTH + WORD_WIDTH + 2
    weights = [rng.normal(0, 0.1, s).astype(np.float32) for s in ((width, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)) * 2] + [rng.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)]
    if not shown:
        return Labeller(weights)
    data = [(vectors(p), np.array([container_label(b.path) for b in p], np.float32)) for p in shown]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        chosen = [data[i] for i in rng.integers(0, len(data), 32)]
        x, back, turn = _padded([v for v, _ in chosen])
        want, real = np.zeros(x.shape[:2], np.float32), np.zeros(x.shape[:2], np.float32)
        for k, (_, y) in enumerate(chosen):
            want[: len(y), k], real[: len(y), k] = y, 1
        w, u, w2, u2, v = weights
        ahead, kept = _lstm(x @ w, u)
        behind, kept2 = _lstm(back @ w2, u2)
        both = np.concatenate([ahead, np.take_along_axis(behind, turn[:, :, None], 0)], axis=2)
        error = (_sigmoid(both @ v[:-1] + v[-1]) - want) * real / real.sum()
        grads_v = np.append(np.tensordot(error, both, ((0, 1), (0, 1))), error.sum())
        grad = error[:, :, None] * v[:-1]
        gw, gu = _lstm_back(grad[:, :, :HIDDEN], x, u, kept)
        gw2, gu2 = _lstm_back(np.take_along_axis(grad[:, :, HIDDEN:], turn[:, :, None], 0), back, u2, kept2)
        rate = 0.02 * (1 - 0.9 * step / STEPS)
        for k, g in enumerate((gw, gu, gw2, gu2, grads_v)):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            weights[k] = (weights[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return Labeller(weights)


def varied(page: list[Block], rng: np.random.Generator) -> list[Block]:
    """The page with other container names and more of what surrounds main text on the web."""
    main = [("article",), ("main",), ("div", ".content"), ("div", ".post"), ("section", ".story"), ("main", "article")][rng.integers(6)]
    out = [Block(tuple(x for p in b.path for x in (main if p in MAIN_TAGS else (p,))), b.text) for b in page]
    tags, names = sorted(OTHER_TAGS), sorted(OTHER_NAMES)
    for _ in range(rng.integers(0, 5)):
        at = int(rng.integers(0, len(out) + 1))
        around = out[min(at, len(out) - 1)].path
        box = (tags[rng.integers(len(tags))],) if rng.random() < 0.4 else (("div", "section", "ul", "p")[rng.integers(4)], f".{names[rng.integers(len(names))]}")
        leaf = (("p",), ("li",), ("div",), ())[rng.integers(4)]
        out[at:at] = [Block((*[p for p in around if p != "p"], *box, *leaf), page[rng.integers(len(page))].text) for _ in range(rng.integers(1, 5))]
    return out


def train_on(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", most: int = MOST_PAGES) -> Labeller:
    """Train on at most ``most`` pages, chosen by a hash of their ids."""
    rows = pages.where(F.length(html_col) > 0).select(F.xxhash64(id_col).alias("h"), F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    # Hashes alone are sorted first, so that only chosen pages leave their tasks.
    chosen = [r.h for r in rows.select("h").orderBy("h").limit(most).collect()]
    if not chosen:
        return train([])
    return train([blocks_of(r.html) for r in rows.where(F.col("h") <= chosen[-1]).orderBy("h", "id").limit(most).collect()])


def main_text(pages: DataFrame, labeller: Labeller, id_col: str = "page_id", html_col: str = "html", keep: Sequence[str] = ()) -> DataFrame:
    """page_id, the columns to ``keep``, text and n_chars (code points) for every row: the blocks labelled as main text, with a blank line between.

    Null and empty pages have an empty text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", 4 << 20):
            found = [blocks_of(h or "") for h in batch.column("html").to_pylist()]
            chances = sent.value.chances([vectors(b) for b in found])
            texts = ["\n\n".join(b.text for b, p in zip(page, ps, strict=True) if p >= 0.5) for page, ps in zip(found, chances, strict=True)]
            yield pa.record_batch([*(batch.column(c) for c in ("page_id", *keep)), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", *keep, "text", "n_chars"])

    given = pages.select(F.col(id_col).cast("long").alias("page_id"), *keep, F.col(html_col).alias("html"))
    schema = given.drop("html").schema.add("text", "string").add("n_chars", "long")
    return given.mapInArrow(run, schema)
