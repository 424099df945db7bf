"""Lexical search and centroid clusters against brute force on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fareflow.llm import centroids, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k=20):
    """Score every document for every item, term by term."""
    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, total = len(bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        found = []
        for i, b in bags:
            m = 100 - 25 + (25 * sum(b.values()) * n_docs) // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((1000000000 * b[t]) // (1000 * b[t] + 12 * m)) for t in terms(text))
            if score > 0:
                found.append((-score, i is None, i, score))
        out += [(item, rank, i, score) for rank, (*_, i, score) in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return out


@pytest.fixture(scope="module")
def texts():
    """Invented texts with many equal bags, odd characters, empty ones and a long one."""
    rng = random.Random(2)
    out = [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(1, 40))) for _ in range(120)]
    out += ["W1 w2,w3\x00w1 É w9"] * 45 + ["w3 w1 w1 w2 É W9"] * 5 + [None, "", " \t ", "É é ß İ w1", "w1 " * 30_000, "none of these"]
    return out


def test_search_equals_scoring_each_document(spark, texts, monkeypatch):
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(None, "w1 w2"), (5, "w2 w1"), (5, "w2 w1")]
    items = [(1, "w1 W2 w2, w5"), (2, "É w9!"), (3, "unheard"), (4, None), (5, ""), (6, "w1"), (7, "none of w3 w4 w7 w1")]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, bag string").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = ranked(docs, items)
    assert sorted(map(tuple, lexical_search.search(table, queries).collect())) == sorted(want)
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 3)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", 40)
    assert sorted(map(tuple, lexical_search.search(table, queries.union(queries)).collect())) == sorted(want)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def clustered(rows, k, rounds, seed, dims):
    """The same clusters by comparing each vector with each centroid."""
    kept = [(i, [math.floor(1024 * v) for v in x]) for i, x in rows if x and len(x) == dims and all(v is not None and math.isfinite(v) for v in x)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    middle = [x for _, x in first]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), j) for j, c in enumerate(middle))

    for _ in range(rounds):
        groups = {}
        for _, x in kept:
            groups.setdefault(nearest(x)[1], []).append(x)
        for j, members in groups.items():
            middle[j] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    found = [(i, *nearest(x)) for i, x in kept]
    inertia = Counter()
    for _, d, j in found:
        inertia[j] += d
    return [(i, j, d, inertia[j], sum(inertia.values()), hashlib.sha256(",".join(map(str, middle[j])).encode()).hexdigest()) for i, d, j in found]


def test_clusters_equal_full_comparison(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(300, 6)) * [3, 1, 1, 0.1, 0.1, 0.1]).round(3).tolist()
    rows = list(enumerate(x)) + [(7, x[7]), (900, None), (901, x[0][:5]), (902, [*x[0][:5], None]), (903, [*x[0][:5], float("nan")]), (904, [float("inf")] * 6)]
    rows += [(1000 + i, [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]) for i in range(50)]  # the same vector again and again
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = centroids.centroid_clusters(table, k=5, rounds=4, dims=6)
    assert sorted(map(tuple, got.collect())) == sorted(clustered(rows, 5, 4, 3, 6))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.distance) for r in centroids.centroid_clusters(table, dims=2).collect()} == {(1, 0), (2, 0)}
    assert centroids.centroid_clusters(table.limit(0), dims=2).count() == 0
    with pytest.raises(Exception, match="too large"):
        centroids.centroid_clusters(spark.createDataFrame([(1, [1e9, 1.0])], "vec_id long, embedding array<double>"), dims=2)


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(2000, 20)) * 100 + rng.integers(0, 8, 2000)[:, None] * 400).astype(np.int64)
    middle = np.array([np.full(20, 400 * j) for j in range(8)])
    axes = np.linalg.eigh(np.cov(x.T))[1][:, ::-1]
    turned = centroids._turned(x.astype(float), axes, 4)
    cluster, distance, compared = centroids.nearest_centroids(x, *turned, middle, axes)
    full = ((x[:, None] - middle[None]) ** 2).sum(axis=2)
    assert (cluster == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
    assert compared < 1.5 * len(x)
