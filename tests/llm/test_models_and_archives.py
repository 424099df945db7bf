"""Nearest vectors, text classifier, page labeller and archive conversion on made-up rows."""

import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import arc, classifier, html_text, nearest
from fareflow.llm.queries import archived_pages


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 24))
    points[7] = points[100]  # a tie at distance 0
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2100, [0.0] * 24), (2200, [float("nan")] + [1.0] * 23), (2300, [None] + [1.0] * 23), (2400, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest(df, F.col("vec_id") % 100 == 0).collect()
    assert {r.query_id for r in got} == set(range(0, 1500, 100)) and all(r.vec_id < 1500 for r in got)
    found = total = 0
    for q in range(0, 1500, 100):
        far = np.sqrt(np.square(points - points[q]).sum(axis=1))
        far[q] = np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [m[0] for m in mine] == list(range(1, 11)) and all(m[2] == pytest.approx(far[m[1]]) for m in mine)
        found += len({m[1] for m in mine} & set(np.argsort(far)[:10].tolist()))
        total += 10
    assert found / total >= 0.9
    assert next(r for r in got if r.query_id == 100 and r.rank == 1).vec_id == 7
    assert nearest.nearest(df.limit(0), F.lit(True)).count() == 0


def test_far_and_few_vectors_find_all_neighbours_there_are(spark):
    rng = np.random.default_rng(2)
    near = [(i, (1 + rng.normal(size=8) / 1e6).tolist()) for i in range(2100)]
    far = [(i, (rng.normal(size=8) * 1e3).tolist()) for i in range(3000, 3020)]
    few = [(i, [float(i), 1.0]) for i in range(4000, 4004)]
    df = spark.createDataFrame([*near, *far, *few], "vec_id long, embedding array<double>").coalesce(1)
    got = nearest.nearest(df, F.col("vec_id") >= 3000).collect()
    ranks = {q: sorted(r.rank for r in got if r.query_id == q) for q in [*range(3000, 3020), *range(4000, 4004)]}
    assert all(x == list(range(1, 11 if q < 4000 else 4)) for q, x in ranks.items())


def test_classifier_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))  # noise words, none of them seen twice
    texts = [" ".join(word() + ("***" if i % 3 == 0 else "") for _ in range(40)).encode() for i in range(400)]
    model = classifier.train(texts[:300], [int(i % 3 > 0) for i in range(300)])
    scores = model.scores(texts[300:], {})
    assert np.mean((scores >= 0.7) == [i % 3 > 0 for i in range(300, 400)]) >= 0.97
    df = spark.createDataFrame([(1, None), (2, ""), (3, texts[0].decode()), (3, texts[0].decode())], "doc_id long, text string")
    got = [r.score for r in classifier.score_texts(df, model).orderBy("doc_id").collect()]
    assert len(got) == 4 and all(0 <= s <= 1 for s in got) and got[0] == got[1] and got[2] == got[3] < 0.5


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var x = "</p><p>no";</script></head><body>
<nav><ul><li><a href="/">Home</a><li>News</ul></nav><{tag}><h1>Title {n}</h1><p>One &amp; <b>two</b><br>three<p>Four &lt;five&gt;
<div class="comments"><p>First!</p></div></{tag}><aside class="sidebar"><p>Read more</p></aside><footer>&copy; us</footer>"""


def test_main_text_of_pages(spark):
    pages = [(i, PAGE.format(n=i, tag="article" if i % 2 else "main")) for i in range(40)]
    labeller = html_text.train([html_text.blocks_of(h) for _, h in pages[:30]])
    df = spark.createDataFrame([*pages, (100, None), (101, ""), (102, "<p")], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.main_text(df, labeller).collect()}
    assert len(got) == 43 and got[100] == got[101] == ""
    for i in range(40):
        assert got[i] == f"Title {i}\n\nOne & two three\n\nFour <five>"


def test_pages_are_labelled_alike_alone_and_together(monkeypatch):
    rng = np.random.default_rng(2)
    labeller = html_text.train([html_text.blocks_of(PAGE.format(n=i, tag="main")) for i in range(3)])
    pages = [rng.random((n, html_text.PATH_WIDTH + html_text.WORD_WIDTH + 2), np.float32) for n in (5, 0, 40, 1, 17)]
    together = labeller.chances(pages)
    # A plain pass over one page, in both directions.
    w, u, w2, u2, v = labeller.weights
    for page, got in zip(pages, together, strict=True):
        if len(page):
            ahead, _ = html_text._lstm((page @ w)[:, None], u)
            behind, _ = html_text._lstm((page[::-1] @ w2)[:, None], u2)
            want = 1 / (1 + np.exp(-(np.concatenate([ahead[:, 0], behind[::-1, 0]], axis=1) @ v[:-1] + v[-1])))
            np.testing.assert_allclose(got, want, rtol=1e-4)
    monkeypatch.setattr(html_text, "MOST_PADDED", 10)
    for a, b in zip(labeller.chances(pages), together, strict=True):
        np.testing.assert_allclose(a, b, rtol=1e-4)


def test_training_pages_may_repeat_or_lack(spark):
    pages = [(i % 7, PAGE.format(n=i % 7, tag="main")) for i in range(21)] + [(None, "<p>x"), (8, None), (9, "")]
    df = spark.createDataFrame(pages, "page_id long, html string")
    again = [html_text.train_on(df.repartition(n), most=10).weights for n in (1, 5)]
    assert all(np.array_equal(a, b) for a, b in zip(*again, strict=True))
    assert html_text.main_text(df.limit(0), html_text.train_on(df.limit(0))).count() == 0


def test_text_after_self_closed_and_custom_tags():
    html = '<p>One <svg class="icon"/>two</p><title-bar>Three</title-bar><object-list>Four</object-list><svg><text>unseen</text></svg><p>Five</p>'
    assert [b.text for b in html_text.blocks_of(html)] == ["One two", "Three", "Four", "Five"]


def test_arc_to_warc_round_trip(spark, tmp_path):
    bodies = {1: b"a" * 2000, 2: b"a" * 2000, 3: "é\r\n\r\nWARC/1.1\r\n".encode() * 90, 4: b"", 5: b"a" * 2000, 6: b"b", 7: b"b"}
    files = []
    for version, ids in ((1, (1, 2, 3)), (2, (4, 5, 6, 7))):
        head = b"%d 0 Tests\n%s\n\n" % (version, " ".join(arc.ARC_FIELDS[version]).encode())
        data = b"filedesc://t.arc 0.0.0.0 2001 text/plain %d\n%s" % (len(head), head)
        for i in ids:
            block = b"HTTP/1.0 200 OK\r\nX-No: %d\r\n\r\n" % i + bodies[i]
            extra = b" 200 - - 0 t.arc" if version == 2 else b""
            data += b"http://a.example/%d 1.2.3.4 20010203040506 text/html%s %d\n%s\n" % (i, extra, len(block), block)
        files.append((f"{version}.arc.gz", bytearray(gzip.compress(data))))
    number = F.regexp_extract(F.col("http_head").cast("string"), r"X-No: (\d+)", 1).cast("long")
    records = arc.from_arc(spark.createDataFrame([*files, ("empty.arc", bytearray())], "path string, content binary")).withColumn("no", number)
    arc.write_warc(records, f"{tmp_path}/warc", "no")
    got = {r.no: r for r in arc.read_warc(spark.read.format("binaryFile").load(f"{tmp_path}/warc")).withColumn("no", number).collect()}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in got.items()} == {i: (len(b), hashlib.sha1(b).hexdigest()) for i, b in bodies.items()}
    assert {i for i, r in got.items() if r.warc_type == "revisit"} == {1, 2}
    assert got[1].refers_to_id == got[2].refers_to_id == got[5].record_id and got[1].warc_date == "2001-02-03T04:05:06Z"
    with pytest.raises(ValueError, match="cut short"):
        list(arc.arc_records(b"http://a 1.2.3.4 2001 text/html 9\nshort"))


def test_pages_archived_twice_give_a_record_each(spark):
    head = b"1 0 Tests\n%s\n\n" % " ".join(arc.ARC_FIELDS[1]).encode()
    data = b"filedesc://t.arc 0.0.0.0 2001 text/plain %d\n%s" % (len(head), head)
    for i in (1, 1, 2, 2):
        block = b"HTTP/1.0 200 OK\r\nX-Page-Id: %d\r\n\r\n" % i + b"a" * 2000
        data += b"http://a.example/%d 1.2.3.4 20010203040506 text/html %d\n%s\n" % (i, len(block), block)
    got = archived_pages(spark.createDataFrame([("t.arc", bytearray(data))], "path string, content binary")).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in got if r.record_type == "revisit") == [(1, "revisit", 2)] * 2 + [(2, "revisit", 2)]
    assert [(r.page_id, r.refers_to) for r in got if r.record_type == "response"] == [(2, None)]
