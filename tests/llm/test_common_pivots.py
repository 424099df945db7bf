"""Texts that share their pivots hang together by few links."""

from fareflow.llm import jaccard_join


def test_texts_with_the_same_pivots_need_one_link_each(spark, monkeypatch):
    rows = [(text, pivot, 10 * pivot) for text in range(100, 130) for pivot in range(1, 6)]
    rows += [(200, 7, 70), (7, 8, 80), (201, 8, 80)]  # a pivot that has one of its own
    pairs = spark.createDataFrame(rows, "a long, b long, reach long")
    components, counted = jaccard_join.connected_components, []
    monkeypatch.setattr(jaccard_join, "connected_components", lambda links: counted.append(links.where("a <> b").distinct().count()) or components(links.toDF("a", "b")))
    found = {(r.a, r.b) for r in jaccard_join._common_pivots(pairs).collect()}
    assert found == {(a, 5) for a in [*range(100, 130), 1, 2, 3, 4]} | {(200, 8), (7, 8), (201, 8)}
    assert counted[0] <= 30 + 4 + 3
