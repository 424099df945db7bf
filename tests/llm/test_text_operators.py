"""Corpus operators against brute force on small made-up texts, odd rows included."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import bpe, jaccard_join, mixing, packed_tokens, quality_rules, repeated_passages
from fareflow.llm.queries import encoded_documents

SCHEMA = "doc_id long, text string, source string, n_chars long, component_id string"


def words(rng, n):
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented documents: near and exact copies, a shared passage, repeats, and odd texts."""
    rng = random.Random(3)
    base, passage = words(rng, 300), words(rng, 60)
    out = [" ".join(base), " ".join(base), " ".join([*base[:150], "changed", *base[151:]]), "  \t\n ", "", None, "one", "one", "One two", "<|endoftext|>   \x1c é日本 x"]
    out += [" ".join([*words(rng, 80), *passage, *words(rng, 40)]) for _ in range(4)]
    out += [" ".join(["again and again"] * 90), "line of words\nline of words\n\n# $ %\n" * 9, "x" * 70_000 + " y", " ".join(words(rng, 20_000))]
    out += [" ".join(words(rng, rng.randrange(1, 400))) for _ in range(30)]
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "extra") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measurements(docs, rows, nothing):
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        w = (text or "").encode().split()
        grams = Counter(zip(w, w[1:], w[2:]))
        repeated = {j + k for j in range(len(w) - 2) if grams[tuple(w[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        assert (got[i].n_words, got[i].n_repeat_words, got[i].n_dup_lines) == (len(w), len(repeated), len(lines) - len(set(lines)))
        assert got[i].n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert got[i].base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    assert quality_rules.judge_documents(nothing).count() == 0


def test_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 50 == 0 or i >= 500 else "short", "bad" if i < 500 else f"h{i % 9}") for i in range(1000)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert judged.where("source = 'bad' and kept").count() == 0
    assert judged.where("source <> 'bad' and not kept").count() == 0


def groups_by_brute_force(texts):
    sets = {i: {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if (w := (t or "").lower().encode().split()) else set() for i, t in texts}
    label = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = {k: a if v == b else v for k, v in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_similar_groups(docs, rows, nothing):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == groups_by_brute_force([r[:2] for r in rows])
    assert jaccard_join.similar_groups(nothing).count() == 0


def test_similar_groups_among_copies_of_copies(spark):
    """Texts made from one another with more and more changes, many of them just short of a link."""
    rng = random.Random(5)
    made = [words(rng, 120)]
    for _ in range(260):
        text = list(made[0] if rng.random() < 0.6 else rng.choice(made))
        for _ in range(rng.randrange(1, 7)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = words(rng, rng.randrange(2))
        made.append(text)
    rng.shuffle(made)
    texts = [(i, " ".join(t)) for i, t in enumerate(made)]
    expected = groups_by_brute_force(texts)
    assert 3 < len({c for _, c in expected.values()}) < len(texts) - 50
    got = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == expected


def test_a_text_without_id_links_others(spark):
    rng = random.Random(5)
    chain = [words(rng, 200)]
    for i in range(2):
        chain.append([*chain[-1][: 40 * i], *words(rng, 7), *chain[-1][40 * i + 7 :]])
    texts = [(1, " ".join(chain[0])), (None, " ".join(chain[1])), (2, " ".join(chain[2])), (3, "alone"), (None, "also alone")]
    got = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == {(1, 1): 1, (2, 1): 1, (None, 1): 1, (3, 3): 1, (None, None): 1}


def test_texts_with_a_passage_in_common_are_not_compared(spark, monkeypatch):
    """Made-up texts around one passage of 40 words; two of them are near copies."""
    rng = random.Random(4)
    passage = words(rng, 40)
    made = [[*words(rng, 130), *passage, *words(rng, 130)] for _ in range(60)]
    made.append([*made[7][:20], *words(rng, 14), *made[7][34:]])
    compared, sent = jaccard_join._compared, []
    monkeypatch.setattr(jaccard_join, "_compared", lambda pairs, *a, **k: sent.append(pairs.count()) or compared(pairs, *a, **k))
    texts = [(i, " ".join(t)) for i, t in enumerate(made)]
    got = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_brute_force(texts)
    assert {r.doc_id for r in got if r.component_id == 7} == {7, 60}
    assert sum(sent) < 10


def test_texts_that_differ_from_a_pivot_in_the_same_passage_are_not_compared(spark):
    """Made-up texts of a passage that the pivot lacks and 100 words of their own; two of them are near copies."""
    rng = random.Random(8)
    passage = words(rng, 100)
    made = [words(rng, 200), *([*passage, *words(rng, 100)] for _ in range(40))]
    made.append([*made[7][:110], *words(rng, 8), *made[7][118:]])
    texts = spark.createDataFrame([(i, i, " ".join(t)) for i, t in enumerate(made)], "doc_id long, text_key long, text string")
    with np.errstate(over="ignore"):
        prints = [jaccard_join.fingerprint(jaccard_join.shingle_set(" ".join(t), 4)) for t in made]
    places = spark.createDataFrame([(f, i, i) for i, f in enumerate(prints)], "print long, doc_id long, text_key long")
    met = jaccard_join._compared(spark.createDataFrame([(f, prints[0]) for f in prints[1:]], "a long, b long"), texts, places, 4, 85)
    labels = spark.createDataFrame([], "print long, component long")
    assert [{r.a, r.b} for r in jaccard_join._beside_pivots(met, labels, 85).collect()] == [{prints[7], prints[41]}]


def test_signatures_meet_for_every_similar_pair():
    rng = random.Random(1)
    for n in (7, 12, 30, 90, 400):
        for _ in range(40):
            text = words(rng, n)
            other = list(text)
            for _ in range(rng.randrange(1, 1 + n // 45 + 1)):
                other[rng.randrange(n)] = "edit"
            a, b = (jaccard_join.shingle_set(" ".join(t), 1) for t in (text, other))
            if 100 * len(set(a) & set(b)) >= 85 * len(set(a) | set(b)) and set(a) != set(b):
                assert set(jaccard_join.signatures(a, 85)) & set(jaccard_join.signatures(b, 85))


def test_repeated_passages(docs, rows, nothing):
    places = {}
    for i, t, *_ in rows:
        w = (t or "").encode().split()
        for j in range(len(w) - 49):
            places.setdefault(tuple(w[j : j + 50]), set()).add(i)
    shared = {i for found in places.values() if len(found) > 1 for i in found}
    got = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == shared
    planted = [r for r in got if 10 <= r.doc_id < 14]
    assert {(r.start, r.n_words) for r in planted} == {(80, 60)}
    assert sorted(r.doc_id for r in planted if r.repeats_earlier) == [11, 12, 13]
    left = {r.doc_id: r.text for r in repeated_passages.remove_repeats(docs).collect()}
    assert left[10] == rows[10][1] and len(left[12].split()) == 120 and 1 not in left and left[5] is None
    assert repeated_passages.repeated_passages(nothing).count() == 0


def test_passage_of_two_among_many_that_share_most_of_it(spark):
    """Made-up texts around one frame of 49 words; two far apart also share the three words after it."""
    rng = random.Random(8)
    frame, more = words(rng, 49), ["these", "three", "words"]
    texts = [(i, " ".join([*words(rng, 30), f"a{i}", *frame, *(more if i in (20, 170) else [f"b{i}"]), *words(rng, 30)])) for i in range(200)]
    got = repeated_passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(20, 31, 52, False, 170), (170, 31, 52, True, 20)]


def test_mix_reaches_targets(docs, rows, nothing):
    report, pieces = mixing.mix(docs, block_words=64)
    got = report.collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    source = {i: s for i, _, s, *_ in rows}
    taken = Counter()
    for r in got:
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[source[r.doc_id]] - r.target) <= 1 for r in got)
    total = sum(r.size for r in got)
    assert abs(sum({source[r.doc_id]: r.target for r in got}.values()) - 1.5 * total) < 1e-6 * total
    again = mixing.mix(docs.repartition(7), block_words=64)[0]
    assert report.exceptAll(again).count() == 0
    assert mixing.mix(nothing)[0].count() == 0


def test_encoding_equals_that_of_whole_texts(docs, rows, nothing):
    spec = bpe.read_tokenizer()
    encoder = bpe.Encoder(spec)
    texts = [t or "" for _, t, *_ in rows] + ["a  b \n\n c\td " * 900, "é " * 4000]
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # the second time with chunks remembered
        assert [x.tolist() for x in bpe.encode_texts([t.encode() for t in texts], encoder)] == want
    table = bpe.token_bytes(spec)
    assert [bpe.decode_ids(x, table) for x in want] == texts
    assert {r.doc_id: r.n_tokens for r in encoded_documents(docs, spec).collect()} == {i: len(x) for i, x in enumerate(want[: len(rows)])}
    assert encoded_documents(nothing, spec).count() == 0


def test_packed_ids_round_trip(spark, docs, rows, tmp_path):
    for bits in (1, 5, 8, 13, 17, 32):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 999, dtype=np.uint64).astype(np.uint32)
        packed = packed_tokens.pack(ids, bits)
        assert len(packed) == (999 * bits + 7) // 8
        assert (packed_tokens.unpack(packed, bits, 123, 456) == ids[123:579]).all()
    spec = bpe.read_tokenizer()
    packed_tokens.write_packed(docs, f"{tmp_path}/packed", spec)
    blocks = packed_tokens.read_packed(spark.read.parquet(f"{tmp_path}/packed"))
    got = sorted(blocks.mapInArrow(packed_tokens.document_ids, "doc_id long, start long, ids array<int>").collect())
    tokenizer, start = bpe.Encoder(spec).tokenizer, 0
    for r, (i, text, *_) in zip(got, rows, strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, r.ids) == (i, start, want)
        start += len(want)


def test_columns_with_names_of_intermediate_results(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, f"a b {text}", "s", "x", "y", "z"), (2, f"{text} c d", "s", "x", "y", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, host_rejected string, spans string, slot string")
    for out in (quality_rules.judge_documents(docs), repeated_passages.remove_repeats(docs), mixing.mixed_documents(docs)):
        assert {(r.host_rejected, r.spans, r.slot) for r in out.collect()} == {("x", "y", "z")}
