"""Personal data in texts. All addresses and numbers here are made up for the test."""

import random
import re

import pytest

from fareflow.llm import personal_data as pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def card(rng):
    """Sixteen random digits with a right check digit."""
    body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(body + c for c in "0123456789" if pii.passes_luhn(body + c))


def plain(text):
    """The patterns as they are written, each match checked afterwards."""
    out = []
    for kind, (name, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            n = sum(c in "0123456789" for c in m[0])
            fits = {"email": True, "ip": name == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 12 <= n <= 19 and pii.passes_luhn(re.sub(r"\D", "", m[0], flags=re.A)), "phone": 9 <= n <= 15}
            if fits[name]:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_patterns_equal_their_plain_form():
    rng = random.Random(1)
    pieces = ["a", "B.", "@", "@", ".", "-", "+", " ", " ", "(", ")", "1", "25", "300", "4111111111111111", "é", "_", "%", "\n", "x@y.z", "1.2.3.4", "+1 (555) 010-7788", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(25)))
        assert pii.pattern_spans(text)[0] == plain(text), text


@pytest.fixture(scope="module")
def planted():
    """Invented texts with numbers and addresses among other tokens, each with the personal data put into it."""
    rng = random.Random(7)

    def token():
        number = str(rng.randrange(10**12, 10**13)) + "000"
        return rng.choice(["lorem", "ipsum", "dolor,", "sit", str(rng.randrange(3000)), f"v{rng.randrange(9)}.{rng.randrange(9)}", f"{rng.getrandbits(64):x}", number if not pii.passes_luhn(number) else "amet"])

    def personal():
        return rng.choice([f"user.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com", ".".join(str(rng.randrange(256)) for _ in range(4)), card(rng), f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"])

    out = []
    for _ in range(300):
        pieces = [(True, personal()) if rng.random() < 0.1 else (False, token()) for _ in range(60)]
        out.append((" ".join(p for _, p in pieces), {p for mine, p in pieces if mine}))
    return out


@pytest.fixture(scope="module")
def docs(spark, planted):
    return spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(planted)], "doc_id long, text string, spans string")


@pytest.fixture(scope="module")
def field(docs):
    return pii.train_on(docs)


def found(spark, field, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.added) for s in r.spans] for r in pii.personal_data(table, field).collect()}


def test_field_adds_what_patterns_miss(spark, field):
    rng = random.Random(9)
    one, two = card(rng), card(rng)
    texts = [
        f"paid with {one} {two} today",
        "call +1 (310) 555-4510 now " + "or else " * 500 + "just 310-555-4510 instead",
        None,
        "",
        "no numbers at all",
        "x" * 70_000 + " 1" + "1" * 70_000 + "@",
    ]
    got = found(spark, field, texts)
    assert got[0] == [("card", one, True), ("card", two, True)]
    assert got[1] == [("phone", "+1 (310) 555-4510", False), ("phone", "310-555-4510", True)]
    assert [got[i] for i in (2, 3, 4, 5)] == [[]] * 4


def test_field_leaves_other_numbers_alone(spark, field, planted):
    clean = ["in 2019 we sold 1200 units, 35% more", "release v3.4 of 2020-01-15, build 88213, order 1234567890127", 'token = "3f9ab2c41d7788e0a1"']
    assert found(spark, field, clean) == {0: [], 1: [], 2: []}
    spans = found(spark, field, [t for t, _ in planted])
    added = [text in planted[i][1] for i, each in spans.items() for _, text, more in each if more]
    assert len(added) > 100 and sum(added) > 0.95 * len(added)
    caught = [text in {t for _, t, _ in spans[i]} for i, (_, texts) in enumerate(planted) for text in texts]
    assert sum(caught) > 0.9 * len(caught)


def test_no_documents(docs):
    nothing = docs.limit(0)
    assert pii.personal_data(nothing, pii.train_on(nothing)).count() == 0
