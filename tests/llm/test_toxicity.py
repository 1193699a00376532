"""Toxic passages: segments against a brute-force definition, and accuracy on held-out texts."""

import random

from annalist.llm.toxicity import ToxicityModel, fit_toxicity, maximal_segments, score_toxicity

WORDS = [f"{a}{b}{c}" for a in ("ba", "do", "mi", "ru") for b in ("lan", "ter", "gos") for c in ("", "es", "um", "ik")]


def by_definition(scores):
    """Repeatedly the best segment (shortest, then first), then what lies left and right of it."""
    spans = [(sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not spans or max(spans)[0] <= 0:
        return []
    best, _, _, a, b = max(spans)
    return (by_definition(scores[:a]) + [(a, b, best)]
            + [(b + c, b + d, s) for c, d, s in by_definition(scores[b:])])


def test_maximal_segments():
    rng = random.Random(1)
    for _ in range(400):
        scores = [rng.choice([-5, -3, -2, -1, 1, 2, 3, 4]) + rng.random() / 100 for _ in range(rng.randint(0, 14))]
        found, wanted = maximal_segments(scores), by_definition(scores)
        assert [f[:2] for f in found] == [w[:2] for w in wanted]


def texts(rng, n, first=0):
    """Texts made up for the test; the toxic ones hold two or more words that stand for insults."""
    for i in range(first, first + n):
        words, toxic = rng.choices(WORDS, k=rng.randint(5, 200)), i % 5 == 0
        for _ in range(rng.randint(2, 6) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["zapfoo", "krunk", "vilpest"]) + rng.choice(["", "", "en"]))
        yield i, " ".join(words), int(toxic)


def test_held_out_texts(spark):
    rng = random.Random(6)
    model = fit_toxicity(spark.createDataFrame(list(texts(rng, 800)), "doc_id long, text string, label int"))
    held_out = list(texts(rng, 300, 800))
    got = {r.doc_id: r for r in score_toxicity(
        spark.createDataFrame(held_out, "doc_id long, text string, score int"), model).collect()}
    right = sum((got[i].score >= 0.5) == bool(label) for i, _, label in held_out)
    assert right >= 0.97 * len(held_out)
    for i, text, _ in held_out:
        for passage in got[i].passages:
            assert any(w in text[passage.start:passage.end] for w in ("zapfoo", "krunk", "vilpest"))


def test_passages_are_places_in_the_text_itself(spark):
    """The capital İ becomes two characters in lower case."""
    text = "İİİİ fine KRUNK krunk İ end"
    row = score_toxicity(spark.createDataFrame([(1, text)], "doc_id long, text string"), ToxicityModel({"krunk": 5.0}, -0.2, 1.5)).first()
    assert [text[p.start:p.end] for p in row.passages] == ["KRUNK krunk"]


def test_odd_rows(spark):
    model = ToxicityModel({"krunk": 5.0}, -0.2, 1.5)
    rows = [(1, None), (2, ""), (3, "1 2 !"), (None, "krunk krunk"), (5, "fine words here"), (5, "fine words here")]
    got = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert [(r.doc_id, r.score >= 0.5) for r in got] == [(1, False), (2, False), (3, False), (None, True), (5, False), (5, False)]
    empty = spark.createDataFrame([], "text string, label int")
    assert fit_toxicity(empty).terms == {}
