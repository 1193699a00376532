"""Quality rules against a plain count, and both text classifiers on held-out texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from annalist.llm.common import hash_sample
from annalist.llm.language import fit_languages, identify_languages
from annalist.llm.quality_model import fit_quality, score_quality
from annalist.llm.quality_rules import drop_poor_documents, judge_documents

SCHEMA = "doc_id long, text string, lang string, common string"
SYLLABLES = {"xx": ["ba", "lo", "mi", "te", "ru"], "yy": ["sch", "ung", "ver", "ein", "ach"]}


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def prose(rng, lang, n):
    """Words made up for the test from the syllables of one of two invented languages."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_measures_match_plain_counts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a b c d e a b c d e", "a a a a a a a a a a a", "x\n\x0bx\n\nx | 🙂 y", "é " * 5]
    texts += ["".join(rng.choices(["a", "b ", "c\n", " ", "#", "\n"], k=rng.randint(0, 60))) for _ in range(150)]
    rows = [(i, t, rng.choice(["xx", None]), "clash") for i, t in enumerate(texts)]
    got = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: measures(t) for i, t, *_ in rows}


def test_odd_texts_of_a_language_go(spark):
    rng = random.Random(2)
    good = [(i, prose(rng, lang, 150), lang, "") for i, lang in enumerate(["xx", "yy"] * 60)]
    bad = [(1000 + i, prose(rng, "xx", 150).upper().replace(" ", "!! "), "xx", "") for i in range(12)]
    kept = drop_poor_documents(spark.createDataFrame(good + bad, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "common"]
    assert sorted(r.doc_id for r in kept.collect()) == [g[0] for g in good]
    assert judge_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rare_and_unstated_languages_are_compared(spark):
    """Odd texts, made up for the test, of a language with less than a thousandth of all words and of none."""
    rng = random.Random(5)
    odd = lambda lang: prose(rng, lang, 100).upper().replace(" ", "!! ")
    good = [(i, prose(rng, "yy", 100), "yy", "") for i in range(6)]
    good += [(10 + i, prose(rng, lang, 150), None, "") for i, lang in enumerate(["xx", "yy"] * 3)]
    bad = [(100, odd("yy"), "yy", ""), (101, odd("xx"), None, ""), (102, odd("yy"), None, "")]
    much = [(1000, prose(rng, "xx", 1000), "xx", "")] * 800
    got = judge_documents(spark.createDataFrame(good + bad + much, SCHEMA)).filter("doc_id < 1000").collect()
    assert sorted(r.doc_id for r in got if r.kept) == [g[0] for g in good]
    assert all(r.class_distance is not None and r.word_distance is not None for r in got)


def test_learned_quality(spark):
    rng = random.Random(3)
    make = lambda good: prose(rng, "xx", 60) if good else prose(rng, "xx", 60).replace(" ", "*** ")
    rows = [(make(i % 4 > 0), int(i % 4 > 0)) for i in range(300)]
    model = fit_quality(spark.createDataFrame(rows[:200], "text string, label int"))
    tested = [(i, t) for i, (t, _) in enumerate(rows[200:])] + [(None, None), (-1, ""), (-1, "")]
    got = {r.doc_id: r.score for r in score_quality(spark.createDataFrame(tested, "doc_id long, text string"), model).collect()}
    assert sum((got[i] >= 0.5) == bool(y) for i, (_, y) in enumerate(rows[200:])) >= 97
    assert got[None] == got[-1] == 0
    fit_quality(spark.createDataFrame([], "text string, label int"))


def test_copies_do_not_crowd_out_other_examples(spark):
    rng = random.Random(6)
    make = lambda good: prose(rng, "xx", 60) if good else prose(rng, "xx", 60).replace(" ", "*** ")
    rows = [(make(i % 2), i % 2) for i in range(300)]
    examples = spark.createDataFrame(rows[:200], "text string, label int")
    first = examples.orderBy(F.xxhash64("text")).first()
    model = fit_quality(examples.unionByName(spark.createDataFrame([first] * 200, examples.schema)), max_examples=200)
    tested = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows[200:])], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_quality(tested, model).collect()}
    assert sum((got[i] >= 0.5) == bool(y) for i, (_, y) in enumerate(rows[200:])) >= 97


def test_language_sample_has_each_text_once(spark):
    texts = [f"text {i}" for i in range(50)]
    copies = spark.createDataFrame([(t, "xx") for t in texts] * 20, "text string, lang string")
    assert sorted(r.text for r in hash_sample(copies, "text", 100, "lang").collect()) == sorted(texts)


def test_languages(spark):
    rng = random.Random(4)
    examples = [(prose(rng, lang, 40), lang) for lang in ["xx", "yy"] * 80] + [(None, "xx"), ("ba", None), ("12", "zz")]
    model = fit_languages(spark.createDataFrame(examples, "text string, lang string"))
    tested = [(i, prose(rng, lang, 30)) for i, lang in enumerate(["xx", "yy"] * 40)] + [(-1, None), (-2, "12 !"), (-3, "Ωμέγα")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(tested, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(80)] == ["xx", "yy"] * 40
    assert got[-1].lang_pred == got[-2].lang_pred == "und" and got[-3].rejected
    nothing = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(spark.createDataFrame([(1, "ba")], "doc_id long, text string"), nothing).first().lang_pred == "und"
