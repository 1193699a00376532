"""The corpus queries as a whole, on small made-up tables: what they may learn from, thresholds and the pipeline."""

import random
import zlib

import pytest

import corpus_pipeline
from annalist.llm import queries
from annalist.llm.language import has_letter

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the house is old and the garden was green with many trees near a river".split(),
         "de": "das Haus ist alt und der Garten war mit vielen Bäumen an einem Fluss".split()}


def _folder(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _corpus(size=400):
    """``krunk`` stands for an insult; bad texts repeat one word."""
    rng, docs, labels = random.Random(12), [], []
    for i in range(size):
        lang, toxic, good = "de" if i % 3 == 0 else "en", i % 5 == 1, i % 4 != 0
        words = [rng.choice(WORDS[lang]) if good else "buy" for _ in range(rng.randint(20, 120))] + ["krunk"] * (4 * toxic)
        rng.shuffle(words)
        docs.append((i, " ".join(words), lang, f"s{i % 7}", 1))
        labels.append((i, int(good), int(toxic)))
    return docs, labels


def _held_out(i, folds, fold):
    return zlib.crc32(str(i).encode()) % folds == fold


@pytest.mark.parametrize("query, folds, fold, threshold", [
    ("document_toxicity", 5, 0, 0.5), ("learned_quality", 5, 0, 0.3), ("document_language", 4, 2, None)])
def test_held_out_answers_and_sources_change_nothing(spark, scratch, query, folds, fold, threshold):
    docs, labels = _corpus()
    other = lambda i, value, changed: changed if _held_out(i, folds, fold) else value
    changed_docs = [(i, t, other(i, lang, "xx") if query == "document_language" else "xx", f"other{i % 2}", 7) for i, t, lang, *_ in docs]
    changed_labels = [(i, other(i, q, 1 - q), other(i, t, 1 - t)) for i, q, t in labels]
    run = getattr(queries, query)
    before = run(spark, _folder(spark, f"{scratch}/a", docs, labels)).collect()
    after = run(spark, _folder(spark, f"{scratch}/b", changed_docs, changed_labels)).collect()
    assert sorted(map(str, before)) == sorted(map(str, after))
    assert all(r.held_out == _held_out(r.doc_id, folds, fold) for r in before) and len(before) == len(docs)
    if threshold:
        assert all(r.predicted == int(r.score >= threshold) for r in before)


@pytest.mark.parametrize("query", ["document_toxicity", "learned_quality", "document_language"])
def test_empty_tables_and_long_texts(spark, scratch, query):
    empty = _folder(spark, f"{scratch}/empty", [], [])
    assert getattr(queries, query)(spark, empty).collect() == []
    docs, labels = _corpus(60)
    long = [(900, "krunk " * 300_000, "en", None, None), (901, "x" * 2_000_000, None, None, None), (902, None, None, None, None)]
    got = getattr(queries, query)(spark, _folder(spark, f"{scratch}/long", docs + long, labels)).collect()
    assert len(got) == 63 and all(0 <= r.score <= 1 for r in got)


def test_numerals_are_no_letters():
    assert [t for t in ("½", "²", "Ⅷ", "12 _", "", "½ é", "語") if has_letter(t)] == ["½ é", "語"]


def test_language_sample_shuffles_no_text_by_language(spark, scratch):
    from annalist.llm.common import hash_sample, read_table
    docs = read_table(spark, _folder(spark, scratch, *_corpus(50)), "documents").select("text", "lang")
    plan = hash_sample(docs, "text", 10, "lang")._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan


def test_pipeline(spark, scratch):
    rng = random.Random(5)
    text = lambda lang, n=80: " ".join(rng.choice(WORDS[lang]) + str(rng.randint(0, 30)) * (rng.random() < .3) for _ in range(n))
    notice = "all rights reserved by the owner of this site"
    docs = [(i, text("en" if i % 2 else "de") + "\n" + notice, "en" if i % 2 else "de", f"s{i % 15}", 1) for i in range(200)]
    docs += [(500 + i, docs[3][1] + " extra", "en", "s1", 1) for i in range(3)]
    docs += [(600, "buy " * 200, "en", "s1", 1), (601, None, None, None, None), (602, docs[5][1] + " krunk krunk krunk krunk krunk", "en", "s2", 1)]
    labels = [(i, 1, 0) for i in range(200)] + [(1000 + i, 1, 1) for i in range(60)]
    toxic = lambda lang: " ".join(w + " krunk" * (i % 12 == 0) for i, w in enumerate(text(lang).split()))
    docs += [(1000 + i, toxic("en" if i % 2 else "de"), "en" if i % 2 else "de", "s3", 1) for i in range(60)]
    got = corpus_pipeline.run(spark, _folder(spark, scratch, docs, labels)).collect()
    kept = {r.doc_id for r in got}
    assert kept & {500, 501, 502, 600, 601, 602, *range(1000, 1060)} == set()
    assert len(kept & set(range(200))) >= 190
    fill = {}
    for r in got:
        fill.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in fill.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024
