"""Shared lines against a plain count of sites per line."""

import random
from collections import defaultdict

import pytest

from corpus_pipeline import drop_boilerplate
from annalist.llm.line_dedup import drop_shared_lines

SCHEMA = "doc_id long, text string, source string, line string, lines_removed string"


def expected(rows, min_sites):
    sites, first = defaultdict(set), {}
    for doc_id, text, source, *_ in sorted(rows):
        for i, line in enumerate((text or "").split("\n")):
            if line.strip():
                sites[line.strip()] |= {source} - {None}
                first.setdefault(line.strip(), (doc_id, i))
    out = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for i, x in enumerate(lines) if not x.strip() or len(sites[x.strip()]) < min_sites
                or first[x.strip()] == (doc_id, i)]
        out[doc_id] = (None if text is None else "\n".join(kept), len(lines) - len(kept))
    return out


def test_long_texts_and_white_space_within_lines(spark):
    """Texts of 30,000 shared lines; a tab inside a line is no space."""
    shared = "\n".join(f"line {i}" for i in range(30_000))
    rows = [(i, shared + f"\nown {i}", f"s{i}", "", "") for i in range(3)] + [(9, "a\tb\n a b\t", "s9", "", "")]
    rows += [(i, "a b", f"s{i}", "", "") for i in range(10, 13)]
    got = {r.doc_id: r for r in drop_shared_lines(spark.createDataFrame(rows, SCHEMA), min_sites=3).collect()}
    assert [got[i].lines_removed for i in range(3)] == [0, 30_000, 30_000] and got[2].text == "own 2"
    assert (got[9].text, got[10].text) == ("a\tb\n a b\t", "")


@pytest.mark.parametrize("min_sites", [3, 10, 25])
def test_matches_plain_counts(spark, min_sites):
    rng = random.Random(min_sites)
    pool = [(f"line {i}", rng.randint(1, 40)) for i in range(60)]
    rows = [(i, "\n".join(f" {t}" if rng.random() < .1 else t for t, n in pool if i % 41 < n and rng.random() < .7) + "\n\nown" + str(i),
             f"site{i % 41}", "clash", "clash") for i in range(200)]
    rows += [(900, None, "site1", "", ""), (901, "", "site2", "", ""), (902, "line 1\nline 1", None, "", "")]
    got = drop_shared_lines(spark.createDataFrame(rows, SCHEMA).repartition(4), min_sites=min_sites)
    assert got.columns == ["doc_id", "text", "source", "line", "lines_removed"]
    assert {r.doc_id: (r.text, r.lines_removed) for r in got.collect()} == expected(rows, min_sites)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, "notice\na", f"s{i}", "", "") for i in range(3)] + [(1, "notice\nb", "s9", "", "")] * 2
    got = drop_shared_lines(spark.createDataFrame(rows, SCHEMA), min_sites=3).collect()
    assert sorted(r.text for r in got) == ["a", "a", "a", "notice\nb", "notice\nb"]


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_documents_left_with_line_breaks_go(spark):
    rows = [(i, text, f"site{i}", 0) for i, text in enumerate(["shared\n\n\nlines"] * 12 + ["shared\r\n\r\nlines"] * 12)]
    rows += [(100, "shared\n\nown", "site100", 0), (101, "\n\n", "site101", 0)]
    got = drop_boilerplate(spark, spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long"), "")
    assert sorted(r.doc_id for r in got.collect()) == [0, 100, 101]
