"""Hash trees against a plain recursive build."""

import hashlib
from collections import defaultdict

import pytest

from annalist.llm.merkle import build_manifest, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, run string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _climb(digests):
    """The digest above all, and for each of ``digests`` its siblings from left to right, level by level."""
    proofs, above = [""] * len(digests), [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 16, len(digests))) for i in range(0, len(digests), 16)]
        for run in runs:
            for i in run:
                for leaf in above[i]:
                    proofs[leaf] += "".join(digests[j] for j in run if j != i)
        above = [[leaf for i in run for leaf in above[i]] for run in runs]
        digests = [_hash(*[digests[i] for i in run]) for run in runs]
    return digests[0], proofs


def expected(rows):
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0], _leaf(r))):
        trees[row[1]].append(row)
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    climbed = [_climb([_leaf(r) for r in trees[s]]) for s in sources]
    root, tops = _climb([c[0] for c in climbed])
    return {row[0]: (_leaf(row), subroot, root, _hash(proof + top))
            for source, (subroot, proofs), top in zip(sources, climbed, tops) for row, proof in zip(trees[source], proofs)}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "b": 1}, {"a": 16, None: 17, "é": 1, "z": 300},
                                   {"hot": 4500, **{f"s{i}": 2 for i in range(20)}}])
def test_tree_matches_a_recursive_build(spark, sizes):
    rows = [(i * 3, source, None if i % 5 else "de", i if i % 3 else None, None if i % 7 == 1 else f"Wort é {i}" * (i % 4), "clash", "clash")
            for start, (source, n) in enumerate(sizes.items()) for i in range(start * 10_000, start * 10_000 + n)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = verify_documents(docs, build_manifest(docs)).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in got} == expected(rows) and len(got) == len(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_missing_and_unknown_documents_are_found(spark):
    rows = [(i, f"s{i % 3}", "en", 1, f"Text {i}", "", "") for i in range(100)]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    now = [r if r[0] != 40 else (*r[:4], "text 40", "", "") for r in rows[:99]] + [(500, "s1", "en", 1, "new", "", "")]
    got = {r.doc_id: r for r in verify_documents(spark.createDataFrame(now, SCHEMA), manifest).collect()}
    assert {i for i, r in got.items() if not r.verified} == {40, 99, 500}
    assert got[40].folded_root != got[40].root and got[99].folded_root is None and got[500].leaf is None


def test_repeated_and_missing_ids(spark):
    rows = [(1, None, None, None, None, "", "")] * 3 + [(None, "a", "en", 1, "x", "", "")] * 2 + [(1, "a", "en", 1, "y", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = verify_documents(docs, build_manifest(docs)).collect()
    assert len(got) == 6 and all(r.verified for r in got)


def test_empty_tables(spark):
    empty, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a", "en", 1, "x", "", "")], SCHEMA)
    assert build_manifest(empty) is None and verify_documents(empty, None).collect() == []
    assert [r.verified for r in verify_documents(one, None).collect()] == [False]
    assert [(r.doc_id, r.verified) for r in verify_documents(empty, build_manifest(one)).collect()] == [(1, False)]
