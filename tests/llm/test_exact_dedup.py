"""Exact deduplication against a plain grouping by normalised text."""

import hashlib
import random
from collections import defaultdict

import pytest

from annalist.llm.components import connected_components
from annalist.llm.exact_dedup import group_copies

SCHEMA = "doc_id long, text string, name string, row string"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((doc_id, text or ""))
    out = {}
    for text, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0]))[0]
        digest = hashlib.sha256(text.encode()).hexdigest()
        out |= {d: (keep, len(members), d == keep, digest) for d, _ in members}
    return out


@pytest.mark.parametrize("block_chars", [1, 3, 4096])
def test_groups_match_plain_grouping(spark, block_chars):
    rng = random.Random(5)
    texts = ["", None, " \n", "ab", "a b", "abab", "ababab", "abababa", "é ß", "éß", "x" * 50, "x" * 51, " "]
    texts += ["".join(rng.choice("ab ") for _ in range(rng.randint(0, 9))) for _ in range(150)]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    got = group_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), block_chars=block_chars).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows)
    assert len(got) == len(rows)


def test_repeated_rows_keep_exactly_one(spark):
    rows = [(1, "same", "", "")] * 3 + [(None, "same", "", ""), (None, "other", "", "")]
    got = group_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 1, True), (1, 4, False), (1, 4, False), (1, 4, False), (1, 4, True)]


def test_empty_table(spark):
    assert group_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_random_links(spark):
    rng = random.Random(2)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(i, i + 1) for i in range(300, 340)]
    parent = {n: n for pair in links for n in pair}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: root(n) for n in linked}
