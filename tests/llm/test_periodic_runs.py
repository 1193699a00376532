"""Periodic runs against a search of every period; all texts are made up."""

import random

import numpy as np
import pytest

from annalist.llm import periodic_runs as P
from annalist.llm.queries import repeated_stretches

SCHEMA = "doc_id long, text string, row_key string, runs string"


def every_run(words):
    """``start, period, length`` of every run, by comparing the words of each distance."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(24, 3 * period) and not any(
                        s <= start and start + length <= s + n and period % p == 0 for s, p, n in found):
                    found.append((start, period, length))
                start = i + 1
    return sorted(found)


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, p, n in runs))


def _text(rng, size):
    words = []
    while len(words) < size:
        kind, block = rng.random(), [rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 17, 40]))]
        words += block * rng.randint(3, 30) if kind < 0.4 else [rng.choice("abcdefghijklmnop") for _ in range(rng.randint(1, 40))]
        if kind > 0.9 and len(words) > 50:
            words += words[-rng.randint(10, 50):] * 3
    return words[:size]


@pytest.mark.parametrize("tile", [128, 8192])
def test_runs_match_a_full_search(monkeypatch, tile):
    monkeypatch.setattr(P, "TILE", tile)  # Short tiles make ordinary texts span many of them.
    rng = random.Random(3)
    texts = [_text(rng, rng.randint(20, 700)) for _ in range(60)] + [["x"] * 500, ["a", "b"] * 12, ["a"] * 23, ["a"] * 24, []]
    for words in texts:
        pieces = {}
        codes = np.unique(words, return_inverse=True)[1].astype(np.uint32) if words else np.zeros(0, np.uint32)
        for start, end, low, high in P.cut_tiles(len(words)):
            for period, a, b in P.tile_runs(codes[start:end], low, high):
                pieces.setdefault(period, []).append((start + a, start + b))
        runs = []
        for period, found in pieces.items():
            merged = []
            for a, b in sorted(found):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            runs += [(a, period, b - a + period) for a, b in merged if b - a + period >= max(24, 3 * period)]
        assert sorted(runs) == every_run(words)


def test_collapsed_texts(spark):
    rng = random.Random(8)
    texts = [_text(rng, rng.randint(1, 400)) for _ in range(80)]
    # Long enough for several tiles: a run across their borders, and one with a long period.
    filler = [f"w{i}" for i in range(30_000)]
    texts += [filler[:8000] + ["a", "b", "c"] * 300 + filler[8000:15_000], filler[:5000] * 4 + ["end"]]
    rows = [(i, " \t\n"[i % 3].join(t), "clash", "clash") for i, t in enumerate(texts)]
    rows += [(900, None, "", ""), (901, "", "", ""), (902, " \n", "", ""), (7, rows[7][1], "", ""), (None, "é " * 30, "", "")]
    got = P.collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows)
    expected = {i: every_run(t) for i, t in enumerate(texts[:80])} | {
        80: [(8000, 3, 900)], 81: [(0, 5000, 20_000)], 900: [], 901: [], 902: [], None: [(0, 1, 30)]}
    words = dict(enumerate(texts)) | {900: [], 901: [], 902: [], None: ["é"] * 30}
    for r in got:
        assert [tuple(run) for run in r.runs] == expected[r.doc_id]
        assert r.collapsed == collapsed(words[r.doc_id], expected[r.doc_id])


def test_strongest_run_and_empty_table(spark):
    text = " ".join(["a", "b"] * 12 + ["x"] + ["c"] * 24 + ["y"] + ["d"] * 24)
    row = repeated_stretches(spark.createDataFrame([(1, text, "", ""), (2, "no run", "", "")], SCHEMA)).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 25, 24, 1, 24_000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
    assert repeated_stretches(spark.createDataFrame([], SCHEMA)).collect() == []
