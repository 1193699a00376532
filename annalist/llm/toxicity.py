"""Toxic passages as maximum-scoring segments of word log-odds.

Words, and word beginnings for words never seen before, get the log-odds of toxic against
clean documents under a Dirichlet prior.  All other words count a little against toxicity.
One linear scan then finds every maximal segment of a text, and extreme-value statistics
tell how many segments as strong a clean text of that length would hold by chance.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalist.llm.common import stored

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (5, 4)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of toxic terms, the score of any other word, and the decay of chance segments."""

    terms: dict[str, float]
    other: float
    decay: float


def word_terms(word: str) -> list[str]:
    """The terms that can stand for a word, most specific first; beginnings end in ``*``."""
    return [word, *[word[:n] + "*" for n in BEGINNINGS if len(word) > n]]


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` of a sequence, in linear time.

    A maximal segment has a positive sum and cannot be lengthened or joined with another
    one to a higher sum.  ``before`` links each candidate to the last earlier one that
    starts from a lower running total, so that no candidate is looked at again and again.
    """
    found: list[tuple[float, float, int, int]] = []
    before: list[int] = []
    total = 0.0
    for i, score in enumerate(scores):
        low, total = total, total + score
        if score <= 0:
            continue
        start, high = i, total
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = before[j]
            if j < 0 or found[j][1] >= high:
                found.append((low, high, start, i + 1))
                before.append(j)
                break
            low, start = found[j][0], found[j][2]
            del found[j:], before[j:]
    return [(start, end, high - low) for low, high, start, end in found]


def _decay(hits: list[tuple[float, float]], other: float) -> float:
    """The positive root of ``E[exp(decay * score)] = 1`` over the words of clean texts."""
    rest = 1 - sum(p for _, p in hits)
    excess = lambda x: sum(p * math.exp(x * s) for s, p in hits) + rest * math.exp(x * other) - 1
    low, high = 0.0, 1e-3
    while excess(high) < 0:
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def joint_chance(segments: list[float], length: int, decay: float) -> tuple[float, float]:
    """How surprising the strongest segments of a text of ``length`` words are together.

    A clean text holds ``length * exp(-decay * score)`` segments of at least ``score``.
    Chance segments are independent, so ``k`` of them come together with the product of
    their expectations over ``k!``.  Returns the weakest score of the most surprising
    set, and its expectation; without a segment that is ``length``.
    """
    weakest, least, joint = math.inf, math.log(length), 0.0
    for k, score in enumerate(sorted(segments, reverse=True), 1):
        joint += math.log(length / k) - decay * score
        if joint < least:
            weakest, least = score, joint
    return weakest, math.exp(max(least, -690.0))


def fit_toxicity(examples: DataFrame, *, prior: float = 0.1, min_z: float = 3.0,
                 other: float = -0.2) -> ToxicityModel:
    """Learn the terms of toxic texts from ``examples`` (``text, label``; label 1 is toxic).

    A term counts once per text, and near copies count as one text.  Its prior is ``prior`` times its frequency in all
    examples.  Terms whose log-odds are at least ``min_z`` standard deviations above 0
    are kept; the driver and every task hold them all, so ``examples`` should be a bounded
    sample.  Without any such term, as on an empty table, every text scores near 0.
    """
    def count(batches):
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                terms = {t for word in set(WORD.findall(text)) for t in word_terms(word.lower())}
                (toxic if label == 1 else clean).update(terms)
            yield pd.DataFrame([(t, toxic[t], clean[t]) for t in toxic.keys() | clean.keys()],
                               columns=["term", "toxic", "clean"])

    used = examples.select("text", F.col("label").cast("int").alias("label")).dropna()
    # Near copies share the least hash of their three-word runs; one of them counts.
    runs = F.transform(F.array(F.split(F.lower("text"), " ")), lambda words: F.array_min(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, 3)))))[0]
    distinct = used.withColumn("run", runs).dropDuplicates(["label", "run"]).select("text", "label")
    counts = (distinct.mapInPandas(count, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").cast("double").alias("toxic"), F.sum("clean").cast("double").alias("clean")))
    counts = stored(counts, "toxic-terms")
    all_toxic, all_clean = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0.0)), F.coalesce(F.sum("clean"), F.lit(0.0))).first()
    mass = prior * (all_toxic + all_clean)
    weight = prior * (F.col("toxic") + F.col("clean"))
    odds = lambda n, whole: F.log((n + weight) / (whole + mass - n - weight))
    scored = (counts.filter("toxic > 0")
              .withColumn("score", odds(F.col("toxic"), all_toxic) - odds(F.col("clean"), all_clean))
              .withColumn("z", F.col("score") / F.sqrt(1 / (F.col("toxic") + weight) + 1 / (F.col("clean") + weight)))
              .withColumn("chance", (F.col("clean") + weight) / (all_clean + mass))
              .filter((F.col("z") >= min_z) & (F.col("score") > -other)))
    kept = scored.collect()
    if not kept:
        return ToxicityModel({}, other, 1.0)
    terms = {r["term"]: r["score"] for r in kept}
    # A beginning that is kept already counts the words that start with it.
    broadest = [r for r in kept if not any(t in terms for t in word_terms(r["term"].rstrip("*"))[1:] if t != r["term"])]
    return ToxicityModel(terms, other, _decay([(r["score"], r["chance"]) for r in broadest], other))


def toxicity(model: ToxicityModel, *, level: float = 0.05):
    """A column function: the text's ``score`` and toxic ``passages``, as a struct.

    ``score`` is ``level / (level + expectation)``, where the expectation is how many equally
    surprising sets of passages a clean text of that length would hold.  So 0.5 or more
    means that a clean text has ``level`` of them at most; then ``passages`` lists the set
    as ``start, end`` (character positions) and ``score``.  Texts without letters, empty
    and NULL ones score 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start: int, end: int, score: double>>")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms, other, decay = shared.value.terms, shared.value.other, shared.value.decay
        known: dict[str, float] = {}

        def learn(word: str) -> float:
            if len(known) > 500_000:
                known.clear()
            known[word] = value = next((terms[t] for t in word_terms(word.lower()) if t in terms), other)
            return value

        def judge(text: str | None) -> tuple[float, list[dict]]:
            scores = [known.get(w) or learn(w) for w in WORD.findall(text or "")]
            if not scores:
                return 0.0, []
            found = maximal_segments(scores) if max(scores) > 0 else []
            weakest, expected = joint_chance([s for _, _, s in found], len(scores), decay)
            spans = [m.span() for m in WORD.finditer(text)] if expected <= level else []
            return level / (level + expected), [{"start": spans[a][0], "end": spans[b - 1][1], "score": s}
                                                for a, b, s in found if spans and s >= weakest]

        for batch in texts:
            yield pd.DataFrame([judge(t) for t in batch], columns=["score", "passages"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, passages`` of every row of ``docs`` (``doc_id, text``), see :func:`toxicity`.

    Repeated rows score alike; an empty table gives an empty result.
    """
    return docs.select("doc_id", toxicity(model)("text").alias("found")).select("doc_id", "found.*")
