"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte n-grams, weighted by TF-IDF and scaled to length 1.
The examples of each language are clustered, so that, say, its titles and its prose
get centroids of their own.  A text belongs to the language of the centroid with the
highest cosine, and counts as rejected when it lies farther from it than almost all examples.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalist.llm.common import hash_sample, stored

LETTER = re.compile(r"[^\W\d_]")
#: Keeps ASCII letters and all bytes of other scripts; the rest becomes a space.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
ROWS = 256


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, and per centroid its vector, language and least usual cosine."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radius: np.ndarray


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; numerals such as ½ or Ⅷ are none."""
    return any(found[0].isalpha() for found in LETTER.finditer(text))


def gram_counts(texts: list[str], size: int) -> np.ndarray:
    """Counts of the byte n-grams (2 to 4 bytes) of each text in ``size`` hash buckets."""
    counts = np.zeros((len(texts), size), np.float32)
    for row, text in enumerate(texts):
        letters = f" {text.lower()} ".encode("utf-8", "replace").translate(_LETTERS)
        codes = np.frombuffer(b" ".join(letters.split()).join([b" ", b" "]), np.uint8).astype(np.uint32)
        grams = codes
        for n in range(1, 4):
            grams = grams[:-1] * np.uint32(257) + codes[n:]
            if len(grams):
                hashed = (grams * np.uint32(2654435761)) >> np.uint32(8)
                counts[row] += np.bincount(hashed % np.uint32(size), minlength=size)
    return counts


def _vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(gram_counts(texts, len(idf))) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _blocks(items: list[str]):
    return (items[i:i + ROWS] for i in range(0, len(items), ROWS))


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length 1 and the cosine that 99 of 100 members of each reach."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(clusters, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[nearest == k].sum(0) if (nearest == k).any() else c
                         for k, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosine = vectors @ centroids.T
    nearest = cosine.argmax(1)
    return centroids, np.array([np.quantile(cosine[nearest == k, k], 0.01) if (nearest == k).any() else 1.0
                                for k in range(len(centroids))])


def fit_languages(examples: DataFrame, *, per_language: int = 2_000, clusters: int = 4,
                  size: int = 4096) -> LanguageModel:
    """Fit centroids on ``examples`` (``text, lang``), about ``per_language`` of each language.

    Texts without a letter and rows with a NULL are skipped.  ``lang`` is a short list of
    codes; every code with an example is learned.
    """
    used = examples.select("text", "lang").dropna().filter(F.col("text").rlike(r"\p{L}"))
    sample = stored(hash_sample(used, "text", per_language, "lang").repartition("lang"), "language-examples")

    def frequencies(batches):
        seen, rows = np.zeros(size), 0
        for batch in batches:
            for block in _blocks(list(batch["text"])):
                seen += (gram_counts(block, size) > 0).sum(0)
                rows += len(block)
        yield pd.DataFrame({"rows": [rows], "seen": [seen.tobytes()]})

    parts = sample.select("text").coalesce(8).mapInPandas(frequencies, "rows long, seen binary").collect()
    seen = sum((np.frombuffer(p["seen"]) for p in parts), np.zeros(size))
    idf = (np.log((1 + sum(p["rows"] for p in parts)) / (1 + seen)) + 0.1).astype(np.float32)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.concatenate([_vectors(b, idf) for b in _blocks(sorted(group["text"]))])
        found, radius = _cluster(vectors, clusters)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "radius": radius.astype(float),
                             "centroid": [c.astype("<f4").tobytes() for c in found]})

    rows = sample.groupBy("lang").applyInPandas(centroids, "lang string, radius double, centroid binary").collect()
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    return LanguageModel(idf, np.array([np.frombuffer(r["centroid"], "<f4") for r in rows]).reshape(-1, size),
                         [r["lang"] for r in rows], np.array([r["radius"] for r in rows]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every row of ``docs``: ``doc_id, lang_pred, score, rejected``.

    ``score`` is the cosine to the nearest centroid.  ``rejected`` marks texts that lie
    farther from it than its examples do; their nearest language is still given.  NULL
    texts and those without a letter are ``und``, with score 0, and rejected, as is
    every text when the model knows no language.  Repeated rows get the same answer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        known = shared.value
        for batch in batches:
            texts = list(batch["text"])
            lang, score = np.full(len(texts), "und", object), np.zeros(len(texts))
            rejected = np.ones(len(texts), bool)
            usable = [i for i, t in enumerate(texts) if has_letter(t)] if known.languages else []
            for at in (usable[i:i + ROWS] for i in range(0, len(usable), ROWS)):
                cosine = _vectors([texts[i] for i in at], known.idf) @ known.centroids.T
                nearest = cosine.argmax(1)
                best = cosine[np.arange(len(at)), nearest]
                lang[at] = [known.languages[k] for k in nearest]
                score[at] = np.clip(best, 0, 1)
                rejected[at] = best < known.radius[nearest]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": lang,
                                "score": score, "rejected": rejected})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(identify, "doc_id long, lang_pred string, score double, rejected boolean")
