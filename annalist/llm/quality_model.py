"""A learned quality classifier: averaged subword embeddings with a softmax on top.

Every word is the mean of the vectors of itself and its character n-grams, which are
hashed into a fixed number of buckets, and a document is the mean of its words.
Stochastic gradient descent in numpy fits vectors and output weights together.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a word that repeats the one before, or a pair of words seen before in the text.
REPEATED, PAIR_AGAIN = "\0repeated", "\0pair again"


@dataclass(frozen=True)
class QualityModel:
    """Vectors of the hashed features and the output weights of both classes."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def word_features(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of ``words``, as positions in the list and buckets.

    Every word has itself and the character n-grams (2 to 4 characters) of ``<word>``; marks
    of repetition have themselves alone.
    """
    marked = ["" if word[0] == "\0" else f"<{word}>" for word in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(words)), [len(m) for m in marked])
    owners = [np.arange(len(words))]
    found = [np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) % buckets for w in words], np.int64)]
    grams = codes
    for n in range(2, 5):
        grams = grams[:-1] * np.uint32(16777619) ^ codes[n - 1:]
        inside = owner[:len(grams)] == owner[n - 1:]
        owners.append(owner[:len(grams)][inside])
        found.append((grams[inside] * np.uint32(2654435761) >> np.uint32(8)).astype(np.int64) % buckets)
    return np.concatenate(owners), np.concatenate(found)


def text_words(text: str) -> list[str]:
    """The words of a text and a mark for each repetition of a word or of a pair of words."""
    words = text.split()
    pairs = list(zip(words, words[1:]))
    again = len(pairs) - len(set(pairs))
    return words + [REPEATED] * sum(a == b for a, b in pairs) + [PAIR_AGAIN] * again


def _train(texts: list[str], labels: np.ndarray, buckets: int, size: int, epochs: int,
           rate: float, batch: int, seed: int) -> QualityModel:
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (buckets, size)).astype(np.float32)
    weights, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    numbers: dict[str, int] = {}
    documents = []
    for text in texts:
        ids, counts = np.unique([numbers.setdefault(w, len(numbers)) for w in text_words(text)], return_counts=True)
        documents.append((ids.astype(np.int64), (counts / counts.sum()).astype(np.float32)))
    owners, found = word_features(list(numbers), buckets)
    features = np.split(found[np.argsort(owners, kind="stable")], np.cumsum(np.bincount(owners))[:-1])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(documents))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            words = np.concatenate([documents[i][0] for i in chosen])
            share = np.concatenate([documents[i][1] for i in chosen])
            own = [features[w] for w in words]
            sizes = np.array([len(f) for f in own])
            flat = np.concatenate(own)
            # The share of each feature in its document: that of the word, spread over its features.
            part = np.repeat(share / sizes, sizes)
            row = np.repeat(np.repeat(np.arange(len(chosen)), [len(documents[i][0]) for i in chosen]), sizes)
            means = np.stack([np.bincount(row, vectors[flat, d] * part, len(chosen)) for d in range(size)], 1)
            logits = means @ weights + bias
            wrong = np.exp(logits - logits.max(1, keepdims=True))
            wrong = wrong / wrong.sum(1, keepdims=True) - np.eye(2)[labels[chosen]]
            pull = wrong @ weights.T
            for d in range(size):
                vectors[:, d] -= step * np.bincount(flat, pull[row, d] * part, buckets)
            weights -= (step * (means.T @ wrong) / len(chosen)).astype(np.float32)
            bias -= (step * wrong.mean(0)).astype(np.float32)
    return QualityModel(vectors, weights, bias)


def fit_quality(examples: DataFrame, *, max_examples: int = 2_000, buckets: int = 1 << 16,
                size: int = 8, epochs: int = 5, rate: float = 5.0, batch: int = 32, seed: int = 7) -> QualityModel:
    """Fit the classifier on ``examples`` (``text, label``; label 1 is good), in one executor task.

    ``max_examples`` bounds what this task holds; further examples, in the order of a
    hash of their text, are left out.  Copies of a text with the same label count once.
    NULLs and texts without a word are skipped.
    Without examples of both classes the model gives every text the same score.
    """
    used = (examples.select("text", F.col("label").cast("int").alias("label")).dropna()
            .filter(F.trim("text") != "").distinct().orderBy(F.xxhash64("text")).limit(max_examples))

    def train(batches):
        frame = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches])
        texts = [(t, y) for t, y in zip(frame["text"], frame["label"]) if t.split()]
        model = _train([t for t, _ in texts], np.array([y for _, y in texts], np.int64),
                       buckets, size, epochs, rate, batch, seed)
        yield pd.DataFrame({"vectors": [model.vectors.astype("<f4").tobytes()],
                            "output": [np.vstack([model.weights, model.bias]).astype("<f4").tobytes()]})

    row = used.coalesce(1).mapInPandas(train, "vectors binary, output binary").first()
    if row is None:  # Without any example, Spark may run no task.
        return _train([], np.array([], np.int64), buckets, size, epochs, rate, batch, seed)
    output = np.frombuffer(row["output"], "<f4").reshape(size + 1, 2)
    return QualityModel(np.frombuffer(row["vectors"], "<f4").reshape(buckets, size), output[:-1], output[-1])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``): the chance of good quality.

    Whole texts are scored.  Empty and NULL texts, and those of white space only, score
    0.  Repeated rows score alike; an empty table gives an empty result.
    """
    # The output is linear in the vectors, so a word adds one number to its document.
    buckets = len(model.vectors)
    margin = (model.vectors @ (model.weights[:, 1] - model.weights[:, 0])).astype(np.float64)
    shared = docs.sparkSession.sparkContext.broadcast((margin, float(model.bias[1] - model.bias[0])))

    def score(batches):
        values, bias = shared.value
        known: dict[str, float] = {}

        def learn(words: set[str]) -> None:
            if len(known) > 500_000:
                known.clear()
            new = list(words.difference(known))
            if new:
                owners, found = word_features(new, buckets)
                means = np.bincount(owners, values[found]) / np.bincount(owners)
                known.update(zip(new, means.tolist()))

        def judge(words: list[str]) -> float:
            if not words:
                return 0.0
            mean = sum(map(known.__getitem__, words)) / len(words)
            return 1 / (1 + math.exp(-min(max(mean + bias, -50), 50)))

        for batch in batches:
            scores = []
            for at in range(0, len(batch), 200):
                words = [text_words(t) for t in batch["text"].iloc[at:at + 200]]
                learn(set().union(*words))
                scores += map(judge, words)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(score, "doc_id long, score double")
