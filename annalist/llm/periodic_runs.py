"""Runs of text that repeats itself, such as looped boilerplate or stuck generators.

Periods are searched octave by octave.  The longer the periods, the longer the tiles a
text is cut into, with overlaps, and every tile is searched on its own; so the work on a
very long text spreads over tasks.  In a tile, boundaries are set so close that every run
of the octave contains one.  Z-functions to both sides of a boundary tell how far each
period holds there.  The pieces found are then brought together by document and period,
and those that touch are stitched to whole runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annalist.llm.common import row_key, stored

#: A run has at least this many words and repeats its period at least this often.
LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Words of the shortest tiles; a tile is searched for periods up to an eighth of it.
TILE = 8192
#: Boundaries of short periods lie this far apart, and runs agree in half as many words beside one.
LEAST_GAP = 16
RUNS = "array<struct<start: long, period: long, length: long>>"


def z_function(words: list[int], upto: int) -> list[int]:
    """For each position below ``upto`` how many words from there on repeat the beginning."""
    n, left, right = len(words), 0, 0
    z = [0] * min(upto, n)
    for i in range(1, len(z)):
        k = min(right - i, z[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and words[k] == words[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


def _prime_factors(n: int) -> list[int]:
    found, d = [], 2
    while d * d <= n:
        if n % d == 0:
            found.append(d)
            while n % d == 0:
                n //= d
        d += 1
    return found + [n] * (n > 1)


def eight_grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``LEAST_GAP / 2`` words from each position on."""
    size = LEAST_GAP // 2
    mixed = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i:i + len(mixed)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _candidates(grams: np.ndarray, low: int, top: int, gap: int):
    """Boundaries ``gap`` words apart, each with the periods that may hold there.

    A run holds half a gap to one side of a boundary at least, so words there equal those a
    period later.
    """
    windows = np.lib.stride_tricks.sliding_window_view(np.append(grams, np.zeros(top, np.uint64)), top - low)
    found = []
    for shift in (0, LEAST_GAP // 2):
        first = gap - shift if shift else 0
        own = grams[first::gap]
        row, period = np.nonzero(windows[first + low::gap][:len(own)] == own[:, None])
        if len(row):
            found.append((first + shift + row * gap) * top + period + low)
    if found:
        boundaries, periods = np.divmod(np.unique(np.concatenate(found)), top)
        cuts = [0, *(np.flatnonzero(np.diff(boundaries)) + 1).tolist(), len(periods)]
        for a, b in zip(cuts, cuts[1:]):
            yield int(boundaries[a]), periods[a:b].tolist()


def tile_runs(codes: np.ndarray, low: int, high: int) -> list[tuple[int, int, int]]:
    """Stretches of a tile in which words ``period`` apart are equal: ``period, start, end``.

    ``end`` is that of the earlier words.  Covers periods from ``low`` to ``high``
    (excluded), each only where nothing shorter explains it.
    """
    grams = eight_grams(codes)
    found: dict[int, list[list[int]]] = {}
    factors: dict[int, list[int]] = {}
    while low < high:
        top, gap = min(2 * low, high), max(2 * low, LEAST_GAP)
        for at, periods in _candidates(grams, low, top, gap):
            after, before = codes[at:at + gap + top].tolist(), codes[max(at - gap, 0):at][::-1].tolist()
            onward = z_function(after, top)
            # The words before the boundary, then those before every later place, all backwards.
            reach = codes[max(at - gap, 0):at + top][::-1].tolist()
            back = z_function([*before, -1, *reach], len(before) + 1 + top)
            for period in periods:
                if period >= len(onward):
                    continue
                right, left = min(onward[period], gap), back[len(reach) + 1 - period]
                if right + left < gap:
                    continue
                if period not in factors:
                    factors[period] = [period // f for f in _prime_factors(period)]
                if any(onward[p] >= period - p for p in factors[period]):
                    continue
                pieces = found.setdefault(period, [])
                if pieces and pieces[-1][1] >= at - left:
                    pieces[-1][1] = max(pieces[-1][1], at + right)
                else:
                    pieces.append([at - left, at + right])
        low = top
    return [(period, start, end) for period, pieces in found.items() for start, end in pieces]


def cut_tiles(words: int) -> list[tuple[int, int, int, int]]:
    """The tiles of a text: ``start, end, low, high``, to be searched for periods in ``low..high-1``."""
    tiles, low, size = [], 1, TILE
    longest = words // LEAST_REPEATS
    while low <= longest:
        if words <= size:
            return [*tiles, (0, words, low, longest + 1)]
        high = size // 8
        # Two neighbours both see a whole gap between boundaries, and the period after it.
        tiles += [(max(start - high, 0), min(start + size + 2 * high, words), low, high) for start in range(0, words, size)]
        low, size = high, 2 * size
    return tiles


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``row_key, runs`` of the texts of ``docs`` (``doc_id, text``) that hold a run.

    A run is a stretch of words with smallest period ``period`` that is at least
    ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods long and can't be extended.  Words
    are cut at ASCII white space.  ``runs`` lists ``start`` (a word number from 0),
    ``period`` and ``length`` in that order.  Rows that repeat id and text share an entry.
    """
    def tiles(batches):
        for batch in batches:
            rows = []
            for key, text in zip(batch["row_key"], batch["text"]):
                # On bytes, split() cuts at ASCII white space only.
                words = text.encode("utf-8", "surrogatepass").split()
                if len(words) < LEAST_WORDS:
                    continue
                numbers = {word: n for n, word in enumerate(dict.fromkeys(words))}
                codes = np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))
                for start, end, low, high in cut_tiles(len(words)):
                    grams = np.sort(eight_grams(codes[start:end]))
                    # Without a repeated stretch there is no run to look for.
                    if (grams[1:] == grams[:-1]).any():
                        rows.append((key, start, low, high, codes[start:end].astype("<u4").tobytes()))
            yield pd.DataFrame(rows, columns=["row_key", "offset", "low", "high", "codes"])

    def search(batches):
        for batch in batches:
            rows = [(key, period, offset + start, offset + end)
                    for key, offset, low, high, codes in batch.itertuples(index=False)
                    for period, start, end in tile_runs(np.frombuffer(codes, "<u4"), low, high)]
            yield pd.DataFrame(rows, columns=["row_key", "period", "start", "end"])

    texts = docs.select(row_key("doc_id", "text").alias("row_key"), "text").filter(F.col("text").isNotNull())
    pieces = (texts.mapInPandas(tiles, "row_key string, offset long, low long, high long, codes binary")
              .repartition("row_key", "offset", "low")
              .mapInPandas(search, "row_key string, period long, start long, end long"))

    # Pieces that touch belong together: a new run begins beyond all earlier ends.
    earlier = Window.partitionBy("row_key", "period").orderBy("start", "end")
    begins = F.col("start") > F.coalesce(F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    runs = (pieces.withColumn("begins", begins.cast("int")).withColumn("nth", F.sum("begins").over(earlier))
            .groupBy("row_key", "period", "nth").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .withColumn("length", F.col("end") - F.col("start") + F.col("period"))
            .filter(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_REPEATS * F.col("period"))))
    return stored(runs.groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")), "periodic-runs")


@F.pandas_udf(T.StringType())
def _collapse(texts: pd.Series, runs: pd.Series) -> pd.Series:
    def collapse(text, found):
        words = (text or "").encode("utf-8", "surrogatepass").split()
        if found is not None and len(found):
            dropped = np.zeros(len(words) + 1, np.int64)
            for run in found:
                dropped[run["start"] + run["period"]] += 1
                dropped[run["start"] + run["length"]] -= 1
            words = [word for word, over in zip(words, np.cumsum(dropped)) if not over]
        return b" ".join(words).decode("utf-8", "surrogatepass")

    return pd.Series([collapse(t, r) for t, r in zip(texts, runs)], dtype=object)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) with its runs, see :func:`periodic_runs`, and without their repeats.

    Returns ``doc_id, runs, collapsed``.  ``collapsed`` holds the words that no run contains
    after its first period, joined by single spaces.  NULL and empty texts have no run and
    collapse to an empty one; repeated rows stay and are treated alike.
    """
    runs = periodic_runs(docs).withColumnRenamed("row_key", "run_key")
    rows = docs.select("doc_id", "text", row_key("doc_id", "text").alias("row_key"))
    return rows.join(runs, F.col("row_key") == F.col("run_key"), "left").select(
        "doc_id", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), _collapse("text", "runs").alias("collapsed"))
