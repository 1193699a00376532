"""Packing of tokenized documents into sequences of a fixed length by minimum bin slack.

The largest piece that is left opens a sequence.  A subset-sum search over bit sets then
finds the combination of available lengths that fills it best, and the combination is
taken out.  Pieces of equal length are interchangeable, so the search runs over the number
of pieces of each length, at most one number per possible length however many documents
there are, and a combination is repeated while its lengths last.  Spark then deals the
pieces out to the planned places.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annalist.llm.common import stored
from annalist.llm.token_cache import byte_level_ids

BUCKETS = 256


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The lengths, with their multiplicities, that fill ``capacity`` best.

    Long lengths are tried first, and of equally full combinations the one found
    first is taken.  Each length is used at most as often as ``counts`` has it.
    """
    reach, steps = 1, []
    within = (1 << (capacity + 1)) - 1
    for length in sorted((n for n, c in counts.items() if c and n <= capacity), reverse=True):
        steps.append((length, reach))
        left, copies = min(counts[length], capacity // length), 1
        while left:
            taken = min(copies, left)
            reach |= (reach << (length * taken)) & within
            left, copies = left - taken, copies * 2
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] += 1
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for all pieces, as ranges over the pieces of each length.

    One row covers the ``copies * repeats`` pieces of ``length`` from ``first_piece`` on:
    copy ``c`` of repeat ``r`` lies in sequence ``sequence + r`` at ``offset + c * length``.
    """
    left, used, sequence, rows = dict(counts), Counter(), 0, []
    while left:
        largest = max(left)
        left[largest] -= 1
        chosen = fullest(left, capacity - largest)
        left[largest] += 1
        chosen[largest] += 1
        repeats, offset = min(left[n] // c for n, c in chosen.items()), 0
        for length, copies in chosen.items():
            rows.append((length, used[length], copies, repeats, sequence, offset))
            used[length] += copies * repeats
            left[length] -= copies * repeats
            offset += copies * length
            if not left[length]:
                del left[length]
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "first_piece", "copies", "repeats", "sequence", "offset"])


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Token pieces of every row of ``docs``: ``doc_id, piece, start, length, ids_crc32``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        ids_of = byte_level_ids(model.value)
        for batch in batches:
            out = []
            for doc_id, ids in zip(batch["doc_id"], ids_of.encode(batch["text"])):
                ids += end
                total = len(ids) // 4
                first = total % capacity or capacity
                cuts = [0, *range(first, total + 1, capacity)] if total > capacity else [0, total]
                out += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield frame.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, *,
                   capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place the tokens of every row of ``docs`` (``doc_id, text``) in sequences.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  Every document
    ends with ``end_id``.  Only documents longer than ``capacity`` are cut, into full pieces
    after a first one that holds the rest.  NULL and empty texts are a piece with the end
    token alone; repeated rows are packed once each; an empty table gives no sequence.
    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS)).cast("int")
    pieces = stored(cut_documents(docs, tokenizer_file, capacity, end_id).withColumn("bucket", bucket), "pieces")

    # Pieces of a length are numbered through: within buckets, after all earlier buckets.
    counts = pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("nth", F.row_number().over(within) - 1).join(before, ["length", "bucket"])
                .withColumn("nth", F.col("nth") + F.col("before")))

    # One count per possible length, at most ``capacity`` of them.
    available = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = {n: part.sort_values("first_piece").to_numpy()[:, 1:]
            for n, part in plan_sequences(available, capacity).groupby("length")}

    def place(batches):
        for batch in batches:
            length, nth = batch["length"].to_numpy(), batch.pop("nth").to_numpy()
            spots = np.zeros((len(batch), 5), np.int64)
            for n in np.unique(length):
                at = length == n
                spots[at] = plan[n][np.searchsorted(plan[n][:, 0], nth[at], "right") - 1]
            first, _, repeats, sequence, offset = spots.T
            copy, repeat = np.divmod(nth - first, np.maximum(repeats, 1))
            yield batch.astype({"doc_id": "Int64"}).assign(
                sequence_id=sequence + repeat, offset=offset + copy * length)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return numbered.select(*columns, "nth").mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
