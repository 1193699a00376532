"""Near duplicates by SetSketch registers, confirmed on full shingle sets.

1. Every text becomes its set of five-word shingles and a sketch of registers: per register
   the least of the shingles' exponential hashes, cut to exponentially spaced levels.
   Equal sets are one node from here on.
2. Runs of registers (bands) that agree bring nodes into a common bucket.  Nodes that
   buckets connect form a candidate cluster; no pair is written out for this.
3. Clusters are compared inside tasks of bounded size.  A node is held against those not
   yet reached: the likelihood of both sketches rules out dissimilar ones, the rest is
   confirmed on the full sets.  Only links that join something new come out.
4. A cluster that is too large for one task is dealt out in chunks, each with the cluster's
   most connected node, which links nearly all near copies of one text.  What it leaves
   apart is then compared with all other chunks, so no link is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalist.llm.common import row_key, stored
from annalist.llm.components import connected_components

SHINGLE = 5
#: SetSketch parameters: level base, rate, highest level; 20 bands of 4 registers.
BASE, RATE, LEVELS = 1.001, 20.0, (1 << 16) - 2
BANDS, BAND = 20, 4
REGISTERS = BANDS * BAND
#: Most nodes and shingles of a chunk, which bound what a task holds at once.
CHUNK_NODES, CHUNK_SHINGLES = 2_000, 1_000_000
_FACTORS = np.random.default_rng(11).integers(1 << 8, 1 << 32, REGISTERS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


class Shingles:
    """Shingle sets of texts as sorted arrays of 64-bit hashes."""

    def __init__(self, limit: int = 500_000):
        self._words: dict[bytes, int] = {}
        self._limit = limit

    def of(self, text: str) -> np.ndarray:
        # On bytes, lower() changes A-Z only and split() cuts at ASCII white space only.
        words = text.encode("utf-8", "surrogatepass").lower().split()
        known = self._words
        for word in {w for w in words if w not in known}:
            known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        if len(known) > self._limit:
            known.clear()
        size = min(SHINGLE, len(words))
        mixed = np.full(max(len(words) - size + 1, 0) if size else 0, size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ codes[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a set: one level per register, higher for smaller least hashes."""
    least = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for part in (short[i:i + 4096] for i in range(0, len(short), 4096)):
        mixed = part[None, :] * _FACTORS[:, None]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        mixed ^= mixed >> np.uint32(16)
        np.minimum(least, mixed.min(1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LEVELS + 1).astype("<u2")


def likely_similar(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the most likely Jaccard similarity of two sketched sets reaches ``similarity``.

    The joint log-likelihood of two sketches, given the sizes of the sets, is concave in the
    similarity, so its maximum lies above a value where it still rises.
    """
    above, below = (one > others).sum(1), (one < others).sum(1)
    equal = REGISTERS - above - below
    u, v = size / (size + sizes), sizes / (size + sizes)
    step = (BASE - 1) / BASE
    chance = lambda x: -np.log1p(-x * step) / np.log(BASE)
    slope = lambda x: step / (np.log(BASE) * (1 - x * step))
    x, y = np.maximum(u - v * similarity, 1e-9), np.maximum(v - u * similarity, 1e-9)
    p, q, dp, dq = chance(x), chance(y), -v * slope(x), -u * slope(y)
    return above * dp / p + below * dq / q - equal * (dp + dq) / np.maximum(1 - p - q, 1e-9) >= 0


def link_groups(sets: list[np.ndarray], sketches: np.ndarray, groups: np.ndarray, percent: int) -> list[list[int]]:
    """The connected components of a chunk, each as a list of the groups it joins.

    Members of the same group in ``groups`` count as joined already.  Each member is
    compared only with those that nothing has reached so far.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].ravel()
    ends = np.cumsum(sizes)
    starts = ends - sizes
    marked = np.zeros(int(codes.max()) + 1, bool)
    order = np.argsort(groups, kind="stable")
    bounds = np.flatnonzero(np.r_[True, np.diff(groups[order]) != 0, True])
    joined = {int(groups[order[a]]): order[a:b] for a, b in zip(bounds, bounds[1:])}
    waiting, components = np.ones(len(sets), bool), []
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        components.append(component := [int(groups[first])])
        queue = list(joined[component[0]])
        waiting[queue] = False
        while queue:
            at = queue.pop()
            near = np.flatnonzero(waiting & (100 * np.minimum(sizes, sizes[at]) >= percent * np.maximum(sizes, sizes[at])))
            if len(near):
                near = near[likely_similar(sketches[at], sizes[at], sketches[near], sizes[near], percent / 100 - 0.25)]
            if not len(near):
                continue
            own = codes[starts[at]:ends[at]]
            marked[own] = True
            if len(near) > 30:
                shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)[near]
            else:
                shared = np.array([np.count_nonzero(marked[codes[starts[n]:ends[n]]]) for n in near])
            marked[own] = False
            for found in near[100 * shared >= percent * (sizes[at] + sizes[near] - shared)]:
                if waiting[found]:
                    component.append(int(groups[found]))
                    reached = joined[component[-1]]
                    waiting[reached] = False
                    queue.extend(reached)
    return components


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, n_shingles, node, sketch`` for every row of ``docs``.

    ``node`` identifies the shingle set; it and ``sketch`` are NULL for an empty set.
    """
    def sketch(batches):
        shingles = Shingles()
        for batch in batches:
            sets = [shingles.of(t) for t in batch.pop("text")]
            yield batch.astype({"doc_id": "Int64"}).assign(
                n_shingles=[len(s) for s in sets],
                node=[hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                sketch=[registers(s).tobytes() if len(s) else None for s in sets])

    return _texts(docs).mapInPandas(sketch, "doc_id long, row_key string, n_shingles long, node binary, sketch binary")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key("doc_id", "text").alias("row_key"),
                       F.coalesce("text", F.lit("")).alias("text"))


def _compare(members: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links ``a, b`` found within each group of ``keys``, between values of ``joined``.

    Nodes of the same ``joined`` are known to belong together.
    """
    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("node").sort_values(["hub", "node"], ascending=[False, True])
        shingles = Shingles()
        sketches = np.frombuffer(b"".join(part["sketch"]), "<u2").reshape(-1, REGISTERS)
        groups, labels = part["joined"].factorize()
        found = link_groups([shingles.of(t) for t in part["text"]], sketches, groups, percent)
        joined = [sorted(labels[g] for g in component) for component in found]
        return pd.DataFrame([(label, least) for least, *more in joined for label in more], columns=["a", "b"])

    return (members.select(*keys, "node", "sketch", "text", "hub", "joined")
            .groupBy(*keys).applyInPandas(compare, "a binary, b binary"))


def _chunks(nodes, shingles):
    return F.greatest(F.ceil(nodes / CHUNK_NODES), F.ceil(shingles / CHUNK_SHINGLES), F.lit(1)).cast("int")


def near_duplicates(docs: DataFrame, *, percent: int = 75) -> DataFrame:
    """The component of near duplicates of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, n_shingles, component_id, kept``, and ``row_key`` (of id and text) and
    ``first``, which is true for one key of each component.  Two texts are linked when their
    shingle sets share at least ``percent`` of their union, and ``component_id`` is the
    smallest ``doc_id`` that links reach.  Words are cut at ASCII white space, with A-Z in
    lower case; a text of fewer than five words is one shingle.  NULL and empty texts have
    no shingles and are linked with nothing.  Rows without a ``doc_id`` take part, but name
    a component only if it has no other row.  Bands miss a pair of exactly 75 percent
    similarity about once in 2,000 times, and more similar ones far less often.
    """
    sketched = stored(sketch_documents(docs), "sketches")
    nodes = (sketched.filter(F.col("node").isNotNull()).groupBy("node")
             .agg(F.min("row_key").alias("row_key"), F.first("sketch").alias("sketch"),
                  F.first("n_shingles").alias("n_shingles")))
    bands = nodes.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(b, F.substring("sketch", b * (2 * BAND) + 1, F.lit(2 * BAND))))).alias("bucket"))
    buckets = (bands.groupBy("bucket").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1"))
    shared = stored(bands.join(buckets, "bucket").select("node", "first", "n"), "shared-buckets")
    clusters = connected_components(shared.select(F.col("node").alias("a"), F.col("first").alias("b")))

    busy = shared.groupBy("node").agg(F.sum("n").alias("busy"))
    members = clusters.withColumnRenamed("component", "cluster").join(busy, "node").join(nodes, "node")
    sizes = members.groupBy("cluster").agg(
        _chunks(F.count(F.lit(1)), F.sum("n_shingles")).alias("chunks"),
        F.max(F.struct("busy", "node"))["node"].alias("hub_node"))
    members = members.join(sizes, "cluster").select(
        "node", "cluster", "chunks", "n_shingles", "sketch", "row_key", (F.col("node") == F.col("hub_node")).alias("hub"))
    # Rows may repeat both id and text; one of them is enough to compare.
    texts = _texts(docs).select("row_key", "text").dropDuplicates(["row_key"])
    members = stored(members.join(texts, "row_key").drop("row_key"), "cluster-members")

    # A hub goes to every chunk of its cluster, any other node to one.
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    dealt = members.withColumn("joined", F.col("node")).withColumn("chunk", F.explode(
        F.when(F.col("hub"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array(chunk))))
    components = connected_components(_compare(dealt, ["cluster", "chunk"], percent))

    large = members.filter("chunks > 1")
    if not large.isEmpty():
        joined = connected_components(_compare(_across(large, components), ["cluster", "one", "other"], percent))
        alone = joined.join(components, "node", "left_anti")
        components = stored(
            components.join(joined.select(F.col("node").alias("component"), F.col("component").alias("wider")), "component", "left")
            .select("node", F.coalesce("wider", "component").alias("component")).unionByName(alone), "components")

    rooted = (sketched.select("doc_id", "row_key", "n_shingles", "node").join(components, "node", "left")
              .select("doc_id", "row_key", "n_shingles", F.coalesce("component", "node").alias("root")))
    first = (rooted.filter(F.col("root").isNotNull()).groupBy("root")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")).alias("first")))
    return (rooted.join(first, "root", "left")
            .withColumn("component_id", F.coalesce("first.doc_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "row_key",
                    F.coalesce(F.col("row_key") == F.col("first.row_key"), F.lit(True)).alias("first")))


def drop_near_duplicates(docs: DataFrame, *, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each component of near duplicates, see :func:`near_duplicates`.

    The row with the smallest ``doc_id`` stays.  Texts without a word all stay; of rows that
    repeat both ``doc_id`` and text one stays.
    """
    rows = near_duplicates(docs, percent=percent).filter("first").select("row_key").distinct()
    keyed = docs.select(row_key("doc_id", "text").alias("row_key"), F.struct("*").alias("doc"))
    return keyed.join(rows, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")


def _across(members: DataFrame, components: DataFrame) -> DataFrame:
    """The nodes of large clusters, dealt to pairs of chunks that still need comparing.

    Nodes joined with their cluster's hub form its main chunks, all others its rest chunks.
    Main chunks are compared with rest chunks, and rest chunks with each other.
    """
    labelled = members.join(components, "node", "left").withColumn("joined", F.coalesce("component", "node"))
    hubs = labelled.filter("hub").select("cluster", F.col("joined").alias("main"))
    labelled = labelled.join(hubs, "cluster").withColumn("rest", F.col("joined") != F.col("main"))
    counts = labelled.groupBy("cluster").agg(*[
        _chunks(F.count(F.when(which, 1)), F.coalesce(F.sum(F.when(which, F.col("n_shingles"))), F.lit(0))).alias(name)
        for name, which in (("main_chunks", ~F.col("rest")), ("rest_chunks", F.col("rest")))])
    spread = lambda n: F.pmod(F.xxhash64("node", F.lit(1)), n).cast("int")
    main, rest = F.col("main_chunks"), F.col("rest_chunks")
    apart = labelled.filter("rest").select("cluster").distinct()
    own = F.when(F.col("rest"), main + spread(rest)).otherwise(spread(main))
    partners = F.when(F.col("rest"), F.sequence(F.lit(0), main + rest - 1)).otherwise(F.sequence(main, main + rest - 1))
    return (labelled.join(apart, "cluster", "left_semi").join(counts, "cluster")
            .withColumn("own", own).withColumn("partner", F.explode(partners))
            # A rest chunk is compared with itself along with its first partner.
            .filter("own != partner")
            .withColumn("one", F.least("own", "partner")).withColumn("other", F.greatest("own", "partner")))
