"""Hash trees over datasets, with a proof for every document.

A document's digest is a leaf.  The leaves of a source, in the order of their ids, are
hashed in runs of 16, the results again, until one digest stands for the source; the
sources' digests are combined likewise into the root of the dataset.

The siblings that lead from a leaf to the root are its proof.  They are found by pointer
jumping: every node starts with the siblings on the way to its parent.  Joining the nodes
with themselves appends the way from there on, which doubles the distance each time, so a
tree of any depth takes a few joins.  The 16 leaves of a run share all but their first
siblings and travel as one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annalist.llm.common import stored
from annalist.operators.sizing import sequential_ids

RUN = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_NO_SIBLINGS = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class Manifest:
    """``leaves``: ``doc_id, leaf, run, at``; ``runs``: ``run, members, path, subroot, root``."""

    leaves: DataFrame
    runs: DataFrame


def leaf_digest(*fields: str) -> Column:
    """SHA-256 of the fields, each as its length in bytes, ``:`` and its text, or ``-`` for NULL."""
    text = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def _siblings(members: Column, at: Column) -> Column:
    """What stands to the left and right of member ``at``; nothing if there are no ``members``."""
    beside = F.struct(F.array_join(F.slice(members, 1, at), "").alias("left"),
                      F.array_join(F.slice(members, at + 2, RUN), "").alias("right"))
    return F.when(members.isNull(), F.array().cast(_NO_SIBLINGS)).otherwise(F.array(beside))


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes above ``nodes`` (``tree, nth, node, digest``), with the ``below`` they come from.

    The only node of a tree is handed on unchanged, so that all trees grow equally high;
    ``members``, the digests that were hashed, are NULL then.
    """
    nth = F.floor(F.col("nth") / RUN).alias("nth")
    runs = nodes.groupBy("tree", nth).agg(F.sort_array(F.collect_list(F.struct("nth", "digest", "node"))).alias("below"))
    digests = F.col("below.digest")
    only = (F.col("nth") == 0) & (F.size("below") == 1)
    return stored(runs.select(
        "tree", "nth", F.struct(F.lit(level).alias("level"), "tree", "nth").alias("node"),
        F.when(only, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"),
        "below", F.when(~only, digests).alias("members")), "tree-nodes")


def _grow(nodes: DataFrame, level: int) -> list[DataFrame]:
    """The levels above ``nodes``, one at least, until every tree has a single node."""
    levels = []
    while not levels or levels[-1].agg(F.max("nth")).first()[0]:
        levels.append(_parents(levels[-1] if levels else nodes, level + len(levels)))
    return levels


def _steps(parents: DataFrame, of_sources: bool) -> DataFrame:
    """For every node below ``parents`` the way up to its parent."""
    subroot = F.col("child.digest") if of_sources else F.lit(None).cast("string")
    return parents.select("node", "digest", "members", F.posexplode("below").alias("at", "child")).select(
        F.col("child.node").alias("node"), F.col("node").alias("up"), _siblings(F.col("members"), F.col("at")).alias("path"),
        subroot.alias("subroot"), F.col("digest").alias("reached"))


def build_manifest(docs: DataFrame, fields: list[str] = FIELDS) -> Manifest | None:
    """The hash tree over ``docs`` (``doc_id, source`` and the other ``fields``); None without a row.

    NULL sources form a tree of their own, which comes first; NULL ids come first in theirs,
    and rows that share an id are ordered by their digest.  Other columns don't count.
    """
    leaves = stored(docs.select("doc_id", F.col("source").cast("string").alias("tree"), leaf_digest(*fields).alias("digest")), "leaves")
    if leaves.isEmpty():
        return None
    leaves = stored(sequential_ids(leaves, ["doc_id", "digest"], "nth", within=("tree",)).select(
        "doc_id", "tree", (F.col("nth") - 1).alias("nth"), "digest"), "numbered-leaves")
    sources = _grow(leaves.withColumn("node", F.lit(None).cast("string")), 1)
    subroots = sequential_ids(sources[-1].select("tree", "node", "digest"), ["tree"], "nth")
    top = _grow(subroots.select(F.lit(None).cast("string").alias("tree"), (F.col("nth") - 1).alias("nth"), "node", "digest"),
                1 + len(sources))

    height = len(sources) + len(top)
    ways = _steps(top[0], True)
    for parents in [*sources[1:], *top[1:]]:
        ways = ways.unionByName(_steps(parents, False))
    ways, distance = stored(ways, "ways"), 1
    while distance < height - 1:
        # Ways that end at the root are complete; they take no part in the join.
        further = ways.filter(F.col("node.level") > distance).select(
            F.col("node").alias("up"), F.col("up").alias("up_2"), F.col("path").alias("path_2"),
            F.col("subroot").alias("subroot_2"), F.col("reached").alias("reached_2"))
        joined = ways.filter(F.col("up.level") < height).join(further, "up").select(
            "node", F.col("up_2").alias("up"), F.concat("path", "path_2").alias("path"),
            F.coalesce("subroot", "subroot_2").alias("subroot"), F.col("reached_2").alias("reached"))
        ways = stored(ways.filter(F.col("up.level") == height).unionByName(joined), "ways")
        distance *= 2

    runs = sources[0].select("node", "members").join(ways.filter("node.level = 1"), "node").select(
        F.col("node").alias("run"), "members", "path", "subroot", F.col("reached").alias("root"))
    run = F.struct(F.lit(1).alias("level"), "tree", F.floor(F.col("nth") / RUN).alias("nth"))
    return Manifest(leaves.select("doc_id", F.col("digest").alias("leaf"), run.alias("run"),
                                  (F.col("nth") % RUN).cast("int").alias("at")), stored(runs, "runs"))


def verify_documents(docs: DataFrame, manifest: Manifest | None, fields: list[str] = FIELDS) -> DataFrame:
    """Hold every row of ``docs`` against the ``manifest`` of the dataset it should belong to.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: the digests
    of the manifest, the digest of all siblings of the proof, and the root that follows
    from the document as it is now.  A document is verified if this is the manifest's.  One
    that the manifest doesn't know has only its id, one that is missing from ``docs`` no
    ``folded_root``; neither is verified.  Rows that share an id, or have none, are matched
    in the order of their digests.
    """
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("now")).alias("copy")
    now = docs.select("doc_id", leaf_digest(*fields).alias("now")).select("doc_id", "now", copy)
    if manifest is None:
        none = F.lit(None).cast("string")
        return now.select("doc_id", *[none.alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")],
                          F.lit(False).alias("verified"))
    copy = F.row_number().over(Window.partitionBy("known_id").orderBy("leaf")).alias("known_copy")
    known = manifest.leaves.withColumnRenamed("doc_id", "known_id").select("*", copy)
    both = now.join(known, F.col("doc_id").eqNullSafe(F.col("known_id")) & (F.col("copy") == F.col("known_copy")), "full")
    rows = both.select(F.coalesce("doc_id", "known_id").alias("doc_id"), "now", "leaf", "run", "at").join(
        manifest.runs, "run", "left")
    path = F.concat(_siblings(F.col("members"), F.col("at")), "path")
    rows = rows.withColumn("path", F.when(F.col("leaf").isNotNull(), path))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("now"), lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))
    return (rows.withColumn("folded_root", folded)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))
