"""Exact duplicates by deterministic block naming, in built-in SQL functions only.

Texts are compared without their ASCII white space.  Each text is cut into fixed-size
blocks.  All distinct blocks are sorted and numbered, which gives equal blocks, and only
those, the same integer name.  Then adjacent names are paired, and the distinct pairs are
numbered in the same way, until every text has a single name.  Two texts of the same
number of blocks have the same name exactly when they are equal: unlike with a hash,
there is nothing that could collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalist.llm.common import stored


def _named(rows: DataFrame, content: list[str]) -> DataFrame:
    """``rows`` with ``name``: one integer for each distinct value of the ``content`` columns.

    Distinct values are combined before the shuffle and sorted before they are numbered,
    so a task that runs again numbers them alike.  The join back is an ordinary one whose
    busy keys adaptive execution splits, because each key has one row on the other side.
    """
    names = (rows.select(*content).distinct().sortWithinPartitions(*content)
             .withColumn("name", F.monotonically_increasing_id()))
    return rows.join(names, content)


def group_copies(docs: DataFrame, *, block_chars: int = 4096) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) with the row of its group that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal texts the row with
    the most code points in its original text stays, then the smallest ``doc_id`` (NULL
    last); of rows that agree in both, exactly one.  NULL counts as empty, and all empty
    texts form one group.  ``text_sha256`` is the digest of the text without white space.
    """
    squeezed = F.translate(F.coalesce("text", F.lit("")), " \t\n\x0b\f\r", "")
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"), squeezed.alias("squeezed"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("squeezed"), F.lit(1)), F.lit(block_chars))
    blocks = texts.select(
        "doc_id", "row", "n_chars", F.sha2("squeezed", 256).alias("text_sha256"),
        F.ceil(F.greatest(F.length("squeezed"), F.lit(1)) / block_chars).cast("int").alias("n_blocks"),
        F.posexplode(F.transform(starts, lambda s: F.substring("squeezed", s, block_chars))).alias("at", "block"))
    head = F.col("at") == 0
    named = stored(_named(blocks, ["block"]).select(
        "row", "n_blocks", "at", "name", *[F.when(head, F.col(c)).alias(c)
                                           for c in ("doc_id", "n_chars", "text_sha256")]), "block-names")

    rest = named.filter("n_blocks > 1").select("row", "n_blocks", "at", "name")
    left = rest.agg(F.max("n_blocks")).first()[0] or 1
    while left > 1:
        pairs = (rest.groupBy("row", "n_blocks", F.floor(F.col("at") / 2).cast("int").alias("at"))
                 .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
                      F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second")))
        rest = stored(_named(pairs, ["first", "second"]).select("row", "n_blocks", "at", "name"), "pair-names")
        left = -(-left // 2)
    rows = (named.filter("n_blocks = 1").withColumnRenamed("name", "identity")
            .unionByName(named.filter("n_blocks > 1 AND at = 0").drop("name")
                         .join(rest.select("row", F.col("name").alias("identity")), "row")))

    group = ["n_blocks", "identity"]
    best = (rows.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("group_size"),
                 F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("none"),
                                "doc_id", "row")).alias("best")))
    return (rows.join(best, group)
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"))
