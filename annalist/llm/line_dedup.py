"""Removal of lines that many sites share, such as notices, menus and footers.

How many distinct sites carry a line is first estimated by HyperLogLog sketches, one per
line hash, which Spark merges as it aggregates.  Only lines whose estimate is too close to
the threshold to be sure of get an exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalist.llm.common import stored


def shared_lines(lines: DataFrame, min_sites: int, error: float = 0.1) -> DataFrame:
    """The ``line`` hashes of ``lines`` (``line, site``) found on at least ``min_sites`` sites.

    ``error`` is the standard error of the sketches.  Estimates within four of it of the
    threshold are replaced by exact distinct counts.  A NULL site is no site.
    """
    estimates = (lines.groupBy("line").agg(F.approx_count_distinct("site", error).alias("sites"))
                 .filter(F.col("sites") >= (1 - 4 * error) * min_sites))
    estimates = stored(estimates, "line-sites")
    sure = estimates.filter(F.col("sites") > (1 + 4 * error) * min_sites).select("line")
    unsure = estimates.filter(F.col("sites") <= (1 + 4 * error) * min_sites).select("line")
    exact = (lines.join(unsure, "line").filter(F.col("site").isNotNull()).select("line", "site").distinct()
             .groupBy("line").count().filter(F.col("count") >= min_sites).select("line"))
    return sure.unionByName(exact)


def drop_shared_lines(docs: DataFrame, *, min_sites: int = 10) -> DataFrame:
    """``docs`` (``doc_id, text, source`` and any others) without the lines many sites share.

    Lines are compared without surrounding white space; blank ones always stay.  Of each
    shared line one occurrence stays, the first in the document with the smallest
    ``doc_id``, so nothing is lost from the corpus as a whole.  All columns of ``docs`` are
    returned, with the new ``text``, and ``lines_removed`` (which replaces a column of that
    name).  A NULL text stays NULL; repeated rows stay and are changed alike.
    """
    key = F.xxhash64("doc_id", "text")
    lines = stored(
        docs.select("doc_id", key.alias("row"), F.col("source").alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .withColumn("line", F.btrim("line", F.lit(" \t\r\x0b\f"))).filter("line != ''")
        .withColumn("line", F.xxhash64("line")), "lines")
    shared = stored(lines.join(shared_lines(lines.select("line", "site"), min_sites), "line")
                    .select("line", "doc_id", "row", "at"), "shared-lines")
    first = shared.groupBy("line").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row", "at")).alias("first")).select("line", "first.row", "first.at")
    # All three keys deal a very common line out to many tasks.
    removed = (shared.join(first, ["line", "row", "at"], "left_anti")
               .groupBy("doc_id", "row").agg(F.collect_set("at").alias("places"))
               .select(F.col("doc_id").alias("id"), F.col("row").alias("removed_row"), "places"))
    # The array of one element binds the lines, so that the text is split once.
    rest = F.transform(F.array(F.split("doc.text", "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "places"), lambda i: lines[i]), "\n"))[0]
    same = (F.col("row") == F.col("removed_row")) & F.col("doc.doc_id").eqNullSafe(F.col("id"))
    return (docs.select(key.alias("row"), F.struct("*").alias("doc")).join(removed, same, "left")
            .select(F.col("doc").withField("text", F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(rest))
                    .withField("lines_removed", F.coalesce(F.size("places"), F.lit(0))).alias("doc"))
            .select("doc.*"))
