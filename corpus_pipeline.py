"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, source_dir)`` and returns
the documents it keeps, the last one the packed pieces.  :func:`run` applies them to the
``documents`` table of a folder and stores what each step returns before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalist.llm.common import SPACE, read_table, stored
from annalist.llm.line_dedup import drop_shared_lines
from annalist.llm.near_dedup import drop_near_duplicates
from annalist.llm.packing import pack_documents
from annalist.llm.quality_rules import drop_poor_documents
from annalist.llm.queries import labelled_texts
from annalist.llm.toxicity import fit_toxicity, toxicity


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_poor_documents(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a significant toxic passage."""
    toxic = toxicity(fit_toxicity(labelled_texts(spark, source_dir, "toxic", docs)))
    return docs.filter(toxic("text")["score"] < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines many sources share; those with no other line go."""
    cut = drop_shared_lines(docs).filter((F.col("lines_removed") == 0) | F.col("text").rlike(f"[^{SPACE}]"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens, placed in sequences of equal length."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_clean),
    ("line dedup", drop_boilerplate),
    ("near dedup", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; returns the packed pieces."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
