"""The corpus operators applied to the tables of a source folder.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame with one row per
document or page, unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalist.llm.common import hash_sample, read_table, remainder
from annalist.llm.exact_dedup import group_copies
from annalist.llm.language import fit_languages, identify_languages
from annalist.llm.line_dedup import drop_shared_lines
from annalist.llm.near_dedup import near_duplicates
from annalist.llm.packing import pack_documents
from annalist.llm.periodic_runs import collapse_runs
from annalist.llm.quality_model import fit_quality, score_quality
from annalist.llm.quality_rules import judge_documents
from annalist.llm.sentence_pieces import encode_pieces
from annalist.llm.toxicity import fit_toxicity, score_toxicity
from annalist.llm.warc import archive_pages

#: Most labelled documents that a classifier is fitted on.
EXAMPLES = 20_000
#: Documents whose key has this remainder are held out of training.
LABEL_FOLDS, LABEL_HELD_OUT = 5, 0
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
TEXT_FOLDS, TEXT_HELD_OUT = 7, 2


def labelled_texts(spark: SparkSession, source_dir: str, label: str, docs: DataFrame | None = None) -> DataFrame:
    """``text, label`` of the documents a classifier may learn from, at most about ``EXAMPLES``."""
    labels = (read_table(spark, source_dir, "labels").select("doc_id", F.col(label).alias("label")).dropna()
              .filter(remainder("doc_id", LABEL_FOLDS) != LABEL_HELD_OUT).dropDuplicates(["doc_id"]))
    docs = read_table(spark, source_dir, "documents") if docs is None else docs
    # The sample bounds this broadcast: a key and a label for each example.
    return docs.select("doc_id", "text").join(F.broadcast(hash_sample(labels, "doc_id", EXAMPLES)), "doc_id")


def _held_out(folds: int = LABEL_FOLDS, fold: int = LABEL_HELD_OUT) -> Column:
    return F.coalesce(remainder("doc_id", folds) == fold, F.lit(False)).alias("held_out")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures, base rules and distance-to-language verdict of every document."""
    return judge_documents(read_table(spark, source_dir, "documents"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score, prediction and toxic passages of every document, learned from the labels."""
    model = fit_toxicity(labelled_texts(spark, source_dir, "toxic"))
    return score_toxicity(read_table(spark, source_dir, "documents"), model).select(
        "doc_id", _held_out(), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every token piece of the documents with its place in a training sequence."""
    return pack_documents(read_table(spark, source_dir, "documents"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return group_copies(read_table(spark, source_dir, "documents"))


def learned_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and prediction of every document by the classifier learned from the labels."""
    model = fit_quality(labelled_texts(spark, source_dir, "quality"))
    return score_quality(read_table(spark, source_dir, "documents"), model).select(
        "doc_id", _held_out(), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the languages that other documents state."""
    docs = read_table(spark, source_dir, "documents")
    examples = docs.filter(remainder("doc_id", LANGUAGE_FOLDS) != LANGUAGE_HELD_OUT)
    return identify_languages(docs, fit_languages(examples)).select(
        "doc_id", _held_out(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT), "lang_pred", "score", "rejected")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its component of near duplicates."""
    return near_duplicates(read_table(spark, source_dir, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as read back from normalised web archives, with repeated payloads as revisits."""
    pages = read_table(spark, source_dir, "pages")
    return archive_pages(pages.select(F.col("page_id").alias("key"), "url", F.col("html").alias("payload"))).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "offset")


def without_shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return drop_shared_lines(read_table(spark, source_dir, "documents")).select("doc_id", "text", "lines_removed")


def sentence_piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to the same text."""
    return encode_pieces(read_table(spark, source_dir, "documents"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """For every document its number of periodic runs, the strongest one, and digests of all runs and of the rest.

    The strongest run has the most periods; of equal ones the first, then that with the shortest period, counts.
    """
    stronger = lambda a, b: (a["length"] * b["period"] > b["length"] * a["period"])
    best = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.try_element_at("runs", F.lit(1)),
                       lambda best, run: F.when(stronger(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
