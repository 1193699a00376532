"""Landing zone: JSON Lines sinks and scans, and the extract jobs that fill it.

Every run lands in a new folder of its own, so no run replaces data it did not
write.  Landed JSON keeps NULL fields (``ignoreNullFields=false``) and timestamps to the
microsecond, and is read back with an explicit schema in ``FAILFAST`` mode, so a
malformed line fails the read instead of turning into NULLs.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annalist.session import run_folder, workspace
from annalist.sources import pages as PG
from annalist.sources import sdmx as SX
from annalist.sources.transport import FetchFailedError, fetch_annual_report, fetch_sdmx_report

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT,
                 "encoding": "UTF-8"}


def write_json_lines(df: DataFrame, folder: str, **options) -> None:
    """Write a new ``folder`` with one UTF-8 JSON object per row, NULL fields kept."""
    df.write.options(**_JSON_OPTIONS, **options).json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read landed JSON Lines with ``schema``, failing on any malformed line."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("timestampFormat", TIMESTAMP_FORMAT).json(folder))


#: Keys that every record of a feed must have; a key with a null value is present.
REQUIRED = ("countryiso3code", "indicator", "id_bank", "series", "period", "date", "value")


def _require_arrays(spark: SparkSession, path: str) -> None:
    """Fail if a file doesn't begin with ``[`` and end with ``]``, white space aside."""
    # Place and character share one number, so that the aggregation holds two numbers a block and sorts nothing.
    at = F.monotonically_increasing_id() * 256
    ends = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), at.alias("at"),
        F.btrim("value", F.lit(" \t\n\r\x0b\f")).alias("line")).where("line != ''").select(
        "file", "block", *[(F.col("at") + F.least(F.ascii(F.substring("line", n, 1)), F.lit(255))).alias(end)
                           for end, n in (("first", 1), ("last", -1))])
    ends = ends.groupBy("file", "block").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    ends = ends.groupBy("file").agg((F.min_by("first", "block") % 256).alias("first"), (F.max_by("last", "block") % 256).alias("last"))
    if bad := ends.where((F.col("first") != ord("[")) | (F.col("last") != ord("]"))).first():
        raise ValueError(f"malformed record file, not one complete JSON array: {bad['file']}")


def parse_record_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of JSON files that each hold one array of them, in a landed feed's ``schema``.

    Adds ``file`` and ``missing_keys``, whether the record lacks a required key.
    ``landed_at`` is the file's time of change, and ``ingest_seq`` only tells the order
    within a file, see :func:`number_records`.  Each file is read by one task;
    a malformed one fails the read.
    """
    _require_arrays(spark, path)
    meta = {"ingest_seq": F.monotonically_increasing_id(), "landed_at": F.col("_metadata.file_modification_time")}
    required = [f.name for f in schema if f.name in REQUIRED]
    # As a variant, a key that is absent is NULL and one with a null value is not.
    rows = (spark.read.schema(T.StructType([T.StructField(f.name, T.VariantType() if f.name in required else f.dataType)
                                            for f in schema if f.name not in meta]))
            .option("mode", "FAILFAST").option("multiLine", "true").json(path))
    missing = functools.reduce(lambda a, b: a | b, [F.col(name).isNull() for name in required], F.lit(False))
    return rows.select(
        *[meta[f.name].alias(f.name) if f.name in meta
          else F.variant_get(f.name, "$", f.dataType.simpleString()).alias(f.name) if f.name in required
          else f.name for f in schema],
        F.col("_metadata.file_path").alias("file"), missing.alias("missing_keys"))


def number_records(records: DataFrame, first_seq: int = 0) -> DataFrame:
    """Store parsed ``records`` once and number them from ``first_seq`` on, by file name, then place in the file."""
    spark = records.sparkSession
    folder = run_folder(workspace(spark, "record-files"))
    records.write.parquet(folder)
    stored = spark.read.schema(records.schema).parquet(folder)
    # One row per file.
    files = stored.groupBy("file").agg(F.count(F.lit(1)).alias("n"), F.min("ingest_seq").alias("first"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = files.select(F.col("file").alias("_file"), (earlier - F.col("first") + first_seq).alias("_shift"))
    return (stored.join(starts, F.col("file") == F.col("_file"))
            .withColumn("ingest_seq", F.col("ingest_seq") + F.col("_shift")).select(records.columns))


def read_record_files(spark: SparkSession, path: str, schema: T.StructType, first_seq: int = 0) -> DataFrame:
    """The records of such files in a landed feed's ``schema``, numbered from ``first_seq`` on.

    When files are loaded one after the other, pass a number above those of earlier loads.
    """
    return number_records(parse_record_files(spark, path, schema), first_seq).select(schema.names)


def json_roundtrip(spark: SparkSession, df: DataFrame, landing: str) -> DataFrame:
    """Land ``df`` as JSON Lines in a new run folder below ``landing``; return the re-read rows.

    The re-read rows replace earlier landings for the caller: only this run's
    folder is read back, and earlier folders are never touched.
    """
    folder = run_folder(landing)
    # Compressed files are read by one task each, so none gets large.
    write_json_lines(df, folder, compression="gzip", maxRecordsPerFile=1_000_000)
    return read_json_lines(spark, folder, df.schema)


@dataclass
class AnnualExtract:
    """Outcome of landing the annual feed."""

    report: DataFrame
    records: DataFrame
    failed: DataFrame
    raw: DataFrame
    failed_table: str

    def raise_if_failed(self) -> None:
        _raise_if_any(self.failed, "annual requests", self.failed_table)


def _store_failed(report: DataFrame, key: str, table: str) -> DataFrame:
    """Write the ids of all failed requests to ``table`` and return the written rows."""
    report.where(F.col("failed")).select(key).write.parquet(table)
    return report.sparkSession.read.parquet(table)


def _raise_if_any(failed: DataFrame, kind: str, table: str) -> None:
    if total := failed.count():
        raise FetchFailedError(kind, total, table)


def fetch_annual_pages(spark: SparkSession, json_pages: DataFrame, landing: str,
                       fail: bool = False) -> DataFrame:
    """Replay the fetch of every annual request and land each successful body once.

    Returns the per-request report read back from the landing zone; later
    actions read the landed bodies instead of fetching again.  With ``fail``
    the job raises after landing, naming every failed request.
    """
    return _fetch_annual(spark, json_pages, run_folder(landing), fail)


def _fetch_annual(spark: SparkSession, json_pages: DataFrame, run: str, fail: bool) -> DataFrame:
    report, landed = fetch_annual_report(json_pages)
    report.write.parquet(f"{run}/annual_fetch_report")
    bodies = json_pages.join(landed.select("page_id"), "page_id", "left_semi")
    bodies.write.parquet(f"{run}/annual_pages")
    report = spark.read.parquet(f"{run}/annual_fetch_report")
    failed = _store_failed(report, "request_seq", f"{run}/annual_failed_requests")
    if fail:
        _raise_if_any(failed, "annual requests", f"{run}/annual_failed_requests")
    return report


def extract_annual(spark: SparkSession, json_pages: DataFrame, landing: str) -> AnnualExtract:
    """Fetch, unwrap and land the annual records of every request that did not fail.

    Records of a failed request are not landed, not even its good pages; the
    failed request ids are written to a side output.  Call
    :meth:`AnnualExtract.raise_if_failed` to end the run in failure as the
    all-or-nothing source requires.
    """
    run = run_folder(landing)
    report = _fetch_annual(spark, json_pages, run, False)
    failed = spark.read.parquet(f"{run}/annual_failed_requests")
    pages = spark.read.parquet(f"{run}/annual_pages").join(failed, "request_seq",
                                                            "left_anti")
    extra = ["unit", "obs_status", "decimal", "fetched_at"]
    records = (PG.shred_records(pages)
               .withColumn("ingest_seq", F.col("request_seq") * F.lit(1_000_000)
                           + F.col("page").cast("long") * F.lit(1000) + F.col("position"))
               .select(*PG.RECORD_COLUMNS, *extra))
    fields = {f.name: f for f in PG.RECORD.fields}
    fields["ingest_seq"] = T.StructField("ingest_seq", T.LongType())
    schema = T.StructType([fields[c] for c in PG.RECORD_COLUMNS + extra])
    write_json_lines(records, f"{run}/annual_records")
    landed = read_json_lines(spark, f"{run}/annual_records", schema)
    return AnnualExtract(report=report,
                         records=landed.select(*PG.RECORD_COLUMNS)
                         .orderBy("request_seq", "page", "position"),
                         failed=failed, raw=PG.as_annual_raw(landed),
                         failed_table=f"{run}/annual_failed_requests")


@dataclass
class SeriesExtract:
    """Outcome of landing the sub-annual feed."""

    report: DataFrame
    observations: DataFrame
    failed: DataFrame
    malformed: int
    raw: DataFrame
    failed_table: str

    def raise_if_failed(self) -> None:
        _raise_if_any(self.failed, "series", self.failed_table)


OBSERVATION = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("id_bank", T.StringType()),
    T.StructField("series", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("seq", T.IntegerType()),
])


class MalformedDocumentError(RuntimeError):
    """A successfully fetched SDMX document is not well-formed XML."""


def fetch_sdmx_documents(spark: SparkSession, sdmx_docs: DataFrame, landing: str,
                         fail: bool = False) -> DataFrame:
    """Replay the fetch of every series and land each successful document once.

    With ``fail`` the job raises after landing, naming every failed series.
    """
    return _fetch_sdmx(spark, sdmx_docs, run_folder(landing), fail)


def _fetch_sdmx(spark: SparkSession, sdmx_docs: DataFrame, run: str, fail: bool) -> DataFrame:
    report = fetch_sdmx_report(sdmx_docs)
    report.write.parquet(f"{run}/series_fetch_report")
    report = spark.read.parquet(f"{run}/series_fetch_report")
    chosen = report.where(~F.col("failed")).select("doc_id")
    docs = SX.usable_documents(sdmx_docs).join(chosen, "doc_id", "left_semi")
    docs.write.parquet(f"{run}/series_documents")
    failed = _store_failed(report, "id_bank", f"{run}/series_failed")
    if fail:
        _raise_if_any(failed, "series", f"{run}/series_failed")
    return report


def raise_if_any_failed(annual: AnnualExtract, series: SeriesExtract) -> None:
    """End the run with one error that counts the failed requests of both feeds."""
    failed = [(kind, total, extract.failed_table)
              for kind, extract in (("annual requests", annual), ("series", series))
              if (total := extract.failed.count())]
    if failed:
        kinds, totals, tables = zip(*failed)
        raise FetchFailedError(" and ".join(kinds), sum(totals), " and ".join(tables))


def extract_series(spark: SparkSession, sdmx_docs: DataFrame, series_ref: DataFrame,
                   landing: str, strict: bool = True) -> SeriesExtract:
    """Fetch each series' document, shred it and land its observations.

    A malformed successful document, or a kept value that is not a number,
    fails the job, or only its series when not ``strict``.  Failed series go to a side output; call
    :meth:`SeriesExtract.raise_if_failed` to end the run in failure.
    """
    run = run_folder(landing)
    report = _fetch_sdmx(spark, sdmx_docs, run, False)
    docs = spark.read.parquet(f"{run}/series_documents")
    shredded = SX.shred_documents(docs)
    shredded.write.parquet(f"{run}/series_shredded")
    shredded = spark.read.parquet(f"{run}/series_shredded")
    failed_table = f"{run}/series_failed"
    if not strict:
        unreadable = SX.unreadable_documents(shredded)
        failed = spark.read.parquet(failed_table).unionByName(unreadable.select("id_bank")).distinct()
        failed_table = f"{run}/series_not_extracted"
        failed.write.parquet(failed_table)
        shredded = shredded.join(unreadable.select("doc_id"), "doc_id", "left_anti")
    elif bad := SX.malformed_documents(shredded).count():
        raise MalformedDocumentError(f"{bad} malformed documents in {run}/series_shredded")
    write_json_lines(SX.observation_rows(shredded, series_ref), f"{run}/series_observations")
    observations = (read_json_lines(spark, f"{run}/series_observations", OBSERVATION)
                    .orderBy("doc_id", "seq"))
    return SeriesExtract(report=report, observations=observations,
                         failed=spark.read.parquet(failed_table), malformed=0,
                         raw=SX.as_series_records(observations, docs), failed_table=failed_table)


# Landed annual records with an integer year in 2015..2025, as DuckDB SQL.
PERIOD_WINDOW_SQL = """
SELECT * REPLACE (timezone('UTC', landed_at) AS landed_at) FROM annual_raw
WHERE regexp_full_match(date, '[+-]?[0-9]+') AND TRY_CAST(date AS INTEGER) BETWEEN 2015 AND 2025
"""
