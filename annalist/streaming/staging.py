"""Continuous staging: landed records read as a stream, staged per micro-batch.

Each micro-batch runs the batch staging rules (drop, quarantine, first write
wins) and appends only keys the staging table does not hold yet.  The staging
table is the memory of stored keys, so keys never expire.  A micro-batch that
is replayed after a failure finds its keys already stored and inserts nothing,
which together with the stream checkpoint gives exactly-once staging.  Staging
reads the files of a micro-batch more than once rather than keep a feed in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from annalist.functions.periods import utc_day
from annalist.operators import staging as S
from annalist.plans.warehouse import Warehouse
from annalist.schemas import ANNUAL_RAW, SERIES_RAW
from annalist.session import run_time


def _stream(spark: SparkSession, folder: str, pattern: str, schema, max_files: int | None,
            recursive: bool = False):
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def stage_annual_stream(spark: SparkSession, warehouse: Warehouse, folder: str, checkpoint: str,
                        pattern: str = "*.parquet", max_files: int | None = None,
                        recursive: bool = False) -> StreamingQuery:
    """Stage every annual record landed under ``folder`` until the stream is drained."""
    warehouse.ensure_tables(("annual",))

    def handle(batch: DataFrame, epoch: int) -> None:
        warehouse.stage_annual(batch, run_time())

    return _run(_stream(spark, folder, pattern, ANNUAL_RAW, max_files, recursive), handle,
                checkpoint, "stage_annual_stream")


def stage_series_stream(spark: SparkSession, warehouse: Warehouse, folder: str, checkpoint: str,
                        pattern: str = "*.parquet", max_files: int | None = None,
                        recursive: bool = False) -> StreamingQuery:
    """Stage every sub-annual record landed under ``folder`` until the stream is drained."""
    warehouse.ensure_tables(("series",))

    def handle(batch: DataFrame, epoch: int) -> None:
        warehouse.stage_series(batch, run_time())

    return _run(_stream(spark, folder, pattern, SERIES_RAW, max_files, recursive), handle,
                checkpoint, "stage_series_stream")


def landing_counts(spark: SparkSession, folder: str, checkpoint: str, output: str,
                   pattern: str = "*.parquet", max_files: int | None = None,
                   recursive: bool = False) -> DataFrame:
    """Per UTC landing day: rows landed, staging candidates and quarantined rows.

    A streaming aggregation without a watermark keeps one small state row per
    day, so late rows always count in their own day.  Each micro-batch appends
    the whole (small) result tagged with its epoch; the latest epoch is the
    result, and a replayed epoch appends the same rows again, which reading
    distinct rows absorbs.
    """
    classified = S.classify_annual(_stream(spark, folder, pattern, ANNUAL_RAW, max_files, recursive))
    counts = (classified.groupBy(utc_day(F.col("landed_at")).alias("landing_day"))
              .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                   F.count_if(F.col("status") == "candidate").cast("long").alias("candidates"),
                   F.count_if(F.col("status") == "quarantined").cast("long").alias("quarantined")))

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(output)

    query = (counts.writeStream.queryName("landing_counts").outputMode("complete")
             .foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    results = spark.read.parquet(output)
    latest = results.agg(F.max("epoch")).first()[0]
    return results.where(F.col("epoch") == F.lit(latest)).drop("epoch").distinct()
