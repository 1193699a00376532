"""The stored warehouse: staging tables, quarantine, batch logs and the star.

Tables are Parquet folders below one root, and nothing is ever deleted or
replaced.  Staging is append-only and first-write-wins: a stored key is never
updated, so re-running a load inserts nothing.  Each star rebuild writes a new
build folder, is validated there, and only then is appended to the build log,
whose latest entry is the served star; a failed build leaves the served star
untouched, and readers of an older build are never disturbed.  Old builds can
be expired with the storage's own lifecycle rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from annalist.functions.periods import QUARTER_MARKER, utc_day
from annalist.operators import quality as Q
from annalist.operators import staging as S
from annalist.operators import star as ST
from annalist.schemas import (BATCH_LOG, FILE_LOG, LOAD_LOG, REPORT, STAR_TABLES,
                              WAREHOUSE_TABLES, ANNUAL_RAW, SERIES_RAW)
from annalist.session import run_folder, run_id, run_time, workspace
from annalist.sources.landing import number_records, parse_record_files

BUILD_LOG = T.StructType([T.StructField("build", T.StringType()),
                          T.StructField("built_at", T.TimestampType())])


@dataclass
class StageReport:
    """Rows offered to a load and what became of them."""

    offered: int
    dropped: int
    quarantined: int
    candidates: int
    inserted: int


@dataclass
class Catalogs:
    """The three catalogues the star is built from."""

    country_ref: DataFrame
    indicator_ref: DataFrame
    series_ref: DataFrame


class Warehouse:
    """Staging and star tables below ``root``, a folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str, quarter_markers: str = QUARTER_MARKER):
        self.spark = spark
        self.quarter_markers = quarter_markers
        self.root = root.rstrip("/")

    # -- storage -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _schema(self, name: str) -> T.StructType:
        if name in WAREHOUSE_TABLES:
            return WAREHOUSE_TABLES[name]
        if name.endswith("_batches"):
            return BATCH_LOG
        if name in ("load_log", "file_log"):
            return LOAD_LOG if name == "load_log" else FILE_LOG
        raise KeyError(name)

    def read(self, name: str) -> DataFrame:
        schema = self._schema(name)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def ensure_tables(self, feeds: tuple[str, ...] = ("annual", "series")) -> None:
        """Create the missing staging, quarantine and batch-log tables of ``feeds``.

        Existing tables are left as they are.
        """
        names = [n for feed in feeds
                 for n in (f"stg_{feed}", f"quarantine_{feed}", f"stg_{feed}_batches")]
        for name in [*names, "load_log", "file_log"]:
            (self.spark.createDataFrame([], self._schema(name))
             .write.mode("ignore").parquet(self.path(name)))

    def _count(self, name: str) -> int:
        return self.read(name).count()

    # -- staging -----------------------------------------------------------
    def _stage(self, table: str, classified: DataFrame, key: list[str], order: list[str],
               carry: list[str], run_ts: datetime, batch_day=None) -> StageReport:
        # One pass over the feed finds winners and quarantined records and counts rows.
        seen = Observation(f"stage_{table}")
        observed = classified.observe(
            seen, F.count(F.lit(1)).alias("offered"),
            F.count_if(F.col("status") == "dropped").alias("dropped"),
            F.count_if(F.col("status") == "quarantined").alias("quarantined"),
            F.count_if(F.col("status") == "candidate").alias("candidate"))
        found, folder = S.settled(observed, key, order, carry), run_folder(workspace(self.spark, "settled"))
        found.write.parquet(folder)
        found, counts = self.spark.read.schema(found.schema).parquet(folder), seen.get

        new = found.where("reason IS NULL").join(self.read(table).select(*key), key, "left_anti")
        if batch_day is None:
            new = new.withColumn("batch_day", F.lit(None).cast("date"))
        inserted = self._append(new, table, run_ts)
        name = f"quarantine_{table.split('_', 1)[1]}"
        if counts["quarantined"]:
            self._append(found.where("reason IS NOT NULL").join(self.read(name).select("ingest_seq"), "ingest_seq", "left_anti"),
                         name, run_ts)
        report = StageReport(offered=counts["offered"], dropped=counts["dropped"],
                             quarantined=counts["quarantined"], candidates=counts["candidate"],
                             inserted=inserted)
        (self.spark.createDataFrame([(table, run_ts, report.offered, report.dropped,
                                      report.quarantined, report.inserted)], LOAD_LOG)
         .write.mode("append").parquet(self.path("load_log")))
        return report

    def _append(self, rows: DataFrame, table: str, run_ts: datetime) -> int:
        """Append ``rows``, stamped with the run time, to a stored table; returns their number."""
        appended = Observation(f"append_{table}")
        (rows.withColumn("loaded_at", F.lit(run_ts).cast("timestamp"))
         .select(*self._schema(table).names).observe(appended, F.count(F.lit(1)).alias("rows"))
         .write.mode("append").parquet(self.path(table)))
        return appended.get["rows"]

    def stage_annual(self, annual_raw: DataFrame, run_ts: datetime | None = None) -> StageReport:
        """Append new (country, indicator, year) keys of ``annual_raw`` to ``stg_annual``."""
        return self._stage("stg_annual", S.classify_annual(annual_raw), S.ANNUAL_KEY,
                           ["ingest_seq"], ["indicator_name", "value"], run_ts or run_time())

    def stage_series(self, series_raw: DataFrame, run_ts: datetime | None = None) -> StageReport:
        """Append new (id_bank, period) keys of ``series_raw`` to ``stg_series``."""
        return self._stage("stg_series", S.classify_series(series_raw), S.SERIES_KEY,
                           ["ingest_seq"], ["series", "value"], run_ts or run_time())

    def load_files(self, feed: str, path: str, run_ts: datetime | None = None) -> DataFrame:
        """Stage the records of files that each hold one JSON array, in the order of their names.

        ``feed`` is ``annual`` or ``series``.  The earlier file wins a key, and within a file
        the earlier record.  Returns and appends to ``file_log`` one row per file: its
        records, those that lack a required key, and what became of them.  ``file_day`` is
        the last date in the file's path, if any.  Loading files again inserts nothing.
        """
        run_ts = run_ts or run_time()
        table, (classify, key, carry, schema) = f"stg_{feed}", {
            "annual": (S.classify_annual, S.ANNUAL_KEY, ["indicator_name", "value"], ANNUAL_RAW),
            "series": (S.classify_series, S.SERIES_KEY, ["series", "value"], SERIES_RAW)}[feed]
        taken = self.read(table).agg(F.max("ingest_seq")).first()[0] or 0
        bad = self.read(f"quarantine_{feed}").agg(F.max("ingest_seq")).first()[0] or 0
        records = number_records(classify(parse_record_files(self.spark, path, schema)), max(taken, bad) + 1)
        self._stage(table, records, key, ["ingest_seq"], carry, run_ts)

        files = records.groupBy("file").agg(
            F.count(F.lit(1)).alias("records"), F.count_if("missing_keys").alias("missing_keys"),
            F.count_if(F.col("status") == "dropped").alias("dropped"),
            F.count_if(F.col("status") == "quarantined").alias("quarantined"))
        new = self.read(table).where(F.col("loaded_at") == F.lit(run_ts).cast("timestamp")).select("ingest_seq")
        inserted = records.select("file", "ingest_seq").join(new, "ingest_seq").groupBy("file").agg(F.count(F.lit(1)).alias("inserted"))
        day = F.try_to_date(F.regexp_extract("file", r"^.*(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
        log = files.join(inserted, "file", "left").select(
            F.lit(feed).alias("feed"), "file", day.alias("file_day"), "records", "missing_keys", "dropped", "quarantined",
            F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"), F.lit(run_ts).cast("timestamp").alias("loaded_at"))
        log.write.mode("append").parquet(self.path("file_log"))
        return self.read("file_log").where((F.col("feed") == feed) & (F.col("loaded_at") == F.lit(run_ts).cast("timestamp")))

    def _stage_by_day(self, table: str, classified: DataFrame, key: list[str],
                      carry: list[str], run_ts: datetime, max_batches: int | None) -> list:
        log_name = f"{table}_batches"
        last = self.read(log_name).agg(F.max("batch_day")).first()[0]
        pending = classified.withColumn("batch_day", utc_day(F.col("landed_at")))
        days = pending.select("batch_day").distinct()
        if last is not None:
            # More rows may have landed on the last committed day; its stored keys stay.
            pending = pending.where(F.col("batch_day") >= F.lit(last))
            days = days.where(F.col("batch_day") > F.lit(last))
        if max_batches is not None:
            cutoff = (days.orderBy("batch_day").limit(max_batches)
                      .agg(F.max("batch_day")).first()[0]) or last
            if cutoff is None:
                return []
            pending = pending.where(F.col("batch_day") <= F.lit(cutoff))
            days = days.where(F.col("batch_day") <= F.lit(cutoff))
        self._stage(table, pending, key, ["batch_day", "ingest_seq"], carry, run_ts,
                    batch_day=True)
        committed = days.withColumn("committed_at", F.lit(run_ts).cast("timestamp"))
        committed.select("batch_day", "committed_at").write.mode("append").parquet(
            self.path(log_name))
        return [r["batch_day"] for r in
                self.read(log_name).where(F.col("committed_at") == F.lit(run_ts).cast("timestamp"))
                .orderBy("batch_day").select("batch_day").collect()]

    def stage_annual_incremental(self, annual_raw: DataFrame, run_ts: datetime | None = None,
                                 max_batches: int | None = None) -> list:
        """Stage the landing days from the last committed one on, in day order.

        Every pending day is processed in one job: per key the winner is the
        candidate of the earliest day, lowest ``ingest_seq`` within it, exactly
        as one job per day would choose.  Days are then recorded in the batch
        log, so a restart resumes after the last committed day; ``max_batches``
        stops after that many days.  Returns the days committed by this call.
        """
        return self._stage_by_day("stg_annual", S.classify_annual(annual_raw), S.ANNUAL_KEY,
                                  ["indicator_name", "value"], run_ts or run_time(), max_batches)

    def stage_series_incremental(self, series_raw: DataFrame, run_ts: datetime | None = None,
                                 max_batches: int | None = None) -> list:
        """As :meth:`stage_annual_incremental` for sub-annual records."""
        return self._stage_by_day("stg_series", S.classify_series(series_raw), S.SERIES_KEY,
                                  ["series", "value"], run_ts or run_time(), max_batches)

    # -- star --------------------------------------------------------------
    def _build_path(self, build: str, name: str) -> str:
        return f"{self.root}/star/build={build}/{name}"

    def current_build(self) -> str | None:
        """The latest validated build, from the append-only build log."""
        try:
            row = (self.spark.read.schema(BUILD_LOG).parquet(self.path("star_builds"))
                   .orderBy(F.col("built_at").desc(), F.col("build").desc()).first())
        except AnalysisException:
            return None
        return row["build"] if row else None

    def _read_star(self, build: str) -> ST.Star:
        frames = {}
        for name, schema in STAR_TABLES.items():
            frames[name] = (self.spark.read.schema(schema).parquet(self._build_path(build, name))
                            .select(*[f.name for f in schema.fields]))
        return ST.Star(**frames)

    def star(self) -> ST.Star:
        """The star currently served; its tables are empty before the first build."""
        build = self.current_build()
        if build is None:
            return ST.Star(**{name: self.spark.createDataFrame([], schema)
                              for name, schema in STAR_TABLES.items()})
        if getattr(self, "_served", (None, None))[0] != build:
            self._served = (build, self._read_star(build))
        return self._served[1]

    def quality_report(self) -> DataFrame:
        """The report written with the star currently served."""
        build = self.current_build()
        if build is None:
            raise RuntimeError(f"no star has been built under {self.root}")
        return self.spark.read.schema(REPORT).parquet(self._build_path(build, "quality_report"))

    def staged_tables(self) -> dict[str, DataFrame]:
        return {"stg_annual": self.read("stg_annual"), "stg_series": self.read("stg_series")}

    def rebuild_star(self, catalogs: Catalogs, run_ts: datetime | None = None,
                     report=None) -> DataFrame:
        """Rebuild dimensions and facts from staging; serve them only if they validate.

        ``report``, when given, maps the staging and new star tables to a
        full quality report; it is written into the new build and its
        structural rows gate the star, so the checks run once.  Returns one
        row per star table with its row count.  Raises
        :class:`~annalist.operators.star.StarBuildError` or
        :class:`~annalist.operators.quality.QualityGateError`, leaving the
        served star unchanged, when the build or the gate fails.
        """
        run_ts = run_ts or run_time()
        build = run_id()
        stg = self.staged_tables()
        write = lambda df, name: df.write.parquet(self._build_path(build, name))
        write(ST.dim_country(catalogs.country_ref), "dim_country")
        write(ST.dim_indicator(stg["stg_annual"], catalogs.indicator_ref, catalogs.series_ref),
              "dim_indicator")
        write(ST.dim_time(stg["stg_annual"], stg["stg_series"], catalogs.series_ref, self.quarter_markers),
              "dim_time")
        dims = self._read_star_dims(build)
        facts = ST.fact_indicators(stg["stg_annual"], stg["stg_series"], catalogs.series_ref,
                                   dims, run_ts, self.quarter_markers)
        self._write_facts(facts, self._build_path(build, "fact_indicators"))
        built = self._read_star(build)
        tables = {**stg, **built.tables()}
        checks = report(tables) if report is not None else Q.structural_report(tables)
        checks.write.parquet(self._build_path(build, "quality_report"))
        stored = self.spark.read.schema(REPORT).parquet(self._build_path(build, "quality_report"))
        Q.enforce_gate(Q.structural_rows(stored))
        (self.spark.createDataFrame([(build, run_ts)], BUILD_LOG)
         .write.mode("append").parquet(self.path("star_builds")))
        return table_row_counts(built)

    def _write_facts(self, facts: DataFrame, path: str) -> None:
        """Write facts range-sorted on (indicator_id, country_id, time_id).

        Range partitioning spreads a busy indicator over several tasks and
        leaves each file a narrow indicator range, so a literal filter on
        ``indicator_id`` skips whole files and row groups by their min/max
        statistics.
        """
        # Finding the ranges reads the rows once more, so the joins behind them are run first.
        folder = run_folder(workspace(self.spark, "facts"))
        facts.write.parquet(folder)
        facts = self.spark.read.schema(facts.schema).parquet(folder)
        (facts.repartitionByRange("indicator_id", "country_id", "time_id")
         .sortWithinPartitions("indicator_id", "country_id", "time_id").write.parquet(path))

    def _read_star_dims(self, build: str) -> ST.Star:
        frames = {name: self.spark.read.schema(STAR_TABLES[name]).parquet(self._build_path(build, name))
                  for name in ["dim_country", "dim_indicator", "dim_time"]}
        return ST.Star(fact_indicators=None, **frames)


def table_row_counts(star: ST.Star) -> DataFrame:
    """Rows of each star table, duplicates included."""
    frames = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in star.tables().items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
