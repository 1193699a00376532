"""The whole batch run: create tables, stage both feeds, rebuild the star,
validate it and write the quality report.

Run it as ``python -m annalist.plans.elt [--from-responses] SOURCE_DIR
WAREHOUSE_DIR``; it exits with status 1 when any step or the quality gate fails,
leaving the previously served star in place.  With ``--from-responses`` the
records are first extracted from the recorded API responses instead of being
read from the landed record tables.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from annalist.operators import quality as Q
from annalist.operators.quality import QualityGateError
from annalist.operators.star import StarBuildError
from annalist.plans.warehouse import Catalogs, StageReport, Warehouse
from annalist.schemas import STAR_TABLES
from annalist.session import prepare_local, read_source, run_time
from annalist.sources.pages import records_missing_keys


@dataclass
class Sources:
    """The landed feeds and catalogues of one source folder, read lazily."""

    annual_raw: DataFrame
    series_raw: DataFrame
    json_pages: DataFrame
    sdmx_docs: DataFrame
    country_ref: DataFrame
    indicator_ref: DataFrame
    series_ref: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Sources":
        return cls(**{name: read_source(spark, source_dir, name) for name in cls.__annotations__})

    def catalogs(self) -> Catalogs:
        return Catalogs(self.country_ref, self.indicator_ref, self.series_ref)


def check_tables(wh: Warehouse, src: Sources) -> dict[str, DataFrame]:
    """Every table the quality checks read: landed feeds, staging and the served star."""
    return {"annual_raw": src.annual_raw, "series_raw": src.series_raw,
            "country_ref": src.country_ref, **wh.staged_tables(), **wh.star().tables()}


def report(wh: Warehouse, src: Sources) -> DataFrame:
    return Q.quality_report(check_tables(wh, src), records_missing_keys(src.json_pages))


@dataclass
class RunResult:
    annual: StageReport
    series: StageReport
    report: DataFrame


def rebuild(wh: Warehouse, src: Sources, run_ts: datetime | None = None) -> DataFrame:
    """Rebuild the star and write the full quality report with it; rows per star table."""
    records = records_missing_keys(src.json_pages)
    feeds = {"annual_raw": src.annual_raw, "series_raw": src.series_raw,
             "country_ref": src.country_ref}
    return wh.rebuild_star(src.catalogs(), run_ts,
                           report=lambda tables: Q.quality_report({**feeds, **tables}, records))


def run_elt(spark: SparkSession, wh: Warehouse, src: Sources,
            run_ts: datetime | None = None) -> RunResult:
    """Stage, rebuild, validate and report; a rerun on the same input inserts nothing.

    The report is written with the new star build and returned from there.
    """
    run_ts = run_ts or run_time()
    wh.ensure_tables()
    annual = wh.stage_annual(src.annual_raw, run_ts)
    series = wh.stage_series(src.series_raw, run_ts)
    rebuild(wh, src, run_ts)
    return RunResult(annual=annual, series=series, report=wh.quality_report())


STEP = "step string, table_name string, row_count long, failed long"


def run_from_responses(spark: SparkSession, wh: Warehouse, src: Sources, landing: str,
                       run_ts: datetime | None = None, fail: bool = True) -> DataFrame:
    """Extract, load, transform and validate from recorded API responses.

    The annual records come from the JSON pages and the sub-annual records from
    the SDMX documents of ``src`` and are landed under ``landing``.  With ``fail``
    any failed request or series ends the run right after landing, before anything
    is staged, and so does a failed rebuild.  Otherwise what failed contributes
    nothing and the run goes on.

    Returns one row per step and table: rows extracted, staged or stored, and requests
    or series that failed, records quarantined or a rebuild that failed.
    """
    from annalist.sources import landing as L

    run_ts = run_ts or run_time()
    wh.ensure_tables()
    annual = L.extract_annual(spark, src.json_pages, f"{landing}/annual")
    series = L.extract_series(spark, src.sdmx_docs, src.series_ref, f"{landing}/series", strict=False)
    if fail:
        L.raise_if_any_failed(annual, series)
    steps = [("extract", "json_pages", annual.records.count(), annual.failed.count()),
             ("extract", "sdmx_docs", series.observations.count(), series.failed.count())]
    for table, staged in (("stg_annual", wh.stage_annual(annual.raw, run_ts)),
                          ("stg_series", wh.stage_series(series.raw, run_ts))):
        steps.append(("load", table, staged.inserted, staged.quarantined))
    try:
        stored = rebuild(wh, replace(src, annual_raw=annual.raw, series_raw=series.raw), run_ts).collect()
        steps += [("transform", r["table_name"], r["row_count"], 0) for r in stored]
    except (StarBuildError, QualityGateError):
        if fail:
            raise
        steps += [("transform", table, 0, 1) for table in STAR_TABLES]
    return spark.createDataFrame(steps, STEP)


def main(argv: list[str]) -> int:
    from_responses = "--from-responses" in argv
    argv = [a for a in argv if a != "--from-responses"]
    if len(argv) != 2:
        print("usage: python -m annalist.plans.elt [--from-responses] SOURCE_DIR WAREHOUSE_DIR",
              file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("annalist-elt").getOrCreate()
    prepare_local(spark)
    try:
        wh, src = Warehouse(spark, argv[1]), Sources.read(spark, argv[0])
        if from_responses:
            run_from_responses(spark, wh, src, f"{argv[1]}/landing").show(truncate=False)
        else:
            result = run_elt(spark, wh, src)
            print(f"annual: {result.annual}\nseries: {result.series}")
        wh.quality_report().orderBy("check_name", "table_name", "column_name").show(200, False)
    except Exception as exc:  # any failed step ends the run with status 1
        print(f"run failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
