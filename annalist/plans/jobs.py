"""Query entry points: each takes ``(spark, source_dir)`` plus optional parameters.

Every entry point is a :func:`job`: on a local session it first makes sure
there is a checkpoint folder and that Python workers can import the package.

``source_dir`` holds the landed tables (``annual_raw.parquet`` and the rest).
Queries over staging and the star first run the batch load into a warehouse
below the session's shared checkpoint folder, once per application and source
folder, then read the stored tables, as a dashboard reads a built warehouse.
"""

from __future__ import annotations

import functools
import os
import threading

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from annalist.functions import values as V
from annalist.operators import analytics as A
from annalist.operators import audits as AU
from annalist.operators import cycles as C
from annalist.operators import quality as Q
from annalist.operators import star as ST
from annalist.operators import stats as STA
from annalist.plans.elt import Sources, check_tables, rebuild, run_elt, run_from_responses
from annalist.plans import warehouse as WH
from annalist.plans.warehouse import Warehouse
from annalist.schemas import REPORT
from annalist.session import prepare_local, read_source, run_folder, source_key, source_state, workspace
from annalist.sources import landing as L
from annalist.sources import pages as PG
from annalist.sources import requests as RQ
from annalist.sources import sdmx as SX
from annalist.streaming import staging as STR

_BUILT: dict[tuple[str, str], tuple[tuple, Warehouse]] = {}
_LOCK = threading.Lock()

STAGE_ANNUAL_COLUMNS = ["country_code", "indicator_code", "indicator_name", "year", "value",
                        "ingest_seq", "loaded_at"]
STAGE_SERIES_COLUMNS = ["id_bank", "period", "series", "value", "ingest_seq", "loaded_at"]


def job(fn):
    """Mark a query entry point: it prepares a local session before it runs."""
    @functools.wraps(fn)
    def run(spark: SparkSession, source_dir: str, *args, **kwargs):
        prepare_local(spark)
        return fn(spark, source_dir, *args, **kwargs)
    return run


def _area(spark: SparkSession, source_dir: str, name: str) -> str:
    return workspace(spark, name, source_key(source_dir))


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse loaded from ``source_dir``.

    It is loaded on first use in this application and again whenever the source tables
    have changed since: new keys are staged and the star is rebuilt.
    """
    prepare_local(spark)
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir))
    with _LOCK:
        state = source_state(spark, source_dir, tuple(Sources.__annotations__))
        built, wh = _BUILT.get(key, (None, None))
        if built != state:
            wh = wh or Warehouse(spark, _area(spark, source_dir, "warehouse"))
            run_elt(spark, wh, Sources.read(spark, source_dir))
            _BUILT[key] = (state, wh)
        return wh


def _star(spark, source_dir) -> ST.Star:
    return warehouse(spark, source_dir).star()


# -- sources and landing --------------------------------------------------------
@job
def request_grid(spark, source_dir, host: str = RQ.DEFAULT_HOST):
    """One fetch request per catalogued country and annual indicator, plus one per series."""
    src = Sources.read(spark, source_dir)
    return RQ.request_grid(src.country_ref, src.indicator_ref, src.series_ref, host)


@job
def unanswered_requests(spark, source_dir, host: str = RQ.DEFAULT_HOST):
    """Planned requests with no recorded response, to find landing gaps."""
    src = Sources.read(spark, source_dir)
    grid = RQ.request_grid(src.country_ref, src.indicator_ref, src.series_ref, host)
    return RQ.unanswered_requests(grid, src.json_pages, src.sdmx_docs)


@job
def fetch_annual_pages(spark, source_dir, fail: bool = False):
    """Replay every annual request's fetch; land successful bodies; report each request."""
    return L.fetch_annual_pages(spark, read_source(spark, source_dir, "json_pages"),
                                _area(spark, source_dir, "landing"), fail)


@job
def fetch_sdmx_documents(spark, source_dir, fail: bool = False):
    """Replay every series fetch; land the successful document; report each series."""
    return L.fetch_sdmx_documents(spark, read_source(spark, source_dir, "sdmx_docs"),
                                  _area(spark, source_dir, "landing"), fail)


@job
def unwrap_pages(spark, source_dir):
    """Raw annual records of the first successful attempt of every page, text as received."""
    return PG.unwrap_pages(read_source(spark, source_dir, "json_pages"))


@job
def sdmx_observations(spark, source_dir):
    """Observations of every well-formed document; malformed documents are counted
    into ``sdmx_malformed`` in the landing area."""
    src = Sources.read(spark, source_dir)
    area = run_folder(_area(spark, source_dir, "landing"))
    shredded = SX.shred_documents(SX.usable_documents(src.sdmx_docs))
    shredded.write.parquet(f"{area}/sdmx_shredded")
    shredded = spark.read.parquet(f"{area}/sdmx_shredded")
    (SX.malformed_documents(shredded).agg(F.count(F.lit(1)).alias("malformed_documents"))
     .write.parquet(f"{area}/sdmx_malformed"))
    return SX.observation_rows(shredded, src.series_ref)


@job
def raw_json_roundtrip(spark, source_dir):
    """Land annual_raw as JSON Lines with NULL fields kept and read it back exactly."""
    return L.json_roundtrip(spark, read_source(spark, source_dir, "annual_raw"),
                            f"{_area(spark, source_dir, 'landing')}/annual_raw_jsonl")


@job
def extract_annual(spark, source_dir, fail: bool = False):
    """Fetch, unwrap and land the records of every annual request that did not fail."""
    extract = L.extract_annual(spark, read_source(spark, source_dir, "json_pages"),
                               _area(spark, source_dir, "landing"))
    if fail:
        extract.raise_if_failed()
    return extract.records


@job
def extract_series(spark, source_dir, fail: bool = False):
    """Fetch, shred and land the observations of every series whose fetch succeeded."""
    src = Sources.read(spark, source_dir)
    extract = L.extract_series(spark, src.sdmx_docs, src.series_ref,
                               _area(spark, source_dir, "landing"))
    if fail:
        extract.raise_if_failed()
    return extract.observations


@job
def label_series(spark, source_dir):
    """Every landed sub-annual record named from the series catalogue."""
    src = Sources.read(spark, source_dir)
    labelled = SX.label(src.series_raw.drop("series"), src.series_ref)
    return labelled.select("ingest_seq", "id_bank", "period", "value",
                           F.col("series").alias("label"))


@job
def period_window(spark, source_dir, start: int = 2015, end: int = 2025):
    """Landed annual records whose year lies in an inclusive window."""
    raw = read_source(spark, source_dir, "annual_raw")
    year = V.integer(F.col("date"))
    return raw.where(year.between(start, end))


# -- staging --------------------------------------------------------------------
@job
def stage_annual(spark, source_dir):
    """The staged annual rows: first write wins per country, indicator and year."""
    return warehouse(spark, source_dir).read("stg_annual").select(*STAGE_ANNUAL_COLUMNS)


@job
def stage_series(spark, source_dir):
    """The staged sub-annual rows: first write wins per series id and period."""
    return warehouse(spark, source_dir).read("stg_series").select(*STAGE_SERIES_COLUMNS)


def _incremental(spark, source_dir, feed: str) -> Warehouse:
    wh = Warehouse(spark, _area(spark, source_dir, "incremental"))
    wh.ensure_tables((feed,))
    return wh


@job
def stage_annual_incremental(spark, source_dir, max_batches: int | None = None):
    """Annual staging by landing day, resumable after the last committed day."""
    wh = _incremental(spark, source_dir, "annual")
    wh.stage_annual_incremental(read_source(spark, source_dir, "annual_raw"),
                                max_batches=max_batches)
    cols = STAGE_ANNUAL_COLUMNS[:-1] + ["batch_day", "loaded_at"]
    return wh.read("stg_annual").select(*cols)


@job
def stage_series_incremental(spark, source_dir, max_batches: int | None = None):
    """Sub-annual staging by landing day, resumable after the last committed day."""
    wh = _incremental(spark, source_dir, "series")
    wh.stage_series_incremental(read_source(spark, source_dir, "series_raw"),
                                max_batches=max_batches)
    cols = STAGE_SERIES_COLUMNS[:-1] + ["batch_day", "loaded_at"]
    return wh.read("stg_series").select(*cols)


def _stream_source(spark, source_dir, name) -> tuple[str, str]:
    """Folder and file pattern under which the landed table ``name`` lies."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    files = spark.read.parquet(path).inputFiles()
    if any(f.rstrip("/").endswith(f"/{name}.parquet") for f in files):
        return source_dir, f"{name}.parquet"
    return path, "*.parquet"


@job
def stage_annual_stream(spark, source_dir):
    """Annual staging from the landed table read as a checkpointed stream."""
    area = _area(spark, source_dir, "stream")
    wh = Warehouse(spark, f"{area}/warehouse")
    folder, pattern = _stream_source(spark, source_dir, "annual_raw")
    STR.stage_annual_stream(spark, wh, folder, f"{area}/checkpoints/annual", pattern)
    return wh.read("stg_annual").select(*STAGE_ANNUAL_COLUMNS)


@job
def stage_series_stream(spark, source_dir):
    """Sub-annual staging from the landed table read as a checkpointed stream."""
    area = _area(spark, source_dir, "stream")
    wh = Warehouse(spark, f"{area}/warehouse")
    folder, pattern = _stream_source(spark, source_dir, "series_raw")
    STR.stage_series_stream(spark, wh, folder, f"{area}/checkpoints/series", pattern)
    return wh.read("stg_series").select(*STAGE_SERIES_COLUMNS)


@job
def streaming_landing_counts(spark, source_dir):
    """Per UTC landing day, rows landed, staging candidates and quarantined rows."""
    area = _area(spark, source_dir, "stream")
    folder, pattern = _stream_source(spark, source_dir, "annual_raw")
    return STR.landing_counts(spark, folder, f"{area}/checkpoints/landing_counts",
                              f"{area}/landing_counts", pattern)


# -- star -------------------------------------------------------------------------
@job
def dim_country(spark, source_dir):
    """The country dimension of the served star."""
    return _star(spark, source_dir).dim_country


@job
def dim_indicator(spark, source_dir):
    """The indicator dimension of the served star."""
    return _star(spark, source_dir).dim_indicator


@job
def dim_time(spark, source_dir):
    """The time dimension of the served star: annual, monthly and quarterly periods."""
    return _star(spark, source_dir).dim_time


@job
def fact_annual(spark, source_dir):
    """Staged annual rows resolved to dimension ids, with natural keys."""
    wh = warehouse(spark, source_dir)
    return ST.fact_annual(wh.read("stg_annual"), wh.star())


@job
def fact_monthly(spark, source_dir):
    """Staged monthly series rows resolved to dimension ids, with natural keys."""
    wh = warehouse(spark, source_dir)
    return ST.fact_monthly(wh.read("stg_series"), read_source(spark, source_dir, "series_ref"),
                           wh.star())


@job
def fact_quarterly(spark, source_dir):
    """Staged quarterly series rows resolved to dimension ids, with natural keys."""
    wh = warehouse(spark, source_dir)
    return ST.fact_quarterly(wh.read("stg_series"), read_source(spark, source_dir, "series_ref"),
                             wh.star())


@job
def quarter_marker_impact(spark, source_dir, markers: str = "TQ"):
    """Quarterly facts that appear, change or vanish when other letters mark a quarter."""
    wh = warehouse(spark, source_dir)
    return ST.quarter_marker_impact(wh.read("stg_series"), read_source(spark, source_dir, "series_ref"),
                                    wh.star().dim_country, markers)


@job
def fact_indicators(spark, source_dir):
    """The mixed-grain fact table of the served star."""
    return _star(spark, source_dir).fact_indicators


@job
def rebuild_star(spark, source_dir):
    """Rebuild and validate the star from staging; rows per star table."""
    wh = warehouse(spark, source_dir)
    return rebuild(wh, Sources.read(spark, source_dir))


@job
def table_row_counts(spark, source_dir):
    """Rows of each table of the served star."""
    return WH.table_row_counts(_star(spark, source_dir))


@job
def elt_full_run(spark, source_dir):
    """The whole batch run into a fresh warehouse; returns its quality report."""
    wh = Warehouse(spark, _area(spark, source_dir, "elt"))
    return run_elt(spark, wh, Sources.read(spark, source_dir)).report


@job
def elt_from_responses(spark, source_dir, fail: bool = False):
    """The batch run fed from the recorded API responses; rows and failures of every step."""
    area = _area(spark, source_dir, "responses")
    return run_from_responses(spark, Warehouse(spark, run_folder(f"{area}/warehouse")),
                              Sources.read(spark, source_dir), f"{area}/landing", fail=fail)


# -- quality ----------------------------------------------------------------------
def _tables(spark, source_dir):
    return check_tables(warehouse(spark, source_dir), Sources.read(spark, source_dir))


@job
def check_not_empty(spark, source_dir):
    """Whether each landed feed and star table holds at least one row."""
    return Q.check_not_empty(_tables(spark, source_dir))


@job
def check_required_keys(spark, source_dir):
    """JSON records lacking a required key; a key with a null value is present."""
    return Q.check_required_keys(PG.records_missing_keys(read_source(spark, source_dir, "json_pages")))


@job
def check_coverage(spark, source_dir):
    """Catalogued countries that never occur in the landed annual feed."""
    src = Sources.read(spark, source_dir)
    return Q.check_coverage(src.annual_raw, src.country_ref)


@job
def check_row_count(spark, source_dir):
    """Whether the country dimension has one row per catalogued country."""
    t = _tables(spark, source_dir)
    return Q.check_row_count(t["dim_country"], t["country_ref"])


@job
def check_not_null(spark, source_dir):
    """NULLs in the required columns of the staging and star tables."""
    return Q.check_not_null(_tables(spark, source_dir))


@job
def check_unique(spark, source_dir):
    """Repeated natural keys in the staging and star tables."""
    return Q.check_unique(_tables(spark, source_dir))


@job
def check_foreign_keys(spark, source_dir):
    """Fact rows whose dimension ids are missing from their dimension."""
    return Q.check_foreign_keys(_tables(spark, source_dir))


@job
def check_column_bounds(spark, source_dir):
    """Staged texts wider than declared and values beyond twenty digits."""
    return Q.check_column_bounds(_tables(spark, source_dir))


@job
def quality_report(spark, source_dir):
    """All checks in one report, as written with the served star."""
    return warehouse(spark, source_dir).quality_report()


@job
def quality_gate(spark, source_dir):
    """The gate summary, written beside the warehouse; raises when the gate fails."""
    wh = warehouse(spark, source_dir)
    structural = Q.structural_report(_tables(spark, source_dir))
    folder = run_folder(wh.path("gate_reports"))
    structural.write.parquet(folder)
    structural = spark.read.schema(REPORT).parquet(folder)
    Q.enforce_gate(structural)
    return Q.gate_summary(structural)


# -- analytics --------------------------------------------------------------------
@job
def annual_indicator(spark, source_dir, code: str = A.INFLATION):
    """One annual indicator for every country and year, by year then country name."""
    return A.annual_indicator(_star(spark, source_dir), code)


@job
def monthly_series(spark, source_dir, series: str = A.DEFAULT_MONTHLY):
    """One monthly series with a first-of-month date, by year and month."""
    return A.monthly_series(_star(spark, source_dir), series)


@job
def quarterly_series(spark, source_dir, series: str = A.DEFAULT_QUARTERLY):
    """One quarterly series, by year and quarter."""
    return A.quarterly_series(_star(spark, source_dir), series)


@job
def peak_observation(spark, source_dir, code: str = A.INFLATION):
    """The annual observation with the largest value of one indicator."""
    return A.peak_observation(_star(spark, source_dir), code)


@job
def peak_summary(spark, source_dir, code: str = A.INFLATION):
    """The peak observation labelled with its value to one decimal."""
    return A.peak_summary(_star(spark, source_dir), code)


@job
def chart_inflation(spark, source_dir):
    """Dataset of the inflation chart."""
    return A.annual_indicator(_star(spark, source_dir), A.INFLATION)


@job
def chart_unemployment(spark, source_dir):
    """Dataset of the unemployment chart."""
    return A.annual_indicator(_star(spark, source_dir), A.UNEMPLOYMENT)


@job
def chart_gdp(spark, source_dir):
    """Dataset of the GDP chart, with values in billions."""
    return A.with_billions(A.annual_indicator(_star(spark, source_dir), A.GDP))


@job
def chart_monthly_cpi(spark, source_dir):
    """Dataset of the monthly price index chart."""
    return A.monthly_series(_star(spark, source_dir), A.DEFAULT_MONTHLY)


@job
def peak_per_country(spark, source_dir, code: str = A.INFLATION):
    """Each country's peak year and value of one annual indicator."""
    return A.peak_per_country(_star(spark, source_dir), code)


@job
def same_year_gap(spark, source_dir, code: str = A.UNEMPLOYMENT, country_a: str | None = None,
                  country_b: str | None = None):
    """The gap between two countries in every year both report one indicator."""
    star = _star(spark, source_dir)
    if country_a is None or country_b is None:
        picked = {r["country_id"]: r["country_code"] for r in
                  star.dim_country.where(F.col("country_id").isin(13, 14)).collect()}
        country_a = country_a or picked.get(13)
        country_b = country_b or picked.get(14)
    return A.same_year_gap(star, code, country_a, country_b)


@job
def period_change(spark, source_dir, code: str = A.GDP, start: int = 2015, end: int = 2024):
    """Per country, change of one annual indicator between two years."""
    return A.period_change(_star(spark, source_dir), code, start, end)


@job
def crisis_impact(spark, source_dir, crisis: int = 2022):
    """Per country, size of a crisis year's shock to inflation, unemployment and GDP, and when it was over."""
    return C.crisis_impact(_star(spark, source_dir), crisis)


@job
def seasonal_adjustment(spark, source_dir):
    """Every monthly and quarterly series with its trend and without its seasonal pattern."""
    return C.seasonal_adjustment(_star(spark, source_dir))


@job
def yoy_change(spark, source_dir):
    """Year-over-year change of every annual series."""
    return A.yoy_change(_star(spark, source_dir))


@job
def monthly_change(spark, source_dir):
    """Twelve-month percent change of every monthly series."""
    return A.monthly_change(_star(spark, source_dir))


@job
def quarterly_change(spark, source_dir):
    """Percent change of every quarterly series against a year earlier."""
    return A.quarterly_change(_star(spark, source_dir))


@job
def country_rank_per_year(spark, source_dir, code: str = A.INFLATION):
    """Countries ranked by one annual indicator within each year."""
    return A.country_rank_per_year(_star(spark, source_dir), code)


@job
def annual_mean_of_monthly(spark, source_dir):
    """Calendar-year mean of every monthly series, without filling months."""
    return A.annual_mean_of_monthly(_star(spark, source_dir))


@job
def quarterly_mean_of_monthly(spark, source_dir):
    """Calendar-quarter mean of every monthly series, without filling months."""
    return A.quarterly_mean_of_monthly(_star(spark, source_dir))


@job
def source_agreement(spark, source_dir):
    """Published annual figures next to those that monthly and quarterly series imply."""
    return A.source_agreement(_star(spark, source_dir))


@job
def rolling_12m_mean(spark, source_dir):
    """Trailing twelve-month mean of every monthly series."""
    return A.rolling_12m_mean(_star(spark, source_dir))


@job
def coverage_matrix(spark, source_dir):
    """Years present, first, last and missing of every annual series."""
    return A.coverage_matrix(_star(spark, source_dir))


@job
def series_gap_report(spark, source_dir):
    """Periods present, first, last and missing of every sub-annual series."""
    return A.series_gap_report(_star(spark, source_dir))


@job
def latest_value(spark, source_dir):
    """Latest reported annual value of every series."""
    return A.latest_value(_star(spark, source_dir))


@job
def rebase_index(spark, source_dir, base_year: int = 2015):
    """Every monthly series rebased to 100 in a base year."""
    return A.rebase_index(_star(spark, source_dir), base_year)


@job
def country_year_panel(spark, source_dir):
    """The four headline annual indicators side by side per country and year."""
    return A.country_year_panel(_star(spark, source_dir))


@job
def indicator_correlation(spark, source_dir):
    """Per country, correlation of inflation and unemployment."""
    return A.indicator_correlation(_star(spark, source_dir))


@job
def trend_fit(spark, source_dir):
    """Least-squares linear trend of every annual series."""
    return A.trend_fit(_star(spark, source_dir))


@job
def approx_value_quantiles(spark, source_dir):
    """Approximate quartiles of every indicator's annual values."""
    return A.approx_value_quantiles(_star(spark, source_dir))


@job
def approx_distinct_keys(spark, source_dir):
    """Estimated distinct country-year keys per indicator in the landed feed."""
    return STA.approx_distinct_keys(read_source(spark, source_dir, "annual_raw"))


@job
def approx_heavy_countries(spark, source_dir, min_share: float = 0.05):
    """Country codes holding at least a given share of the landed rows."""
    return STA.approx_heavy_countries(read_source(spark, source_dir, "annual_raw"), min_share)


@job
def country_clusters(spark, source_dir, k: int = 4):
    """Countries grouped by recent inflation, unemployment and growth."""
    return STA.country_clusters(_star(spark, source_dir), k)


@job
def next_year_forecast(spark, source_dir):
    """Next year's value of each headline indicator per country."""
    return STA.next_year_forecast(_star(spark, source_dir))


@job
def forecast_backtest(spark, source_dir):
    """Forecasts of past years from earlier ones; mean errors are stored in the forecast area."""
    folder = run_folder(_area(spark, source_dir, "forecasts"))
    STA.forecast_backtest(_star(spark, source_dir)).write.parquet(f"{folder}/backtest")
    scored = spark.read.parquet(f"{folder}/backtest")
    STA.forecast_errors(scored).write.parquet(f"{folder}/errors")
    return scored


@job
def forecast_errors(spark, source_dir):
    """Mean error of the forecasts per indicator, next to that of "same as last year"."""
    return STA.forecast_errors(STA.forecast_backtest(_star(spark, source_dir)))


@job
def country_peer_gap(spark, source_dir, code: str = A.INFLATION):
    """Each country's yearly gap to the median of the countries similar to it."""
    return STA.country_peer_gap(_star(spark, source_dir), code)


# -- audits -----------------------------------------------------------------------
@job
def period_shape_audit(spark, source_dir):
    """Staged sub-annual periods by whether their shape yields a fact."""
    wh = warehouse(spark, source_dir)
    return AU.period_shape_audit(wh.read("stg_series"), read_source(spark, source_dir, "series_ref"))


@job
def value_parse_audit(spark, source_dir):
    """Every landed value text classified, per feed."""
    return AU.value_parse_audit({"annual_raw": read_source(spark, source_dir, "annual_raw"),
                                 "series_raw": read_source(spark, source_dir, "series_raw")})


@job
def indicator_name_conflicts(spark, source_dir):
    """Staged annual codes with several names or a NULL name."""
    return AU.indicator_name_conflicts(warehouse(spark, source_dir).read("stg_annual"))


@job
def series_catalog_check(spark, source_dir):
    """Series names shared by several catalogue ids and whether they agree."""
    return ST.series_catalog_conflicts(read_source(spark, source_dir, "series_ref"))


@job
def dropped_rows_report(spark, source_dir):
    """Staged rows that yield no fact, by reason."""
    wh = warehouse(spark, source_dir)
    src = Sources.read(spark, source_dir)
    return AU.dropped_rows_report(wh.read("stg_annual"), wh.read("stg_series"), src.country_ref,
                                  src.series_ref)


@job
def revision_log(spark, source_dir):
    """Landed annual records ignored because an earlier record claimed their key."""
    staged = warehouse(spark, source_dir).read("stg_annual")
    return AU.revision_log(read_source(spark, source_dir, "annual_raw"), staged)


@job
def annual_value_history(spark, source_dir):
    """Every value an annual observation has had, to read the data as known on any date."""
    return AU.annual_value_history(read_source(spark, source_dir, "annual_raw"))


@job
def restated_facts(spark, source_dir):
    """Facts whose latest published value differs from the stored one.

    The whole restated fact table is written below the landing area; staging and the star stay.
    """
    wh, src = warehouse(spark, source_dir), Sources.read(spark, source_dir)
    facts = AU.restated_facts(src.annual_raw, src.series_raw, wh.read("stg_annual"), wh.read("stg_series"),
                              src.series_ref, wh.star().dim_country)
    folder = run_folder(_area(spark, source_dir, "restated_facts"))
    facts.write.parquet(folder)
    return spark.read.schema(facts.schema).parquet(folder).where("value_old != value_new")


@job
def revision_anomalies(spark, source_dir, threshold: float = 0.1):
    """Revisions moving a staged value by more than a relative threshold."""
    staged = warehouse(spark, source_dir).read("stg_annual")
    return AU.revision_anomalies(read_source(spark, source_dir, "annual_raw"), threshold, staged)


@job
def landing_duplicates(spark, source_dir):
    """Rows landed twice, identical in every column, per raw table."""
    return AU.landing_duplicates({name: read_source(spark, source_dir, name) for name in
                                  ["annual_raw", "series_raw", "sdmx_docs", "json_pages"]})


@job
def fetch_retry_stats(spark, source_dir):
    """Recorded fetch attempts by attempt number and status."""
    return AU.fetch_retry_stats(read_source(spark, source_dir, "json_pages"))
