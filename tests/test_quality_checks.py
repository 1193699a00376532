"""Every quality check on small made-up tables that break it, next to ones that pass."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from annalist.operators import quality as Q
from annalist.schemas import (ANNUAL_RAW, COUNTRY_REF, DIM_COUNTRY, DIM_INDICATOR, DIM_TIME, FACT_INDICATORS,
                              SERIES_RAW, STG_ANNUAL, STG_SERIES)
from tests.golden import annual_raw

T0 = datetime(2026, 1, 1)
ONE = Decimal("1.0000")


@pytest.fixture
def tables(spark):
    """A sound warehouse of one fact."""
    make = spark.createDataFrame
    return {
        "annual_raw": annual_raw(spark), "series_raw": make([], SERIES_RAW),
        "stg_annual": make([("FRA", "X", "Name", 2020, ONE, 1, T0, None)], STG_ANNUAL),
        "stg_series": make([], STG_SERIES),
        "dim_country": make([(1, "FRA", "France")], DIM_COUNTRY),
        "dim_indicator": make([(1, "X", "Name", None, "annual_api")], DIM_INDICATOR),
        "dim_time": make([(1, "annual", 2020, None, None)], DIM_TIME),
        "fact_indicators": make([(1, 1, 1, 1, ONE, T0)], FACT_INDICATORS),
    }


def failed(report):
    return {(r.table_name, r.column_name): r.observed for r in report.collect() if not r.passed}


def test_emptiness(spark, tables):
    assert failed(Q.check_not_empty(tables)) == {("series_raw", ""): 0}
    tables["dim_time"] = tables["dim_time"].limit(0)
    assert failed(Q.check_not_empty(tables, Q.STAR_NAMES)) == {("dim_time", ""): 0}


def test_coverage_counts_countries_without_a_record(spark, tables):
    refs = spark.createDataFrame([(1, "FRA", "France"), (2, "PRT", "Portugal"), (3, "NLD", "Netherlands")], COUNTRY_REF)
    assert failed(Q.check_coverage(tables["annual_raw"], refs)) == {("annual_raw", "countryiso3code"): 2}
    assert failed(Q.check_coverage(tables["annual_raw"], refs.where("position = 1"))) == {}
    assert failed(Q.check_coverage(spark.createDataFrame([], ANNUAL_RAW), refs)) == {("annual_raw", "countryiso3code"): 3}


def test_row_count_compares_dimension_and_catalogue(spark, tables):
    refs = spark.createDataFrame([(1, "FRA", "France"), (2, "PRT", "Portugal")], COUNTRY_REF)
    assert failed(Q.check_row_count(tables["dim_country"], refs)) == {("dim_country", ""): 1}
    assert failed(Q.check_row_count(tables["dim_country"], refs.limit(1))) == {}


def test_uniqueness_counts_repeated_keys_and_treats_nulls_as_equal(spark, tables):
    assert failed(Q.check_unique(tables)) == {}
    tables["stg_annual"] = tables["stg_annual"].unionByName(tables["stg_annual"])
    tables["dim_time"] = tables["dim_time"].unionByName(tables["dim_time"])
    assert failed(Q.check_unique(tables)) == {("stg_annual", "country_code,indicator_code,year"): 1,
                                              ("dim_time", "period_type,year,month,quarter"): 1}


def test_bounds_count_wide_texts_and_large_values(spark, tables):
    assert failed(Q.check_column_bounds(tables)) == {}
    # The largest double below the limit is in bounds.
    tables["stg_annual"] = spark.createDataFrame(
        [("F" * 11, "X" * 51, "N" * 200, 2020, Decimal("9999999999999998.0000"), 1, T0, None),
         ("FRA", "X", "Name", 2021, Decimal("-9999999999999999.9999"), 2, T0, None)], STG_ANNUAL)
    assert failed(Q.check_column_bounds(tables)) == {
        ("stg_annual", "country_code"): 1, ("stg_annual", "indicator_code"): 1, ("stg_annual", "value"): 1}


def test_required_keys(spark):
    records = spark.createDataFrame([(True,), (False,), (True,)], "missing_required boolean")
    assert failed(Q.check_required_keys(records, "series_raw")) == {("series_raw", ""): 2}
    assert failed(Q.check_required_keys(records.where("NOT missing_required"))) == {}
