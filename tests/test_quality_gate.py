"""The quality gate on a made-up broken star: it fails and names each failed check."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from annalist.operators import quality as Q
from annalist.schemas import DIM_COUNTRY, DIM_INDICATOR, DIM_TIME, FACT_INDICATORS, STG_ANNUAL, STG_SERIES


def test_gate_names_failed_checks(spark):
    t = datetime(2026, 1, 1)
    tables = {
        "stg_annual": spark.createDataFrame(
            [("FRA", "X", "Name", 2020, Decimal("1.0000"), 1, t, None)], STG_ANNUAL),
        "stg_series": spark.createDataFrame([], STG_SERIES),
        "dim_country": spark.createDataFrame([(1, "FRA", "France")], DIM_COUNTRY),
        "dim_indicator": spark.createDataFrame([(1, "X", "Name", None, "annual_api")], DIM_INDICATOR),
        "dim_time": spark.createDataFrame([(1, "annual", 2020, None, None)], DIM_TIME),
        # Made-up fact rows: one points at a country id the dimension lacks.
        "fact_indicators": spark.createDataFrame(
            [(1, 1, 1, 1, Decimal("1.0000"), t), (None, 9, 1, 1, Decimal("2.0000"), t)],
            FACT_INDICATORS),
    }
    report = Q.structural_report(tables)
    summary = Q.gate_summary(report).collect()[0]
    assert summary["failed"] == 2 and not summary["passed"]
    with pytest.raises(Q.QualityGateError) as err:
        Q.enforce_gate(report)
    assert "not_null fact_indicators.fact_id" in str(err.value)
    assert "foreign_key fact_indicators.country_id" in str(err.value)
