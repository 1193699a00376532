"""Physical plans of star queries: no Python, no nested loops, no single-task exchanges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from annalist.operators import staging as S
from annalist.plans import jobs
from annalist.session import read_source

STAR_QUERIES = ["annual_indicator", "monthly_series", "peak_observation", "peak_per_country",
                "yoy_change", "monthly_change", "rolling_12m_mean", "country_year_panel",
                "trend_fit", "coverage_matrix", "latest_value", "rebase_index", "fact_annual",
                "fact_monthly", "country_rank_per_year", "indicator_correlation"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", STAR_QUERIES)
def test_star_query_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for banned in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "BroadcastNestedLoopJoin",
                   "CartesianProduct", "SinglePartition"]:
        assert banned not in plan, f"{name}: {banned}"


def test_flagship_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.annual_indicator(spark, sf001))
    assert "EqualTo(indicator_id," in plan


def _scan_steps(df) -> list[str]:
    """What the plan does with each table it reads, up to the first exchange."""
    return [step.split("FileScan")[0] for step in _plan(df).split("Exchange") if "FileScan" in step]


@pytest.mark.parametrize("order", [["ingest_seq"], ["batch_day", "ingest_seq"]])
def test_staging_does_not_sort_the_feed(spark, sf001, order):
    raw = S.classify_annual(read_source(spark, sf001, "annual_raw")).withColumn("batch_day", F.to_date("landed_at"))
    steps = _scan_steps(S.settled(raw, S.ANNUAL_KEY, order, ["indicator_name", "value"]))
    assert steps and not [step for step in steps if "Sort" in step]
