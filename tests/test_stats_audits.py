"""Estimates and audits checked against brute-force versions on the test tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from annalist.operators import stats as STA
from annalist.operators.sizing import sequential_ids
from annalist.operators.star import Star
from annalist.plans import jobs
from annalist.session import read_source


def test_distinct_keys_within_five_percent(spark, sf001):
    raw = read_source(spark, sf001, "annual_raw")
    est = {r["indicator_code"]: r["keys"] for r in STA.approx_distinct_keys(raw).collect()}
    exact = {r["code"]: r["n"] for r in raw.groupBy(F.col("indicator.id").alias("code")).agg(
        F.count_distinct(F.struct(F.coalesce("countryiso3code", F.lit("\0")),
                                  F.col("countryiso3code").isNull(),
                                  F.coalesce("date", F.lit("\0")), F.col("date").isNull())).alias("n"))
        .collect()}
    assert est.keys() == exact.keys()
    for code, n in exact.items():
        assert abs(est[code] - n) <= 0.05 * n, code


def test_heavy_countries_exact(spark, sf001):
    raw = read_source(spark, sf001, "annual_raw")
    total = raw.count()
    got = {r["countryiso3code"]: r["est_rows"] for r in STA.approx_heavy_countries(raw).collect()}
    exact = {r["countryiso3code"]: r["count"] for r in raw.groupBy("countryiso3code").count().collect()}
    assert got == {c: n for c, n in exact.items() if n / total >= 0.05}


def test_quantiles_rank_within_one_percent(spark, sf001):
    star = jobs.warehouse(spark, sf001).star()
    from annalist.operators.analytics import approx_value_quantiles, facts_view
    values = {}
    for r in facts_view(star, "annual").select("indicator_code", "value").collect():
        values.setdefault(r["indicator_code"], []).append(float(r["value"]))
    for r in approx_value_quantiles(star).collect():
        vals = sorted(values[r["indicator_code"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in [(0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])]:
            assert got in vals
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def _linear_star(spark):
    """A made-up star: one country, GDP rising by exactly 10 a year, inflation constant."""
    dc = spark.createDataFrame([(1, "AAA", "Alpha")], "country_id int, country_code string, country_name string")
    di = spark.createDataFrame([(1, "MA.GDP.CUR.USD", "GDP", None, "annual_api"),
                                (2, "MA.CPI.INFL.PCT", "CPI", None, "annual_api")],
                               "indicator_id int, indicator_code string, indicator_name string, unit string, source string")
    years = list(range(2010, 2021))
    dt = spark.createDataFrame([(i + 1, "annual", y, None, None) for i, y in enumerate(years)],
                               "time_id int, period_type string, year int, month int, quarter int")
    facts = [(k, 1, 1, i + 1, 100 + 10 * (y - 2010), datetime(2026, 1, 1)) for k, (i, y) in enumerate(enumerate(years))]
    facts += [(100 + i, 1, 2, i + 1, 2, datetime(2026, 1, 1)) for i, _ in enumerate(years)]
    from decimal import Decimal
    ft = spark.createDataFrame([(a, b, c, d, Decimal(v), t) for a, b, c, d, v, t in facts],
                               "fact_id long, country_id int, indicator_id int, time_id int, value decimal(20,4), loaded_at timestamp")
    return Star(dc, di, dt, ft)


def test_forecast_extends_a_linear_history_exactly(spark):
    rows = {r["indicator_code"]: r for r in STA.next_year_forecast(_linear_star(spark)).collect()}
    gdp = rows["MA.GDP.CUR.USD"]
    assert gdp["forecast_year"] == 2021 and gdp["method"] == "average_change"
    assert gdp["forecast"] == pytest.approx(210.0)
    assert rows["MA.CPI.INFL.PCT"]["forecast"] == pytest.approx(2.0)


def test_forecast_scores_held_out_last_year(spark, sf001):
    """Held out: forecasts from history before each series' last year, error against that year."""
    star = jobs.warehouse(spark, sf001).star()
    from annalist.operators.analytics import facts_view
    facts = facts_view(star, "annual")
    last = facts.groupBy("country_code", "indicator_code").agg(F.max("year").alias("last"))
    history = facts.join(last, ["country_code", "indicator_code"]).where(F.col("year") < F.col("last"))
    held = facts.join(last, ["country_code", "indicator_code"]).where(F.col("year") == F.col("last"))
    trimmed = Star(star.dim_country, star.dim_indicator, star.dim_time,
                   star.fact_indicators.join(
                       star.fact_indicators.join(star.dim_time, "time_id")
                       .join(star.dim_country, "country_id").join(star.dim_indicator, "indicator_id")
                       .join(last, ["country_code", "indicator_code"])
                       .where(F.col("year") < F.col("last")).select("fact_id"), "fact_id", "left_semi"))
    fc = STA.next_year_forecast(trimmed)
    scored = fc.join(held, ["country_code", "indicator_code"]).where(
        F.col("forecast_year") == F.col("year"))
    n = scored.count()
    assert n > 0 and history.count() > 0
    # Against "same as last year", in units of each series' own level.
    level = F.abs(F.col("last_value").cast("double")) + 1
    ours, same = scored.agg(F.avg(F.abs(F.col("forecast") - F.col("value").cast("double")) / level),
                            F.avg(F.abs(F.col("last_value") - F.col("value")).cast("double") / level)).first()
    assert ours <= 1.05 * same


def test_backtest_beats_same_as_last_year_and_ignores_later_facts(spark, data_dir):
    star = jobs.warehouse(spark, f"{data_dir}/sf0.1").star()
    scored = STA.forecast_backtest(star)
    errors = STA.forecast_errors(scored).where("n >= 1000").collect()
    assert errors and all(r["forecast_error"] < r["same_as_last_year_error"] for r in errors)
    early = star.fact_indicators.join(star.dim_time.where("year <= 2015").select("time_id"), "time_id", "left_semi")
    told = lambda df: {tuple(r)[:3]: r["forecast"] for r in df.where("year <= 2015").collect()}
    assert told(scored) == told(STA.forecast_backtest(Star(star.dim_country, star.dim_indicator, star.dim_time, early)))


def test_backtest_agrees_with_the_forecast(spark):
    star = _linear_star(spark)
    last = {r["indicator_code"]: r["forecast"] for r in STA.forecast_backtest(star).where("year = 2020").collect()}
    early = star.fact_indicators.join(star.dim_time.where("year < 2020").select("time_id"), "time_id", "left_semi")
    ahead = STA.next_year_forecast(Star(star.dim_country, star.dim_indicator, star.dim_time, early)).collect()
    assert last == {r["indicator_code"]: r["forecast"] for r in ahead}


def test_peer_gaps_are_taken_from_the_median_of_the_cluster(spark, sf001):
    from statistics import median

    rows = jobs.country_peer_gap(spark, sf001).collect()
    assert len(rows) == jobs.annual_indicator(spark, sf001).where("value IS NOT NULL").count()
    groups, clusters = {}, {}
    for r in rows:
        groups.setdefault((r["year"], r["cluster"]), []).append(float(r["value"]))
        assert clusters.setdefault(r["country_code"], r["cluster"]) == r["cluster"]
    for r in rows:
        middle = median(groups[r["year"], r["cluster"]])
        assert r["peer_median"] == pytest.approx(middle) and r["gap"] == pytest.approx(float(r["value"]) - middle)


def test_clusters_hold_every_country(spark, data_dir):
    star = jobs.warehouse(spark, f"{data_dir}/sf0.001").star()
    out = STA.country_clusters(star, k=3).collect()
    assert len({r["country_code"] for r in out}) == len(out) == star.dim_country.count()
    assert all(0 <= r["cluster"] < 3 for r in out)


def test_restated_facts_take_the_last_landed_number(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    restated = jobs.restated_facts(spark, source).collect()
    current = {tuple(r)[:3]: r["value"] for r in jobs.annual_value_history(spark, source).where("valid_to IS NULL").collect()}
    first = {(r["country_code"], r["indicator_code"], r["year"]): r["value"] for r in jobs.fact_annual(spark, source).collect()}
    assert {(r["country_code"], r["indicator_code"], r["year"]): (r["value_old"], r["value_new"])
            for r in restated if r["period_type"] == "annual"} == {k: (v, current[k]) for k, v in first.items() if current[k] != v}

    last = {}
    for r in spark.read.parquet(f"{source}/series_raw.parquet").collect():
        if r["value"] and r["value"].lower() != "nan":
            key = (r["id_bank"], r["period"])
            last[key] = max(last.get(key, (r["landed_at"], r["ingest_seq"])), (r["landed_at"], r["ingest_seq"]))
    changed = [r for r in restated if r["period_type"] != "annual"]
    assert changed and {r["ingest_seq"] for r in changed} <= {seq for _, seq in last.values()}


def test_sequential_ids_follow_the_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).cast("string").alias("k"))
    ids = {r["k"]: r["id"] for r in sequential_ids(df, ["k"], "id").collect()}
    assert ids == {k: i + 1 for i, k in enumerate(sorted(ids))}


def test_a_million_wide_rows_get_every_id_once(spark):
    df = spark.range(0, 1_000_000, numPartitions=7).select((F.col("id") * 7 % 1_000_000).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("wide"))
    ids = sequential_ids(df, ["k"], "id")
    assert ids.where(F.col("id") != F.col("k") + 1).count() == 0
    assert ids.agg(F.count_distinct("id"), F.min("id"), F.max("id")).first()[:] == (1_000_000, 1, 1_000_000)


def test_ids_within_groups_with_a_busy_and_a_missing_one(spark):
    group = F.when(F.col("id") % 3 == 0, "busy").when(F.col("id") % 100 == 1, F.lit(None)).otherwise((F.col("id") % 7).cast("string"))
    df = spark.range(0, 20_000, numPartitions=5).select("id", group.alias("g"))
    expected = {}
    for r in df.orderBy("id").collect():
        expected.setdefault(r["g"], []).append(r["id"])
    got = sequential_ids(df, ["id"], "nth", within=("g",)).collect()
    assert {(r["g"], r["nth"]): r["id"] for r in got} == {
        (g, n): i for g, ids in expected.items() for n, i in enumerate(ids, 1)}
