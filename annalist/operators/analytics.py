"""Analytical datasets over the star: indicator slices, peaks, changes and means.

Every query starts from :func:`facts_view`, which resolves fact ids to natural
keys.  When a query names one indicator, its id reaches the scan as a literal, so
files and row groups of other indicators are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annalist.operators.star import WAREHOUSE_CTES_SQL, Star
from annalist.schemas import DELTA_TYPE

INFLATION = "MA.CPI.INFL.PCT"
UNEMPLOYMENT = "MA.LAB.UNEM.PCT"
GDP = "MA.GDP.CUR.USD"
DEBT = "MA.GOV.DEBT.GDP"
HEADLINE = {"gdp": GDP, "inflation": INFLATION, "unemployment": UNEMPLOYMENT, "debt": DEBT}
DEFAULT_MONTHLY = "cpi_hot_monthly"
DEFAULT_QUARTERLY = "unemployment_hot_quarterly"

SERIES_KEY = ["country_code", "indicator_code"]


def facts_view(star: Star, period_type: str | None = None,
               codes: list[str] | None = None) -> DataFrame:
    """Facts with natural keys: country, indicator, period parts and value; NULL values dropped."""
    times = star.dim_time
    if period_type is not None:
        times = times.where(F.col("period_type") == period_type)
    indicators = star.dim_indicator.select("indicator_id", "indicator_code")
    facts = star.fact_indicators.where(F.col("value").isNotNull())
    if codes is not None:
        # Resolve the few codes to ids first, so the fact filter is a literal
        # that reaches the Parquet scan and skips files by their statistics.
        indicators = indicators.where(F.col("indicator_code").isin(codes))
        ids = [r["indicator_id"] for r in indicators.select("indicator_id").collect()]
        facts = facts.where(F.col("indicator_id").isin(ids))
    countries = star.dim_country.select("country_id", "country_code", "country_name")
    return (facts
            .join((indicators), "indicator_id")
            .join((times), "time_id")
            .join((countries), "country_id")
            .select("country_code", "country_name", "indicator_code", "period_type",
                    "year", "month", "quarter", "value"))


def _pct(num: Column, den: Column) -> Column:
    """100 * num / den in doubles; NULL when den is zero."""
    return F.when(den != 0, F.lit(100.0) * num.cast("double") / den.cast("double"))


# -- single-indicator slices ------------------------------------------------
def annual_indicator(star: Star, code: str) -> DataFrame:
    """One annual indicator for every country, ordered by year then country name."""
    return (facts_view(star, "annual", [code])
            .select("country_code", "country_name", "year", "value")
            .orderBy("year", "country_name", "country_code"))


def monthly_series(star: Star, series: str = DEFAULT_MONTHLY) -> DataFrame:
    """One monthly series with a first-of-month date; a month outside 1..12 fails."""
    month = F.col("month")
    date = F.when(month.between(1, 12), F.make_date("year", "month", F.lit(1))).otherwise(
        F.raise_error(F.concat(F.lit("month out of range: "), month.cast("string"))))
    return (facts_view(star, "monthly", [series])
            .select("year", "month", "value", date.alias("date"))
            .orderBy("year", "month"))


def quarterly_series(star: Star, series: str = DEFAULT_QUARTERLY) -> DataFrame:
    return (facts_view(star, "quarterly", [series])
            .select("year", "quarter", "value").orderBy("year", "quarter"))


def peak_observation(star: Star, code: str = INFLATION) -> DataFrame:
    """The row with the largest value; ties go to the earliest year, then the first name."""
    return (facts_view(star, "annual", [code])
            .select("country_code", "country_name", "year", "value")
            .orderBy(F.col("value").desc(), "year", "country_name", "country_code").limit(1))


def one_decimal(value: Column) -> Column:
    """The double of ``value`` to one decimal, rounding its exact binary value half to even."""
    return F.call_function("format_number", value.cast("double"), F.lit("0.0"))


def peak_summary(star: Star, code: str = INFLATION) -> DataFrame:
    label = one_decimal(F.col("value"))
    return (peak_observation(star, code)
            .withColumn("value_label", label)
            .withColumn("summary", F.concat(F.lit("Peak reached "), F.col("value_label"),
                                            F.lit("% in "), F.col("year").cast("string"),
                                            F.lit(" ("), F.col("country_name"), F.lit(")"))))


def with_billions(df: DataFrame) -> DataFrame:
    return df.withColumn("value_bn", F.col("value").cast("double") / F.lit(1e9))


def peak_per_country(star: Star, code: str = INFLATION) -> DataFrame:
    """Each country's largest value of one annual indicator; ties go to the earliest year."""
    best = F.max(F.struct(F.col("value"), (-F.col("year")).alias("neg_year")))
    return (facts_view(star, "annual", [code])
            .groupBy("country_code", "country_name").agg(best.alias("_b"))
            .select("country_code", "country_name", (-F.col("_b.neg_year")).alias("year"),
                    F.col("_b.value").alias("value")))


def same_year_gap(star: Star, code: str, country_a: str, country_b: str) -> DataFrame:
    """value_a - value_b in every year both countries report."""
    pair = facts_view(star, "annual", [code]).where(F.col("country_code").isin(country_a, country_b))
    side = lambda c: F.max(F.when(F.col("country_code") == c, F.col("value")))
    return (pair.groupBy("year").agg(side(country_a).alias("value_a"), side(country_b).alias("value_b"))
            .where(F.col("value_a").isNotNull() & F.col("value_b").isNotNull())
            .select("year", "value_a", "value_b",
                    (F.col("value_a") - F.col("value_b")).cast(DELTA_TYPE).alias("gap")))


def period_change(star: Star, code: str = GDP, start: int = 2015, end: int = 2024) -> DataFrame:
    """Per country, change of one annual indicator between two years."""
    at = lambda y: F.max(F.when(F.col("year") == y, F.col("value")))
    both = (facts_view(star, "annual", [code]).where(F.col("year").isin(start, end))
            .groupBy("country_code").agg(at(start).alias("value_start"), at(end).alias("value_end"))
            .where(F.col("value_start").isNotNull() & F.col("value_end").isNotNull()))
    change = (F.col("value_end") - F.col("value_start")).cast(DELTA_TYPE)
    return both.select("country_code", "value_start", "value_end", change.alias("change"),
                       _pct(change, F.col("value_start")).alias("pct_change"))


# -- every series -------------------------------------------------------------
def yoy_change(star: Star) -> DataFrame:
    """Change against the previous year's fact; gaps are not bridged."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("year")
    prev = (facts_view(star, "annual")
            .withColumn("_py", F.lag("year").over(w)).withColumn("_pv", F.lag("value").over(w)))
    change = (F.col("value") - F.col("_pv")).cast(DELTA_TYPE)
    return (prev.where(F.col("_py") == F.col("year") - 1)
            .select(*SERIES_KEY, "year", change.alias("change"),
                    _pct(change, F.col("_pv")).alias("pct_change")))


def _monthly(star: Star) -> DataFrame:
    return (facts_view(star, "monthly").where(F.col("month").between(1, 12))
            .withColumn("_idx", F.col("year") * 12 + F.col("month") - 1))


def monthly_change(star: Star) -> DataFrame:
    """Twelve-month percent change of every monthly series."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("_idx").rangeBetween(-12, -12)
    prev = _monthly(star).withColumn("_pv", F.first("value").over(w))
    pct = F.when(F.col("_pv") != 0, F.lit(100.0) * (F.col("value").cast("double")
                                                    / F.col("_pv").cast("double") - F.lit(1.0)))
    return (prev.where(F.col("_pv").isNotNull())
            .select(*SERIES_KEY, "year", "month", pct.alias("pct_12m")))


def quarterly_change(star: Star) -> DataFrame:
    """Percent change of every quarterly series against the same quarter a year earlier."""
    quarters = (facts_view(star, "quarterly").where(F.col("quarter").between(1, 4))
                .withColumn("_idx", F.col("year") * 4 + F.col("quarter") - 1))
    w = Window.partitionBy(*SERIES_KEY).orderBy("_idx").rangeBetween(-4, -4)
    prev = quarters.withColumn("_pv", F.first("value").over(w))
    pct = F.when(F.col("_pv") != 0, F.lit(100.0) * (F.col("value").cast("double")
                                                    / F.col("_pv").cast("double") - F.lit(1.0)))
    return (prev.where(F.col("_pv").isNotNull())
            .select(*SERIES_KEY, "year", "quarter", pct.alias("pct_4q")))


def country_rank_per_year(star: Star, code: str = INFLATION) -> DataFrame:
    """Rank countries within each year; equal values share a rank."""
    by_year = Window.partitionBy("year")
    return (facts_view(star, "annual", [code])
            .select("country_code", "year", "value",
                    F.rank().over(by_year.orderBy(F.col("value").desc())).cast("int").alias("rank"),
                    F.count(F.lit(1)).over(by_year).cast("int").alias("n")))


def annual_mean_of_monthly(star: Star) -> DataFrame:
    return (_monthly(star).groupBy(*SERIES_KEY, "year")
            .agg(F.count(F.lit(1)).cast("int").alias("months"),
                 F.avg(F.col("value").cast("double")).alias("mean"))
            .withColumn("complete", F.col("months") == 12))


def quarterly_mean_of_monthly(star: Star) -> DataFrame:
    quarter = F.floor((F.col("month") + 2) / 3).cast("int")
    return (_monthly(star).withColumn("quarter", quarter)
            .groupBy(*SERIES_KEY, "year", "quarter")
            .agg(F.count(F.lit(1)).cast("int").alias("months"),
                 F.avg(F.col("value").cast("double")).alias("mean"))
            .withColumn("complete", F.col("months") == 3))


def _full_year_means(star: Star, period_type: str, series: str, part: str, parts: int) -> DataFrame:
    """Mean of each year of a series that has a fact for every month or quarter."""
    return (facts_view(star, period_type, [series]).where(F.col(part).between(1, parts))
            .groupBy("country_code", "year")
            .agg(F.avg(F.col("value").cast("double")).alias("mean"), F.count(F.lit(1)).alias("_parts"))
            .where(F.col("_parts") == parts).drop("_parts"))


def source_agreement(star: Star) -> DataFrame:
    """Published annual inflation and unemployment next to what sub-annual series imply.

    Inflation is derived from the yearly means of the price index, unemployment is the mean
    of its quarters.  Only years with all their months or quarters count.
    """
    prices = _full_year_means(star, "monthly", DEFAULT_MONTHLY, "month", 12)
    before = prices.select("country_code", (F.col("year") + 1).alias("year"), F.col("mean").alias("_before"))
    inflation = prices.join(before, ["country_code", "year"]).select(
        "country_code", F.lit(INFLATION).alias("indicator_code"), "year",
        _pct(F.col("mean") - F.col("_before"), F.col("_before")).alias("derived"))
    rates = _full_year_means(star, "quarterly", DEFAULT_QUARTERLY, "quarter", 4).select(
        "country_code", F.lit(UNEMPLOYMENT).alias("indicator_code"), "year", F.col("mean").alias("derived"))
    published = facts_view(star, "annual", [INFLATION, UNEMPLOYMENT]).select(
        *SERIES_KEY, "year", F.col("value").alias("published"))
    return (published.join(inflation.unionByName(rates), [*SERIES_KEY, "year"])
            .select(*SERIES_KEY, "year", "published", "derived",
                    (F.col("derived") - F.col("published").cast("double")).alias("difference")))


def rolling_12m_mean(star: Star) -> DataFrame:
    """Trailing mean over the months present among the twelve ending at each fact."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("_idx").rangeBetween(-11, 0)
    return _monthly(star).select(
        *SERIES_KEY, "year", "month",
        F.count(F.lit(1)).over(w).cast("int").alias("n_months"),
        F.avg(F.col("value").cast("double")).over(w).alias("mean_12m"))


def coverage_matrix(star: Star) -> DataFrame:
    return (facts_view(star, "annual").groupBy(*SERIES_KEY)
            .agg(F.count(F.lit(1)).cast("int").alias("years"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year"))
            .withColumn("missing", (F.col("last_year") - F.col("first_year") + 1
                                    - F.col("years")).cast("int")))


def series_gap_report(star: Star) -> DataFrame:
    """Per sub-annual series: periods present, first and last period, and gaps between.

    Months outside 1..12 and quarters outside 1..4 are left out, as they have no
    place in the calendar.
    """
    monthly = (facts_view(star, "monthly").where(F.col("month").between(1, 12))
               .select(*SERIES_KEY, "period_type", (F.col("year") * 12 + F.col("month") - 1)
                       .alias("_idx"), F.lit(12).alias("_per_year")))
    quarterly = (facts_view(star, "quarterly").where(F.col("quarter").between(1, 4))
                 .select(*SERIES_KEY, "period_type", (F.col("year") * 4 + F.col("quarter") - 1)
                         .alias("_idx"), F.lit(4).alias("_per_year")))
    spans = (monthly.unionByName(quarterly).groupBy(*SERIES_KEY, "period_type")
             .agg(F.count(F.lit(1)).cast("int").alias("periods"), F.min("_idx").alias("_first"),
                  F.max("_idx").alias("_last"), F.first("_per_year").alias("_per_year")))

    def label(idx):
        year = F.floor(idx / F.col("_per_year")).cast("int").cast("string")
        part = (idx % F.col("_per_year") + 1).cast("int")
        return F.when(F.col("_per_year") == 12, F.concat(year, F.lit("-"), F.lpad(part.cast("string"), 2, "0"))
                      ).otherwise(F.concat(year, F.lit("-T"), part.cast("string")))
    return spans.select(*SERIES_KEY, "period_type", "periods",
                        label(F.col("_first")).alias("first_period"),
                        label(F.col("_last")).alias("last_period"),
                        (F.col("_last") - F.col("_first") + 1 - F.col("periods")).cast("int")
                        .alias("missing"))


def latest_value(star: Star) -> DataFrame:
    latest = F.max(F.struct("year", "value")).alias("_l")
    return (facts_view(star, "annual").groupBy(*SERIES_KEY).agg(latest)
            .select(*SERIES_KEY, F.col("_l.year").alias("year"), F.col("_l.value").alias("value")))


def rebase_index(star: Star, base_year: int = 2015) -> DataFrame:
    """Every monthly series as 100 times its value over the base year's mean."""
    w = Window.partitionBy(*SERIES_KEY)
    base = F.avg(F.when(F.col("year") == base_year, F.col("value").cast("double"))).over(w)
    return (_monthly(star).withColumn("_base", base).where(F.col("_base").isNotNull())
            .select(*SERIES_KEY, "year", "month",
                    F.when(F.col("_base") != 0, F.lit(100.0) * F.col("value").cast("double")
                           / F.col("_base")).alias("rebased")))


def country_year_panel(star: Star) -> DataFrame:
    """The four headline indicators side by side per country and year."""
    cell = lambda code: F.max(F.when(F.col("indicator_code") == code, F.col("value")))
    return (facts_view(star, "annual", list(HEADLINE.values()))
            .groupBy("country_code", "year")
            .agg(*[cell(code).alias(name) for name, code in HEADLINE.items()]))


def indicator_correlation(star: Star, x_code: str = INFLATION,
                          y_code: str = UNEMPLOYMENT) -> DataFrame:
    """Per country, Pearson correlation over years reporting both indicators."""
    cell = lambda code: F.max(F.when(F.col("indicator_code") == code,
                                     F.col("value").cast("double")))
    pairs = (facts_view(star, "annual", [x_code, y_code]).groupBy("country_code", "year")
             .agg(cell(x_code).alias("x"), cell(y_code).alias("y"))
             .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    stats = pairs.groupBy("country_code").agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.corr("x", "y").alias("_r"),
        (F.min("x") < F.max("x")).alias("_vx"), (F.min("y") < F.max("y")).alias("_vy"))
    return stats.select("country_code", "n", F.when((F.col("n") >= 3) & F.col("_vx") & F.col("_vy"),
                                                    F.col("_r")).alias("r"))


def trend_fit(star: Star) -> DataFrame:
    """Least-squares line value = intercept + slope * year for every annual series.

    Facts are unique per country, indicator and year (the quality gate checks
    it), so the fact count is the number of distinct years.
    """
    x, y = F.col("year").cast("double"), F.col("value").cast("double")
    fit = (facts_view(star, "annual").groupBy(*SERIES_KEY)
           .agg(F.count(F.lit(1)).cast("int").alias("n"),
                F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"),
                F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
           .where(F.col("n") >= 2))
    slope = F.col("_cxy") / F.col("_vx")
    return fit.select(*SERIES_KEY, "n", slope.alias("slope"),
                      (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def approx_value_quantiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per indicator from a mergeable quantile sketch (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("value").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (facts_view(star, "annual").groupBy("indicator_code")
            .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
            .select("indicator_code", "n", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def _sql(body: str) -> str:
    return f"WITH {WAREHOUSE_CTES_SQL} {body}"


# Reference DuckDB SQL of each query over the landed tables, default parameters inlined.
ANNUAL_INDICATOR_SQL = _sql("""
SELECT country_code, country_name, year, value FROM facts
WHERE period_type = 'annual' AND indicator_code = 'MA.CPI.INFL.PCT'
ORDER BY year, country_name, country_code""")

CHART_UNEMPLOYMENT_SQL = ANNUAL_INDICATOR_SQL.replace("MA.CPI.INFL.PCT", "MA.LAB.UNEM.PCT")

CHART_GDP_SQL = _sql("""
SELECT country_code, country_name, year, value, CAST(value AS DOUBLE) / 1e9 AS value_bn FROM facts
WHERE period_type = 'annual' AND indicator_code = 'MA.GDP.CUR.USD'
ORDER BY year, country_name, country_code""")

MONTHLY_SERIES_SQL = _sql("""
SELECT year, month, value, make_date(year, month, 1) AS date FROM facts
WHERE period_type = 'monthly' AND indicator_code = 'cpi_hot_monthly' ORDER BY year, month""")

QUARTERLY_SERIES_SQL = _sql("""
SELECT year, quarter, value FROM facts
WHERE period_type = 'quarterly' AND indicator_code = 'unemployment_hot_quarterly'
ORDER BY year, quarter""")

PEAK_OBSERVATION_SQL = _sql("""
SELECT country_code, country_name, year, value FROM facts
WHERE period_type = 'annual' AND indicator_code = 'MA.CPI.INFL.PCT'
ORDER BY value DESC, year, country_name, country_code LIMIT 1""")

PEAK_SUMMARY_SQL = _sql("""
SELECT *, printf('%.1f', CAST(value AS DOUBLE)) AS value_label,
       'Peak reached ' || printf('%.1f', CAST(value AS DOUBLE)) || '% in ' || year
       || ' (' || country_name || ')' AS summary
FROM (SELECT country_code, country_name, year, value FROM facts
      WHERE period_type = 'annual' AND indicator_code = 'MA.CPI.INFL.PCT'
      ORDER BY value DESC, year, country_name, country_code LIMIT 1)""")

PEAK_PER_COUNTRY_SQL = _sql("""
SELECT country_code, country_name, year, value FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY value DESC, year) AS rn
  FROM facts WHERE period_type = 'annual' AND indicator_code = 'MA.CPI.INFL.PCT')
WHERE rn = 1""")

SAME_YEAR_GAP_SQL = _sql("""
SELECT a.year, a.value AS value_a, b.value AS value_b,
       CAST(a.value - b.value AS DECIMAL(21,4)) AS gap
FROM facts a JOIN facts b ON a.year = b.year
WHERE a.period_type = 'annual' AND b.period_type = 'annual'
  AND a.indicator_code = 'MA.LAB.UNEM.PCT' AND b.indicator_code = 'MA.LAB.UNEM.PCT'
  AND a.country_code = (SELECT country_code FROM country_ref WHERE position = 13)
  AND b.country_code = (SELECT country_code FROM country_ref WHERE position = 14)""")

PERIOD_CHANGE_SQL = _sql("""
SELECT s.country_code, s.value AS value_start, e.value AS value_end,
       CAST(e.value - s.value AS DECIMAL(21,4)) AS change,
       CASE WHEN s.value <> 0 THEN 100.0 * CAST(e.value - s.value AS DOUBLE)
                                   / CAST(s.value AS DOUBLE) END AS pct_change
FROM facts s JOIN facts e ON s.country_code = e.country_code
WHERE s.period_type = 'annual' AND e.period_type = 'annual'
  AND s.indicator_code = 'MA.GDP.CUR.USD' AND e.indicator_code = 'MA.GDP.CUR.USD'
  AND s.year = 2015 AND e.year = 2024""")

YOY_CHANGE_SQL = _sql("""
SELECT c.country_code, c.indicator_code, c.year, CAST(c.value - p.value AS DECIMAL(21,4)) AS change,
       CASE WHEN p.value <> 0 THEN 100.0 * CAST(c.value - p.value AS DOUBLE)
                                   / CAST(p.value AS DOUBLE) END AS pct_change
FROM facts c JOIN facts p ON c.country_code = p.country_code
 AND c.indicator_code = p.indicator_code AND p.year = c.year - 1
WHERE c.period_type = 'annual' AND p.period_type = 'annual'""")

MONTHLY_CHANGE_SQL = _sql("""
SELECT c.country_code, c.indicator_code, c.year, c.month,
       CASE WHEN p.value <> 0 THEN 100.0 * (CAST(c.value AS DOUBLE) / CAST(p.value AS DOUBLE) - 1.0)
       END AS pct_12m
FROM facts c JOIN facts p ON c.country_code = p.country_code
 AND c.indicator_code = p.indicator_code AND p.year = c.year - 1 AND p.month = c.month
WHERE c.period_type = 'monthly' AND p.period_type = 'monthly' AND c.month BETWEEN 1 AND 12""")

COUNTRY_RANK_PER_YEAR_SQL = _sql("""
SELECT country_code, year, value,
       CAST(rank() OVER (PARTITION BY year ORDER BY value DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY year) AS INTEGER) AS n
FROM facts WHERE period_type = 'annual' AND indicator_code = 'MA.CPI.INFL.PCT'""")

ANNUAL_MEAN_OF_MONTHLY_SQL = _sql("""
SELECT country_code, indicator_code, year, CAST(count(*) AS INTEGER) AS months,
       avg(CAST(value AS DOUBLE)) AS mean, count(*) = 12 AS complete
FROM facts WHERE period_type = 'monthly' AND month BETWEEN 1 AND 12
GROUP BY country_code, indicator_code, year""")

QUARTERLY_MEAN_OF_MONTHLY_SQL = _sql("""
SELECT country_code, indicator_code, year, CAST((month + 2) // 3 AS INTEGER) AS quarter,
       CAST(count(*) AS INTEGER) AS months, avg(CAST(value AS DOUBLE)) AS mean,
       count(*) = 3 AS complete
FROM facts WHERE period_type = 'monthly' AND month BETWEEN 1 AND 12
GROUP BY country_code, indicator_code, year, (month + 2) // 3""")

SOURCE_AGREEMENT_SQL = _sql("""
SELECT a.country_code, a.indicator_code, a.year, a.value AS published, d.derived,
       d.derived - CAST(a.value AS DOUBLE) AS difference
FROM facts a JOIN (
  SELECT m.country_code, 'MA.CPI.INFL.PCT' AS indicator_code, m.year,
         CASE WHEN b.mean <> 0 THEN 100 * (m.mean / b.mean - 1) END AS derived
  FROM (SELECT country_code, year, avg(CAST(value AS DOUBLE)) AS mean FROM facts
        WHERE period_type = 'monthly' AND indicator_code = 'cpi_hot_monthly' AND month BETWEEN 1 AND 12
        GROUP BY ALL HAVING count(*) = 12) m
  JOIN (SELECT country_code, year, avg(CAST(value AS DOUBLE)) AS mean FROM facts
        WHERE period_type = 'monthly' AND indicator_code = 'cpi_hot_monthly' AND month BETWEEN 1 AND 12
        GROUP BY ALL HAVING count(*) = 12) b ON b.country_code = m.country_code AND b.year = m.year - 1
  UNION ALL
  SELECT country_code, 'MA.LAB.UNEM.PCT', year, avg(CAST(value AS DOUBLE)) FROM facts
  WHERE period_type = 'quarterly' AND indicator_code = 'unemployment_hot_quarterly' AND quarter BETWEEN 1 AND 4
  GROUP BY country_code, year HAVING count(*) = 4) d
ON d.country_code = a.country_code AND d.indicator_code = a.indicator_code AND d.year = a.year
WHERE a.period_type = 'annual'""")

ROLLING_12M_MEAN_SQL = _sql("""
SELECT country_code, indicator_code, year, month,
       CAST(count(*) OVER w AS INTEGER) AS n_months, avg(CAST(value AS DOUBLE)) OVER w AS mean_12m
FROM facts WHERE period_type = 'monthly' AND month BETWEEN 1 AND 12
WINDOW w AS (PARTITION BY country_code, indicator_code ORDER BY year * 12 + month
             RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)""")

COVERAGE_MATRIX_SQL = _sql("""
SELECT country_code, indicator_code, CAST(count(*) AS INTEGER) AS years,
       min(year) AS first_year, max(year) AS last_year,
       CAST(max(year) - min(year) + 1 - count(*) AS INTEGER) AS missing
FROM facts WHERE period_type = 'annual' GROUP BY country_code, indicator_code""")

LATEST_VALUE_SQL = _sql("""
SELECT country_code, indicator_code, max(year) AS year, arg_max(value, year) AS value
FROM facts WHERE period_type = 'annual' GROUP BY country_code, indicator_code""")

REBASE_INDEX_SQL = _sql("""
SELECT country_code, indicator_code, year, month,
       CASE WHEN base <> 0 THEN 100.0 * CAST(value AS DOUBLE) / base END AS rebased
FROM (SELECT *, avg(CASE WHEN year = 2015 THEN CAST(value AS DOUBLE) END)
                  OVER (PARTITION BY country_code, indicator_code) AS base
      FROM facts WHERE period_type = 'monthly' AND month BETWEEN 1 AND 12)
WHERE base IS NOT NULL""")

COUNTRY_YEAR_PANEL_SQL = _sql("""
SELECT country_code, year,
       max(CASE WHEN indicator_code = 'MA.GDP.CUR.USD' THEN value END) AS gdp,
       max(CASE WHEN indicator_code = 'MA.CPI.INFL.PCT' THEN value END) AS inflation,
       max(CASE WHEN indicator_code = 'MA.LAB.UNEM.PCT' THEN value END) AS unemployment,
       max(CASE WHEN indicator_code = 'MA.GOV.DEBT.GDP' THEN value END) AS debt
FROM facts WHERE period_type = 'annual'
  AND indicator_code IN ('MA.GDP.CUR.USD', 'MA.CPI.INFL.PCT', 'MA.LAB.UNEM.PCT', 'MA.GOV.DEBT.GDP')
GROUP BY country_code, year""")

INDICATOR_CORRELATION_SQL = _sql("""
SELECT country_code, CAST(count(*) AS INTEGER) AS n,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM (SELECT a.country_code, CAST(a.value AS DOUBLE) AS x, CAST(b.value AS DOUBLE) AS y
      FROM facts a JOIN facts b ON a.country_code = b.country_code AND a.year = b.year
      WHERE a.period_type = 'annual' AND b.period_type = 'annual'
        AND a.indicator_code = 'MA.CPI.INFL.PCT' AND b.indicator_code = 'MA.LAB.UNEM.PCT')
GROUP BY country_code""")

TREND_FIT_SQL = _sql("""
SELECT country_code, indicator_code, CAST(count(*) AS INTEGER) AS n,
       regr_slope(CAST(value AS DOUBLE), CAST(year AS DOUBLE)) AS slope,
       regr_intercept(CAST(value AS DOUBLE), CAST(year AS DOUBLE)) AS intercept
FROM facts WHERE period_type = 'annual' GROUP BY country_code, indicator_code
HAVING count(DISTINCT year) >= 2""")

QUARTERLY_CHANGE_SQL = _sql("""
SELECT c.country_code, c.indicator_code, c.year, c.quarter,
       CASE WHEN p.value <> 0 THEN 100.0 * (CAST(c.value AS DOUBLE) / CAST(p.value AS DOUBLE) - 1.0)
       END AS pct_4q
FROM facts c JOIN facts p ON c.country_code = p.country_code
 AND c.indicator_code = p.indicator_code AND p.year = c.year - 1 AND p.quarter = c.quarter
WHERE c.period_type = 'quarterly' AND p.period_type = 'quarterly' AND c.quarter BETWEEN 1 AND 4""")

SERIES_GAP_REPORT_SQL = _sql("""
SELECT country_code, indicator_code, period_type, CAST(count(*) AS INTEGER) AS periods,
       CASE WHEN period_type = 'monthly' THEN printf('%d-%02d', min(idx) // 12, min(idx) % 12 + 1)
            ELSE printf('%d-T%d', min(idx) // 4, min(idx) % 4 + 1) END AS first_period,
       CASE WHEN period_type = 'monthly' THEN printf('%d-%02d', max(idx) // 12, max(idx) % 12 + 1)
            ELSE printf('%d-T%d', max(idx) // 4, max(idx) % 4 + 1) END AS last_period,
       CAST(max(idx) - min(idx) + 1 - count(*) AS INTEGER) AS missing
FROM (SELECT *, CASE WHEN period_type = 'monthly' THEN year * 12 + month - 1
                     ELSE year * 4 + quarter - 1 END AS idx
      FROM facts WHERE (period_type = 'monthly' AND month BETWEEN 1 AND 12)
                    OR (period_type = 'quarterly' AND quarter BETWEEN 1 AND 4))
GROUP BY country_code, indicator_code, period_type""")
