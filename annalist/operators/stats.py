"""Statistics over the landed feed and the star: sketches, clustering, forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annalist.operators.analytics import (GDP, HEADLINE, INFLATION, UNEMPLOYMENT, SERIES_KEY,
                                          facts_view)
from annalist.operators.star import Star


def approx_distinct_keys(annual_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct (country, year) keys per indicator.

    NULL is a value of its own: each part carries its NULL flag, so (NULL, x)
    and (x, NULL) stay apart.  The sketch merges map-side, so the busiest
    indicator never gathers its rows in one task.
    """
    c, d = F.col("countryiso3code"), F.col("date")
    key = F.struct(F.coalesce(c, F.lit("")), c.isNull(), F.coalesce(d, F.lit("")), d.isNull())
    return (annual_raw.groupBy(F.col("indicator.id").alias("indicator_code"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.approx_count_distinct(key, rsd).cast("long").alias("keys")))


def approx_heavy_countries(annual_raw: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Country codes holding at least ``min_share`` of the landed rows.

    Counts are exact: a hash aggregate combining map-side costs one pass and
    a shuffle of one row per code and task, cheaper than any sketch here.
    """
    total = annual_raw.count()
    counts = annual_raw.groupBy("countryiso3code").agg(F.count(F.lit(1)).cast("long").alias("est_rows"))
    return (counts.withColumn("share", F.col("est_rows") / F.lit(max(total, 1)))
            .where(F.col("share") >= min_share))


def country_profiles(star: Star, recent_years: int = 5) -> DataFrame:
    """Per country: mean inflation, unemployment and GDP growth over its recent years."""
    facts = facts_view(star, "annual", [INFLATION, UNEMPLOYMENT, GDP])
    last = facts.agg(F.max("year")).first()[0]
    last = last or 0
    w = Window.partitionBy("country_code").orderBy("year")
    gdp = (facts.where(F.col("indicator_code") == GDP)
           .withColumn("_py", F.lag("year").over(w)).withColumn("_pv", F.lag("value").over(w))
           .where((F.col("_py") == F.col("year") - 1) & (F.col("_pv") != 0))
           .select("country_code", "year", F.lit("growth").alias("indicator_code"),
                   (F.lit(100.0) * (F.col("value").cast("double") / F.col("_pv").cast("double") - 1))
                   .alias("x")))
    levels = facts.where(F.col("indicator_code") != GDP).select(
        "country_code", "year", "indicator_code", F.col("value").cast("double").alias("x"))
    recent = levels.unionByName(gdp).where(F.col("year") > last - recent_years)
    mean = lambda code: F.avg(F.when(F.col("indicator_code") == code, F.col("x")))
    return (recent.groupBy("country_code")
            .agg(mean(INFLATION).alias("inflation"), mean(UNEMPLOYMENT).alias("unemployment"),
                 mean("growth").alias("gdp_growth")))


def country_clusters(star: Star, k: int = 4, recent_years: int = 5, seed: int = 7) -> DataFrame:
    """Group all countries with similar recent profiles by k-means on standardised features.

    A feature that a country lacks is NULL in the result and counts as the mean of the
    other countries, so it neither sets the country apart nor leaves it out.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Profiles are one small row per country; k-means passes over them repeatedly.
    features = ["inflation", "unemployment", "gdp_growth"]
    profiles = (star.dim_country.select("country_code").distinct()
                .join(country_profiles(star, recent_years), "country_code", "left").cache())
    n, *means = profiles.agg(F.count(F.lit(1)), *[F.coalesce(F.avg(f), F.lit(0.0)) for f in features]).first()
    if n < 2:
        return profiles.select("country_code", F.lit(0).alias("cluster"), *features)
    filled = profiles.select("*", *[F.coalesce(f, F.lit(m)).alias(f"_{f}") for f, m in zip(features, means)])
    vectors = VectorAssembler(inputCols=[f"_{f}" for f in features], outputCol="_raw").transform(filled)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True,
                            withStd=True).fit(vectors).transform(vectors)
    model = KMeans(k=min(k, n), seed=seed, featuresCol="_features",
                   predictionCol="cluster").fit(scaled)
    out = model.transform(scaled).select("country_code", F.col("cluster").cast("int"),
                                         "inflation", "unemployment", "gdp_growth")
    return out


def country_peer_gap(star: Star, code: str = INFLATION, k: int = 4) -> DataFrame:
    """Each country's gap to the median of its cluster in every year of one annual indicator.

    Clusters are those of :func:`country_clusters`, the same in all years; the country
    itself counts towards the median.
    """
    facts = (facts_view(star, "annual", [code]).select("country_code", "year", "value")
             .join(country_clusters(star, k).select("country_code", "cluster"), "country_code"))
    medians = facts.groupBy("year", "cluster").agg(F.median("value").cast("double").alias("peer_median"))
    return (facts.join(medians, ["year", "cluster"])
            .select("country_code", "year", "value", "cluster", "peer_median",
                    (F.col("value").cast("double") - F.col("peer_median")).alias("gap")))


def _forecasts(star: Star) -> DataFrame:
    """For every fact of a headline indicator, the forecast of the year after it.

    GDP moves on by its average yearly change since the first fact.  Percentages move back
    towards their own average so far, by the share of that gap that all countries'
    series closed per year up to then.  Nothing later than the fact itself is used.
    """
    history = Window.partitionBy(*SERIES_KEY).orderBy("year")
    x = F.col("value").cast("double")
    facts = (facts_view(star, "annual", list(HEADLINE.values())).select(*SERIES_KEY, "year", "value")
             .withColumn("n", F.count(F.lit(1)).over(history).cast("int"))
             .withColumn("start", F.first(F.struct("year", x.alias("x"))).over(history))
             .withColumn("gap", F.avg(x).over(history) - x)
             .withColumn("before", F.lag(F.struct("year", x.alias("x"), "gap")).over(history)))

    # One row per indicator and year; the running totals pass over that small table.
    pair = F.col("before.year") == F.col("year") - 1
    total = lambda value: F.coalesce(F.sum(F.when(pair, value)), F.lit(0.0))
    so_far = Window.partitionBy("indicator_code").orderBy("year")
    closed = (facts.groupBy("indicator_code", "year")
              .agg(total(F.col("before.gap") * (x - F.col("before.x"))).alias("moved"),
                   total(F.col("before.gap") ** 2).alias("room"))
              .select("indicator_code", "year", F.sum("moved").over(so_far).alias("moved"),
                      F.sum("room").over(so_far).alias("room"))
              # Rounded, so that the order of summation doesn't show.
              .select("indicator_code", "year", F.when(F.col("room") > 0, F.round(F.least(
                  F.greatest(F.col("moved") / F.col("room"), F.lit(0.0)), F.lit(1.0)), 6))
                  .otherwise(0.0).alias("share")))

    years = F.col("year") - F.col("start.year")
    gdp = F.col("indicator_code") == GDP
    return facts.join(closed, ["indicator_code", "year"]).select(
        *SERIES_KEY, "n", "year", "value",
        F.when(years == 0, x).when(gdp, x + (x - F.col("start.x")) / years)
        .otherwise(x + F.col("share") * F.col("gap")).alias("forecast"),
        F.when(years == 0, "last_value").when(gdp, "average_change").otherwise("towards_average").alias("method"))


def next_year_forecast(star: Star) -> DataFrame:
    """Next year's value of each headline indicator per country, from its whole history.

    GDP moves on by its average change, percentages back towards their average; with a
    single fact the value is carried forward.  :func:`forecast_backtest` scores the method.
    """
    last = F.max_by(F.struct("n", "year", "value", "forecast", "method"), "year").alias("last")
    return _forecasts(star).groupBy(*SERIES_KEY).agg(last).select(
        *SERIES_KEY, "last.n", F.col("last.year").alias("last_year"), F.col("last.value").alias("last_value"),
        (F.col("last.year") + 1).alias("forecast_year"), "last.forecast", "last.method")


def forecast_backtest(star: Star) -> DataFrame:
    """What :func:`next_year_forecast` would have said of every past year, next to its value.

    One row per fact that has one of the year before, ``last_value``.
    """
    series = Window.partitionBy(*SERIES_KEY).orderBy("year")
    return (_forecasts(star).withColumn("next", F.lead(F.struct("year", "value")).over(series))
            .where(F.col("next.year") == F.col("year") + 1)
            .select(*SERIES_KEY, "next.year", "next.value", F.col("value").alias("last_value"), "forecast"))


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Per indicator, the mean error of the forecasts and of "same as last year"."""
    error = lambda guess: F.avg(F.abs(F.col(guess).cast("double") - F.col("value").cast("double")))
    return backtest.groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("n"), error("forecast").alias("forecast_error"),
        error("last_value").alias("same_as_last_year_error"))


# Countries holding at least 5% of the landed annual rows, as DuckDB SQL.
APPROX_HEAVY_COUNTRIES_SQL = """
SELECT countryiso3code, CAST(n AS BIGINT) AS est_rows, n / sum(n) OVER () AS share
FROM (SELECT countryiso3code, count(*) AS n FROM annual_raw GROUP BY 1)
QUALIFY n / sum(n) OVER () >= 0.05
"""
