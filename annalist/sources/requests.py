"""The fetch plan: one request per catalogued country and annual indicator,
plus one per sub-annual series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOST = "https://stats-api.example.test"
ANNUAL_YEARS = (1960, 2025)
SERIES_MONTHS = ("2000-01", "2025-12")
PAGE_SIZE = 50


def request_grid(countries: DataFrame, indicators: DataFrame, series: DataFrame,
                 host: str = DEFAULT_HOST, years: tuple[int, int] = ANNUAL_YEARS,
                 months: tuple[str, str] = SERIES_MONTHS) -> DataFrame:
    """Requests with their URL and date window; codes are copied byte for byte.

    Every (country, indicator) pair is a request, so the annual part is the
    product of the two catalogues.
    """
    pairs = countries.crossJoin(indicators)
    annual = pairs.select(
        F.lit("annual").alias("kind"), "country_code", "indicator_code",
        F.lit(None).cast("string").alias("id_bank"),
        F.concat(F.lit(f"{host}/v2/country/"), F.col("country_code"), F.lit("/indicator/"),
                 F.col("indicator_code"),
                 F.lit(f"?format=json&per_page={PAGE_SIZE}&page=1&date={years[0]}:{years[1]}"))
        .alias("url"))
    sub = series.select(
        F.lit("series").alias("kind"), "country_code",
        F.lit(None).cast("string").alias("indicator_code"), "id_bank",
        F.concat(F.lit(f"{host}/series/v1/data/SERIES/"), F.col("id_bank"),
                 F.lit(f"?startPeriod={months[0]}&endPeriod={months[1]}")).alias("url"))
    return annual.unionByName(sub)


# The request grid as DuckDB SQL over country_ref, indicator_ref and series_ref.
REQUEST_GRID_SQL = """
SELECT 'annual' AS kind, c.country_code, i.indicator_code, CAST(NULL AS VARCHAR) AS id_bank,
       'https://stats-api.example.test/v2/country/' || c.country_code || '/indicator/'
       || i.indicator_code || '?format=json&per_page=50&page=1&date=1960:2025' AS url
FROM country_ref c, indicator_ref i
UNION ALL
SELECT 'series', country_code, NULL, id_bank,
       'https://stats-api.example.test/series/v1/data/SERIES/' || id_bank
       || '?startPeriod=2000-01&endPeriod=2025-12'
FROM series_ref
"""


def unanswered_requests(grid: DataFrame, json_pages: DataFrame, sdmx_docs: DataFrame) -> DataFrame:
    """Planned requests with no recorded response at all, so landing gaps are visible.

    An annual request is answered when a recorded page carries its page-1 URL;
    a series request when any document was recorded for its id.
    """
    answered_urls = json_pages.where(F.col("page") == 1).select("url").distinct()
    answered_ids = sdmx_docs.select("id_bank").distinct()
    annual = grid.where(F.col("kind") == "annual").join(answered_urls, "url", "left_anti")
    series = grid.where(F.col("kind") == "series").join(answered_ids, "id_bank", "left_anti")
    return annual.unionByName(series).select("kind", "country_code", "indicator_code", "id_bank", "url")


# Planned requests without any recorded response, as DuckDB SQL.
UNANSWERED_REQUESTS_SQL = f"""
SELECT * FROM ({REQUEST_GRID_SQL}) g
WHERE (g.kind = 'annual'
       AND NOT EXISTS (SELECT 1 FROM json_pages p WHERE p.page = 1 AND p.url = g.url))
   OR (g.kind = 'series'
       AND NOT EXISTS (SELECT 1 FROM sdmx_docs d WHERE d.id_bank = g.id_bank))
"""
