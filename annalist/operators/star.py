"""Star schema: three dimensions and one mixed-grain fact table.

Dimensions are small, bounded by the code lists, so Spark can broadcast them.  Annual, monthly and quarterly facts share one table and are never
converted into each other.  The time key is (period_type, year, month, quarter)
with NULL month or quarter meaning "not applicable"; joins on it are null-safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalist.functions import periods as P
from annalist.operators.sizing import sequential_ids
from annalist.operators.staging import STAGED_ANNUAL_SQL, STAGED_SERIES_SQL

ANNUAL_SOURCE = "annual_api"


class StarBuildError(RuntimeError):
    """A dimension or fact table cannot be built from the staged data."""


@dataclass
class Star:
    """The four star tables as DataFrames."""

    dim_country: DataFrame
    dim_indicator: DataFrame
    dim_time: DataFrame
    fact_indicators: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_country": self.dim_country, "dim_indicator": self.dim_indicator,
                "dim_time": self.dim_time, "fact_indicators": self.fact_indicators}


def dim_country(country_ref: DataFrame) -> DataFrame:
    """One row per catalogued country; its id is the catalogue position."""
    return country_ref.select(F.col("position").cast("int").alias("country_id"),
                              "country_code", "country_name")


def indicator_rows(stg_annual: DataFrame, indicator_ref: DataFrame,
                   series_ref: DataFrame) -> DataFrame:
    """Indicator dimension rows before numbering and before the conflict check."""
    units = indicator_ref.select("indicator_code", "unit")
    annual = (stg_annual.select("indicator_code", "indicator_name").distinct()
              .join(units, "indicator_code", "left")
              .withColumn("source", F.lit(ANNUAL_SOURCE)))
    series = (series_ref.select(F.col("series").alias("indicator_code"), "indicator_name",
                                "unit", "source").distinct())
    return annual.unionByName(series)


def indicator_conflicts(rows: DataFrame) -> DataFrame:
    """Codes that would get two rows or a NULL name."""
    return (rows.groupBy("indicator_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("indicator_name").isNull()).alias("null_names"))
            .where((F.col("rows") > 1) | (F.col("null_names") > 0)))


def dim_indicator(stg_annual: DataFrame, indicator_ref: DataFrame,
                  series_ref: DataFrame) -> DataFrame:
    """Staged annual codes with their names plus every catalogued series.

    Raises :class:`StarBuildError` when a code would get two rows or a NULL name;
    no name is ever picked.
    """
    rows = indicator_rows(stg_annual, indicator_ref, series_ref)
    _require_none(indicator_conflicts(rows).select("indicator_code"), "indicator codes with conflicting or NULL names")
    return sequential_ids(rows, ["indicator_code"], "indicator_id").select(
        F.col("indicator_id").cast("int").alias("indicator_id"), "indicator_code", "indicator_name", "unit", "source")


def _require_none(bad: DataFrame, what: str) -> None:
    """Fail the build if ``bad`` (one column) has rows, with their number and the first few."""
    if first := bad.sort(bad.columns[0]).head(20):
        raise StarBuildError(f"{bad.count()} {what}, starting with: {', '.join(repr(r[0]) for r in first)}")


def resolve_series(stg_series: DataFrame, series_ref: DataFrame,
                   quarter_markers: str = P.QUARTER_MARKER) -> DataFrame:
    """Staged series rows with their catalogue entry, shape check and period parts.

    ``period_type`` is NULL for ids missing from the catalogue.
    """
    ref = series_ref.select(
        "id_bank", F.col("series").alias("indicator_code"),
        F.col("country_code").alias("series_country"), "period_type")
    resolved = stg_series.join(ref, "id_bank", "left")
    ok = P.shape_ok(F.col("period"), F.col("period_type"), quarter_markers)
    return (resolved
            .withColumn("shape_ok", F.coalesce(ok, F.lit(False)))
            .withColumn("year", F.when(F.col("shape_ok"), P.period_year(F.col("period"))))
            .withColumn("month", F.when(F.col("shape_ok") & (F.col("period_type") == "monthly"),
                                        P.period_month(F.col("period"))))
            .withColumn("quarter", F.when(F.col("shape_ok") & (F.col("period_type") == "quarterly"),
                                          P.period_quarter(F.col("period")))))


def time_rows(stg_annual: DataFrame, stg_series: DataFrame, series_ref: DataFrame,
              quarter_markers: str = P.QUARTER_MARKER) -> DataFrame:
    """Observed periods of every grain, without gap filling."""
    annual = stg_annual.select(
        F.lit("annual").alias("period_type"), "year",
        F.lit(None).cast("int").alias("month"), F.lit(None).cast("int").alias("quarter"))
    sub = (resolve_series(stg_series, series_ref, quarter_markers).where("shape_ok")
           .select("period_type", "year", "month", "quarter"))
    return annual.unionByName(sub).distinct()


def dim_time(stg_annual: DataFrame, stg_series: DataFrame, series_ref: DataFrame,
             quarter_markers: str = P.QUARTER_MARKER) -> DataFrame:
    return sequential_ids(time_rows(stg_annual, stg_series, series_ref, quarter_markers),
                          ["period_type", "year", "month", "quarter"], "time_id").select(
        F.col("time_id").cast("int").alias("time_id"), "period_type", "year", "month", "quarter")


def series_catalog_conflicts(series_ref: DataFrame) -> DataFrame:
    """Series names held by several ids, with whether those ids agree."""
    attrs = ["country_code", "period_type", "indicator_name", "unit", "source"]
    distinct_attrs = F.count_distinct(F.struct(*[F.coalesce(F.col(a), F.lit("\u0000null"))
                                                 .alias(a) for a in attrs]))
    nulls = [F.count_distinct(F.col(a).isNull()).alias(f"_n_{a}") for a in attrs]
    grouped = series_ref.groupBy("series").agg(
        F.count(F.lit(1)).alias("n_ids"), distinct_attrs.alias("_variants"), *nulls)
    consistent = (F.col("_variants") == 1)
    for a in attrs:
        consistent = consistent & (F.col(f"_n_{a}") == 1)
    return (grouped.where(F.col("n_ids") >= 2)
            .select("series", F.col("n_ids").cast("long"), consistent.alias("consistent")))


def _require_consistent_catalog(series_ref: DataFrame) -> None:
    _require_none(series_catalog_conflicts(series_ref).where(~F.col("consistent")).select("series"),
                  "series names with inconsistent catalogue entries")


def fact_annual(stg_annual: DataFrame, dims: Star) -> DataFrame:
    """Staged annual rows resolved to dimension ids; unknown countries vanish."""
    countries = (dims.dim_country.select("country_id", "country_code"))
    indicators = (dims.dim_indicator.select("indicator_id", "indicator_code"))
    years = (dims.dim_time.where(F.col("period_type") == "annual")
                        .select("time_id", "year"))
    return (stg_annual.select("country_code", "indicator_code", "year", "value")
            .join(countries, "country_code")
            .join(indicators, "indicator_code")
            .join(years, "year")
            .select("country_id", "indicator_id", "time_id", "country_code",
                    "indicator_code", "year", "value"))


def _fact_sub_annual(stg_series: DataFrame, series_ref: DataFrame, dims: Star,
                     quarter_markers: str = P.QUARTER_MARKER) -> DataFrame:
    """Facts of both sub-annual grains; ``part`` is the month or the quarter."""
    _require_consistent_catalog(series_ref)
    countries = dims.dim_country.select("country_id", "country_code")
    indicators = dims.dim_indicator.select("indicator_id", "indicator_code")
    part = F.coalesce("month", "quarter").alias("part")
    times = (dims.dim_time.where(F.col("period_type") != "annual")
             .select("time_id", "period_type", "year", part))
    cands = (resolve_series(stg_series, series_ref, quarter_markers).where("shape_ok")
             .select(F.col("series_country").alias("country_code"), "indicator_code",
                     "period_type", "year", part, "ingest_seq", "value")
             .join(countries, "country_code"))
    key = ["country_code", "indicator_code", "period_type", "year", "part"]
    won = cands.groupBy(*key, "country_id").agg(F.min_by("value", "ingest_seq").alias("value"))
    return (won.join(indicators, "indicator_code")
            .join(times, ["period_type", "year", "part"])
            .select("country_id", "indicator_id", "time_id", *key, "value"))


def _fact_grain(facts: DataFrame, grain: str, part: str) -> DataFrame:
    return (facts.where(F.col("period_type") == grain).drop("period_type")
            .withColumnRenamed("part", part))


def fact_monthly(stg_series: DataFrame, series_ref: DataFrame, dims: Star) -> DataFrame:
    """Monthly series facts; two ids of one series name and month keep the earlier."""
    return _fact_grain(_fact_sub_annual(stg_series, series_ref, dims), "monthly", "month")


def fact_quarterly(stg_series: DataFrame, series_ref: DataFrame, dims: Star,
                   quarter_markers: str = P.QUARTER_MARKER) -> DataFrame:
    """Quarterly series facts on year and quarter; other quarter markers give nothing."""
    return _fact_grain(_fact_sub_annual(stg_series, series_ref, dims, quarter_markers), "quarterly", "quarter")


def quarter_marker_impact(stg_series: DataFrame, series_ref: DataFrame, dim_country: DataFrame,
                          markers: str = "TQ") -> DataFrame:
    """Quarterly facts that differ when periods may carry any of ``markers``.

    ``value_default`` is the fact built with the default marker alone, ``value`` the one
    built with ``markers`` and ``period`` the text it comes from; either side is NULL where
    it has no fact.  Both are picked in the same aggregation.
    """
    _require_consistent_catalog(series_ref)
    letter = P.quarter_letter(F.col("period"))
    earliest = lambda letters: F.min(F.when(letter.isin(*letters), F.struct("ingest_seq", "value", "period")))
    rows = (resolve_series(stg_series, series_ref, P.QUARTER_MARKER + markers)
            .where("shape_ok AND period_type = 'quarterly'")
            .withColumnRenamed("series_country", "country_code")
            .join(dim_country.select("country_code"), "country_code"))
    return (rows.groupBy("country_code", "indicator_code", "year", "quarter")
            .agg(earliest(P.QUARTER_MARKER).alias("old"), earliest(markers).alias("new"))
            .where(~F.col("old.value").eqNullSafe(F.col("new.value")))
            .select("country_code", "indicator_code", "year", "quarter",
                    F.col("old.value").alias("value_default"), "new.value", "new.period"))


def fact_indicators(stg_annual: DataFrame, stg_series: DataFrame, series_ref: DataFrame,
                    dims: Star, loaded_at, quarter_markers: str = P.QUARTER_MARKER) -> DataFrame:
    """The mixed-grain fact table; ``fact_id`` is unique within one build."""
    cols = ["country_id", "indicator_id", "time_id", "value"]
    facts = fact_annual(stg_annual, dims).select(*cols).unionByName(
        _fact_sub_annual(stg_series, series_ref, dims, quarter_markers).select(*cols))
    return facts.select(F.monotonically_increasing_id().alias("fact_id"), *cols,
                        F.lit(loaded_at).cast("timestamp").alias("loaded_at"))


# The warehouse as DuckDB common table expressions over the landed tables:
# staging, catalogued series rows with their shape check, sub-annual winners,
# facts with natural keys, and the indicator and time dimensions.
WAREHOUSE_CTES_SQL = f"""
stg_annual AS ({STAGED_ANNUAL_SQL}),
stg_series AS ({STAGED_SERIES_SQL}),
series_rows AS (
  SELECT s.id_bank, s.period, s.value, s.ingest_seq, r.series AS indicator_code,
         r.country_code, r.period_type,
         CASE WHEN r.period_type = 'monthly' THEN regexp_full_match(s.period, '[0-9]{{4}}-[0-9]{{2}}')
              WHEN r.period_type = 'quarterly' THEN regexp_full_match(s.period, '[0-9]{{4}}-T[0-9]')
              ELSE false END AS shape_ok
  FROM stg_series s JOIN series_ref r ON r.id_bank = s.id_bank
),
sub_facts AS (
  SELECT country_code, indicator_code, period_type, year, month, quarter, value FROM (
    SELECT r.country_code, r.indicator_code, r.period_type,
           CAST(substr(r.period, 1, 4) AS INTEGER) AS year,
           CASE WHEN r.period_type = 'monthly' THEN CAST(substr(r.period, 6, 2) AS INTEGER) END AS month,
           CASE WHEN r.period_type = 'quarterly' THEN CAST(substr(r.period, 7, 1) AS INTEGER) END AS quarter,
           r.value,
           row_number() OVER (PARTITION BY r.country_code, r.indicator_code, r.period_type,
                                           substr(r.period, 1, 4), substr(r.period, 6)
                              ORDER BY r.ingest_seq) AS rn
    FROM series_rows r JOIN country_ref c ON c.country_code = r.country_code
    WHERE r.shape_ok)
  WHERE rn = 1
),
facts AS (
  SELECT s.country_code, c.country_name, s.indicator_code, 'annual' AS period_type, s.year,
         CAST(NULL AS INTEGER) AS month, CAST(NULL AS INTEGER) AS quarter, s.value
  FROM stg_annual s JOIN country_ref c ON c.country_code = s.country_code
  UNION ALL
  SELECT f.country_code, c.country_name, f.indicator_code, f.period_type, f.year, f.month,
         f.quarter, f.value
  FROM sub_facts f JOIN country_ref c ON c.country_code = f.country_code
),
dim_indicator AS (
  SELECT CAST(row_number() OVER (ORDER BY indicator_code) AS INTEGER) AS indicator_id,
         indicator_code, indicator_name, unit, source
  FROM (SELECT DISTINCT s.indicator_code, s.indicator_name, i.unit, 'annual_api' AS source
        FROM stg_annual s LEFT JOIN indicator_ref i ON i.indicator_code = s.indicator_code
        UNION ALL
        SELECT DISTINCT series, indicator_name, unit, source FROM series_ref)
),
dim_time AS (
  SELECT CAST(row_number() OVER (ORDER BY period_type, year, month NULLS FIRST,
                                          quarter NULLS FIRST) AS INTEGER) AS time_id,
         period_type, year, month, quarter
  FROM (SELECT DISTINCT 'annual' AS period_type, year, CAST(NULL AS INTEGER) AS month,
               CAST(NULL AS INTEGER) AS quarter FROM stg_annual
        UNION
        SELECT DISTINCT period_type, CAST(substr(period, 1, 4) AS INTEGER),
               CASE WHEN period_type = 'monthly' THEN CAST(substr(period, 6, 2) AS INTEGER) END,
               CASE WHEN period_type = 'quarterly' THEN CAST(substr(period, 7, 1) AS INTEGER) END
        FROM series_rows WHERE shape_ok)
)
"""

# The country dimension as DuckDB SQL over ``country_ref``.
DIM_COUNTRY_SQL = """
SELECT position AS country_id, country_code, country_name FROM country_ref
"""

# The indicator dimension as DuckDB SQL over the landed tables.
DIM_INDICATOR_SQL = f"WITH {WAREHOUSE_CTES_SQL} SELECT * FROM dim_indicator"

# The time dimension as DuckDB SQL over the landed tables.
DIM_TIME_SQL = f"WITH {WAREHOUSE_CTES_SQL} SELECT * FROM dim_time"

# Annual facts with ids and natural keys, as DuckDB SQL over the landed tables.
FACT_ANNUAL_SQL = f"""
WITH {WAREHOUSE_CTES_SQL}
SELECT c.position AS country_id, i.indicator_id, t.time_id, s.country_code, s.indicator_code,
       s.year, s.value
FROM stg_annual s
JOIN country_ref c ON c.country_code = s.country_code
JOIN dim_indicator i ON i.indicator_code = s.indicator_code
JOIN dim_time t ON t.period_type = 'annual' AND t.year = s.year
"""

# Monthly facts with ids and natural keys, as DuckDB SQL over the landed tables.
FACT_MONTHLY_SQL = f"""
WITH {WAREHOUSE_CTES_SQL}
SELECT c.position AS country_id, i.indicator_id, t.time_id, f.country_code, f.indicator_code,
       f.year, f.month, f.value
FROM sub_facts f
JOIN country_ref c ON c.country_code = f.country_code
JOIN dim_indicator i ON i.indicator_code = f.indicator_code
JOIN dim_time t ON t.period_type = 'monthly' AND t.year = f.year AND t.month = f.month
WHERE f.period_type = 'monthly'
"""

# Quarterly facts with ids and natural keys, as DuckDB SQL over the landed tables.
FACT_QUARTERLY_SQL = f"""
WITH {WAREHOUSE_CTES_SQL}
SELECT c.position AS country_id, i.indicator_id, t.time_id, f.country_code, f.indicator_code,
       f.year, f.quarter, f.value
FROM sub_facts f
JOIN country_ref c ON c.country_code = f.country_code
JOIN dim_indicator i ON i.indicator_code = f.indicator_code
JOIN dim_time t ON t.period_type = 'quarterly' AND t.year = f.year AND t.quarter = f.quarter
WHERE f.period_type = 'quarterly'
"""

# Quarterly facts that differ once T and Q both mark a quarter, as DuckDB SQL.
QUARTER_MARKER_IMPACT_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
quarters AS (
  SELECT r.country_code, r.indicator_code, CAST(substr(r.period, 1, 4) AS INTEGER) AS year,
         CAST(substr(r.period, 7, 1) AS INTEGER) AS quarter, r.value, r.period, r.ingest_seq
  FROM series_rows r JOIN country_ref c ON c.country_code = r.country_code
  WHERE r.period_type = 'quarterly' AND regexp_full_match(r.period, '[0-9]{{4}}-[TQ][0-9]')
),
wider AS (
  SELECT * FROM quarters
  QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, year, quarter ORDER BY ingest_seq) = 1
),
usual AS (SELECT * FROM sub_facts WHERE period_type = 'quarterly')
SELECT country_code, indicator_code, year, quarter, u.value AS value_default, w.value, w.period
FROM wider w FULL JOIN usual u USING (country_code, indicator_code, year, quarter)
WHERE u.value IS DISTINCT FROM w.value
"""

# Rows per star table, as DuckDB SQL over the landed tables.
TABLE_ROW_COUNTS_SQL = f"""
WITH {WAREHOUSE_CTES_SQL}
SELECT 'dim_country' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM country_ref
UNION ALL SELECT 'dim_indicator', count(*) FROM dim_indicator
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'fact_indicators', count(*) FROM facts
"""

# Series names shared by several catalogue ids and whether they agree, as DuckDB SQL.
SERIES_CATALOG_CHECK_SQL = """
SELECT series, CAST(count(*) AS BIGINT) AS n_ids,
       count(DISTINCT (country_code, period_type, indicator_name, coalesce(unit, chr(0)),
                       unit IS NULL, source)) = 1 AS consistent
FROM series_ref GROUP BY series HAVING count(*) >= 2
"""
