"""Data-quality checks as report rows ``(check_name, table_name, column_name, observed, passed)``.

Each check is a small aggregation over one table; the report is their union.
Parquet tables enforce neither NOT NULL nor keys, so both are checked here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalist.functions import values as V
from annalist.operators.staging import ANNUAL_WIDTHS, SERIES_WIDTHS
from annalist.operators.star import WAREHOUSE_CTES_SQL

REPORT_COLUMNS = ["check_name", "table_name", "column_name", "observed", "passed"]

REQUIRED_COLUMNS = {
    "stg_annual": ["country_code", "indicator_code", "year", "loaded_at"],
    "stg_series": ["id_bank", "series", "period", "loaded_at"],
    "dim_country": ["country_id", "country_code", "country_name"],
    "dim_indicator": ["indicator_id", "indicator_code", "indicator_name", "source"],
    "dim_time": ["time_id", "year", "period_type"],
    "fact_indicators": ["fact_id", "country_id", "indicator_id", "time_id", "loaded_at"],
}

NATURAL_KEYS = {
    "stg_annual": ["country_code", "indicator_code", "year"],
    "stg_series": ["id_bank", "period"],
    "dim_country": ["country_code"],
    "dim_indicator": ["indicator_code"],
    "dim_time": ["period_type", "year", "month", "quarter"],
    "fact_indicators": ["country_id", "indicator_id", "time_id"],
}

FOREIGN_KEYS = [("country_id", "dim_country"), ("indicator_id", "dim_indicator"),
                ("time_id", "dim_time")]

STAR_NAMES = ["dim_country", "dim_indicator", "dim_time", "fact_indicators"]
STRUCTURAL_CHECKS = ["not_null", "unique", "foreign_key", "bounds"]
EMPTINESS_NAMES = ["annual_raw", "series_raw", *STAR_NAMES]


def _row(check: str, table: str, column: str, observed: Column) -> list[Column]:
    obs = F.coalesce(observed, F.lit(0)).cast("long")
    return [F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"), obs.alias("observed"),
            (obs == 0).alias("passed")]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _columns_report(df: DataFrame, check: str, table: str,
                    counts: list[tuple[str, Column]]) -> DataFrame:
    """One aggregation pass over ``df`` turned into one report row per column."""
    agg = df.agg(*[c.alias(f"_c{i}") for i, (_, c) in enumerate(counts)])
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"),
                               F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("long").alias("observed"))
                      for i, (name, _) in enumerate(counts)])
    return agg.select(F.inline(cells)).select(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "column_name",
        "observed", (F.col("observed") == 0).alias("passed"))


def check_not_empty(tables: dict[str, DataFrame], names: list[str] = EMPTINESS_NAMES) -> DataFrame:
    frames = []
    for name in names:
        n = F.count(F.lit(1)).cast("long")
        frames.append(tables[name].agg(n.alias("observed")).select(
            F.lit("not_empty").alias("check_name"), F.lit(name).alias("table_name"),
            F.lit("").alias("column_name"), "observed", (F.col("observed") > 0).alias("passed")))
    return _union(frames)


def check_required_keys(records: DataFrame, table: str = "json_pages") -> DataFrame:
    """``missing_required`` flags each JSON record of ``table`` that lacks a key, or counts them per part."""
    return records.agg(*_row("required_keys", table, "",
                             F.coalesce(F.sum(F.col("missing_required").cast("long")), F.lit(0))))


def check_coverage(annual_raw: DataFrame, country_ref: DataFrame) -> DataFrame:
    seen = annual_raw.select(F.col("countryiso3code").alias("country_code")).distinct()
    missing = country_ref.select("country_code").join(seen, "country_code", "left_anti")
    return missing.agg(*_row("coverage", "annual_raw", "countryiso3code", F.count(F.lit(1))))


def check_row_count(dim_country: DataFrame, country_ref: DataFrame) -> DataFrame:
    both = (dim_country.select(F.lit(1).alias("d"), F.lit(0).alias("r"))
            .unionByName(country_ref.select(F.lit(0).alias("d"), F.lit(1).alias("r"))))
    observed = F.coalesce(F.sum("d"), F.lit(0)).cast("long")
    expected = F.coalesce(F.sum("r"), F.lit(0)).cast("long")
    return both.agg(F.lit("row_count").alias("check_name"), F.lit("dim_country").alias("table_name"),
                    F.lit("").alias("column_name"), observed.alias("observed"),
                    (observed == expected).alias("passed"))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        _columns_report(tables[t], "not_null", t,
                        [(c, F.count_if(F.col(c).isNull())) for c in cols])
        for t, cols in REQUIRED_COLUMNS.items()])


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for t, key in NATURAL_KEYS.items():
        repeated = tables[t].groupBy(*key).count().where(F.col("count") > 1)
        frames.append(repeated.agg(*_row("unique", t, ",".join(key), F.count(F.lit(1)))))
    return _union(frames)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    fact = tables["fact_indicators"]
    frames = []
    for col, dim in FOREIGN_KEYS:
        ids = tables[dim].select(col).distinct()
        orphans = fact.select(col).join(ids, col, "left_anti")
        frames.append(orphans.agg(*_row("foreign_key", "fact_indicators", col, F.count(F.lit(1)))))
    return _union(frames)


def check_column_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    def counts(widths):
        out = [(c, F.count_if(F.length(c) > w)) for c, w in widths.items()]
        out.append(("value", F.count_if(F.abs(F.col("value")) >= F.lit(V.VALUE_LIMIT))))
        return out
    return (_columns_report(tables["stg_annual"], "bounds", "stg_annual", counts(ANNUAL_WIDTHS))
            .unionByName(_columns_report(tables["stg_series"], "bounds", "stg_series",
                                         counts(SERIES_WIDTHS))))


def structural_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The checks that gate a star: emptiness of the star, nulls, keys and bounds."""
    return _union([check_not_empty(tables, STAR_NAMES), check_not_null(tables),
                   check_unique(tables), check_foreign_keys(tables),
                   check_column_bounds(tables)])


def _bound_counts(table: str) -> list[tuple[str, Column]]:
    widths = {"stg_annual": ANNUAL_WIDTHS, "stg_series": SERIES_WIDTHS}.get(table)
    if widths is None:
        return []
    out = [(c, F.count_if(F.length(c) > w)) for c, w in widths.items()]
    out.append(("value", F.count_if(F.abs(F.col("value")) >= F.lit(V.VALUE_LIMIT))))
    return out


def _table_checks(df: DataFrame, table: str) -> DataFrame:
    """Emptiness, NULL and bound checks of one table from a single aggregation pass."""
    cells = []
    if table in EMPTINESS_NAMES:
        cells.append(("not_empty", "", F.count(F.lit(1)), True))
    cells += [("not_null", c, F.count_if(F.col(c).isNull()), False)
              for c in REQUIRED_COLUMNS.get(table, [])]
    cells += [("bounds", c, expr, False) for c, expr in _bound_counts(table)]
    agg = df.agg(*[expr.alias(f"_c{i}") for i, (_, _, expr, _) in enumerate(cells)])
    rows = F.array(*[F.struct(F.lit(check).alias("check_name"), F.lit(col).alias("column_name"),
                              F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("long").alias("observed"),
                              F.lit(positive).alias("_positive"))
                     for i, (check, col, _, positive) in enumerate(cells)])
    return agg.select(F.inline(rows)).select(
        "check_name", F.lit(table).alias("table_name"), "column_name", "observed",
        F.when(F.col("_positive"), F.col("observed") > 0).otherwise(F.col("observed") == 0)
        .alias("passed"))


def quality_report(tables: dict[str, DataFrame], records: DataFrame) -> DataFrame:
    """Every check on staging, star and landed feeds; ``records`` as in required keys.

    The rows equal the union of the individual checks; emptiness, NULL and bound
    checks of one table share one pass over it.
    """
    names = list(dict.fromkeys([*EMPTINESS_NAMES, *REQUIRED_COLUMNS]))
    return _union([*[_table_checks(tables[t], t) for t in names],
                   check_required_keys(records),
                   check_coverage(tables["annual_raw"], tables["country_ref"]),
                   check_row_count(tables["dim_country"], tables["country_ref"]),
                   check_unique(tables), check_foreign_keys(tables)])


class QualityGateError(RuntimeError):
    """The built star failed one or more structural checks."""


def structural_rows(report: DataFrame) -> DataFrame:
    """The rows of a full report that gate the star."""
    return report.where(F.col("check_name").isin(STRUCTURAL_CHECKS)
                        | ((F.col("check_name") == "not_empty")
                           & F.col("table_name").isin(STAR_NAMES)))


def gate_summary(report: DataFrame) -> DataFrame:
    """One row: structural rows checked, how many failed, and whether the gate passes."""
    failed = F.count_if(~F.col("passed")).cast("long")
    return report.agg(F.count(F.lit(1)).cast("long").alias("checked"), failed.alias("failed"),
                      (failed == 0).alias("passed"))


def enforce_gate(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` naming each failed structural check."""
    failed = report.where(~F.col("passed")).select(
        "check_name", "table_name", "column_name").collect()
    if failed:
        names = "; ".join(f"{r['check_name']} {r['table_name']}.{r['column_name']}".rstrip(".")
                          for r in failed)
        raise QualityGateError(f"quality gate failed: {names}")


# Reference DuckDB SQL of the checks over the landed tables.
CHECK_NOT_EMPTY_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
counts AS (
  SELECT 'annual_raw' AS table_name, count(*) AS n FROM annual_raw
  UNION ALL SELECT 'series_raw', count(*) FROM series_raw
  UNION ALL SELECT 'dim_country', count(*) FROM country_ref
  UNION ALL SELECT 'dim_indicator', count(*) FROM dim_indicator
  UNION ALL SELECT 'dim_time', count(*) FROM dim_time
  UNION ALL SELECT 'fact_indicators', count(*) FROM facts)
SELECT 'not_empty' AS check_name, table_name, '' AS column_name, CAST(n AS BIGINT) AS observed,
       n > 0 AS passed
FROM counts
"""

CHECK_REQUIRED_KEYS_SQL = """
WITH arrays AS (
  SELECT CAST(body AS JSON) AS doc FROM json_pages
  WHERE http_status = 200
    AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'),
records AS (SELECT unnest(CAST(json_extract(doc, '$[1]') AS JSON[])) AS rec FROM arrays
            WHERE json_type(json_extract(doc, '$[1]')) = 'ARRAY')
SELECT 'required_keys' AS check_name, 'json_pages' AS table_name, '' AS column_name,
       CAST(count(*) AS BIGINT) AS observed, count(*) = 0 AS passed
FROM records
WHERE json_type(rec) <> 'OBJECT'
   OR NOT list_has_all(json_keys(rec), ['countryiso3code', 'indicator', 'date', 'value'])
"""

CHECK_COVERAGE_SQL = """
SELECT 'coverage' AS check_name, 'annual_raw' AS table_name, 'countryiso3code' AS column_name,
       CAST(count(*) AS BIGINT) AS observed, count(*) = 0 AS passed
FROM country_ref c
WHERE NOT EXISTS (SELECT 1 FROM annual_raw a WHERE a.countryiso3code = c.country_code)
"""

CHECK_ROW_COUNT_SQL = """
SELECT 'row_count' AS check_name, 'dim_country' AS table_name, '' AS column_name,
       CAST(count(*) AS BIGINT) AS observed, true AS passed
FROM country_ref
"""

CHECK_COLUMN_BOUNDS_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
counts AS (
  SELECT 'stg_annual' AS table_name, 'country_code' AS column_name,
         count(*) FILTER (WHERE length(country_code) > 10) AS n FROM stg_annual
  UNION ALL SELECT 'stg_annual', 'indicator_code',
         count(*) FILTER (WHERE length(indicator_code) > 50) FROM stg_annual
  UNION ALL SELECT 'stg_annual', 'indicator_name',
         count(*) FILTER (WHERE length(indicator_name) > 200) FROM stg_annual
  UNION ALL SELECT 'stg_annual', 'value', count(*) FILTER (WHERE abs(value) >= 1e16) FROM stg_annual
  UNION ALL SELECT 'stg_series', 'id_bank', count(*) FILTER (WHERE length(id_bank) > 20) FROM stg_series
  UNION ALL SELECT 'stg_series', 'series', count(*) FILTER (WHERE length(series) > 100) FROM stg_series
  UNION ALL SELECT 'stg_series', 'period', count(*) FILTER (WHERE length(period) > 10) FROM stg_series
  UNION ALL SELECT 'stg_series', 'value', count(*) FILTER (WHERE abs(value) >= 1e16) FROM stg_series)
SELECT 'bounds' AS check_name, table_name, column_name, CAST(n AS BIGINT) AS observed,
       n = 0 AS passed
FROM counts
"""
