"""Staging of landed records: drop, quarantine, and first write wins per key.

A landed row is *dropped* when it carries no usable value, *quarantined* when it
breaks a declared bound, and otherwise a *candidate*.  Per natural key the
candidate with the lowest ``ingest_seq`` is staged.  The aggregates that find it
combine map-side, so a key holding a third of all rows still shuffles one row per
map task, and a task's memory follows its keys, not its rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annalist.functions import values as V

ANNUAL_KEY = ["country_code", "indicator_code", "year"]
SERIES_KEY = ["id_bank", "period"]

# Declared widths of staged text columns, in characters.
ANNUAL_WIDTHS = {"country_code": 10, "indicator_code": 50, "indicator_name": 200}
SERIES_WIDTHS = {"id_bank": 20, "series": 100, "period": 10}


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def flatten_annual(raw: DataFrame) -> DataFrame:
    """Landed annual records flattened to staging names; ``year`` is the date as an INT.

    Nested fields are read as columns (``indicator.id``), so the Parquet scan
    reads only the leaves it needs.
    """
    return raw.select("ingest_seq", F.col("countryiso3code").alias("country_code"),
                      F.col("indicator.id").alias("indicator_code"),
                      F.col("indicator.value").alias("indicator_name"),
                      V.integer(F.col("date")).alias("year"), "value")


def project_series(raw: DataFrame) -> DataFrame:
    """Landed sub-annual records reduced to staging columns, the value as a double."""
    return raw.select("ingest_seq", "id_bank", "series", "period",
                      F.col("value").try_cast("double").alias("num"))


def classify_annual(raw: DataFrame) -> DataFrame:
    """Add ``status`` (dropped, quarantined, candidate), ``reason`` and parsed columns.

    Each text pattern is tested once per row: the optimizer inlines these
    expressions into the pushed-down filter, where repeats would be re-run.
    ``num`` is meaningful for candidates, which all passed the number check.
    """
    num = F.col("value").try_cast("double")
    year = V.integer(F.col("date"))
    code, ind, name = F.col("countryiso3code"), F.col("indicator.id"), F.col("indicator.value")
    reason = _first_reason([
        (code.isNull(), "country_code_null"),
        (F.length(code) > ANNUAL_WIDTHS["country_code"], "country_code_too_long"),
        (ind.isNull(), "indicator_code_null"),
        (F.length(ind) > ANNUAL_WIDTHS["indicator_code"], "indicator_code_too_long"),
        (F.length(name) > ANNUAL_WIDTHS["indicator_name"], "indicator_name_too_long"),
        (year.isNull(), "date_not_integer"),
        (~V.is_number_text(F.col("value")), "value_not_finite"),
        (~(F.abs(num) < F.lit(V.VALUE_LIMIT)), "value_out_of_range"),
    ])
    dropped = F.col("value").isNull() | V.is_nan_text(F.col("value"))
    return (raw
            .withColumn("reason", F.when(~dropped, reason))
            .withColumn("status", F.when(dropped, "dropped")
                        .when(F.col("reason").isNotNull(), "quarantined")
                        .otherwise("candidate"))
            .withColumn("country_code", code)
            .withColumn("indicator_code", ind)
            .withColumn("indicator_name", name)
            .withColumn("year", year)
            .withColumn("num", num))


def classify_series(raw: DataFrame) -> DataFrame:
    """As :func:`classify_annual` for sub-annual records."""
    num = F.col("value").try_cast("double")
    reason = _first_reason([
        (F.length("id_bank") > SERIES_WIDTHS["id_bank"], "id_bank_too_long"),
        (F.length("series") > SERIES_WIDTHS["series"], "series_too_long"),
        (F.length("period") > SERIES_WIDTHS["period"], "period_too_long"),
        (~V.is_number_text(F.col("value")), "value_not_finite"),
        (~(F.abs(num) < F.lit(V.VALUE_LIMIT)), "value_out_of_range"),
    ])
    value = F.col("value")
    dropped = (value.isNull() | (F.length(value) == 0) | V.is_nan_text(value)
               | F.col("period").isNull() | (F.length("period") == 0))
    return (raw
            .withColumn("reason", F.when(~dropped, reason))
            .withColumn("status", F.when(dropped, "dropped")
                        .when(F.col("reason").isNotNull(), "quarantined")
                        .otherwise("candidate"))
            .withColumn("num", num))


def arrival(major: Column) -> Column:
    """``major``, a whole number, and ``ingest_seq`` as one number that sorts like the pair."""
    return major.cast("decimal(18,0)") * F.lit(Decimal(10) ** 19) + F.col("ingest_seq")


def first_write_wins(candidates: DataFrame, key: list[str], order: list[str],
                     carry: list[str]) -> DataFrame:
    """One row per ``key``: the row smallest in ``order``, with ``carry`` columns.

    ``order`` is ``ingest_seq``, or ``batch_day`` and ``ingest_seq``.
    """
    # Texts are grouped by at first, so that a task keeps numbers per group instead of sorting its whole input.
    texts = [c for c in carry if isinstance(candidates.schema[c].dataType, T.StringType)]
    at = arrival(F.unix_date("batch_day")) if "batch_day" in order else F.col("ingest_seq")
    first = candidates.withColumn("_at", at).groupBy(*key, *texts).agg(
        *[F.min_by(c, "_at").alias(c) for c in order + carry if c not in texts])
    won = F.min(F.struct(*order, *carry)).alias("_w")
    return first.groupBy(*key).agg(won).select(*key, *[F.col(f"_w.{c}").alias(c) for c in order + carry])


def annual_winners(raw: DataFrame) -> DataFrame:
    """Staged annual rows for ``raw`` alone, without ``loaded_at``."""
    cands = (classify_annual(raw).where(F.col("status") == "candidate")
             .select(*ANNUAL_KEY, "ingest_seq", "indicator_name",
                     V.stored_value(F.col("num")).alias("value")))
    return first_write_wins(cands, ANNUAL_KEY, ["ingest_seq"], ["indicator_name", "value"])


def series_winners(raw: DataFrame) -> DataFrame:
    """Staged series rows for ``raw`` alone, without ``loaded_at``."""
    cands = (classify_series(raw).where(F.col("status") == "candidate")
             .select(*SERIES_KEY, "ingest_seq", "series",
                     V.stored_value(F.col("num")).alias("value")))
    return first_write_wins(cands, SERIES_KEY, ["ingest_seq"], ["series", "value"])


def settled(classified: DataFrame, key: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """What staging has to store of a classified feed, from one pass over it.

    Per ``key`` this is the candidate smallest in ``order``, with its ``carry`` columns, and
    every quarantined record once, with its ``reason`` and, as JSON text, the whole
    ``record``; its key columns are NULL.
    """
    bad = F.col("status") == "quarantined"
    added = {"reason", "status", "num", "country_code", "indicator_code", "indicator_name", "year", "batch_day", "file", "missing_keys"}
    record = F.to_json(F.struct(*[c for c in classified.columns if c not in added]), {"ignoreNullFields": "false"})
    values = {"value": V.stored_value(F.col("num"))}
    rows = classified.where(F.col("status") != "dropped").select(
        *[F.when(~bad, F.col(k)).alias(k) for k in key], F.when(bad, F.col("ingest_seq")).alias("_bad"), *order,
        *[F.when(~bad, values.get(c, F.col(c))).alias(c) for c in carry], "reason", F.when(bad, record).alias("record"))
    return first_write_wins(rows, [*key, "_bad"], order, [*carry, "reason", "record"]).drop("_bad")


# Annual staging candidates, as DuckDB SQL over the landed table ``annual_raw``;
# ``value`` is the stored DECIMAL(20,4).
ANNUAL_CANDIDATES_SQL = r"""
SELECT country_code, indicator_code, indicator_name, year,
       CAST(CAST(num AS VARCHAR) AS DECIMAL(20,4)) AS value, ingest_seq
FROM (
  SELECT countryiso3code AS country_code, indicator.id AS indicator_code,
         indicator.value AS indicator_name, CAST(date AS INTEGER) AS year,
         TRY_CAST(value AS DOUBLE) AS num, ingest_seq
  FROM annual_raw
  WHERE value IS NOT NULL AND lower(value) <> 'nan'
    AND countryiso3code IS NOT NULL AND length(countryiso3code) <= 10
    AND indicator.id IS NOT NULL AND length(indicator.id) <= 50
    AND coalesce(length(indicator.value), 0) <= 200
    AND regexp_full_match(date, '[+-]?[0-9]+') AND TRY_CAST(date AS INTEGER) IS NOT NULL
    AND regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND abs(TRY_CAST(value AS DOUBLE)) < 1e16)
"""

# Staged annual rows, as DuckDB SQL over the landed table ``annual_raw``.
STAGED_ANNUAL_SQL = f"""
SELECT country_code, indicator_code, indicator_name, year, value, ingest_seq
FROM (SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year
                                   ORDER BY ingest_seq) AS rn
      FROM ({ANNUAL_CANDIDATES_SQL}))
WHERE rn = 1
"""

# Staged series rows, as DuckDB SQL over the landed table ``series_raw``.
STAGED_SERIES_SQL = r"""
WITH cand AS (
  SELECT id_bank, period, series, TRY_CAST(value AS DOUBLE) AS num, ingest_seq
  FROM series_raw
  WHERE value IS NOT NULL AND length(value) > 0 AND lower(value) <> 'nan'
    AND period IS NOT NULL AND length(period) > 0
    AND length(id_bank) <= 20 AND length(series) <= 100 AND length(period) <= 10
    AND regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND abs(TRY_CAST(value AS DOUBLE)) < 1e16
)
SELECT id_bank, period, series, CAST(CAST(num AS VARCHAR) AS DECIMAL(20,4)) AS value, ingest_seq
FROM (SELECT *, row_number() OVER (PARTITION BY id_bank, period ORDER BY ingest_seq) AS rn
      FROM cand)
WHERE rn = 1
"""
