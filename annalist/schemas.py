"""Explicit schemas of the landed feeds, catalogues, staging and star tables.

Every read in the package passes one of these schemas, so no job depends on
schema inference and identifiers such as ``000000101`` stay strings.
"""

from pyspark.sql import types as T

_CODE_NAME = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("value", T.StringType()),
])

VALUE_TYPE = T.DecimalType(20, 4)
DELTA_TYPE = T.DecimalType(21, 4)

ANNUAL_RAW = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("countryiso3code", T.StringType()),
    T.StructField("country", _CODE_NAME),
    T.StructField("indicator", _CODE_NAME),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("obs_status", T.StringType()),
    T.StructField("decimal", T.IntegerType()),
])

SERIES_RAW = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("id_bank", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("value", T.StringType()),
])

JSON_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("request_seq", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SDMX_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("id_bank", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

COUNTRY_REF = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
])

INDICATOR_REF = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("unit", T.StringType()),
])

SERIES_REF = T.StructType([
    T.StructField("id_bank", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("indicator_name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("period_type", T.StringType()),
])

SOURCE_SCHEMAS = {
    "annual_raw": ANNUAL_RAW,
    "series_raw": SERIES_RAW,
    "json_pages": JSON_PAGES,
    "sdmx_docs": SDMX_DOCS,
    "country_ref": COUNTRY_REF,
    "indicator_ref": INDICATOR_REF,
    "series_ref": SERIES_REF,
}

# Staging tables.  ``batch_day`` is set by the incremental loader only.
STG_ANNUAL = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("indicator_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("batch_day", T.DateType()),
])

STG_SERIES = T.StructType([
    T.StructField("id_bank", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("batch_day", T.DateType()),
])

QUARANTINE = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("record", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

BATCH_LOG = T.StructType([
    T.StructField("batch_day", T.DateType()),
    T.StructField("committed_at", T.TimestampType()),
])

FILE_LOG = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("file_day", T.DateType()),
    T.StructField("records", T.LongType()),
    T.StructField("missing_keys", T.LongType()),
    T.StructField("dropped", T.LongType()),
    T.StructField("quarantined", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

LOAD_LOG = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("offered", T.LongType()),
    T.StructField("dropped", T.LongType()),
    T.StructField("quarantined", T.LongType()),
    T.StructField("inserted", T.LongType()),
])

DIM_COUNTRY = T.StructType([
    T.StructField("country_id", T.IntegerType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
])

DIM_INDICATOR = T.StructType([
    T.StructField("indicator_id", T.IntegerType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("indicator_name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("source", T.StringType()),
])

DIM_TIME = T.StructType([
    T.StructField("time_id", T.IntegerType()),
    T.StructField("period_type", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
])

FACT_INDICATORS = T.StructType([
    T.StructField("fact_id", T.LongType()),
    T.StructField("country_id", T.IntegerType()),
    T.StructField("indicator_id", T.IntegerType()),
    T.StructField("time_id", T.IntegerType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("loaded_at", T.TimestampType()),
])

REPORT = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])

WAREHOUSE_TABLES = {
    "stg_annual": STG_ANNUAL,
    "stg_series": STG_SERIES,
    "quarantine_annual": QUARANTINE,
    "quarantine_series": QUARANTINE,
}

STAR_TABLES = {
    "dim_country": DIM_COUNTRY,
    "dim_indicator": DIM_INDICATOR,
    "dim_time": DIM_TIME,
    "fact_indicators": FACT_INDICATORS,
}
