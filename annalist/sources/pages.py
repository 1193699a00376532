"""Paged JSON envelopes: inspection and unwrapping into raw annual records.

A page body is a two-element JSON array: metadata with ``pages``, then a list of
records (or null).  Spark's JSON functions re-render numbers (``1e5`` becomes
``100000.0``), but landed values must keep their text byte for byte, so bodies
are parsed with Python's ``json`` inside ``mapInPandas``: one Arrow batch of
pages in, one batch of rows out, on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_KEYS = ("countryiso3code", "indicator", "date", "value")

PAGE_INFO = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("request_seq", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("is_array", T.BooleanType()),
    T.StructField("n_elements", T.IntegerType()),
    T.StructField("meta_pages", T.IntegerType()),
])

RECORD = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("request_seq", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("countryiso3code", T.StringType()),
    T.StructField("country_id", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("indicator_name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("has_value_key", T.BooleanType()),
    T.StructField("unit", T.StringType()),
    T.StructField("obs_status", T.StringType()),
    T.StructField("decimal", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


class _Text(str):
    """A JSON number kept as the text it was written as."""


def _loads(body):
    """Parse JSON keeping numbers as their literal text; None when invalid."""
    if body is None:
        return None
    try:
        return json.loads(body, parse_float=_Text, parse_int=_Text,
                          parse_constant=_Text)
    except ValueError:
        return None


def _as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return str(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _meta_pages(meta) -> int | None:
    if not isinstance(meta, dict) or meta.get("pages") is None:
        return None
    try:
        return int(float(meta["pages"]))
    except (TypeError, ValueError):
        return None


def _inspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        is_array, n_elements, meta = [], [], []
        for body in pdf["body"]:
            doc = _loads(body)
            ok = isinstance(doc, list)
            is_array.append(ok)
            n_elements.append(len(doc) if ok else None)
            meta.append(_meta_pages(doc[0]) if ok and doc else None)
        yield pd.DataFrame({
            "page_id": pdf["page_id"],
            "request_seq": pdf["request_seq"],
            "page": pdf["page"],
            "attempt": pdf["attempt"],
            "http_status": pdf["http_status"],
            "is_array": pd.Series(is_array, dtype="boolean"),
            "n_elements": pd.Series(n_elements, dtype="Int32"),
            "meta_pages": pd.Series(meta, dtype="Int32"),
        })


def inspect_pages(json_pages: DataFrame) -> DataFrame:
    """Per page row: its keys, whether the body is a JSON array, its length and ``pages``.

    The body is parsed once and left behind, so later shuffles move only these
    few fixed-width columns.
    """
    return (json_pages.select("page_id", "request_seq", "page", "attempt", "http_status", "body")
            .mapInPandas(_inspect, PAGE_INFO))


# Output rows held by a parser before it hands a batch to Arrow.
FLUSH_ROWS = 50_000


def _record_frame(out: dict) -> pd.DataFrame:
    frame = pd.DataFrame(out)
    if not len(frame):
        return frame
    return frame.astype({"page_id": "int64", "request_seq": "int64", "page": "int32",
                         "attempt": "int32", "position": "int32"})


def _shred(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in RECORD.fields]
    for pdf in batches:
        out = {c: [] for c in cols}
        for page_id, request_seq, page, attempt, body, fetched_at in zip(
                pdf["page_id"], pdf["request_seq"], pdf["page"], pdf["attempt"], pdf["body"], pdf["fetched_at"]):
            doc = _loads(body)
            if not isinstance(doc, list) or len(doc) < 2:
                continue
            # The page itself comes first, so that one without records is known to have answered.
            for position, rec in enumerate([{}, *(doc[1] if isinstance(doc[1], list) else [])], -1):
                if not isinstance(rec, dict):
                    rec = {}
                country = rec.get("country") if isinstance(rec.get("country"), dict) else {}
                indicator = rec.get("indicator") if isinstance(rec.get("indicator"), dict) else {}
                out["page_id"].append(page_id)
                out["request_seq"].append(request_seq)
                out["page"].append(page)
                out["attempt"].append(attempt)
                out["position"].append(position)
                out["countryiso3code"].append(_as_text(rec.get("countryiso3code")))
                out["country_id"].append(_as_text(country.get("id")))
                out["country_name"].append(_as_text(country.get("value")))
                out["indicator_code"].append(_as_text(indicator.get("id")))
                out["indicator_name"].append(_as_text(indicator.get("value")))
                out["date"].append(_as_text(rec.get("date")))
                out["value"].append(_as_text(rec.get("value")))
                out["has_value_key"].append("value" in rec)
                out["unit"].append(_as_text(rec.get("unit")))
                out["obs_status"].append(_as_text(rec.get("obs_status")))
                out["decimal"].append(_as_text(rec.get("decimal")))
                out["fetched_at"].append(fetched_at)
            if len(out["page_id"]) >= FLUSH_ROWS:
                yield _record_frame(out)
                out = {c: [] for c in cols}
        yield _record_frame(out)


def _answers(pages: DataFrame) -> DataFrame:
    """A row with ``position`` -1 for every body that is an array of two or more, and its records."""
    return (pages.select("page_id", "request_seq", "page", "attempt", "body", "fetched_at")
            .mapInPandas(_shred, RECORD))


def shred_records(pages: DataFrame) -> DataFrame:
    """Every record of the record list (element 1) of each page body, in order."""
    return _answers(pages).where("position >= 0")


RECORD_COLUMNS = ["request_seq", "page", "position", "ingest_seq", "countryiso3code",
                  "country_id", "country_name", "indicator_code", "indicator_name", "date",
                  "value", "has_value_key"]


def unwrap_pages(json_pages: DataFrame) -> DataFrame:
    """Raw annual records of the first successful attempt of every page.

    ``ingest_seq`` encodes (request, page, position), so arrival order survives
    any repartitioning.
    """
    # Bodies are parsed once; which attempt counts is decided on the records.
    own = F.struct("attempt", "page_id")
    first = F.min(own).over(Window.partitionBy("request_seq", "page"))
    return (_answers(json_pages.where(F.col("http_status") == 200)).withColumn("_first", first == own)
            .where("_first AND position >= 0")
            .withColumn("ingest_seq", F.col("request_seq") * F.lit(1_000_000)
                        + F.col("page").cast("long") * F.lit(1000) + F.col("position"))
            .select(*RECORD_COLUMNS))


def _count_missing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        counts = []
        for body in pdf["body"]:
            doc = _loads(body)
            records = doc[1] if isinstance(doc, list) and len(doc) > 1 and isinstance(doc[1], list) else []
            counts.append(sum(not isinstance(r, dict) or any(k not in r for k in REQUIRED_KEYS) for r in records))
        yield pd.DataFrame({"page_id": pdf["page_id"], "missing_required": pd.Series(counts, dtype="int64")})


def records_missing_keys(json_pages: DataFrame) -> DataFrame:
    """For every page with status 200 the number of records that lack a required key."""
    return (json_pages.where(F.col("http_status") == 200).select("page_id", "body")
            .mapInPandas(_count_missing, "page_id long, missing_required long"))


def as_annual_raw(records: DataFrame) -> DataFrame:
    """Shredded page records in the landed annual record shape, ready for staging.

    ``landed_at`` is the fetch time of the record's page; ``decimal`` keeps only
    integer texts.
    """
    from annalist.functions.values import integer
    from annalist.schemas import ANNUAL_RAW

    seq = (F.col("request_seq") * F.lit(1_000_000) + F.col("page").cast("long") * F.lit(1000)
           + F.col("position"))
    out = records.select(
        seq.alias("ingest_seq"), F.col("fetched_at").alias("landed_at"), "countryiso3code",
        F.struct(F.col("country_id").alias("id"), F.col("country_name").alias("value")).alias("country"),
        F.struct(F.col("indicator_code").alias("id"), F.col("indicator_name").alias("value"))
        .alias("indicator"),
        "date", "value", "unit", "obs_status", integer(F.col("decimal")).alias("decimal"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in ANNUAL_RAW.fields])
