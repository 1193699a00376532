"""Small hand-written feeds; every value in them is made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from annalist.schemas import (ANNUAL_RAW, COUNTRY_REF, INDICATOR_REF, JSON_PAGES, SDMX_DOCS,
                              SERIES_RAW, SERIES_REF)

T0 = datetime(2026, 1, 5, 12, 0, tzinfo=timezone.utc)
CPI, GDP, UNEM, DEBT = "FP.CPI.TOTL.ZG", "NY.GDP.MKTP.CD", "SL.UEM.TOTL.ZS", "GC.DOD.TOTL.GD.ZS"
NAMES = {CPI: "Inflation", GDP: "GDP", UNEM: "Unemployment", DEBT: "Debt", "XX.OTHER": "Other"}
SDMX_NS = "http://www.sdmx.org/resources/sdmxml/schemas/v2_1/data/structurespecific"

# (country, indicator, date, value text) in arrival order.
ANNUAL_RECORDS = [
    ("FRA", CPI, "2021", None),
    ("FRA", CPI, "2021", "1.5"),
    ("FRA", CPI, "2022", "5.25"),
    ("FRA", CPI, "2022", "9.9"),
    ("ESP", CPI, "2022", "8.25"),
    ("DEU", CPI, "2022", "8.25"),
    ("EUU", CPI, "2023", None),
    ("EUU", GDP, "2022", "19423319451330.43"),
    ("DEU", UNEM, "2022", "0"),
    ("ESP", DEBT, "2022", "0.00015"),
    ("ITA", CPI, "2020", "0.5"),
    ("FRA", "XX.OTHER", "2022", "1"),
]


def annual_raw(spark, records=ANNUAL_RECORDS, names=NAMES, start_seq: int = 1):
    rows = []
    for i, (country, code, date, value) in enumerate(records):
        rows.append((start_seq + i, T0, country, (country[:2], country), (code, names.get(code, code)),
                     date, value, "", "", 1))
    return spark.createDataFrame(rows, ANNUAL_RAW)


def catalogs(spark, series=None):
    countries = spark.createDataFrame(
        [(1, "FRA", "France"), (2, "DEU", "Germany"), (3, "ESP", "Spain"), (4, "EUU", "European Union")],
        COUNTRY_REF)
    indicators = spark.createDataFrame(
        [(1, GDP, "current USD"), (2, CPI, "%"), (3, UNEM, "%"), (4, DEBT, "% of GDP")], INDICATOR_REF)
    series = series or [
        ("001763852", "ipc_france", "Consumer price index", "index", "series_api", "FRA", "monthly"),
        ("001688526", "unemployment_france", "Unemployment rate", "%", "series_api", "FRA", "quarterly"),
    ]
    return countries, indicators, spark.createDataFrame(series, SERIES_REF)


def _doc(obs: list[tuple[str, str, str | None]]) -> str:
    """An SDMX-like document; each observation is (namespace kind, period, value or None)."""
    parts = [f'<message:Data xmlns:message="m" xmlns:s="{SDMX_NS}" xmlns:f="http://example.test/other">',
             "<DataSet><Series>"]
    for kind, period, value in obs:
        tag = {"sdmx": "s:Obs", "none": "Obs", "foreign": "f:Obs"}[kind]
        attr = "" if value is None else f' OBS_VALUE="{value}"'
        parts.append(f'<{tag} TIME_PERIOD="{period}"{attr}/>')
    parts.append("</Series></DataSet></message:Data>")
    return "".join(parts)


SDMX_DOCUMENTS = {
    "001763852": [("sdmx", "2022-01", "107.3"), ("sdmx", "2022-02", "0"), ("sdmx", "2022-03", ""),
                  ("none", "2022-04", "1")],
    "001688526": [("sdmx", "2022-T4", None), ("none", "2022-T1", "7.1"), ("none", "2022-T2", "7.2"),
                  ("none", "2022-Q3", "7.0"), ("foreign", "2021-T1", "8.0")],
    "000000009": [("none", "2022-05", "3")],
}


def sdmx_docs(spark, documents=SDMX_DOCUMENTS, status: int = 200):
    rows = [(i + 1, id_bank, f"https://example.test/{id_bank}", T0, status, _doc(obs))
            for i, (id_bank, obs) in enumerate(documents.items())]
    return spark.createDataFrame(rows, SDMX_DOCS)


def series_raw(spark, rows):
    """rows: (ingest_seq, id_bank, series, period, value)."""
    return spark.createDataFrame([(seq, T0, i, s, p, v) for seq, i, s, p, v in rows], SERIES_RAW)


def page_body(records, pages: int = 1, page: int = 1) -> str:
    return json.dumps([{"page": page, "pages": pages, "per_page": 50, "total": len(records)}, records])


def json_pages(spark, rows):
    """rows: (page_id, request_seq, page, attempt, http_status, body)."""
    return spark.createDataFrame(
        [(pid, req, f"https://example.test/r{req}?page={page}", page, attempt, status, T0, body)
         for pid, req, page, attempt, status, body in rows], JSON_PAGES)
