"""Replayed fetching, page unwrapping and SDMX shredding on made-up recorded responses."""

from __future__ import annotations

import json

import pytest
from annalist.operators import quality as Q
from annalist.sources import landing as L
from annalist.sources import pages as PG
from annalist.sources.requests import request_grid
from tests import golden as G

REC = {"countryiso3code": "FRA", "indicator": {"id": "X.Y", "value": "Thing"}, "date": "2020"}
ENVELOPE = json.dumps([{"message": [{"id": "120", "value": "Invalid value"}]}])
# Page 1 of request 4 carries numbers written in several ways.
BODY_4 = ('[{"page": 1, "pages": 2}, [{"countryiso3code": "FRA", "indicator": {"id": "X.Y", '
          '"value": "Thing"}, "date": "2020", "value": 1.5e16}, {"countryiso3code": "", "date": "2021",'
          ' "value": "5.25", "indicator": {"id": "X.Y", "value": "THING"}}, {"countryiso3code": "DEU",'
          ' "date": "2022", "indicator": {"id": "X.Y", "value": "Thing"}}, {"countryiso3code": "ESP",'
          ' "date": "2019", "value": null, "indicator": {"id": "X.Y", "value": "Thing"}}]]')

PAGES = [
    (1, 1, 1, 1, 500, "oops"), (2, 1, 1, 2, None, None), (3, 1, 1, 3, 200, G.page_body([dict(REC, value=1)])),
    (4, 2, 1, 1, 429, ""), (5, 2, 1, 2, 502, ""), (6, 2, 1, 3, 503, ""),
    (7, 3, 1, 1, 200, ENVELOPE),
    (8, 4, 1, 1, 200, BODY_4), (9, 4, 2, 1, 200, '[{"pages": 2}, [{"a": 1'),
    (10, 4, 2, 2, 200, G.page_body([dict(REC, value=100.0)], pages=2, page=2)),
    (11, 5, 1, 1, 200, '[{"page": 1, "pages": 0}, null]'),
    (12, 6, 1, 1, 200, G.page_body([dict(REC, value=7)], pages=2)),
]


@pytest.fixture(scope="module")
def pages(spark):
    return G.json_pages(spark, PAGES)


def test_unwrap_keeps_text_and_order(pages):
    rows = PG.unwrap_pages(pages).where("request_seq = 4").orderBy("page", "position").collect()
    assert [r["value"] for r in rows] == ["1.5e16", "5.25", None, None, "100.0"]
    assert [r["has_value_key"] for r in rows] == [True, True, False, True, True]
    assert [r["ingest_seq"] for r in rows] == [4001000, 4001001, 4001002, 4001003, 4002000]
    assert rows[1]["countryiso3code"] == "" and rows[1]["indicator_name"] == "THING"
    assert PG.unwrap_pages(pages).where("request_seq = 5").count() == 0


def test_required_keys_counts_missing_value_key_only(pages):
    row = Q.check_required_keys(PG.records_missing_keys(pages)).collect()[0]
    # Request 4 page 1 has one record without "value"; "value": null is present.
    assert (row["observed"], row["passed"]) == (1, False)


def test_extract_lands_only_requests_that_did_not_fail(spark, pages, scratch):
    out = L.extract_annual(spark, pages, scratch)
    assert sorted({r["request_seq"] for r in out.records.collect()}) == [1, 4]
    assert sorted(r["request_seq"] for r in out.failed.collect()) == [2, 3, 6]
    with pytest.raises(Exception, match="3 annual requests failed"):
        out.raise_if_failed()


def test_extract_series_fails_on_malformed(spark, scratch):
    docs = spark.createDataFrame([(1, "A", "u", G.T0, 200, "<Data><Obs")], G.SDMX_DOCS)
    with pytest.raises(L.MalformedDocumentError):
        L.extract_series(spark, docs, G.catalogs(spark)[2], scratch)


def test_request_grid_copies_codes(spark):
    countries, indicators, series = G.catalogs(spark)
    countries = countries.unionByName(spark.createDataFrame([(5, "AB ", "Blank ")], G.COUNTRY_REF))
    grid = request_grid(countries, indicators, series, host="h")
    assert grid.count() == 5 * 4 + 2
    urls = {r["url"] for r in grid.collect()}
    assert "h/v2/country/AB /indicator/NY.GDP.MKTP.CD?format=json&per_page=50&page=1&date=1960:2025" in urls
    assert "h/series/v1/data/SERIES/001763852?startPeriod=2000-01&endPeriod=2025-12" in urls


def test_json_roundtrip_is_exact(spark, scratch):
    raw = G.annual_raw(spark).unionByName(G.annual_raw(spark, [("ÉÜ,", "X&Y", "", None)]))
    back = L.json_roundtrip(spark, raw, f"{scratch}/landing")
    assert all(file.endswith(".json.gz") for file in back.inputFiles())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, raw.collect()))
    lines = [r["value"] for r in spark.read.text(f"{scratch}/landing").collect()]
    assert any('"value":null' in line for line in lines)
