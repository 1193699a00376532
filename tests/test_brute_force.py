"""Queries without reference SQL, against plain-Python versions over the test tables."""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET
from decimal import Decimal

from annalist.operators import star as ST
from annalist.plans import jobs
from annalist.plans.elt import Sources, run_elt
from annalist.plans.warehouse import Warehouse
from annalist.session import read_source
from tests.conftest import assert_same_rows, duck

SDMX_NS = "http://www.sdmx.org/resources/sdmxml/schemas/v2_1/data/structurespecific"


def _array(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    return doc if isinstance(doc, list) else None


def _walk_requests(rows):
    """Replay recorded attempts request by request, page by page, as a client would."""
    by_page = {}
    for r in sorted(rows, key=lambda r: (r["attempt"], r["page_id"])):
        by_page.setdefault((r["request_seq"], r["page"]), []).append(r)
    out = {}
    for req in sorted({r["request_seq"] for r in rows}):
        page, pages_ok, attempts, failed = 1, 0, 0, False
        while True:
            answers = by_page.get((req, page), [])
            ok = None
            for i in range(3):
                attempts += 1
                a = answers[i] if i < len(answers) else None
                doc = _array(a["body"]) if a is not None and a["http_status"] == 200 else None
                if doc is not None:
                    ok = doc
                    break
            if ok is None or len(ok) < 2:
                failed = True
                break
            pages_ok += 1
            meta = ok[0] if isinstance(ok[0], dict) else {}
            if page >= int(float(meta.get("pages") or 0)):
                break
            page += 1
        out[req] = (pages_ok, attempts, failed)
    return out


def test_fetch_report_equals_client_replay(spark, sf001):
    rows = read_source(spark, sf001, "json_pages").collect()
    got = {r["request_seq"]: (r["pages_ok"], r["attempts"], r["failed"])
           for r in jobs.fetch_annual_pages(spark, sf001).collect()}
    assert got == _walk_requests(rows)


def _text(v):
    return v if isinstance(v, str) or v is None else json.dumps(v)


def test_unwrap_equals_python_parse(spark, sf001):
    rows = read_source(spark, sf001, "json_pages").collect()
    first = {}
    for r in rows:
        doc = _array(r["body"]) if r["http_status"] == 200 else None
        if doc is not None and len(doc) >= 2:
            key = (r["request_seq"], r["page"])
            if key not in first or r["attempt"] < first[key][0]:
                first[key] = (r["attempt"], r["body"])
    expected = []
    for (req, page), (_, body) in first.items():
        doc = json.loads(body, parse_float=str, parse_int=str)
        for pos, rec in enumerate(doc[1] or []):
            ind, cty = rec.get("indicator") or {}, rec.get("country") or {}
            expected.append((req, page, pos, req * 1_000_000 + page * 1000 + pos,
                             _text(rec.get("countryiso3code")), _text(cty.get("id")),
                             _text(cty.get("value")), _text(ind.get("id")), _text(ind.get("value")),
                             _text(rec.get("date")), _text(rec.get("value")), "value" in rec))
    got = [tuple(r) for r in jobs.unwrap_pages(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_sdmx_observations_equal_python_parse(spark, sf001):
    docs = {r["doc_id"]: r for r in read_source(spark, sf001, "sdmx_docs").collect()
            if r["http_status"] == 200}
    names = {r["id_bank"]: r["series"] for r in read_source(spark, sf001, "series_ref").collect()}
    expected = []
    for doc_id, r in docs.items():
        try:
            root = ET.fromstring(r["body"])
        except ET.ParseError:
            continue
        full = lambda e: e.get("TIME_PERIOD") and e.get("OBS_VALUE")
        kept = [e for e in root.iter(f"{{{SDMX_NS}}}Obs") if full(e)] or \
               [e for e in root.iter("Obs") if full(e)]
        for seq, e in enumerate(kept):
            expected.append((doc_id, r["id_bank"], names.get(r["id_bank"], r["id_bank"]),
                             e.get("TIME_PERIOD"), float(e.get("OBS_VALUE")), seq))
    got = [tuple(r) for r in jobs.sdmx_observations(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_fact_table_is_the_union_of_the_grains(spark, sf001):
    facts = jobs.fact_indicators(spark, sf001)
    ids = [tuple(r) for r in facts.select("country_id", "indicator_id", "time_id", "value").collect()]
    expected = []
    for sql in [ST.FACT_ANNUAL_SQL, ST.FACT_MONTHLY_SQL, ST.FACT_QUARTERLY_SQL]:
        expected += [(r[0], r[1], r[2], r[-1]) for r in duck(sf001, sql)]
    assert_same_rows(ids, expected)
    assert facts.select("fact_id").distinct().count() == facts.count()


def test_quality_report_is_the_union_of_the_checks(spark, sf001):
    report = sorted(tuple(r) for r in jobs.quality_report(spark, sf001).collect())
    parts = []
    for fn in [jobs.check_not_empty, jobs.check_required_keys, jobs.check_coverage,
               jobs.check_row_count, jobs.check_not_null, jobs.check_unique,
               jobs.check_foreign_keys, jobs.check_column_bounds]:
        parts += [tuple(r) for r in fn(spark, sf001).collect()]
    assert report == sorted(parts)
    gate = jobs.quality_gate(spark, sf001).collect()[0]
    assert gate["passed"] and gate["failed"] == 0 and gate["checked"] > 0


def test_rerun_inserts_nothing_and_keeps_report(spark, data_dir, scratch):
    src = Sources.read(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(spark, scratch)
    first = run_elt(spark, wh, src)
    ids = sorted(tuple(r) for r in wh.star().dim_indicator.collect())
    second = run_elt(spark, wh, src)
    assert second.annual.inserted == 0 and second.series.inserted == 0
    assert sorted(map(tuple, first.report.collect())) == sorted(map(tuple, second.report.collect()))
    assert sorted(tuple(r) for r in wh.star().dim_indicator.collect()) == ids
    values = {r["value"] for r in wh.read("stg_annual").collect()}
    assert all(isinstance(v, Decimal) for v in values)
