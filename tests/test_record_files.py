"""JSON array files, quarter markers and an unbuilt star; all records are made up."""

from __future__ import annotations

import json
import os

import pytest

from annalist.operators import star as ST
from annalist.plans.warehouse import Warehouse
from annalist.schemas import ANNUAL_RAW, SERIES_RAW, STAR_TABLES
from annalist.sources.landing import parse_record_files, read_record_files


def _file(folder: str, records) -> str:
    path = os.path.join(folder, "records.json")
    with open(path, "w", encoding="utf-8") as file:
        json.dump(records, file, indent=2, ensure_ascii=False)
    return path


def _annual(date, value):
    return {"indicator": {"id": "X", "value": "Näme"}, "country": {"id": "FR", "value": "France"},
            "countryiso3code": "FRA", "date": date, "value": value, "unit": "", "obs_status": "", "decimal": 1}


def test_annual_file_is_staged_like_a_landed_table(spark, scratch):
    path = _file(scratch, [_annual("2020", 1.5), _annual("2020", 9), _annual("2021", None), _annual("2022", 19423319451330.43)])
    raw = read_record_files(spark, path, ANNUAL_RAW, first_seq=100)
    assert raw.columns == ANNUAL_RAW.names
    assert [r.ingest_seq for r in raw.collect()] == [100, 101, 102, 103]
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    warehouse.ensure_tables()
    warehouse.stage_annual(raw)
    staged = {r.year: str(r.value) for r in warehouse.read("stg_annual").collect()}
    assert staged == {2020: "1.5000", 2022: "19423319451330.4300"}


def test_series_file_and_its_required_keys(spark, scratch):
    good = {"id_bank": "000000101", "series": "s", "period": "2024-01", "value": 2.5}
    path = _file(scratch, [good, {**good, "value": None}, {k: v for k, v in good.items() if k != "period"}])
    rows = read_record_files(spark, path, SERIES_RAW).collect()
    assert [(r.id_bank, r.period, r.value) for r in rows] == [
        ("000000101", "2024-01", "2.5"), ("000000101", "2024-01", None), ("000000101", None, "2.5")]
    assert [r.missing_keys for r in parse_record_files(spark, path, SERIES_RAW).collect()] == [False, False, True]


def test_any_text_is_present(spark, scratch):
    path = _file(scratch, [_annual("2020", "\0absent"), _annual("2020", None), {"date": None, "value": 1}])
    rows = parse_record_files(spark, path, ANNUAL_RAW).collect()
    assert [(r.value, r.missing_keys) for r in rows] == [("\0absent", False), (None, False), ("1", True)]
    assert [r.indicator and tuple(r.indicator) for r in rows] == [("X", "Näme"), ("X", "Näme"), None]


def test_files_are_loaded_in_the_order_of_their_names(spark, scratch):
    """The later day's file is the larger one, which Spark reads first."""
    for day, records in (("2025-01-03", [_annual("2020", i) for i in range(5, 500)] + [_annual("2021", "1e99")]),
                         ("2025-01-02", [_annual("2020", 4), _annual("2019", None), {"date": "2018", "value": 1}])):
        os.makedirs(f"{scratch}/annual/{day}")
        _file(f"{scratch}/annual/{day}", records)
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    warehouse.ensure_tables()
    log = lambda: [(str(r.file_day), *r[3:8]) for r in warehouse.load_files("annual", f"{scratch}/annual/*").orderBy("file").collect()]
    assert log() == [("2025-01-02", 3, 1, 1, 1, 1), ("2025-01-03", 496, 0, 0, 1, 0)]
    assert [(r.year, int(r.value), r.ingest_seq) for r in warehouse.read("stg_annual").collect()] == [(2020, 4, 1)]
    assert {(r.ingest_seq, r.reason) for r in warehouse.read("quarantine_annual").collect()} == {
        (3, "country_code_null"), (499, "value_out_of_range")}
    assert [r[-1] for r in log()] == [0, 0]


@pytest.mark.parametrize("text", ['{"id_bank": "1"}', '[{"id_bank": "1"}] x'])
def test_file_without_an_array_fails(spark, scratch, text):
    with open(os.path.join(scratch, "one.json"), "w") as file:
        file.write(text)
    with pytest.raises(ValueError, match="not one complete JSON array"):
        read_record_files(spark, scratch, SERIES_RAW)


def test_malformed_file_fails(spark, scratch):
    path = os.path.join(scratch, "cut.json")
    with open(path, "w") as file:
        file.write('[{"id_bank": "1", "series": "s"')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_record_files(spark, path, SERIES_RAW).collect()


def test_star_is_empty_before_the_first_build(spark, scratch):
    tables = Warehouse(spark, f"{scratch}/warehouse").star().tables()
    assert {n: (t.columns, t.count()) for n, t in tables.items()} == {n: (s.names, 0) for n, s in STAR_TABLES.items()}


def test_quarter_marker(spark):
    staged = spark.createDataFrame([("1", "2024-T3"), ("1", "2024-Q2"), ("1", "2024-Q"), ("2", "2024-07")], "id_bank string, period string")
    series = spark.createDataFrame([("1", "a", "FRA", "quarterly"), ("2", "b", "FRA", "monthly")],
                                   "id_bank string, series string, country_code string, period_type string")
    found = lambda *marker: {(r.year, r.month, r.quarter) for r in ST.resolve_series(staged, series, *marker).where("shape_ok").collect()}
    assert found() == {(2024, None, 3), (2024, 7, None)}
    assert found("Q") == {(2024, None, 2), (2024, 7, None)}
