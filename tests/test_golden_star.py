"""The whole load on a hand-written feed, checked against results worked out by hand."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from tests import golden as G


def test_flatten_and_project(spark):
    from annalist.operators.staging import flatten_annual, project_series

    flat = flatten_annual(G.annual_raw(spark, [("FRA", G.CPI, "2021", "1.5"), ("FRA", G.CPI, "20x", "2")]))
    assert [tuple(r) for r in flat.orderBy("ingest_seq").collect()] == [
        (1, "FRA", G.CPI, "Inflation", 2021, "1.5"), (2, "FRA", G.CPI, "Inflation", None, "2")]
    proj = project_series(G.series_raw(spark, [(1, "001763852", "ipc_france", "2022-01", "107.3")]))
    assert [tuple(r) for r in proj.collect()] == [(1, "001763852", "ipc_france", "2022-01", 107.3)]
