"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers import the package from the repository root.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [ROOT] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[4]").appName("annalist-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="annalist-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="annalist-test-")


def duck(source_dir: str, sql: str):
    """Run DuckDB ``sql`` with every landed table of ``source_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["annual_raw", "series_raw", "json_pages", "sdmx_docs", "country_ref",
                 "indicator_ref", "series_ref"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, Decimal):
        return ("d", v)
    if isinstance(v, dict):
        return ("l", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return ("v", v.replace(tzinfo=None))
    return ("v", v)


def _sort_key(row):
    return tuple(repr(x[1]) if x[0] != "f" else f"{x[1]:.6g}" for x in row)


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9):
    """Compare row lists as multisets (or in order); doubles within ``rel``."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for (ka, va), (ke, ve) in zip(ra, re_):
            if ka == "f" or ke == "f":
                if va is None or ve is None:
                    assert va is None and ve is None, f"row {i}: {ra} != {re_}"
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9), \
                        f"row {i}: {ra} != {re_}"
            else:
                assert va == ve, f"row {i}: {ra} != {re_}"
