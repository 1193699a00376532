"""Edge cases of the sub-annual path on made-up series feeds."""

from __future__ import annotations

import tempfile

import pytest

from annalist.operators import analytics as A
from annalist.operators.star import StarBuildError
from annalist.plans.warehouse import Catalogs, Warehouse
from tests import golden as G

SERIES = [
    ("001763852", "ipc_france", "Consumer price index", "index", "series_api", "FRA", "monthly"),
    ("001763853", "ipc_france", "Consumer price index", "index", "series_api", "FRA", "monthly"),
    ("001688526", "unemployment_france", "Unemployment rate", "%", "series_api", "FRA", "quarterly"),
]


@pytest.fixture(scope="module")
def built(spark):
    countries, indicators, series = G.catalogs(spark, SERIES)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="annalist-edge-"))
    wh.ensure_tables()
    wh.stage_annual(G.annual_raw(spark, [("FRA", G.CPI, "2022", "1.0")]))
    wh.stage_series(G.series_raw(spark, [
        (5, "001763853", "ipc_france", "2022-01", "200"),
        (6, "001763852", "ipc_france", "2022-01", "100"),
        (7, "001763852", "ipc_france", "2022-13", "1"),
        (8, "001763852", "ipc_france", "2022-1", "2"),
        (9, "001763852", "ipc_france", "2022-02\n", "3"),
        (10, "001688526", "unemployment_france", "2022-Q1", "7"),
    ]))
    wh.rebuild_star(Catalogs(countries, indicators, series))
    return wh, (countries, indicators, series)


def test_two_ids_one_series_keep_the_earlier(built):
    star = built[0].star()
    rows = (A.facts_view(star, "monthly", ["ipc_france"]).where("month = 1")
            .select("value").collect())
    assert [str(r["value"]) for r in rows] == ["200.0000"]


def test_month_thirteen_is_loaded_and_fails_the_monthly_query(built):
    star = built[0].star()
    months = {r["month"] for r in star.dim_time.where("period_type = 'monthly'").collect()}
    assert months == {1, 13}
    with pytest.raises(Exception, match="month out of range"):
        A.monthly_series(star, "ipc_france").collect()


def test_series_under_two_countries_rejects_the_catalogue(built, spark):
    wh, (countries, indicators, _) = built
    split = SERIES[:1] + [SERIES[1][:5] + ("DEU", "monthly")] + SERIES[2:]
    _, _, bad = G.catalogs(spark, split)
    build = wh.current_build()
    with pytest.raises(StarBuildError, match="ipc_france"):
        wh.rebuild_star(Catalogs(countries, indicators, bad))
    assert wh.current_build() == build
