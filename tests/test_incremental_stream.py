"""Staging by landing day with restarts, and staging from a stream with checkpoints."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import functions as F

from annalist.operators import staging as S
from annalist.plans.warehouse import Warehouse
from annalist.schemas import ANNUAL_RAW
from annalist.streaming import staging as STR
from tests import golden as G

KEY = ["country_code", "indicator_code", "year"]


def _days_feed(spark):
    """Three landing days; a key's lower ingest_seq arrives on a later day (made-up rows)."""
    rows = [
        (10, 0, "FRA", "X", "2020", "1.0"), (11, 0, "DEU", "X", "2020", "2.0"),
        (5, 1, "FRA", "X", "2020", "9.0"), (12, 1, "ESP", "X", "2020", "3.0"),
        (12, 1, "ESP", "X", "2020", "3.0"), (13, 2, "ESP", "X", "2020", "4.0"),
        (14, 2, "ITA", "X", "2021", None), (15, 2, "ITA", "X", "2021", "NaN"),
        (16, 2, "ITA", "X", "2021", "1e16"), (17, 2, "ITA", "X", "2021", "6.5"),
    ]
    return spark.createDataFrame(
        [(seq, G.T0 + timedelta(days=day, hours=1), c, (c[:2], c), (code, "Name"), d, v, "", "", 1)
         for seq, day, c, code, d, v in rows], ANNUAL_RAW)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_incremental_earlier_day_wins_and_restart_matches(spark, scratch):
    feed = _days_feed(spark)
    full = Warehouse(spark, f"{scratch}/full")
    full.ensure_tables()
    assert len(full.stage_annual_incremental(feed)) == 3
    stopped = Warehouse(spark, f"{scratch}/stopped")
    stopped.ensure_tables()
    assert len(stopped.stage_annual_incremental(feed, max_batches=1)) == 1
    assert len(stopped.stage_annual_incremental(feed, max_batches=1)) == 1
    assert len(stopped.stage_annual_incremental(feed)) == 1
    assert stopped.stage_annual_incremental(feed) == []
    cols = KEY + ["value", "ingest_seq", "batch_day"]
    assert _rows(full.read("stg_annual"), cols) == _rows(stopped.read("stg_annual"), cols)
    won = {r["country_code"]: (r["ingest_seq"], str(r["value"])) for r in full.read("stg_annual").collect()}
    assert won == {"FRA": (10, "1.0000"), "DEU": (11, "2.0000"), "ESP": (12, "3.0000"),
                   "ITA": (17, "6.5000")}
    assert full.read("quarantine_annual").count() == 1


def _land_in_files(spark, df, folder, n):
    """Write ``df`` as ``n`` files in ingest_seq order, one per micro-batch."""
    ordered = df.orderBy("ingest_seq").collect()
    size = -(-len(ordered) // n)
    for i in range(n):
        part = ordered[i * size:(i + 1) * size]
        if part:
            spark.createDataFrame(part, ANNUAL_RAW).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
            os.utime(f"{folder}/part{i:03d}")


def test_stream_equals_batch_and_restart_is_exact(spark, scratch):
    raw = G.annual_raw(spark)
    landing = f"{scratch}/landing"
    _land_in_files(spark, raw, landing, 4)
    wh = Warehouse(spark, f"{scratch}/wh")
    STR.stage_annual_stream(spark, wh, landing, f"{scratch}/ckpt", pattern="*.parquet", max_files=1,
                            recursive=True)
    cols = KEY + ["indicator_name", "value", "ingest_seq"]
    expected = _rows(S.annual_winners(raw), cols)
    assert _rows(wh.read("stg_annual"), cols) == expected
    STR.stage_annual_stream(spark, wh, landing, f"{scratch}/ckpt", pattern="*.parquet", max_files=1,
                            recursive=True)
    assert _rows(wh.read("stg_annual"), cols) == expected
    late = G.annual_raw(spark, [("FRA", G.CPI, "2021", "7.7"), ("PRT", G.CPI, "2021", "2.5")],
                        start_seq=50)
    late.coalesce(1).write.parquet(f"{landing}/part999")
    STR.stage_annual_stream(spark, wh, landing, f"{scratch}/ckpt", pattern="*.parquet", max_files=1,
                            recursive=True)
    got = {(r["country_code"], r["year"]): str(r["value"]) for r in wh.read("stg_annual").collect()}
    assert got[("FRA", 2021)] == "1.5000" and got[("PRT", 2021)] == "2.5000"


def test_landing_counts_stream_matches_batch(spark, scratch):
    feed = _days_feed(spark)
    landing = f"{scratch}/landing"
    _land_in_files(spark, feed, landing, 3)
    out = STR.landing_counts(spark, landing, f"{scratch}/ckpt", f"{scratch}/out", "*.parquet",
                             max_files=1, recursive=True)
    got = _rows(out, ["landing_day", "rows", "candidates", "quarantined"])
    days = [r[0] for r in got]
    assert [r[1] for r in got] == [2, 3, 5] and len(set(days)) == 3
    assert [r[2] for r in got] == [2, 3, 2] and [r[3] for r in got] == [0, 0, 1]


def test_series_stream_equals_batch_staging(spark, sf001):
    from annalist.plans import jobs

    cols = ["id_bank", "period", "series", "value", "ingest_seq"]
    assert _rows(jobs.stage_series_stream(spark, sf001), cols) == _rows(jobs.stage_series(spark, sf001), cols)


def test_incremental_on_test_tables_matches_day_ordered_brute_force(spark, sf001):
    from annalist.operators.staging import ANNUAL_CANDIDATES_SQL
    from annalist.plans import jobs
    from tests.conftest import duck

    sql = f"""
    WITH c AS (SELECT a.*, CAST(timezone('UTC', r.landed_at) AS DATE) AS batch_day
               FROM ({ANNUAL_CANDIDATES_SQL}) a
               JOIN (SELECT DISTINCT ingest_seq, landed_at FROM annual_raw) r USING (ingest_seq))
    SELECT country_code, indicator_code, year, value, ingest_seq, batch_day FROM (
      SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year
                                   ORDER BY batch_day, ingest_seq) AS rn FROM c) WHERE rn = 1
    """
    cols = KEY + ["value", "ingest_seq", "batch_day"]
    got = _rows(jobs.stage_annual_incremental(spark, sf001), cols)
    assert got == sorted(duck(sf001, sql))


def test_day_split_between_runs_loses_no_key(spark, sf001, scratch):
    from annalist.session import read_source

    for feed, key in (("annual", KEY), ("series", ["id_bank", "period"])):
        raw = read_source(spark, sf001, f"{feed}_raw")
        middle = raw.agg(F.expr("percentile_approx(landed_at, 0.5)")).first()[0]
        runs = [[raw], [raw.where(F.col("landed_at") <= F.lit(middle)), raw]]
        keys = []
        for i, feeds in enumerate(runs):
            wh = Warehouse(spark, f"{scratch}/{feed}{i}")
            wh.ensure_tables()
            for part in feeds:
                getattr(wh, f"stage_{feed}_incremental")(part)
            keys.append(_rows(wh.read(f"stg_{feed}"), key))
            assert wh.read(f"stg_{feed}_batches").groupBy("batch_day").count().where("count > 1").isEmpty()
        assert keys[0] == keys[1]


def test_queries_follow_newly_landed_rows(spark, sf001, scratch):
    from annalist.plans import jobs
    from annalist.session import read_source
    from annalist.schemas import SOURCE_SCHEMAS

    for name in SOURCE_SCHEMAS:
        table = read_source(spark, sf001, name)
        if name in ("annual_raw", "series_raw"):
            middle = table.agg(F.expr("percentile_approx(ingest_seq, 0.5)")).first()[0]
            table, rest = table.where(F.col("ingest_seq") <= middle), table.where(F.col("ingest_seq") > middle)
            rest.write.parquet(f"{scratch}/rest/{name}")
        table.write.parquet(f"{scratch}/{name}.parquet")
    half = jobs.stage_annual(spark, scratch).count()
    for name in ("annual_raw", "series_raw"):
        spark.read.parquet(f"{scratch}/rest/{name}").write.mode("append").parquet(f"{scratch}/{name}.parquet")
    columns = {jobs.stage_annual: KEY + ["value"], jobs.stage_series: ["id_bank", "period", "value"],
               jobs.annual_indicator: ["country_name", "year", "value"]}
    for query, cols in columns.items():
        assert _rows(query(spark, scratch), cols) == _rows(query(spark, sf001), cols)
    assert half < jobs.stage_annual(spark, scratch).count()
    before = sorted(map(str, jobs.quality_report(spark, scratch).collect()))
    jobs.rebuild_star(spark, scratch)
    assert sorted(map(str, jobs.quality_report(spark, scratch).collect())) == before
