"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from annalist.operators import staging as S
from annalist.plans import jobs
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("job,sql,drop", [
    (jobs.stage_annual, S.STAGED_ANNUAL_SQL, "loaded_at"),
    (jobs.stage_series, S.STAGED_SERIES_SQL, "loaded_at"),
])
def test_staging_matches_reference_sql(spark, sf001, job, sql, drop):
    actual = job(spark, sf001).drop(drop).collect()
    assert_same_rows([tuple(r) for r in actual], duck(sf001, sql))
