"""Each table query against the SQL beside it, run by DuckDB over the same tables."""

import os

import pytest

from lakewright.plans import  traffic
from lakewright.plans.sqltext import query_sql
from tests.sqlcompare import diff, duckdb_rows
SQL = query_sql()


@pytest.mark.parametrize(
    "job,sql,tol",
    [(traffic.approx_weekly_visitors, traffic.EXACT_WEEKLY_CHANNEL_VISITORS_SQL, 0.02),
     ],
)
def test_sketches_within_error(spark, data_dir, job, sql, tol):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {(r[0], r[1]): r[2] for r in duckdb_rows(sql, folder)[1]}
    got = {(r[0], r[1]): r[2] for r in job(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert got[k] == v if v < 100 else abs(got[k] - v) / v <= tol, k
