"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from contrail.plans import jobs
from contrail.plans.reference_sql import ORACLE_SQL
from tests.conftest import assert_same_rows, data_dir

BATCH_JOBS = sorted(name for name in ORACLE_SQL if not name.startswith("stream_"))
TABLES = ("flight_exports", "export_files", "weekday_names")
# sf0.1 takes several minutes; CONTRAIL_LARGE_TESTS=1 adds it.
FOLDERS = ["sf0.01", "odd"] + (["sf0.1"] if os.environ.get("CONTRAIL_LARGE_TESTS") else [])


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(spark, name, folder):
    tables = f"{data_dir()}/{folder}"
    got = getattr(jobs, name)(spark, tables).collect()
    want = duckdb_rows(tables, ORACLE_SQL[name])
    assert_same_rows(got, want, f"{name}@{folder}")
