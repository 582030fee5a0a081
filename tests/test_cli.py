"""The command line runs a catalogued job and the batch job."""

from __future__ import annotations

import tempfile

from contrail import cli
from tests.conftest import data_dir


def test_cli_job_and_etl(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/top"
    assert cli.main(["job", "traffic_top_airports", "--tables", f"{data_dir()}/sf0.01", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 25
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert cli.main(["etl", "--tables", f"{data_dir()}/sf0.01", "--warehouse", warehouse]) == 0
    assert spark.read.parquet(f"{warehouse}/fact_flight").count() == spark.read.parquet(f"{warehouse}/staging").count()
    assert cli.main(["job", "no_such_job", "--tables", f"{data_dir()}/sf0.01"]) == 2


def test_cli_incremental_loads_every_selected_file_once(spark):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = f"{data_dir()}/odd"
    assert cli.main(["incremental", "--tables", tables, "--state", state]) == 0
    loaded = spark.read.parquet(f"{state}/loaded")
    selected = [r["file_name"] for r in spark.read.parquet(f"{tables}/export_files.parquet").collect()
                if r["file_name"].endswith(".snappy.parquet") and not r["file_name"].startswith(("_", "."))]
    assert sorted(r["file_name"] for r in loaded.collect()) == sorted(selected)
    assert cli.main(["incremental", "--tables", tables, "--state", state]) == 0
    assert spark.read.parquet(f"{state}/loaded").count() == len(selected)
