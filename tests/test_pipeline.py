"""Batch job, warehouse refresh, incremental loading and input failures."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from contrail.operators import enrich, warehouse
from contrail.plans import jobs, pipeline
from contrail.plans.storage import path_exists
from contrail.sources import exports as ex
from tests.conftest import data_dir


def tables(name="sf0.01"):
    return f"{data_dir()}/{name}"


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def _snapshot(spark, target):
    star = pipeline.read_star(spark, target)
    return {name: sorted(map(repr, df.collect())) for name, df in star.items()}


def test_rerun_gives_identical_tables(spark):
    t = jobs.inputs(spark, tables(), ex.METRIC_POINT_FIELDS)
    target = pipeline.Warehouse(fresh("wh-"))
    first = pipeline.run_flight_etl(t.exports, t.listing, t.weekday_names, target).collect()
    before = _snapshot(spark, target)
    second = pipeline.run_flight_etl(t.exports, t.listing, t.weekday_names, target).collect()
    assert first == second
    assert _snapshot(spark, target) == before
    counts = {r["stage"]: r["rows"] for r in first}
    assert counts["clean"] == counts["staging"] == counts["fact_flight"]
    integrity = warehouse.integrity(*[pipeline.read_star(spark, target)[n] for n in pipeline.STAR_TABLES])
    assert all(r["violations"] == 0 for r in integrity.collect())


def test_no_selected_file_fails_before_writing(spark):
    t = jobs.inputs(spark, tables())
    only_markers = t.listing.filter(~ex.is_selected_file(F.col("file_name")))
    target = pipeline.Warehouse(fresh("wh-"))
    with pytest.raises(ex.ExportError):
        pipeline.run_flight_etl(t.exports, only_markers, t.weekday_names, target)
    assert not path_exists(spark, target.staging)


def test_missing_required_column_fails(spark):
    t = jobs.inputs(spark, tables())
    with pytest.raises(ex.ExportError):
        ex.scan_export_table(t.exports.drop("lastSeen"), t.listing)
    with pytest.raises(ex.ExportError):
        ex.validate_raw_schema(spark, t.exports.drop("track").schema)
    report = {r["column_name"]: r["status"] for r in ex.validate_raw_schema(spark, t.exports.schema).collect()}
    assert set(report.values()) == {"ok"} and len(report) == 13


def test_integrity_violation_blocks_replacement(spark):
    t = jobs.inputs(spark, tables())
    staging = jobs.flights(spark, tables())
    star = pipeline.build_star(staging, t.weekday_names, fresh("star-"))
    broken = dict(star)
    broken["fact_flight"] = star["fact_flight"].withColumn("origin_id", F.col("origin_id") + 10**9)
    with pytest.raises(pipeline.IntegrityError):
        pipeline.check_integrity(broken)


def test_empty_staging_gives_empty_tables(spark):
    t = jobs.inputs(spark, tables())
    staging = jobs.flights(spark, tables()).limit(0)
    target = pipeline.Warehouse(fresh("wh-"))
    counts = {r["table_name"]: r["rows"] for r in pipeline.refresh_warehouse(staging, t.weekday_names, target).collect()}
    assert counts == {"dim_date": 0, "dim_airport": 0, "fact_flight": 0}
