"""Approximate answers stay inside their bands; plans keep the intended shape."""

from __future__ import annotations

import io
import contextlib

import pytest
from pyspark.sql import functions as F

from contrail.plans import jobs
from tests.conftest import data_dir


def _interp(values, q):
    xs = sorted(values)
    p = q * (len(xs) - 1)
    lo, hi = int(p // 1), min(int(-(-p // 1)), len(xs) - 1)
    return xs[lo] + (p - lo) * (xs[hi] - xs[lo])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_capacity_within_band(spark, folder):
    tables = f"{data_dir()}/{folder}"
    demand = {}
    for r in jobs.capacity_hourly_demand(spark, tables).collect():
        demand.setdefault(r["airport"], []).append(r["demand"])
    got = {r["airport"]: r["capacity"] for r in jobs.approx_capacity_estimate(spark, tables).collect()}
    assert set(got) == {a for a, d in demand.items() if len(d) >= 10}
    for airport, cap in got.items():
        assert _interp(demand[airport], 0.89) - 1e-9 <= cap <= _interp(demand[airport], 0.91) + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_and_distinct_counts(spark, folder):
    tables = f"{data_dir()}/{folder}"
    lengths = [r[0] for r in jobs.raw(spark, tables).select(F.coalesce(F.size("track"), F.lit(0))).collect()]
    lengths = [max(x, 0) for x in lengths]
    approx = jobs.approx_track_length_quartiles(spark, tables).collect()[0]
    exact = jobs.profile_track_lengths(spark, tables).collect()[0]
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert _interp(lengths, q - 0.01) - 1e-9 <= approx[name] <= _interp(lengths, q + 0.01) + 1e-9
    for name in ("count", "min", "max"):
        assert approx[name] == exact[name]
    a = jobs.approx_profile_coverage(spark, tables).collect()[0]
    e = jobs.profile_coverage(spark, tables).collect()[0]
    for name in ("distinct_origins", "distinct_destinations"):
        assert abs(a[name] - e[name]) <= 0.02 * e[name] + 1


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_staging_plan_reduces_tracks_before_the_shuffle(spark):
    plan = _plan(jobs.flights(spark, f"{data_dir()}/sf0.01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "IsNotNull(icao24)" in plan and "IsNotNull(firstSeen)" in plan
    assert "track:array<struct<latitude:double,longitude:double,altitude:double>>" in plan
    exchange = plan.split("Exchange")[1].split("\n(")[0]
    assert "track" not in exchange.split("Arguments")[0]
    assert "WindowGroupLimit" in plan


def test_top_k_uses_ordered_limit(spark):
    plan = _plan(jobs.traffic_top_airports(spark, f"{data_dir()}/sf0.01"))
    assert "TakeOrderedAndProject" in plan
