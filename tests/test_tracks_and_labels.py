"""Trajectory metrics, confidence labels and time conversion on hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from contrail.operators import enrich
from tests.helpers import points, raw_frame

NAN = float("nan")

# (track, points, flown, direct, max altitude, mean altitude); distances in km.
TRACK_CASES = [
    (None, 0, None, None, None, None),
    ([], 0, None, None, None, None),
    (points((0, 0, 100)), 1, None, None, 100.0, 100.0),
    (points((0, 0, 0), (0, 1, 1000), (0, 2, None)), 3, 222.389853, 222.389853, 1000.0, 500.0),
    (points((0, 0, 10), (0, 1, NAN), (1, 1, 30)), 3, 222.389853, 157.249381, 30.0, 20.0),
    (points((0, 0, None), (0, 1, None), (0, 0, None)), 3, 222.389853, 0.0, None, None),
    (points((0, 0, 0), (NAN, NAN, 0), (0, 2, 0)), 3, 0.0, 222.389853, 0.0, 0.0),
    (points((None, None, 0), (0, 1, 0), (0, 2, 0)), 3, 111.194927, None, 0.0, 0.0),
    (points((0, 179.5, 0), (0, -179.5, 0)), 2, 111.194927, 111.194927, 0.0, 0.0),
    (points((0, 0, 0), (0, 180, 0)), 2, 20015.086796, 20015.086796, 0.0, 0.0),
]


def _approx(got, want):
    if want is None:
        return got is None
    return got is not None and not math.isnan(got) and abs(got - want) < 1e-6


@pytest.mark.parametrize("case", TRACK_CASES, ids=[f"track{i}" for i in range(len(TRACK_CASES))])
def test_track_metrics(spark, case):
    track, n, flown, direct, max_alt, mean_alt = case
    row = enrich.staging_rows(raw_frame(spark, [{"track": track}])).collect()[0]
    assert row["track_points"] == n
    assert _approx(row["flown_km"], flown)
    assert _approx(row["direct_km"], direct)
    assert _approx(row["max_altitude_m"], max_alt)
    assert _approx(row["mean_altitude_m"], mean_alt)


def test_endpoints_nan_becomes_null_and_single_point_repeats(spark):
    rows = [
        {"icao24": "a00001", "track": points((NAN, 5.0, 0), (1.0, NAN, 0))},
        {"icao24": "a00002", "track": points((3.0, 4.0, 0))},
    ]
    got = {r["icao24"]: r for r in enrich.staging_rows(raw_frame(spark, rows)).collect()}
    a = got["a00001"]
    assert a["origin_lat"] is None and a["origin_lon"] == 5.0
    assert a["destination_lat"] == 1.0 and a["destination_lon"] is None
    b = got["a00002"]
    assert (b["origin_lat"], b["origin_lon"]) == (b["destination_lat"], b["destination_lon"]) == (3.0, 4.0)


CONFIDENCE_CASES = [
    ((None, 0), "no_data"),
    ((5000, 0), "high"),
    ((5000, 1), "high"),
    ((5000, 2), "medium"),
    ((5000, None), "medium"),
    ((5001, 1), "medium"),
    ((15000, 5), "medium"),
    ((15001, 0), "low"),
]


def test_confidence_labels(spark):
    df = spark.createDataFrame([c[0] for c in CONFIDENCE_CASES], "h int, c int")
    got = [r[0] for r in df.select(enrich.confidence_label(F.col("h"), F.col("c"))).collect()]
    assert got == [c[1] for c in CONFIDENCE_CASES]


def test_unknown_sentinel_only_replaces_nulls(spark):
    rows = [
        {"icao24": "b00001", "estDepartureAirport": None, "estArrivalAirport": ""},
        {"icao24": "b00002", "estDepartureAirport": " kx ", "estArrivalAirport": None},
    ]
    got = {r["icao24"]: (r["origin"], r["destination"]) for r in enrich.staging_rows(raw_frame(spark, rows)).collect()}
    assert got == {"b00001": ("UNKNOWN", ""), "b00002": (" kx ", "UNKNOWN")}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_times_do_not_depend_on_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [{"firstSeen": 1772323199, "lastSeen": 1772323199 + 3600}]
        r = enrich.staging_rows(raw_frame(spark, rows)).select(
            F.col("departure_ts").cast("string").alias("dep"),
            F.col("arrival_ts").cast("string").alias("arr"),
            F.col("flight_date").cast("string").alias("d"),
            F.weekday("flight_date").alias("wd"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (r["dep"], r["arr"], r["d"], r["wd"]) == ("2026-02-28 23:59:59", "2026-03-01 00:59:59", "2026-02-28", 5)
