"""Flights aloft, airports for unknown ends and completeness of the feed, against plain loops."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from contrail.operators import airports, aloft, delivery, enrich
from contrail.plans import jobs
from tests.conftest import assert_same_rows, data_dir
from tests.helpers import flight, points, raw_frame

FOLDERS = ["sf0.01", "odd"]
HOUR = timedelta(hours=1)
MIDNIGHT = 1772409600  # 2026-03-02 00:00:00 UTC


def plain_aloft(times):
    hours = defaultdict(list)
    for start, end in times:
        slot = start.replace(minute=0, second=0)
        while slot < end:
            hours[slot].append((max(start, slot), min(end, slot + HOUR)))
            slot += HOUR
    for slot, parts in hours.items():
        moments = defaultdict(int)
        for start, end in parts:
            moments[start] += 1
            moments[end] -= 1
        level, peak, at = 0, 0, None
        for moment in sorted(moments):
            level += moments[moment]
            if level > peak:
                peak, at = level, moment
        yield slot, peak, at, sum((end - start).total_seconds() for start, end in parts) / 3600


@pytest.mark.parametrize("folder", FOLDERS)
def test_flights_aloft(spark, folder):
    tables = f"{data_dir()}/{folder}"
    flights = jobs.flights(spark, tables).select("departure_ts", "arrival_ts", "duration_min").collect()
    got = jobs.flights_aloft_peak(spark, tables).collect()
    assert_same_rows(got, list(plain_aloft([(r.departure_ts, r.arrival_ts) for r in flights])), folder)
    assert math.isclose(60 * sum(r.mean_aloft for r in got), sum(r.duration_min for r in flights), rel_tol=1e-9)


def test_flights_aloft_through_quiet_hours(spark):
    """Made-up minutes of take-off and landing: hand-overs, whole hours, and hours without either."""
    minutes = [(650, 730), (680, 700), (780, 840), (840, 900), (1000, 1500), (1439, 1441), (1441, 1442), (-130, -59)]
    rows = [flight(n, start=MIDNIGHT + 60 * a, seconds=60 * (b - a)) for n, (a, b) in enumerate(minutes)]
    midnight = datetime(2026, 3, 2)
    times = [(midnight + timedelta(minutes=a), midnight + timedelta(minutes=b)) for a, b in minutes]
    got = aloft.flights_aloft_peak(enrich.staging_rows(raw_frame(spark, rows))).collect()
    assert_same_rows(got, list(plain_aloft(times)))
    assert {(r.slot.hour, r.peak) for r in got if r.slot.date() == midnight.date()} >= {(10, 1), (11, 2), (12, 1), (14, 1), (20, 1), (23, 2)}
    assert aloft.flights_aloft_peak(enrich.staging_rows(raw_frame(spark, []))).count() == 0


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    term = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return math.floor(2 * 6371000 * math.asin(min(1, math.sqrt(term))) + 0.5)


def usable(place):
    return None not in place and abs(place[0]) <= 90 and abs(place[1]) <= 180


def plain_nearest(flights, radius=15000):
    named, unknown = defaultdict(list), []
    for r in flights:
        for side in ("origin", "destination"):
            place = (r[f"{side}_lat"], r[f"{side}_lon"])
            if r[side] == "UNKNOWN":
                unknown.append((r, side, place))
            elif r[side]:
                named[r[side]].append(place)
    places = {}
    for code, ends in named.items():
        means = [[end[k] for end in ends if end[k] is not None] for k in (0, 1)]
        places[code] = tuple(sum(values) / len(values) if values else None for values in means)
    for r, side, place in unknown:
        near = sorted((metres(place, at), code) for code, at in places.items() if usable(place) and usable(at))
        near = [found for found in near if found[0] <= radius]
        distance, code = near[0] if near else (None, None)
        sure = "no_data" if not near else "high" if distance <= 5000 and len(near) == 1 else "medium"
        yield r.icao24, r.departure_ts, r.arrival_ts, side, code, distance, len(near), sure


@pytest.mark.parametrize("folder", FOLDERS)
def test_nearest_airports(spark, folder):
    tables = f"{data_dir()}/{folder}"
    got = jobs.nearest_airport_for_unknown(spark, tables).collect()
    assert_same_rows(got, list(plain_nearest(jobs.flights(spark, tables).collect())), folder)


def test_nearest_airports_at_the_edges_of_the_map(spark):
    """Made-up ends at poles and the 180th meridian, with ties and broken coordinates."""
    named = {"WEST": (10, -179.99), "EAST": (10, 179.95), "POLE": (89.95, 20), "TIE1": (0, 0.05), "TIE2": (0, -0.05), "FAR1": (0.3, 0), "BAD1": (95, 0), "": (50, 50)}
    ends = [(10, 180), (10, -180), (10, 179.93), (89.99, -160), (90, 0), (0, 0), (0.14, 0), (50, 50), (95, 0), (math.nan, 0), (None, 0), (-60, 1)]
    rows = [flight(n, origin=code, destination=code, track=points((*at, 0), (*at, 0))) for n, (code, at) in enumerate(named.items())]
    rows += [flight(50 + n, origin=None, destination=None, track=points((*at, 0), (*at, 0))) for n, at in enumerate(ends)]
    staged = enrich.staging_rows(raw_frame(spark, rows))
    got = airports.nearest_airport_for_unknown(staged).collect()
    assert_same_rows(got, list(plain_nearest(staged.collect())))
    found = {int(r.icao24[1:], 16) - 50: r.airport for r in got}
    assert [found[n] for n in range(len(ends))] == ["WEST", "WEST", "EAST", "POLE", "POLE", "TIE1", *[found[6]], None, None, None, None, None]


def plain_completeness(rows, listing):
    written = defaultdict(list)
    for r in listing:
        written[r.file_name].append(r.modified_at)
    arrivals = defaultdict(set)
    for r in rows:
        if None not in (r.icao24, r.firstSeen, r.lastSeen) and r.lastSeen > r.firstSeen:
            arrivals[r.icao24, r.firstSeen, r.lastSeen] |= set(written[r.source_file])
    days = defaultdict(list)
    for (_, start, _), times in arrivals.items():
        days[(datetime(1970, 1, 1) + timedelta(seconds=start)).date()].append(min(times, default=None))
    for day, times in days.items():
        known = sorted(t for t in times if t is not None)
        need = [math.ceil(Fraction(share * len(times), 100)) for share in (90, 99, 100)]
        yield day, len(times), *[known[n - 1] if n <= len(known) else None for n in need]


@pytest.mark.parametrize("folder", FOLDERS)
def test_completeness(spark, folder):
    tables = f"{data_dir()}/{folder}"
    rows = jobs.raw(spark, tables).select("icao24", "firstSeen", "lastSeen", "source_file").collect()
    want = plain_completeness(rows, jobs.inputs(spark, tables).listing.collect())
    assert_same_rows(jobs.delivery_completeness(spark, tables).collect(), list(want), folder)


def test_completeness_shares(spark):
    """Made-up deliveries: ten flights over three files, one more that no listing names, and repeats."""
    files = ["a"] * 8 + ["b", "c"]
    rows = [flight(n, start=MIDNIGHT, source_file=name) for n, name in enumerate(files)]
    rows += [flight(9, start=MIDNIGHT, source_file="d"), flight(3, start=MIDNIGHT, source_file="b"), flight(20, start=MIDNIGHT + 86400, source_file="lost")]
    day = lambda n: datetime(2026, 3, n)
    listing = spark.createDataFrame([("a", day(5)), ("b", day(4)), ("b", day(9)), ("c", day(8)), ("d", day(7))], "file_name string, modified_at timestamp")
    got = delivery.delivery_completeness(raw_frame(spark, rows), listing).collect()
    assert_same_rows(got, [(day(2).date(), 10, day(5), day(7), day(7)), (day(3).date(), 1, None, None, None)])
