"""Conflicts, terminal delays, reactionary delays and flight times against plain loops over the same flights."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import median

import pytest

from contrail.operators import arrivals, planning, rotations, separation
from contrail.plans import jobs
from tests.conftest import assert_same_rows, data_dir
from tests.helpers import BASE_EPOCH, flight, raw_frame

FOLDERS = ["sf0.01", "odd"]
DAY = 86400


def utc(second):
    return datetime(1970, 1, 1) + timedelta(seconds=second)


def km_between(lat1, lon1, lat2, lon2):
    p, q = math.radians(lat1), math.radians(lat2)
    a = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(a, 1)))


def on_earth(p):
    return p.latitude is not None and p.longitude is not None and abs(p.latitude) <= 90 and abs(p.longitude) <= 180


def key(r):
    return r.icao24, utc(r.firstSeen), utc(r.lastSeen)


def plain_conflicts(rows):
    aloft = defaultdict(list)
    for r in rows:
        points = {}
        for p in r.track or []:
            if not p.onGround and p.time is not None and on_earth(p) and p.altitude is not None and math.isfinite(p.altitude):
                points.setdefault(p.time, (p.latitude, p.longitude, p.altitude))
        times = sorted(points)
        for t in times:
            if t % 30 == 0:
                aloft[t].append((key(r), *points[t]))
        for t, u in zip(times, times[1:]):
            if u - t <= 900:
                (lat, lon, alt), (lat2, lon2, alt2) = points[t], points[u]
                for s in range(t + 1, u):
                    if s % 30 == 0:
                        f = (s - t) / (u - t)
                        aloft[s].append((key(r), lat + f * (lat2 - lat), lon + f * ((lon2 - lon + 180) % 360 - 180), alt + f * (alt2 - alt)))
    met = defaultdict(list)
    for second, places in aloft.items():
        places.sort()
        for i, (a, lat, lon, alt) in enumerate(places):
            for b, lat2, lon2, alt2 in places[i + 1 :]:
                if a[0].lower() != b[0].lower() and abs(alt - alt2) < 300 and abs(lat - lat2) < 0.1:
                    metres = 1000 * km_between(lat, lon, lat2, lon2)
                    if metres < 9260:
                        met[a, b].append((second, metres))
    return [(*a, *b, utc(min(m)[0]), utc(max(m)[0]), math.floor(min(d for _, d in m) + 0.5)) for (a, b), m in met.items()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_conflicts(spark, folder):
    tables = f"{data_dir()}/{folder}"
    got = jobs.separation_conflicts(spark, tables).collect()
    assert_same_rows(got, plain_conflicts(jobs.clean_flights(spark, tables).collect()), folder)


def test_conflicts_at_borders(spark):
    """Made-up flights over a pole, the 180th meridian and the equator, with gaps, repeated times and copies."""

    def path(n, lat, lon, alt=9000.0, step=50, lon_step=0.02):
        turn = [(lon + lon_step * i + 180) % 360 - 180 for i in range(30)]
        return [(BASE_EPOCH + n + step * i, lat, x, alt + 5 * n, 0.0, i == 3) for i, x in enumerate(turn)]

    tracks = [path(n, lat, lon + 0.01 * n) for lat, lon in ((89.99, 10.0), (0.001, 179.8), (-0.001, 179.9), (45.0, -0.3)) for n in range(4)]
    tracks += [path(0, 89.99, -170.0), path(0, 45.0, -0.3, step=901), path(1, 45.0, -0.3, alt=9290.0)]
    tracks += [[*t[:9], (t[8][0], 10.0, 10.0, 0.0, 0.0, False), *t[9:], (None, *t[0][1:]), (t[0][0], math.nan, 0.0, math.inf, 0.0, False)] for t in tracks[:6]]
    flights = [flight(n, track=t) for n, t in enumerate(tracks)]
    flights += [flight(3, track=tracks[9]), flight(0, icao24="F00001", track=tracks[1]), flight(90, track=[]), flight(91)]
    raw = raw_frame(spark, flights)
    first = jobs.clean.clean(raw).collect()
    want = plain_conflicts(first)
    assert len(want) > 20
    assert_same_rows(separation.separation_conflicts(raw.unionAll(raw.limit(5))).collect(), want)


def test_conflicts_on_long_legs(spark):
    """Made-up flights with minutes between their points, some faster than any aircraft and one over a pole."""

    def path(n, lat, lon, lat_step, lon_step, seconds=840):
        places = [(lat + lat_step * i, (lon + lon_step * i + 180) % 360 - 180) for i in range(8)]
        return [(BASE_EPOCH + 7 * n + seconds * i, *place, 9000.0 + 20 * n, 0.0, False) for i, place in enumerate(places)]

    ways = [(50.0, 175.0, 0.3, 1.5), (10.0, -3.0, 2.4, 2.5), (-40.0, 170.0, 9.0, 12.0), (89.9, 20.0, 0.01, 2.3), (89.9, 20.0, 0.01, 80.0)]
    raw = raw_frame(spark, [flight(9 * w + n, track=path(n, *way)) for w, way in enumerate(ways) for n in range(3)])
    want = plain_conflicts(jobs.clean.clean(raw).collect())
    assert len(want) >= 12
    assert_same_rows(separation.separation_conflicts(raw).collect(), want)


def test_conflicts_list_legs(spark):
    """A flight is shuffled by its legs, which are far fewer than the positions that are compared."""
    track = [(BASE_EPOCH + 600 * i, 40.0, 0.5 * i, 9000.0, 0.0, False) for i in range(31)]
    legs = separation.legs(raw_frame(spark, [flight(0, track=track)]), 900)
    assert legs.count() == 31
    assert 31 <= separation.listed_by_cube(legs, 9260, 30, 900).count() < 600 * 30 / 30 / 2


def plain_transits(rows, places):
    for r in rows:
        at = places.get(r.estArrivalAirport)
        if at is None or r.estArrivalAirport == "UNKNOWN":
            continue
        away = [(p.time, km_between(p.latitude, p.longitude, *at)) for p in r.track or [] if p.time is not None and on_earth(p)]
        outside = [i for i, (_, km) in enumerate(away) if km > 185.2]
        if outside and outside[-1] + 1 < len(away):
            (t, km), (u, km2) = away[outside[-1]], away[outside[-1] + 1]
            yield r.estArrivalAirport, *key(r), r.lastSeen - math.floor(t + (u - t) * (km - 185.2) / (km - km2) + 0.5)


def plain_terminal_delays(transits, q=0.2):
    groups = defaultdict(list)
    for t in transits:
        groups[t[0]].append(t[-1])
    for t in transits:
        values, usual = sorted(groups[t[0]]), None
        if len(values) >= 10:
            at = q * (len(values) - 1)
            low = int(at)
            usual = round(values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low]), 1)
        yield (*t, usual, None if usual is None else round(t[-1] - usual, 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_terminal_delays(spark, folder):
    tables = f"{data_dir()}/{folder}"
    places = {r.airport_code: (r.approx_lat, r.approx_lon) for r in jobs.dim_airport(spark, tables).collect()}
    places = {code: at for code, at in places.items() if None not in at and abs(at[0]) <= 90 and abs(at[1]) <= 180}
    transits = list(plain_transits(jobs.clean_flights(spark, tables).collect(), places))
    assert transits or folder == "odd"
    assert_same_rows(jobs.terminal_arrival_delay(spark, tables).collect(), list(plain_terminal_delays(transits)), folder)


def test_terminal_entry(spark):
    """Made-up approaches along the equator to an airport at 0°, 0°; one degree is 111.2 km."""

    def track(*degrees):
        return [(BASE_EPOCH + 100 * i, 0.0, None if d is None else float(d), 0.0, 0.0, False) for i, d in enumerate(degrees)]

    cases = [(3, 1), (3, 1, 3, 1, 0), (3, None, 1, 0), (1, 0), (1, 3), (3,), ()]
    raw = raw_frame(spark, [flight(n, track=track(*c), seconds=1000) for n, c in enumerate(cases)])
    ends = spark.createDataFrame([("BBBB", "BBBB", 0.0, 0.0, 0.0, 0.0)], "origin string, destination string, origin_lat double, origin_lon double, destination_lat double, destination_lon double")
    share = (3 - 185.2 / km_between(0, 0, 0, 1)) / 2
    got = {r.icao24: r.transit_s for r in arrivals.terminal_transits(raw, ends).collect()}
    assert got == {"f00000": 1000 - round(100 * share), "f00001": 800 - round(100 * share), "f00002": 1000 - round(200 * share)}


def plain_reactions(rows, primary):
    aircraft = defaultdict(list)
    for r in rows:
        aircraft[r[0].lower()].append((r[1], r[2], r[0]))
    for chain in aircraft.values():
        total = landed = None
        for departure, arrival, icao24 in sorted(chain):
            own = primary.get((icao24, departure, arrival), 0)
            slack = max(0, (departure - landed).total_seconds() - 1800) if landed else 0
            total, landed = max(own, total - slack) if landed else own, arrival
            yield icao24, departure, arrival, own, int(total), int(total - own)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reactionary_delays(spark, folder):
    tables = f"{data_dir()}/{folder}"
    rows = jobs.flights(spark, tables).select("icao24", "departure_ts", "arrival_ts").collect()
    primary = {(r.icao24, r.departure_ts, r.arrival_ts): 3600 * r.delay_hours for r in jobs.ground_delay_plan(spark, tables).collect()}
    assert_same_rows(jobs.reactionary_delay(spark, tables).collect(), list(plain_reactions(rows, primary)), folder)


def test_reactionary_delays_over_days(spark):
    """Two made-up aircraft with overlaps, short and long stops, days off and large delays."""
    flights = [
        flight(0, start=BASE_EPOCH + 9000 * n + DAY * (n // 25), seconds=5000 + 900 * (n * 7 % 6), icao24=("abc", "ABC", "def")[n % 3])
        for n in range(90)
    ]
    staged = jobs.enrich.staging_rows(raw_frame(spark, flights)).select("icao24", "departure_ts", "arrival_ts", "origin", "destination")
    rows = staged.collect()
    delays = [(*r[:3], 30 * (n % 11 == 0) + n % 2) for n, r in enumerate(sorted(rows)) if n % 4 != 1]
    planned = spark.createDataFrame(delays, "icao24 string, departure_ts timestamp_ntz, arrival_ts timestamp_ntz, delay_hours int")
    want = list(plain_reactions(rows, {d[:3]: 3600 * d[3] for d in delays}))
    assert any(r[-1] > DAY / 4 for r in want)
    assert_same_rows(rotations.reactionary_delay(staged, planned).collect(), want)
    assert not rotations.reactionary_delay(staged, planned.filter("false")).filter("total_s != 0").count()


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_flight_times_are_as_good_as_medians(spark, folder):
    rows = jobs.flights(spark, f"{data_dir()}/{folder}").filter("origin != 'UNKNOWN' and destination != 'UNKNOWN'").collect()
    got = jobs.flight_time_forecast(spark, f"{data_dir()}/{folder}").collect()
    day = max(r.flight_date for r in rows)
    past = [r for r in rows if r.arrival_ts.date() < day]
    today = [r for r in rows if r.flight_date == day]
    assert len(got) == (len(today) if past else 0)
    routes = defaultdict(list)
    for r in past:
        routes[r.origin, r.destination].append(r.duration_min)
    middle = median(r.duration_min for r in past)
    plain = sum(abs((median(routes[r.origin, r.destination]) if (r.origin, r.destination) in routes else middle) - r.duration_min) for r in today)
    assert all(math.isfinite(r.forecast_min) and r.forecast_min > 0 for r in got)
    assert sum(abs(r.forecast_min - r.duration_min) for r in got) <= 1.1 * plain + 60


def test_flight_times_of_new_routes_follow_distance(spark):
    """Made-up airports along the equator; flights take 10 minutes and 1 more for each degree."""
    def leg(n, a, b, start, seconds):
        track = [(0, 0.0, float(a), 0.0, 0.0, False), (1, 0.0, float(b), 0.0, 0.0, False)]
        return flight(n, origin=f"A{a}", destination=f"A{b}", start=start, seconds=seconds, track=track)

    past = [leg(n, a, b, BASE_EPOCH, 600 + 60 * abs(a - b)) for n, (a, b) in enumerate([(0, 10), (10, 40), (40, 0), (0, 60), (60, 70)])]
    for seconds in (1000, 9000):
        today = [leg(10, 10, 60, BASE_EPOCH + DAY, seconds), leg(11, 0, 10, BASE_EPOCH + DAY, seconds), leg(12, 0, 99, BASE_EPOCH + DAY, seconds)]
        staged = jobs.enrich.staging_rows(raw_frame(spark, past + today))
        got = {r.icao24: round(r.forecast_min, 3) for r in planning.flight_time_forecast(staged).collect()}
        assert got == {"f0000a": 60, "f0000b": 20, "f0000c": 40}
    assert not planning.flight_time_forecast(staged, "2020-01-01").count()
