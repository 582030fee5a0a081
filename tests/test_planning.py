"""Ground delays, forecasts, rotations and sectors against plain loops over the same flights."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from contrail.operators import airspace, planning, rotations
from contrail.plans import jobs
from tests.conftest import assert_same_rows, data_dir
from tests.helpers import BASE_EPOCH, flight, raw_frame

FOLDERS = ["sf0.01", "odd"]
HOUR = timedelta(hours=1)


def rows_of(spark, folder):
    return jobs.flights(spark, f"{data_dir()}/{folder}").select("icao24", "departure_ts", "arrival_ts", "origin", "destination").collect()


def quantile(values, q):
    values = sorted(values)
    at = q * (len(values) - 1)
    low = int(at)
    return round(values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low]), 6)


def hour_of(moment):
    return moment.replace(minute=0, second=0, microsecond=0)


def plain_delays(rows):
    queues = defaultdict(list)
    for r in rows:
        if r.origin != "UNKNOWN":
            queues[r.origin].append((r.departure_ts, r.arrival_ts, r.icao24))
    out = []
    for airport, queue in queues.items():
        demand = Counter(hour_of(d) for d, _, _ in queue)
        if len(demand) < 10:
            continue
        places, used = int(quantile(demand.values(), 0.9)), Counter()
        for departure, arrival, icao24 in sorted(queue):
            slot = got = hour_of(departure)
            while used[got] == places:
                got += HOUR
            used[got] += 1
            out.append((airport, icao24, departure, arrival, slot, got, (got - slot) // HOUR))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_ground_delays(spark, folder):
    got = jobs.ground_delay_plan(spark, f"{data_dir()}/{folder}").collect()
    assert_same_rows(got, plain_delays(rows_of(spark, folder)), folder)


def test_ground_delays_of_a_rush(spark):
    """Made-up rush hours with gaps; the queue runs over them and past midnight."""
    flights = [flight(n, start=BASE_EPOCH + 3600 * (n % 12 + (n % 12 > 7) * 5) + 7 * n) for n in range(12)]
    flights += [flight(100 + n, start=BASE_EPOCH + 3600 * (n // 9) + 11 * n, callsign=None) for n in range(30)]
    staged = jobs.enrich.staging_rows(raw_frame(spark, flights))
    got = planning.ground_delay_plan(staged, quantile=0.5).collect()
    rows = staged.collect()
    assert max(r.delay_hours for r in got) > 3
    per_slot = Counter(r.assigned_slot for r in got)
    places = int(quantile(Counter(hour_of(r.departure_ts) for r in rows).values(), 0.5))
    assert len(got) == len(rows) and max(per_slot.values()) <= places


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_forecast_is_as_good_as_plain_ones(spark, folder):
    got = jobs.demand_forecast(spark, f"{data_dir()}/{folder}").collect()
    rows = rows_of(spark, folder)
    day = max(r.departure_ts for r in rows).date()
    days = len({r.departure_ts.date() for r in rows if r.departure_ts.date() < day})
    past = [r for r in rows if r.origin != "UNKNOWN" and r.departure_ts.date() < day]
    today = Counter((r.origin, hour_of(r.departure_ts)) for r in rows if r.departure_ts.date() == day)
    total, by_hour = Counter(r.origin for r in past), Counter((r.origin, r.departure_ts.hour) for r in past)
    slots = {(a, datetime(day.year, day.month, day.day, h)) for a in total for h in range(24)}
    assert len(got) == len(slots) and {(r.airport, r.slot) for r in got} == slots
    assert all(r.actual == today[r.airport, r.slot] and r.forecast >= 0 and math.isfinite(r.forecast) for r in got)
    error = sum((r.forecast - r.actual) ** 2 for r in got)
    flat = sum((total[r.airport] / (24 * days) - r.actual) ** 2 for r in got)
    hourly = sum((by_hour[r.airport, r.slot.hour] / days - r.actual) ** 2 for r in got)
    assert error <= 1.25 * min(flat, hourly) + 1


def test_forecast_does_not_see_its_day(spark):
    """Made-up flights over three days; those of the last day change airport and hour."""
    past = [flight(n, start=BASE_EPOCH + 86400 * (n % 2) + 3600 * (n % 5), origin="AAAA" if n % 3 else "CCCC") for n in range(20)]
    forecasts = []
    for airport, hour in (("AAAA", 3), ("NEW1", 9)):
        today = [flight(100 + n, start=BASE_EPOCH + 2 * 86400 + 3600 * hour, origin=airport) for n in range(5)]
        rows = planning.demand_forecast(jobs.enrich.staging_rows(raw_frame(spark, past + today)), "2026-03-04").collect()
        forecasts.append(sorted((r.airport, r.slot, r.forecast) for r in rows))
    assert forecasts[0] == forecasts[1] and {a for a, _, _ in forecasts[0]} == {"AAAA", "CCCC"}


def plain_rotations(rows):
    aircraft = defaultdict(list)
    for r in rows:
        aircraft[r.icao24.lower()].append(r)
    for chain in aircraft.values():
        chain.sort(key=lambda r: (r.departure_ts, r.arrival_ts, r.icao24))
        for before, r, after in zip([None, *chain], chain, [*chain[1:], None]):
            ground = (r.departure_ts - before.arrival_ts).total_seconds() / 60 if before else None
            known = before and "UNKNOWN" not in (before.destination, r.origin)
            origin, destination = r.origin, r.destination
            if origin == "UNKNOWN" and before and ground >= 0:
                origin = before.destination
            if destination == "UNKNOWN" and after and after.departure_ts >= r.arrival_ts:
                destination = after.origin
            yield (*r, ground, before.destination == r.origin if known else None, origin, destination)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rotations(spark, folder):
    got = jobs.aircraft_rotations(spark, f"{data_dir()}/{folder}").collect()
    assert_same_rows(got, list(plain_rotations(rows_of(spark, folder))), folder)


def test_rotations_over_days(spark):
    """A made-up aircraft under two spellings, with several flights a day, overlaps and days off."""
    flights = [
        flight(0, start=BASE_EPOCH + 20000 * n + 86400 * (n // 9), seconds=3600 + 7000 * (n % 4), icao24="ABC123" if n % 5 else "abc123",
               origin=None if n % 3 == 0 else f"A{n % 4}", destination=None if n % 4 == 1 else f"A{(n + 1) % 4}")
        for n in range(40)
    ]
    staged = jobs.enrich.staging_rows(raw_frame(spark, flights))
    rows = staged.select("icao24", "departure_ts", "arrival_ts", "origin", "destination").collect()
    assert_same_rows(rotations.aircraft_rotations(staged).collect(), list(plain_rotations(rows)))


def plain_sectors(raw_rows, min_slots=10):
    demand = Counter()
    for r in raw_rows:
        places = set()
        for p in r.track or []:
            if p.onGround or p.time is None or p.latitude is None or p.longitude is None:
                continue
            if abs(p.latitude) <= 90 and abs(p.longitude) <= 180:
                lat, lon = min(math.floor(p.latitude), 89), math.floor(p.longitude)
                places.add((lat, -180 if lon == 180 else lon, datetime(1970, 1, 1) + timedelta(hours=p.time // 3600)))
        demand.update(places)
    slots = defaultdict(list)
    for (lat, lon, _), n in demand.items():
        slots[lat, lon].append(n)
    for (lat, lon, slot), n in demand.items():
        capacity = quantile(slots[lat, lon], 0.9) if len(slots[lat, lon]) >= min_slots else None
        index = capacity and math.floor(100 * n / capacity + 0.5 + 1e-9) / 100
        yield lat, lon, slot, n, capacity, index, capacity and n > capacity


@pytest.mark.parametrize("folder", FOLDERS)
def test_sectors(spark, folder):
    tables = f"{data_dir()}/{folder}"
    got = jobs.sector_saturation(spark, tables).collect()
    assert_same_rows(got, list(plain_sectors(jobs.clean_flights(spark, tables).select("track").collect())), folder)


def test_sector_borders(spark):
    places = [(90.0, 180.0), (89.99, -180.0), (-90.0, 0.0), (0.0, -0.5), (90.5, 0.0), (math.nan, 0.0), (None, 0.0), (1.0, math.nan), (1.5, 179.99)]
    track = [(3600 * (n % 2), lat, lon, 0.0, 0.0, None) for n, (lat, lon) in enumerate(places)] + [(0, 5.0, 5.0, 0.0, 0.0, True), (None, 5.0, 5.0, 0.0, 0.0, False)]
    raw = raw_frame(spark, [{"track": track}, {"track": track}, {"icao24": "x", "track": []}])
    got = {(r.cell_lat, r.cell_lon, r.slot.hour, r.demand) for r in airspace.sector_saturation(raw).collect()}
    assert got == {(89, -180, 0, 1), (89, -180, 1, 1), (-90, 0, 0, 1), (0, -1, 1, 1), (1, 179, 0, 1)}
