"""Traffic flows: made-up corridors come out whole, and every flight with a path is in one flow."""

from __future__ import annotations

import pytest

from contrail.operators import flows
from contrail.plans import jobs
from tests.conftest import data_dir
from tests.helpers import BASE_EPOCH, flight, raw_frame


def corridor(n, lat, lon, dlat, dlon, legs):
    """A straight made-up flight; ``legs`` only changes how densely it is seen."""
    return [
        (BASE_EPOCH + 3600 * i // legs, lat + dlat * i / legs + 0.01 * n, (lon + dlon * i / legs + 180) % 360 - 180, 9000.0, 0.0, False)
        for i in range(legs + 1)
    ]


def test_corridors(spark):
    lines = {"A": (0, 175, 0, 10), "B": (0, 185, 0, -10), "C": (40, 0, 10, 0), "D": (-30, 20, 5, 5)}
    flights = [
        flight(10 * k + n, origin=name, track=corridor(n, *line, legs=70 + 7 * n))
        for k, (name, line) in enumerate(lines.items())
        for n in range(3 + k)
    ]
    flights += [flight(0, origin="late copy", track=corridor(0, *lines["C"], 70)), flight(90), flight(91, track=[]), flight(92, track=corridor(0, 0, 0, 0, 0, 70)[:1])]
    paths = flows.flown_paths(raw_frame(spark, flights)).cache()
    got = flows.traffic_flows(flows.assign_flows(paths, flows=4)).collect()
    assert {r.main_origin: r.flights for r in got} == {"A": 3, "B": 4, "C": 5, "D": 6}
    assert all(r.spread_km < 30 and r.share == r.flights / 18 for r in got)
    c = next(r for r in got if r.main_origin == "C")
    assert [round(p.latitude) for p in c.path] == [round(40.02 + 10 * k / 7 - 0.03) for k in range(8)]
    assert flows.traffic_flows(flows.assign_flows(paths.filter("false"))).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_path_has_a_flow(spark, folder):
    tables = f"{data_dir()}/{folder}"
    got = jobs.traffic_flows(spark, tables).collect()
    seen = 0
    for r in jobs.clean_flights(spark, tables).select("track").collect():
        usable = {p.time for p in r.track or [] if not p.onGround and None not in (p.time, p.latitude, p.longitude, p.altitude)
                  and abs(p.latitude) <= 90 and abs(p.longitude) <= 180 and abs(p.altitude) < float("inf")}
        seen += len(usable) > 1
    assert sum(r.flights for r in got) == seen > 0
    assert 1 < len(got) <= 40
