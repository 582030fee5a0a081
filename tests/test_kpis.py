"""KPI boundary cases on hand-made flights."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from contrail.functions.stats import approx_quantiles, ratio_half_up
from contrail.operators import enrich, kpi, warehouse
from contrail.plans import jobs
from tests.conftest import data_dir
from tests.helpers import BASE_EPOCH, flight, raw_frame

HOUR = 3600


def staging(spark, flights):
    return enrich.staging_rows(raw_frame(spark, flights))


def slots(airport, demands, start_id=0):
    """Flights from one airport: demands[i] departures in hour slot i."""
    out, n = [], start_id
    for i, d in enumerate(demands):
        for j in range(d):
            out.append(flight(n, origin=airport, start=BASE_EPOCH - BASE_EPOCH % HOUR + i * HOUR + j))
            n += 1
    return out


def test_capacity_interpolates_and_flags_strictly(spark):
    st = staging(spark, slots("AAAA", list(range(1, 11))))
    cap = kpi.capacity_estimate(st).collect()
    assert [(r["airport"], r["capacity"]) for r in cap] == [("AAAA", 9.1)]
    sat = {r["demand"]: r for r in kpi.saturation_all(st).collect()}
    assert (sat[10]["saturation_index"], sat[10]["is_saturated"]) == (1.1, True)
    assert (sat[9]["saturation_index"], sat[9]["is_saturated"]) == (0.99, False)


@pytest.mark.parametrize(
    "demands,capacity,top_index,saturated",
    [([1] * 10, 1.0, 1.0, 0), ([1] * 9 + [11], 2.0, 5.5, 1)],
)
def test_capacity_cases(spark, demands, capacity, top_index, saturated):
    st = staging(spark, slots("AAAA", demands))
    assert kpi.capacity_estimate(st).collect()[0]["capacity"] == capacity
    top = kpi.saturation_top(st).collect()
    assert top[0]["saturation_index"] == top_index
    assert sum(r["is_saturated"] for r in top) == saturated
    assert len(kpi.saturated_only(st).collect()) == saturated


def test_airport_with_nine_slots_has_no_capacity(spark):
    st = staging(spark, slots("AAAA", [3] * 9))
    assert kpi.capacity_estimate(st).count() == 0
    assert kpi.approx_capacity_estimate(st).count() == 0


def _route(spark, minutes, origin="AAAA", destination="BBBB"):
    return staging(spark, [flight(i, origin, destination, BASE_EPOCH + i * 10 * HOUR, m * 60) for i, m in enumerate(minutes)])


@pytest.mark.parametrize(
    "minutes,mean,sigma,classes",
    [
        ([60, 60, 60, 60, 110], 70.0, 20.0, {"slower": 1, "normal": 4}),
        ([10, 60, 60, 60, 60], 50.0, 20.0, {"faster": 1, "normal": 4}),
        ([50, 50, 50, 70, 70, 70], 60.0, 10.0, {"normal": 6}),
    ],
)
def test_relative_delay_classes(spark, minutes, mean, sigma, classes):
    st = _route(spark, minutes)
    base = kpi.route_baseline(st).collect()
    assert len(base) == 1
    assert base[0]["mean_min"] == pytest.approx(mean) and base[0]["stddev_min"] == pytest.approx(sigma)
    counts = {r["delay_class"]: r["flights"] for r in kpi.delay_class_counts(st).collect()}
    assert counts == classes
    summary = kpi.route_delay_summary(st).collect()[0]
    assert summary["slower"] + summary["faster"] + summary["normal"] == summary["flights"] == len(minutes)


def test_short_or_unknown_routes_have_no_baseline(spark):
    assert kpi.route_baseline(_route(spark, [60, 60, 60, 70])).count() == 0
    assert kpi.route_baseline(_route(spark, [60] * 6, destination=None)).count() == 0


def test_traffic_counts_known_ends(spark):
    st = staging(
        spark,
        [flight(0, "A", "B"), flight(1, "B", "A"), flight(2, "A", "A"), flight(3, "A", None)],
    )
    top = {r["airport"]: (r["departures"], r["arrivals"], r["operations"]) for r in kpi.top_airports(st).collect()}
    assert top == {"A": (3, 2, 5), "B": (1, 1, 2)}
    routes = kpi.route_stats(st).collect()
    assert sorted((r["origin"], r["destination"], r["flights"]) for r in routes) == [("A", "A", 1), ("A", "B", 1), ("B", "A", 1)]
    assert sum(r["departures"] for r in kpi.departures_by_hour(st).collect()) == 4
    airports = warehouse.dim_airport(st).collect()
    assert len(airports) == 3 and sum(r["movements"] for r in airports) == 8


def test_confident_traffic_with_all_labels_equals_plain(spark):
    st = staging(spark, [flight(i, f"A{i % 3}", f"B{i % 2}", estDepartureAirportHorizDistance=i * 3000) for i in range(12)])
    every = ("high", "medium", "low", "no_data")
    assert kpi.top_airports_confident(st, every).collect() == kpi.top_airports(st).collect()


def test_delay_histogram_sums_and_widens_constant_range(spark):
    st = _route(spark, [60] * 5)
    bins = kpi.delay_histogram(st).collect()
    assert len(bins) == 50 and sum(b["flights"] for b in bins) == 5
    assert bins[0]["lower"] == pytest.approx(-0.5) and bins[-1]["upper"] == pytest.approx(0.5)


def test_approx_capacity_sketch_path_stays_in_band(spark):
    # Made-up airport with 300 slots, enough to use the sketch rather than the exact value.
    demands = [1 + (i * 7) % 5 + (i % 11 == 0) * 6 for i in range(300)]
    st = staging(spark, slots("HUBX", demands))
    got = kpi.approx_capacity_estimate(st).collect()
    xs = sorted(demands)

    def q(p):
        pos = p * (len(xs) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(xs) - 1)
        return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])

    assert len(got) == 1 and q(0.89) <= got[0]["capacity"] <= q(0.91)
    exact = kpi.capacity_estimate(st).collect()[0]["capacity"]
    assert exact == pytest.approx(q(0.9))


@pytest.mark.parametrize(("count", "capacity", "index"), [(23, 40.0, 0.58), (33, 17.6, 1.88), (1, 3.0, 0.33), (9, 9.1, 0.99)])
def test_saturation_index_rounds_halves_up(spark, count, capacity, index):
    row = spark.createDataFrame([(count, capacity)], "n long, capacity double")
    assert row.select(ratio_half_up(F.col("n"), F.col("capacity"))).first()[0] == index


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_capacity_jobs_equal_a_plain_count(spark, folder):
    """Slots, capacities and saturation computed row by row from the staged flights."""
    tables = f"{data_dir()}/{folder}"
    rows = jobs.flights(spark, tables).select("origin", "destination", "departure_ts", "arrival_ts").collect()
    for job, end, time in ((jobs.capacity_saturation, "origin", "departure_ts"), (jobs.arrival_capacity_saturation, "destination", "arrival_ts")):
        slots_ = Counter((r[end], r[time].replace(minute=0, second=0, microsecond=0)) for r in rows if r[end] != "UNKNOWN")
        by_airport = defaultdict(list)
        for (airport, _), n in slots_.items():
            by_airport[airport].append(n)
        expected = []
        for (airport, slot), n in slots_.items():
            counts = sorted(by_airport[airport])
            if len(counts) >= 10:
                whole, tenths = divmod(9 * (len(counts) - 1), 10)  # rank of the 90th percentile
                capacity = Fraction(counts[whole] * (10 - tenths) + counts[min(whole + 1, len(counts) - 1)] * tenths, 10)
                index = float(Fraction(math.floor(n / capacity * 100 + Fraction(1, 2)), 100))
                expected.append((airport, slot, n, float(capacity), index, n > capacity))
        expected.sort(key=lambda r: (-r[4], r[0], r[1]))
        assert [tuple(r) for r in job(spark, tables).collect()] == expected[:50]


@pytest.mark.parametrize("size", [1, 9, 10, 127, 128, 5000])
def test_approximate_quantiles_stay_in_their_band(spark, size):
    values = sorted((k * k) % 997 for k in range(size))
    got = spark.createDataFrame([(v,) for v in values], "v long").agg(*approx_quantiles(F.col("v"), {"q": 0.9})).first().q

    def exact(q):
        low = int(q * (size - 1))
        return values[low] + (q * (size - 1) - low) * (values[min(low + 1, size - 1)] - values[low])

    assert exact(0.89) - 1e-6 <= got <= exact(0.91) + 1e-6
    if size < 1000:
        assert abs(got - exact(0.9)) < 1e-6


def test_delay_jobs_read_no_tracks(spark, capsys, monkeypatch):
    written = []
    write = jobs.write_table
    monkeypatch.setattr(jobs, "write_table", lambda frame, path: (written.append(frame), write(frame, path)))
    jobs.relative_delay(spark, f"{data_dir()}/sf0.01")
    assert len(written) == 1
    written[0].explain("formatted")
    assert "track" not in capsys.readouterr().out
