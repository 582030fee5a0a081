"""Star-schema jobs whose ids are arbitrary: brute-force and round-trip checks."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.errors import ParseException

from contrail.operators import kpi, warehouse
from contrail.plans import jobs, pipeline
from contrail.plans.warehouse_sql import run_sql
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def built(spark):
    tables = f"{data_dir()}/odd"
    t = jobs.inputs(spark, tables)
    staging = pipeline.sink_staging(jobs.flights(spark, tables), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/staging")
    star = pipeline.build_star(staging, t.weekday_names, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return staging, star


def test_dim_airport_matches_brute_force(built):
    staging, star = built
    ends = {}
    for r in staging.collect():
        for code, lat, lon in ((r["origin"], r["origin_lat"], r["origin_lon"]), (r["destination"], r["destination_lat"], r["destination_lon"])):
            e = ends.setdefault(code, [0, [], []])
            e[0] += 1
            if lat is not None:
                e[1].append(lat)
            if lon is not None:
                e[2].append(lon)
    rows = star["dim_airport"].collect()
    assert sorted(r["airport_id"] for r in rows) == list(range(1, len(rows) + 1))
    assert {r["airport_code"] for r in rows} == set(ends)
    for r in rows:
        n, lats, lons = ends[r["airport_code"]]
        assert r["movements"] == n
        for got, values in ((r["approx_lat"], lats), (r["approx_lon"], lons)):
            if values:
                assert math.isclose(got, sum(values) / len(values), rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert got is None


def test_fact_round_trips_to_staging(built):
    staging, star = built
    fact = star["fact_flight"]
    ids = [r["flight_id"] for r in fact.select("flight_id").collect()]
    assert len(ids) == len(set(ids)) == staging.count() and min(ids) == 1 and max(ids) == len(ids)
    back = warehouse.fact_with_codes(fact, star["dim_airport"])
    cols = ["icao24", "callsign", "departure_ts", "arrival_ts", "duration_min", "flown_km", "track_points", "origin", "destination", "source_file"]
    assert_same_rows(back.select(*cols).collect(), staging.select(*cols).collect(), "fact")
    dates = {r["date_id"]: r["flight_date"] for r in star["dim_date"].collect()}
    for r in fact.join(staging, ["icao24", "departure_ts", "arrival_ts"]).select("date_id", "flight_date").collect():
        assert dates[r["date_id"]] == r["flight_date"]


def test_surrogate_keys_are_unique_and_consistent(spark):
    tables = f"{data_dir()}/odd"
    keys = jobs.surrogate_keys(spark, tables).collect()
    by_entity = {}
    for r in keys:
        by_entity.setdefault(r["entity"], []).append(r)
    for entity, rows in by_entity.items():
        assert len({r["id"] for r in rows}) == len(rows), entity
        assert len({r["natural_key"] for r in rows}) == len(rows), entity
        assert all(r["id"] > 0 for r in rows)
    flights = {f"{r['icao24']}|{r['firstSeen']}|{r['lastSeen']}" for r in jobs.flights(spark, tables).collect()}
    assert {r["natural_key"] for r in by_entity["flight"]} == flights


def test_keys_and_totals_are_those_of_the_star(spark, built):
    _, star = built
    tables = f"{data_dir()}/odd"
    ids = {(r.entity, r.natural_key): r.id for r in jobs.surrogate_keys(spark, tables).collect()}
    wanted = {("date", str(r.flight_date)): r.date_id for r in star["dim_date"].collect()}
    wanted |= {("airport", r.airport_code): r.airport_id for r in star["dim_airport"].collect()}
    assert {key: found for key, found in ids.items() if key[0] != "flight"} == wanted
    assert jobs.warehouse_totals(spark, tables).first() == warehouse.totals(star["fact_flight"], star["dim_airport"], star["dim_date"]).first()


def test_each_integrity_rule_finds_its_fault(spark):
    """Made-up star tables with one kind of fault for each rule."""
    dates = [(1, "2026-03-01", 2026, "Sunday"), (1, "2026-03-02", 2026, "Monday"), (3, "2026-03-03", 2026, "Tuesday"), (4, "2026-03-03", 2026, None)]
    date_table = spark.createDataFrame(dates, "date_id long, flight_date string, year int, day_name string").selectExpr(
        "date_id", "date(flight_date) as flight_date", "year", "3 as month", "1 as day", "0 as weekday", "day_name", "false as is_weekend"
    )
    airports = spark.createDataFrame([(1, "AAAA"), (2, "BBBB"), (3, "BBBB"), (4, "CCCC"), (4, "DDDD"), (4, "EEEE")], "airport_id long, airport_code string")
    facts = [(1, "a", 1, 1, 2), (2, None, 3, 1, 2), (3, "c", 9, 1, 2), (4, "d", 1, 9, 2), (5, "e", 1, 1, 9), (6, "f", 1, 9, 9), (None, "g", 1, None, None)]
    fact = spark.createDataFrame(facts, "flight_id long, icao24 string, date_id long, origin_id long, destination_id long").selectExpr(
        "*", "timestamp_ntz'2026-03-01' as departure_ts", "timestamp_ntz'2026-03-02' as arrival_ts", "1440.0D as duration_min"
    )
    assert {r.rule: r.violations for r in warehouse.integrity(date_table, airports, fact).collect()} == {
        "dim_date_pk": 2, "dim_date_unique_date": 2, "dim_date_not_null": 1, "dim_airport_pk": 3, "dim_airport_unique_code": 2,
        "fact_pk": 1, "fact_not_null": 1, "fact_date_fk": 1, "fact_origin_fk": 2, "fact_destination_fk": 2,
    }


def test_stored_sql_and_dashboard_agree_with_kpis(spark, built):
    staging, star = built
    target = pipeline.Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    t = jobs.inputs(spark, f"{data_dir()}/odd")
    pipeline.run_flight_etl(t.exports, t.listing, t.weekday_names, target)
    assert run_sql(spark, target, "traffic_top_airports").collect() == kpi.top_airports(spark.read.parquet(target.staging)).collect()
    staged = spark.read.parquet(target.staging)
    weekdays = [(r.weekday, r.flights) for r in run_sql(spark, target, "congestion_by_weekday").collect()]
    assert weekdays == [(r.weekday, r.flights) for r in kpi.flights_by_weekday(staged, t.weekday_names).collect()]
    hours = [tuple(r) for r in run_sql(spark, target, "congestion_by_hour").collect()]
    assert hours == [tuple(r) for r in kpi.departures_by_hour(staged).orderBy("hour").collect()]
    routes = [(r.origin, r.destination, r.flights) for r in run_sql(spark, target, "traffic_top_routes").collect()]
    assert routes == [(r.origin, r.destination, r.flights) for r in kpi.top_routes(staged).collect()]
    days = spark.read.parquet(target.table("dim_date")).count()
    assert run_sql(spark, target, "totals").first().days == days
    for change in ("INSERT INTO dim_date SELECT * FROM dim_date", "DROP VIEW dim_date"):
        with pytest.raises(ParseException):
            run_sql(spark, target, change)
    assert spark.read.parquet(target.table("dim_date")).count() == days
    index = {r["table_name"]: r for r in jobs.dashboard_snapshot(spark, f"{data_dir()}/odd").collect()}
    assert {"top_airports", "saturation_top", "delay_histogram", "totals"} <= set(index)
    snap = spark.read.parquet(index["top_airports"]["path"]).orderBy("operations", "airport").collect()
    direct = kpi.top_airports(staging).orderBy("operations", "airport").collect()
    assert snap == direct
