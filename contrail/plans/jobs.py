"""Runnable jobs over a folder of input tables.

Each job takes a session and the folder holding ``flight_exports.parquet``
(export rows, each naming its file and position), ``export_files.parquet``
(the listing of the export folders) and ``weekday_names.parquet``, and returns
a DataFrame. Jobs that write (staging, the star schema, quarantine, load
state) do so below the session's shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from contrail import schema
from contrail.operators import (
    airports,
    airspace,
    aloft,
    arrivals,
    clean,
    delivery,
    enrich,
    flows,
    kpi,
    planning,
    profile,
    rotations,
    separation,
    warehouse,
)
from contrail.plans import pipeline
from contrail.plans.dashboard import write_snapshot
from contrail.plans.incremental import IncrementalLoader
from contrail.plans.storage import write_table
from contrail.plans.warehouse_sql import run_sql, write_kpi_report
from contrail.session import scratch_path
from contrail.sources import exports as ex


@dataclass(frozen=True)
class Inputs:
    exports: DataFrame
    listing: DataFrame
    weekday_names: DataFrame


def inputs(
    spark: SparkSession, folder: str, track_fields: tuple[str, ...] | None = None, presence_only: bool = False
) -> Inputs:
    """The input tables; ``track_fields`` limits the point fields read from
    tracks, ``presence_only`` reads nested columns through one leaf each."""
    base = folder.rstrip("/")
    return Inputs(
        exports=ex.read_export_table(spark, f"{base}/flight_exports.parquet", track_fields, presence_only),
        listing=spark.read.parquet(f"{base}/export_files.parquet"),
        weekday_names=spark.read.parquet(f"{base}/weekday_names.parquet"),
    )


def raw(spark: SparkSession, folder: str) -> DataFrame:
    """Selected export rows with the 13 required columns and lineage."""
    t = inputs(spark, folder)
    return ex.scan_export_table(t.exports, t.listing)


def raw_all(spark: SparkSession, folder: str) -> DataFrame:
    """Selected export rows with every export column and lineage."""
    t = inputs(spark, folder)
    return ex.scan_export_table(t.exports, t.listing, all_columns=True)


def raw_presence(spark: SparkSession, folder: str, all_columns: bool = False) -> DataFrame:
    """Selected export rows whose nested columns keep only nullness and lengths."""
    t = inputs(spark, folder, presence_only=True)
    return ex.scan_export_table(t.exports, t.listing, all_columns=all_columns)


def flights(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched clean flights, the staging rows; tracks are read with the metric fields only."""
    t = inputs(spark, folder, ex.METRIC_POINT_FIELDS)
    return enrich.staging_rows(ex.scan_export_table(t.exports, t.listing))


def staged_flights(spark: SparkSession, folder: str, columns: list[str] = kpi.DELAY_INPUTS) -> DataFrame:
    """Some columns of the clean flights, written once below the checkpoint folder and read back.

    For jobs that read the flights in two differently pruned branches (such as a
    baseline and the flights joined to it): the raw export is then scanned
    once, and no track is read unless a column needs it.
    """
    path = scratch_path(spark, "flights")
    write_table(flights(spark, folder).select(*columns), path)
    return spark.read.parquet(path)


# --- sources ---------------------------------------------------------------


def scan_raw_flights(spark: SparkSession, folder: str) -> DataFrame:
    return ex.required_view(raw(spark, folder))


def scan_file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return ex.file_lineage(raw(spark, folder))


def scan_full_export(spark: SparkSession, folder: str) -> DataFrame:
    return ex.full_export(raw_all(spark, folder))


def scan_file_selection(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs(spark, folder)
    return ex.file_selection(t.listing, t.exports)


def validate_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    return ex.validate_raw_schema(spark, inputs(spark, folder).exports.schema)


# --- cleaning --------------------------------------------------------------


def clean_required_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ex.required_view(clean.drop_missing_keys(raw(spark, folder)))


def clean_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    return ex.required_view(clean.keep_first_delivery(clean.drop_missing_keys(raw(spark, folder))))


def clean_positive_duration(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.clean_flights(raw(spark, folder))


def clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.clean_flights(raw(spark, folder))


def clean_audit(spark: SparkSession, folder: str) -> DataFrame:
    return clean.audit(raw(spark, folder))


def clean_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw rows, written to a quarantine table and read back."""
    return pipeline.write_quarantine(clean.rejects(raw(spark, folder)), scratch_path(spark, "quarantine"))


def duplicate_flight_report(spark: SparkSession, folder: str) -> DataFrame:
    rows = raw_all(spark, folder)
    compare = [c for c in schema.EXPORT_COLUMNS if c not in schema.FLIGHT_KEY and c in rows.columns]
    return clean.duplicate_report(rows, compare)


# --- enrichment ------------------------------------------------------------

KEY = list(schema.FLIGHT_KEY)


def enrich_times(spark: SparkSession, folder: str) -> DataFrame:
    return flights(spark, folder).select(*KEY, "departure_ts", "arrival_ts", "flight_date")


def enrich_unknown_airports(spark: SparkSession, folder: str) -> DataFrame:
    return flights(spark, folder).select(*KEY, "origin", "destination")


def enrich_airport_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return flights(spark, folder).select(*KEY, "origin_confidence", "destination_confidence")


def enrich_flights(spark: SparkSession, folder: str) -> DataFrame:
    return flights(spark, folder)


def track_point_count(spark: SparkSession, folder: str) -> DataFrame:
    return flights(spark, folder).select(*KEY, "track_points")


def track_flown_distance(spark: SparkSession, folder: str) -> DataFrame:
    return flights(spark, folder).select(*KEY, "flown_km")


def track_direct_distance(spark: SparkSession, folder: str) -> DataFrame:
    return flights(spark, folder).select(*KEY, "direct_km")


def track_altitude_stats(spark: SparkSession, folder: str) -> DataFrame:
    return flights(spark, folder).select(*KEY, "max_altitude_m", "mean_altitude_m")


def track_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return flights(spark, folder).select(*KEY, "origin_lat", "origin_lon", "destination_lat", "destination_lon")


def track_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return flights(spark, folder).select(*KEY, *schema.TRACK_METRIC_COLUMNS)


# --- star schema -----------------------------------------------------------


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_date(flights(spark, folder), inputs(spark, folder).weekday_names)


def dim_airport(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_airport(flights(spark, folder))


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The star schema built into a fresh folder under the checkpoint root."""
    staging = pipeline.sink_staging(flights(spark, folder), scratch_path(spark, "staging"))
    return pipeline.build_star(staging, inputs(spark, folder).weekday_names, scratch_path(spark, "star"))


def fact_flight(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder)["fact_flight"]


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ids that a load of the star schema gives to dates, airports and flights; reads no tracks."""
    return warehouse.surrogate_keys(staged_flights(spark, folder, warehouse.KEY_INPUTS))


def warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return warehouse.integrity(star["dim_date"], star["dim_airport"], star["fact_flight"])


def warehouse_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three star tables, counted from the flights' keys; reads no tracks."""
    staged = staged_flights(spark, folder, warehouse.KEY_INPUTS)
    return warehouse.totals(staged, warehouse.airport_codes(staged), staged.select("flight_date").distinct())


def sink_staging(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.sink_staging(flights(spark, folder), scratch_path(spark, "staging"))


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    target = pipeline.Warehouse(scratch_path(spark, "warehouse"))
    staging = pipeline.sink_staging(flights(spark, folder), target.staging)
    return pipeline.refresh_warehouse(staging, inputs(spark, folder).weekday_names, target)


def run_flight_etl(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs(spark, folder, ex.METRIC_POINT_FIELDS)
    return pipeline.run_flight_etl(t.exports, t.listing, t.weekday_names, pipeline.Warehouse(scratch_path(spark, "warehouse")))


def incremental_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs(spark, folder)
    loader = IncrementalLoader(spark, scratch_path(spark, "incremental"))
    loader.load_all(t.exports, t.listing, t.weekday_names)
    return loader.fact_with_codes()


# --- KPIs ------------------------------------------------------------------


def traffic_top_airports(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.top_airports(flights(spark, folder))


def traffic_airport_movements(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.airport_movements(flights(spark, folder))


def traffic_top_airports_confident(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.top_airports_confident(flights(spark, folder))


def traffic_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.top_routes(flights(spark, folder))


def traffic_routes_all(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.route_stats(flights(spark, folder))


def congestion_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.departures_by_hour(flights(spark, folder))


def congestion_airport_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.airport_peaks(flights(spark, folder))


def congestion_airport_hours(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.airport_hours(flights(spark, folder))


def congestion_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.flights_by_weekday(flights(spark, folder), inputs(spark, folder).weekday_names)


def capacity_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.hourly_demand(flights(spark, folder))


def airport_hourly_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.hourly_arrivals(flights(spark, folder))


def arrival_capacity_saturation(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.arrival_saturation_top(flights(spark, folder))


def capacity_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.capacity_estimate(flights(spark, folder))


def capacity_saturation(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.saturation_top(flights(spark, folder))


def capacity_saturated_only(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.saturated_only(flights(spark, folder))


def capacity_saturation_all(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.saturation_all(flights(spark, folder))


def approx_capacity_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.approx_capacity_estimate(flights(spark, folder))


def route_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.route_baseline(flights(spark, folder))


def relative_delay(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.relative_delay(staged_flights(spark, folder))


def delay_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.delay_class_counts(staged_flights(spark, folder))


def delay_top_deviations(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.top_deviations(staged_flights(spark, folder))


def delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.delay_histogram(staged_flights(spark, folder))


def route_delay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.route_delay_by_day(staged_flights(spark, folder))


def route_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.route_delay_summary(staged_flights(spark, folder))


# --- planning, airspace and rotations --------------------------------------


def ground_delay_plan(spark: SparkSession, folder: str) -> DataFrame:
    return planning.ground_delay_plan(staged_flights(spark, folder, planning.PLAN_INPUTS))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return planning.demand_forecast(staged_flights(spark, folder, planning.PLAN_INPUTS))


def aircraft_rotations(spark: SparkSession, folder: str) -> DataFrame:
    return rotations.aircraft_rotations(flights(spark, folder))


def reactionary_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Each aircraft's delays, if all its flights keep to the ground delay plan."""
    staged = staged_flights(spark, folder, [*planning.PLAN_INPUTS, "departure_ts", "arrival_ts"])
    return rotations.reactionary_delay(staged, planning.ground_delay_plan(staged))


def flight_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return planning.flight_time_forecast(staged_flights(spark, folder, planning.FLIGHT_TIME_INPUTS))


def terminal_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Transits are written once, as each is compared with all others at its airport."""
    t = inputs(spark, folder, arrivals.ENTRY_POINT_FIELDS)
    ends = staged_flights(spark, folder, airports.END_INPUTS)
    path = scratch_path(spark, "transits")
    write_table(arrivals.terminal_transits(ex.scan_export_table(t.exports, t.listing), ends), path)
    return arrivals.terminal_arrival_delay(spark.read.parquet(path))


def separation_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs(spark, folder, separation.AIR_POINT_FIELDS)
    return separation.separation_conflicts(ex.scan_export_table(t.exports, t.listing))


def traffic_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Paths are written once, as finding the flows reads them many times."""
    t = inputs(spark, folder, separation.AIR_POINT_FIELDS)
    path = scratch_path(spark, "paths")
    write_table(flows.flown_paths(ex.scan_export_table(t.exports, t.listing)), path)
    return flows.traffic_flows(flows.assign_flows(spark.read.parquet(path)))


def sector_saturation(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs(spark, folder, airspace.SECTOR_POINT_FIELDS)
    return airspace.sector_saturation(ex.scan_export_table(t.exports, t.listing))


def flights_aloft_peak(spark: SparkSession, folder: str) -> DataFrame:
    return aloft.flights_aloft_peak(flights(spark, folder))


def nearest_airport_for_unknown(spark: SparkSession, folder: str) -> DataFrame:
    return airports.nearest_airport_for_unknown(staged_flights(spark, folder, airports.END_INPUTS))


def delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_completeness(raw(spark, folder), inputs(spark, folder).listing)


# --- profiles --------------------------------------------------------------


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profile.shape(raw_all(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return profile.nulls(raw_presence(spark, folder, all_columns=True))


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profile.coverage(raw(spark, folder))


def approx_profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profile.coverage(raw(spark, folder), approximate=True)


def profile_track_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return profile.track_lengths(raw_presence(spark, folder))


def approx_track_length_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_track_lengths(raw_presence(spark, folder))


def profile_track_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.track_histogram(raw_presence(spark, folder))


def profile_sample_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs(spark, folder, ("latitude", "longitude"))
    return profile.sample_trajectory(ex.scan_export_table(t.exports, t.listing))


def profile_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return profile.confidence(flights(spark, folder))


def profile_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duration_histogram(flights(spark, folder))


# --- warehouse access and dashboard -----------------------------------------


def warehouse_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse, then run the stored busiest-airports statement on it."""
    t = inputs(spark, folder, ex.METRIC_POINT_FIELDS)
    target = pipeline.Warehouse(scratch_path(spark, "warehouse"))
    pipeline.run_flight_etl(t.exports, t.listing, t.weekday_names, target)
    return run_sql(spark, target, "traffic_top_airports")


def stored_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse, then publish the results of all stored KPI statements as one table."""
    target = pipeline.Warehouse(scratch_path(spark, "warehouse"))
    staging = pipeline.sink_staging(flights(spark, folder), target.staging)
    pipeline.refresh_warehouse(staging, inputs(spark, folder).weekday_names, target)
    return write_kpi_report(spark, target, target.table("kpi_report"))


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write every dashboard tab from staging; returns the index of written tables."""
    t = inputs(spark, folder)
    staging = pipeline.sink_staging(flights(spark, folder), scratch_path(spark, "staging"))
    return write_snapshot(staging, t.weekday_names, scratch_path(spark, "dashboard"))
