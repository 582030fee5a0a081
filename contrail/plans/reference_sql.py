"""Reference SQL for the jobs in :mod:`contrail.plans.jobs`, in DuckDB's dialect.

Each statement reads views named ``flight_exports``, ``export_files`` and
``weekday_names`` and states, independently of Spark, what the job of the same
name returns. The tests run both and compare. Statements share the cleaning
and enrichment steps below, written from the rules rather than from the Spark
code. Jobs whose values are meaningless by design (surrogate ids), approximate,
or free-form have no statement.
"""

from __future__ import annotations

# Selected raw rows, cleaning, and the 30-column enriched flights.
FLIGHT_CTES = """
raw AS (
    SELECT *, export_file AS source_file, export_row AS row_index
    FROM flight_exports
    WHERE ends_with(export_file, '.snappy.parquet')
      AND NOT starts_with(export_file, '_') AND NOT starts_with(export_file, '.')
),
keyed AS (
    SELECT * FROM raw WHERE icao24 IS NOT NULL AND firstSeen IS NOT NULL AND lastSeen IS NOT NULL
),
dedup AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY icao24, firstSeen, lastSeen ORDER BY source_file, row_index) = 1
),
cleaned AS (
    SELECT *, (CAST(lastSeen AS BIGINT) - firstSeen) / 60.0::DOUBLE AS duration_min
    FROM dedup WHERE CAST(lastSeen AS BIGINT) - firstSeen > 0
),
pts AS (
    SELECT *, coalesce(len(track), 0) AS n,
           list_filter(list_transform(track, lambda p: p.altitude),
                       lambda a: a IS NOT NULL AND NOT isnan(a)) AS alts
    FROM cleaned
),
enriched AS (
    SELECT icao24, firstSeen, lastSeen, callsign, estDepartureAirport, estArrivalAirport,
        estDepartureAirportHorizDistance, estDepartureAirportVertDistance,
        estArrivalAirportHorizDistance, estArrivalAirportVertDistance,
        departureAirportCandidatesCount, arrivalAirportCandidatesCount, source_file, duration_min,
        make_timestamp(CAST(firstSeen AS BIGINT) * 1000000) AS departure_ts,
        make_timestamp(CAST(lastSeen AS BIGINT) * 1000000) AS arrival_ts,
        CAST(make_timestamp(CAST(firstSeen AS BIGINT) * 1000000) AS DATE) AS flight_date,
        coalesce(estDepartureAirport, 'UNKNOWN') AS origin,
        coalesce(estArrivalAirport, 'UNKNOWN') AS destination,
        CASE WHEN estDepartureAirportHorizDistance IS NULL THEN 'no_data'
             WHEN estDepartureAirportHorizDistance <= 5000 AND departureAirportCandidatesCount <= 1 THEN 'high'
             WHEN estDepartureAirportHorizDistance <= 15000 THEN 'medium' ELSE 'low' END AS origin_confidence,
        CASE WHEN estArrivalAirportHorizDistance IS NULL THEN 'no_data'
             WHEN estArrivalAirportHorizDistance <= 5000 AND arrivalAirportCandidatesCount <= 1 THEN 'high'
             WHEN estArrivalAirportHorizDistance <= 15000 THEN 'medium' ELSE 'low' END AS destination_confidence,
        CAST(n AS INTEGER) AS track_points,
        CASE WHEN n >= 2 THEN list_sum(list_transform(range(1, n), lambda i:
            CASE WHEN track[i].latitude IS NULL OR isnan(track[i].latitude)
                   OR track[i].longitude IS NULL OR isnan(track[i].longitude)
                   OR track[i + 1].latitude IS NULL OR isnan(track[i + 1].latitude)
                   OR track[i + 1].longitude IS NULL OR isnan(track[i + 1].longitude) THEN 0.0
                 ELSE 2 * 6371.0 * asin(sqrt(least(1.0,
                    pow(sin((radians(track[i + 1].latitude) - radians(track[i].latitude)) / 2), 2)
                    + cos(radians(track[i].latitude)) * cos(radians(track[i + 1].latitude))
                      * pow(sin((radians(track[i + 1].longitude) - radians(track[i].longitude)) / 2), 2))))
            END)) END AS flown_km,
        CASE WHEN n >= 2
              AND NOT (track[1].latitude IS NULL OR isnan(track[1].latitude)
                    OR track[1].longitude IS NULL OR isnan(track[1].longitude)
                    OR track[n].latitude IS NULL OR isnan(track[n].latitude)
                    OR track[n].longitude IS NULL OR isnan(track[n].longitude))
             THEN 2 * 6371.0 * asin(sqrt(least(1.0,
                    pow(sin((radians(track[n].latitude) - radians(track[1].latitude)) / 2), 2)
                    + cos(radians(track[1].latitude)) * cos(radians(track[n].latitude))
                      * pow(sin((radians(track[n].longitude) - radians(track[1].longitude)) / 2), 2))))
        END AS direct_km,
        list_max(alts) AS max_altitude_m,
        CASE WHEN len(alts) > 0 THEN list_sum(alts) / len(alts) END AS mean_altitude_m,
        CASE WHEN n > 0 AND NOT isnan(track[1].latitude) THEN track[1].latitude END AS origin_lat,
        CASE WHEN n > 0 AND NOT isnan(track[1].longitude) THEN track[1].longitude END AS origin_lon,
        CASE WHEN n > 0 AND NOT isnan(track[n].latitude) THEN track[n].latitude END AS destination_lat,
        CASE WHEN n > 0 AND NOT isnan(track[n].longitude) THEN track[n].longitude END AS destination_lon
    FROM pts
),
flights AS (SELECT * FROM enriched)
"""

REQUIRED = (
    "icao24, firstSeen, lastSeen, callsign, estDepartureAirport, estArrivalAirport, "
    "estDepartureAirportHorizDistance, estDepartureAirportVertDistance, estArrivalAirportHorizDistance, "
    "estArrivalAirportVertDistance, departureAirportCandidatesCount, arrivalAirportCandidatesCount, track, source_file"
)
KEY = "icao24, firstSeen, lastSeen"


def _with(body: str, extra: str = "") -> str:
    return "WITH " + FLIGHT_CTES + extra + "\n" + body


SCAN_RAW_FLIGHTS_SQL = _with(f"SELECT {REQUIRED} FROM raw")
SCAN_FILE_LINEAGE_SQL = _with(f"SELECT source_file, row_index, {KEY} FROM raw")
SCAN_FULL_EXPORT_SQL = _with(
    f"SELECT {REQUIRED.replace(', source_file', '')}, airportOfDeparture, airportOfDestination, "
    "takeoffLandingInfo, serials, otherDepartureAirportCandidates, otherArrivalAirportCandidates, source_file FROM raw"
)
SCAN_FILE_SELECTION_SQL = """
SELECT f.path, f.file_name, f.size_bytes, f.modified_at,
       ends_with(f.file_name, '.snappy.parquet') AND NOT starts_with(f.file_name, '_')
           AND NOT starts_with(f.file_name, '.') AS selected,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM export_files f
LEFT JOIN (SELECT export_file, count(*) AS n FROM flight_exports GROUP BY export_file) c
  ON c.export_file = f.file_name
"""

CLEAN_REQUIRED_KEYS_SQL = _with(f"SELECT {REQUIRED} FROM keyed")
CLEAN_DEDUPLICATE_SQL = _with(f"SELECT {REQUIRED} FROM dedup")
CLEAN_FLIGHTS_SQL = _with(f"SELECT {REQUIRED}, duration_min FROM cleaned")
CLEAN_POSITIVE_DURATION_SQL = CLEAN_FLIGHTS_SQL
CLEAN_AUDIT_SQL = _with("""
SELECT (SELECT count(*) FROM raw) AS rows_in,
       (SELECT count(*) FROM raw) - (SELECT count(*) FROM keyed) AS missing_key,
       (SELECT count(*) FROM keyed) - (SELECT count(*) FROM dedup) AS duplicate,
       (SELECT count(*) FROM dedup) - (SELECT count(*) FROM cleaned) AS non_positive,
       (SELECT count(*) FROM cleaned) AS rows_out
""")
CLEAN_REJECTS_SQL = _with(f"""
SELECT source_file, row_index AS export_row, {KEY}, 'missing_key' AS reason FROM raw
WHERE icao24 IS NULL OR firstSeen IS NULL OR lastSeen IS NULL
UNION ALL
SELECT source_file, row_index, {KEY}, 'duplicate' FROM keyed
QUALIFY row_number() OVER (PARTITION BY icao24, firstSeen, lastSeen ORDER BY source_file, row_index) > 1
UNION ALL
SELECT source_file, row_index, {KEY}, 'non_positive_duration' FROM dedup
WHERE CAST(lastSeen AS BIGINT) - firstSeen <= 0
""")
DUPLICATE_FLIGHT_REPORT_SQL = _with(f"""
SELECT {KEY}, count(*) AS copies, count(DISTINCT source_file) AS files,
       arg_min(source_file, (source_file, row_index)) AS first_file,
       arg_min(row_index, (source_file, row_index)) AS first_row,
       count(DISTINCT (callsign, estDepartureAirport, estDepartureAirportHorizDistance,
             estDepartureAirportVertDistance, estArrivalAirport, estArrivalAirportHorizDistance,
             estArrivalAirportVertDistance, departureAirportCandidatesCount, arrivalAirportCandidatesCount,
             track, airportOfDeparture, airportOfDestination, takeoffLandingInfo, serials,
             otherDepartureAirportCandidates, otherArrivalAirportCandidates)) > 1 AS differs
FROM keyed GROUP BY {KEY} HAVING count(*) >= 2
""")

ENRICH_TIMES_SQL = _with(f"SELECT {KEY}, departure_ts, arrival_ts, flight_date FROM flights")
ENRICH_UNKNOWN_AIRPORTS_SQL = _with(f"SELECT {KEY}, origin, destination FROM flights")
ENRICH_AIRPORT_CONFIDENCE_SQL = _with(f"SELECT {KEY}, origin_confidence, destination_confidence FROM flights")
ENRICH_FLIGHTS_SQL = _with("SELECT * FROM flights")
SINK_STAGING_SQL = ENRICH_FLIGHTS_SQL
TRACK_POINT_COUNT_SQL = _with(f"SELECT {KEY}, track_points FROM flights")
TRACK_FLOWN_DISTANCE_SQL = _with(f"SELECT {KEY}, flown_km FROM flights")
TRACK_DIRECT_DISTANCE_SQL = _with(f"SELECT {KEY}, direct_km FROM flights")
TRACK_ALTITUDE_STATS_SQL = _with(f"SELECT {KEY}, max_altitude_m, mean_altitude_m FROM flights")
TRACK_ENDPOINTS_SQL = _with(f"SELECT {KEY}, origin_lat, origin_lon, destination_lat, destination_lon FROM flights")
TRACK_METRICS_SQL = _with(
    f"SELECT {KEY}, track_points, flown_km, direct_km, max_altitude_m, mean_altitude_m, "
    "origin_lat, origin_lon, destination_lat, destination_lon FROM flights"
)

DIM_DATE_SQL = _with("""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_id, d AS flight_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) - 1 AS INTEGER) AS weekday, w.day_name, isodow(d) - 1 >= 5 AS is_weekend
FROM (SELECT DISTINCT flight_date AS d FROM flights) dates
LEFT JOIN weekday_names w ON w.weekday = isodow(d) - 1 AND w.language = 'en'
""")
WAREHOUSE_TOTALS_SQL = _with("""
SELECT (SELECT count(*) FROM flights) AS flights,
       (SELECT count(DISTINCT code) FROM (SELECT origin AS code FROM flights UNION ALL
                                          SELECT destination FROM flights)) AS airports,
       (SELECT count(DISTINCT flight_date) FROM flights) AS days
""")
WAREHOUSE_REFRESH_SQL = _with("""
SELECT 'dim_date' AS table_name, count(DISTINCT flight_date) AS rows FROM flights
UNION ALL SELECT 'dim_airport', count(DISTINCT code)
          FROM (SELECT origin AS code FROM flights UNION ALL SELECT destination FROM flights)
UNION ALL SELECT 'fact_flight', count(*) FROM flights
""")
RUN_FLIGHT_ETL_SQL = _with("""
SELECT 'raw' AS stage, count(*) AS rows FROM raw
UNION ALL SELECT 'clean', count(*) FROM flights
UNION ALL SELECT 'staging', count(*) FROM flights
UNION ALL SELECT 'dim_date', count(DISTINCT flight_date) FROM flights
UNION ALL SELECT 'dim_airport', count(DISTINCT code)
          FROM (SELECT origin AS code FROM flights UNION ALL SELECT destination FROM flights)
UNION ALL SELECT 'fact_flight', count(*) FROM flights
""")
WAREHOUSE_INTEGRITY_SQL = """
SELECT rule, CAST(0 AS BIGINT) AS violations FROM (VALUES ('dim_date_pk'), ('dim_date_unique_date'),
    ('dim_date_not_null'), ('dim_airport_pk'), ('dim_airport_unique_code'), ('fact_pk'), ('fact_not_null'),
    ('fact_date_fk'), ('fact_origin_fk'), ('fact_destination_fk')) t(rule)
"""
INCREMENTAL_WAREHOUSE_LOAD_SQL = _with("""
SELECT icao24, callsign, departure_ts, arrival_ts, duration_min, flown_km, direct_km, max_altitude_m,
       mean_altitude_m, track_points, origin_confidence, destination_confidence, source_file, origin, destination
FROM flights
""")

# --- KPIs ----------------------------------------------------------------------

MOVEMENTS_CTE = """,
movements AS (
    SELECT airport, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
           CAST(sum(dep) + sum(arr) AS BIGINT) AS operations
    FROM (SELECT origin AS airport, 1 AS dep, 0 AS arr FROM flights WHERE origin <> 'UNKNOWN'
          UNION ALL SELECT destination, 0, 1 FROM flights WHERE destination <> 'UNKNOWN')
    GROUP BY airport
)"""
TRAFFIC_AIRPORT_MOVEMENTS_SQL = _with("SELECT * FROM movements", MOVEMENTS_CTE)
TRAFFIC_TOP_AIRPORTS_SQL = _with("SELECT * FROM movements ORDER BY operations DESC, airport LIMIT 25", MOVEMENTS_CTE)
TRAFFIC_TOP_AIRPORTS_CONFIDENT_SQL = _with("""
SELECT airport, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(dep) + sum(arr) AS BIGINT) AS operations
FROM (SELECT origin AS airport, 1 AS dep, 0 AS arr FROM flights
      WHERE origin <> 'UNKNOWN' AND origin_confidence = 'high'
      UNION ALL SELECT destination, 0, 1 FROM flights
      WHERE destination <> 'UNKNOWN' AND destination_confidence = 'high')
GROUP BY airport ORDER BY operations DESC, airport LIMIT 25
""")
ROUTES_CTE = """,
routes AS (
    SELECT origin, destination, count(*) AS flights,
           floor(avg(CAST(lastSeen AS BIGINT) - firstSeen) / 60.0 * 10 + 0.5) / 10 AS mean_duration_min,
           floor(avg(flown_km) * 10 + 0.5) / 10 AS mean_flown_km
    FROM flights WHERE origin <> 'UNKNOWN' AND destination <> 'UNKNOWN'
    GROUP BY origin, destination
)"""
TRAFFIC_ROUTES_ALL_SQL = _with("SELECT * FROM routes", ROUTES_CTE)
TRAFFIC_TOP_ROUTES_SQL = _with(
    "SELECT * FROM routes ORDER BY flights DESC, origin, destination LIMIT 25", ROUTES_CTE
)

CONGESTION_BY_HOUR_SQL = _with("""
SELECT CAST(hour(departure_ts) AS INTEGER) AS hour, count(*) AS departures
FROM flights GROUP BY 1 ORDER BY 1
""")
HOURS_CTE = """,
hours AS (
    SELECT origin AS airport, CAST(hour(departure_ts) AS INTEGER) AS hour, count(*) AS departures
    FROM flights WHERE origin <> 'UNKNOWN' GROUP BY 1, 2
)"""
CONGESTION_AIRPORT_HOURS_SQL = _with("SELECT * FROM hours", HOURS_CTE)
CONGESTION_AIRPORT_PEAKS_SQL = _with(
    "SELECT * FROM hours ORDER BY departures DESC, airport, hour LIMIT 25", HOURS_CTE
)
CONGESTION_BY_WEEKDAY_SQL = _with("""
SELECT w.day_name, c.weekday, c.weekday >= 5 AS is_weekend, c.flights
FROM (SELECT CAST(isodow(flight_date) - 1 AS INTEGER) AS weekday, count(*) AS flights FROM flights GROUP BY 1) c
LEFT JOIN weekday_names w ON w.weekday = c.weekday AND w.language = 'en'
ORDER BY c.weekday
""")

DELAY_CTE = """,
baseline AS (
    SELECT origin, destination, avg(duration_min) AS mean_min, stddev_pop(duration_min) AS stddev_min,
           count(*) AS flights,
           sum(CAST(CAST(lastSeen AS BIGINT) - firstSeen AS HUGEINT)) AS s,
           sum(CAST(CAST(lastSeen AS BIGINT) - firstSeen AS HUGEINT) * (CAST(lastSeen AS BIGINT) - firstSeen)) AS q
    FROM flights WHERE origin <> 'UNKNOWN' AND destination <> 'UNKNOWN'
    GROUP BY origin, destination HAVING count(*) >= 5
),
delays AS (
    SELECT f.origin, f.destination, f.icao24, f.callsign, f.departure_ts, f.duration_min,
           b.mean_min AS route_mean_min, f.duration_min - b.mean_min AS delay_min,
           CASE WHEN (b.flights * (CAST(f.lastSeen AS BIGINT) - f.firstSeen) - b.s)
                     * (b.flights * (CAST(f.lastSeen AS BIGINT) - f.firstSeen) - b.s) > b.flights * b.q - b.s * b.s
                THEN CASE WHEN b.flights * (CAST(f.lastSeen AS BIGINT) - f.firstSeen) > b.s THEN 'slower'
                          ELSE 'faster' END
                ELSE 'normal' END AS delay_class
    FROM flights f JOIN baseline b ON b.origin = f.origin AND b.destination = f.destination
)"""
ROUTE_BASELINE_SQL = _with("SELECT origin, destination, mean_min, stddev_min, flights FROM baseline", DELAY_CTE)
RELATIVE_DELAY_SQL = _with(
    "SELECT * FROM delays ORDER BY abs(delay_min) DESC, icao24, departure_ts, duration_min", DELAY_CTE
)
DELAY_CLASS_COUNTS_SQL = _with(
    "SELECT delay_class, count(*) AS flights FROM delays GROUP BY 1 ORDER BY 2 DESC, 1", DELAY_CTE
)
DELAY_TOP_DEVIATIONS_SQL = _with(
    "SELECT * FROM delays ORDER BY abs(delay_min) DESC, icao24, departure_ts, duration_min LIMIT 50", DELAY_CTE
)
ROUTE_DELAY_BY_DAY_SQL = _with("""
SELECT origin, destination, CAST(departure_ts AS DATE) AS flight_date, count(*) AS flights,
       count(*) FILTER (WHERE delay_class = 'slower') AS slower,
       count(*) FILTER (WHERE delay_class = 'faster') AS faster,
       count(*) FILTER (WHERE delay_class = 'normal') AS normal
FROM delays GROUP BY ALL
""", DELAY_CTE)
AIRPORT_HOURLY_ARRIVALS_SQL = _with("""
SELECT destination AS airport, date_trunc('hour', arrival_ts) AS slot, count(*) AS arrivals
FROM flights WHERE destination <> 'UNKNOWN' GROUP BY 1, 2
""")
ROUTE_DELAY_SUMMARY_SQL = _with("""
SELECT b.origin, b.destination, b.flights, b.mean_min, b.stddev_min,
       count(*) FILTER (WHERE d.delay_class = 'slower') AS slower,
       count(*) FILTER (WHERE d.delay_class = 'faster') AS faster,
       count(*) FILTER (WHERE d.delay_class = 'normal') AS normal
FROM baseline b JOIN delays d ON d.origin = b.origin AND d.destination = b.destination
GROUP BY ALL
""", DELAY_CTE)


def _histogram(values_cte: str, bins: int = 50) -> str:
    """Equal-width bins over a CTE ``vals(v)``: all bins, the last one closed."""
    return values_cte + f""",
bounds AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM vals HAVING count(v) > 0
),
binned AS (
    SELECT CAST(least({bins}, floor((v - lo) / ((hi - lo) / {bins})) + 1) AS INTEGER) AS bin, count(*) AS n
    FROM vals, bounds GROUP BY 1
)"""


def _histogram_body(bins: int = 50) -> str:
    return f"""
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * ((hi - lo) / {bins}) AS lower,
       lo + b.bin * ((hi - lo) / {bins}) AS upper, CAST(coalesce(n, 0) AS BIGINT) AS flights
FROM bounds, (SELECT unnest(range(1, {bins + 1})) AS bin) b
LEFT JOIN binned ON binned.bin = b.bin
ORDER BY 1
"""


DELAY_HISTOGRAM_SQL = _with(
    _histogram_body(),
    DELAY_CTE + _histogram(",\nvals AS (SELECT CASE WHEN delay_min > 120 THEN 120.0 WHEN delay_min < -120 THEN -120.0 ELSE delay_min END AS v FROM delays)"),
)
PROFILE_DURATION_HISTOGRAM_SQL = _with(
    _histogram_body(),
    ",\ncap AS (SELECT quantile_cont(duration_min, 0.99) AS c FROM flights)"
    + _histogram(",\nvals AS (SELECT least(duration_min, c) AS v FROM flights, cap)"),
)
PROFILE_TRACK_HISTOGRAM_SQL = _with(
    _histogram_body(),
    ",\nlens AS (SELECT coalesce(len(track), 0) AS l FROM raw),"
    "\ncap AS (SELECT round(quantile_cont(l, 0.99), 6) AS c FROM lens)"
    + _histogram(",\nvals AS (SELECT least(CAST(l AS DOUBLE), c) AS v FROM lens, cap)"),
)

# --- profiles ------------------------------------------------------------------

PROFILE_SHAPE_SQL = """
SELECT column_name, column_type, CAST(position AS INTEGER) AS position,
       (SELECT count(*) FROM flight_exports WHERE ends_with(export_file, '.snappy.parquet')
          AND NOT starts_with(export_file, '_') AND NOT starts_with(export_file, '.')) AS rows,
       19 AS columns
FROM (VALUES
    ('icao24', 'string', 1), ('firstSeen', 'int', 2), ('lastSeen', 'int', 3), ('callsign', 'string', 4),
    ('estDepartureAirport', 'string', 5), ('estDepartureAirportHorizDistance', 'int', 6),
    ('estDepartureAirportVertDistance', 'int', 7), ('estArrivalAirport', 'string', 8),
    ('estArrivalAirportHorizDistance', 'int', 9), ('estArrivalAirportVertDistance', 'int', 10),
    ('departureAirportCandidatesCount', 'int', 11), ('arrivalAirportCandidatesCount', 'int', 12),
    ('track', 'array<struct<time:int,latitude:double,longitude:double,altitude:double,heading:double,onGround:boolean>>', 13),
    ('airportOfDeparture', 'string', 14), ('airportOfDestination', 'string', 15),
    ('takeoffLandingInfo', 'struct<takeoffTime:int,landingTime:int,takeoffLatitude:double,takeoffLongitude:double,landingLatitude:double,landingLongitude:double>', 16),
    ('serials', 'array<int>', 17),
    ('otherDepartureAirportCandidates', 'array<struct<airport:string,horizDistance:int,vertDistance:int>>', 18),
    ('otherArrivalAirportCandidates', 'array<struct<airport:string,horizDistance:int,vertDistance:int>>', 19)
) t(column_name, column_type, position)
"""
_EXPORT_COLUMNS = [
    "icao24", "firstSeen", "lastSeen", "callsign", "estDepartureAirport", "estDepartureAirportHorizDistance",
    "estDepartureAirportVertDistance", "estArrivalAirport", "estArrivalAirportHorizDistance",
    "estArrivalAirportVertDistance", "departureAirportCandidatesCount", "arrivalAirportCandidatesCount", "track",
    "airportOfDeparture", "airportOfDestination", "takeoffLandingInfo", "serials",
    "otherDepartureAirportCandidates", "otherArrivalAirportCandidates",
]
PROFILE_NULLS_SQL = _with(
    "SELECT column_name, nulls FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM raw" for c in _EXPORT_COLUMNS)
    + ") WHERE nulls > 0 ORDER BY nulls DESC, column_name"
)
PROFILE_COVERAGE_SQL = _with("""
SELECT make_timestamp(CAST(min(firstSeen) AS BIGINT) * 1000000) AS first_seen_min,
       make_timestamp(CAST(max(firstSeen) AS BIGINT) * 1000000) AS first_seen_max,
       count(*) AS total_rows, count(DISTINCT estDepartureAirport) AS distinct_origins,
       count(DISTINCT estArrivalAirport) AS distinct_destinations
FROM raw
""")
PROFILE_TRACK_LENGTHS_SQL = _with("""
SELECT count(*) AS count, avg(l) AS mean, stddev_samp(l) AS std, CAST(min(l) AS DOUBLE) AS min,
       round(quantile_cont(l, 0.25), 6) AS p25, round(quantile_cont(l, 0.5), 6) AS p50,
       round(quantile_cont(l, 0.75), 6) AS p75, CAST(max(l) AS DOUBLE) AS max
FROM (SELECT coalesce(len(track), 0) AS l FROM raw)
""")
PROFILE_SAMPLE_TRAJECTORY_SQL = _with("""
SELECT CAST(seq AS INTEGER) AS seq, point.latitude AS latitude, point.longitude AS longitude, icao24, callsign
FROM (SELECT icao24, callsign, unnest(track) AS point, unnest(range(1, len(track) + 1)) AS seq
      FROM (SELECT * FROM raw WHERE len(track) > 50 ORDER BY source_file, row_index LIMIT 1))
""")
PROFILE_CONFIDENCE_SQL = _with("""
SELECT 'origin' AS side, origin_confidence AS label, count(*) AS flights FROM flights GROUP BY 2
UNION ALL SELECT 'destination', destination_confidence, count(*) FROM flights GROUP BY 2
""")

STREAM_AIRPORT_MOVEMENTS_SQL = _with("""
SELECT code AS airport_code, count(*) AS movements
FROM (SELECT origin AS code FROM flights UNION ALL SELECT destination FROM flights) GROUP BY code
""")

ORACLE_SQL = {
    "scan_raw_flights": SCAN_RAW_FLIGHTS_SQL,
    "scan_file_lineage": SCAN_FILE_LINEAGE_SQL,
    "scan_full_export": SCAN_FULL_EXPORT_SQL,
    "scan_file_selection": SCAN_FILE_SELECTION_SQL,
    "clean_required_keys": CLEAN_REQUIRED_KEYS_SQL,
    "clean_deduplicate": CLEAN_DEDUPLICATE_SQL,
    "clean_positive_duration": CLEAN_POSITIVE_DURATION_SQL,
    "clean_flights": CLEAN_FLIGHTS_SQL,
    "clean_audit": CLEAN_AUDIT_SQL,
    "clean_rejects": CLEAN_REJECTS_SQL,
    "duplicate_flight_report": DUPLICATE_FLIGHT_REPORT_SQL,
    "enrich_times": ENRICH_TIMES_SQL,
    "enrich_unknown_airports": ENRICH_UNKNOWN_AIRPORTS_SQL,
    "enrich_airport_confidence": ENRICH_AIRPORT_CONFIDENCE_SQL,
    "enrich_flights": ENRICH_FLIGHTS_SQL,
    "sink_staging": SINK_STAGING_SQL,
    "track_point_count": TRACK_POINT_COUNT_SQL,
    "track_flown_distance": TRACK_FLOWN_DISTANCE_SQL,
    "track_direct_distance": TRACK_DIRECT_DISTANCE_SQL,
    "track_altitude_stats": TRACK_ALTITUDE_STATS_SQL,
    "track_endpoints": TRACK_ENDPOINTS_SQL,
    "track_metrics": TRACK_METRICS_SQL,
    "dim_date": DIM_DATE_SQL,
    "warehouse_integrity": WAREHOUSE_INTEGRITY_SQL,
    "warehouse_totals": WAREHOUSE_TOTALS_SQL,
    "warehouse_refresh": WAREHOUSE_REFRESH_SQL,
    "run_flight_etl": RUN_FLIGHT_ETL_SQL,
    "incremental_warehouse_load": INCREMENTAL_WAREHOUSE_LOAD_SQL,
    "traffic_top_airports": TRAFFIC_TOP_AIRPORTS_SQL,
    "traffic_airport_movements": TRAFFIC_AIRPORT_MOVEMENTS_SQL,
    "traffic_top_airports_confident": TRAFFIC_TOP_AIRPORTS_CONFIDENT_SQL,
    "traffic_top_routes": TRAFFIC_TOP_ROUTES_SQL,
    "traffic_routes_all": TRAFFIC_ROUTES_ALL_SQL,
    "congestion_by_hour": CONGESTION_BY_HOUR_SQL,
    "congestion_airport_peaks": CONGESTION_AIRPORT_PEAKS_SQL,
    "congestion_airport_hours": CONGESTION_AIRPORT_HOURS_SQL,
    "congestion_by_weekday": CONGESTION_BY_WEEKDAY_SQL,
    "route_baseline": ROUTE_BASELINE_SQL,
    "relative_delay": RELATIVE_DELAY_SQL,
    "delay_class_counts": DELAY_CLASS_COUNTS_SQL,
    "delay_top_deviations": DELAY_TOP_DEVIATIONS_SQL,
    "delay_histogram": DELAY_HISTOGRAM_SQL,
    "route_delay_summary": ROUTE_DELAY_SUMMARY_SQL,
    "route_delay_by_day": ROUTE_DELAY_BY_DAY_SQL,
    "airport_hourly_arrivals": AIRPORT_HOURLY_ARRIVALS_SQL,
    "profile_shape": PROFILE_SHAPE_SQL,
    "profile_nulls": PROFILE_NULLS_SQL,
    "profile_coverage": PROFILE_COVERAGE_SQL,
    "profile_track_lengths": PROFILE_TRACK_LENGTHS_SQL,
    "profile_track_histogram": PROFILE_TRACK_HISTOGRAM_SQL,
    "profile_sample_trajectory": PROFILE_SAMPLE_TRAJECTORY_SQL,
    "profile_confidence": PROFILE_CONFIDENCE_SQL,
    "profile_duration_histogram": PROFILE_DURATION_HISTOGRAM_SQL,
}
