"""Stored KPI statements over a loaded warehouse, and ad hoc SQL.

The warehouse's tables are registered as temporary views that only read their
Parquet files; statements run through ``spark.sql`` and come back as lazy
DataFrames. Statements name the views ``fact_flight``, ``dim_airport``,
``dim_date`` and ``staging``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.pipeline import Warehouse, open_warehouse
from contrail.plans.storage import write_table

# Busiest known airports by departures plus arrivals, over the star schema.
TOP_AIRPORTS_STATEMENT = """
WITH departures AS (
    SELECT a.airport_code AS airport, COUNT(*) AS n
    FROM fact_flight f JOIN dim_airport a ON f.origin_id = a.airport_id
    WHERE a.airport_code <> 'UNKNOWN'
    GROUP BY a.airport_code
), arrivals AS (
    SELECT a.airport_code AS airport, COUNT(*) AS n
    FROM fact_flight f JOIN dim_airport a ON f.destination_id = a.airport_id
    WHERE a.airport_code <> 'UNKNOWN'
    GROUP BY a.airport_code
)
SELECT COALESCE(d.airport, r.airport) AS airport,
       COALESCE(d.n, 0) AS departures,
       COALESCE(r.n, 0) AS arrivals,
       COALESCE(d.n, 0) + COALESCE(r.n, 0) AS operations
FROM departures d FULL OUTER JOIN arrivals r ON d.airport = r.airport
ORDER BY operations DESC, airport
LIMIT 25
"""

# Fact rows with the codes of both airports; durations are whole seconds.
CODED_FLIGHTS = """
coded AS (
    SELECT o.airport_code AS origin, d.airport_code AS destination, f.*, CAST(round(f.duration_min * 60) AS BIGINT) AS seconds
    FROM fact_flight f
    JOIN dim_airport o ON f.origin_id = o.airport_id
    JOIN dim_airport d ON f.destination_id = d.airport_id
)"""

# Most flown known routes; means are rounded half up to one decimal.
TOP_ROUTES_STATEMENT = f"""
WITH {CODED_FLIGHTS}
SELECT origin, destination, count(*) AS flights,
       ((20 * sum(seconds) + 60 * count(*)) div (120 * count(*))) / 10 AS mean_duration_min,
       floor(avg(flown_km) * 10 + 0.5D) / 10 AS mean_flown_km
FROM coded
WHERE 'UNKNOWN' NOT IN (origin, destination)
GROUP BY origin, destination
ORDER BY flights DESC, origin, destination
LIMIT 25
"""

# The busiest hours of the day at known airports.
AIRPORT_PEAKS_STATEMENT = """
SELECT airport_code AS airport, hour(departure_ts) AS hour, count(*) AS departures
FROM fact_flight JOIN dim_airport ON origin_id = airport_id
WHERE airport_code <> 'UNKNOWN'
GROUP BY ALL
ORDER BY departures DESC, airport, hour
LIMIT 25
"""

# Hours in which departures come closest to an airport's capacity, the 90th percentile of its busy hours.
SATURATION_STATEMENT = """
WITH demand AS (
    SELECT airport_code AS airport, timestampadd(HOUR, hour(departure_ts), CAST(to_date(departure_ts) AS TIMESTAMP_NTZ)) AS slot, count(*) AS demand
    FROM fact_flight JOIN dim_airport ON origin_id = airport_id
    WHERE airport_code <> 'UNKNOWN'
    GROUP BY ALL
), capacity AS (
    SELECT airport, round(percentile(demand, 0.9D), 6) AS capacity FROM demand GROUP BY airport HAVING count(*) >= 10
), millionths AS (
    SELECT *, CAST(round(capacity * 1000000) AS BIGINT) AS parts FROM demand JOIN capacity USING (airport)
)
SELECT airport, slot, demand, capacity, ((200000000 * demand + parts) div (2 * parts)) / 100 AS saturation_index, demand > capacity AS is_saturated
FROM millionths
ORDER BY saturation_index DESC, airport, slot
LIMIT 50
"""

# How far each flight is from its route's mean duration. A flight is unusual
# beyond one standard deviation, which is compared in whole numbers.
RELATIVE_DELAY_STATEMENT = f"""
WITH {CODED_FLIGHTS}, known AS (
    SELECT *, CAST(seconds AS DECIMAL(38, 0)) AS x FROM coded WHERE 'UNKNOWN' NOT IN (origin, destination)
), routes AS (
    SELECT origin, destination, CAST(count(*) AS DECIMAL(38, 0)) AS n, sum(x) AS s, sum(x * x) AS q
    FROM known GROUP BY origin, destination HAVING count(*) >= 5
), apart AS (
    SELECT *, n * x - s AS off, n * q - s * s AS spread, CAST(s AS DOUBLE) / (CAST(n AS DOUBLE) * 60) AS route_mean_min
    FROM known JOIN routes USING (origin, destination)
)
SELECT origin, destination, icao24, callsign, departure_ts, duration_min, route_mean_min, duration_min - route_mean_min AS delay_min,
       CASE WHEN off * off <= spread THEN 'normal' WHEN off > 0 THEN 'slower' ELSE 'faster' END AS delay_class
FROM apart
ORDER BY abs(delay_min) DESC, icao24, departure_ts, duration_min
"""

# Departures per hour of the day.
DEPARTURES_BY_HOUR_STATEMENT = """
SELECT hour(departure_ts) AS hour, count(*) AS departures FROM fact_flight GROUP BY ALL ORDER BY hour
"""

# Flights per departure weekday: the fact is counted by date before the dimension is joined.
FLIGHTS_BY_WEEKDAY_STATEMENT = """
WITH per_date AS (SELECT date_id, count(*) AS flights FROM fact_flight GROUP BY date_id)
SELECT day_name, weekday, is_weekend, sum(flights) AS flights
FROM per_date JOIN dim_date USING (date_id)
GROUP BY ALL
ORDER BY weekday
"""

# Headline counts of the loaded warehouse, one pass over each table.
TOTALS_STATEMENT = """
SELECT sum(flights) AS flights, sum(airports) AS airports, sum(days) AS days
FROM (
    SELECT count(*) AS flights, 0 AS airports, 0 AS days FROM fact_flight
    UNION ALL SELECT 0, count(*), 0 FROM dim_airport
    UNION ALL SELECT 0, 0, count(*) FROM dim_date
)
"""

KPI_STATEMENTS = {
    "traffic_top_airports": TOP_AIRPORTS_STATEMENT,
    "traffic_top_routes": TOP_ROUTES_STATEMENT,
    "congestion_by_hour": DEPARTURES_BY_HOUR_STATEMENT,
    "congestion_airport_peaks": AIRPORT_PEAKS_STATEMENT,
    "congestion_by_weekday": FLIGHTS_BY_WEEKDAY_STATEMENT,
    "capacity_saturation": SATURATION_STATEMENT,
    "relative_delay": RELATIVE_DELAY_STATEMENT,
}
STORED_STATEMENTS = KPI_STATEMENTS | {"totals": TOTALS_STATEMENT}

# The columns of all KPI statements together.
REPORT_DDL = (
    "statement string, airport string, origin string, destination string, departures bigint, arrivals bigint, operations bigint, "
    "flights bigint, mean_duration_min double, mean_flown_km double, hour int, day_name string, weekday int, is_weekend boolean, "
    "slot timestamp_ntz, demand bigint, capacity double, saturation_index double, is_saturated boolean, icao24 string, callsign string, "
    "departure_ts timestamp_ntz, duration_min double, route_mean_min double, delay_min double, delay_class string"
)


def run_sql(spark: SparkSession, target: Warehouse, statement: str) -> DataFrame:
    """Run a stored statement by name, or any other query text, on the warehouse.

    Spark's own parser must take the text as a query; anything that would
    change data or the catalogue is refused with its ParseException.
    """
    text = STORED_STATEMENTS.get(statement, statement)
    spark._jsparkSession.sessionState().sqlParser().parseQuery(text)
    open_warehouse(spark, target)
    return spark.sql(text)


def write_kpi_report(spark: SparkSession, target: Warehouse, path: str) -> DataFrame:
    """Run every stored KPI statement and write all their rows to one table, which is returned.

    ``statement`` names the one a row comes from; columns that it does not have
    are null. The warehouse is only read.
    """
    fields = spark.createDataFrame([], REPORT_DDL).schema.fields
    report = None
    for name in KPI_STATEMENTS:
        rows = run_sql(spark, target, name).withColumn("statement", F.lit(name))
        held = set(rows.columns)
        typed = rows.select(*[(F.col(f.name) if f.name in held else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
        report = typed if report is None else report.unionByName(typed)
    write_table(report, path)
    return spark.read.parquet(path)
