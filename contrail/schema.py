"""Fixed schemas of the raw export, the staging dataset and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType(
    [
        T.StructField("time", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("heading", T.DoubleType()),
        T.StructField("onGround", T.BooleanType()),
    ]
)
TRACK = T.ArrayType(POINT)

# Flight key: one observed flight of one aircraft.
FLIGHT_KEY = ("icao24", "firstSeen", "lastSeen")

# The 13 export columns the pipeline needs, in the order jobs emit them.
REQUIRED_FIELDS = [
    T.StructField("icao24", T.StringType()),
    T.StructField("firstSeen", T.IntegerType()),
    T.StructField("lastSeen", T.IntegerType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("estDepartureAirport", T.StringType()),
    T.StructField("estArrivalAirport", T.StringType()),
    T.StructField("estDepartureAirportHorizDistance", T.IntegerType()),
    T.StructField("estDepartureAirportVertDistance", T.IntegerType()),
    T.StructField("estArrivalAirportHorizDistance", T.IntegerType()),
    T.StructField("estArrivalAirportVertDistance", T.IntegerType()),
    T.StructField("departureAirportCandidatesCount", T.IntegerType()),
    T.StructField("arrivalAirportCandidatesCount", T.IntegerType()),
    T.StructField("track", TRACK),
]
REQUIRED_COLUMNS = [f.name for f in REQUIRED_FIELDS]
SCALAR_COLUMNS = [c for c in REQUIRED_COLUMNS if c != "track"]

CANDIDATE = T.StructType(
    [
        T.StructField("airport", T.StringType()),
        T.StructField("horizDistance", T.IntegerType()),
        T.StructField("vertDistance", T.IntegerType()),
    ]
)
TAKEOFF_LANDING = T.StructType(
    [
        T.StructField("takeoffTime", T.IntegerType()),
        T.StructField("landingTime", T.IntegerType()),
        T.StructField("takeoffLatitude", T.DoubleType()),
        T.StructField("takeoffLongitude", T.DoubleType()),
        T.StructField("landingLatitude", T.DoubleType()),
        T.StructField("landingLongitude", T.DoubleType()),
    ]
)

# Columns of the export that only profiling reads.
PROFILE_ONLY_FIELDS = [
    T.StructField("airportOfDeparture", T.StringType()),
    T.StructField("airportOfDestination", T.StringType()),
    T.StructField("takeoffLandingInfo", TAKEOFF_LANDING),
    T.StructField("serials", T.ArrayType(T.IntegerType())),
    T.StructField("otherDepartureAirportCandidates", T.ArrayType(CANDIDATE)),
    T.StructField("otherArrivalAirportCandidates", T.ArrayType(CANDIDATE)),
]
EXPORT_COLUMNS = REQUIRED_COLUMNS + [f.name for f in PROFILE_ONLY_FIELDS]

# Lineage columns: the file that delivered a row and its position in that file.
SOURCE_FILE = "source_file"
ROW_INDEX = "row_index"

# Staging: one flat row per clean flight, the track reduced to metrics.
STAGING_COLUMNS = SCALAR_COLUMNS + [
    "source_file",
    "duration_min",
    "departure_ts",
    "arrival_ts",
    "flight_date",
    "origin",
    "destination",
    "origin_confidence",
    "destination_confidence",
    "track_points",
    "flown_km",
    "direct_km",
    "max_altitude_m",
    "mean_altitude_m",
    "origin_lat",
    "origin_lon",
    "destination_lat",
    "destination_lon",
]

TRACK_METRIC_COLUMNS = [
    "track_points",
    "flown_km",
    "direct_km",
    "max_altitude_m",
    "mean_altitude_m",
    "origin_lat",
    "origin_lon",
    "destination_lat",
    "destination_lon",
]

DIM_DATE_COLUMNS = ["date_id", "flight_date", "year", "month", "day", "weekday", "day_name", "is_weekend"]
DIM_AIRPORT_COLUMNS = ["airport_id", "airport_code", "approx_lat", "approx_lon", "movements"]
FACT_FLIGHT_COLUMNS = [
    "flight_id",
    "icao24",
    "callsign",
    "date_id",
    "origin_id",
    "destination_id",
    "departure_ts",
    "arrival_ts",
    "duration_min",
    "flown_km",
    "direct_km",
    "max_altitude_m",
    "mean_altitude_m",
    "track_points",
    "origin_confidence",
    "destination_confidence",
    "source_file",
]

# Fact rows with airport codes in place of surrogate keys.
CODED_FACT_COLUMNS = [c for c in FACT_FLIGHT_COLUMNS if not c.endswith("_id")] + ["origin", "destination"]


def required_schema(with_lineage: bool = False) -> T.StructType:
    """The 13 required export columns, optionally followed by lineage columns."""
    fields = list(REQUIRED_FIELDS)
    if with_lineage:
        fields += [T.StructField(SOURCE_FILE, T.StringType()), T.StructField(ROW_INDEX, T.LongType())]
    return T.StructType(fields)


def export_schema() -> T.StructType:
    """All columns of the export."""
    return T.StructType(REQUIRED_FIELDS + PROFILE_ONLY_FIELDS)
