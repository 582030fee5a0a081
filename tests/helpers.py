"""Builders of small made-up raw flights for unit tests (all values invented)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail import schema

BASE_EPOCH = 1772400000  # 2026-03-01 21:20:00 UTC

DEFAULTS = {
    "icao24": "abc123",
    "firstSeen": BASE_EPOCH,
    "lastSeen": BASE_EPOCH + 3600,
    "callsign": "TST0001 ",
    "estDepartureAirport": "AAAA",
    "estArrivalAirport": "BBBB",
    "estDepartureAirportHorizDistance": 1000,
    "estDepartureAirportVertDistance": 100,
    "estArrivalAirportHorizDistance": 1000,
    "estArrivalAirportVertDistance": 100,
    "departureAirportCandidatesCount": 1,
    "arrivalAirportCandidatesCount": 1,
    "track": None,
    "source_file": "part-00001.snappy.parquet",
}


def points(*coords):
    """Track points from (latitude, longitude, altitude) triples."""
    def f(v):
        return None if v is None else float(v)

    return [(i, f(lat), f(lon), f(alt), 0.0, False) for i, (lat, lon, alt) in enumerate(coords)]


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw frame (13 columns plus lineage); row_index follows list order unless given."""
    cols = schema.REQUIRED_COLUMNS + [schema.SOURCE_FILE, schema.ROW_INDEX]
    records = []
    for i, row in enumerate(rows):
        rec = {**DEFAULTS, schema.ROW_INDEX: i, **row}
        records.append(tuple(rec[c] for c in cols))
    return spark.createDataFrame(records, schema.required_schema(with_lineage=True))


def flight(i: int, origin="AAAA", destination="BBBB", start=BASE_EPOCH, seconds=3600, **extra) -> dict:
    """One distinct flight (its own icao24) with the given route, start and duration."""
    return {
        "icao24": f"f{i:05x}",
        "firstSeen": start,
        "lastSeen": start + seconds,
        "estDepartureAirport": origin,
        "estArrivalAirport": destination,
        **extra,
    }
