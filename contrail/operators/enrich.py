"""Row-local enrichment of flights: UTC times, airport sentinels, airport
confidence and trajectory metrics.

Every expression here reads one row only, so enrichment fuses into the scan's
task. The staging builder applies it *before* deduplication: each row's track
is reduced to a few numbers where it is read, and only flat rows reach the
shuffle. Because the metrics depend on the row alone, the kept copy's values
are the same as if cleaning had run first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail import config, schema
from contrail.functions import track as trk
from contrail.functions.timefmt import epoch_to_utc
from contrail.operators import clean


def confidence_label(horiz_distance: Column, candidates: Column, radius_m: float = config.CONFIDENCE_RADIUS_M) -> Column:
    """How far an estimated airport can be trusted; the first matching rule wins.

    Missing distance is ``no_data``; within the radius with at most one
    candidate is ``high`` (a missing candidate count is never high); within
    three radii is ``medium``; anything farther is ``low``.
    """
    return (
        F.when(horiz_distance.isNull(), F.lit(config.CONFIDENCE_NO_DATA))
        .when((horiz_distance <= radius_m) & candidates.isNotNull() & (candidates <= 1), F.lit(config.CONFIDENCE_HIGH))
        .when(horiz_distance <= 3 * radius_m, F.lit(config.CONFIDENCE_MEDIUM))
        .otherwise(F.lit(config.CONFIDENCE_LOW))
    )


def airport_or_unknown(code: Column) -> Column:
    """The code, or the UNKNOWN sentinel when it is null; nothing else changes."""
    return F.coalesce(code, F.lit(config.UNKNOWN_AIRPORT))


def time_columns() -> dict[str, Column]:
    departure = epoch_to_utc(F.col("firstSeen"))
    return {
        "departure_ts": departure,
        "arrival_ts": epoch_to_utc(F.col("lastSeen")),
        "flight_date": departure.cast("date"),
    }


def airport_columns() -> dict[str, Column]:
    return {
        "origin": airport_or_unknown(F.col("estDepartureAirport")),
        "destination": airport_or_unknown(F.col("estArrivalAirport")),
    }


def confidence_columns(radius_m: float = config.CONFIDENCE_RADIUS_M) -> dict[str, Column]:
    return {
        "origin_confidence": confidence_label(
            F.col("estDepartureAirportHorizDistance"), F.col("departureAirportCandidatesCount"), radius_m
        ),
        "destination_confidence": confidence_label(
            F.col("estArrivalAirportHorizDistance"), F.col("arrivalAirportCandidatesCount"), radius_m
        ),
    }


def enrich(rows: DataFrame, radius_m: float = config.CONFIDENCE_RADIUS_M, earth_radius_km: float = config.EARTH_RADIUS_KM) -> DataFrame:
    """Staging columns of each row, computed from that row alone; the track is dropped.

    ``row_index`` is carried through when present, for deduplication.
    """
    # The valid altitudes feed two metrics; projecting them first keeps Spark
    # from filtering each track twice.
    rows = rows.withColumn("_altitudes", trk.valid_altitudes(F.col("track")))
    derived = {
        "duration_min": clean.duration_minutes(),
        **time_columns(),
        **airport_columns(),
        **confidence_columns(radius_m),
        **trk.metric_columns(F.col("track"), earth_radius_km, F.col("_altitudes")),
    }
    lineage = [schema.ROW_INDEX] if schema.ROW_INDEX in rows.columns else []
    return rows.select(
        *schema.SCALAR_COLUMNS,
        schema.SOURCE_FILE,
        *[derived[name].alias(name) for name in schema.STAGING_COLUMNS if name in derived],
        *lineage,
    )


def staging_rows(raw: DataFrame, radius_m: float = config.CONFIDENCE_RADIUS_M, earth_radius_km: float = config.EARTH_RADIUS_KM) -> DataFrame:
    """The 30-column staging row of every clean flight, from a raw frame.

    Key and duration filters run first (the key null tests reach the scan),
    then the row-local enrichment, then the keep-first deduplication on flat rows.
    """
    keyed = clean.drop_missing_keys(raw).filter(clean.duration_seconds() > 0)
    flat = enrich(keyed, radius_m, earth_radius_km)
    return clean.keep_first_delivery(flat).select(*schema.STAGING_COLUMNS)


def track_metrics(flights: DataFrame, earth_radius_km: float = config.EARTH_RADIUS_KM) -> DataFrame:
    """Flight key and every trajectory metric of flights that still carry a track."""
    metrics = trk.metric_columns(F.col("track"), earth_radius_km)
    return flights.select(*schema.FLIGHT_KEY, *[metrics[c].alias(c) for c in schema.TRACK_METRIC_COLUMNS])
