"""Dashboard snapshot: every tab's table computed from staging and written once.

The dashboard then reads small Parquet tables instead of re-running KPIs per
view. Each tab table is a top-k or a small aggregate; they are computed from
the staging dataset as written, so the raw export is never rescanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import config
from contrail.operators import kpi, warehouse
from contrail.plans.storage import write_table


def tab_tables(staging: DataFrame, weekday_names: DataFrame, language: str = config.DEFAULT_DAY_LANGUAGE) -> dict[str, tuple[str, DataFrame]]:
    """Table name → (tab, DataFrame) for every dashboard view."""
    dates = warehouse.dim_date(staging, weekday_names, language)
    airports = warehouse.airport_rollup(staging)
    return {
        "top_airports": ("traffic", kpi.top_airports(staging)),
        "top_routes": ("traffic", kpi.top_routes(staging)),
        "departures_by_hour": ("congestion", kpi.departures_by_hour(staging)),
        "airport_peaks": ("congestion", kpi.airport_peaks(staging)),
        "flights_by_weekday": ("congestion", kpi.flights_by_weekday(staging, weekday_names, language)),
        "saturation_top": ("capacity", kpi.saturation_top(staging)),
        "saturated_only": ("capacity", kpi.saturated_only(staging)),
        "arrival_saturation_top": ("capacity", kpi.arrival_saturation_top(staging)),
        "delay_class_counts": ("punctuality", kpi.delay_class_counts(staging)),
        "delay_top_deviations": ("punctuality", kpi.top_deviations(staging)),
        "delay_histogram": ("punctuality", kpi.delay_histogram(staging)),
        "totals": (
            "headline",
            staging.agg(F.count(F.lit(1)).alias("flights"))
            .crossJoin(airports.agg(F.count(F.lit(1)).alias("airports")))
            .crossJoin(dates.agg(F.count(F.lit(1)).alias("days"))),
        ),
    }


def write_snapshot(staging: DataFrame, weekday_names: DataFrame, folder: str, language: str = config.DEFAULT_DAY_LANGUAGE) -> DataFrame:
    """Write every tab table under ``folder``; returns (tab, table_name, rows, path)."""
    spark: SparkSession = staging.sparkSession
    index = []
    for name, (tab, frame) in tab_tables(staging, weekday_names, language).items():
        path = f"{folder.rstrip('/')}/{name}"
        write_table(frame.coalesce(1), path)
        index.append((tab, name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "tab string, table_name string, rows bigint, path string")
