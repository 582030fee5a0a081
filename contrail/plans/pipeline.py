"""The batch job: scan, clean, enrich, stage, and fully reload the star schema.

Layout of a warehouse folder::

    <warehouse>/staging       enriched clean flights (30 columns)
    <warehouse>/dim_date      date dimension
    <warehouse>/dim_airport   airport dimension
    <warehouse>/fact_flight   one row per clean flight
    <warehouse>/quarantine    raw rows removed by cleaning, with the reason

Every table is replaced whole, so a rerun, or a rerun after a stop at any
point, leaves the same tables. The star is built from staging as written,
which cuts the lineage back to the raw scan. A new star is first written to a
build folder and checked (keys, uniqueness, not-null, references); only a clean
build replaces the live tables, dimensions before the fact.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import config, schema
from contrail.operators import clean, enrich, warehouse
from contrail.plans.storage import read_table, remove_own_folder, write_table
from contrail.sources import exports as ex

STAR_TABLES = ("dim_date", "dim_airport", "fact_flight")

log = logging.getLogger("contrail.pipeline")


class IntegrityError(RuntimeError):
    """A freshly built star schema broke a key or reference rule."""


@dataclass(frozen=True)
class Warehouse:
    """Paths of one warehouse folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def staging(self) -> str:
        return self.table("staging")

    @property
    def quarantine(self) -> str:
        return self.table("quarantine")


def sink_staging(staging: DataFrame, path: str) -> DataFrame:
    """Replace the staging dataset with ``staging`` and return it as read back."""
    write_table(staging.select(*schema.STAGING_COLUMNS), path)
    return staging.sparkSession.read.parquet(path)


def write_quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Replace the quarantine table with the rejected raw rows and read it back."""
    write_table(rejects, path)
    return rejects.sparkSession.read.parquet(path)


def build_star(
    staging: DataFrame,
    weekday_names: DataFrame,
    folder: str,
    language: str = config.DEFAULT_DAY_LANGUAGE,
) -> dict[str, DataFrame]:
    """Write the three star tables under ``folder`` and return them read back.

    Dimensions are written first, so that the fact joins the airports as written.
    """
    spark = staging.sparkSession
    out: dict[str, DataFrame] = {}
    write_table(warehouse.dim_date(staging, weekday_names, language), f"{folder}/dim_date")
    out["dim_date"] = spark.read.parquet(f"{folder}/dim_date")
    write_table(warehouse.dim_airport(staging), f"{folder}/dim_airport")
    out["dim_airport"] = spark.read.parquet(f"{folder}/dim_airport")
    flight_rows = staging.count()  # Parquet footers when staging is a written table
    write_table(
        warehouse.fact_flight(staging, out["dim_airport"], flight_rows=flight_rows),
        f"{folder}/fact_flight",
    )
    out["fact_flight"] = spark.read.parquet(f"{folder}/fact_flight")
    return out


def check_integrity(star: dict[str, DataFrame]) -> DataFrame:
    """Violations per rule of a built star; raises :class:`IntegrityError` on any."""
    report = warehouse.integrity(star["dim_date"], star["dim_airport"], star["fact_flight"])
    broken = report.filter(F.col("violations") > 0).collect()  # at most one row per rule
    if broken:
        detail = ", ".join(f"{r['rule']}={r['violations']}" for r in broken)
        raise IntegrityError(f"star schema violates: {detail}")
    return report


def refresh_warehouse(
    staging: DataFrame,
    weekday_names: DataFrame,
    target: Warehouse,
    language: str = config.DEFAULT_DAY_LANGUAGE,
) -> DataFrame:
    """Fully replace the star tables from staging and report their row counts.

    The build goes to a fresh folder inside the warehouse, is checked, and is
    then copied over the live tables (dimensions first). The build folder is
    removed afterwards; it belongs to this run only.
    """
    spark = staging.sparkSession
    build = target.table(f"_build-{uuid.uuid4().hex[:12]}")
    try:
        star = build_star(staging, weekday_names, build, language)
        check_integrity(star)
        for name in STAR_TABLES:
            write_table(star[name], target.table(name))
    finally:
        remove_own_folder(spark, build)
    return star_counts(spark, target)


def star_counts(spark: SparkSession, target: Warehouse) -> DataFrame:
    counts = None
    for name in STAR_TABLES:
        row = spark.read.parquet(target.table(name)).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


def run_flight_etl(
    exports: DataFrame,
    listing: DataFrame,
    weekday_names: DataFrame,
    target: Warehouse,
    language: str = config.DEFAULT_DAY_LANGUAGE,
) -> DataFrame:
    """The whole batch job; returns rows per stage (raw, clean, staging and the star).

    Input checks run before anything is written: a listing without a selected
    export file or an export without a required column fails the job.
    Raw rows are counted by a scan of their own that reads hardly any column.
    """
    spark = exports.sparkSession
    raw = ex.scan_export_table(exports, listing)
    raw_rows = raw.count()
    staging = sink_staging(enrich.staging_rows(raw), target.staging)
    clean_rows = staging.count()
    star = refresh_warehouse(staging, weekday_names, target, language)
    per_table = {r["table_name"]: int(r["rows"]) for r in star.collect()}  # three rows
    stages = [
        ("raw", raw_rows),
        ("clean", clean_rows),
        ("staging", clean_rows),
        ("dim_date", per_table["dim_date"]),
        ("dim_airport", per_table["dim_airport"]),
        ("fact_flight", per_table["fact_flight"]),
    ]
    for stage, rows in stages:
        log.info("flight etl %s: %d rows", stage, rows)
    return spark.createDataFrame(stages, "stage string, rows bigint")


def load_export_folder(
    spark: SparkSession,
    folder: str,
    weekday_names: DataFrame,
    target: Warehouse,
    language: str = config.DEFAULT_DAY_LANGUAGE,
) -> DataFrame:
    """The whole batch job over a folder of part files; returns the loaded fact with airport codes.

    Every selected file's footer is checked before anything is written.
    """
    raw = ex.scan_export_folder(spark, folder, track_fields=ex.METRIC_POINT_FIELDS)
    staging = sink_staging(enrich.staging_rows(raw), target.staging)
    refresh_warehouse(staging, weekday_names, target, language)
    star = read_star(spark, target)
    return warehouse.fact_with_codes(star["fact_flight"], star["dim_airport"]).select(*schema.CODED_FACT_COLUMNS)


def read_star(spark: SparkSession, target: Warehouse) -> dict[str, DataFrame]:
    return {name: read_table(spark, target.table(name)) for name in STAR_TABLES}


def open_warehouse(spark: SparkSession, target: Warehouse, prefix: str = "") -> list[str]:
    """Register staging and the star tables as temporary views for SQL.

    Each view selects from its files, so that nothing can be inserted through
    it. Fails when the warehouse was never loaded.
    """
    names = []
    for name in ("staging",) + STAR_TABLES:
        view = f"{prefix}{name}"
        spark.read.parquet(target.table(name)).select("*").createOrReplaceTempView(view)
        names.append(view)
    return names


def clean_flights(raw: DataFrame) -> DataFrame:
    """Clean rows with their track, in the export's column order plus ``duration_min``."""
    return clean.clean(raw).select(*schema.REQUIRED_COLUMNS, schema.SOURCE_FILE, "duration_min")
