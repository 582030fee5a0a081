"""Reading raw flight exports.

An export is a set of Parquet part files, each holding one row per observed
flight with its trajectory. Two physical layouts are supported and both yield
the same *raw frame*: the 13 required columns, ``source_file`` (base name of the
delivering file) and ``row_index`` (position of the row in that file, from 0).

* :func:`scan_export_folder` reads a folder of part files as they are delivered.
  File selection happens at listing time, so unselected files are never opened,
  and lineage comes from Spark's hidden ``_metadata`` column.
* :func:`scan_export_table` reads a consolidated table in which each row already
  names its file (``export_file``) and position (``export_row``).

Lineage decides which copy of a flight delivered twice is kept (the one with
the smallest file name, then the smallest row index), so it is carried until
deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import config, schema

EXPORT_FILE = "export_file"
EXPORT_ROW = "export_row"


class ExportError(ValueError):
    """The export cannot be loaded: no selected file, or a required column is missing."""


# Point fields the trajectory metrics read; the rest need not leave the file.
METRIC_POINT_FIELDS = ("latitude", "longitude", "altitude")


def pruned_schema(found: T.StructType, track_fields: tuple[str, ...]) -> T.StructType:
    """``found`` with the track's points cut down to ``track_fields``.

    Spark cannot prune struct fields read inside array lambdas, so scans that
    only compute metrics pass this schema to the reader instead.
    """
    fields = []
    for f in found.fields:
        if f.name == "track" and isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            point = T.StructType([p for p in f.dataType.elementType.fields if p.name in track_fields])
            fields.append(T.StructField(f.name, T.ArrayType(point, f.dataType.containsNull), f.nullable))
        else:
            fields.append(f)
    return T.StructType(fields)


def _first_leaf(data_type: T.DataType) -> T.DataType:
    """The same shape with every struct cut to its first field, recursively."""
    if isinstance(data_type, T.StructType):
        first = data_type.fields[0]
        return T.StructType([T.StructField(first.name, _first_leaf(first.dataType), first.nullable)])
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(_first_leaf(data_type.elementType), data_type.containsNull)
    return data_type


def presence_schema(found: T.StructType) -> T.StructType:
    """``found`` with nested columns read through one leaf each.

    Whether a column, a list or a list element is null, and how long a list
    is, are kept by any single leaf, so null counts and track lengths read a
    fraction of the nested bytes.
    """
    return T.StructType([T.StructField(f.name, _first_leaf(f.dataType), f.nullable) for f in found.fields])


def read_export_table(
    spark: SparkSession, path: str, track_fields: tuple[str, ...] | None = None, presence_only: bool = False
) -> DataFrame:
    """Read a consolidated export table, optionally keeping only some point
    fields, or only one leaf of every nested column (``presence_only``)."""
    table = spark.read.parquet(path)
    if presence_only:
        return spark.read.schema(presence_schema(table.schema)).parquet(path)
    if track_fields is None:
        return table
    return spark.read.schema(pruned_schema(table.schema, track_fields)).parquet(path)


def is_selected_file(name: Column) -> Column:
    """True for names matching ``*.snappy.parquet`` that are not markers or hidden files."""
    return (
        name.endswith(config.EXPORT_FILE_SUFFIX)
        & ~name.startswith("_")
        & ~name.startswith(".")
    )


def select_export_files(listing: DataFrame) -> DataFrame:
    """Tag every entry of an export-folder listing with whether the loader takes it."""
    return listing.withColumn("selected", is_selected_file(F.col("file_name")))


def _strip_nullability(data_type: T.DataType) -> str:
    return data_type.simpleString()


def schema_report(found: T.StructType) -> list[tuple[str, str, str | None, str]]:
    """Compare a schema with the 13 required columns.

    Returns (column_name, expected_type, found_type, status) per required column,
    with status ``ok``, ``missing`` or ``type_mismatch``. Names match exactly.
    """
    by_name = {f.name: f.dataType for f in found.fields}
    report = []
    for field in schema.REQUIRED_FIELDS:
        expected = _strip_nullability(field.dataType)
        if field.name not in by_name:
            report.append((field.name, expected, None, "missing"))
            continue
        got = _strip_nullability(by_name[field.name])
        report.append((field.name, expected, got, "ok" if got == expected else "type_mismatch"))
    return report


def validate_raw_schema(spark: SparkSession, found: T.StructType, fail_on_missing: bool = True) -> DataFrame:
    """Schema check of an export against the required columns, as a DataFrame.

    Raises :class:`ExportError` when a required column is absent and
    ``fail_on_missing`` is set, so no load starts on an unusable export.
    """
    report = schema_report(found)
    missing = [name for name, _, _, status in report if status == "missing"]
    if missing and fail_on_missing:
        raise ExportError(f"export lacks required columns: {', '.join(missing)}")
    return spark.createDataFrame(
        report, "column_name string, expected_type string, found_type string, status string"
    )


def _require_columns(found: T.StructType) -> None:
    missing = [name for name, _, _, status in schema_report(found) if status == "missing"]
    if missing:
        raise ExportError(f"export lacks required columns: {', '.join(missing)}")


def require_selected_files(listing: DataFrame) -> None:
    """Fail when no entry of the listing is a selected export file.

    The check reads only the listing, one row per file, and stops at the first match.
    """
    if select_export_files(listing).filter("selected").limit(1).count() == 0:
        raise ExportError("no export file matches *" + config.EXPORT_FILE_SUFFIX)


def scan_export_table(exports: DataFrame, listing: DataFrame | None = None, all_columns: bool = False) -> DataFrame:
    """Raw frame from a consolidated export table.

    Keeps rows whose ``export_file`` is a selected file; whole repeated rows stay.
    With ``all_columns`` every export column is kept (for profiling), otherwise
    only the 13 required ones. Fails on a missing required column, and, when a
    listing is given, on a listing without any selected file.
    """
    _require_columns(exports.schema)
    if listing is not None:
        require_selected_files(listing)
    if all_columns:
        payload = [c for c in exports.columns if c not in (EXPORT_FILE, EXPORT_ROW)]
    else:
        payload = list(schema.REQUIRED_COLUMNS)
    return exports.filter(is_selected_file(F.col(EXPORT_FILE))).select(
        *payload,
        F.col(EXPORT_FILE).alias(schema.SOURCE_FILE),
        F.col(EXPORT_ROW).cast("bigint").alias(schema.ROW_INDEX),
    )


def select_part_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the selected export files in a folder, after a look at each file's footer.

    Subfolders and other files are ignored. Fails when no file is selected, when
    a file cannot be read, and when one lacks a required column. Only names and
    footers reach the driver.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    entries = jvm.org.apache.hadoop.fs.Path(folder)
    listed = jvm.java.util.ArrayList()
    for status in entries.getFileSystem(conf).listStatus(entries):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(config.EXPORT_FILE_SUFFIX) and not name.startswith(("_", ".")):
            listed.add(status)
    if not listed:
        raise ExportError(f"no export file matches *{config.EXPORT_FILE_SUFFIX} in {folder}")
    try:
        footers = jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(conf, listed)
    except Exception as exc:
        raise ExportError(f"an export file in {folder} cannot be read: {exc}") from exc
    paths = []
    for footer in footers:
        path, found = footer.getFile().toString(), footer.getParquetMetadata().getFileMetaData().getSchema()
        missing = [name for name in schema.REQUIRED_COLUMNS if not found.containsField(name)]
        if missing:
            raise ExportError(f"{path} lacks required columns: {', '.join(missing)}")
        paths.append(path)
    return paths


def with_file_lineage(files: DataFrame) -> DataFrame:
    """Rows of part files with the name of their file and their position in it."""
    # The name is URL-encoded in the metadata, but for a plus sign.
    name = F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))
    return files.select("*", name.alias(schema.SOURCE_FILE), F.col("_metadata.row_index").cast("bigint").alias(schema.ROW_INDEX))


def scan_export_folder(
    spark: SparkSession, folder: str, all_columns: bool = False, track_fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Raw frame from a folder of delivered part files (not recursive), which are checked first."""
    wanted = schema.export_schema() if all_columns else schema.required_schema()
    if track_fields is not None:
        wanted = pruned_schema(wanted, track_fields)
    return with_file_lineage(spark.read.schema(wanted).parquet(*select_part_files(spark, folder)))


def file_selection(listing: DataFrame, exports: DataFrame) -> DataFrame:
    """Every listing entry with its selection flag and the rows it delivered."""
    delivered = exports.groupBy(F.col(EXPORT_FILE).alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per file on both sides; AQE broadcasts the smaller at runtime.
    return (
        select_export_files(listing)
        .join(delivered, "file_name", "left")
        .select(
            "path",
            "file_name",
            "size_bytes",
            "modified_at",
            "selected",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def file_lineage(raw: DataFrame) -> DataFrame:
    """Delivery position of each raw row: file name, row index and flight key."""
    return raw.select(schema.SOURCE_FILE, schema.ROW_INDEX, *schema.FLIGHT_KEY)


def full_export(raw_all: DataFrame) -> DataFrame:
    """The export with every column, as profiling reads it: the required
    columns, the profile-only ones, any others, then ``source_file``."""
    known = [c for c in schema.EXPORT_COLUMNS if c in raw_all.columns]
    others = [c for c in raw_all.columns if c not in known and c not in (schema.SOURCE_FILE, schema.ROW_INDEX)]
    return raw_all.select(*known, *others, schema.SOURCE_FILE)


def required_view(raw: DataFrame) -> DataFrame:
    """The 13 required columns and ``source_file``, in the export's documented order."""
    return raw.select(*schema.REQUIRED_COLUMNS, schema.SOURCE_FILE)
