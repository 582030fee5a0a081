"""Reading delivered part files from a folder, with lineage from file metadata."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from contrail.operators import enrich
from contrail.sources import exports as ex

POINT = pa.struct(
    [("time", pa.int32()), ("latitude", pa.float64()), ("longitude", pa.float64()),
     ("altitude", pa.float64()), ("heading", pa.float64()), ("onGround", pa.bool_())]
)


def _table(keys):
    # Made-up flights: (icao24, firstSeen, lastSeen, callsign).
    n = len(keys)
    return pa.table(
        {
            "icao24": pa.array([k[0] for k in keys], pa.string()),
            "firstSeen": pa.array([k[1] for k in keys], pa.int32()),
            "lastSeen": pa.array([k[2] for k in keys], pa.int32()),
            "callsign": pa.array([k[3] for k in keys], pa.string()),
            "estDepartureAirport": pa.array(["AAAA"] * n, pa.string()),
            "estDepartureAirportHorizDistance": pa.array([100] * n, pa.int32()),
            "estDepartureAirportVertDistance": pa.array([10] * n, pa.int32()),
            "estArrivalAirport": pa.array(["BBBB"] * n, pa.string()),
            "estArrivalAirportHorizDistance": pa.array([100] * n, pa.int32()),
            "estArrivalAirportVertDistance": pa.array([10] * n, pa.int32()),
            "departureAirportCandidatesCount": pa.array([1] * n, pa.int32()),
            "arrivalAirportCandidatesCount": pa.array([1] * n, pa.int32()),
            "track": pa.array([[{"time": 0, "latitude": 0.0, "longitude": 0.0, "altitude": 1.0,
                                 "heading": 0.0, "onGround": True},
                                {"time": 1, "latitude": 0.0, "longitude": 1.0, "altitude": 3.0,
                                 "heading": 0.0, "onGround": False}]] * n, pa.list_(POINT)),
        }
    )


@pytest.fixture()
def folder():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(_table([("aa0001", 100, 200, "LATE"), ("aa0002", 100, 160, "X")]),
                   os.path.join(root, "part-00002-x.c000.snappy.parquet"), compression="snappy")
    pq.write_table(_table([("aa0003", 100, 100, "Z"), ("aa0001", 100, 200, "EARLY")]),
                   os.path.join(root, "part-00001-x.c000.snappy.parquet"), compression="snappy")
    pq.write_table(_table([("aa0009", 100, 400, "ZSTD")]),
                   os.path.join(root, "part-00003-x.c000.zstd.parquet"), compression="zstd")
    open(os.path.join(root, "_SUCCESS"), "w").close()
    open(os.path.join(root, ".part-00003-x.c000.zstd.parquet.crc"), "w").close()
    return root


def test_folder_scan_selects_files_and_tags_lineage(spark, folder):
    raw = ex.scan_export_folder(spark, folder)
    rows = sorted((r["source_file"], r["row_index"], r["icao24"]) for r in raw.collect())
    assert rows == [
        ("part-00001-x.c000.snappy.parquet", 0, "aa0003"),
        ("part-00001-x.c000.snappy.parquet", 1, "aa0001"),
        ("part-00002-x.c000.snappy.parquet", 0, "aa0001"),
        ("part-00002-x.c000.snappy.parquet", 1, "aa0002"),
    ]
    staged = {r["icao24"]: r for r in enrich.staging_rows(ex.scan_export_folder(spark, folder, track_fields=ex.METRIC_POINT_FIELDS)).collect()}
    assert set(staged) == {"aa0001", "aa0002"}
    assert staged["aa0001"]["callsign"] == "EARLY" and staged["aa0001"]["max_altitude_m"] == 3.0


def test_folder_without_selected_files_fails(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(_table([("aa0009", 100, 400, "ZSTD")]), os.path.join(root, "part-1.c000.zstd.parquet"))
    with pytest.raises(ex.ExportError):
        ex.scan_export_folder(spark, root)


def test_every_file_is_checked(spark, folder):
    pq.write_table(_table([("aa0007", 100, 400, "X")]).drop_columns(["lastSeen"]), os.path.join(folder, "part-00009-x.snappy.parquet"))
    with pytest.raises(ex.ExportError, match="part-00009-x.snappy.parquet lacks required columns: lastSeen"):
        ex.scan_export_folder(spark, folder)
    with open(os.path.join(folder, "part-00009-x.snappy.parquet"), "w") as broken:
        broken.write("made up, not Parquet")
    with pytest.raises(ex.ExportError, match="cannot be read"):
        ex.scan_export_folder(spark, folder)
