"""Cleaning rules, audit, rejects and duplicate report on hand-made rows."""

from __future__ import annotations

from contrail.operators import clean
from tests.helpers import BASE_EPOCH, raw_frame

F1 = "part-00001.snappy.parquet"
F2 = "part-00002.snappy.parquet"


def _rows(spark):
    # Made-up deliveries: missing keys, a key in two files with different
    # call signs, a whole repeat, and zero, negative and one-second durations.
    return raw_frame(
        spark,
        [
            {"icao24": None},
            {"icao24": "c00001", "firstSeen": None},
            {"icao24": "c00002", "lastSeen": None},
            {"icao24": "c00003", "callsign": "LATE", "source_file": F2, "row_index": 0},
            {"icao24": "c00003", "callsign": "EARLY", "source_file": F1, "row_index": 7},
            {"icao24": "c00004", "lastSeen": BASE_EPOCH + 60},
            {"icao24": "c00004", "lastSeen": BASE_EPOCH + 120},
            {"icao24": "c00005", "lastSeen": BASE_EPOCH},
            {"icao24": "c00006", "lastSeen": BASE_EPOCH - 60},
            {"icao24": "c00007", "lastSeen": BASE_EPOCH + 1},
            {"icao24": "c00008", "source_file": F1, "row_index": 20},
            {"icao24": "c00008", "source_file": F1, "row_index": 20},
            {"icao24": "C00008", "source_file": F1, "row_index": 21},
        ],
    )


def test_clean_keeps_first_delivery_and_positive_durations(spark):
    out = {(r["icao24"], r["lastSeen"]): r for r in clean.clean(_rows(spark)).collect()}
    assert out[("c00003", BASE_EPOCH + 3600)]["callsign"] == "EARLY"
    assert ("c00004", BASE_EPOCH + 60) in out and ("c00004", BASE_EPOCH + 120) in out
    assert ("c00005", BASE_EPOCH) not in out and ("c00006", BASE_EPOCH - 60) not in out
    assert abs(out[("c00007", BASE_EPOCH + 1)]["duration_min"] - 1 / 60) < 1e-12
    assert ("c00008", BASE_EPOCH + 3600) in out and ("C00008", BASE_EPOCH + 3600) in out
    assert len(out) == 6


def test_clean_is_idempotent(spark):
    once = clean.clean(_rows(spark)).drop("duration_min")
    twice = clean.clean(once).drop("duration_min")
    assert sorted(map(tuple, once.drop("track").collect())) == sorted(map(tuple, twice.drop("track").collect()))


def test_audit_and_rejects_agree(spark):
    raw = _rows(spark)
    a = clean.audit(raw).collect()[0].asDict()
    assert a == {"rows_in": 13, "missing_key": 3, "duplicate": 2, "non_positive": 2, "rows_out": 6}
    reasons = {}
    for r in clean.rejects(raw).collect():
        reasons[r["reason"]] = reasons.get(r["reason"], 0) + 1
    assert reasons == {"missing_key": 3, "duplicate": 2, "non_positive_duration": 2}
    late = [r for r in clean.rejects(raw).collect() if r["icao24"] == "c00003"]
    assert [(r["source_file"], r["export_row"]) for r in late] == [(F2, 0)]


def test_duplicate_report(spark):
    raw = _rows(spark)
    got = {r["icao24"]: r for r in clean.duplicate_report(raw, ["callsign", "track"]).collect()}
    assert set(got) == {"c00003", "c00008"}
    assert (got["c00003"]["copies"], got["c00003"]["files"], got["c00003"]["differs"]) == (2, 2, True)
    assert (got["c00003"]["first_file"], got["c00003"]["first_row"]) == (F1, 7)
    assert (got["c00008"]["copies"], got["c00008"]["files"], got["c00008"]["differs"]) == (2, 1, False)
