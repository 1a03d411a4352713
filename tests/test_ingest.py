"""CSV line ingestion against a plain-Python parser of the same rules."""

import csv
import datetime as dt
import re

import pytest

from wakeline.sources.report_lines import FIELDS, HEADER, parse_lines
from wakeline.sources.tables import report_lines

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")


def _time(s):
    if s is None or not TIME.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def _num(s):
    return float(s) if s is not None and NUMBER.fullmatch(s) else None


def reference_parse(line):
    """(reason, fields) of one raw line, or None for header and empty lines."""
    text = line[:-1] if line.endswith("\r") else line
    text = text[1:] if text.startswith("﻿") else text
    if text == "" or text == HEADER:
        return None
    fields = next(csv.reader([text], quotechar='"', doublequote=True))
    fields = [None if f == "" else f for f in fields]
    if len(fields) != 17:
        return "fields", None
    rec = dict(zip(FIELDS, fields))
    if rec["MMSI"] is None or not rec["MMSI"].isdigit() or int(rec["MMSI"]) > 2**63 - 1:
        return "mmsi", None
    if _time(rec["BaseDateTime"]) is None:
        return "time", None
    lat, lon = _num(rec["LAT"]), _num(rec["LON"])
    if lat is None or not -90 <= lat <= 91:
        return "lat", None
    if lon is None or not -180 <= lon <= 181:
        return "lon", None
    return None, rec


# Lines made up for the test: odd quoting, padding, bad values.
ODD_LINES = [
    "﻿" + HEADER,
    HEADER + "\r",
    "",
    '367000001,2019-01-02T03:04:05,10.5,-70.25,1.5,90,511,"DOE, JOHN ""JJ""",IMO1234567,WX1,37.0,0,10,3,,,B\r',
    "367000002,2019-02-30T00:00:00,10,10,1,1,1,X,,,37,0,,,,,A",
    "367000003,2019-01-02T03:04:05,95,10,1,1,1,X,,,37,0,,,,,A",
    "367000004,2019-01-02T03:04:05,10,181.5,1,1,1,X,,,37,0,,,,,A",
    "36700000X,2019-01-02T03:04:05,10,10,1,1,1,X,,,37,0,,,,,A",
    "367000005,2019-01-02T03:04:05,10,10,nan,1,1,  padded  ,,,x,0,,,,,A",
    "367000006,2019-01-02T03:04:05,10,10",
]


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    base = report_lines(spark, sf0001)
    extra = spark.createDataFrame(
        [(10_000_000 + i, "AIS_2019_01_02_t000.csv", i + 1, line) for i, line in enumerate(ODD_LINES)],
        base.schema,
    )
    return base.unionByName(extra)


def test_parse_matches_reference(lines):
    good, bad = parse_lines(lines)
    got_bad = {r.line_id: r.reason for r in bad.collect()}
    got_good = {r.line_id: r for r in good.collect()}
    want_bad, want_good = {}, {}
    for r in lines.collect():
        res = reference_parse(r.line)
        if res is None:
            continue
        reason, rec = res
        if reason:
            want_bad[r.line_id] = reason
        else:
            want_good[r.line_id] = rec
    assert got_bad == want_bad
    assert set(got_good) == set(want_good)
    for line_id, rec in want_good.items():
        row = got_good[line_id]
        assert row.MMSI == int(rec["MMSI"])
        assert row.BaseDateTime.replace(tzinfo=None) == _time(rec["BaseDateTime"]).replace(tzinfo=None)
        assert row.VesselName == rec["VesselName"]
        assert row.SOG == _num(rec["SOG"])
        vt = _num(rec["VesselType"])
        assert row.VesselType == (int(vt) if vt is not None else None)


def test_odd_lines(lines):
    good, bad = parse_lines(lines)
    reasons = {r.line_id - 10_000_000: r.reason for r in bad.where("line_id >= 10000000").collect()}
    assert reasons == {4: "time", 5: "lat", 6: "lon", 7: "mmsi", 9: "fields"}
    row = good.where("line_id = 10000003").first()
    assert row.VesselName == 'DOE, JOHN "JJ"' and row.VesselType == 37 and row.TransceiverClass == "B"
    padded = good.where("line_id = 10000008").first()
    assert padded.VesselName == "  padded  " and padded.SOG is None and padded.VesselType is None
