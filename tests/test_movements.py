"""Minute positions, trips and identities against reference SQL and small known answers."""

import datetime as dt
import os

import pytest

from tests.frames import assert_same_rows, duck
from wakeline.plans import movements, movements_sql

PAIRS = [
    (movements.minute_positions, movements_sql.MINUTE_POSITIONS_SQL),
    (movements.trips_between_areas, movements_sql.TRIPS_BETWEEN_AREAS_SQL),
    (movements.ship_identity_history, movements_sql.SHIP_IDENTITY_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def _at(text):
    return dt.datetime.fromisoformat(f"2019-01-{text}+00:00")


def test_positions_across_a_span_the_date_line_and_a_long_silence(spark):
    """Made-up ships: fixes around 06:00, over the 180 degree meridian, and just too far apart."""
    rows = [
        (1, _at("01T05:59:00"), 10.0, 179.0), (1, _at("01T06:01:00"), 12.0, -179.0), (1, _at("01T06:02:00"), 13.0, -179.0),
        (1, _at("01T06:02:00"), 50.0, 0.0), (1, _at("01T07:00:00"), 14.0, 0.0),
        (2, _at("01T00:00:00"), 0.0, 0.0), (2, _at("01T00:43:20.000001"), 1.0, 0.0),
        (3, _at("01T00:00:30"), 0.0, 0.0), (3, _at("01T00:00:50"), 1.0, 0.0),
    ]
    table = spark.createDataFrame(rows, "MMSI long, BaseDateTime timestamp, LAT double, LON double")
    got = movements.positions_by_minute(table).selectExpr("MMSI", "date_format(minute, 'HH:mm')", "LAT", "abs(LON)").collect()
    assert sorted(map(tuple, got)) == [(1, "05:59", 10, 179), (1, "06:00", 11, 180), (1, "06:01", 12, 179), (1, "06:02", 13, 179)]


def test_identity_that_comes_back_gets_a_new_row(spark):
    """Made-up names over several spans of hours."""
    names = [("01T01:00", "A"), ("01T05:00", "A"), ("01T07:00", "A"), ("01T08:00", "B"), ("02T01:00", "B"), ("03T01:00", "A"), ("03T02:00", None)]
    table = spark.createDataFrame([(1, _at(f"{t}:00"), n, 30) for t, n in names], "MMSI long, BaseDateTime timestamp, VesselName string, VesselType int")
    got = movements.identity_history(table).orderBy("valid_from").selectExpr("VesselName", "date_format(valid_from, 'dd HH')", "date_format(valid_to, 'dd HH')", "reports")
    assert list(map(tuple, got.collect())) == [("A", "01 01", "01 08", 3), ("B", "01 08", "03 01", 2), ("A", "03 01", None, 1)]
