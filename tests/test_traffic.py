"""Encounters of ships against all pairs, and cleaned reports."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows, duck
from wakeline.operators.encounters import encounters
from wakeline.plans import traffic, traffic_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_root, folder, tmp_path):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(traffic.close_encounters(spark, data_dir), duck(data_dir), traffic_sql.CLOSE_ENCOUNTERS_SQL)
    clean = traffic.clean_reports(spark, data_dir, str(tmp_path))
    assert_same_rows(clean, duck(data_dir), traffic_sql.CLEAN_REPORTS_SQL)
    again = traffic.cleaned(clean)
    assert again.exceptAll(clean).count() == clean.exceptAll(again).count() == 0


def test_encounters_equal_all_pairs_at_every_edge(spark):
    """Made-up ships around midnight, the date line, the equator and a pole."""
    rng = np.random.default_rng(4)
    midnight = dt.datetime(2019, 1, 2, tzinfo=dt.timezone.utc)
    rows = []
    for lat, lon, spread in ((0.0, 180.0, 0.02), (55.0, -180.0, 0.03), (89.99, 10.0, 170.0), (-90.0, 0.0, 179.0), (34.0, 12.0, 0.03)):
        for _ in range(60):
            x = lon + rng.uniform(-spread, spread)
            at = midnight + dt.timedelta(seconds=float(rng.choice([0, 60, -60, rng.uniform(-90, 90)])))
            y = float(np.clip(lat + rng.choice([0, 1 / 60, rng.uniform(-0.02, 0.02)]), -90, 90))
            rows.append((int(rng.integers(1, 9)), at, y, (x + 180) % 360 - 180))
    rows += rows[:20] + [(1, midnight, None, 3.0), (2, midnight, 91.0, 181.0), (3, midnight, float("nan"), 3.0)]
    want = {}
    for ship, at, y, x in rows:
        for other, then, v, u in rows:
            if ship < other and None not in (y, v) and max(abs(y), abs(v)) <= 90 and abs((at - then).total_seconds()) <= 60:
                turn = min(abs(u - x), 360 - abs(u - x))
                dist = math.hypot(60 * (y - v), 60 * turn * math.cos(math.pi * (y + v) / 360))
                if dist <= 1:
                    first, last, least = want.get((ship, other, at.date()), (at, at, dist))
                    want[ship, other, at.date()] = (min(first, at), max(last, at), min(least, dist))
    table = spark.createDataFrame(rows, "MMSI long, BaseDateTime timestamp, LAT double, LON double")
    got = {tuple(r[:3]): r[3:] for r in encounters(table).withColumns({c: F.unix_micros(c) for c in ("first_time", "last_time")}).collect()}
    micros = lambda t: round(t.timestamp() * 1_000_000)
    assert got.keys() == want.keys() and len(want) > 40
    for key, (first, last, least) in want.items():
        assert got[key] == (micros(first), micros(last), pytest.approx(least, abs=1e-9))
