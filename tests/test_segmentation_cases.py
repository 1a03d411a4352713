"""Worked segmentation cases: each ship pins one rule of voyage segmentation.

Times are seconds after 2019-01-01 00:00:00 UTC; LON is -70 and the type 37
for every row; ship 5 has no name. A step of 0.1 degrees of latitude is 6
nautical miles. The last five columns are the expected results.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wakeline.operators import segmentation as seg
from wakeline.operators.voyage_features import clean_features, voyage_features
from wakeline.sources.tables import LANDED_SCHEMA

CASES = """\
MMSI,t,LAT,SOG,Heading,rolling,voyage_seq,kept,acceleration,bearing_rate
1,0,10.0,10,350,0,0,1,0.01,-0.566667
1,600,10.1,16,10,0,0,1,-0.026667,0.835
1,1200,10.2,,511,3000,0,1,0.001333,-0.140333
1,4200,10.2,4,90,0,1,1,0.01,0
1,4800,10.3,10,90,0,1,1,0,-0.15
1,5400,10.4,10,,0,1,1,,
2,0,10.0,5,0,1000,0,1,0,0
2,1000,10.0,5,0,1000,0,1,0,0
2,2600,10.1,5,0,1600,0,1,0,0
2,4200,10.1,5,0,1600,0,1,0,0
2,4800,10.2,5,0,1600,0,1,,
3,0,10.0,10,0,0,0,1,0,0
3,600,10.1,10,0,0,0,1,-0.016667,0
3,1200,10.2,0,0,1300,0,1,0,0
3,2500,10.2,0,0,2600,0,1,0.01,0
3,3800,10.2,0,0,2600,1,0,,
3,5100,10.2,0,0,2600,2,0,,
3,6400,10.2,13,0,1300,3,1,0,0
3,7000,10.3,13,0,1300,3,1,0,0
3,7600,10.4,13,0,1300,3,1,,
4,0,10.0,5,0,0,0,1,0.001667,0
4,600,10.1,6,0,0,0,1,inf,
4,600,10.1,7,0,0,0,1,0,0
4,1200,10.2,7,0,0,0,1,,
5,0,10.0,5,0,0,0,1,0,0
5,600,10.1,5,0,0,0,1,0,0
5,1200,10.2,5,0,0,0,1,,
6,85200,10.0,5,0,0,0,0,,
6,85800,10.1,5,0,0,0,0,,
6,86400,10.2,5,0,0,0,0,,
6,87000,10.3,5,0,0,0,0,,
7,0,10.0,5,0,,0,0,,
"""

EPOCH = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)


def _num(s):
    return None if s == "" else float(s)


def _cases():
    lines = CASES.strip().splitlines()[1:]
    return [line.split(",") for line in lines]


@pytest.fixture(scope="module")
def reports(spark):
    rows = []
    for i, c in enumerate(_cases()):
        mmsi, t = int(c[0]), int(c[1])
        row = {f.name: None for f in LANDED_SCHEMA.fields}
        row.update(
            MMSI=mmsi, BaseDateTime=EPOCH + dt.timedelta(seconds=t), LAT=float(c[2]), LON=-70.0,
            SOG=_num(c[3]), Heading=_num(c[4]), VesselName=None if mmsi == 5 else f"SHIP {mmsi}",
            VesselType=37, TransceiverClass="A", delivery_id=i,
        )
        rows.append(tuple(row[f.name] for f in LANDED_SCHEMA.fields))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def _key(mmsi, t, sog):
    return (mmsi, t, sog)


def test_rolling_time_and_voyage_counter(reports):
    got = {
        _key(r.MMSI, int(r.t), r.SOG): (r.rolling, r.voyage_seq)
        for r in seg.segment(reports).select(
            "MMSI", (F.unix_seconds("BaseDateTime") - int(EPOCH.timestamp())).alias("t"), "SOG", "rolling", "voyage_seq"
        ).collect()
    }
    for c in _cases():
        want_rolling = None if c[5] == "" else int(c[5])
        assert got[_key(int(c[0]), int(c[1]), _num(c[3]))] == (want_rolling, int(c[6])), c


def test_kept_points_and_rates(reports):
    pts = seg.voyage_points(reports).select(
        "MMSI", (F.unix_seconds("BaseDateTime") - int(EPOCH.timestamp())).alias("t"), "LAT", "SOG",
        "acceleration", "bearing_rate", "voyage_id",
    ).collect()
    got = {(r.MMSI, int(r.t), r.LAT, r.SOG): r for r in pts}
    kept = [c for c in _cases() if c[7] == "1"]
    assert len(pts) == len(kept) == 25
    for c in kept:
        r = got[(int(c[0]), int(c[1]), float(c[2]), _num(c[3]) or 0.0)]
        for col, want in (("acceleration", c[8]), ("bearing_rate", c[9])):
            value = getattr(r, col)
            if want == "":
                assert value is None, (c, col)
            elif want == "inf":
                assert value == math.inf, (c, col)
            else:
                assert value == pytest.approx(float(want), abs=1e-6), (c, col, value)
    assert len({r.voyage_id for r in pts}) == 7
    ids = {r.voyage_id for r in pts if r.MMSI == 1}
    assert ids == {"1#1546300800000", "1#1546305000000"}


def test_voyage_features(reports):
    feats = voyage_features(seg.voyage_points(reports))
    assert feats.count() == 6
    assert clean_features(feats).count() == 5
    first = feats.where(F.col("voyage_id") == "1#1546300800000").first()
    assert first.SOG == pytest.approx(26 / 3)


def test_track_scope_keeps_voyage_across_midnight(reports):
    pts = seg.voyage_points(reports, seg.SegmentationParams(scope="track")).where(F.col("MMSI") == 6)
    assert pts.count() == 4
    assert pts.select("voyage_id").distinct().count() == 1


def test_row_order_and_partitioning_do_not_matter(reports):
    a = seg.voyage_points(reports).select("MMSI", "BaseDateTime", "SOG", "voyage_id", "acceleration")
    b = seg.voyage_points(reports.repartition(5).orderBy(F.rand(7))).select(
        "MMSI", "BaseDateTime", "SOG", "voyage_id", "acceleration"
    )
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_every_kept_voyage_has_three_points(reports):
    pts = seg.voyage_points(reports)
    assert pts.groupBy("voyage_id").count().where(F.col("count") < 3).count() == 0
