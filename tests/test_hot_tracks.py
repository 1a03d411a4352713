"""Chunked segmentation of hot tracks gives exactly the plain plan's rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.operators import hot_tracks
from wakeline.operators import segmentation as seg
from wakeline.sources.tables import LANDED_SCHEMA, current_reports

COLS = seg.VOYAGE_POINT_COLUMNS


def _round(v):
    return float(f"{v:.10g}") if isinstance(v, float) else v


def _rows(df, cols=None):
    return sorted((tuple(_round(v) for v in r) for r in df.select(*(cols or COLS)).collect()), key=str)


@pytest.fixture(scope="module")
def dense_track(spark):
    """A made-up ship reporting every 5 to 60 seconds for two days, with long stops and exact repeats."""
    rng = np.random.default_rng(11)
    t0 = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    rows, t, lat = [], 0, 30.0
    while t < 2 * 86400:
        moving = (t // 5000) % 3 != 0
        lat += rng.normal(0.002, 0.0005) if moving else 0.0
        row = dict.fromkeys([f.name for f in LANDED_SCHEMA.fields])
        row.update(MMSI=111111111, BaseDateTime=t0 + dt.timedelta(seconds=int(t)), LAT=round(lat, 5), LON=-80.0,
                   SOG=float(rng.integers(0, 20)) if rng.random() > 0.05 else None,
                   Heading=float(rng.integers(0, 360)), VesselName="SHARED", VesselType=37,
                   TransceiverClass="A", delivery_id=1)
        rows.append(tuple(row[f.name] for f in LANDED_SCHEMA.fields))
        if rng.random() < 0.05:
            rows.append(rows[-1])
        t += int(rng.integers(0, 60)) if rng.random() > 0.02 else 0
    return spark.createDataFrame(rows, LANDED_SCHEMA)


@pytest.mark.parametrize("chunk", [2600, 3 * 3600])
def test_chunked_equals_plain_on_dense_track(dense_track, chunk):
    plain = seg.voyage_points(dense_track)
    chunked = hot_tracks.voyage_points_chunked(dense_track, chunk_seconds=chunk)
    assert _rows(chunked) == _rows(plain)


def test_chunked_equals_plain_in_track_scope(dense_track):
    params = seg.SegmentationParams(scope="track")
    assert _rows(hot_tracks.voyage_points_chunked(dense_track, params)) == _rows(seg.voyage_points(dense_track, params))


def test_balanced_routing_equals_plain(spark, sf0001):
    reports = current_reports(spark, sf0001)
    balanced = hot_tracks.voyage_points_balanced(reports, hot_track_rows=20)
    assert _rows(balanced) == _rows(seg.voyage_points(reports))


def test_chunked_legs_segmentation_and_repeats_equal_plain(dense_track):
    legs_cols = ["MMSI", "BaseDateTime", "day", "next_time", "next_LAT", "next_LON", "delta_sec", "dist", "speed_knots"]
    plain_legs = seg.add_legs(seg.prepare_reports(dense_track))
    assert sorted(map(tuple, hot_tracks.legs_chunked(dense_track, chunk_seconds=2600).select(*legs_cols).collect()),
                  key=str) == sorted(map(tuple, plain_legs.select(*legs_cols).collect()), key=str)
    seg_cols = ["MMSI", "BaseDateTime", "SOG", "delta_sec", "is_stopped", "stopped_secs", "rolling",
                "increment_voyage", "voyage_seq"]
    got = hot_tracks.segment_chunked(dense_track, chunk_seconds=2600).select(*seg_cols).collect()
    want = seg.segment(dense_track).select(*seg_cols).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
    cols = dense_track.columns
    got = hot_tracks.drop_repeated_positions_chunked(dense_track, chunk_seconds=2600).collect()
    want = seg.drop_repeated_positions(dense_track).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
    assert len(cols) == 18


def test_balanced_routing_of_every_stage(spark, sf0001):
    reports = current_reports(spark, sf0001)
    pairs = [
        (hot_tracks.legs_balanced(reports, hot_track_rows=20), seg.add_legs(seg.prepare_reports(reports)),
         ["MMSI", "BaseDateTime", "next_time", "delta_sec", "dist", "speed_knots"]),
        (hot_tracks.segment_balanced(reports, hot_track_rows=20), seg.segment(reports),
         ["MMSI", "BaseDateTime", "SOG", "rolling", "increment_voyage", "voyage_seq"]),
        (hot_tracks.drop_repeated_positions_balanced(reports, hot_track_rows=20), seg.drop_repeated_positions(reports),
         reports.columns),
    ]
    for got, want, cols in pairs:
        assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_chunked_within_voyage_rates_and_circular_points_equal_plain(dense_track):
    params = seg.SegmentationParams(rates="voyage")
    assert _rows(hot_tracks.voyage_points_chunked(dense_track, params, 2600)) == _rows(seg.voyage_points(dense_track, params))
    from wakeline.operators.voyage_features import circular_means, circular_points

    plain = circular_means(circular_points(seg.prune_and_identify(seg.segment(dense_track))))
    chunked = circular_means(hot_tracks.circular_points_chunked(dense_track, chunk_seconds=2600))
    assert _rows(chunked, plain.columns) == _rows(plain, plain.columns)


def _rows_by_task(df):
    return [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def _made_up_reports(spark, rows, ships):
    made = {"MMSI": F.col("id") % ships, "BaseDateTime": F.timestamp_seconds(F.lit(1_546_300_800) + F.col("id") % 80_000),
            "LAT": F.rand(1) * 80, "LON": F.rand(2) * 80}
    return spark.range(rows).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LANDED_SCHEMA.fields])


@pytest.mark.parametrize("scope", ["day", "track"])
def test_a_crowded_track_is_divided_among_tasks(spark, scope):
    """A made-up ship with more reports than a task should hold, several in each second."""
    rows = 250_000
    reports = _made_up_reports(spark, rows, ships=1)
    points = hot_tracks.voyage_points_balanced(reports, seg.SegmentationParams(scope=scope)).select("MMSI", "dist")
    of_tasks = _rows_by_task(points)
    assert sum(of_tasks) == rows and max(of_tasks) < rows / 2


def test_tasks_grow_in_number_with_the_reports(spark, monkeypatch):
    monkeypatch.setattr(hot_tracks, "ROWS_PER_TASK", 100)
    points = hot_tracks.voyage_points_balanced(_made_up_reports(spark, 6000, ships=1000)).select("MMSI", "dist")
    of_tasks = _rows_by_task(points)
    assert sum(of_tasks) == 6000 and max(of_tasks) < 400
