"""Physical plans: the voyage pipeline shuffles once and stays in the JVM."""

import re

from pyspark.sql import functions as F

from wakeline.operators import segmentation as seg
from wakeline.operators.voyage_features import voyage_features
from wakeline.plans import profiles
from wakeline.sources.tables import current_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_voyage_features_plan_has_one_track_exchange(spark, sf0001):
    plan = _plan(voyage_features(seg.voyage_points(current_reports(spark, sf0001))))
    track_exchanges = re.findall(r"Exchange hashpartitioning\(MMSI#\d+L?, day#\d+", plan)
    assert len(track_exchanges) == 1, plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    df = profiles.speed_histogram(spark, sf0001)
    plan = _plan(df)
    assert "ReadSchema: struct<SOG:double>" in plan
    assert "GreaterThanOrEqual(SOG,0.0)" in plan


def test_density_raster_aggregates_partially(spark, sf0001):
    plan = _plan(profiles.density_raster(spark, sf0001))
    assert "partial_count" in plan and "ReadSchema: struct<LAT:double,LON:double>" in plan


def test_current_reports_broadcasts_the_small_side(spark, sf0001):
    plan = _plan(current_reports(spark, sf0001).select("MMSI").where(F.col("MMSI") > 0))
    assert "BroadcastHashJoin" in plan
