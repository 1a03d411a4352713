"""Streaming jobs kept current as file sendings arrive.

Sendings that ``file_deliveries`` lists and a job has not seen are put into the
job's inbox, a folder that it streams from; report rows come from ``ais_reports``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import segmentation as seg
from wakeline.operators.hot_tracks import voyage_points_balanced
from wakeline.operators.voyage_features import FEATURE_COLUMNS, voyage_features
from wakeline.session import cut_lineage, run_dir
from wakeline.sources.tables import DELIVERY_SCHEMA, deliveries, landed_reports, utc_day
from wakeline.streaming.deliveries import manifest_stream, run_delivery_stream


def fill_inbox(sendings: DataFrame, inbox: str) -> None:
    """Add the sendings that ``inbox`` lacks as one file, so that a backlog is taken at once.

    A day that many sendings touch is then recomputed once; the result is the same for any batches.
    """
    spark = sendings.sparkSession
    try:  # Spark's own reader finds out whether there is an inbox, as it may lie in any store.
        seen = spark.read.schema(DELIVERY_SCHEMA).parquet(inbox).select("delivery_id")
    except AnalysisException:
        seen = sendings.select("delivery_id").limit(0)
    new = cut_lineage(sendings.join(seen, "delivery_id", "left_anti"))
    if not new.isEmpty():
        new.coalesce(1).write.mode("append").parquet(inbox)


def voyage_points_of_days(current: DataFrame) -> DataFrame:
    return voyage_points_balanced(current).select(*seg.VOYAGE_POINT_COLUMNS)


def voyage_features_of_days(current: DataFrame) -> DataFrame:
    return voyage_features(voyage_points_balanced(current))


def daily_traffic_of_days(current: DataFrame) -> DataFrame:
    """Per UTC day: reports, distinct ships, and rows brought by a file named for another day."""
    day = utc_day(F.col("BaseDateTime"))
    return current.withColumn("day", day).groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("reports"),
        F.count_distinct("MMSI").cast("long").alias("ships"),
        F.count(F.when(F.col("file_day") != F.col("day"), 1)).cast("long").alias("late_reports"),
    )


def _run(spark: SparkSession, data_dir: str, name: str, recompute, columns, work_dir: str | None) -> DataFrame:
    work_dir = work_dir or run_dir(spark, name)
    inbox = os.path.join(work_dir, "inbox")
    fill_inbox(deliveries(spark, data_dir), inbox)
    manifests = manifest_stream(spark, inbox)
    return run_delivery_stream(spark, manifests, landed_reports(spark, data_dir), work_dir, recompute, columns)


def stream_voyage_points(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Voyage points kept current as sendings stream in; touched days are recomputed whole."""
    return _run(spark, data_dir, "stream_points", voyage_points_of_days, seg.VOYAGE_POINT_COLUMNS, work_dir)


def stream_voyage_features(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Voyage features kept current as sendings stream in."""
    return _run(spark, data_dir, "stream_features", voyage_features_of_days, FEATURE_COLUMNS, work_dir)


def stream_daily_traffic(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-day reports, ships and late rows, corrected when a file is sent again."""
    return _run(spark, data_dir, "stream_traffic", daily_traffic_of_days,
                ["day", "reports", "ships", "late_reports"], work_dir)
