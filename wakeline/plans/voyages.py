"""Voyage jobs: segmentation, voyage points, voyage features and their checks.

Each function takes a SparkSession and the folder holding the landed tables
and returns a DataFrame. Jobs that persist results write them under the
session's checkpoint folder (``spark.checkpoint.dir``) unless told where.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.operators import segmentation as seg
from wakeline.operators.hot_tracks import (
    circular_points_balanced,
    drop_repeated_positions_balanced,
    legs_balanced,
    segment_balanced,
    voyage_points_balanced,
    voyage_points_chunked,
)
from wakeline.operators.voyage_features import (
    FEATURE_COLUMNS,
    circular_means,
    clean_features,
    voyage_features,
)
from wakeline.session import cut_lineage, run_dir
from wakeline.operators.day_tables import read_days, rewrite_days
from wakeline.sources import sinks
from wakeline.sources.csv_reports import read_daily_csv, write_daily_csv
from wakeline.sources.tables import current_reports, day_start, read_table, utc_day

POINT_COLUMNS = seg.VOYAGE_POINT_COLUMNS


def _points(spark: SparkSession, data_dir: str, params: seg.SegmentationParams = seg.DEFAULT) -> DataFrame:
    return voyage_points_balanced(current_reports(spark, data_dir), params)


def find_voyages_daily(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Cut each ship's daily track into voyages and add leg and rate columns.

    Reads the current reports (latest sending of each file), segments each
    (MMSI, UTC day) track, and writes the voyage points with every input
    column, partitioned by day. Only the days of the input are replaced, also those
    that have no points any more. What segmentation lost and found on each of them is
    written next to the points, under the same name with ``_audit``. Returns all points written.
    """
    output = output or os.path.join(run_dir(spark, "voyage_points"), "points")
    reports = current_reports(spark, data_dir)
    before = cut_lineage(_traffic(reports))
    rewrite_days(voyage_points_balanced(reports), before, output)
    points = read_days(spark, output)
    sinks.write_partitions(_audit(before, points), output.rstrip("/") + "_audit")
    return points.select(*POINT_COLUMNS)


def aggregate_voyage_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Mean position, speed, heading, acceleration and turn rate per voyage.

    Segmentation and the aggregate plan as one pipeline with a single exchange on the
    track key. Written partitioned by day, replacing only the days of the input.
    """
    output = output or os.path.join(run_dir(spark, "voyage_features"), "features")
    reports = current_reports(spark, data_dir)
    days = reports.select(utc_day(F.col("BaseDateTime")).alias("day"))
    rewrite_days(voyage_features(voyage_points_balanced(reports)), days, output)
    return read_days(spark, output).select(*FEATURE_COLUMNS)


def hot_ship_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voyage points of ``skewed_reports``, where one ship-day holds a third of all rows.

    Every ship-day is divided among tasks by time, the crowded one like any other.
    """
    points = voyage_points_chunked(read_table(spark, data_dir, "skewed_reports"))
    return points.select(*[c for c in POINT_COLUMNS if c in points.columns])


def export_voyage_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Voyage points as CSV files for each day, newest report first; returns the files' rows with their place."""
    output = output or os.path.join(run_dir(spark, "voyage_files"), "days")
    points = _points(spark, data_dir).select(*POINT_COLUMNS)
    write_daily_csv(points, output)
    return read_daily_csv(spark, output, points.schema).select("day", "position", *[c for c in POINT_COLUMNS if c != "day"])


def features_frame(spark: SparkSession, data_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Voyage features as a lazy plan, without writing; optionally only of days in a range, both ends included."""
    reports = current_reports(spark, data_dir)
    if first_day:
        reports = reports.where(F.col("BaseDateTime") >= day_start(first_day))
    if last_day:
        reports = reports.where(F.col("BaseDateTime") < day_start(last_day + dt.timedelta(1)))
    return voyage_features(voyage_points_balanced(reports))


def clean_voyage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voyage feature rows that are complete and finite, ready for model fitting."""
    return clean_features(features_frame(spark, data_dir))


def circular_voyage_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voyage features with headings averaged as angles and turns wrapped at 360 degrees."""
    return circular_means(circular_points_balanced(current_reports(spark, data_dir))).drop("day")


def leg_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time, distance and speed of each report's leg to the next report of its daily track."""
    legs = legs_balanced(current_reports(spark, data_dir))
    return legs.select(
        "MMSI", "BaseDateTime", "day", "LAT", "LON", "next_time", "next_LAT", "next_LON",
        "delta_sec", "dist", "speed_knots",
    )


def long_stops(spark: SparkSession, data_dir: str, least_sec: int = 2600) -> DataFrame:
    """Where and when ships lay still for at least ``least_sec`` seconds, for maps of berths and anchorages.

    A stop is a longest unbroken run of legs at 1 knot or less. Legs without duration are
    ignored, which leaves a daily track at most one leg per second to order.
    """
    return stops(leg_measures(spark, data_dir), least_sec).drop("start_LAT", "start_LON")


def stops(legs: DataFrame, least_sec: int = 2600) -> DataFrame:
    """Stops found in leg measures, with their mean position and the one where they start."""
    legs = legs.where("delta_sec > 0")
    still = F.coalesce(F.col("speed_knots") <= 1, F.lit(False))
    moves = F.sum((~still).cast("int")).over(Window.partitionBy("MMSI", "day").orderBy("BaseDateTime"))
    runs = legs.withColumn("still", still).withColumn("moves_before", moves).where("still")
    found = runs.groupBy("MMSI", "day", "moves_before").agg(
        F.min("BaseDateTime").alias("start_time"),
        F.max("next_time").alias("end_time"),
        F.sum("delta_sec").alias("stopped_sec"),
        F.avg("LAT").alias("LAT"),
        F.avg("LON").alias("LON"),
        F.min_by("LAT", "BaseDateTime").alias("start_LAT"),
        F.min_by("LON", "BaseDateTime").alias("start_LON"),
    )
    return found.where(F.col("stopped_sec") >= least_sec).drop("moves_before")


def leg_distance_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg distance and speed taking the short way across the 180 degree meridian."""
    params = seg.SegmentationParams(wrap_longitude=True)
    legs = legs_balanced(current_reports(spark, data_dir), params)
    return legs.select("MMSI", "BaseDateTime", "day", "delta_sec", "dist", "speed_knots")


def segment_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation before pruning, with its working columns."""
    return segment_balanced(current_reports(spark, data_dir)).select(
        "MMSI", "BaseDateTime", "day", "delta_sec", "speed_knots", "is_stopped", "stopped_secs",
        "rolling", "increment_voyage", "voyage_seq",
    )


def short_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voyages found by segmentation but pruned for holding two reports or fewer."""
    segmented = segment_balanced(current_reports(spark, data_dir))
    return (
        segmented.groupBy("MMSI", "day", "voyage_seq")
        .agg(F.count(F.lit(1)).alias("points"), F.min("BaseDateTime").alias("start_time"),
             F.max("BaseDateTime").alias("end_time"))
        .where(F.col("points") < seg.DEFAULT.min_points)
    )


def voyage_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point count, start and end time of every kept voyage."""
    return (
        _points(spark, data_dir)
        .groupBy("MMSI", "day", "voyage_id")
        .agg(F.count(F.lit(1)).alias("points"), F.min("BaseDateTime").alias("start_time"),
             F.max("BaseDateTime").alias("end_time"))
        .select("voyage_id", "MMSI", "day", "points", "start_time", "end_time")
    )


def drop_repeated_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports without those whose next track report has the same position."""
    from wakeline.sources.tables import REPORT_COLUMNS

    reports = current_reports(spark, data_dir).select(*REPORT_COLUMNS)
    return drop_repeated_positions_balanced(reports)


def zero_second_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, legs within one whole second, the ships with them, and infinite speeds."""
    legs = legs_balanced(current_reports(spark, data_dir))
    zero = F.col("delta_sec") == 0
    return legs.groupBy("day").agg(
        F.count(F.when(zero, 1)).alias("zero_legs"),
        F.count_distinct(F.when(zero, F.col("MMSI"))).alias("ships"),
        F.count(F.when(F.col("speed_knots") == float("inf"), 1)).alias("infinite_speeds"),
    )


def distinct_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: kept voyages, ships with a voyage and voyage points."""
    return _points(spark, data_dir).groupBy("day").agg(
        F.count_distinct("voyage_id").alias("voyages"),
        F.count_distinct("MMSI").alias("ships"),
        F.count(F.lit(1)).alias("points"),
    )


def segmentation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: points and ships lost to pruning (at most 0) and voyages found.

    Both sides aggregate by day first; only the per-day rows are joined.
    """
    reports = current_reports(spark, data_dir)
    return _audit(_traffic(reports), voyage_points_balanced(reports))


def _traffic(reports: DataFrame) -> DataFrame:
    days = reports.withColumn("day", utc_day(F.col("BaseDateTime"))).groupBy("day")
    return days.agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("MMSI").alias("ships"))


def _audit(before: DataFrame, points: DataFrame) -> DataFrame:
    after = points.groupBy("day").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("MMSI").alias("kept_ships"),
        F.count_distinct("voyage_id").alias("voyages"),
    )
    joined = before.join(after, "day", "left")
    return joined.select(
        "day",
        (F.coalesce(F.col("points"), F.lit(0)) - F.col("reports")).cast("long").alias("point_change"),
        (F.coalesce(F.col("kept_ships"), F.lit(0)) - F.col("ships")).cast("long").alias("ship_change"),
        F.coalesce(F.col("voyages"), F.lit(0)).cast("long").alias("voyages"),
    )


def voyage_points_track_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voyage points where a ship's track runs over its whole history, across midnights."""
    return _points(spark, data_dir, seg.SegmentationParams(scope="track")).select(*POINT_COLUMNS)


def voyage_points_within_voyage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voyage points whose rates never look past the end of their own voyage."""
    pts = voyage_points_balanced(current_reports(spark, data_dir), seg.SegmentationParams(rates="voyage"))
    return pts.select("MMSI", "BaseDateTime", "day", "voyage_id", "SOG", "Heading", "delta_sec",
                      "acceleration", "bearing_rate")




def track_load(spark: SparkSession, data_dir: str, hot_track_rows: int | None = None) -> DataFrame:
    """Rows per daily track of the current reports, flagged when segmentation splits it into chunks.

    Shows where the work of segmentation concentrates: a track above the
    hot-track threshold is segmented in time chunks instead of by one task.
    """
    from wakeline.operators.hot_tracks import HOT_TRACK_ROWS

    limit = HOT_TRACK_ROWS if hot_track_rows is None else hot_track_rows
    reports = current_reports(spark, data_dir).withColumn("day", utc_day(F.col("BaseDateTime")))
    return reports.groupBy("MMSI", "day").agg(
        F.count(F.lit(1)).cast("long").alias("reports"),
        F.min("BaseDateTime").alias("first_time"),
        F.max("BaseDateTime").alias("last_time"),
    ).withColumn("chunked", F.col("reports") > F.lit(limit))
