"""Profile and data-quality jobs over the landed reports and file sendings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.operators import profiles as prof
from wakeline.operators import quality as qual
from wakeline.operators.training import FIFTH_DAY, FIRST_DAY, FOREST_TYPES, STUDIED_TYPES, report_training_set
from wakeline.session import run_dir
from wakeline.sources import sinks
from wakeline.sources.tables import (
    current_reports,
    deliveries,
    landed_reports,
    read_table,
    utc_day,
)


def report_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the landed report table, all sendings included."""
    reports = landed_reports(spark, data_dir)
    return reports.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).withColumn(
        "n_columns", F.lit(len(reports.columns)).cast("int")
    )


def distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ship names over all landed rows, without and with NULL as a value."""
    return prof.count_distinct_values(landed_reports(spark, data_dir), "VesselName")


def distinct_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file day of the current reports: reports, distinct ship ids and names."""
    cur = current_reports(spark, data_dir)
    return cur.groupBy("file_day").agg(
        F.count(F.lit(1)).cast("long").alias("reports"),
        F.count_distinct("MMSI").cast("long").alias("ships"),
        F.count_distinct("VesselName").cast("long").alias("names"),
        (F.count_distinct("VesselName") + F.max(F.col("VesselName").isNull().cast("int"))).cast("long").alias("names_with_null"),
    )


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of valid reported speed (SOG >= 0), empty bins left out."""
    sog = landed_reports(spark, data_dir).select("SOG").where(F.col("SOG") >= 0)
    return prof.histogram(sog, "SOG", 30)


def type_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of the ship type code, empty bins left out."""
    return prof.histogram(landed_reports(spark, data_dir).select("VesselType"), "VesselType", 30)


def consolidated_reports(spark: SparkSession, data_dir: str, keep_key: bool = False) -> DataFrame:
    """The five-day report-level training set as a lazy plan."""
    return report_training_set(current_reports(spark, data_dir, FIRST_DAY, FIFTH_DAY), keep_key=keep_key)


def speed_histogram_five_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of valid speed in the five-day training set, empty bins kept."""
    sog = consolidated_reports(spark, data_dir).select("SOG").where(F.col("SOG") >= 0)
    return prof.histogram(sog, "SOG", 10, keep_empty=True)


def density_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per occupied cell of a 150 x 150 grid over all landed positions."""
    return prof.density_raster(landed_reports(spark, data_dir), 150)


def raster_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of the occupied raster cells' lower edges."""
    return prof.raster_bbox(density_raster(spark, data_dir))


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest raster cells.

    Cell counts come from one partial-then-final aggregate over at most
    150 x 150 groups, so exact counts cost no more than a sketch would and
    the estimates carry no error.
    """
    return prof.busiest_cells(density_raster(spark, data_dir), 20)


def approx_distinct_ships_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of current reports: exact rows and HyperLogLog++ distinct ship ids (1% rsd)."""
    cur = current_reports(spark, data_dir)
    return cur.groupBy(utc_day(F.col("BaseDateTime")).alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("reports"),
        F.approx_count_distinct("MMSI", rsd=0.01).cast("long").alias("ships_estimate"),
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ship type: valid-speed row count and approximate 50th, 90th and 99th percentiles."""
    rows = landed_reports(spark, data_dir).where(F.col("SOG") >= 0)
    q = F.percentile_approx("SOG", [0.5, 0.9, 0.99], 10000)
    return rows.groupBy("VesselType").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")).select(
        "VesselType", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each studied type in the five-day training set (always four rows)."""
    counts = consolidated_reports(spark, data_dir).groupBy("VesselType").agg(F.count(F.lit(1)).alias("reports"))
    types = read_table(spark, data_dir, "vessel_types").select(
        F.col("type_code").cast("int").alias("VesselType"), "type_name"
    ).where(F.col("VesselType").isin(STUDIED_TYPES))
    grid = spark.createDataFrame([(t,) for t in STUDIED_TYPES], "VesselType int")
    joined = grid.join(types, "VesselType", "left").join(counts, "VesselType", "left")
    total = F.sum("reports").over(Window.partitionBy())
    return joined.select(
        "VesselType", "type_name", F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
    ).withColumn("share", F.when(total > 0, F.col("reports") / total))


def top_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """First six rows of the two-class training set by descending type, then position and motion."""
    rows = consolidated_reports(spark, data_dir).where(F.col("VesselType").isin(FOREST_TYPES))
    order = [F.desc("VesselType")] + [F.col(c).asc_nulls_first() for c in ["LAT", "LON", "SOG", "Heading"]]
    top = rows.select("VesselType", "LAT", "LON", "SOG", "Heading").orderBy(*order).limit(6)
    # Numbering six rows needs no distribution.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "VesselType", "LAT", "LON", "SOG", "Heading"
    )


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending: rows, distinct rows and exact extra copies."""
    return qual.duplicate_rows_by_delivery(landed_reports(spark, data_dir))


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending: rows timed before, on and after the day the file is named for."""
    return qual.late_rows_by_delivery(landed_reports(spark, data_dir), deliveries(spark, data_dir))


def delivery_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed against declared rows per sending, with the superseded flag."""
    return qual.delivery_row_check(landed_reports(spark, data_dir), deliveries(spark, data_dir))


def sentinel_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per 'not available' code and negative speed, with their share."""
    return qual.sentinel_counts(landed_reports(spark, data_dir))


def ships_changing_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship ids of the current reports with two or more names or types."""
    return qual.identity_changes(current_reports(spark, data_dir))


def traffic_profile(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The exploratory profile job: name count, speed and type histograms, raster and bbox.

    Each profile is written as its own table under ``output``; the result
    lists the tables with their row counts.
    """
    output = output or run_dir(spark, "traffic_profile")
    parts = {
        "distinct_names": distinct_names(spark, data_dir),
        "speed_histogram": speed_histogram(spark, data_dir),
        "type_histogram": type_histogram(spark, data_dir),
        "density_raster": density_raster(spark, data_dir),
    }
    parts["raster_bbox"] = prof.raster_bbox(spark.read.parquet(_write(parts["density_raster"], output, "density_raster")))
    rows = []
    for name, df in parts.items():
        path = os.path.join(output, name)
        if name != "density_raster":
            _write(df, output, name)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "profile string, path string, rows bigint")


def _write(df: DataFrame, output: str, name: str) -> str:
    path = os.path.join(output, name)
    sinks.write_table(df, path)
    return path


def voyage_gap_profile(spark: SparkSession, data_dir: str, window: int = 2600) -> DataFrame:
    """How long ships of each type stay silent within a day, in seconds, to tune the stop window.

    Reports are first reduced to the distinct seconds of a track, so a track has at most
    86,400 rows to order, and silences to a count per type and length; quantiles are exact.
    """
    reports = current_reports(spark, data_dir).where("MMSI is not null and BaseDateTime is not null")
    seconds = reports.groupBy("MMSI", F.unix_seconds("BaseDateTime").alias("sec")).agg(F.min("VesselType").alias("VesselType"))
    track = Window.partitionBy("MMSI", F.floor(F.col("sec") / 86_400)).orderBy("sec")
    gaps = seconds.select("VesselType", (F.lead("sec").over(track) - F.col("sec")).alias("gap")).where("gap is not null")
    lengths = gaps.groupBy("VesselType", "gap").agg(F.count("*").alias("n"))
    of_type = Window.partitionBy("VesselType")
    ranked = lengths.withColumn("upto", F.sum("n").over(of_type.orderBy("gap"))).withColumn("total", F.sum("n").over(of_type))
    profile = ranked.groupBy("VesselType").agg(
        F.sum("n").alias("silences"),
        *(F.min(F.when(100 * F.col("upto") >= q * F.col("total"), F.col("gap"))).alias(f"p{q}") for q in (50, 90, 99)),
        F.max("gap").alias("longest"),
        F.sum(F.when(F.col("gap") >= window, F.col("n")).otherwise(0)).alias("over_window"),
    )
    types = read_table(spark, data_dir, "vessel_types").select(F.col("type_code").alias("VesselType"), "type_name")
    return profile.join(types, "VesselType", "left").select(
        "VesselType", "type_name", "silences", "p50", "p90", "p99", "longest", "over_window"
    )
