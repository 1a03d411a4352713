"""Day scans and training-set jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.hashing import is_test_row, split_hash
from wakeline.operators.training import FIFTH_DAY, FIRST_DAY, LAST_OF_MONTH, report_training_set, voyage_training_set
from wakeline.operators.voyage_features import FEATURE_KEYS, FEATURES
from wakeline.plans.voyages import features_frame
from wakeline.session import run_dir
from wakeline.sources import sinks
from wakeline.sources.tables import REPORT_COLUMNS, current_reports


def scan_days(spark: SparkSession, data_dir: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = FIFTH_DAY) -> DataFrame:
    """Current reports of the files named for ``first_day``..``last_day``, inclusive.

    A late row counts under the file that brought it, whatever its time.
    """
    return current_reports(spark, data_dir, first_day, last_day).select(*REPORT_COLUMNS, "file_day")


def consolidate_report_days(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The five-day report-level training set, written once as one table."""
    output = output or os.path.join(run_dir(spark, "report_training"), "training")
    sinks.write_table(report_training_set(current_reports(spark, data_dir, FIRST_DAY, FIFTH_DAY)), output)
    return sinks.read_back(spark, output, ["VesselType", "label", "LAT", "LON", "SOG", "Heading"])


def voyage_month(
    spark: SparkSession, data_dir: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_OF_MONTH
) -> DataFrame:
    """The month's voyage training set as a lazy plan (clean features of the studied types)."""
    return voyage_training_set(features_frame(spark, data_dir, first_day, last_day))


def consolidate_voyage_month(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The month's voyage-level training set, written once as one table."""
    output = output or os.path.join(run_dir(spark, "voyage_training"), "training")
    sinks.write_table(voyage_month(spark, data_dir), output)
    return sinks.read_back(spark, output, FEATURE_KEYS + ["label"] + FEATURES)


def voyage_key():
    """Row key of a voyage feature row: voyage_id#VesselName#VesselType."""
    return F.concat_ws("#", F.col("voyage_id"), F.col("VesselName"), F.col("VesselType").cast("string"))


def split_train_test(spark: SparkSession, data_dir: str, seed: int = 123, test_fraction: float = 0.3) -> DataFrame:
    """Assign each month voyage row to train or test by a seeded md5 of its key."""
    rows = voyage_month(spark, data_dir)
    return rows.select(
        *FEATURE_KEYS,
        split_hash(voyage_key(), seed).alias("h"),
        is_test_row(voyage_key(), seed, test_fraction).alias("is_test"),
    )


def split_by_ship(spark: SparkSession, data_dir: str, seed: int = 123, test_fraction: float = 0.3) -> DataFrame:
    """Assign whole ships to train or test, so no ship is on both sides."""
    per_ship = current_reports(spark, data_dir).groupBy("MMSI").agg(F.count(F.lit(1)).cast("long").alias("reports"))
    key = F.col("MMSI").cast("string")
    return per_ship.select(
        "MMSI", "reports", split_hash(key, seed).alias("h"), is_test_row(key, seed, test_fraction).alias("is_test")
    )
