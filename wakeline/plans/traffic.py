"""Jobs that ready reports for further use and look at ships together."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.day_tables import read_days, rewrite_days
from wakeline.operators.encounters import encounters
from wakeline.session import run_dir
from wakeline.sources.tables import REPORT_SCHEMA, current_reports, utc_day

# Ids that devices send when nobody has set their own.
DEFAULT_SHIP_IDS = [0, 1193046, 111111111, 999999999]


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ships that came within one nautical mile of each other within a minute, per day."""
    return encounters(current_reports(spark, data_dir))


def cleaned(reports: DataFrame) -> DataFrame:
    """Reports with 'not available' codes as NULL, plain names and no repeated rows."""
    within = lambda c, low, high: F.when((F.col(c) >= low) & (F.col(c) < high), F.col(c))
    fixed = {
        "Heading": within("Heading", 0, 360),
        "COG": within("COG", 0, 360),
        "SOG": within("SOG", 0, 102.3),
        "LAT": F.when(F.col("LAT").between(-90, 90), F.col("LAT")),
        "LON": F.when(F.col("LON").between(-180, 180), F.col("LON")),
        "VesselName": F.nullif(F.upper(F.btrim("VesselName", F.lit(" @"))), F.lit("")),
    }
    return reports.withColumns(fixed).select(*[f.name for f in REPORT_SCHEMA.fields]).distinct()


def clean_reports(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The current reports made ready for profiles and voyages, written by day.

    Reports of default ship ids are set aside in a table of their own, ``quarantine``. A
    run replaces the days of its input.
    """
    output = output or run_dir(spark, "clean_reports")
    reports = current_reports(spark, data_dir).withColumn("day", utc_day(F.col("BaseDateTime")))
    default = F.col("MMSI").isin(DEFAULT_SHIP_IDS)
    days = reports.select("day")
    rewrite_days(reports.where(default), days, os.path.join(output, "quarantine"))
    clean = cleaned(reports.where(~default)).withColumn("day", utc_day(F.col("BaseDateTime")))
    rewrite_days(clean, days, os.path.join(output, "reports"))
    return read_days(spark, os.path.join(output, "reports")).drop("day")
