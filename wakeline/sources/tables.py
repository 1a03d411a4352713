"""Typed access to the landed tables.

Every reader declares its schema and selects columns by name, so a scan reads
only what the plan needs (Parquet column pruning) and never infers types.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a landed report row, in file order.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("MMSI", T.LongType()),
        T.StructField("BaseDateTime", T.TimestampType()),
        T.StructField("LAT", T.DoubleType()),
        T.StructField("LON", T.DoubleType()),
        T.StructField("SOG", T.DoubleType()),
        T.StructField("COG", T.DoubleType()),
        T.StructField("Heading", T.DoubleType()),
        T.StructField("VesselName", T.StringType()),
        T.StructField("IMO", T.StringType()),
        T.StructField("CallSign", T.StringType()),
        T.StructField("VesselType", T.IntegerType()),
        T.StructField("Status", T.IntegerType()),
        T.StructField("Length", T.DoubleType()),
        T.StructField("Width", T.DoubleType()),
        T.StructField("Draft", T.DoubleType()),
        T.StructField("Cargo", T.IntegerType()),
        T.StructField("TransceiverClass", T.StringType()),
    ]
)
LANDED_SCHEMA = T.StructType(REPORT_SCHEMA.fields + [T.StructField("delivery_id", T.LongType())])
REPORT_COLUMNS = [f.name for f in LANDED_SCHEMA.fields]

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("file_day", T.DateType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Upper bound on deliveries we are willing to broadcast (one row per file sending).
MAX_BROADCAST_DELIVERIES = 2_000_000


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table; with a schema, columns are selected and cast by name."""
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def landed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed report rows, every sending included."""
    return read_table(spark, data_dir, "ais_reports", LANDED_SCHEMA)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_deliveries", DELIVERY_SCHEMA)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines", LINE_SCHEMA)


def latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """The last sending of each src_file: greatest delivered_at, then delivery_id.

    The input is one row per file sending, so it stays small next to the reports.
    """
    w = Window.partitionBy("src_file").orderBy(F.desc("delivered_at"), F.desc("delivery_id"))
    return (
        deliveries_df.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def attach_current(reports: DataFrame, deliveries_df: DataFrame, max_broadcast: int = MAX_BROADCAST_DELIVERIES) -> DataFrame:
    """Keep report rows of each file's latest sending; add src_file and file_day.

    The delivery side is tiny (one row per sending); it is broadcast after a
    row count, otherwise the join shuffles.
    """
    from wakeline.session import broadcast_if_small

    latest = latest_deliveries(deliveries_df).select("delivery_id", "src_file", "file_day")
    return reports.join(broadcast_if_small(latest, max_broadcast), "delivery_id", "inner").select(
        *REPORT_COLUMNS, "src_file", "file_day"
    )


def current_reports(
    spark: SparkSession, data_dir: str, first_file_day: dt.date | None = None, last_file_day: dt.date | None = None
) -> DataFrame:
    """Report rows of each src_file's latest sending, with src_file and file_day.

    With both days given, only of files named for a day in that range. Their sendings
    are picked first and become a filter of the scan.
    """
    reports, sendings = landed_reports(spark, data_dir), deliveries(spark, data_dir)
    if first_file_day and last_file_day:
        sendings = latest_deliveries(sendings).where(F.col("file_day").between(F.lit(first_file_day), F.lit(last_file_day)))
        reports = of_sendings(reports, sendings)
    return attach_current(reports, sendings)


def utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def day_start(day: dt.date) -> Column:
    """The first instant of a UTC day, as a literal that filters can push to the scan."""
    return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400))


def within_days(reports: DataFrame, days: DataFrame, day_col: str = "day") -> DataFrame:
    """Reports whose UTC day is one of ``days``.

    The earliest and latest day become a time-range predicate that reaches
    the Parquet scan (row groups outside it are skipped); a semi-join on the
    day then keeps exactly the listed days.
    """
    from wakeline.session import broadcast_if_small

    bounds = days.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi")).first()
    if bounds["lo"] is None:
        return reports.limit(0)
    lo, hi = day_start(bounds["lo"]), day_start(bounds["hi"] + dt.timedelta(1))
    ranged = reports.where((F.col("BaseDateTime") >= lo) & (F.col("BaseDateTime") < hi))
    picked = broadcast_if_small(days.select(F.col(day_col).alias("_day")).distinct(), 1_000_000)
    return ranged.join(picked, utc_day(F.col("BaseDateTime")) == F.col("_day"), "left_semi")


def day_table(spark: SparkSession, days: DataFrame, day_col: str = "day") -> DataFrame:
    """A DataFrame of days evaluated once into a literal table (one row per calendar day at most)."""
    values = sorted({r[0] for r in days.select(day_col).distinct().collect()})
    return spark.createDataFrame([(d,) for d in values], f"{day_col} date")


# Largest list of sending ids turned into a pushed-down IN filter.
MAX_ID_FILTER = 10_000


def of_sendings(reports: DataFrame, sendings: DataFrame) -> DataFrame:
    """Reports of the given sendings.

    Sendings are metadata (one row per file sending); when they are few their
    ids become an ``IN`` filter that reaches the Parquet scan, where rows are
    grouped by sending and whole row groups are skipped. Otherwise a
    semi-join does the same work.
    """
    ids = [r[0] for r in sendings.select("delivery_id").distinct().limit(MAX_ID_FILTER + 1).collect()]
    if len(ids) <= MAX_ID_FILTER:
        return reports.where(F.col("delivery_id").isin(ids))
    return reports.join(sendings.select("delivery_id").distinct(), "delivery_id", "left_semi")
