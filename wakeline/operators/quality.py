"""Data-quality checks on landed reports and file sendings.

Every check aggregates the large report table first (partial aggregation on
the map side) and only then joins the per-sending results to the small
deliveries table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.sources.tables import REPORT_COLUMNS, utc_day

# "Not available" codes of AIS fields, plus the impossible negative speed:
# (field, code as reported, comparison, value).
SENTINELS = [
    ("Heading", "511", "=", 511.0),
    ("SOG", "102.3", "=", 102.3),
    ("SOG", "negative", "<", 0.0),
    ("COG", "360", "=", 360.0),
    ("LAT", "91", "=", 91.0),
    ("LON", "181", "=", 181.0),
]


def _sentinel_condition(field: str, op: str, value: float):
    return F.col(field) == value if op == "=" else F.col(field) < value


def duplicate_rows_by_delivery(reports: DataFrame) -> DataFrame:
    """Per delivery: rows, distinct rows over all columns (NULLs equal), extra copies."""
    distinct = reports.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct.groupBy("delivery_id").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))


def late_rows_by_delivery(reports: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Per sending: rows whose UTC report day is before, on or after the file's day."""
    # Reduce the reports to one row per (sending, report day) before joining.
    per_day = reports.groupBy("delivery_id", utc_day(F.col("BaseDateTime")).alias("_day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    fd = deliveries_df.select("delivery_id", "file_day")
    per = (
        per_day.join(fd, "delivery_id")
        .groupBy("delivery_id")
        .agg(
            F.sum("_n").alias("rows"),
            F.sum(F.when(F.col("_day") < F.col("file_day"), F.col("_n")).otherwise(0)).alias("earlier_day"),
            F.sum(F.when(F.col("_day") > F.col("file_day"), F.col("_n")).otherwise(0)).alias("later_day"),
        )
    )
    out = deliveries_df.select("delivery_id", "src_file", "file_day").join(per, "delivery_id", "left")
    return out.select(
        "delivery_id", "src_file", "file_day",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("earlier_day", F.lit(0)) - F.coalesce("later_day", F.lit(0)))
        .cast("long").alias("on_day"),
        F.coalesce("earlier_day", F.lit(0)).cast("long").alias("earlier_day"),
        F.coalesce("later_day", F.lit(0)).cast("long").alias("later_day"),
    )


def delivery_row_check(reports: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Landed against declared row counts per sending, and whether a later sending replaced it."""
    landed = reports.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    w = Window.partitionBy("src_file").orderBy(F.desc("delivered_at"), F.desc("delivery_id"))
    d = deliveries_df.withColumn("_rank", F.row_number().over(w))
    out = d.join(landed, "delivery_id", "left").withColumn("landed_rows", F.coalesce("landed_rows", F.lit(0)).cast("long"))
    status = (
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("landed_rows") == F.col("declared_rows"), "ok")
        .when(F.col("landed_rows") < F.col("declared_rows"), "short")
        .otherwise("long")
    )
    return out.select(
        "delivery_id", "src_file", "declared_rows", "landed_rows", status.alias("status"),
        (F.col("_rank") > 1).alias("superseded"),
    )


def sentinel_counts(reports: DataFrame) -> DataFrame:
    """Rows carrying each 'not available' code, and their share of all rows (one pass)."""
    aggs = [
        F.count(F.when(_sentinel_condition(f, op, v), 1)).alias(f"c{i}") for i, (f, _, op, v) in enumerate(SENTINELS)
    ]
    totals = reports.agg(F.count(F.lit(1)).alias("total"), *aggs)
    stack = ", ".join(f"'{f}', '{code}', c{i}" for i, (f, code, _, _) in enumerate(SENTINELS))
    return totals.select(
        "total", F.expr(f"stack({len(SENTINELS)}, {stack}) AS (field, code, rows)")
    ).select(
        "field", "code", F.col("rows").cast("long"),
        F.when(F.col("total") > 0, F.col("rows") / F.col("total")).alias("share"),
    )


def identity_changes(reports: DataFrame) -> DataFrame:
    """Ship ids broadcasting two or more names or two or more types."""
    return (
        reports.groupBy("MMSI")
        .agg(
            F.count_distinct("VesselName").alias("names"),
            F.count_distinct("VesselType").alias("types"),
            F.min("BaseDateTime").alias("first_time"),
            F.max("BaseDateTime").alias("last_time"),
        )
        .where((F.col("names") >= 2) | (F.col("types") >= 2))
        .select("MMSI", F.col("names").cast("long"), F.col("types").cast("long"), "first_time", "last_time")
    )
