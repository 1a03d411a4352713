"""Landing file sendings into a current reports table, and refreshing changed days.

A daily file may be sent more than once; the last sending (greatest
``delivered_at``, then ``delivery_id``) replaces every row of the earlier
ones. Landing keeps a ledger of applied sendings next to the table, so a
restart skips what was applied, and rewrites whole ``file_day`` partitions,
so a replay of the same sendings gives the same table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import segmentation as seg
from wakeline.operators.hot_tracks import voyage_points_balanced
from wakeline.operators.day_tables import read_days, rewrite_days
from wakeline.session import run_dir
from wakeline.sources.tables import (
    DELIVERY_SCHEMA,
    REPORT_COLUMNS,
    attach_current,
    day_table,
    deliveries,
    landed_reports,
    latest_deliveries,
    of_sendings,
    utc_day,
    within_days,
)


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.parquet(ledger).select(*[f.name for f in DELIVERY_SCHEMA.fields])
    except AnalysisException:
        return spark.createDataFrame([], DELIVERY_SCHEMA)


def apply_deliveries(spark: SparkSession, reports: DataFrame, sendings: DataFrame, target: str,
                     batch_size: int | None = None) -> DataFrame:
    """Apply sendings not yet in the ledger, in arrival order, ``batch_size`` at a time.

    Each batch rewrites the ``file_day`` partitions of the files it touches
    from all sendings applied so far, then records itself in the ledger.
    Returns the current table.
    """
    ledger = os.path.join(target, "_ledger")
    table = os.path.join(target, "current")
    applied = _read_ledger(spark, ledger)
    pending = sendings.join(applied.select("delivery_id"), "delivery_id", "left_anti")
    # One row per file sending: the arrival order is planned on the driver.
    order = [r["delivery_id"] for r in pending.orderBy("delivered_at", "delivery_id").select("delivery_id").collect()]
    step = batch_size or max(len(order), 1)
    for start in range(0, len(order), step):
        ids = order[start:start + step]
        batch = sendings.where(F.col("delivery_id").isin(ids))
        applied = _read_ledger(spark, ledger).unionByName(batch)
        days = batch.select("file_day").distinct()
        files = applied.join(days, "file_day", "left_semi")
        rows = attach_current(of_sendings(reports, latest_deliveries(files)), files)
        rewrite_days(rows, days, table, "file_day")
        batch.write.mode("overwrite").parquet(os.path.join(ledger, f"batch={ids[0]}"))
    try:
        return read_days(spark, table, "file_day").select(*REPORT_COLUMNS, "src_file", "file_day")
    except AnalysisException:
        return attach_current(reports, sendings).limit(0)


def land_deliveries(spark: SparkSession, data_dir: str, target: str | None = None,
                    batch_size: int | None = None) -> DataFrame:
    """Land every file sending in arrival order into the current reports table."""
    target = target or run_dir(spark, "landing")
    return apply_deliveries(spark, landed_reports(spark, data_dir), deliveries(spark, data_dir), target, batch_size)


DEFAULT_SINCE = dt.datetime(2019, 1, 20, 0, 0, 0, tzinfo=dt.timezone.utc)


def touched_days(reports: DataFrame, sendings: DataFrame, since: dt.datetime) -> DataFrame:
    """UTC days of rows of sendings delivered after ``since``, plus those sendings' file days."""
    new = sendings.where(F.col("delivered_at") > F.lit(since))
    row_days = reports.join(new.select("delivery_id"), "delivery_id", "left_semi").select(
        utc_day(F.col("BaseDateTime")).alias("day")
    )
    return row_days.unionByName(new.select(F.col("file_day").alias("day"))).distinct()


def refresh_changed_days(spark: SparkSession, data_dir: str, since: dt.datetime = DEFAULT_SINCE,
                         target: str | None = None) -> DataFrame:
    """Recompute voyage points only for the days that sendings after ``since`` touch.

    Voyages never cross a day, so the rewritten days equal a full run on the
    same days; other day partitions of the output are left unwritten. The
    ``since`` of the last finished run is recorded next to the table.
    """
    target = target or run_dir(spark, "refresh")
    reports, sendings = landed_reports(spark, data_dir), deliveries(spark, data_dir)
    days = day_table(spark, touched_days(reports, sendings, since))
    in_days = attach_current(within_days(reports, days), sendings)
    points = voyage_points_balanced(in_days)
    table = os.path.join(target, "points")
    rewrite_days(points, days, table, "day")
    spark.createDataFrame([(since,)], "since timestamp").write.mode("overwrite").json(os.path.join(target, "_last_since"))
    return read_days(spark, table, "day").join(days, "day", "left_semi").select(*seg.VOYAGE_POINT_COLUMNS)
