"""Jobs run a second time, with more or other input, in the same folder."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wakeline.operators import segmentation as seg
from wakeline.plans import streams, training, voyages
from wakeline.sources.report_lines import parse_lines


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def _line(mmsi, time, name="X"):
    return f"{mmsi},{time},1.0,2.0,3.0,4.0,5.0,{name},,,37,0,,,,,B"


def _lines(spark, rows):
    table = [(i, file, i, line) for i, (file, line) in enumerate(rows)]
    return spark.createDataFrame(table, "line_id long, src_file string, line_no int, line string")


def test_long_quoted_fields_and_one_carriage_return(spark):
    long_name = '"' + "a,\"\"" * 30_000 + '"'
    good, bad = parse_lines(
        _lines(spark, [("a", _line(1, "2019-01-02T10:00:00", long_name)), ("a", _line(2, "2019-01-02T10:00:00") + "\r"), ("a", "\r\r")])
    )
    assert {r["MMSI"]: r["TransceiverClass"] for r in good.collect()} == {1: "B", 2: "B"}
    assert [r["reason"] for r in bad.collect()] == ["fields"]
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") + plan.count("csvtostructs") <= 1


def _copy(spark, source, target, keep, shift_days=0):
    os.makedirs(target, exist_ok=True)
    sendings = spark.read.parquet(f"{source}/file_deliveries.parquet").where(keep)
    later = F.col("BaseDateTime") + F.expr(f"interval {shift_days} days")
    reports = spark.read.parquet(f"{source}/ais_reports.parquet").withColumn("BaseDateTime", later)
    sendings.write.mode("overwrite").parquet(f"{target}/file_deliveries.parquet")
    reports.join(sendings.select("delivery_id"), "delivery_id", "left_semi").write.mode("overwrite").parquet(f"{target}/ais_reports.parquet")


def test_stream_follows_new_sendings(spark, sf0001, folder):
    table, work = f"{folder}/tables", f"{folder}/work"
    _copy(spark, sf0001, table, "delivered_at < '2019-01-15'")
    half = streams.stream_daily_traffic(spark, table, work).collect()
    _copy(spark, sf0001, table, "true")
    spark.catalog.refreshByPath(table)
    resumed = sorted(streams.stream_daily_traffic(spark, table, work).collect())
    assert len(half) < len(resumed)
    assert resumed == sorted(streams.stream_daily_traffic(spark, sf0001).collect())


def test_rerun_replaces_the_days_of_its_input_only(spark, sf0001, folder):
    _copy(spark, sf0001, f"{folder}/part", "file_day < '2019-01-10'")
    part = spark.read.parquet(f"{folder}/part/ais_reports.parquet")
    lonely = part.withColumn("_rank", F.row_number().over(Window.partitionBy("MMSI", F.to_date("BaseDateTime")).orderBy("BaseDateTime")))
    on_5th = F.to_date("BaseDateTime") == "2019-01-05"
    lonely.where(~on_5th | (F.col("_rank") == 1)).drop("_rank").write.mode("overwrite").parquet(f"{folder}/less/ais_reports.parquet")
    spark.read.parquet(f"{folder}/part/file_deliveries.parquet").write.parquet(f"{folder}/less/file_deliveries.parquet")

    days = lambda table: {r["day"]: r["count"] for r in table.groupBy("day").count().collect()}
    first = days(voyages.find_voyages_daily(spark, sf0001, f"{folder}/points"))
    voyages.aggregate_voyage_features(spark, sf0001, f"{folder}/features")
    again = days(voyages.find_voyages_daily(spark, f"{folder}/less", f"{folder}/points"))
    features = days(voyages.aggregate_voyage_features(spark, f"{folder}/less", f"{folder}/features"))
    own = days(voyages.voyage_points_within_voyage(spark, f"{folder}/less"))
    inputs = {r["day"] for r in voyages.track_load(spark, f"{folder}/less").select("day").collect()}
    assert dt.date(2019, 1, 5) in inputs - set(own) and dt.date(2019, 1, 5) in first
    assert again == {day: n for day, n in first.items() if day not in inputs} | own
    assert set(features) <= set(again)
    audit = {r["day"]: r["voyages"] for r in spark.read.parquet(f"{folder}/points_audit").collect()}
    assert audit[dt.date(2019, 1, 5)] == 0 and set(first) <= set(audit)


def test_month_study_leaves_out_other_months(spark, sf0001, folder):
    _copy(spark, sf0001, folder, "true", shift_days=20)
    days = {r["day"] for r in training.voyage_month(spark, folder).select("day").distinct().collect()}
    assert days and max(days) <= dt.date(2019, 1, 31)


def test_file_days_are_pushed_to_the_scan(spark, sf0001):
    plan = training.scan_days(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "In(delivery_id" in plan


def test_rolling_stopped_time_equals_a_sum_over_each_window(spark):
    rows = [(i, (i * 37) % 5000, (i * 7) % 11 if i % 5 else None) for i in range(400)]
    table = spark.createDataFrame(rows, "id int, s long, stopped_secs long").selectExpr("1 as k", "id", "s * 1000000 as _us", "s", "stopped_secs")
    got = {r["id"]: r["r"] for r in table.withColumn("r", seg.rolling_stopped(["k"], 60)).collect()}
    for i, s, _ in rows:
        window = [v for _, t, v in rows if s - 60 < t <= s and v is not None]
        assert got[i] == (sum(window) if window else None)
