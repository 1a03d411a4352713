"""Landing and streaming: results independent of batching and restarts."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wakeline.plans import landing, streams
from wakeline.sources.tables import current_reports, deliveries, landed_reports
from wakeline.streaming.deliveries import manifest_stream, run_delivery_stream
from wakeline.operators import segmentation as seg


ARROW_SCHEMA = pa.schema([
    ("delivery_id", pa.int64()), ("src_file", pa.string()), ("file_day", pa.date32()),
    ("delivered_at", pa.timestamp("us", tz="UTC")), ("declared_rows", pa.int64()),
])


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="wakeline-test-")


def test_landing_is_batch_independent_and_restartable(spark, sf0001, scratch):
    want = current_reports(spark, sf0001)
    cols = want.columns
    one = landing.land_deliveries(spark, sf0001, os.path.join(scratch, "land-one"))
    batched = landing.land_deliveries(spark, sf0001, os.path.join(scratch, "land-batched"), batch_size=4)
    again = landing.land_deliveries(spark, sf0001, os.path.join(scratch, "land-batched"), batch_size=4)
    assert _rows(one, cols) == _rows(want, cols) == _rows(batched, cols) == _rows(again, cols)


def test_stream_is_batch_independent_and_restartable(spark, sf0001, scratch):
    sends = deliveries(spark, sf0001).orderBy("delivered_at", "delivery_id").collect()
    inbox = os.path.join(scratch, "inbox")
    work = os.path.join(scratch, "stream")
    reports = landed_reports(spark, sf0001)
    cols = seg.VOYAGE_POINT_COLUMNS

    os.makedirs(inbox, exist_ok=True)

    def drop(i, chunk):
        table = pa.Table.from_pylist([r.asDict() for r in chunk], schema=ARROW_SCHEMA)
        pq.write_table(table, os.path.join(inbox, f"m{i:03d}.parquet"))

    half = len(sends) // 2
    for i in range(0, half, 5):
        drop(i, sends[i:min(i + 5, half)])
    first = run_delivery_stream(spark, manifest_stream(spark, inbox, "*.parquet"), reports, work,
                                streams.voyage_points_of_days, cols)
    assert first.count() > 0
    for i in range(half, len(sends), 5):
        drop(i, sends[i:i + 5])
    # Restart on the same folder: only the new manifests are processed.
    resumed = run_delivery_stream(spark, manifest_stream(spark, inbox, "*.parquet"), reports, work,
                                  streams.voyage_points_of_days, cols)
    want = seg.voyage_points(current_reports(spark, sf0001)).select(*cols)
    assert _rows(resumed, cols) == _rows(want, cols)


def test_refresh_rewrites_only_touched_days(spark, sf0001, scratch):
    since = landing.DEFAULT_SINCE
    got = landing.refresh_changed_days(spark, sf0001, since, os.path.join(scratch, "refresh"))
    days = {r.day for r in landing.touched_days(landed_reports(spark, sf0001), deliveries(spark, sf0001), since).collect()}
    written = {r.day for r in spark.read.parquet(os.path.join(scratch, "refresh", "points")).select(
        F.col("day").cast("date").alias("day")).distinct().collect()}
    assert written == days
    full = seg.voyage_points(current_reports(spark, sf0001)).where(F.col("day").isin(list(days)))
    cols = seg.VOYAGE_POINT_COLUMNS
    assert _rows(got, cols) == _rows(full.select(*cols), cols)
