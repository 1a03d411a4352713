"""Keep day-partitioned results current while file sendings stream in.

The stream carries delivery manifests (one row per file sending, the schema
of ``file_deliveries``) from a folder that the sender drops them into. Each
micro-batch

1. records its sendings in a ledger (one folder per batch id, overwritten on
   replay, so a restarted batch is recorded once),
2. works out the touched days: the file days of its files and the UTC report
   days of every sending of those files, since a resend may move rows off a
   day as well as onto it,
3. recomputes those whole days from the current reports (each file's latest
   sending among all recorded ones) and rewrites their partitions.

The result depends only on the set of sendings received, never on how they
were grouped into micro-batches, and Structured Streaming's checkpoint makes
a restart resume after the last committed batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.day_tables import read_days, rewrite_days
from wakeline.sources.tables import DELIVERY_SCHEMA, attach_current, day_table, of_sendings, utc_day, within_days

Recompute = Callable[[DataFrame], DataFrame]


def manifest_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Delivery manifests arriving in ``folder`` as a streaming DataFrame."""
    return (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DELIVERY_SCHEMA).parquet(path)


def process_batch(spark: SparkSession, reports: DataFrame, batch: DataFrame, batch_id: int, state_dir: str,
                  output: str, recompute: Recompute) -> None:
    """Apply one micro-batch of sendings to the day-partitioned output."""
    sendings = batch.select(*[f.name for f in DELIVERY_SCHEMA.fields])
    if sendings.isEmpty():
        return
    ledger = os.path.join(state_dir, "ledger")
    sendings.write.mode("overwrite").parquet(os.path.join(ledger, f"batch_id={batch_id}"))
    applied = _ledger(spark, ledger)
    files = sendings.select("src_file").distinct()
    of_files = applied.join(files, "src_file", "left_semi")
    report_days = of_sendings(reports, of_files).select(utc_day(F.col("BaseDateTime")).alias("day"))
    # Touched days number at most the calendar days: evaluate them once.
    days = day_table(spark, report_days.unionByName(of_files.select(F.col("file_day").alias("day"))))
    in_days = attach_current(within_days(reports, days), applied)
    rewrite_days(recompute(in_days), days, output, "day")


def run_delivery_stream(spark: SparkSession, manifests: DataFrame, reports: DataFrame, work_dir: str,
                        recompute: Recompute, columns: list[str]) -> DataFrame:
    """Run the stream until the available manifests are processed; return the result table.

    ``recompute`` maps current reports of some whole days to output rows with
    a ``day`` column; ``work_dir`` holds the stream checkpoint, the ledger and
    the output table, so calling again with the same folder resumes.
    """
    output = os.path.join(work_dir, "output")
    state_dir = os.path.join(work_dir, "state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, reports, batch, batch_id, state_dir, output, recompute)

    query = (
        manifests.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_days(spark, output, "day").select(*columns)
