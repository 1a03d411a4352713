"""Day-partitioned tables that are rewritten one whole day at a time.

A rewrite replaces every day partition it names (dynamic partition
overwrite) and writes one placeholder row per named day, so a day that ends
up without rows still replaces its old content. Readers drop placeholders.
Rewriting the same days from the same inputs gives the same table, which
makes restarts safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources import sinks

PLACEHOLDER = "_placeholder"


def rewrite_parts(rows: DataFrame, parts: DataFrame, path: str, cols: list[str]) -> None:
    """Replace the partitions by ``cols`` that ``parts`` lists with ``rows``."""
    data = rows.withColumn(PLACEHOLDER, F.lit(False))
    empty = {f.name: F.lit(None).cast(f.dataType) for f in data.schema.fields if f.name not in cols}
    marks = parts.select(*cols).distinct().withColumns(empty | {PLACEHOLDER: F.lit(True)}).select(*data.columns)
    sinks.write_partitions(data.unionByName(marks), path, cols)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(~F.col(PLACEHOLDER)).drop(PLACEHOLDER)


def rewrite_days(rows: DataFrame, days: DataFrame, path: str, day_col: str = "day") -> None:
    """Replace the partitions of ``days`` (one column ``day_col``) with ``rows``."""
    rewrite_parts(rows, days, path, [day_col])


def read_days(spark: SparkSession, path: str, day_col: str = "day") -> DataFrame:
    return read_parts(spark, path).withColumn(day_col, F.col(day_col).cast("date"))
