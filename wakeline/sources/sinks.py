"""Writers for job outputs.

Outputs are Parquet tables partitioned by a column or two, mostly the day. Writes use
dynamic partition overwrite, so a run replaces exactly the partitions it produces
and leaves every other one as it was; ``whole`` replaces the table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_partitions(df: DataFrame, path: str, partition_col: str | list[str] = "day", fmt: str = "parquet", whole: bool = False) -> None:
    """Replace only the ``partition_col`` partitions present in ``df``, or all of them.

    Rows are gathered by partition first, so that files follow the size of the data
    and not the number of tasks; large partitions are split again.
    """
    cols = [partition_col] if isinstance(partition_col, str) else partition_col
    (
        df.hint("rebalance", *cols).write.format(fmt)
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .mode("overwrite")
        .partitionBy(*cols)
        .save(path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole unpartitioned table."""
    df.write.format(fmt).mode("overwrite").save(path)


def read_back(spark: SparkSession, path: str, columns: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    df = spark.read.format(fmt).load(path)
    return df.select(*columns) if columns else df
