"""Intermediate tables of a job, written to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet below ``spark.checkpoint.dir`` and reads it back.

    Later steps then neither repeat the work nor depend on a lost executor. The
    folder is new for each call and stays, as the returned table reads it. Token ids
    and hashes take a third less room with zstd than with Spark's default.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row where several have the same doc_id and text.

    Texts move only if there are such rows, which a table with unique ids never has.
    """
    same = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark"), F.length("text").alias("length"))
    repeated = stored(docs.groupBy(same.alias("_same")).count().where("count > 1").select("_same"), "repeated-rows")
    if repeated.isEmpty():
        return docs
    marked = docs.withColumn("_mark", same)
    again = F.col("_mark").eqNullSafe(F.col("_same"))
    once = marked.join(repeated, again, "left_semi").dropDuplicates(["_mark"])
    return marked.join(repeated, again, "left_anti").union(once).drop("_mark")


def in_order(df: DataFrame, *order: Column) -> DataFrame:
    """Adds ``place``: 0, 1, 2, ... in the given order over the whole table.

    The sort spreads rows over tasks by range, so many equal keys are no trouble as
    long as ``order`` ends with a column that tells them apart. Only one row count
    for each task is gathered.
    """
    rows = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    task = F.shiftrightunsigned("_at", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))
    counts = counts.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    placed = rows.withColumn("_task", task).join(F.broadcast(counts), "_task")
    return placed.withColumn("place", F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).drop("_task", "_at", "_before")
