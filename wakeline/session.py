"""Session-level helpers: scratch locations and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Rows that a task of a model's pass takes at least, if there are as many.
ROWS_PER_TASK = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job tables, read from the session.

    On a cluster ``spark.checkpoint.dir`` must name a shared file system. Only
    a local-mode session without that setting gets a fresh local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="wakeline-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    path = os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only after counting it; larger inputs join by shuffle."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (never local)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the checkpoint folder and read back, for models that pass over it often.

    Read back, rows have as many partitions as their number asks for, not those of the shuffle
    that made them: many near-empty tasks in each pass would take most of its time.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    return rows.coalesce(tasks_for(rows.count()))


def tasks_for(rows: int) -> int:
    """The most tasks among which ``rows`` rows are worth dividing for a short pass."""
    return max(1, -(-rows // ROWS_PER_TASK))


def learning_rows(df: DataFrame, name: str) -> DataFrame:
    """:func:`stored_rows`, kept in memory."""
    return stored_rows(df, name).persist(StorageLevel.MEMORY_AND_DISK)


def at_once(spark: SparkSession, jobs: list[Callable], most: int = 5) -> list:
    """What each of ``jobs`` returns, in their order; up to ``most`` of them run at the same time.

    Spark then fills the cores that the short passes of one job leave idle with tasks of the others.
    """
    checkpoint_root(spark)  # chosen before the jobs ask for it
    with ThreadPool(min(most, len(jobs))) as pool:
        return pool.map(lambda job: job(), [inheritable_thread_target(spark)(job) for job in jobs], chunksize=1)
