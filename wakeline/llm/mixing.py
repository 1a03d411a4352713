"""Mixing sources to target weights by balanced sampling with the cube method.

Every document of a source is wanted the same number of times, its target over
its size. Whole copies are taken as they are. The fraction left over is an
inclusion probability, and the cube method turns these into yes or no: it moves
the probabilities of three documents at a time along the direction that changes
neither the expected number of documents nor of words, until one of the three is
decided. Chunks of a source do this side by side, and the at most two open
documents of each chunk meet in the next round. The last two of a source are the
landing problem: each gives that part of its words that its probability asks for,
so a source's words meet its target.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.stored import in_order, stored

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]*"
WEIGHTS = (3, 1, 2)
TOTAL = 1.5
MOST_COPIES = 2
#: Documents of one source that one task decides in a round.
CHUNK = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """(source, source_size, documents, target) for rows (source, size).

    Sources in code-point order, null last, have the weights in turn. Together they
    get ``total`` times all sizes. None gets over ``most`` times its own size; what
    it cannot give is shared again by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("documents"))
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    sources = in_order(sources, F.col("source").asc_nulls_last()).withColumn("weight", turn).drop("place")
    sources = stored(sources, "mix-sources")
    limit = F.col("source_size") * float(most)
    level = 0.0
    while True:
        full = limit <= F.col("weight") * level
        given, shared, wanted = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
            F.sum("source_size") * float(total),
        ).first()
        higher = (wanted - given) / shared if shared else level
        if not shared or higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * level)).drop("weight")
        level = higher


def flight(x: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Decides all but two of the probabilities ``x``; keeps their sum and that of ``x * size``."""
    x, size, open_ = x.tolist(), size.astype(float).tolist(), []
    for i, chance in enumerate(x):
        if not 0 < chance < 1:
            continue
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = (size[k] for k in open_)
        way = (b - c, c - a, a - b)
        if a == b == c:
            way = (1.0, -1.0, 0.0)
        ahead = min((1 - x[k]) / w if w > 0 else x[k] / -w for k, w in zip(open_, way) if w)
        back = min(x[k] / w if w > 0 else (1 - x[k]) / -w for k, w in zip(open_, way) if w)
        step = ahead if rng.random() * (ahead + back) < back else -back
        for k, w in zip(open_, way):
            x[k] += step * w
            if x[k] < 1e-9 or x[k] > 1 - 1e-9:
                x[k] = float(round(x[k]))
        open_ = [k for k in open_ if 0 < x[k] < 1]
    return np.array(x)


def _decide(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["order", "doc_id", "size"], ignore_index=True)
    seed = int(rows["order"].iloc[0]) & 0xFFFFFFFF
    rows["chance"] = flight(rows["chance"].to_numpy(), rows["size"].to_numpy(), np.random.default_rng(seed))
    return rows


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, most: float = MOST_COPIES
) -> DataFrame:
    """How many words of each row of ``docs`` (doc_id, source, text) the mix takes.

    Returns per row: doc_id, text_mark (hash of the text), size (words), source_size,
    target (words wanted of its source) and taken: whole copies, and for up to two
    documents of a source a part. Null and blank texts have size 0 and give nothing.
    A null source is a source of its own. Reruns over the same rows agree.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64("text").alias("text_mark"), word_count(F.col("text")).alias("size")
    )
    rows = stored(rows, "mix-rows")
    sources = source_targets(rows, weights, total, most)
    same = F.col("source").eqNullSafe(F.col("of"))
    wanted = rows.join(sources.withColumnRenamed("source", "of"), same).drop("of")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = (
        wanted.withColumn("copies", F.floor(times + 1e-12))
        .withColumn("chance", F.when(F.col("size") > 0, F.greatest(times - F.col("copies"), F.lit(0.0))).otherwise(0.0))
        .withColumn("order", F.xxhash64("doc_id", "text_mark", F.lit("mix")))
    )
    chunks = F.ceil(F.col("documents") / CHUNK)
    # Most rows of a source may be blank or wanted a whole number of times: nothing to decide.
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided, wanted = wanted.where(~undecided), wanted.where(undecided)
    while True:
        chunk = F.pmod(F.col("order"), F.greatest(chunks, F.lit(1))).alias("chunk")
        done = stored(wanted.groupBy("source", chunk).applyInPandas(_decide, wanted.schema), "mix-decided")
        if done.where("documents > 0").agg(F.max(chunks)).first()[0] in (None, 1):
            decided = decided.union(done)
            break
        decided = decided.union(done.where(~undecided))
        wanted = done.where(undecided).withColumn("documents", F.ceil(F.lit(2) * chunks).cast("long"))
    part = F.round(F.col("chance") * F.col("size")).cast("long")
    return decided.select(
        "doc_id", "text_mark", "size", "source_size", "target", (F.col("copies") * F.col("size") + part).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as they are taken; columns stay as they are.

    A document taken in part keeps its text up to the end of its last word taken, and its
    n_chars then counts these. Rows that repeat both doc_id and text are taken alike.
    """
    taken = mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("_id"), F.col("text_mark").alias("_mark"))
    taken = taken.agg(F.max("taken").alias("_taken"), F.max("size").alias("_size"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_mark"))
    whole = F.floor(F.col("_taken") / F.col("_size")).cast("int")
    rest = (F.col("_taken") % F.col("_size")).cast("int")
    parts = F.concat(F.array_repeat(F.lit(0), whole), F.array_repeat(rest, F.when(rest > 0, 1).otherwise(0)))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({SPACE}{WORD})")), 1, F.col("_part")), "")
    mixed = docs.join(taken, same).withColumn("_part", F.explode(parts))
    mixed = mixed.withColumn("text", F.when(F.col("_part") > 0, cut).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        mixed = mixed.withColumn("n_chars", F.when(F.col("_part") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return mixed.select(docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of each row of the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_mark")
