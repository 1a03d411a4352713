"""Packing token pieces into training sequences by cutting-stock column generation.

Texts longer than a sequence are cut into full sequences and a rest. The rests
are counted by length, in steps of ``GRAIN`` tokens; short ones are bundled first, so
that rounding wastes nothing on them. From this histogram, which is
small however many texts there are, a linear program finds the patterns of
lengths that fill sequences best. Rests are then ranked within their length, and
a pattern's slots go to consecutive ranks, so the assignment is one join with a
table of rank ranges.
"""

from __future__ import annotations

from collections import Counter
from math import gcd

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.cutting_stock import pack_histogram
from wakeline.llm.stored import in_order, stored
from wakeline.llm.tokens import token_pieces, tokenizer_json

SEQUENCE = 2048
GRAIN = 8


def _slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(size, first rank, end rank, first bin, items per bin) for every pattern and size in it."""
    sizes = np.array(sorted(counts))
    used, slots, first_bin = dict.fromkeys(counts, 0), [], 0
    for times, pattern in pack_histogram(sizes, np.array([counts[s] for s in sizes.tolist()], float), capacity):
        for size, each in pattern.items():
            slots.append((size, used[size], used[size] + times * each, first_bin, each))
            used[size] += times * each
        first_bin += times
    return slots


def _items(counts: dict[int, int], grain: int, short: int) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first place, end place, pieces per item, item size in grains, first item of that size).

    Pieces up to ``short`` tokens are bundled by equal length so that a bundle is a whole
    number of grains long. What a length leaves over, less than a bundle, and longer pieces
    are items of their own, rounded up.
    """
    items, place, of_size = [], 0, Counter()
    for length in sorted(counts):
        each = grain // gcd(length, grain) if length <= short else 1
        bundled = counts[length] // each * each
        for pieces, per in ((bundled, each), (counts[length] - bundled, 1)):
            size = -(-length * per // grain)
            if pieces:
                items.append((length, place, place + pieces, per, size, of_size[size]))
            of_size[size] += pieces // per
            place += pieces
    return items


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE, grain: int = GRAIN) -> DataFrame:
    """Adds sequence_id and offset to rows with doc_id, start and length (1 to ``sequence``).

    More columns are kept and travel along, so keep them narrow. Offsets in a
    sequence begin at 0 and leave no gap. At most ``sequence / grain`` sizes are
    told apart, which bounds the linear program and the slot table at any input size.
    """
    placed = in_order(pieces, F.col("length"), F.col("doc_id"), F.col("start"))
    counts = {r["length"]: r["n"] for r in placed.groupBy("length").agg(F.count("*").alias("n")).collect()}
    spark = placed.sparkSession
    items = _items(counts, grain, sequence // 2 // grain)
    by_length = spark.createDataFrame(items, "_length long, _a long, _b long, _per long, _size int, _before long")
    sizes = Counter()
    for _, a, b, per, size, _ in items:
        sizes[size] += (b - a) // per
    slots = spark.createDataFrame(
        _slots(dict(sizes), sequence // grain), "_slot_size int, _from long, _to long, _first long, _each long"
    )
    of_length = (F.col("length") == F.col("_length")) & (F.col("place") >= F.col("_a")) & (F.col("place") < F.col("_b"))
    item = F.col("_before") + F.floor((F.col("place") - F.col("_a")) / F.col("_per"))
    sized = placed.join(F.broadcast(by_length), of_length).withColumn("_item", item)
    of_size = (F.col("_size") == F.col("_slot_size")) & (F.col("_item") >= F.col("_from")) & (F.col("_item") < F.col("_to"))
    assigned = sized.join(F.broadcast(slots), of_size)
    assigned = assigned.withColumn("sequence_id", F.col("_first") + F.floor((F.col("_item") - F.col("_from")) / F.col("_each")))
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return assigned.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(
        *pieces.columns, "sequence_id", "offset"
    )


def packed_documents(docs: DataFrame, definition: str | None = None) -> DataFrame:
    """All texts of ``docs`` (doc_id, text) as pieces of packed sequences, with their token ids.

    Null and empty texts are a single end-of-text id. Rows with a repeated doc_id
    are separate documents.
    """
    pieces = token_pieces(docs, SEQUENCE, definition or tokenizer_json()).withColumn("piece", F.monotonically_increasing_id())
    pieces = stored(pieces, "token-pieces")
    # Only places are sorted and packed; the ids follow once, in the last join.
    placed = pack_pieces(pieces.drop("ids"))
    return placed.join(pieces.select("piece", "ids"), "piece").drop("piece")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of the whole ``documents`` table lies, with a checksum for its ids."""
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), SEQUENCE, tokenizer_json())
    marked = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(stored(marked, "token-marks"))
