"""Near-copy detection with bottom-k sketches from one hash function.

Texts are sets of distinct five-word shingles (A-Z lower-cased). Two texts are
linked when their sets have a Jaccard similarity of 0.75 or more; a group is a
connected component of links. The steps:

1. Each set keeps the ``SKETCH`` smallest of its shingle hashes. Equal sets
   become one *class*, so copies are never compared with each other.
2. Inverted lists of retained values find classes that overlap. Two linked
   sketches share a least number of values that follows from the set sizes
   (``_least_shared``), so by pigeonhole they already meet in the rarest values
   of each; only those are listed, which keeps common passages out.
3. In each list one pivot, the class with the fewest values of its own, is held
   against the others: as many pairs as list entries. A pair is made at the rarest
   value that both have; if either sketch has too many still rarer ones, the pair
   cannot be linked and is left out. The sketch of the union filters the rest and
   exact Jaccard similarity on whole texts decides.
4. A list whose classes are all connected by then is done. In the others only
   pairs from different components remain; they are taken pivot by pivot, and
   all at once as soon as they are few against the lists.

Every pair that shares a listed value is thus either compared, ruled out or already
connected. Sets that fit into their sketches miss no link; for larger ones the
least number allows for chance so that about one in 5 million links at
similarity 0.75 is missed, and fewer above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.components import connected_components
from wakeline.llm.word_hashing import hash_shingles, hash_words, mix, slices
from wakeline.llm.stored import one_of_each, stored

SKETCH = 128
SIMILARITY = 75  # per cent
#: Standard deviations that a count of shared values may fall short by chance.
DEVIATIONS = 5.5
#: Remaining pairs are taken at once when there are at most so many per list entry.
PAIRS_PER_ENTRY = 2


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = np.uint64(0xD6E8FEB86659FD93)
    for batch in batches:
        for row, data, bounds in slices(batch.column(1)):
            sizes, marks, kept = [], [], []
            for s in hash_shingles(hash_words(data, bounds)):
                sizes.append(len(s))
                marks.append((s.sum(dtype=np.uint64), mix(s ^ salt).sum(dtype=np.uint64)))
                kept.append(s[:SKETCH])
            marks = np.array(marks, np.uint64).view(np.int64)
            ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
            values = np.concatenate(kept).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(sizes)),
                    batch.column(2).slice(row, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.array(marks[:, 0]),
                    pa.array(marks[:, 1]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                ],
                ["doc_id", "text_mark", "n_shingles", "mark_a", "mark_b", "sketch"],
            )


def shingle_sketches(docs: DataFrame) -> DataFrame:
    """Set size, a 128-bit mark of the whole set, and its sketch, per row of ``docs``."""
    return docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(
        _sketches, "doc_id long, text_mark long, n_shingles long, mark_a long, mark_b long, sketch array<long>"
    )


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [
            [s for _, data, bounds in slices(batch.column(c)) for s in hash_shingles(hash_words(data, bounds))]
            for c in (2, 3)
        ]
        shared = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)]
        keep = [100 * n >= SIMILARITY * (len(a) + len(b) - n) for n, a, b in zip(shared, *sets)]
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _shortfall(size: Column, share: Column | float = SIMILARITY / 100) -> Column:
    """How far the sketch of a set of ``size`` may fall short of the expected ``share`` of common values."""
    spread = SKETCH * share * (1 - share) * (1 - (SKETCH - 1) / size)
    return F.when(size <= SKETCH, 0.0).otherwise(DEVIATIONS * F.sqrt(spread))


def _least_shared(size_a: Column, size_b: Column) -> Column:
    """Values that the sketches of two linked sets share at least.

    Of the two sketches, take the one that ends at the smaller hash: its values
    that lie in both sets are also in the other sketch.
    """
    both = SIMILARITY / (100 + SIMILARITY) * (size_a + size_b)
    return F.least(*(F.least(F.lit(SKETCH), n) * both / n - _shortfall(n, F.least(both / n, F.lit(1.0))) for n in (size_a, size_b)))


def _may_link(size_a: Column, rarer_a: Column, size_b: Column, rarer_b: Column) -> Column:
    """False for classes that differ too much in size or cannot share enough values.

    ``rarer`` counts the values of a sketch that come before the first shared one.
    """
    alike = 100 * F.least(size_a, size_b) >= SIMILARITY * F.greatest(size_a, size_b)
    open_to_others = F.least(*(F.least(F.lit(SKETCH), n) - rarer for n, rarer in ((size_a, rarer_a), (size_b, rarer_b))))
    return alike & (open_to_others >= _least_shared(size_a, size_b) - 1e-6)


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes that are linked: first by union sketch, then exactly."""

    def with_side(frame: DataFrame, side: str, table: DataFrame, value: str) -> DataFrame:
        return frame.join(table.select(F.col("node").alias(side), F.col(value).alias(f"{value}_{side}")), side)

    # The upper half of each value keeps the order and is enough to compare two sketches.
    short = sketches.select("node", F.transform("sketch", lambda v: F.shiftright(v, 32).cast("int")).alias("sketch"))
    both = with_side(with_side(pairs, "a", short, "sketch"), "b", short, "sketch")
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    cut = F.when(F.size(union) < SKETCH, 0.0).otherwise(_shortfall(F.lit(float("inf"))))
    likely = both.where(shared >= F.size(union) * SIMILARITY / 100 - cut).select("a", "b")
    full = with_side(with_side(likely, "a", texts, "text"), "b", texts, "text")
    return full.select("a", "b", "text_a", "text_b").mapInArrow(_linked, "a long, b long")


def _listed(classes: DataFrame) -> DataFrame:
    """Inverted lists: (value, node, own, rarer, n_shingles).

    ``own`` counts the values of a class that no other has, ``rarer`` those that fewer classes have than this one.
    """
    entries = classes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    common = entries.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    held = F.least(F.col("n_shingles"), F.lit(SKETCH))
    # The least over all sizes that a linked set can have.
    least = F.ceil(held * SIMILARITY / 100 - _shortfall(F.col("n_shingles") * 100 / SIMILARITY) - 1e-6)
    return (
        entries.join(common, "value")
        .groupBy("node", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("shared"))
        .withColumn("own", held - F.size("shared"))
        .withColumn("take", held - least + 1 - F.col("own"))
        .where("take > 0")
        .select("node", "own", "n_shingles", F.posexplode(F.slice("shared", 1, F.col("take").cast("int"))).alias("at", "s"))
        .select("s.value", "node", "own", (F.col("own") + F.col("at")).alias("rarer"), "n_shingles")
    )


def _remaining(lists: DataFrame, links: DataFrame | None, allowed: int) -> DataFrame:
    """Entries of the lists that still join several components, with the list's pivot and its largest component, ``main``.

    ``whole`` marks lists whose open pairs number at most ``allowed`` per entry.
    """
    if links is None:
        rooted = lists.withColumn("root", F.col("node"))
    else:
        roots = connected_components(links)
        rooted = lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    per_root = rooted.groupBy("value", "root").agg(
        F.count("*").cast("double").alias("n"), F.min(F.struct("own", "node")).alias("first")
    )
    open_lists = (
        per_root.groupBy("value")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("sq"), F.count("*").alias("roots"), F.min("first").alias("pivot"), F.max(F.struct("n", "root")).alias("main"))
        .where("roots > 1")
        .select("value", F.col("pivot.node").alias("pivot"), F.col("main.root").alias("main"), (F.col("n") * F.col("n") - F.col("sq") <= 2 * allowed * F.col("n")).alias("whole"))
    )
    return rooted.join(open_lists, "value")


def _links(lists: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame | None:
    """Enough exact links between classes to connect every linked pair."""
    links, allowed = None, PAIRS_PER_ENTRY
    while True:
        left = stored(_remaining(lists, links, allowed), "near-copy-lists")
        if left.isEmpty():
            return links
        alike = _may_link(F.col("size_a"), F.col("rarer_a"), F.col("n_shingles"), F.col("rarer"))
        roots = left.select(F.col("node").alias("pivot"), F.col("root").alias("pivot_root"), F.col("n_shingles").alias("size_a"), F.col("rarer").alias("rarer_a"), "value")
        by_pivot = left.where("not whole").join(roots, ["value", "pivot"]).where((F.col("root") != F.col("pivot_root")) & alike)
        # One side of each open pair lies outside the largest component; pairs inside it are never made.
        few = left.where("whole and root <> main").select("value", F.col("node").alias("a"), F.col("root").alias("root_a"), F.col("n_shingles").alias("size_a"), F.col("rarer").alias("rarer_a"))
        crossed = few.join(left.where("whole").select("value", "node", "root", "n_shingles", "rarer", "main"), "value")
        crossed = crossed.where((F.col("root_a") != F.col("root")) & ((F.col("root") == F.col("main")) | (F.col("a") < F.col("node"))) & alike)
        pairs = by_pivot.select(F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b")).union(
            crossed.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))
        )
        found = _confirmed(pairs.distinct(), sketches, texts)
        links = stored(found if links is None else links.union(found), "near-copy-links")
        lists = left.where("not whole and node <> pivot").select("value", "node", "own", "rarer", "n_shingles")
        allowed *= 64


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Group of near copies of each row of ``docs`` (doc_id, text; more columns are ignored).

    Returns per row: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach, the row's own included), kept (doc_id = component_id), text_mark
    and kept_mark: hashes of the row's text and of the text that stands for the
    group. They tell rows with a repeated doc_id apart. Null, empty and blank texts
    have no shingles and are linked with nothing, not even with each other.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(shingle_sketches(rows), "near-copy-sketches")
    marks = ["n_shingles", "mark_a", "mark_b"]
    classes = stored(
        sketches.where("n_shingles > 0")
        .groupBy(*marks)
        .agg(F.min(F.struct("doc_id", "text_mark")).alias("first"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()),
        "near-copy-classes",
    )
    lists = _listed(classes)
    lists = stored(lists.join(lists.groupBy("value").count().where("count > 1").select("value"), "value"), "near-copy-lists")
    nodes = lists.select("node").distinct().join(classes, "node")
    texts = stored(
        rows.withColumn("text_mark", F.xxhash64("text"))
        .join(nodes.select("node", "first.text_mark", F.col("first.doc_id").alias("id")), "text_mark")
        .where(F.col("doc_id").eqNullSafe(F.col("id")))
        .select("node", "text"),
        "near-copy-texts",
    )
    links = _links(lists, classes, texts)
    grouped = classes.select(*marks, "node", "first")
    if links is None:
        grouped = grouped.withColumn("least", F.col("first"))
    else:
        linked = grouped.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
        grouped = linked.join(linked.groupBy("root").agg(F.min("first").alias("least")), "root")
    return (
        sketches.drop("sketch")
        .join(grouped.select(*marks, "least"), marks, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
            "text_mark",
            F.coalesce("least.text_mark", "text_mark").alias("kept_mark"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", "kept", "text_mark", "kept_mark")
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies; columns stay as they are.

    Texts without words are copies of nothing and stay.
    """
    groups = near_copy_groups(docs).where((F.col("text_mark") == F.col("kept_mark")) & F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = groups.select(F.col("doc_id").alias("_id"), F.col("text_mark").alias("_mark"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_mark"))
    return one_of_each(docs.join(kept, same, "left_semi"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of the whole ``documents`` table."""
    groups = near_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
