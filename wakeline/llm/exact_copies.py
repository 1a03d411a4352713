"""Exact copies found by deterministic block naming.

A text, with each run of white space as one space, is cut into blocks of
``BLOCK`` bytes. The distinct blocks are sorted and numbered: equal blocks, and
only those, share a name. Adjacent names of a text then form pairs, distinct
pairs are sorted and numbered in turn, and so on until one name is left. Texts
with the same number of blocks and the same last name are equal; no hash
decides it.

Text crosses the network once, to be sorted, and repeated blocks are combined
before that. Names travel back to their texts by a 128-bit key of the block. The
sorted blocks show whether two of them share a key; if so, the work is repeated
with other keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.stored import one_of_each, stored

BLOCK = 4096


def one_space(text: Column) -> Column:
    """The text with every run of U+0020 and U+0009 to U+000D as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(text: Column) -> Column:
    """The UTF-8 bytes of the text in blocks; an empty text is one empty block."""

    def cut(data: Column) -> Column:
        last = F.floor(F.greatest(F.octet_length(data) - 1, F.lit(0)) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * BLOCK + 1, F.lit(BLOCK)))

    return F.transform(F.array(F.encode(text, "UTF-8")), cut)[0]


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Sorted rows, each with a number of its own."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def block_key(block: Column, attempt: int) -> Column:
    """A 128-bit key of a block; each attempt gives other keys."""
    return F.struct(F.xxhash64(F.lit(2 * attempt), block).alias("a"), F.xxhash64(F.lit(2 * attempt + 1), block).alias("b"))


def _named_blocks(docs: DataFrame, key: Callable[[Column, int], Column]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with a row_id and block keys, and (key, name) for each distinct block."""
    texts = docs.select("doc_id", one_space(F.col("text")).alias("text"))
    attempt = 0
    while True:
        blocks = texts.select(F.explode(_blocks(F.col("text"))).alias("block")).groupBy("block").agg(F.count("*"))
        names = stored(_numbered(blocks, "block").select(key(F.col("block"), attempt).alias("key"), "name"), "block-names")
        if names.groupBy("key").count().where("count > 1").isEmpty():
            break
        attempt += 1
    rows = texts.select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text")), lambda b: key(b, attempt)).alias("keys"),
    )
    return stored(rows, "block-keys"), names


def _identities(rows: DataFrame, names: DataFrame) -> DataFrame:
    """(row_id, n_blocks, name): equal for equal texts only."""
    level = rows.select("row_id", F.size("keys").alias("n_blocks"), F.posexplode("keys").alias("at", "key"))
    level = level.join(names, "key").select("row_id", "n_blocks", F.col("n_blocks").alias("left"), "at", "name")
    found = level.where("left = 1").select("row_id", "n_blocks", "name")
    level = stored(level.where("left > 1"), "block-names")
    while not level.isEmpty():
        pairs = level.groupBy("row_id", "n_blocks", "left", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
        )
        pairs = stored(pairs.withColumn("left", F.ceil(F.col("left") / 2)), "block-pairs")
        named = stored(_numbered(pairs.select("first", "second").distinct(), "first", "second"), "pair-names")
        level = stored(pairs.join(named, ["first", "second"]).drop("first", "second"), "block-names")
        found = found.union(level.where("left = 1").select("row_id", "n_blocks", "name"))
        level = level.where("left > 1")
    return found


def exact_copy_groups(docs: DataFrame, key: Callable[[Column, int], Column] = block_key) -> DataFrame:
    """Groups of equal texts among the rows of ``docs`` (doc_id, text; more columns are ignored).

    Returns per row: doc_id, keep_id (doc_id of the row that stays), group_size,
    kept, text_sha256 (of the text with single spaces, lowercase hex) and row_id.
    Null counts as an empty text; empty texts are copies of each other. The row
    with the smallest doc_id stays, null ids last; among rows with the same id and
    text one stays.
    """
    rows, names = _named_blocks(docs.select(F.col("doc_id").cast("long"), "text"), key)
    named = rows.drop("keys").join(_identities(rows, names), "row_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id")
    groups = named.groupBy("n_blocks", "name").agg(F.min(order).alias("keep"), F.count("*").alias("group_size"))
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("keep.row_id")).alias("kept"),
        "text_sha256",
        "row_id",
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; columns stay as they are."""
    kept = exact_copy_groups(docs).where("kept").select(F.col("doc_id").alias("keep_id"), "text_sha256")
    marked = docs.withColumn("_sha", F.sha2(F.encode(one_space(F.col("text")), "UTF-8"), 256))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("keep_id")) & (F.col("_sha") == F.col("text_sha256"))
    rows = marked.join(kept, same, "left_semi")
    return one_of_each(rows.drop("_sha"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table."""
    return exact_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("row_id")
