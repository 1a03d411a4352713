"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all rows that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.exact_copies import without_exact_copies
from wakeline.llm.languages import with_language
from wakeline.llm.mixing import mixed_documents
from wakeline.llm.near_copies import without_near_copies
from wakeline.llm.packing import packed_documents
from wakeline.llm.stored import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows with text in an identifiable language, named in ``lang``."""
    return with_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of texts that are alike."""
    return without_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows repeated or left out so that the sources have their target shares of words."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all texts in pieces, each with its place in a training sequence."""
    return packed_documents(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
