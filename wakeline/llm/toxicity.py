"""Toxicity of texts, and the sentences that make them toxic, learned from labels of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.instance_learning import fit, sentence_scores, text_scores, to_sentences
from wakeline.llm.languages import held_out
from wakeline.llm.word_hashing import slices

#: About so many toxic and other texts are learned from, fewer if there are fewer.
TOXIC_TEXTS, OTHER_TEXTS = 1000, 3000
#: Characters learned from of either kind. The sample's longest texts go first, its shortest always stays.
LEARNED_CHARS = 6_000_000

Model = tuple[np.ndarray, float]


def train(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Learns from ``docs`` (doc_id, text) with a label in ``labels`` (doc_id, toxic 0 or 1).

    The sample is drawn by a hash of the id, so reruns agree. None if no text is
    labelled as toxic.
    """
    labels = labels.where("toxic is not null").select(F.col("doc_id").cast("long").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    counts = {r["_toxic"]: r["n"] for r in labels.groupBy("_toxic").agg(F.count("*").alias("n")).collect()}
    if not counts.get(1):
        return None
    share = F.when(F.col("_toxic") == 1, TOXIC_TEXTS / counts[1]).otherwise(OTHER_TEXTS / counts.get(0, 1))
    drawn = F.broadcast(labels.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000))
    sample = docs.select(F.col("doc_id").cast("long"), "text", F.length("text").alias("length"))
    sample = sample.where("length is not null").join(drawn, F.col("doc_id") == F.col("_id"))
    sizes = sample.select("doc_id", "length", "_toxic").toPandas().sort_values(["_toxic", "length", "doc_id"])
    kinds = sizes.groupby("_toxic")
    sizes = sizes[(kinds["length"].cumsum() <= LEARNED_CHARS) | (kinds.cumcount() == 0)].drop_duplicates()
    if not (sizes["_toxic"] == 1).any():
        return None
    chosen = docs.sparkSession.createDataFrame(list(sizes.itertuples(index=False, name=None)), "doc_id long, length int, _toxic int")
    texts = sample.join(F.broadcast(chosen), ["doc_id", "length", "_toxic"], "left_semi").select("doc_id", "text", "_toxic").toPandas()
    texts = texts.sort_values(["doc_id", "_toxic", "text"])
    words, of, first = [], [], [np.zeros(1, np.int64)]
    for _, data, bounds in slices(pa.array(texts["text"], pa.large_string())):
        part = to_sentences(data, bounds)
        words.append(part.words)
        of.append(part.of + first[-1][-1])
        first.append(part.first[1:] + first[-1][-1])
    return fit(np.concatenate(words), np.concatenate(of), np.concatenate(first), texts["_toxic"].to_numpy() == 1)


def score_texts(docs: DataFrame, model: Model | None) -> DataFrame:
    """Replaces ``text`` in ``docs`` by ``score``, the probability that the text is toxic.

    Null counts as empty; a text without words has the score of a sentence without
    words. Without a model every score is 0.
    """
    others = [c for c in docs.columns if c not in ("text", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = batch.column(0), batch.select(range(1, batch.num_columns))
            for row, data, bounds in slices(texts):
                scores = np.zeros(len(bounds) - 1)
                if model:
                    part = to_sentences(data, bounds)
                    scores = text_scores(sentence_scores(*model, part.words, part.of, len(part.starts)), part.first)
                yield pa.RecordBatch.from_arrays([*kept.slice(row, len(scores)).columns, pa.array(scores)], [*others, "score"])

    schema = docs.select(*others, F.lit(0.0).alias("score")).schema
    return docs.select(F.col("text").cast("string"), *others).mapInArrow(score, schema)


def toxic_sentences(docs: DataFrame, model: Model | None, least: float = 0.5) -> DataFrame:
    """(doc_id, sentence, score) for each sentence of ``docs`` (doc_id, text) that scores ``least`` or more."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if model else ():
            for row, data, bounds in slices(batch.column(1)):
                part = to_sentences(data, bounds)
                scores = sentence_scores(*model, part.words, part.of, len(part.starts))
                found = np.flatnonzero(scores >= least)
                text, ends = data.tobytes(), np.append(part.starts[1:], len(data))
                which = np.searchsorted(part.first, found, "right") - 1 + row
                sentences = [text[part.starts[i] : ends[i]].decode().strip() for i in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(which)), pa.array(sentences, pa.string()), pa.array(scores[found])], ["doc_id", "sentence", "score"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(locate, "doc_id long, sentence string, score double")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each row of ``documents``, learned from the labels of rows that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id"), 5, 0))
    scored = score_texts(docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "text"), train(docs, labels))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
