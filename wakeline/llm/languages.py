"""Language identification with a byte convolutional network trained on labelled texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.byte_cnn import WINDOW, ByteCnn, fit, to_windows
from wakeline.llm.word_hashing import slices

UNDETERMINED = "und"
#: About so many labelled texts of each language are learned from, fewer if there are fewer.
TEXTS_PER_LANGUAGE = 600
#: Windows taken from each of them, spread over the whole text.
WINDOWS_PER_TEXT = 3


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for rows kept from training: those whose id hashes to one part of several."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def train(labelled: DataFrame) -> tuple[ByteCnn, list[str]] | None:
    """Fits the network on rows (doc_id, text, lang); None if no row has text and lang.

    The sample is drawn by a hash of the id within each language, so reruns agree
    and its size depends on the number of languages only.
    """
    known = labelled.where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    names = sorted(counts)
    share = F.create_map(*[F.lit(x) for lang in names for x in (lang, min(1.0, TEXTS_PER_LANGUAGE / counts[lang]))])
    drawn = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    places = F.array(*[F.floor(F.length("text") * i / WINDOWS_PER_TEXT).cast("int") + 1 for i in range(WINDOWS_PER_TEXT)])
    pieces = (
        known.where(drawn)
        .select("lang", "text", F.explode(F.array_distinct(places)).alias("at"))
        .select("lang", F.expr(f"substring(text, at, {WINDOW})").alias("piece"))
        .toPandas()
        .sort_values(["lang", "piece"])
    )
    windows = np.zeros((len(pieces), WINDOW), np.uint8)
    for row, piece in zip(windows, pieces["piece"]):
        data = np.frombuffer(piece.encode()[:WINDOW], np.uint8)
        row[: len(data)] = np.where((data >= 65) & (data <= 90), data + 32, data)
    return fit(windows, np.searchsorted(names, pieces["lang"].to_numpy(str)), len(names)), names


def predict(texts: DataFrame, model: tuple[ByteCnn, list[str]] | None) -> DataFrame:
    """Replaces ``text`` in ``texts`` by lang_pred and score; other columns stay.

    Every window of the whole text votes with its log-probabilities; score is the
    chosen language's mean probability. A text that is null or has no letter, and
    any text if there is no model, gets ``und`` and 0.
    """
    others = [c for c in texts.columns if c not in ("text", "lang_pred", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, names = model or (None, [])
        for batch in batches:
            for row, data, bounds in slices(batch.column("_letters")):
                n = len(bounds) - 1
                best, sure = np.full(n, len(names)), np.zeros(n)
                full = np.flatnonzero(np.diff(bounds)) if model else np.zeros(0, int)
                if len(full):
                    windows, first = to_windows(data, bounds)
                    p = net.probabilities(windows)
                    votes = np.add.reduceat(np.log(p + 1e-6), first[full])
                    best[full] = votes.argmax(1)
                    mean = np.add.reduceat(p, first[full]) / np.diff(first)[full, None]
                    sure[full] = mean[np.arange(len(full)), best[full]]
                kept = batch.slice(row, n).select(others)
                labels = pa.array([*names, UNDETERMINED]).take(pa.array(best))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, labels, pa.array(np.minimum(sure, 1.0))], [*others, "lang_pred", "score"]
                )

    letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("_letters")
    schema = texts.select(*others, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return texts.select(*others, letters).mapInArrow(score, schema)


def with_language(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang and more columns) with the predicted language as ``lang``.

    Learned from the labelled rows of ``docs`` itself. Rows without an identifiable
    language go; nothing else is changed.
    """
    model = train(docs.select("doc_id", "text", "lang"))
    told = predict(docs.select(F.struct("*").alias("row"), "text"), model).where(F.col("lang_pred") != UNDETERMINED)
    return told.select(*[F.col("lang_pred" if c == "lang" else f"row.{c}").alias(c) for c in docs.columns])


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each row of ``documents``, learned from the rows that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    apart = held_out(F.col("doc_id"), 4, 2)
    model = train(docs.where(~apart).select("doc_id", "text", "lang"))
    return predict(docs.select("doc_id", apart.alias("held_out"), "text"), model)
