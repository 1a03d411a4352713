"""Stretches of text that repeat periodically, and texts without the repetitions.

``word_runs`` makes a column from a column, so other columns of a table do not matter.
Null and empty texts have no runs and collapse to an empty text; equal texts give equal
results; a text is never cut, however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.periods import runs
from wakeline.llm.word_hashing import slices

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _described(texts: pa.Array) -> pa.Array:
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    there = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    words, text = words.filter(pa.array(there)), text[there]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    found = runs(words.dictionary_encode().indices.to_numpy(), text)
    start, length, period = found.T

    own = text[start] if len(start) else start
    fields = [pa.array(values) for values in (start - first[own], length, period)]
    offsets = pa.array(np.searchsorted(own, np.arange(len(texts) + 1)), pa.int32())
    listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(RUN)))

    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, start + length, -1)
    kept = np.cumsum(repeats[:-1]) == 0
    offsets = pa.array(np.concatenate([[0], np.cumsum(kept)])[first], pa.int32())
    collapsed = pc.binary_join(pa.ListArray.from_arrays(offsets, words.filter(pa.array(kept))), pa.scalar(" ", words.type))
    return pa.StructArray.from_arrays([listed, collapsed.cast(pa.string())], ["runs", "collapsed"])


def word_runs(text: Column) -> Column:
    """The runs of each text's words by start and period, and the text without what repeats.

    A run is a longest stretch of at least max(12, 2 q) words that repeats with smallest
    period q. ``start`` counts words from 0. ``collapsed`` has the words that no run holds
    beyond its first q, joined by single spaces.
    """

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = pc.fill_null(texts.cast(pa.large_string()), "")
            parts = [_described(texts.slice(row, len(bounds) - 1)) for row, _, bounds in slices(texts)]
            yield pa.concat_arrays(parts) if parts else _described(texts)

    return find(text)


def run_digests(docs: DataFrame, text: Column) -> DataFrame:
    """For each doc_id: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the one with the smallest start, then period, counts; without
    a run its columns are null.
    """
    found = docs.select("doc_id", word_runs(text).alias("found")).select("doc_id", "found.*")
    order = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return found.withColumn("longest", order).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
