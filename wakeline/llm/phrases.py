"""Frequent phrases that stand out: words that occur together more than apart.

Texts are put in lower case (A to Z), cut into pieces at ``.,;:!?`` and line breaks, and
the pieces into words at spaces and tabs. Everything is counted for each language; a
null language counts as ``und``. Null and empty texts have no words, repeated rows count
each time, an empty table has no phrases, and other columns are not read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.phrase_sort import DEPTH, coded_words, counts_by_depth, quicksort, windows
from wakeline.llm.stored import stored
from wakeline.llm.word_hashing import hash_words, mix, slices

#: Text that a task takes at once, and that one route holds on average.
BLOCK_BYTES = 5_000_000
ROUTE_BYTES = 10_000_000
LEAST = 30
#: A longer phrase takes the place of a part of it if it makes up this share of the part's occurrences.
COVERED_PERCENT = 80
TOP = 2000
ROUTED = pa.schema([("route", pa.int32()), ("lang", pa.string()), ("words", pa.binary()), ("windows", pa.binary())])
COUNTED = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("f", pa.int64())])


def _packed(arrays: dict[str, np.ndarray | pa.Array]) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_pydict(arrays)
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _combined(columns: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different window once, with the sum of its weights."""
    order = quicksort(columns, weight)
    columns, weight = columns[:, order], weight[order]
    new = np.ones(len(order), bool)
    new[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
    starts = np.flatnonzero(new)
    return columns[:, starts], np.add.reduceat(weight, starts) if len(starts) else weight


def _routed(lang: str, data: np.ndarray, bounds: np.ndarray, routes: int) -> Iterator[tuple[int, str, bytes, bytes]]:
    """Windows of some texts, counted and packed for each route.

    Single words are routed by themselves, pairs by both words, and longer windows by
    their first three, so that neither a frequent word nor a frequent pair gathers what
    follows it in one place.
    """
    words = coded_words(data, bounds)
    if not len(words.code):
        return
    names = words.names.cast(pa.large_binary())
    ends = np.frombuffer(names.buffers()[1], np.int64)[: len(names) + 1]
    mark = hash_words(np.frombuffer(names.buffers()[2], np.uint8)[: ends[-1]], ends, fold=False).hashes
    full, weight = _combined(windows(words), np.ones(len(words.code), np.int64))
    parts = []
    for depth in (1, 2, 3):
        columns = full if depth == 3 else full[:depth]
        there = columns[min(depth, 3) - 1] >= 0
        columns, counted = (full[:, there], weight[there]) if depth == 3 else _combined(columns[:, there], weight[there])
        route = np.zeros(columns.shape[1], np.uint64)
        for column in columns[:depth]:
            route = mix(route + mark[column])
        padded = np.full((DEPTH, columns.shape[1]), -1, np.int32)
        padded[: len(columns)] = columns
        parts.append((padded, counted, np.full(len(counted), depth, np.int8), (route % np.uint64(routes)).astype(np.int32)))
    columns, counted, kind, route = (np.concatenate(x, axis=-1) for x in zip(*parts))
    order = np.argsort(route, kind="stable")
    edges = np.flatnonzero(np.diff(route[order], prepend=-1, append=-1))
    used = np.zeros(len(names) + 1, bool)
    for a, b in zip(edges[:-1], edges[1:]):
        rows = order[a:b]
        some = columns[:, rows]
        used[:] = False
        used[some] = True  # -1 marks the last place, which names nothing
        used[-1] = False
        place = np.cumsum(used, dtype=np.int32) - 1
        place[-1] = -1
        table = {f"w{d}": place[some[d]] for d in range(DEPTH)} | {"n": counted[rows], "kind": kind[rows]}
        yield int(route[rows[0]]), lang, _packed({"word": names.take(pa.array(np.flatnonzero(used)))}), _packed(table)


def _frequent(lang: str, blocks: list[tuple[pa.Table, pa.Table]], least: int) -> Iterator[pa.RecordBatch]:
    """Phrases of one route and language with at least ``least`` occurrences, and its number of words."""
    words = pa.chunked_array([chunk for names, _ in blocks for chunk in names["word"].chunks], pa.large_binary())
    named = words.combine_chunks().dictionary_encode()
    place = named.indices.to_numpy()  # 32 bits, as all columns of places
    before = np.cumsum([0] + [len(names) for names, _ in blocks])
    columns = np.concatenate(
        [
            np.stack([np.where(w < 0, np.int32(-1), place[w + start]) for w in (table[f"w{d}"].to_numpy() for d in range(DEPTH))])
            for (_, table), start in zip(blocks, before)
        ],
        axis=1,
    )
    weight, kind = (np.concatenate([table[c].to_numpy() for _, table in blocks]) for c in ("n", "kind"))
    names = named.dictionary.cast(pa.large_string())
    total = int(weight[kind == 1].sum())
    yield pa.RecordBatch.from_pylist([{"lang": lang, "words": [], "f": total}], COUNTED)
    for group, depths in ((1, [1]), (2, [2]), (3, [3, 4])):
        some = kind == group
        for found, counts in counts_by_depth(columns[: max(depths), some], weight[some], least, depths):
            flat = names.take(pa.array(found.T.ravel()))
            offsets = pa.array(np.arange(found.shape[1] + 1) * len(found), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, flat.cast(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(counts)), lists, pa.array(counts)], schema=COUNTED)


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """All phrases of one to four words with at least ``least`` occurrences: lang, words, f.

    Rows without words hold a part of their language's number of words. Texts are cut
    into word windows where they are read; windows meet by their leading words and are
    sorted there by a multikey quicksort that abandons what is too rare.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    routes = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // ROUTE_BYTES + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        room = BLOCK_BYTES

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                starts = np.cumsum([0] + [len(data) for data, _ in parts])
                bounds = np.concatenate([b[:-1] + s for (_, b), s in zip(parts, starts)] + [starts[-1:]])
                for row in _routed(lang, np.concatenate([data for data, _ in parts]), bounds, routes):
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, ROUTED.types)], schema=ROUTED)
            held.clear()

        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                for _, data, bounds in slices(own.column("text")):
                    held[lang].append((data.copy(), bounds.copy()))  # else they keep the whole batch
                    room -= len(data)
                    if room < 0:
                        yield from flush()
                        room = BLOCK_BYTES
        yield from flush()

    def count(route: pa.Table) -> pa.Table:
        blocks = defaultdict(list)
        for row in route.select(["lang", "words", "windows"]).to_pylist():
            blocks[row["lang"]].append((_unpacked(row["words"]), _unpacked(row["windows"])))
        return pa.Table.from_batches(chain.from_iterable(_frequent(lang, own, least) for lang, own in blocks.items()), COUNTED)

    routed = texts.mapInArrow(cut, "route int, lang string, words binary, windows binary")
    return routed.groupBy("route").applyInArrow(count, "lang string, words array<string>, f long")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words for each language, best first.

    A phrase of a occurrences is cut in two at each place; with l and r occurrences of
    the parts, its score there is floor(2,000,000 a / (l + r)), and the lowest place
    counts. Phrases that mostly occur inside a longer one are left out. Returns lang,
    rank, phrase, a, l, r, n (words of the language) and score. Sums and products are
    taken as decimals of 38 digits.
    """
    counts = stored(phrase_counts(docs, least), "phrases")
    totals = counts.where(F.size("words") == 0).groupBy("lang").agg(F.sum("f").alias("n"))
    phrases = counts.where(F.size("words") > 0)
    wide = lambda c: F.col(c).cast("decimal(25,0)")

    cuts = phrases.where(F.size("words") > 1).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "words", F.col("f").alias("a"), "k", F.expr("slice(words, 1, k)").alias("left"), F.expr("slice(words, k + 1, 4)").alias("right"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("words").alias(part), F.col("f").alias(name)), ["lang", part])
    cuts = cuts.withColumn("both", wide("l") + wide("r")).withColumn("score", F.expr("(2000000 * cast(a as decimal(25,0))) div both"))
    lowest = cuts.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "words", "cut.*")

    parts = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))"
    )
    inside = phrases.where(F.size("words") > 2).select("lang", F.explode(parts).alias("words"), "f")
    longest = inside.groupBy("lang", "words").agg(F.max("f").alias("longer"))
    kept = lowest.join(longest, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * wide("longer") < COVERED_PERCENT * wide("a"))
    )

    phrase = F.array_join("words", " ").alias("phrase")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", phrase, "a", "l", "r", "score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long")
    )


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that stand out most in each language of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
