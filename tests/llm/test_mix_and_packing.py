"""Full sequences from short texts, and a mix decided in several rounds. All rows are made up for the tests."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from wakeline.llm import mixing
from wakeline.llm.packing import pack_pieces
from wakeline.llm.stored import stored


@pytest.mark.parametrize("lengths", [[1], [17], [9, 17, 33, 127, 129], [2048, 1, 1023]])
def test_short_pieces_fill_their_sequences(spark, lengths):
    rows = [(i, 0, lengths[i % len(lengths)]) for i in range(6000)]
    packed = pack_pieces(spark.createDataFrame(rows, "doc_id long, start long, length long")).collect()
    assert sorted(r[:3] for r in packed) == rows
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert sum(r[2] for r in rows) >= 0.95 * 2048 * len(sequences)


def test_stored_token_ids_take_little_room(spark):
    """Ids of 32 bits whose upper half is empty, as those of most vocabularies."""
    rng = random.Random(5)
    ids = [b"".join(rng.randrange(49_000).to_bytes(4, "little") for _ in range(2048)) for _ in range(100)]
    kept = stored(spark.createDataFrame([(i,) for i in ids], "ids binary").coalesce(1), "ids")
    assert sorted(bytes(r.ids) for r in kept.collect()) == sorted(ids)
    size = sum(Path(f.removeprefix("file://")).stat().st_size for f in kept.inputFiles())
    assert size < 0.7 * sum(map(len, ids))


def test_no_pieces(spark):
    assert pack_pieces(spark.createDataFrame([], "doc_id long, start long, length long")).collect() == []


def _targets(sizes, weights=(3, 1, 2), total=1.5, most=2):
    """Shares of all words by weight; what a source cannot give is shared again."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full = set()
    while True:
        rest = total * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        shared = sum(weight[s] for s in sizes if s not in full)
        got = {s: most * sizes[s] if s in full else rest * weight[s] / shared for s in sizes}
        over = {s for s in got if s not in full and got[s] > most * sizes[s]}
        if not over:
            return got
        full |= over


def test_mix_in_several_rounds_meets_targets(spark, monkeypatch):
    """Small chunks, so that their open documents meet again; one source is mostly blank."""
    monkeypatch.setattr(mixing, "CHUNK", 15)
    source = lambda i: ("a", "b", "c", None)[i % 4]
    text = lambda i: None if i % 4 == 1 and i % 40 > 1 else "word " * (1 + i * 13 % 50)
    rows = [(i, source(i), text(i)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    assert got.keys() == set(range(1200))
    sizes, taken = Counter(), Counter()
    for i, s, t in rows:
        assert got[i].size == len((t or "").split()) and got[i].taken <= 2 * got[i].size
        sizes[s] += got[i].size
        taken[s] += got[i].taken
    want = _targets(sizes)
    for i, s, _ in rows:
        assert got[i].target == pytest.approx(want[s]) and got[i].source_size == sizes[s]
    assert {s: taken[s] for s in want} == {s: pytest.approx(t, abs=2) for s, t in want.items()}


def test_partly_taken_text_keeps_its_layout(spark):
    text = "  first line\n\n\tsecond   line\nthird line ends \n"
    docs = spark.createDataFrame([(1, "b", text), (2, "a", "x " * 5), (3, None, " ")], "doc_id long, source string, text string")
    mixed = mixing.mixed_documents(docs).where(F.col("doc_id") == 1).collect()
    assert any(r.text != text for r in mixed) and all(text.startswith(r.text) for r in mixed)
