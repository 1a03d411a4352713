"""Operators on documents against brute-force versions. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.llm.exact_copies import exact_copy_groups, without_exact_copies
from wakeline.llm.languages import predict, train, with_language
from wakeline.llm.mixing import mix_sources, mixed_documents
from wakeline.llm.near_copies import near_copy_groups, without_near_copies
from wakeline.llm.packing import packed_documents
from wakeline.llm.text_rules import apply_rules, binomial_tail
from wakeline.llm.tokens import WordEncoder, tokenizer_json
from wakeline.llm.toxicity import score_texts, toxic_sentences, train as train_toxicity

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "ra", "su", "té", "wi"]


def _prose(rng, n):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


@pytest.fixture(scope="module")
def rows():
    """Null, empty, blank and very long texts, exact and near copies, repeated lines and symbols."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one two", "One  two", "a b c a b c a b c", "x # $ % & y\nsame line\nsame line\n\n", _prose(rng, 9000)]
    for _ in range(25):
        text = _prose(rng, rng.randint(60, 300)).split(" ")
        texts += [" ".join(text), "\n".join(text), " ".join(text[:-3] + ["new"]), " ".join(text[: len(text) // 2])]
    return [(i * 7 % 1009, text, "xx" if i % 3 else None, f"s{i % 4}" if i % 5 else None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # Columns whose names the operators use themselves.
    return table.withColumns({"score": F.lit("kept"), "name": F.lit(1), "place": F.lit(2), "n_chars": F.length("text")}).cache()


def _words(text):
    return [w for w in SPACE.split(text or "") if w]


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[SPACE.sub(" ", text or "")].append(i)
    want = {(i, min(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    # A key that is the same for all blocks at first: the work is repeated with other keys.
    for key in ({}, {"key": lambda block, attempt: F.struct((F.xxhash64(block) * attempt).alias("a"), F.lit(0).alias("b"))}):
        got = exact_copy_groups(docs, **key).collect()
        assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got} == want and len(got) == len(rows)
    kept = without_exact_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())


def test_near_copies(docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    least = {r: min(rows[k][0] for k in range(len(rows)) if root[k] == r) for r in root}
    want = {(rows[k][0], len(sets[k]), least[root[k]]) for k in range(len(rows))}
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in near_copy_groups(docs).collect()} == want
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(least.values())


def test_source_mix(docs, rows):
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    sizes = {i: len(_words(text)) for i, text, *_ in rows}
    assert {i: r.size for i, r in got.items()} == sizes
    assert all(r.taken <= 2 * r.size for r in got.values())
    for source in {s for *_, s in rows}:
        own = [got[i] for i, _, _, s in rows if s == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2
    assert {r.doc_id: r.taken for r in mix_sources(docs.repartition(5)).collect()} == {i: r.taken for i, r in got.items()}
    words = Counter()
    for r in mixed_documents(docs).collect():
        words[r.doc_id] += len(_words(r.text))
    assert words == Counter({i: r.taken for i, r in got.items() if r.taken})


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed_documents(docs).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        assert sum((ids for _, ids in sorted(pieces[i])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_added_tokens_in_texts():
    """Texts made up for the test that hold the tokenizer's own marks."""
    from tokenizers import Tokenizer

    definition = tokenizer_json()
    marks = ["<|endoftext|>", "<|startoftext|>"]
    texts = [f.format(m) for m in [*marks, *map(str.upper, marks)] for f in ("{}", "one {} two", "One{}two, Three", "a.{}{{b\nc", "{0}{0}", "x")]
    data = [t.encode() for t in texts]
    ids, ends = WordEncoder(definition).encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    want = [Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids + [1] for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == want


def test_text_rules(spark, docs, rows):
    got = {r.doc_id: r for r in apply_rules(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()}
    for i, text, *_ in rows:
        words, text = _words(text), text or ""
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if _words(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and r.kept != r.base_failed


def test_cutoffs_reject_bad_texts_only(spark):
    rng = random.Random(1)
    table = [(i, "en", _prose(rng, 60) if i % 5 else " ".join(f"{w}###" for w in _prose(rng, 60).split())) for i in range(6000)]
    docs = spark.createDataFrame(table, "doc_id long, lang string, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 > 0).cast("int").alias("quality"))
    kept = Counter((r.doc_id % 5 > 0, r.kept) for r in apply_rules(docs, labels).collect())
    assert kept[False, True] == 0 and kept[True, False] <= 0.02 * 4800


def test_cutoffs_are_found_with_few_labels(spark):
    """Two kinds of bad texts, made up for the test, in a language with 300 good labels and in texts without one."""
    rng = random.Random(2)
    bad = [lambda text: text.replace(" ", "### "), lambda text: " ".join(w * 6 for w in text.split())]
    texts = [(i, "de" if i % 2 else None, _prose(rng, 60)) for i in range(660)]
    docs = spark.createDataFrame([(i, lang, bad[i // 22 % 2](t) if i % 22 < 2 else t) for i, lang, t in texts], "doc_id long, lang string, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 22 > 1).cast("int").alias("quality"))
    kept = Counter((r.doc_id % 22 > 1, r.kept) for r in apply_rules(docs, labels).collect())
    assert kept[False, True] == 0 and kept[True, False] <= 0.02 * 600


def test_binomial_tail(spark):
    from math import comb

    cases = [(0, 10, 0.1), (3, 200, 0.05), (7, 200, 0.05), (0, 5000, 0.004), (12, 5000, 0.004)]
    table = spark.createDataFrame(cases, "k long, n long, p double")
    for r in table.withColumn("got", binomial_tail(F.col("k"), F.col("n"), F.col("p"))).collect():
        exact = sum(comb(r.n, i) * r.p**i * (1 - r.p) ** (r.n - i) for i in range(r.k + 1))
        assert exact * (1 - 1e-9) <= r.got <= exact * 1.02


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    read = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("documents", "labels")}
    return read["documents"].cache(), read["labels"]


def test_languages_of_held_out_texts(corpus):
    docs, _ = corpus
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    told = predict(docs.where(part == 2).select("lang", "text"), train(docs.where(part != 2))).where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in told) >= 0.95 * len(told)


def test_language_stage_drops_texts_without_letters(spark):
    table = spark.createDataFrame([(1, "ab cd", "en"), (2, "12 34", "en"), (3, None, "en"), (4, "ab", None)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, with_language(table).collect())) == [(1, "ab cd", "en"), (4, "ab", "en")]
    assert with_language(table.where("false")).count() == 0


def test_toxic_sentences_are_learned_from_text_labels(spark):
    rng = random.Random(3)
    texts = [(i, _prose(rng, 40) + (" you zark fool." if i % 4 == 0 else "") + " " + _prose(rng, 40), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    learned = table.where("doc_id < 300")
    model = train_toxicity(learned, learned.select("doc_id", "toxic"))
    scored = score_texts(table.where("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored)
    found = toxic_sentences(table.where("doc_id >= 300"), model).collect()
    assert {r.doc_id for r in found} == set(range(300, 400, 4)) and all("zark" in r.sentence for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "?")], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in score_texts(odd, model).collect())
    assert train_toxicity(table, table.select("doc_id", F.lit(0).alias("toxic"))) is None


def test_toxicity_is_learned_from_long_texts_too(spark, monkeypatch):
    """Made-up texts that are all long, also where the sample has no room for most of them."""
    rng = random.Random(8)
    texts = [(i, _prose(rng, 5000) + (" you zark fool. " if i % 4 == 0 else " ") + _prose(rng, 40), int(i % 4 == 0)) for i in range(160)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    assert min(len(t) for _, t, _ in texts) > 20_000
    model = train_toxicity(table, table.select("doc_id", "toxic"))
    short = spark.createDataFrame([(1, "ba do. you zark fool. lu me."), (2, "ba do. lu me.")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(short, model).collect()}
    assert scores[1] > 0.5 > scores[2]
    monkeypatch.setattr("wakeline.llm.toxicity.LEARNED_CHARS", 10)
    assert train_toxicity(table, table.select("doc_id", "toxic")) is not None
