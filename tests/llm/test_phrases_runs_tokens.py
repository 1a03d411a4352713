"""Phrases, repeated runs and token ids against plain versions of each."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.llm.byte_pairs import decoded, tokenized
from wakeline.llm.phrase_sort import counts_by_depth
from wakeline.llm.phrases import collocations
from wakeline.llm.tokens import tokenizer_json
from wakeline.llm.word_runs import run_digests, word_runs

SCHEMA = "doc_id long, text string, lang string, words int, f string, route string"


def _docs(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, lang, 1, "x", "y") for i, (text, lang) in enumerate(rows)], SCHEMA)


def _plain_phrases(rows, least, top):
    found = []
    for lang in {lang or "und" for _, lang in rows}:
        f, n = Counter(), 0
        for text, own in rows:
            folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split("[.,;:!?\n-\r]", folded) if (own or "und") == lang else []:
                words = [w for w in re.split("[ \t]+", piece) if w]
                n += len(words)
                f.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        many = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        covered = {p[i:j] for p, a in many.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        rows_here = []
        for p, a in many.items():
            if p not in covered:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows_here.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(rows_here)[:top], 1)]
    return sorted(found)


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(3)
    words = ["The", "the", "of", "été", "x", "sea,", "ship", "in port.", "a\tb", "\x1cq", "long" * 50]
    rows = [(" ".join(rng.choice(words[: rng.randint(1, 11)]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(150)]
    rows += [(None, "en"), ("", "de"), (" \n", None), ("one common passage of many texts", "en")] * 20
    for least, top in ((3, 40), (12, 2000)):
        got = sorted(map(tuple, collocations(_docs(spark, rows), least, top).collect()))
        assert got == _plain_phrases(rows, least, top)


def test_no_phrases_without_words(spark):
    assert collocations(_docs(spark, [])).count() == 0
    assert collocations(_docs(spark, [(None, None), ("", "en")])).count() == 0


def test_sorted_windows_are_counted_beyond_one_small_part():
    rng = np.random.default_rng(5)
    columns = np.minimum(rng.geometric(0.2, (4, 200_000)), 12).astype(np.int32) - 1
    weight = rng.integers(1, 4, columns.shape[1])
    plain = Counter()
    for key, n in zip(zip(*columns.tolist()), weight.tolist()):
        for depth in range(1, 5):
            plain[key[:depth]] += n
    got = {}
    for found, total in counts_by_depth(columns, weight, 500, [1, 2, 3, 4]):
        got |= dict(zip(map(tuple, found.T.tolist()), total.tolist()))
    assert got == {key: n for key, n in plain.items() if n >= 500}


def _plain_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_of_every_period(spark):
    rng = random.Random(8)
    texts = [None, "", " \t", "a", "a " * 5000, "a b  " * 11, "\n".join("one two three" for _ in range(6))]
    for _ in range(300):
        words = []
        while len(words) < rng.randint(1, 90):
            part = [rng.choice("abcd") for _ in range(rng.randint(1, 14))]
            words += part * rng.randint(1, 4) + words[: rng.randint(0, 9)]
        texts.append(rng.choice([" ", "\n", "\x0b "]).join(words))
    docs = _docs(spark, [(text, "en") for text in texts])
    for row in docs.select("text", word_runs(F.col("text")).alias("found")).select("text", "found.*").collect():
        words = (row["text"] or "").split()
        want = _plain_runs(words)
        assert [tuple(run) for run in row["runs"]] == want
        repeated = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_longest_run_and_its_ties(spark):
    tied = " ".join(["a"] * 12 + ["x", "y"] + ["b"] * 12)
    rows = run_digests(_docs(spark, [(tied, None), ("no run", None), (None, None)]), F.col("text")).orderBy("doc_id").collect()
    assert rows[0][1:6] == (2, 0, 12, 1, 12000)
    assert rows[1][1:6] == rows[2][1:6] == (0, None, None, None, None)
    assert run_digests(_docs(spark, []), F.col("text")).count() == 0


def test_ids_and_texts_equal_those_of_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    definition = tokenizer_json()
    whole = tokenizers.Tokenizer.from_str(definition)
    rng = random.Random(6)
    odd = ["<|endoftext|>", "<|ENDOFTEXT|>", "x<|startoftext|>y", "ΑΣ", "İ", "\x1c", "\xa0", "é", "don't", "'LL", "中文", "😀", "͸", "\n", "  ", "12½"]
    texts = [None, "", " ", "word " * 3000, "a" * 20_000]
    for _ in range(1500):
        texts.append("".join(rng.choice(odd) if rng.random() < 0.4 else chr(rng.choice([rng.randint(32, 126), rng.randint(160, 0xD7FF)])) for _ in range(rng.randint(1, 12))))
    docs = _docs(spark, [(text, "en") for text in texts + texts[:9]])
    coded = tokenized(docs, definition)
    for row in coded.withColumn("back", decoded(F.col("ids"), definition)).join(docs, "doc_id").collect():
        ids = whole.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["back"] == row["decoded"] == whole.decode(ids, skip_special_tokens=False)
    assert tokenized(_docs(spark, []), definition).count() == 0
