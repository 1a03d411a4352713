"""Chat windows and URL rules. All chat turns and URLs are made up for the tests."""

import fnmatch
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wakeline.llm.chat import END, TURN, escape, format_chats, read_back, token_estimate, unescape
from wakeline.llm.glob_automaton import GlobAutomaton
from wakeline.llm.url_rules import judge_urls
from wakeline.llm.word_hashing import slices


def test_control_strings_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", TURN + END, r"<\|eot_id|> \\ [\\INST]", "<<SYS>> <s> <", "", "a\nb"]
    table = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("safe", escape(F.col("text")))
    for r in table.withColumn("back", unescape(F.col("safe"))).collect():
        assert r.back == r.text and END not in r.safe and "[INST]" not in r.safe and "</s>" not in r.safe


def test_windows_keep_budget_system_turn_and_loss(spark):
    rng = random.Random(2)
    turns = [(c, 0, "system", f"rules {c}") for c in range(3)]
    turns += [(c, t, ("user", "assistant")[t % 2], f"turn {t} " + "word " * rng.randint(1, 150)) for c in range(4) for t in range(1, 300 * (c == 1) + 9)]
    turns += [(None, 0, None, None), (9, None, "assistant", "late"), (9, 1, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_chats(table, budget=1024)
    for r in windows.withColumn("tokens", token_estimate(F.regexp_replace("text", r"<\|\w+\|>", ""))).where("conv_id = 1").collect():
        assert r.tokens <= 1024 and "rules 1" in r.text
        assert all(r.text[s.start :].startswith("turn") for s in r.loss)
    for r in read_back(windows).collect():
        own = [x for x in turns if x[0] == r.conv_id]
        assert r.n_turns == len(own) and r.loss_chars == sum(len(x[3] or "") for x in own if x[2] == "assistant")


def test_globs_match_like_fnmatch():
    rng = random.Random(4)
    patterns = ["".join(rng.choices(["a", "b", ".", "**"], k=rng.randint(1, 20))) for _ in range(60)]
    texts = ["".join(rng.choices("ab.", k=rng.randint(0, 12))) for _ in range(300)]
    _, data, bounds = next(slices(pa.array(texts)))
    want = [[fnmatch.fnmatchcase(t, p) for p in patterns] for t in texts]
    assert (GlobAutomaton(patterns).match(data, bounds) == np.array(want)).all()


def test_url_rules(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        "http://A.Example.COM/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.net/x/a.com/": ("notexample.net", "/x/a.com/", None, "allow"),
        "https://casino-win.example.org#/": ("casino-win.example.org", "", None, "block"),
        "http://x.net/fr/": ("x.net", "/fr/", "net/fr/", "block"),
        "http://com": ("com", "", None, "allow"),
    }
    table = spark.createDataFrame([(u, "own") for u in cases], "url string, rule string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(table.coalesce(1)).collect()]
    assert got == list(cases.values())
