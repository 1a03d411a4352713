"""URL filters: domain rules and glob patterns, all matched in one pass over each URL."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.glob_automaton import GlobAutomaton
from wakeline.llm.word_hashing import slices

#: (host and path, verdict): a rule fits its host with all subdomains, and paths that start with its own.
DOMAIN_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Patterns of host and path that are blocked where no domain rule fits.
BLOCKED_GLOBS = ("*casino*/**", "*-bets.*/**", "*pills.*/**", "*porn*/**", "*casino*", "*-bets.*", "*pills.*", "*porn*")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = DOMAIN_RULES, blocked: Sequence[str] = BLOCKED_GLOBS
) -> DataFrame:
    """Replaces ``url`` in ``pages`` by host, path, rule and verdict; other columns stay.

    The longest domain rule that fits decides. Where none fits, rule is null and the
    URL is blocked if a glob of ``blocked`` matches its host and path, else allowed;
    a null URL, or one without ``://``, is allowed.
    """
    ranked = sorted(rules, key=lambda r: -len(r[0]))
    others = [c for c in pages.columns if c not in ("url", "host", "path", "rule", "verdict")]
    globs = [g for rule, _ in ranked for g in (f"{rule}**", f"*.{rule}**")]
    names = pa.array([rule for rule, _ in ranked] + [None], pa.string())
    verdicts = pa.array([verdict for _, verdict in ranked] + ["allow", "block"], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton([*globs, *blocked])
        for batch in batches:
            for row, data, bounds in slices(batch.column(0)):
                found = automaton.match(data, bounds)
                fits = np.pad(found[:, : len(globs)].reshape(len(found), -1, 2).any(2), ((0, 0), (0, 1)), constant_values=True)
                which = fits.argmax(1)
                verdict = which + (which == len(ranked)) * found[:, len(globs) :].any(1)
                kept = batch.slice(row, len(found)).select(range(1, batch.num_columns))
                columns = [*kept.columns, names.take(pa.array(which)), verdicts.take(pa.array(verdict))]
                yield pa.RecordBatch.from_arrays(columns, [*kept.schema.names, "rule", "verdict"])

    host, path = host_and_path(F.col("url"))
    split = pages.select(*others, host.alias("host"), path.alias("path"))
    schema = split.select("*", F.lit("").alias("rule"), F.lit("").alias("verdict")).schema
    for field in schema:
        field.nullable = True
    return split.select(F.concat(split["host"], split["path"]), "*").mapInArrow(judge, schema)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the URL of each row of ``pages``."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
