"""Quality rules whose cutoffs are chosen so that few good documents are rejected.

Each rule rejects texts with too much of something. For each language the cutoffs
of all rules are lowered together along one path, from mild to strict. An exact
binomial test on labelled documents shows how far along it at most a stated share
of good documents goes. Stricter sets of cutoffs reject all that milder ones do, and
the path is laid out without the documents it is tested on, so the whole share
serves all rules at once and only the error probability is divided, among languages.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log, pi

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.stored import stored

SPACES = r"[\x20\x09-\x0D]+"
#: Good documents of a language that the rules together may reject, and the chance of an error in that.
FALSE_REJECTIONS = 0.02
ERROR = 0.05
LEVELS = 50
#: One in so many good documents helps to lay out the path instead of testing it.
GUIDES = 10
#: Terms of a binomial tail that are added up one by one; the rest is bounded from above.
TERMS = 1000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words in those 3-word windows that occur twice or more."""

    def covered(places: Column) -> Column:
        widths = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
        return F.aggregate(widths, F.lit(0), lambda a, b: a + b)

    def repeated(windows: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(x["hash"] == F.get(windows, k - 1)["hash"], F.lit(False)) | F.coalesce(
                x["hash"] == F.get(windows, k + 1)["hash"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(windows, same), lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        once = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(once, 0).otherwise(_let(_let(windows, repeated), covered))

    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return _let(F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), count)


def text_measures(text: Column) -> Column:
    """What the rules look at, as a struct; null counts as an empty text.

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``), n_lines
    (lines with a word), n_dup_lines (those equal to an earlier line),
    n_repeat_words and n_capitals (A-Z).
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def measures(words: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeat_words(words),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
        }
        return F.struct(*[v.cast("long").alias(k) for k, v in values.items()])

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(F.array_remove(F.split(text, SPACES), ""), measures)


def rule_levels() -> dict[str, Column]:
    """Each rule's level, 0 to ``LEVELS``, from the measures of a text."""

    def level(part: str, whole: str, steps: float) -> Column:
        share = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        return F.least(F.floor(share * steps), F.lit(LEVELS)).cast("int")

    return {
        "symbols": level("n_symbols", "word_chars", 100),
        "repeated_lines": level("n_dup_lines", "n_lines", 50),
        "repeated_words": level("n_repeat_words", "n_words", 50),
        "capitals": level("n_capitals", "word_chars", 50),
        "long_words": level("word_chars", "n_words", 2),
    }


def _log_factorial(x: Column) -> Column:
    """By Stirling's series, after a shift that makes it exact to ten digits."""
    y = x + 9
    series = (y - 0.5) * F.log(y) - y + 0.5 * log(2 * pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - sum((F.log(x + j) for j in range(2, 9)), F.log(x + 1))


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """P(X <= k) for n draws with chance p, never understated; 1 from the mean upwards."""
    k, n = k.cast("double"), n.cast("double")
    highest = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(p) + (n - k) * F.log(1 - p)

    def shrink(i: Column) -> Column:
        """Term i - 1 over term i."""
        return i / (n - i + 1) * (1 - p) / p

    def add(state: Column, j: Column) -> Column:
        term = state["term"] * shrink(k - j)
        return F.struct((state["sum"] + state["term"]).alias("sum"), term.alias("term"))

    start = F.struct(F.lit(0.0).alias("sum"), F.exp(highest).alias("term"))
    added = F.aggregate(F.sequence(F.lit(0), F.least(k, F.lit(TERMS)).cast("int")), start, add)
    rest = added["term"] / (1 - shrink(k))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(added["sum"] + rest)


def _path(profiles: DataFrame) -> DataFrame:
    """(stratum, path): when each cutoff comes into force, as structs of rule, level and step.

    A cutoff comes early if it catches a large share of the bad documents and a small
    one of the guides, and a little earlier the milder it is.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("level")) for name in rule_levels()]))
    counts = profiles.select("stratum", "guides", "bad", levels.alias("at")).groupBy("stratum", "at.rule", "at.level")
    rule = Window.partitionBy("stratum", "rule")

    def share(part: str) -> Column:
        return F.sum(part).over(rule.orderBy(F.desc("level"))) / F.greatest(F.sum(part).over(rule), F.lit(1))

    shares = counts.agg(F.sum("guides").alias("guides"), F.sum("bad").alias("bad"))
    shares = shares.select("stratum", "rule", "level", share("guides").alias("guides"), share("bad").alias("caught"))
    step = F.col("guides") / F.col("caught") + (LEVELS - F.col("level")) / 1000
    useful = shares.where("level > 0 and caught > 0").select("stratum", F.struct("rule", "level", step.alias("step")).alias("cutoff"))
    return useful.groupBy("stratum").agg(F.collect_list("cutoff").alias("path"))


def proven_cutoffs(measured: DataFrame, labels: DataFrame, allowed: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """(stratum, rule, cutoff): levels from which texts of a stratum are rejected.

    ``measured`` has doc_id, stratum and the columns of ``text_measures``, ``labels``
    has doc_id and quality (1 good, 0 bad). Of the steps of the path that keep the
    promise, the one that rejects most bad documents is taken, the mildest such. A rule
    without a useful level has no row. Guides are unlabelled documents and a part of
    the good ones.
    """
    rules = rule_levels()
    held = labels.where("quality is not null").select(F.col("doc_id").alias("_id"), F.col("quality").alias("_quality"))
    good = F.col("_quality") == 1
    guide = F.col("_quality").isNull() | (good & (F.pmod(F.xxhash64("doc_id"), F.lit(GUIDES)) == 0))
    # The stratum is held in a struct, so that null meets null in the joins.
    profiles = (
        measured.join(held, F.col("doc_id") == F.col("_id"), "left")
        .groupBy(F.struct("stratum").alias("stratum"), *[level.alias(name) for name, level in rules.items()])
        .agg(F.count_if(guide).alias("guides"), F.count_if(good & ~guide).alias("good"), F.count_if(F.col("_quality") == 0).alias("bad"))
    )
    profiles = stored(profiles, "rule-levels")
    tests = max(1, profiles.where("good > 0").select("stratum").distinct().count())
    paths = stored(_path(profiles), "rule-paths")

    def reached(cutoff: Column) -> Column:
        """Whether a document has the cutoff's level on its rule."""
        return F.create_map(*[x for name in rules for x in (F.lit(name), F.col(name))])[cutoff["rule"]] >= cutoff["level"]

    # The step at which a document goes is the first at which one of its levels is cut.
    goes = F.array_min(F.transform(F.filter("path", reached), lambda cutoff: cutoff["step"]))
    steps = profiles.where("good + bad > 0").join(paths, "stratum").groupBy("stratum", goes.alias("step"))
    steps = steps.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    upto = Window.partitionBy("stratum").orderBy(F.asc_nulls_last("step"))
    summed = steps.select(
        "stratum", "step", F.sum("good").over(Window.partitionBy("stratum")).alias("all_good"),
        F.sum("good").over(upto).alias("lost"), F.sum("bad").over(upto).alias("caught"),
    )
    chance = binomial_tail(F.col("lost"), F.col("all_good"), F.lit(allowed))
    proven = summed.where((F.col("all_good") > 0) & (F.col("caught") > 0) & F.col("step").isNotNull() & (chance <= error / tests))
    last = proven.groupBy("stratum").agg(F.max_by("step", F.struct("caught", -F.col("step"))).alias("last"))
    cutoffs = paths.join(last, "stratum").select("stratum", "last", F.explode("path").alias("at")).where("at.step <= last")
    return cutoffs.groupBy("stratum.stratum", "at.rule").agg(F.min("at.level").alias("cutoff"))


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (doc_id, lang, text), with cutoffs for each language.

    Returns doc_id, the columns of ``text_measures``, base_failed (under 50 words, or
    over half of them in repeated windows), rejected_by (rules above their cutoff)
    and kept. A language without labelled documents has no cutoffs; null is a
    language of its own.
    """
    measured = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string").alias("stratum"), text_measures(F.col("text")).alias("m"))
    measured = stored(measured.select("doc_id", "stratum", "m.*"), "text-measures")
    cutoffs = proven_cutoffs(measured, labels).groupBy(F.col("stratum").alias("_of"))
    cutoffs = cutoffs.agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    over = [F.when(level >= F.col("_cutoffs")[name], name) for name, level in rule_levels().items()]
    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_of")), "left").withColumn("base_failed", failed)
    judged = judged.withColumn("rejected_by", F.array_compact(F.array(*over)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0)).drop("stratum", "_of", "_cutoffs")


def text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for each row of ``documents``, with cutoffs proven on ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    judged = apply_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "rejected_by")
