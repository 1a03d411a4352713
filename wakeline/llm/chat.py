"""Chat formatting: conversations as windows of marked turns with a loss mask.

A conversation that exceeds the token budget is cut between turns. Sums of turn
tokens decide where: a window takes new turns as long as they fit beside the
system turn, which every window repeats, and a little history. Only assistant
texts are learned from, each in the one window where it is new.

Turn markers that occur inside texts get a backslash, one more if they already
have some, so that texts never end a turn and can be read back as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.stored import in_order, stored

TURN, BODY, END = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
#: Control strings of this template and of other common ones, after their first character.
CONTROL = r"(/?(?:\|\w+\|>|s>|INST\]|<SYS>>|</SYS>>))"
BUDGET = 2048
HISTORY = 512
HISTORY_TURNS = 4
#: Turns of a conversation that are cut into windows together.
BLOCK = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def token_estimate(text: Column) -> Column:
    """About the tokens of a text: pieces of up to five letters or three digits, other signs one by one."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,5}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def _spans(turns: DataFrame, budget: int) -> DataFrame:
    """(conv_id, window, at, repeated): which turns each window has, by their place in the conversation.

    A window is named by the place of its first new turn.
    """
    first = turns.where("at = 0 and role = 'system'").select(F.col("conv_id").alias("_conv"), F.col("tokens").alias("system"))
    sized = turns.select("conv_id", "at", "tokens").join(first, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    turn = F.struct("at", "tokens")
    # The last turns of a block are also given to the next one, as history for its first window.
    ends = (F.col("at") % BLOCK >= BLOCK - HISTORY_TURNS).cast("int")
    blocks = F.explode(F.sequence(F.floor(F.col("at") / BLOCK), F.floor(F.col("at") / BLOCK) + ends))
    gathered = (
        sized.select("conv_id", F.coalesce("system", F.lit(0)).alias("system"), turn.alias("turn"), blocks.alias("block"))
        .groupBy("conv_id", "system", "block")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )

    def fill(state: Column, turn: Column) -> Column:
        """``sum`` runs over the turns seen, ``base`` is its value where the open window began."""
        total = state["sum"] + turn["tokens"]
        is_new = turn["at"] >= F.col("block") * BLOCK
        opens = is_new & ((F.size(state["starts"]) == 0) | (total - state["base"] > F.col("room")))
        return F.struct(
            total.alias("sum"),
            F.when(opens, state["sum"]).otherwise(state["base"]).alias("base"),
            F.when(opens, F.concat(state["starts"], F.array(turn["at"]))).otherwise(state["starts"]).alias("starts"),
        )

    empty = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("base"), F.array().cast("array<long>").alias("starts"))
    room = F.greatest(F.lit(budget - HISTORY) - F.col("system"), F.lit(1))
    windows = gathered.withColumn("room", room).withColumn("starts", F.aggregate("turns", empty, fill)["starts"])
    windows = windows.select("conv_id", "block", "turns", "starts", F.posexplode("starts").alias("k", "window"))
    end = F.coalesce(F.get("starts", F.col("k") + 1), (F.col("block") + 1) * BLOCK)
    new = F.filter("turns", lambda t: (t["at"] >= F.col("window")) & (t["at"] < F.col("_end")))
    before = F.filter("turns", lambda t: (t["at"] < F.col("window")) & (t["at"] >= F.col("window") - HISTORY_TURNS) & (t["at"] > 0))
    windows = windows.withColumn("_end", end).select("conv_id", "window", new.alias("new"), before.alias("before"))

    def recent(turn: Column, k: Column) -> Column:
        later = F.slice("before", k + 1, F.lit(HISTORY_TURNS))
        return F.aggregate(later, F.lit(0).cast("long"), lambda s, t: s + t["tokens"]) <= HISTORY

    history = F.transform(F.filter("before", recent), lambda t: F.struct(t["at"].alias("at"), F.lit(True).alias("repeated")))
    new = F.transform("new", lambda t: F.struct(t["at"].alias("at"), F.lit(False).alias("repeated")))
    opening = F.when(F.col("window") > 0, F.array(F.struct(F.lit(0).cast("long").alias("at"), F.lit(True).alias("repeated"))))
    taken = F.explode(F.concat(F.coalesce(opening, F.array().cast("array<struct<at:bigint,repeated:boolean>>")), history, new))
    return windows.select("conv_id", "window", taken.alias("t")).select("conv_id", "window", "t.*")


def format_chats(turns: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Windows of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, window (place of its first new turn), n_repeated (turns at its
    beginning that earlier windows have), text and loss: start and length, in
    characters of ``text``, of each assistant text to learn from. Windows stay within
    ``budget`` estimated tokens unless a single turn exceeds it; turns are never cut.
    Null roles and texts are empty. Turns with the same number follow each other by
    role and text.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    rows = in_order(rows, F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text"))
    firsts = rows.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("place").alias("_first"))
    rows = rows.join(firsts, F.col("conv_id").eqNullSafe(F.col("_conv")))
    tokens = token_estimate(F.col("text")) + token_estimate(F.col("role")) + 3
    rows = stored(rows.select("conv_id", (F.col("place") - F.col("_first")).alias("at"), "role", "text", tokens.cast("long").alias("tokens")), "turns")
    spans = _spans(rows, budget).select(F.col("conv_id").alias("_conv"), F.col("at").alias("_at"), "window", "repeated")
    # Only a system turn is carried into every window; other first turns are history like any.
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("at") == F.col("_at"))
    near = (F.col("at") > 0) | (F.col("role") == "system") | ~F.col("repeated")
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))
    pieces = rows.join(spans, same).where(near).select(
        "conv_id", "window", "at", "repeated", (~F.col("repeated") & (F.col("role") == "assistant")).alias("learned"),
        F.length(head).alias("head"), F.concat(head, escape(F.col("text")), F.lit(END)).alias("piece"),
    )
    earlier = Window.partitionBy("conv_id", "window").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)) + F.col("head"))
    length = F.length("piece") - F.col("head") - len(END)
    span = F.when(F.col("learned"), F.struct(F.col("start").cast("int").alias("start"), length.cast("int").alias("length")))
    windows = placed.withColumn("span", span).groupBy("conv_id", "window").agg(
        F.count_if("repeated").alias("n_repeated"),
        F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list("span")).alias("loss"),
    )
    return windows.select("conv_id", "window", "n_repeated", F.array_join("pieces.piece", "").alias("text"), "loss")


def read_back(windows: DataFrame) -> DataFrame:
    """One row per conversation, recovered from the output of ``format_chats`` alone.

    Returns conv_id, n_turns, turns_sha256 (of role, new line, text, new line for
    each turn), loss_chars and loss_sha256 of all text under the loss mask, and
    formatted_chars, repeated turns included.
    """
    pieces = F.slice(F.split("text", r"<\|eot_id\|>"), F.col("n_repeated").cast("int") + 1, F.size(F.split("text", r"<\|eot_id\|>")))
    turns = F.transform(F.filter(pieces, lambda p: p != ""), lambda p: F.split(F.substring(p, len(TURN) + 1, 2**30), r"<\|end_header_id\|>\n\n"))
    plain = F.transform(turns, lambda t: F.concat(unescape(t[0]), F.lit("\n"), unescape(t[1]), F.lit("\n")))
    loss = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    parts = windows.select(
        "conv_id", "window", F.size(turns).alias("n"), F.array_join(plain, "").alias("plain"), F.array_join(loss, "").alias("loss"), F.length("text").alias("chars")
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("window", "plain", "loss"))).alias("w"),
        F.sum("chars").alias("formatted_chars"),
    )
    joined = whole.select("conv_id", "n_turns", F.array_join("w.plain", "").alias("plain"), F.array_join("w.loss", "").alias("loss"), "formatted_chars")
    return joined.select(
        "conv_id",
        "n_turns",
        F.sha2(F.encode("plain", "UTF-8"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
