"""Chat formatting for training, in windows that fit a token budget.

Every turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``, a line break.  Control strings inside texts are escaped, so a
formatted window can always be read back.

Windows hold whole turns, and a turn that no longer fits opens the next one.
Each window after the first repeats the conversation's leading system turn, the
turn before its first new one, however long, and a few more if they fit.  So a
window exceeds the budget only if its first new turn does with what must stand
before it.  Training loss counts on assistant texts only, and on each of them
once: repeated turns are masked.

Only DataFrame functions run on the executors.  Turns are sorted in blocks, so no
task sorts a long conversation as a whole.  The windows are chosen from the turns' sizes
alone, which one row holds for a conversation.  Texts move to be put in order, to meet
their windows and to be joined there.  NULL texts are empty, and NULL roles are the empty role; rows with equal
turn numbers follow each other by role and text, those without a number come last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# The budget of a window, with all that it repeats.
WINDOW_TOKENS = 1024
# Of the turns before a window, those that begin within so many tokens are repeated.
HISTORY_TOKENS = 256
BLOCK_TURNS = 256


def escaped(text: Column) -> Column:
    """Adds a backslash inside every ``<|``, also where some already stand."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escaped_role(role: Column) -> Column:
    """Roles end at the line break, so theirs are written as hex, and ``%`` and ``<`` too."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def unescaped_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def estimated_tokens(text: Column) -> Column:
    """A turn's tokens, estimated at four characters each, with four for its marks."""
    return F.ceil(F.char_length(text) / 4) + 4


def numbered_turns(conversations: DataFrame, tokens_column: str | None = None) -> DataFrame:
    """Turns by conversation and block of turn numbers: ``conv, block, place, begin, tokens, role, text``.

    ``place`` counts from 1 in the block, and ``begin`` is the tokens before the turn there.
    ``conv`` wraps the id, so that a NULL one is equal to itself.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokens = estimated_tokens(text)
    if tokens_column:
        tokens = F.coalesce(F.col(tokens_column).cast("long"), tokens)
    turns = conversations.select(
        F.struct("conv_id").alias("conv"),
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(1 << 62)).alias("block"), "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"),
        tokens.alias("tokens"))
    within = Window.partitionBy("conv", "block").orderBy(F.asc_nulls_last("turn"), "role", "text")
    before = F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, -1))
    return turns.select("conv", "block", F.row_number().over(within).alias("place"),
                        F.coalesce(before, F.lit(0)).alias("begin"), "tokens", "role", "text")


def chosen_windows(turns: DataFrame, window_tokens: int, history_tokens: int) -> DataFrame:
    """The windows of each turn, by blocks: ``conv, block, places``.

    ``places`` lists, for each turn of the block in order, the windows that hold it, and
    whether it is new there.
    """
    blocks = turns.groupBy("conv", "block").agg(
        F.array_sort(F.collect_list(F.struct("place", "begin", "tokens", (F.col("role") == "system")
                                             .alias("is_system")))).alias("turns"),
        F.sum("tokens").alias("block_tokens"))
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("block_tokens").over(earlier), F.lit(0)))
    sizes = blocks.select("conv", "block", F.transform("turns", lambda t: F.struct(
        (F.col("before") + t["begin"]).alias("begin"),
        (F.col("before") + t["begin"] + t["tokens"]).alias("end"), t["is_system"].alias("is_system"),
        F.col("block").alias("block"))).alias("turns")).groupBy("conv").agg(
            F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("block", "turns"))),
                                  lambda b: b["turns"])).alias("turns"))
    sizes = sizes.select("conv", F.transform("turns", lambda t, n: F.struct(
        n.cast("long").alias("number"), t["begin"].alias("begin"), t["end"].alias("end"),
        t["is_system"].alias("is_system"), t["block"].alias("block"))).alias("turns"))
    leading = F.col("turns")[0]
    sizes = sizes.select("conv", "turns", F.when(leading["is_system"], leading["end"])
                         .otherwise(F.lit(0).cast("long")).alias("system"))

    def window(first: Column, since: Column) -> Column:
        return F.array(F.struct(first.cast("long").alias("first"), since.cast("long").alias("since")))

    def state(windows: Column, begin: Column, recent: Column) -> Column:
        """Windows so far, where the last one's turns begin, and the turns that the next may repeat."""
        return F.struct(windows.alias("windows"), begin.alias("begin"), recent.alias("recent"))

    def with_turn(so_far: Column, turn: Column) -> Column:
        room = window_tokens - F.col("system")
        near = F.filter(so_far["recent"], lambda r: r["begin"] >= turn["begin"] - history_tokens)
        fitting = F.filter(near, lambda r: turn["end"] - r["begin"] <= room)
        since = F.coalesce(F.get(fitting, F.lit(0)), F.element_at(so_far["recent"], -1))
        recent = F.concat(near, F.array(turn))
        fits = (turn["begin"] == F.col("system")) | (turn["end"] - so_far["begin"] <= room)
        return F.when(fits, state(so_far["windows"], so_far["begin"], recent)).otherwise(state(
            F.concat(so_far["windows"], window(turn["number"], since["number"])), since["begin"], recent))

    said = F.filter("turns", lambda t: t["begin"] >= F.col("system"))
    chosen = sizes.select("conv", "turns", "system", F.aggregate(
        said, state(window(F.lit(0), F.lit(0)), F.col("system"), F.slice("turns", 1, 0)), with_turn,
        lambda done: done["windows"]).alias("windows"))

    def members(w: Column, n: Column) -> Column:
        """A window's first new turn and all of its turns; later windows begin with the system turn."""
        end = F.coalesce(F.get("windows", n + 1)["first"], F.size("turns"))
        lead = F.slice("turns", F.lit(1), F.when((n > 0) & (F.col("system") > 0), 1).otherwise(0))
        own = F.slice("turns", (w["since"] + 1).cast("int"), (end - w["since"]).cast("int"))
        return F.struct(w["first"].alias("first"), F.concat(lead, own).alias("turns"))

    return (chosen.select("conv", F.posexplode(F.transform("windows", members)).alias("window", "w"))
            .select("conv", "window", "w.first", F.explode("w.turns").alias("t"))
            .groupBy("conv", "t.block", "t.number").agg(F.collect_list(F.struct(
                "window", (F.col("t.number") >= F.col("first")).alias("is_new"))).alias("windows"))
            .groupBy("conv", "block").agg(
                F.array_sort(F.collect_list(F.struct("number", "windows"))).alias("places")))


def formatted_windows(conversations: DataFrame, window_tokens: int = WINDOW_TOKENS,
                      history_tokens: int = HISTORY_TOKENS, tokens_column: str | None = None) -> DataFrame:
    """One row per window: ``conv_id, window, formatted, repeated, targets, tokens``.

    ``repeated`` is the number of turns at the start that an earlier window had
    as its own; ``targets`` lists start and length, in code points, of the texts
    under the loss.  ``tokens_column`` names a column with each turn's tokens, its marks
    included; without it, or where it is NULL, they are estimated.
    """
    turns = numbered_turns(conversations, tokens_column)
    chosen = chosen_windows(turns, window_tokens, history_tokens)
    head = F.concat(F.lit(START), escaped_role(F.col("role")), F.lit("\n"))
    body = escaped(F.col("text"))
    rows = turns.join(chosen, ["conv", "block"]).select(
        "conv", "tokens", "role", "text", F.element_at("places", F.col("place"))["number"].alias("number"),
        F.explode(F.element_at("places", F.col("place"))["windows"]).alias("in")).select(
        "conv", "in.window", "number", "in.is_new", "tokens",
        F.concat(head, body, F.lit(END)).alias("piece"), F.char_length(head).alias("head_chars"),
        F.when(F.col("role") == "assistant", F.char_length(body)).alias("target_chars"))
    before = (Window.partitionBy("conv", "window").orderBy("number")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("chars_before", F.coalesce(
        F.sum(F.char_length("piece")).over(before), F.lit(0)))
    windows = rows.groupBy("conv", "window").agg(
        F.array_sort(F.collect_list(F.struct(
            "number", "piece", (~F.col("is_new")).alias("repeated"),
            F.when(F.col("is_new") & F.col("target_chars").isNotNull(), F.struct(
                (F.col("chars_before") + F.col("head_chars")).alias("start"),
                F.col("target_chars").alias("length"))).alias("target")))).alias("turns"),
        F.sum("tokens").alias("tokens"))
    return windows.select(
        "conv.conv_id", "window",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("repeated"),
        F.filter(F.transform("turns", lambda t: t["target"]), lambda t: t.isNotNull()).alias("targets"),
        "tokens")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted window: array of ``role, text``."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        unescaped_role(F.substring_index(F.substring(piece, len(START) + 1, 1 << 30), "\n", 1))
        .alias("role"),
        unescaped(F.substring(piece, F.locate("\n", piece) + 1, F.lit(1 << 30))).alias("text")))


def read_targets(formatted: Column, targets: Column) -> Column:
    """The texts under the loss."""
    return F.transform(targets, lambda t: unescaped(F.substring(
        formatted, (t["start"] + 1).cast("int"), t["length"].cast("int"))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what its formatted windows give when read back:

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    A digest needs a conversation's whole text in one row.
    """
    windows = formatted_windows(conversations)
    turns = read_turns(F.col("formatted"))
    read = windows.select("conv_id", "window", "repeated", F.char_length("formatted").alias("chars"),
                          turns.alias("turns"),
                          F.array_join(read_targets(F.col("formatted"), F.col("targets")), "").alias("loss"))
    new = F.expr("slice(turns, repeated + 1, size(turns))")
    by_window = read.select("conv_id", "window", "chars", "loss", new.alias("turns")).select(
        "conv_id", "window", "chars", "loss", F.size("turns").alias("n"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                             F.lit("\n"))), "").alias("said"))
    whole = by_window.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "said", "loss"))).alias("w"),
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", "n_turns", F.array_join("w.said", "").alias("said"),
                        F.array_join("w.loss", "").alias("loss"), "formatted_chars").select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
