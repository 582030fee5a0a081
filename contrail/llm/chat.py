"""Chat conversations as training examples, one for each assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
# What may follow "<" or "[" to form a control string of common chat templates.
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break every control string with a backslash; `unescape` restores the text exactly."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def examples(conversations: DataFrame) -> DataFrame:
    """Expand conversations into examples with all earlier turns as context.

    `conversations` has conv_id, turn, role and text; other columns are
    ignored. Each turn whose role is "assistant" gives one example, and only
    its own text is trainable. A conversation that does not end with such a
    turn gives one more example without trainable text, so that no turn is
    lost. Turns are ordered by turn, then role and text, nulls first; repeated
    rows count as turns; a null role or text is empty.

    Returns conv_id, example (number of turns it holds), is_whole (it holds
    the whole conversation), text, and loss_start and loss_end, the trainable
    characters of text as offsets from 0.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    rendered = whole.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"),
        F.transform("turns", lambda t: F.concat(F.lit(ROLE), escape(t["role"]), F.lit(TEXT))).alias("heads"),
        F.transform("turns", lambda t: F.concat(escape(t["text"]), F.lit(END))).alias("bodies"),
    )
    ends = F.transform("replies", lambda reply, i: F.when(reply | (i == F.size("replies") - 1), i))
    positions = F.filter(ends, lambda i: i.isNotNull())
    each = rendered.select("*", F.explode(positions).alias("at"))
    before = F.array_join(
        F.zip_with(F.slice("heads", 1, F.col("at")), F.slice("bodies", 1, F.col("at")), lambda a, b: F.concat(a, b)), ""
    )
    last = each.select(
        "conv_id",
        (F.col("at") + 1).alias("example"),
        (F.col("at") == F.size("heads") - 1).alias("is_whole"),
        F.concat(before, F.col("heads")[F.col("at")]).alias("context"),
        F.col("bodies")[F.col("at")].alias("body"),
        F.col("replies")[F.col("at")].alias("is_reply"),
    )
    start = F.length("context")
    return last.select(
        "conv_id",
        "example",
        "is_whole",
        F.concat("context", "body").alias("text"),
        start.alias("loss_start"),
        F.when(F.col("is_reply"), start + F.length("body") - len(END)).otherwise(start).alias("loss_end"),
    )


def turns_of(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    pieces = F.slice(F.split(text, r"<\|role\|>"), 2, F.length(text))
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescape(F.substring_index(piece, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def trained_text(text: Column, start: Column, end: Column) -> Column:
    """What stands under the loss mask, unescaped."""
    return unescape(F.substring(text, start + 1, end - start))


def digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and trained text, read from the examples."""
    turns = F.when(F.col("is_whole"), turns_of(F.col("text")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    each = formatted.select(
        "conv_id",
        "example",
        turns.alias("turns"),
        trained_text(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("trained"),
        F.length("text").alias("chars"),
    ).select("*", F.size("turns").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"))
    in_order = F.sort_array(F.collect_list(F.struct("example", "trained")))["trained"]
    return (
        each.groupBy("conv_id")
        .agg(
            F.max(F.when(F.col("turns").isNotNull(), F.col("n_turns"))).cast("long").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.array_join(in_order, "").alias("trained"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
