"""Conversations as training text: one string per conversation, with the spans that count for the loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control strings of the template: a system, user, assistant or other block, and the mark between
# the texts of one block. The block of another role starts with the role's name.
OPENING = {"system": "[SYS]", "user": "[INST]", "assistant": "<s>"}
CLOSING = {"system": "[/SYS]", "user": "[/INST]", "assistant": "</s>"}
OTHER_OPENING, OTHER_CLOSING, NEXT = "[ROLE]", "[/ROLE]", "[NEXT]"

# A control string, possibly escaped before, after its first bracket. Escaping puts one more
# backslash there and unescaping takes one away, so any text comes back as it was.
CONTROL_REST = r"/?(?:s>|(?:SYS|INST|ROLE|NEXT)\])"
BLOCK = r"(?s)(?:\[SYS\]|\[INST\]|<s>|\[ROLE\]).*?(?:\[/SYS\]|\[/INST\]|</s>|\[/ROLE\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{CONTROL_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{CONTROL_REST})", "$1$2")


def marker(role: Column, known: dict[str, str], other: Column) -> Column:
    chosen = other
    for name, mark in known.items():
        chosen = F.when(role == name, F.lit(mark)).otherwise(chosen)
    return chosen


def pieces(turns: Column) -> Column:
    """For each sorted turn the marks before its text, the escaped text and the marks after it.

    Turns of one role in a row form one block: only the first opens it and only the last closes it.
    """
    def piece(turn: Column, i: Column) -> Column:
        role = turn["role"]
        follows = (i > 0) & (F.get(turns, i - 1)["role"] == role)
        continues = F.coalesce(F.get(turns, i + 1)["role"] == role, F.lit(False))
        opening = marker(role, OPENING, F.concat(F.lit(OTHER_OPENING), escape(role), F.lit(NEXT)))
        return F.struct(
            F.when(follows, F.lit(NEXT)).otherwise(opening).alias("before"), escape(turn["text"]).alias("text"),
            F.when(continues, F.lit("")).otherwise(marker(role, CLOSING, F.lit(OTHER_CLOSING))).alias("after"),
            (role == "assistant").alias("learned"))
    return F.transform(turns, piece)


def learned_spans(parts: Column) -> Column:
    """Start and end (code points, end exclusive) of each assistant text in the formatted string."""
    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + F.length(part["after"])).alias("at"),
                        F.when(part["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int>>")
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: (conv_id, formatted, loss_spans).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by turn,
    then role and text, so repeated turn numbers and repeated rows have a fixed place; a null turn
    comes first. A null text or role counts as empty. loss_spans holds the assistant's texts. A
    conversation becomes one string, so it must fit in a task, as that string does anyway.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = sorted_turns.select("conv_id", pieces(F.col("turns")).alias("parts"))
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["before"], p["text"], p["after"])), "")
    return parts.select("conv_id", text.alias("formatted"), learned_spans(F.col("parts")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def turns_of(block: Column) -> Column:
        def body(opening: str, closing: str) -> Column:
            return F.split(F.substring(block, F.lit(len(opening) + 1), F.length(block) - len(opening) - len(closing)),
                           r"\[NEXT\]", -1)
        other = body(OTHER_OPENING, OTHER_CLOSING)
        role, texts = unescape(F.get(other, F.lit(0))), F.slice(other, F.lit(2), F.size(other))
        for name, opening in OPENING.items():
            role = F.when(F.startswith(block, F.lit(opening)), F.lit(name)).otherwise(role)
            texts = F.when(F.startswith(block, F.lit(opening)), body(opening, CLOSING[name])).otherwise(texts)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))
    return F.flatten(F.transform(F.regexp_extract_all(formatted, F.lit(BLOCK), F.lit(0)), turns_of))


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of what the formatted conversations say when read back, to compare with their source."""
    done = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
