"""Conversations as training texts, by DataFrame expressions only.

Turns are collected, sorted and written one after the other:

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Adjoining turns of one role share a block.  A text that itself contains `<|` gets a
backslash in between, which reading takes out again, so no text can end its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return _escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    parts = F.split(_unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def format_conversations(turns: DataFrame, learn_role: str = "assistant", conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, formatted, segments): one row for each conversation.

    `segments` are the pieces of `formatted` in order, each marked by whether training
    learns it (the loss mask): exactly the texts of `learn_role`.

    Rows go by turn; equal turns by role, then text; null turns come first.  Null text or
    role counts as empty, repeated rows stay, and a null conversation id is a conversation.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                 F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        role_at = lambda k: F.get(F.col("turns"), k)["role"]
        begins = (i == 0) | (role_at(i - 1) != turn["role"])
        ends = F.coalesce(role_at(i + 1) != turn["role"], F.lit(True))
        before = F.when(begins, F.concat(F.lit(START), _escape_role(turn["role"]), F.lit("\n"))).otherwise(SEPARATOR)
        segment = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
        return F.array(segment(before, F.lit(False)), segment(_escape(turn["text"]), turn["role"] == learn_role),
                       segment(F.when(ends, END + "\n").otherwise(""), F.lit(False)))

    segments = F.flatten(F.transform("turns", pieces))
    return (sorted_turns.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    block = r"<\|im_start\|>"

    def turns(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = part.substr(F.char_length(role) + 2, F.char_length(part) - F.char_length(role) - 1 - len(END) - 1)
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda text: F.struct(
            _unescape_role(role).alias("role"), _unescape(text).alias("text")))

    parts = F.split(formatted, block)
    return F.flatten(F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turns))


def read_learned(segments: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    learned = F.filter(segments, lambda s: s["learn"])
    return F.array_join(F.transform(learned, lambda s: _unescape(s["text"])), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation says when read back: its turns and its learned text, as counts and digests."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select("conv_id", "formatted", turns.alias("turns"), read_learned(F.col("segments")).alias("learned"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
