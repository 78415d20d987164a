"""Rendering conversations for chat training from a log of events.

A chat service logs what happens to a message: streamed pieces, edits, new
attempts at an answer. The log is folded into final messages, one group of
events for each message, and these into one text for each conversation with
marks around every turn, and the spans that a model is to learn from.
Everything runs on DataFrame functions.

Marks start with `<|`. Inside a role or text, that pair of characters gets a
backslash in between (one more, if there are some), so no text can look like
a mark, and taking one backslash out again gives back the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Events that start a message's text anew; a `delta` adds to it.
RESTARTS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the final messages of an event log.

    events has conv_id, turn (place of the message), seq (order of events),
    kind, role and text. A message's text starts at its last `message`,
    `edit` or `regenerate` event, and the `delta` events behind it are added.
    Its role is that of its last event that has one. A null text adds nothing,
    and events with equal seq go by kind, restarts last but one another's
    equals in text order, so repeated logs give equal results.
    """
    restart = F.coalesce(F.col("kind").isin(*RESTARTS), F.lit(False))
    log = F.array_sort(F.collect_list(F.struct("seq", (~restart).alias("adds"), F.coalesce("text", F.lit("")).alias("text"), "role")))
    text = F.aggregate("log", F.array().cast("array<string>"),
                       lambda done, e: F.when(e["adds"], F.concat(done, F.array(e["text"]))).otherwise(F.array(e["text"])),
                       lambda done: F.array_join(done, ""))
    role = F.try_element_at(F.filter("log", lambda e: e["role"].isNotNull())["role"], F.lit(-1))
    return events.groupBy("conv_id", "turn").agg(log.alias("log")).select("conv_id", "turn", role.alias("role"), text.alias("text"))


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id, n_turns, formatted (the text),
    and loss, the spans of it to learn from (start from 0 and length, in code
    points), one for each text with role `learn_from`.

    messages has conv_id, turn, role and text; they are ordered by turn, then
    role and text. A null role or text counts as empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    parts = turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == learn_from).alias("learn"),
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
        escape(t["text"]).alias("text"))).alias("parts"))
    spans = F.aggregate(
        "parts",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans")),
        lambda s, p: F.struct(
            (s["at"] + F.length(p["head"]) + F.length(p["text"]) + len(END)).alias("at"),
            F.when(p["learn"], F.concat(s["spans"], F.array(F.struct((s["at"] + F.length(p["head"])).alias("start"), F.length(p["text"]).cast("long").alias("length"))))).otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    return parts.select("conv_id", F.size("parts").cast("long").alias("n_turns"), text.alias("formatted"), spans.alias("loss"))


def read_turns(formatted: Column | str) -> Column:
    """The roles and texts of a rendered conversation, unescaped."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)

    def read(turn: Column) -> Column:
        fields = F.split(turn, r"<\|text\|>|<\|end\|>")
        return F.struct(unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text"))

    return F.transform(turns, read)


def read_loss(formatted: Column | str, loss: Column | str) -> Column:
    """All text in the spans to learn from, unescaped span by span."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(column, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
