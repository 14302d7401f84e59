"""Conversations as training text, with a mask of what the model should learn to say.

A conversation becomes blocks ``<turn ROLE>TEXT</turn>`` and a line break each.
Adjacent turns of one role share a block, with ``<next/>`` between their texts.  In
roles and texts ``&``, ``<`` and ``>`` are written ``&amp;``, ``&lt;`` and ``&gt;``, so nothing that
somebody says can be taken for a mark, and the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
NEXT = "<next/>"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    """A text without any ``<`` or ``>``."""
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows are put in the order
    of ``turn``, then role and text, nulls first.  A null role or text counts as empty,
    repeated rows are turns of their own, and rows with a null ``conv_id`` form one
    conversation.  ``segments`` cuts ``formatted`` into (``text``, ``learn``); ``learn``
    marks the texts of ``learned_role``, without the marks around them.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    ordered = ordered.withColumn("before", F.concat(F.array(F.lit(None).cast("string")), F.slice("turns.role", 1, F.size("turns") - 1)))

    def pieces(turn: Column, before: Column) -> Column:
        begin = F.concat(F.lit("<turn "), escape(turn["role"]), F.lit(">"))
        mark = F.when(before.isNull(), begin).when(before == turn["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), begin))
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("learn")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learned_role).alias("learn")),
        )

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")))
    segments = ordered.select("conv_id", F.concat(F.flatten(F.zip_with("turns", "before", pieces)), end).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation: an array of (``role``, ``text``)."""
    blocks = F.split(formatted, END)

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(F.substr(block, F.lit(len("<turn ") + 1)), ">", 1))
        texts = F.split(F.regexp_replace(block, r"^<turn [^>]*>", ""), NEXT)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def learned_text(segments: Column) -> Column:
    """All text that the model should learn to say, joined without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
