"""Conversations as training text, with a mask for the loss.

A conversation becomes ``<turn role="user">…</turn><turn role="assistant">…</turn>``.
Adjacent turns of one role share a tag and are parted by ``<next/>``.  ``&``,
``<`` and ``"`` inside texts and roles are escaped, so no text can be taken for
a tag, and reading a formatted conversation gives back its turns exactly.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPES = {"&": "&amp;", "<": "&lt;", '"': "&quot;"}
OPEN, NEXT, CLOSE = '<turn role="', "<next/>", "</turn>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _merge(blocks: Column, turn: Column) -> Column:
    """``blocks`` (role, texts) with one more turn, in the last block if that has its role."""
    last = F.element_at(blocks, -1)
    grown = F.struct(last["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts"))
    new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    same = (F.size(blocks) > 0) & F.coalesce(F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"], F.lit(False))
    return F.when(same, F.array_append(F.slice(blocks, 1, F.greatest(F.size(blocks) - 1, F.lit(0))), grown)).otherwise(
        F.array_append(blocks, new)
    )


def _segments(block: Column) -> Column:
    """A block as pieces of text, each with whether it counts for the loss."""

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    head = F.concat(F.lit(OPEN), escape(block["role"]), F.lit('">'))
    texts = F.transform(
        block["texts"],
        lambda text, i: F.array(
            piece(F.when(i == 0, head).otherwise(F.lit(NEXT)), F.lit(False)),
            piece(escape(text), block["role"] == LEARNED_ROLE),
        ),
    )
    return F.array_append(F.flatten(texts), piece(F.lit(CLOSE), F.lit(False)))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``segments`` (``text``, ``loss``), whose texts in a row are ``formatted``.

    Turns are in ascending ``turn``, those without one first; ties are ordered by
    role and text.  A null role or text counts as empty.  Repeated rows are
    repeated turns.  Rows without a ``conv_id`` are one conversation.  A
    conversation is one row of the result, so its turns meet in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    none = F.array().cast("array<struct<role:string,texts:array<string>>>")
    blocks = turns.select("conv_id", F.aggregate("turns", none, _merge).alias("blocks"))
    segments = blocks.select("conv_id", F.flatten(F.transform("blocks", _segments)).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""

    def turns(block: Column) -> Column:
        head = F.substring_index(block, '">', 1)
        role = unescape(F.substr(head, F.lit(len(OPEN) + 1)))
        texts = F.split(F.substr(block, F.length(head) + 3), NEXT, -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.filter(F.split(formatted, CLOSE, -1), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns))


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and of the text under the loss mask, read back from ``formatted``."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
