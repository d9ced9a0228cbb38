"""Chat formatting: conversations become training text, with the assistant's words marked for the loss.

A conversation reads ``<turn:user>text</turn>``, one such block after the other, each on
a line of its own.  Turns of one speaker that follow each other share a block, parted by
``<+turn>``.  Where a text itself holds such a mark, a backslash goes behind its "<", so a
text can neither end its turn nor start another, and reading back takes that backslash off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<turn:", "<+turn>", "</turn>"
MARKS = r"(turn:|\+turn>|/turn>)"


def escape(text: Column) -> Column:
    """``text`` without any mark of the template: each gets one more backslash behind its "<"."""
    return F.regexp_replace(text, rf"<(\\*){MARKS}", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, rf"<\\(\\*){MARKS}", "<$1$2")


def format_conversations(turns: DataFrame, learnt: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with ``segments``: pieces of training text and whether the loss counts them.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are put in the order of
    ``turn`` (null first), then ``role`` and ``text``; repeated rows stay.  Null roles and texts count as
    empty, and a null ``conv_id`` is one conversation.  Only texts of the role ``learnt`` count for the loss, not
    the marks around them.  The segments joined are the text (``formatted_text``).
    """
    told = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(told)).alias("turns"))
    # Places where the speaker changes start a block, which ends before the next such place.
    places = F.sequence(F.lit(1), F.size("turns"))
    speaks = lambda at: F.element_at("turns", at)["role"]
    rows = rows.withColumn("starts", F.filter(places, lambda at: F.when(at == 1, True).otherwise(speaks(F.greatest(at - 1, F.lit(1))) != speaks(at))))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("turns") + 1))
    rows = rows.withColumn("blocks", F.zip_with("starts", ends, lambda start, end: F.slice("turns", start, end - start)))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(held: Column) -> Column:
        role, no = held[0]["role"], F.lit(False)
        texts = F.transform(held, lambda turn, at: F.array(
            piece(F.when(at == 0, F.concat(F.lit(OPEN), F.url_encode(role), F.lit(">"))).otherwise(NEXT), no),
            piece(escape(turn["text"]), role == learnt)))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(f"{CLOSE}\n"), no)))

    return rows.select("conv_id", F.flatten(F.transform("blocks", block)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(F.transform(segments, lambda piece: piece["text"]), "")


def learnt_texts(segments: Column) -> Column:
    """The texts that the loss counts, as they were before formatting."""
    return F.transform(F.filter(segments, lambda piece: piece["loss"]), lambda piece: unescape(piece["text"]))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted text, in order."""
    blocks = F.filter(F.split(formatted, f"{CLOSE}\n"), lambda block: block != "")

    def turns(block: Column) -> Column:
        head = F.regexp_extract(block, f"^{OPEN}([^>]*)>", 1)
        texts = F.split(F.substring(block, F.length(head) + len(OPEN) + 2, F.length(block)), r"<\+turn>")
        return F.transform(texts, lambda text: F.struct(F.url_decode(head).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))
