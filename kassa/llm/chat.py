"""Chat transcripts as training text: one example for every assistant turn.

An example holds all turns before the reply as context, and only the reply is trained on.
Control strings inside a text are escaped reversibly, so a text can neither end its turn nor
start another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SAYS, CLOSE = "<s>[INST]", "[/INST]", "</s>"
# "<s>", "</s>", "[INST]" and "[/INST]", with any number of "~" after the first character.
CONTROL = r"([<\[])(~*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])~(~*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    """``text`` with a "~" put into every control string."""
    return F.regexp_replace(text, CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_chats(turns: DataFrame) -> DataFrame:
    """Training examples from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): ``conv_id``,
    ``example`` (from 0), ``text``, ``loss_start`` and ``loss_length`` (characters trained on)
    and ``last``.

    A turn reads ``<s>[INST]role[/INST]text</s>``. Turns that follow the last reply, or a
    conversation without a reply, make one more example without any trained part, so ``last``
    always holds the whole conversation. Null roles and texts are empty. Turns are ordered by
    number, then role, then text; repeated rows count as turns; nulls come first.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    lead = F.concat(F.lit(OPEN), escape(role), F.lit(SAYS))
    turn = F.struct(
        F.col("turn"),
        role.alias("role"),
        escape(text).alias("said"),
        F.length(lead).alias("lead"),
        (role == "assistant").alias("reply"),
    )
    chats = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("turn")).alias("turns")
    )
    whole = F.concat_ws(
        "", F.transform("turns", lambda t: F.concat(F.lit(OPEN), escape(t["role"]), F.lit(SAYS), t["said"], F.lit(CLOSE)))
    )
    # Where each turn ends in the whole text, as a running sum.
    size = lambda t: t["lead"] + F.length(t["said"]) + F.lit(len(CLOSE))
    ends = F.aggregate(
        "turns",
        F.array().cast("array<int>"),
        lambda done, t: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + size(t))),
    )
    placed = chats.select("conv_id", "turns", whole.alias("whole"), ends.alias("ends")).select(
        "conv_id", "whole", F.posexplode(F.arrays_zip("turns", "ends")).alias("place", "turn"), F.size("turns").alias("n")
    )
    last = F.col("place") == F.col("n") - 1
    reply, end = F.col("turn.turns.reply"), F.col("turn.ends")
    said = F.length("turn.turns.said")
    return placed.where(reply | last).select(
        "conv_id",
        F.col("place").alias("example"),
        F.substring(F.col("whole"), F.lit(1), end).alias("text"),
        F.when(reply, end - len(CLOSE) - said).otherwise(end).alias("loss_start"),
        F.when(reply, said).otherwise(0).alias("loss_length"),
        last.alias("last"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted ``text``: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(text, CLOSE, -1), lambda part: part != "")
    says = F.lit(SAYS)
    return F.transform(
        parts,
        lambda part: F.struct(
            unescape(F.substring(F.substring_index(part, SAYS, 1), F.lit(len(OPEN) + 1), F.length(part))).alias("role"),
            unescape(F.substring(part, F.locate(SAYS, part) + F.length(says), F.length(part))).alias("text"),
        ),
    )
