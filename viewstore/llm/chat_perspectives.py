"""Render a dialogue once from the point of view of each speaker.

For every participant the dialogue is written with that speaker as the
assistant and everyone else as named users; only the assistant's words are to
be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer dialogues come in parts of so many turns, to be joined in order.
PART_TURNS = 256


def perspectives(
    turns: DataFrame,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    narrators: tuple[str, ...] = ("system",),
    part_turns: int | None = PART_TURNS,
) -> DataFrame:
    """Return ``(conv_id, speaker, part, n_turns, rendered, learned)``.

    ``rendered`` holds the turns in order, each as
    ``<|assistant|>``, ``<|user:NAME|>`` or, for narrators, ``<|system|>``, a
    line break, the text and ``<|end|>``.  ``learned`` lists the character
    ranges, end exclusive, of the assistant's texts and their end marks.
    Only marks hold ``<|``: in names and texts it becomes ``<||``, and ``|>`` in
    names ``||>``, so that nobody can write turns for others.

    Dialogues of more than ``part_turns`` turns come in parts, so that no task
    holds a long one whole; with None each comes in one row.

    Narrators take no view of their own.  A null speaker is called
    ``unknown``, a null text is empty, a null turn comes first and equal turns
    are ordered by speaker and text; rows that repeat in all of these count
    once.  Rows without a conversation are left out.
    """
    said = turns.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("conv_id"), F.coalesce(F.col(turn_column), F.lit(-1)).alias("turn"),
        F.coalesce(F.col(speaker_column), F.lit("unknown")).alias("role"), _harmless(F.coalesce(F.col(text_column), F.lit(""))).alias("said"),
    ).distinct()
    viewers = said.filter(~F.col("role").isin(*narrators)).select("conv_id", F.col("role").alias("speaker")).distinct()
    own = F.col("role") == F.col("speaker")
    mark = F.when(own, "<|assistant|>\n").when(F.col("role").isin(*narrators), "<|system|>\n").otherwise(
        F.concat(F.lit("<|user:"), F.replace(_harmless(F.col("role")), F.lit("|>"), F.lit("||>")), F.lit("|>\n"))
    )
    turn = F.struct("turn", "role", "said", mark.alias("mark"), own.alias("own"))
    return (
        said.join(viewers, "conv_id")
        .withColumn("part", F.floor(F.greatest("turn", F.lit(0)) / part_turns) if part_turns else F.lit(0).cast("long"))
        .groupBy("conv_id", "speaker", "part").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("conv_id", "speaker", "part", F.size("turns").cast("long").alias("n_turns"), _render(F.col("turns")).alias("r"))
        .select("conv_id", "speaker", "part", "n_turns", F.array_join("r.texts", "").alias("rendered"), "r.learned")
    )


def _harmless(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _render(turns: Column) -> Column:
    end = F.lit("<|end|>\n")
    span = "array<struct<start:int,end:int>>"
    start = F.struct(F.array().cast("array<string>").alias("texts"), F.lit(0).alias("length"), F.array().cast(span).alias("learned"))

    def add(done: Column, turn: Column) -> Column:
        begin = done["length"] + F.length(turn["mark"])
        stop = begin + F.length(turn["said"]) + F.length(end)
        own = F.when(turn["own"], F.array(F.struct(begin.alias("start"), stop.alias("end")))).otherwise(F.array().cast(span))
        return F.struct(
            F.concat(done["texts"], F.array(F.concat(turn["mark"], turn["said"], end))).alias("texts"),
            stop.alias("length"), F.concat(done["learned"], own).alias("learned"),
        )

    return F.aggregate(turns, start, add)
