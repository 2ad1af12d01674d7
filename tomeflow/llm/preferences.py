"""Preference pairs for training, with the shared turns rendered once.

A chosen and a rejected conversation usually begin alike.  Their longest common
run of turns is the prompt; what follows in each is a completion.  A mask tells
which characters of a completion the model is trained on: those of the
assistant's turns, without the marks around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role string, text string>>"


def conversations(turns: DataFrame, id_column: str = "conv_id", order: str = "turn") -> DataFrame:
    """One row per conversation with its ``turns`` in order; rows with a null id or place are left out.

    Turns that stand in one place are ordered by role and text, and equal ones count once.
    """
    rows = turns.where(F.col(id_column).isNotNull() & F.col(order).isNotNull())
    found = F.array_sort(F.collect_set(F.struct(F.col(order).alias("place"), F.coalesce("role", F.lit("")).alias("role"),
                                                F.coalesce("text", F.lit("")).alias("text"))))
    return rows.groupBy(id_column).agg(F.transform(found, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns at the start that both have, role and text alike."""
    both = F.least(F.size(chosen), F.size(rejected))
    differs = F.transform(F.arrays_zip(F.slice(chosen, F.lit(1), both).alias("a"), F.slice(rejected, F.lit(1), both).alias("b")),
                          lambda t: ~t["a"].eqNullSafe(t["b"]))
    first = F.array_position(differs, True)
    return F.when(first > 0, first - 1).otherwise(both).cast("int")


def opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


CLOSING = "<|end|>\n"


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(opening(t), F.coalesce(t["text"], F.lit("")), F.lit(CLOSING))), "")


def trained_spans(turns: Column) -> Column:
    """Begin and end (characters, end not included) of each assistant turn's text and closing mark in the rendered turns."""

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(opening(turn))
        text_end = begin + F.length(F.coalesce(turn["text"], F.lit("")))
        own = F.array(F.struct(begin.alias("begin"), (text_end + len(CLOSING) - 1).alias("end")))
        return F.struct((text_end + len(CLOSING)).alias("at"),
                        F.when(turn["role"] == "assistant", F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin int, end int>>").alias("spans"))
    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, id_column: str = "conv_id", chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Prompt and masked completions of each pair of conversations (arrays of ``role, text``).

    Returns the id, ``n_common`` (turns in the prompt), ``prompt``, and for each side the
    completion and its ``_mask``, the spans to train on.  Equal conversations have empty
    completions; a null one counts as having no turns.  Each row stands for itself, so
    repeated ids do no harm.  Other columns are ignored.
    """
    side = lambda name: F.coalesce(F.col(name), F.array()).cast(TURNS)
    rows = (pairs.select(id_column, side(chosen).alias("_a"), side(rejected).alias("_b"))
            .withColumn("n_common", common_turns(F.col("_a"), F.col("_b"))))
    rest = lambda turns: F.slice(turns, F.col("n_common") + 1, F.greatest(F.size(turns), F.lit(0)))
    return rows.select(id_column, "n_common", rendered(F.slice("_a", F.lit(1), F.col("n_common"))).alias("prompt"),
                       rendered(rest("_a")).alias("chosen"), trained_spans(rest("_a")).alias("chosen_mask"),
                       rendered(rest("_b")).alias("rejected"), trained_spans(rest("_b")).alias("rejected_mask"))
