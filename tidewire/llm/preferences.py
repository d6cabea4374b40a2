"""Preference pairs as chat text: one shared prompt and two completions with training masks.

The chosen and the rejected conversation are compared turn by turn.  The turns
that they share at their beginning are rendered once, as the prompt; what
follows in each is a completion, of which only the assistant's words are
trained.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """What stands before a turn's role, between role and text, and after the text; and the role that is trained."""

    before: str = "<|im_start|>"
    between: str = "\n"
    after: str = "<|im_end|>\n"
    trained: str = "assistant"


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias(name))


def _opening(turn: Column, template: Template) -> Column:
    return F.concat(F.lit(template.before), turn["role"], F.lit(template.between))


def _rendered(turns: Column, template: Template) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t, template), t["text"], F.lit(template.after))), "")


def _trained_spans(turns: Column, template: Template) -> Column:
    """(start, end) in characters of each trained text with its end mark, in the rendered turns."""
    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.char_length(_opening(turn, template))
        end = begin + F.char_length(turn["text"]) + len(template.after)
        spans = F.when(turn["role"] == template.trained,
                       F.concat(state["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, end: int>>))")
    return F.aggregate(turns, start, step, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation that both inputs (conv_id, turn, role, text) hold.

    Returns ``conv_id``; ``shared_turns``, how many turns the two share from the
    first on; ``prompt``, these turns; and for each side its completion and a
    mask, the list of (start, end) character spans in it that are trained:
    ``chosen, chosen_mask, rejected, rejected_mask``.  Where one conversation
    is the beginning of the other, or equals it, its completion is empty.
    Turns stand in the order of ``turn``, null first, and equal numbers by role
    and text; null roles and texts count as empty.  Rows without a conv_id are
    left out.
    """
    pairs = _conversations(chosen, "a").join(_conversations(rejected, "b"), "conv_id")
    same = F.transform(F.arrays_zip("a", "b"), lambda z: z["a"].eqNullSafe(z["b"]))
    shared = F.when(F.array_position(same, False) > 0, F.array_position(same, False) - 1).otherwise(F.size("a")).cast("int")
    pairs = pairs.withColumn("shared_turns", shared).select(
        "conv_id", "shared_turns", F.expr("slice(a, 1, shared_turns)").alias("prompt"),
        F.expr("slice(a, shared_turns + 1, size(a))").alias("a"), F.expr("slice(b, shared_turns + 1, size(b))").alias("b"))
    return pairs.select(
        "conv_id", "shared_turns", _rendered(F.col("prompt"), template).alias("prompt"),
        _rendered(F.col("a"), template).alias("chosen"), _trained_spans(F.col("a"), template).alias("chosen_mask"),
        _rendered(F.col("b"), template).alias("rejected"), _trained_spans(F.col("b"), template).alias("rejected_mask"))
