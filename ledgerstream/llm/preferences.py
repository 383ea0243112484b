"""Preference samples: one prompt, a chosen and a rejected completion, and what to train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
#: How a turn is written: its role, its text and an end mark.
OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"


def _head(turn: Column) -> Column:
    before, after = OPEN.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn.role, F.lit("user")), F.lit(after))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn.text, F.lit("")), F.lit(CLOSE))


def common_turns(one: Column, other: Column) -> Column:
    """The number of turns that two conversations share from the start; nulls equal nulls."""
    shorter = F.least(F.size(one), F.size(other))
    same = F.zip_with(F.slice(one, 1, shorter), F.slice(other, 1, shorter), lambda a, b: a.eqNullSafe(b))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, shorter).cast("int")


def render(turns: Column) -> Column:
    """Turns as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def trained_spans(turns: Column) -> Column:
    """Character ranges of the rendered turns that the model learns: texts and end marks of the assistant."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        text = state.at + F.length(_head(turn))
        end = text + F.length(_body(turn))
        span = F.struct(text.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(turn.role == "assistant", F.array_append(state.spans, span))
                        .otherwise(state.spans).alias("spans"))

    return F.reduce(turns, start, step, lambda state: state.spans)


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render each pair of conversations: columns ``chosen`` and ``rejected``, arrays of role and text.

    The longest common prefix of turns becomes the prompt, rendered once.  What follows in either
    conversation becomes its completion, with the character ranges to train on; all else is masked.
    A null conversation has no turns, a null role counts as a user's, a null text is empty.  If one
    conversation contains the other, the shorter completion is empty; ``differs`` is false for equal
    ones.  Other columns are kept, except those with the names of the results.
    """
    chosen, rejected = (F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS)) for c in ("chosen", "rejected"))
    results = ("prompt_turns", "prompt", "chosen_text", "chosen_spans", "rejected_text", "rejected_spans", "differs")
    kept = [c for c in pairs.columns if c not in {"chosen", "rejected", *results}]
    cut = pairs.select(*kept, chosen.alias("chosen"), rejected.alias("rejected")).withColumn(
        "prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    rest = {c: F.slice(c, F.col("prompt_turns") + 1, F.size(c)) for c in ("chosen", "rejected")}
    return cut.select(
        *kept, "prompt_turns", render(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        *[x for c, turns in rest.items() for x in (render(turns).alias(f"{c}_text"), trained_spans(turns).alias(f"{c}_spans"))],
        (F.greatest(F.size("chosen"), F.size("rejected")) > F.col("prompt_turns")).alias("differs"))


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation with its turns in order, from rows of conv_id, turn, role and text.

    Exact repeats of a row count once; turns with equal numbers are ordered by role and text.  Rows
    without a conversation id are left out.
    """
    turn = F.struct("turn", "role", "text")
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))
