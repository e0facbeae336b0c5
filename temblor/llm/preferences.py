"""Preference data for training chat models from pairs of conversations.

A chosen and a rejected conversation mostly begin alike. Their longest common run of turns is
rendered once, as the prompt; what follows in each becomes a completion. Only the assistant's
words in a completion are trained on, so a mask says where they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from a row per turn (conv_id, turn, role, text); equal rows count once.

    turns is an array of (role, text) in the order of turn, then role and text. Rows without conv_id go.
    A conversation must fit into memory, since it becomes one row.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def common_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations have in common from the start."""
    first_other = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(first_other > 0, first_other - 1).otherwise(F.greatest(F.size(a), F.size(b))).cast("int")


def _turn(turn: Column) -> tuple[Column, Column]:
    """Opening and body of a rendered turn. Marks inside a text lose their bar, so none can forge a turn."""
    plain = lambda c, default: F.regexp_replace(F.coalesce(c, F.lit(default)), r"<\|(im_start|im_end)\|>", "<$1>")
    return F.concat(F.lit(START), plain(turn["role"], "user"), F.lit("\n")), F.concat(plain(turn["text"], ""), F.lit(END))


def rendered(turns: Column) -> Column:
    """Turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(*_turn(t), F.lit("\n"))), "")


def trained_spans(turns: Column) -> Column:
    """Ranges of characters in ``rendered(turns)`` that the assistant says, with the mark that ends its turn."""
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        opening, body = _turn(turn)
        start = state["at"] + F.char_length(opening)
        end = start + F.char_length(body)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, nothing, add, lambda s: s["spans"])


def preference_examples(pairs: DataFrame) -> DataFrame:
    """``pairs`` with prompt, chosen_text, chosen_spans, rejected_text, rejected_spans and is_preference.

    ``pairs`` has the columns chosen and rejected, arrays of (role, text); its other columns stay.
    A null conversation counts as one without turns. If both are equal, all is prompt and both
    completions are empty. Such a pair teaches nothing, and is_preference is false. If they differ
    from the first turn on, the prompt is empty. n_common says how many turns the prompt has. Given
    columns with one of these names are replaced.
    """
    kind = "array<struct<role:string,text:string>>"
    both = {c: F.coalesce(F.col(c).cast(kind), F.array().cast(kind)) for c in ("chosen", "rejected")}
    pairs = pairs.withColumns(both).withColumn("n_common", common_turns(F.col("chosen"), F.col("rejected")))
    rest = {c: F.slice(c, F.col("n_common") + 1, F.greatest(F.size(c) - F.col("n_common"), F.lit(0))) for c in both}
    out = {"prompt": rendered(F.slice("chosen", F.lit(1), F.col("n_common")))}
    for name, turns in rest.items():
        out |= {f"{name}_text": rendered(turns), f"{name}_spans": trained_spans(turns)}
    return pairs.withColumns(out).withColumn("is_preference", F.col("chosen_text") != F.col("rejected_text")).drop("chosen", "rejected")
