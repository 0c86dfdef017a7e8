"""Training pairs for preference tuning.

Two conversations on one request, one preferred, share their first turns. The
longest common prefix of turns becomes the prompt, rendered once; what follows
on each side is a completion in which only the assistant's words are trained on.
A pair is one training example, so its turns meet in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def rendered(turn: Column) -> Column:
    """A turn as text: its role in a mark of its own, then what was said."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    turn = F.struct("turn", "role", "text")
    return (conversations.filter("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(turn)).alias(name)))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair conversations (conv_id, turn, role, text) of equal conv_id.

    Returns conv_id, prompt_turns (their number), prompt, and `chosen` and
    `rejected`: the turns after the prompt as pieces of text, each with `train`,
    true for the assistant's. Turns are equal if role and text are, nulls
    included, whatever their numbers; they are ordered by turn, then role and text,
    so repeated rows stand side by side. Equal conversations give empty
    completions. A conv_id that one side lacks, or null, gives no row.
    """
    pairs = _turns(chosen, "a").join(_turns(rejected, "b"), "conv_id")
    # zip_with fills the shorter side with null turns, which differ from every turn.
    same = F.zip_with("a", "b", lambda x, y: x.isNotNull() & y.isNotNull()
                      & x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    first = F.array_position(same, F.lit(False))
    pairs = pairs.withColumn("prompt_turns", F.when(first == 0, F.size("a")).otherwise(first - 1).cast("int"))

    def completion(side: str) -> Column:
        rest = F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))
        return F.transform(rest, lambda t: F.struct(
            rendered(t).alias("text"), F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False)).alias("train")))

    return pairs.select(
        "conv_id", "prompt_turns",
        F.array_join(F.transform(F.slice("a", 1, F.col("prompt_turns")), rendered), "").alias("prompt"),
        completion("a").alias("chosen"), completion("b").alias("rejected"))
