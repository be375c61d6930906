"""Turn pairs of preferred and rejected conversations into training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256  # turn numbers that one row covers


def render_turn(role: Column, text: Column) -> Column:
    """A turn between its marks. A mark inside the text is broken up, so it can't end the turn."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("")), F.lit("\n"), text, F.lit("<|im_end|>\n"))


def _turns(turns: DataFrame, side: str, id: str) -> DataFrame:
    turn = F.struct(F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    known = turns.where(F.col(id).isNotNull() & F.col("turn").isNotNull())
    return known.groupBy(F.col(id).alias("id"), F.col("turn").cast("long").alias("turn")).agg(F.min(turn).alias(side))


def format_preferences(chosen: DataFrame, rejected: DataFrame, id: str = "conv_id", learn: str = "assistant") -> DataFrame:
    """Pair conversations by ``id`` and split each pair where its turns first differ.

    Both tables hold a row per turn: ``id``, turn, role and text. The longest run of equal turns from
    the start is rendered once, as prompt. What follows is the completion on either side: an
    array of rendered turns, each with ``learn``, true only for turns of the role ``learn``; the
    others are to be masked. Returns ``id``, block, prompt, chosen and rejected.

    A row covers ``BLOCK`` turn numbers and longer conversations go on in further blocks, so no
    task gathers a whole conversation. Equal conversations have a prompt and empty completions;
    so has, on its side, a conversation that ends where the other goes on or that is missing.
    A turn given twice counts once, the smaller in text order. Turns without an id or number
    are left out; a NULL role or text is rendered as empty.
    """
    both = _turns(chosen, "chosen", id).join(_turns(rejected, "rejected", id), ["id", "turn"], "full_outer")
    differs = F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))
    split = both.groupBy("id").agg(F.min(differs).alias("split"))
    both = both.join(split, "id").withColumn("shared", F.coalesce(F.col("turn") < F.col("split"), F.lit(True)))

    def gathered(side: str, shared: bool) -> Column:
        turn = F.struct(
            "turn", render_turn(F.col(f"{side}.role"), F.col(f"{side}.text")).alias("text"),
            F.coalesce(F.col(f"{side}.role") == learn, F.lit(False)).alias("learn"),
        )
        return F.array_sort(F.collect_list(F.when((F.col("shared") == shared) & F.col(side).isNotNull(), turn)))

    completion = lambda side: F.transform(side, lambda x: F.struct(x.text.alias("text"), x.learn.alias("learn"))).alias(side)
    return (
        both.groupBy("id", F.floor(F.col("turn") / BLOCK).alias("block"))
        .agg(gathered("chosen", True).alias("prompt"), gathered("chosen", False).alias("chosen"), gathered("rejected", False).alias("rejected"))
        .select(F.col("id").alias(id), "block", F.array_join(F.col("prompt.text"), "").alias("prompt"), completion("chosen"), completion("rejected"))
    )
