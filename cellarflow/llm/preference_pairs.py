"""Lay out pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def render_turn(turn: Column) -> Column:
    """A turn as text between markers."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("\n<|end|>\n"))


def preference_turns(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, part, turn, tie, rendered, learned): the shared start of each pair once as `prompt`, then both completions.

    Both inputs have a row for each turn: `key`, `turn`, `role`, `text`. The prompt is the longest run of first turns
    that are equal in both, in role and text; what follows is part `chosen` or `rejected`. Only assistant turns
    after the prompt are `learned`; all else is masked. In order of part, turn and tie, the rows of a pair are its
    training text. Rows stay turns, so a conversation of any length needs no single task.
    Equal conversations have no completions. Pairs of which one side is missing, and turns without a key, are left out. Turns
    without a number stand first. If a conversation has different rows for a turn, all stay: `tie` numbers them from 1 by role and text. Equal rows count once.
    """
    side = lambda turns, name, other: turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.struct("role", "text").alias(name), F.lit(None).cast("struct<role:string,text:string>").alias(other))
    both = side(chosen, "chosen", "rejected").unionByName(side(rejected, "rejected", "chosen"))
    tied = Window.partitionBy("key", "turn", F.col("chosen").isNull()).orderBy("chosen", "rejected")
    numbered = both.repartition("key", "turn").withColumn("tie", F.dense_rank().over(tied))
    place = F.struct("turn", "tie")
    turns = numbered.groupBy("key", "turn", "tie").agg(F.min("chosen").alias("chosen"), F.min("rejected").alias("rejected"))
    splits = turns.groupBy("key").agg(
        F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), place)).alias("split"),
        F.count("chosen").alias("n_chosen"), F.count("rejected").alias("n_rejected")).where("n_chosen > 0 and n_rejected > 0")
    shared = F.col("split").isNull() | (place < F.col("split"))
    part = lambda name, turn: F.struct(F.lit(name).alias("part"), turn.alias("said"))
    parts = F.when(shared, F.array(part("prompt", F.col("chosen")))).otherwise(
        F.filter(F.array(part("chosen", F.col("chosen")), part("rejected", F.col("rejected"))), lambda p: p["said"].isNotNull()))
    laid_out = turns.join(splits, "key").select("key", "turn", "tie", F.explode(parts).alias("p"))
    learned = (F.col("p.part") != "prompt") & F.coalesce(F.col("p.said.role") == "assistant", F.lit(False))
    return laid_out.select(F.col("key").alias(key), "p.part", "turn", "tie", render_turn(F.col("p.said")).alias("rendered"), learned.alias("learned"))
