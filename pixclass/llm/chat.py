"""Chat logs rendered as training text, without the snapshots that later logs repeat.

Services often log a chat again after every turn, so most logs are beginnings of
longer ones. Each turn gets a hash of the conversation up to and including it. A
conversation whose last hash also occurs before the end of another one is such a
beginning and is left out; of equal conversations the smallest id stays. Long
conversations are hashed and rendered in parts, so none has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixclass.llm.storage import materialize, table

PART_TURNS = 256


def _turns(log: DataFrame) -> DataFrame:
    """The log without rows that lack a ``conv_id``; a missing turn comes first, missing text is empty."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1).cast("long"))
    return log.where("conv_id is not null").select(
        "conv_id",
        turn.alias("turn"),
        F.floor(turn / PART_TURNS).alias("part"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def maximal_conversations(log: DataFrame) -> DataFrame:
    """``conv_id`` of each conversation that no longer one begins with.

    Turns are compared by number, role and text; repeated rows count once.
    """
    hashes = [F.xxhash64(F.lit(seed), "turn", "role", "text").alias(f"h{seed}") for seed in (1, 2)]
    turns = materialize(_turns(log).select("conv_id", "part", "turn", *hashes).distinct(), "turn-hashes")
    parts = turns.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("p1"), F.bit_xor("h2").alias("p2"))
    in_order = Window.partitionBy("conv_id").orderBy("part")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "conv_id",
        "part",
        F.coalesce(F.bit_xor("p1").over(before), F.lit(0)).alias("b1"),
        F.coalesce(F.bit_xor("p2").over(before), F.lit(0)).alias("b2"),
        F.lead("part").over(in_order).isNotNull().alias("later_part"),
    )
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "h1", "h2")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = turns.select(
        "conv_id",
        "part",
        F.bit_xor("h1").over(so_far).alias("r1"),
        F.bit_xor("h2").over(so_far).alias("r2"),
        F.lead("turn").over(within).isNotNull().alias("later_turn"),
    )
    prefixes = materialize(
        running.join(parts, ["conv_id", "part"]).select(
            "conv_id",
            F.col("r1").bitwiseXOR(F.col("b1")).alias("r1"),
            F.col("r2").bitwiseXOR(F.col("b2")).alias("r2"),
            (F.col("later_turn") | F.col("later_part")).alias("goes_on"),
        ),
        "turn-prefixes",
    )
    whole = prefixes.where(~F.col("goes_on")).groupBy("r1", "r2").agg(F.min("conv_id").alias("conv_id"))
    return whole.join(prefixes.where("goes_on").select("r1", "r2").distinct(), ["r1", "r2"], "left_anti").select("conv_id")


def render_turn(turn: Column) -> Column:
    """A turn between the markers of the common ``im_start`` chat template."""
    return F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"), turn["text"], F.lit("<|im_end|>\n"))


def render_conversations(log: DataFrame) -> DataFrame:
    """``(conv_id, part, turns, text)`` for every maximal conversation of ``log(conv_id, turn, role, text)``.

    A conversation has one row for every 256 turn numbers that it uses, in order of ``part``.
    """
    kept = materialize(maximal_conversations(log), "maximal-conversations")
    turns = _turns(log).join(kept, "conv_id", "left_semi")
    told = turns.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    return told.select(
        "conv_id", "part", F.size("turns").alias("turns"), F.array_join(F.transform("turns", render_turn), "").alias("text")
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations, collapsed to the maximal ones and rendered."""
    return render_conversations(table(spark, data_dir, "conversations"))
