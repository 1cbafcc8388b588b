"""Collapse logged conversation snapshots and render the rest as chat text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Text around each turn; the role goes between the first two parts.
TURN_MARKS = ("<|im_start|>", "\n", "<|im_end|>\n")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Find the conversations that no longer conversation continues.

    A service that logs the whole history at every reply leaves one snapshot per turn.
    From (conv_id, turn, role, text) this returns (conv_id, n_turns) of the conversations
    whose turns are not the beginning of a longer one. Of equal conversations the one with
    the smallest conv_id stays.

    Turns are ordered by turn, then role, then text; repeated rows count once. A null role
    or text equals only another null. Rows without conv_id belong to no conversation and
    are left out, and so are other columns. An empty table gives an empty result.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    keyed = (turns.select("conv_id", "turn", "role", "text").where("conv_id is not null")
             .distinct().withColumn("place", F.row_number().over(order)))
    # A prefix's hash is the running XOR of hashes of (place, role, text): equal turns in
    # equal places give equal prefixes. Two hashes make 128 bits.
    parts = [F.isnull("role"), F.coalesce("role", F.lit("")), F.isnull("text"), F.coalesce("text", F.lit(""))]
    hashed = keyed.select("conv_id", "place", F.xxhash64("place", *parts).alias("x"),
                          F.xxhash64(F.lit("second"), *parts, "place").alias("y"))
    running = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = hashed.select("conv_id", "place", F.bit_xor("x").over(running).alias("x"),
                             F.bit_xor("y").over(running).alias("y"),
                             F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull().alias("whole"))
    # One row per distinct prefix: whether a longer conversation continues it, and which
    # conversation ends there. Copies meet before the shuffle.
    ends = (prefixes.groupBy("place", "x", "y")
            .agg(F.bool_or(~F.col("whole")).alias("continued"),
                 F.min(F.when(F.col("whole"), F.col("conv_id"))).alias("conv_id")))
    continued = ends.where("continued").select("place", "x", "y")
    return (ends.where("conv_id is not null").join(continued, ["place", "x", "y"], "left_anti")
            .select("conv_id", F.col("place").cast("long").alias("n_turns")))


def render_chats(turns: DataFrame, marks: tuple[str, str, str] = TURN_MARKS) -> DataFrame:
    """Return (conv_id, n_turns, chat): the maximal conversations as one text each, with
    every turn between marks. A null role renders as ``user`` and a null text as empty."""
    start, middle, end = marks
    kept = maximal_conversations(turns)
    turn = F.struct("turn", "role", "text")
    rows = (turns.select("conv_id", "turn", "role", "text").join(kept, "conv_id")
            .groupBy("conv_id", "n_turns").agg(F.sort_array(F.collect_set(turn)).alias("turns")))
    said = F.transform("turns", lambda t: F.concat(F.lit(start), F.coalesce(t["role"], F.lit("user")), F.lit(middle),
                                                   F.coalesce(t["text"], F.lit("")), F.lit(end)))
    return rows.select("conv_id", "n_turns", F.array_join(said, "").alias("chat"))
