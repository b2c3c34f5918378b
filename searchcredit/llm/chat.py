"""Chat transcripts as training text, without the snapshots that longer transcripts contain.

Chat systems often log a conversation anew after every turn, so the log holds
many beginnings of the same conversation. Here every turn gets a hash of itself
and its place, and running sums of these hashes identify every beginning of
every conversation. A conversation whose whole is a proper beginning of another
is dropped by an anti-join; of equal conversations the one with the smallest
conv_id stays. What remains is rendered.

A long conversation is cut at range partitions and its running sums are carried
over, so no task needs a whole conversation; it is rendered in parts of
``part_turns`` turns, which put together in order are its text.

Defined results: turns are ordered by turn (null first), then by a hash of role
and text; a turn logged twice counts once; turns without a conv_id belong to no
conversation and are left out; a null role is rendered as "unknown", a null text
as empty. Control markers inside a text are broken up, so that a text cannot
open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.sources.tables import ensure_checkpoint_dir

PART_TURNS = 1000


def _carry(turns: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Add running sums over each conversation, in order of (turn, h), to turns cut into range partitions ``part``.

    Only conversations that cross a partition's edge need totals of earlier
    partitions, one for each edge at most: that table is broadcast.
    """
    here = Window.partitionBy("part", "conv_id").orderBy("turn", "h")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy("conv_id", "part").agg(*[F.sum(x).alias(f"_{k}") for k, x in sums.items()])
    before = totals.select("conv_id", "part", *[F.sum(f"_{k}").over(earlier).alias(f"_{k}") for k in sums]).where(
        " and ".join(f"_{k} is not null" for k in sums)
    )
    running = turns.withColumns({k: F.sum(x).over(here.rowsBetween(Window.unboundedPreceding, 0)) for k, x in sums.items()})
    return running.join(F.broadcast(before), ["conv_id", "part"], "left").withColumns(
        {k: F.col(k) + F.coalesce(F.col(f"_{k}"), F.lit(0)) for k in sums}
    ).drop(*[f"_{k}" for k in sums])


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its place and the rolling hash (a, b) of the conversation up to it."""
    ensure_checkpoint_dir(conversations.sparkSession)
    said = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    turns = turns.withColumn("h", F.xxhash64(*said)).repartitionByRange("conv_id", "turn", "h").withColumn("part", F.spark_partition_id())
    placed = _carry(turns.checkpoint(), {"place": F.lit(1).cast("bigint")})
    own = {"own_a": F.xxhash64("place", "h", *said).cast("decimal(20,0)"), "own_b": F.hash("h", "place", *said).cast("bigint")}
    return _carry(placed.withColumns(own), {"a": F.col("own_a"), "b": F.col("own_b")})


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, copies) of the conversations that are no beginning of a longer one."""
    ends = turns.groupBy("conv_id").agg(F.max(F.struct("place", "a", "b")).alias("end")).select("conv_id", "end.*")
    ends = ends.groupBy("place", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    begun = turns.where("place > 1").select(
        (F.col("place") - 1).alias("place"), (F.col("a") - F.col("own_a")).alias("a"), (F.col("b") - F.col("own_b")).alias("b")
    ).distinct()
    longer = [ends[k] == begun[k] for k in ("place", "a", "b")]
    return ends.join(begun, longer, "left_anti").select("conv_id", F.col("place").alias("turns"), "copies")


def rendered(role: Column, text: Column) -> Column:
    """One turn between start and end markers."""
    safe = lambda x: F.replace(x, F.lit("<|"), F.lit("< |"))
    return F.concat(
        F.lit("<|im_start|>"), safe(F.coalesce(role, F.lit("unknown"))), F.lit("\n"),
        safe(F.coalesce(text, F.lit(""))), F.lit("<|im_end|>\n"),
    )


def format_chats(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """(conv_id, part, turns, copies, text): maximal conversations as text; turns and copies are the conversation's."""
    turns = numbered_turns(conversations).checkpoint()
    part = F.floor((F.col("place") - 1) / part_turns).alias("part")
    line = F.struct("place", rendered(F.col("role"), F.col("text")).alias("line"))
    kept = turns.select("conv_id", part, line.alias("line")).join(maximal_conversations(turns), "conv_id")
    parts = kept.groupBy("conv_id", "part", "turns", "copies").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    return parts.select("conv_id", "part", "turns", "copies", F.array_join("lines.line", "").alias("text"))
