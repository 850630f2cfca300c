"""Rendering logged conversations for training, without repeated snapshots.

Chat services often log a conversation again after every reply, so that one
log entry is the beginning of the next.  A rolling hash over each
conversation's first turns tells these snapshots apart from whole
conversations: an entry whose turns are the first turns of a longer one is
dropped by an anti-join, and of equal entries one stays.  The others are
rendered with a chat template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.storage import stage

#: Marks before a turn's role, between role and text, and after the text.
TEMPLATE = ("<|turn|>", "\n", "<|end|>\n")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and hash all turns up to each.

    The hash is the exclusive or of one hash per turn, taken over the turn's
    number, role and text, so it grows with a running window and needs no
    array of turns.  Two such hashes with different seeds make 128 bits.  A
    turn without a ``conv_id`` is the only one of its conversation.
    """
    one = [F.xxhash64(F.lit(seed), "place", "role", "text") for seed in (1, 2)]
    single = turns.where("conv_id is null").withColumn("place", F.lit(1)).select(
        "conv_id", "place", "role", "text", *(h.alias(f"prefix{i}") for i, h in enumerate(one)), F.lit(1).alias("turns")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.where("conv_id is not null").withColumn("place", F.row_number().over(order))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    longest = F.max("place").over(Window.partitionBy("conv_id"))
    return placed.select(
        "conv_id", "place", "role", "text",
        *(F.bit_xor(h).over(running).alias(f"prefix{i}") for i, h in enumerate(one)),
        longest.alias("turns"),
    ).union(single)


def rendered_turn(role: Column, text: Column, template: tuple[str, str, str] = TEMPLATE) -> Column:
    """One turn in the template; marks that the text itself contains are taken out."""
    start, middle, end = template
    plain = text
    for mark in (start, end.strip()):
        plain = F.replace(plain, F.lit(mark), F.lit(""))
    return F.concat(F.lit(start), role, F.lit(middle), plain, F.lit(end))


def maximal_conversations(
    conversations: DataFrame, template: tuple[str, str, str] = TEMPLATE
) -> DataFrame:
    """The conversations that no longer one begins with, rendered as one text each.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role`` and
    ``text``.  Returns ``conv_id``, ``turns``, ``snapshots`` (equal logged
    conversations, itself included) and ``text``.  Of equal ones the smallest
    id stays.

    Exact repeats of a turn's row count once.  Different rows with one turn
    number are kept in order of role and text.  A null role or text is an empty
    one, and a null turn number comes first.  Nothing tells which rows without a
    ``conv_id`` belong together, so each is a conversation of one turn; it comes
    last among equal ones.  Other columns are not read.  An empty table gives an
    empty result.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    prefixes = stage(turn_prefixes(turns), "turn-prefixes")
    whole = prefixes.where("place = turns")
    begun = prefixes.where("place < turns").select("place", "prefix0", "prefix1").distinct()
    maximal = stage(
        whole.join(begun, ["place", "prefix0", "prefix1"], "left_anti")
        .groupBy("place", "prefix0", "prefix1")
        .agg(F.min("conv_id").alias("kept_id"), F.count(F.lit(1)).alias("snapshots"))
        .select("kept_id", F.col("place").alias("turns"), "snapshots", "prefix0", "prefix1"),
        "maximal-conversations",
    )
    rendered = rendered_turn(F.col("role"), F.col("text"), template).alias("text")
    texts = (
        prefixes.select("conv_id", "place", rendered)
        .join(maximal.select("kept_id", "turns", "snapshots"), F.col("conv_id") == F.col("kept_id"))
        .groupBy("conv_id", "turns", "snapshots")
        .agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("parts"))
        .select("conv_id", "turns", "snapshots", F.array_join("parts.text", "").alias("text"))
    )
    single = prefixes.where("conv_id is null").groupBy("prefix0", "prefix1").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    without_id = single.join(maximal.where("kept_id is null"), ["prefix0", "prefix1"]).select(
        F.col("kept_id").alias("conv_id"), "turns", "snapshots", rendered
    )
    return texts.union(without_id).withColumn("turns", F.col("turns").cast("bigint"))
