"""Collapse logged conversation snapshots and render what is left as training text.

Chat services often log the whole conversation after every turn, so that most logged
conversations are beginnings of longer ones. A hash over the first n turns, for every n,
finds them: a conversation whose full hash is also the hash of a longer one's beginning is
dropped by an anti-join. Texts are moved only once, to render the conversations that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _running_hashes(turns: DataFrame) -> DataFrame:
    """For each conversation and n, a 128-bit hash of its first n turns.

    Hashes of single turns, each salted with its place, are combined by exclusive or, which
    a running window does without gathering texts.
    """
    order = ["turn", "role", "text_hash", "text_hash_2"]
    turns = turns.select("conv", "turn", "role", F.xxhash64("text").alias("text_hash"),
                         F.xxhash64(F.lit("second"), "text").alias("text_hash_2"))
    in_order = Window.partitionBy("conv").orderBy(*order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = F.struct(*order).eqNullSafe(F.lag(F.struct(*order)).over(in_order))
    placed = (turns.withColumn("repeated", same).where(~F.col("repeated"))
              .withColumn("n", F.row_number().over(in_order)))
    combined = lambda *columns: F.bit_xor(F.xxhash64("n", "role", *columns)).over(so_far)
    return placed.select(
        "conv", "n", combined("text_hash").alias("h1"), combined("text_hash_2").alias("h2"),
        F.lead("n").over(in_order).isNull().alias("last"))


def maximal(turns: DataFrame) -> DataFrame:
    """Conversations that begin no other: columns ``conv`` and ``n_turns``."""
    hashes = _running_hashes(turns)
    begun = hashes.where(~F.col("last")).select("n", "h1", "h2").distinct()
    # Of equal conversations, the one with the smallest id stands for all.
    whole = hashes.where("last").groupBy("n", "h1", "h2").agg(F.min("conv").alias("conv"))
    return (whole.join(begun, ["n", "h1", "h2"], "left_anti")
            .select("conv", F.col("n").alias("n_turns")))


def _plain(text: Column) -> Column:
    """Text in which the markers of turns have been broken up."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation that is not the beginning of another one, rendered.

    Returns ``id_col``, ``n_turns`` and ``chat``. Turns stand in order of number, then role
    and text where a number repeats; a turn delivered twice counts once. Null texts are
    empty, null roles read "user", null turn numbers come first. Rows without a
    conversation id are left out, as nothing says which of them belong together.
    """
    named = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("user")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"))
    render = lambda t: F.concat(F.lit(TURN_START), _plain(t["role"]), F.lit("\n"),
                                _plain(t["text"]), F.lit(TURN_END))
    # The hash order of equal turn numbers only decides what counts as equal; texts decide
    # how they are read.
    ordered = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return (named.join(maximal(named), "conv").groupBy("conv")
            .agg(F.first("n_turns").cast("bigint").alias("n_turns"), ordered.alias("turns"))
            .select(F.col("conv").alias(id_col), "n_turns",
                    F.array_join(F.transform("turns", render), "\n").alias("chat")))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All maximal conversations as training text."""
    return format_chats(read_table(spark, tables_dir, "conversations"))
