"""Chat transcripts from logs that save a conversation again after every turn.

Such a log holds each conversation many times, every copy one turn longer. A rolling
hash over the turns gives every prefix of every conversation a key; a conversation
whose whole key is a proper prefix key of another is a snapshot and is dropped. Of
equal conversations the one with the smallest id stays. The rest are rendered.

Turns are read in the order of ``turn``. Exactly repeated rows count once. Different
rows under one turn number are all kept, ordered by role and text. A null role or
text is rendered as an empty one. Rows without a conversation id or turn number
belong to no place in a conversation and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from checkmart.llm.shared import stored
from checkmart.sources.tables import read_table

#: Turn numbers are hashed in blocks of this size, so one endless conversation spans many tasks.
BLOCK = 256


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def prefix_keys(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """(conv_id, turn, a, b, last): the key of each conversation up to and with each turn.

    The key is the running exclusive-or of two turn hashes. It is built per block of
    turns and then carried over the conversation's blocks. ``last`` marks the whole.
    """
    by_turn = turns.groupBy("conv_id", "turn", F.floor(F.col("turn") / block).alias("block")).agg(
        F.bit_xor(_turn_hash(1)).alias("a"), F.bit_xor(_turn_hash(2)).alias("b"))
    within = Window.partitionBy("conv_id", "block").orderBy("turn")
    running = by_turn.select("conv_id", "turn", "block", F.bit_xor("a").over(within).alias("a"), F.bit_xor("b").over(within).alias("b"))
    blocks = by_turn.groupBy("conv_id", "block").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("turn").alias("end"))
    conv = Window.partitionBy("conv_id").orderBy("block")
    earlier = conv.rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        "conv_id", "block", F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)).alias("carry_a"),
        F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)).alias("carry_b"),
        F.when(F.lead("block").over(conv).isNull(), F.col("end")).alias("end"))
    return running.join(carried, ["conv_id", "block"]).select(
        "conv_id", "turn", F.col("a").bitwiseXOR(F.col("carry_a")).alias("a"), F.col("b").bitwiseXOR(F.col("carry_b")).alias("b"),
        F.coalesce(F.col("turn") == F.col("end"), F.lit(False)).alias("last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_copies) of each conversation that is no proper prefix of another one."""
    keys = stored(prefix_keys(turns), "turn-prefixes")
    whole = keys.where("last").groupBy("turn", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    inner = keys.where("not last").select("turn", "a", "b").distinct()
    return whole.join(inner, ["turn", "a", "b"], "left_anti").select("conv_id", "n_copies")


def render(turns: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>") -> DataFrame:
    """(conv_id, n_turns, chat): one row per conversation, whatever its length and turn numbers.

    The turns stand in order, each between role header and end mark. Marks inside a text get a
    space after their first character, so no text can open or close a turn. A transcript must
    fit one row (2 GB).
    """
    def clean(c: str) -> Column:
        text = F.coalesce(F.col(c), F.lit(""))
        for mark in (opening, closing):
            text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
        return text

    line = F.concat(F.lit(opening), clean("role"), F.lit("\n"), clean("text"), F.lit(f"{closing}\n"))
    said = F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line"))))
    return turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.array_join(F.transform(said, lambda x: x["line"]), "").alias("chat"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render the maximal conversations of a log; ``n_copies`` counts equal ones."""
    turns = (conversations.select("conv_id", "turn", "role", "text")
             .where("conv_id is not null and turn is not null").distinct())
    kept = stored(maximal_conversations(turns), "maximal-conversations")
    return render(turns.join(kept.select("conv_id"), "conv_id", "left_semi")).join(kept, "conv_id")


def chat_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Training transcripts of every distinct complete conversation."""
    return format_chats(read_table(spark, root, "conversations"))
