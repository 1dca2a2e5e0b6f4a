"""Weighted rendezvous sharding.

Every shard draws a score for a record from the hash of the record's key and the
shard's number, and the best score takes the record. A new shard therefore takes
records only into itself, and a removed one gives up only its own.

The key decides alone, so equal keys share a shard; a null key is a key like any
other. No text is moved to assign shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from checkmart.llm.shared import stored
from checkmart.sources.tables import read_table

ROWS_PER_BLOCK = 10_000


def shard_of(key: str | Column, weights: list[float]) -> Column:
    """The shard (0, 1, ...) of a record key, each shard drawing in proportion to its weight.

    A shard's score is -log(u) / weight with u drawn in (0, 1) from the hash; the least wins.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must hold at least one number, all above zero")
    key = F.col(key) if isinstance(key, str) else key

    def score(shard: int, weight: float) -> Column:
        drawn = F.xxhash64(F.lit(shard), key.isNull(), key).bitwiseAND((1 << 52) - 1)
        return F.struct((-F.log((drawn + 0.5) / float(1 << 52)) / weight).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(k, w) for k, w in enumerate(weights)]
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(rows: DataFrame, shard: str, order: list[str], rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as column ``slot``.

    Rows are numbered within hashed blocks of about ``rows_per_block``, then moved up
    by the sizes of the shard's earlier blocks, so no task holds a whole shard.
    """
    blocks = max(1, math.ceil(rows.count() / rows_per_block))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    sizes = dealt.groupBy(shard, "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    place = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(*order))
    return (dealt.withColumn("_place", place).join(starts, [shard, "_block"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_block", "_place", "_start"))


def shard_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, and its shard once one more shard is added."""
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of("doc_id", [1.0] * shards).alias("shard"),
        shard_of("doc_id", [1.0] * (shards + 1)).alias("grown_shard"))
    rows = stored(rows, "sharded")
    return with_slots(rows, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
