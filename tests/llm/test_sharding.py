"""Shards follow their weights, move few records when one is added, and number rows without gaps."""

from __future__ import annotations

from pyspark.sql import functions as F

from checkmart.llm import sharding as sh


def test_weights_and_growth(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("k"))
    rows = keys.select(sh.shard_of("k", [1, 1, 2]).alias("old"), sh.shard_of("k", [1, 1, 2, 1]).alias("new")).collect()
    share = [sum(r.old == s for r in rows) / len(rows) for s in range(3)]
    assert all(abs(a - b) < 0.02 for a, b in zip(share, [0.25, 0.25, 0.5]))
    moved = [r for r in rows if r.old != r.new]
    assert all(r.new == 3 for r in moved) and abs(len(moved) / len(rows) - 0.2) < 0.02


def test_slots_are_gapless_with_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None, 0), (None, 0), (5, 1), (5, 1), (5, 0)] + [(i, i % 3) for i in range(500)], "k long, shard int")
    out = sh.with_slots(rows, "shard", ["k"], rows_per_block=20).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s"))
    for r in out.collect():
        assert r.s == list(range(len(r.s)))


def test_null_key_and_empty_table(spark):
    one = spark.createDataFrame([(None,), (None,)], "k long").select(sh.shard_of("k", [1, 1]).alias("s")).collect()
    assert one[0].s == one[1].s in (0, 1)
    assert sh.with_slots(spark.createDataFrame([], "k long, shard int"), "shard", ["k"]).count() == 0
