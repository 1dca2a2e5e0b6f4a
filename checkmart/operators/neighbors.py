"""The next or previous row within a group, without gathering a group into one task.

A window partitioned by the group key sends each group to one task, so a key
holding a large share of the rows is sorted by a single task. Here the global
order of (group, order) is cut into slices instead, so a hot group spans several
tasks. The window then runs per (group, slice), and the one row per slice whose
neighbour sits in the next (or previous) slice is completed from a table of slice
edges, which has one row per slice and is therefore safe to broadcast.

The cuts are found once, in a pass over the key columns, and a row's slice follows
from its keys and the cuts alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _all(conds):
    return reduce(lambda a, b: a & b, conds)


def _slice_of(key: Column, cuts: str, n: int) -> Column:
    """How many of the ``n`` sorted values in column ``cuts`` are at most ``key``, by halving."""
    def halve(range_: Column, _: Column) -> Column:
        low, high = range_["low"], range_["high"]
        middle = F.floor((low + high) / 2).cast("int")
        below = (low < high) & (F.get(cuts, middle) <= key)
        return F.struct(F.when(below, middle + 1).otherwise(low).alias("low"), F.when(below, high).otherwise(middle).alias("high"))

    whole = F.struct(F.lit(0).alias("low"), F.lit(n).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(n.bit_length())), whole, halve)["low"]


def _sliced(df: DataFrame, keys: list[str], num_slices: int | None) -> DataFrame:
    """Add ``_slice``: the row's part of the order of ``keys``, ascending, NULLs first."""
    sort = [F.col(k).asc_nulls_first() for k in keys]
    spread = df.select(*keys)
    spread = spread.repartitionByRange(num_slices, *sort) if num_slices else spread.repartitionByRange(*sort)
    key = F.struct(*keys)
    starts = spread.groupBy(F.spark_partition_id()).agg(F.min(key).alias("at")).agg(F.sort_array(F.collect_list("at")).alias("cuts"))
    found = starts.collect()
    cuts = df.sparkSession.createDataFrame(found, starts.schema).scalar()
    return df.withColumn("_cuts", cuts).withColumn("_slice", _slice_of(key, "_cuts", len(found[0].cuts))).drop("_cuts")


def _neighbor_columns(ranged: DataFrame, by: list[str], order: list[str], values: list[str], direction: str, prefix: str) -> DataFrame:
    """The rows of ``ranged``, each with ``values`` of its neighbour."""
    keys = list(by) + list(order)
    shift = F.lead if direction == "next" else F.lag
    w = Window.partitionBy(*by, "_slice").orderBy(*[F.col(k).asc_nulls_first() for k in order])
    local = ranged.select("*", shift(F.lit(True)).over(w).alias("_has"),
                          *[shift(F.col(v)).over(w).alias(f"_w_{v}") for v in values])

    edge = F.struct(*[F.col(k).alias(k) for k in keys], *[F.col(v).alias(v) for v in values if v not in keys])
    slices = ranged.groupBy("_slice").agg(F.min(edge).alias("_first"), F.max(edge).alias("_last"))
    ws = Window.orderBy("_slice")
    if direction == "next":
        edges = slices.select("_slice", F.col("_last").alias("_edge"), F.lead("_first").over(ws).alias("_other"))
    else:
        edges = slices.select("_slice", F.col("_first").alias("_edge"), F.lag("_last").over(ws).alias("_other"))

    joined = local.join(F.broadcast(edges), "_slice", "left")
    at_edge = _all([F.col(k).eqNullSafe(F.col("_edge")[k]) for k in keys])
    same_group = F.col("_other").isNotNull()
    if by:
        same_group = same_group & _all([F.col(k).eqNullSafe(F.col("_other")[k]) for k in by])
    cross = F.coalesce(at_edge & same_group & F.col("_has").isNull(), F.lit(False))
    return joined.select(
        *ranged.columns,
        *[F.when(cross, F.col("_other")[v]).otherwise(F.col(f"_w_{v}")).alias(f"{prefix}{v}") for v in values],
        (F.coalesce(F.col("_has"), F.lit(False)) | cross).alias(f"{prefix}exists"),
    )


def with_neighbor(df: DataFrame, by: list[str], order: list[str], values: list[str],
                  direction: str = "next", prefix: str = "_nb_", num_slices: int | None = None) -> DataFrame:
    """Add ``<prefix><v>`` (the value of ``v`` on the next or previous row of the
    same ``by`` group in ``order``, ascending, NULLs first) and ``<prefix>exists``.

    ``order`` should end with a unique tie-breaker so the neighbour is defined.
    ``num_slices`` fixes the number of slices; by default adaptive execution
    sizes them.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    ranged = _sliced(df, [*by, *order], num_slices)
    return _neighbor_columns(ranged, by, order, values, direction, prefix).drop("_slice")


def with_runs(df: DataFrame, by: list[str], order: list[str], values: list[str], ends: Column,
              prefix: str = "_nb_", num_slices: int | None = None) -> DataFrame:
    """Number the runs of successive rows within each ``by`` group, from 1, as ``run_no``.

    ``ends`` tells whether a row is the last of its run. It may compare the row with the next one,
    whose ``values`` are added as in ``with_neighbor``; a group's last row always ends a run.

    Runs are counted within each slice. Only the first group of a slice can have begun before it, so
    the runs to add from earlier slices are one number per slice.
    """
    nearby = _neighbor_columns(_sliced(df, [*by, *order], num_slices), by, order, values, "next", prefix)
    ended = (~F.col(f"{prefix}exists") | F.coalesce(ends, F.lit(False))).cast("bigint")
    w = Window.partitionBy(*by, "_slice").orderBy(*[F.col(k).asc_nulls_first() for k in order])
    counted = nearby.withColumn("_end", ended).withColumn("_ended", F.sum("_end").over(w))

    group = F.struct(F.lit(0).alias("_"), *by)
    slices = counted.groupBy("_slice").agg(F.min(group).alias("_first"), F.max(F.struct(group.alias("group"), F.col("_ended").alias("n"))).alias("_last"))
    so_far = F.sum("_last.n").over(Window.partitionBy("_last.group").orderBy("_slice"))
    ws = Window.orderBy("_slice")
    earlier = (slices.withColumn("_so_far", so_far)
               .select("_slice", "_first", F.lag("_last.group").over(ws).alias("_before"), F.lag("_so_far").over(ws).alias("_carried"))
               .where(F.col("_first") == F.col("_before")).select("_slice", F.col("_first").alias("_group"), "_carried"))
    carried = F.when(F.col("_group") == group, F.col("_carried"))
    return counted.join(F.broadcast(earlier), "_slice", "left").select(
        *df.columns, *[f"{prefix}{v}" for v in values], f"{prefix}exists",
        (F.col("_ended") - F.col("_end") + 1 + F.coalesce(carried, F.lit(0))).alias("run_no"))
