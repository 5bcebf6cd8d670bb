"""Positions of rows within groups without putting a whole group into one task.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group inside a single task,
so a group holding a third of the rows becomes a third of the job on one core. Here the
rows are instead range-partitioned on (group, order): Spark samples the keys, so a hot
group is split across many partitions. Each partition numbers its rows locally, a small
table of per-(partition, group) counts gives each block its offset, and the position is
offset + local index. The numbered rows are checkpointed first so partition ids and row
ids stay fixed when a stage is recomputed after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.session import cut_lineage


def positions_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in its group under ``order``.

    ``order`` must make rows distinct up to identical rows (identical rows get
    consecutive positions in an arbitrary but fixed order).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A row id as the last key lets range partitioning split even a group of identical
    # rows; the numbered result is checkpointed, so every later use sees the same ids.
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order) + [F.col("_tie")]
    ranged = (
        tagged.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .drop("_tie")
    )
    ranged = cut_lineage(ranged)
    blocks = ranged.groupBy("_pid", *groups).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    cond = [ranged["_pid"] == blocks["_pid"]] + [ranged[g].eqNullSafe(blocks[g]) for g in groups]
    joined = ranged.join(blocks, cond, "inner").select(ranged["*"], blocks["_first"], blocks["_offset"])
    return joined.withColumn(name, (F.col("_offset") + F.col("_rid") - F.col("_first")).cast("bigint")).drop(
        "_pid", "_rid", "_first", "_offset"
    )


def running_sums_before(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str = "before",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that precede each row in its group.

    Same layout as ``positions_within_groups``: a range-partitioned, checkpointed copy, a
    running sum inside each (partition, group) block, and block offsets from a small
    table of block totals. ``order`` must be unique within a group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = cut_lineage(df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(local_w), F.lit(0)))
    blocks = ranged.groupBy("_pid", *groups).agg(F.sum(value).alias("_s"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_s").over(before), F.lit(0))).drop("_s")
    cond = [local["_pid"] == blocks["_pid"]] + [local[g].eqNullSafe(blocks[g]) for g in groups]
    joined = local.join(blocks, cond, "inner").select(local["*"], blocks["_offset"])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_pid", "_local", "_offset")
