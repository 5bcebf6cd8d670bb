"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.session import cut_lineage


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """Link the larger (or, if ``small``, the smaller) neighbours of each node to its least one.

    Minima are combined before the shuffle and joined back, so the edges of a node with
    very many neighbours never gather in one task.
    """
    both = edges if small else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    if small:
        linked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    else:
        linked = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.where(F.col("a") != F.col("b")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it is linked to, for all but the roots.

    ``edges`` has columns a and b of one ordered type, neither null. Stars are rebuilt in
    turn around larger and smaller neighbours until nothing changes, in a number of passes
    that grows with the logarithm of the longest chain. Each pass is checkpointed.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    now, before = cut_lineage(now), None
    while True:
        sums = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before or not sums[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = sums
        now = cut_lineage(_stars(_stars(now, small=False), small=True))
