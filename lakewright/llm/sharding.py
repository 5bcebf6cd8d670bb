"""Uniform random shuffles into shards of exact size.

How many rows each input partition sends to each shard is drawn first, as one table of
counts whose margins are the partitions' rows and the shards' sizes. Each partition then
deals its rows by a random permutation that has exactly these counts, and every shard is
permuted again. The result is a uniform shuffle, with shard sizes at most one apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from lakewright.llm.udfs import column
from lakewright.operators.ordering import positions_within_groups
from lakewright.session import cut_lineage
from lakewright.tables import read_table

SHARDS = 8
_NUMPY_LIMIT = 10**9  # numpy draws from no larger urns


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls from an urn of good and bad ones are good."""
    if good + bad < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, draws))
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    at_mode = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode) - log_choose(good + bad, draws))
    left, up, down, p_up, p_down = rng.random() - at_mode, mode, mode, at_mode, at_mode
    while left > 0 and (up < high or down > low):  # walk outwards from the likeliest count
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def count_table(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    table = np.zeros((len(rows), shards), np.int64)
    for i, n in enumerate(rows):
        rest = sum(room)
        for s in range(shards):
            rest -= room[s]
            table[i, s] = k = draw_hypergeometric(rng, room[s], rest, n) if n else 0
            room[s] -= k
            n -= k
    return table


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``df`` plus shard (from 0) and slot, the row's place in its shard (from 0, no gaps).

    Rows may hold anything, nulls and repeats included; each is dealt on its own. ``df`` is
    checkpointed, so that the partitions stay as counted. The driver keeps ``shards``
    numbers per partition. Columns of ``df`` named like a result are replaced.
    """
    fixed = cut_lineage(df.select(*[column(c) for c in df.columns if c.lower() not in ("shard", "slot")]))
    counted = fixed.groupBy(F.spark_partition_id().alias("part")).count().collect()
    rows = [0] * fixed.rdd.getNumPartitions()
    for r in counted:
        rows[r["part"]] = r["count"]
    table = df.sparkSession.sparkContext.broadcast(count_table(rows, shards, seed))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        order = np.repeat(np.arange(shards, dtype=np.int32), table.value[part])
        np.random.default_rng([seed, part]).shuffle(order)
        for batch in batches:
            dealt = pa.array(order[at : at + batch.num_rows])
            at += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, dealt], [*batch.schema.names, "shard"])

    schema = StructType([*fixed.schema.fields]).add("shard", IntegerType())
    dealt = fixed.mapInArrow(deal, schema).withColumn("__key", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
    return positions_within_groups(dealt, ["shard"], [F.col("__key")], "slot").drop("__key")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
