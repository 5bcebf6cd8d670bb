"""Exact search for the rows with the largest inner product, by pairs of cover trees.

Rows and queries are each indexed in blocks, one cover tree per block. Every block of rows
meets every block of queries; inside such a pair, groups of rows are skipped against whole
groups of queries when their covering radii show that no row can reach the worst kth score
of the group. The best of each pair are merged per query.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.llm import cover_tree
from lakewright.llm.learning import thin_out
from lakewright.llm.udfs import column
from lakewright.session import cut_lineage
from lakewright.tables import read_table

BLOCK_ROWS = 4096
TREES_TOGETHER = 64  # trees of rows that meet a block of queries in one task
FLOOR_ROWS = 1024  # rows that give every query a first bound; they never limit the result


def whole_vectors(vectors: DataFrame, vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if a component is null or not finite."""
    values = column(vector).cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(values, lambda x: F.floor(x * scale)))


def _trees(rows: DataFrame, floor: bytes | None = None, k: int = 0) -> DataFrame:
    """One row per block of up to BLOCK_ROWS vectors of one length: its length and its tree."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, list[int]]]] = {}

        def tree(length: int) -> pa.RecordBatch:
            ids, vectors = zip(*held.pop(length), strict=True)
            built = cover_tree.build(np.array(ids, np.int64), np.array(vectors, np.int64).reshape(len(ids), length))
            if floor is not None:
                built = built, _floor(built, pickle.loads(floor), k)
            return pa.RecordBatch.from_arrays([pa.array([length], pa.int32()), pa.array([pickle.dumps(built)], pa.binary())], ["length", "tree"])

        for batch in batches:
            for row, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.setdefault(len(vector), []).append((row, vector))
                if len(held[len(vector)]) == BLOCK_ROWS:
                    yield tree(len(vector))
        for length in [*held]:
            yield tree(length)

    return rows.mapInArrow(index, "length int, tree binary")


def _floor(queries: cover_tree.CoverTree, sample: list[tuple[int, list[int]]], k: int) -> np.ndarray:
    """For each query, a score that at least ``k`` rows reach."""
    alike = [(i, v) for i, v in sample if len(v) == queries.vectors.shape[1]]
    if len(alike) <= k:
        return np.full(len(queries.ids), -np.inf)
    ids, vectors = np.array([i for i, _ in alike]), np.array([v for _, v in alike], np.float64).reshape(len(alike), -1)
    scores = queries.vectors @ vectors.T
    scores[queries.ids[:, None] == ids] = -np.inf
    return np.partition(scores, -k, 1)[:, -k]


def nearest_rows(vectors: DataFrame, queries: Column, k: int = 5, row: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` rows of highest inner product for each row that ``queries`` selects.

    Returns query_id, rank (from 1), the row's id as ``row``, and score; ties go to the
    smaller id, and fewer rows are returned where there are fewer. Components are scaled and
    rounded down to whole numbers. Rows with a null id, a null vector or a component that is
    null or not finite take no part. Only vectors of equal length meet. Rows that share an
    id never meet, a repeated row is listed once, and a repeated query is one query. Rows of
    one id with different vectors are each listed. Scores are exact up to 2^53.
    """
    rows = vectors.select(column(row).cast("long").alias("id"), whole_vectors(vectors, vector, scale).alias("vector"), F.coalesce(queries, F.lit(False)).alias("query"))
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL")
    sample = thin_out(rows.select("id", "vector"), F.col("id"), FLOOR_ROWS).dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(FLOOR_ROWS).collect()
    floor = pickle.dumps([(r["id"], r["vector"]) for r in sample])

    asked = cut_lineage(_trees(rows.where("query").select("id", "vector").dropDuplicates(), floor, k).withColumn("block", F.monotonically_increasing_id()))
    # Copies go before the search: there they would take places among the k best of a block.
    indexed = cut_lineage(_trees(rows.select("id", "vector").dropDuplicates()).withColumn("number", F.monotonically_increasing_id()))
    # A stated set of queries against all rows, block by block: each tree of rows goes once
    # to each block of queries of the same vector length. A block of queries is repeated for every
    # part of the trees, so that no task gets the whole index.
    parts = max(1, indexed.count() // TREES_TOGETHER)
    part = F.pmod(F.xxhash64("number"), F.lit(parts))
    numbers = asked.groupBy("length").agg(F.collect_list("block").alias("blocks"))
    pairs = indexed.join(numbers, "length").select("tree", part.alias("part"), F.explode("blocks").alias("block"))
    repeated = asked.select("block", F.col("tree").alias("asked"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    pairs = pairs.join(repeated, ["block", "part"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, packed in zip(batch["tree"], batch["asked"], strict=True):
                wanted, known = pickle.loads(packed)
                best = cover_tree.Best(wanted, k, known)
                cover_tree.search(wanted, pickle.loads(tree), best)
                at, column_ = np.nonzero(best.scores > -np.inf)
                yield pd.DataFrame({"query_id": wanted.ids[at], "id": best.ids[at, column_], "score": best.scores[at, column_].astype(np.int64)})

    found = pairs.select("tree", "asked").mapInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(row), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, against all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_rows(vectors, F.col("vec_id") % 50 == 0)
