"""Mining hard negatives: rows of another label that score nearly as high as a positive.

Every vector stores its angles to a few reference directions. By the triangle inequality on
the sphere they bound the angle between any two vectors, hence their cosine and, times both
norms, their inner product. Only rows whose bounds overlap the scores in question are scored
exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.llm.learning import thin_out
from lakewright.llm.top_k import whole_vectors
from lakewright.llm.udfs import column, with_fields
from lakewright.session import cut_lineage
from lakewright.tables import read_table

BLOCK_ROWS = 32_768  # most rows, and most anchors, that meet in one task
REFERENCES = 16
SAMPLE_ROWS = 1_024  # rows among which the reference directions are chosen
_ANGLE_ERROR = 1e-6  # more than the rounding of an angle can reach


def reference_directions(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Up to ``count`` unit vectors that lie far apart, taken from ``vectors``."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    chosen: list[np.ndarray] = []
    nearest = np.full(len(units), -np.inf)
    while len(units) and len(chosen) < count and (not chosen or nearest.min() < 1 - 1e-9):
        chosen.append(units[int(nearest.argmin())])
        nearest = np.maximum(nearest, units @ chosen[-1])
    return np.array(chosen).reshape(len(chosen), vectors.shape[1])


def angles_to(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The norm of each vector and its angle to each reference."""
    norms = np.linalg.norm(vectors, axis=1)
    return norms, np.arccos(np.clip(vectors @ references.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


def score_bounds(norm: float, angles: np.ndarray, norms: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that one vector can have with each of several others."""
    if others.shape[1]:
        apart = np.abs(others - angles).max(1)
        total = others + angles
        together = np.minimum(total, 2 * np.pi - total).min(1)
    else:
        apart, together = np.zeros(len(norms)), np.full(len(norms), np.pi)
    scale = norm * norms
    slack = 1 + 1e-9 * scale
    low = scale * np.cos(np.minimum(together + _ANGLE_ERROR, np.pi)) - slack
    return low, scale * np.cos(np.maximum(apart - _ANGLE_ERROR, 0)) + slack


def _array(values: pd.Series, dtype: type) -> np.ndarray:
    return np.array(values.tolist(), dtype).reshape(len(values), -1) if len(values) else np.zeros((0, 0), dtype)


def _positives(rows: pd.DataFrame, anchors: pd.DataFrame, k: int) -> Iterator[tuple]:
    """(anchor, row, score) of each anchor's ``k`` best other rows of its label in this block."""
    for label, asked in anchors.groupby("label"):
        alike = rows[rows["label"] == label]
        ids, vectors, norms, others = alike["id"].to_numpy(), _array(alike["vector"], np.int64), alike["norm"].to_numpy(), _array(alike["angles"], np.float64)
        for a in asked.itertuples():
            other = ids != a.id
            if not other.any():
                continue
            low, high = score_bounds(a.norm, np.array(a.angles), norms, others)
            sure = low[other]
            floor = np.partition(sure, -k)[-k] if len(sure) > k else -np.inf
            near = np.flatnonzero(other & (high >= floor))
            scores = vectors[near] @ np.array(a.vector, np.int64)
            for i in np.lexsort((ids[near], -scores))[:k]:
                yield a.id, ids[near[i]], scores[i]


def _negatives(rows: pd.DataFrame, anchors: pd.DataFrame, k: int, percent: int) -> Iterator[tuple]:
    """(anchor, positive, its score, row, score) of the ``k`` best rows of other labels whose
    score is between ``percent`` of the positive's and the positive's."""
    if not len(rows):
        return
    ids, labels, vectors, norms, others = rows["id"].to_numpy(), rows["label"].to_numpy(), _array(rows["vector"], np.int64), rows["norm"].to_numpy(), _array(rows["angles"], np.float64)
    for a in anchors.itertuples():
        windows = [(-(-p["score"] * percent // 100), p["score"], p["id"]) for p in a.positives if p["score"] >= 0]
        if not windows:
            continue
        low, high = score_bounds(a.norm, np.array(a.angles), norms, others)
        near = np.flatnonzero((labels != a.label) & (high >= min(w[0] for w in windows)) & (low <= max(w[1] for w in windows)))
        scores = vectors[near] @ np.array(a.vector, np.int64)
        order = np.lexsort((ids[near], -scores))
        near, scores = near[order], scores[order]
        for least, most, positive in windows:
            start = int(np.searchsorted(-scores, -most))
            for i in range(start, min(start + k, len(scores))):
                if scores[i] >= least:
                    yield a.id, positive, most, ids[near[i]], scores[i]


def _meet(rows: DataFrame, anchors: DataFrame, counts: tuple[int, int], search: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """``search`` applied to every block of rows with every block of anchors of equal length.

    Blocks are dealt by the hash of the id, so no label and no copied vector fills one.
    """
    across, down = counts
    fields = [f.split()[0] for f in schema.split(", ")]

    def block(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(search(known, asked), columns=fields)
        return found.astype("int64")

    dealt = rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(across)))
    dealt = dealt.withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    asked = anchors.withColumn("anchor_block", F.pmod(F.xxhash64("id"), F.lit(down)).cast("int"))
    asked = asked.withColumn("row_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(across - 1).cast("long"))))
    keys = ["length", "row_block", "anchor_block"]
    return dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(block, schema)


def _with_angles(rows: DataFrame) -> DataFrame:
    """``rows`` plus length, norm and angles to the reference directions of their length."""
    sample = thin_out(rows.select("id", "vector"), F.col("id"), SAMPLE_ROWS).orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).collect()
    by_length: dict[int, list] = {}
    for r in sample:
        by_length.setdefault(len(r["vector"]), []).append(r["vector"])
    references = {n: reference_directions(np.array(v, np.float64).reshape(len(v), n)) for n, v in by_length.items()}

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            out = pd.DataFrame({"norm": 0.0, "angles": [[]] * len(vectors)})
            lengths = vectors.map(len)
            for n in lengths.unique():
                at = np.flatnonzero(lengths == n)
                values = np.array([*vectors.iloc[at]], np.float64).reshape(len(at), n)
                norms, angles = angles_to(values, references.get(n, np.zeros((0, n))))
                out.loc[at, "norm"] = norms
                out["angles"] = out["angles"].astype(object)
                for i, a in zip(at, angles.tolist(), strict=True):
                    out.at[i, "angles"] = a
            yield out

    return with_fields(rows.withColumn("length", F.size("vector")), [F.col("vector")], "norm double, angles array<double>", measure)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    row: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for each row that ``anchors`` selects.

    An anchor's positives are its best other rows of the same label by inner product. For
    each positive, up to ``negatives`` rows of other labels follow whose score lies between
    ``percent`` of the positive's score and that score, best first; equal scores go to the
    smaller id. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score, nothing for an empty table.

    Components are scaled and rounded down to whole numbers. Rows with a null id, label,
    vector or component, or one that is not finite, take no part. Only vectors of equal
    length meet. Of several rows with one id the least counts, by label, then components.
    Labels are whole numbers; scores are exact while they fit into a long.
    """
    rows = vectors.select(
        column(row).cast("long").alias("id"), column(label).cast("long").alias("label"), whole_vectors(vectors, vector, scale).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("one")).select("id", "one.*")
    stored = cut_lineage(_with_angles(rows))
    asked = stored.where("anchor").drop("anchor")
    tasks = stored.sparkSession.sparkContext.defaultParallelism
    total, wanted = stored.count(), asked.count()
    counts = max(ceil(total / BLOCK_ROWS), min(tasks, ceil(total / 1024)), 1), max(ceil(wanted / BLOCK_ROWS), 1)
    stored = stored.drop("anchor")

    def best(known: pd.DataFrame, questions: pd.DataFrame) -> Iterator[tuple]:
        return _positives(known, questions, positives)

    def below(known: pd.DataFrame, questions: pd.DataFrame) -> Iterator[tuple]:
        return _negatives(known, questions, negatives, percent)

    found = _meet(stored, asked, counts, best, "anchor long, id long, score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    pairs = found.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("score", "id")).alias("positives"))
    asked = cut_lineage(asked.join(pairs, "id"))

    out = _meet(stored, asked, counts, below, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh embedding is moved to the next of the ten labels first, which plants rows
    that lie close to another label's.
    """
    vectors = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
