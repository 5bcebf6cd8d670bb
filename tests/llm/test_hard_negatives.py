import math
import os

import numpy as np
from pyspark.sql import functions as F

from lakewright.llm import hard_negatives
from lakewright.llm.hard_negatives import angles_to, embedding_hard_negatives, mine_hard_negatives, reference_directions, score_bounds


def brute_force(rows, is_anchor):
    """(anchor, positive, rank, negative, positive score, negative score) by scoring every pair."""
    whole = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            one = label, [math.floor(256 * x) for x in v]
            whole[i] = min(whole.get(i, one), one)
    out = []
    for a in filter(is_anchor, whole):
        label, v = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m == label) for i, (m, w) in whole.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            below = [(s, i) for s, i, same in scored if not same and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(a, positive, n + 1, i, -p, -s) for n, (s, i) in enumerate(below[:5])]
    return sorted(out)


def result(df):
    return sorted(map(tuple, df.collect()))


def test_bounds_hold_and_skip():
    """Bounds are never wrong, and on clustered vectors they rule out most other clusters."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    vectors = np.floor(256 * (centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 24)) * 0.05))
    norms, angles = angles_to(vectors, reference_directions(vectors))
    left = 0
    for i in range(0, 900, 9):
        low, high = score_bounds(norms[i], angles[i], norms, angles)
        scores = vectors @ vectors[i]
        assert (low <= scores).all() and (scores <= high).all()
        left += (high >= 0.8 * scores.max()).sum()
    assert left < 0.2 * 100 * 900


def test_ties_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)], int(rng.integers(0, 3))) for i in range(500)]
    rows += [(i, [1.0, 0.0, 0.0, 0.5], i % 2) for i in range(500, 800)]
    rows += [(2000, None, 1), (2010, [1.0, None, 0.0, 0.0], 1), (2020, [float("nan")] * 4, 1), (2030, [float("inf")] * 4, 1), (2040, [1.0] * 4, None)]
    rows += [(2050, [1.0, 2.0], 0), (2060, [2.0, 2.0], 0), (2070, [2.0, 1.0], 1), (2080, [], 0), (2090, [], 0), (2100, [], 1), (None, [1.0] * 4, 0), (2110, [0.0] * 4, 2)]
    rows += [(20, [2.0, 2.0, 2.0, 2.0], 0)]
    df = spark.createDataFrame([(*r, "k") for r in rows], "vec_id long, embedding array<double>, label int, id string").repartition(3)
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert expected and result(mine_hard_negatives(df, F.col("vec_id") % 10 == 0)) == expected
    assert result(mine_hard_negatives(df.union(df), F.col("vec_id") % 10 == 0)) == expected
    assert result(mine_hard_negatives(df.limit(0), F.lit(True))) == []


def test_embeddings_of_the_test_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.vec_id % 7 == 0 and r.label is not None else r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert result(embedding_hard_negatives(spark, folder)) == brute_force(rows, lambda i: i % 100 == 0)
