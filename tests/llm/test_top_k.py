import math
import os

import numpy as np
from pyspark.sql import functions as F

from lakewright.llm import cover_tree, top_k
from lakewright.llm.top_k import nearest_embeddings, nearest_rows


def brute_force(rows, is_query, k):
    """(query, rank, id, score) by scoring every pair."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and i is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in filter(is_query, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def result(df):
    return sorted(map(tuple, df.collect()))


def test_tree_covers_every_row():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-99, 99, (500, 6)), np.zeros((300, 6), int)])
    tree = cover_tree.build(np.arange(800), vectors)
    assert sorted(tree.ids.tolist()) == list(range(800)) and (tree.vectors == vectors[tree.ids]).all()
    for c, r, a, b in zip(tree.centre, tree.radius, tree.first, tree.last):
        assert b > a and np.sqrt(((tree.vectors[a:b] - c) ** 2).sum(1)).max() <= r + 1e-9


def test_most_pairs_of_clustered_vectors_are_skipped(monkeypatch):
    rng, scored, add = np.random.default_rng(3), [], cover_tree.Best.add
    centres = rng.normal(size=(100, 32))
    vectors = np.floor(256 * (centres[rng.integers(0, 100, 4000)] + 0.02 * rng.normal(size=(4000, 32))))
    monkeypatch.setattr(cover_tree.Best, "add", lambda self, a, b, scores, ids: (scored.append(scores.size), add(self, a, b, scores, ids)))
    ids = np.arange(4000)
    queries = cover_tree.build(ids[::20], vectors[::20])
    floor = top_k._floor(queries, [(int(i), vectors[i]) for i in ids[:1024]], 5)  # as every search has it
    best = cover_tree.Best(queries, 5, floor)
    cover_tree.search(queries, cover_tree.build(ids, vectors), best)
    assert sum(scored) < 200 * 4000 / 3
    for query, found in zip(queries.ids, best.ids):
        scores = vectors @ vectors[query]
        assert found.tolist() == sorted(set(ids) - {query}, key=lambda i: (-scores[i], i))[:5]


def test_ties_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 100)
    monkeypatch.setattr(top_k, "TREES_TOGETHER", 3)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(700)] + [(i, [1.0, 0.0, 0.0, 0.5]) for i in range(700, 1100)]
    rows += [(2000, None), (2010, [1.0, None, 0.0, 0.0]), (2020, [float("nan")] * 4), (2030, [float("inf")] * 4), (2040, [1.0, 2.0]), (2050, [3.0, 4.0]), (2060, []), (None, [1.0] * 4)]
    df = spark.createDataFrame([(*r, "k") for r in rows], "vec_id long, embedding array<double>, score string").repartition(3)
    assert result(nearest_rows(df, F.col("vec_id") % 10 == 0)) == brute_force(rows, lambda i: i % 10 == 0, 5)
    assert result(nearest_rows(df.union(df), F.col("vec_id") % 10 == 0)) == brute_force(rows, lambda i: i % 10 == 0, 5)
    assert result(nearest_rows(df.limit(0), F.lit(True))) == []


def test_copies_in_one_block_take_no_places(spark):
    rows = [(i, [float(i), 1.0]) for i in range(12)]
    df = spark.createDataFrame(rows + [rows[11]] * 9, "vec_id long, embedding array<double>").coalesce(1)
    assert result(nearest_rows(df, F.col("vec_id") < 3)) == brute_force(rows, lambda i: i < 3, 5)


def test_vectors_of_one_id_are_each_listed(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [9.0, float(i)]) for i in range(3)] + [(2, [5.0, 0.0]), (3, [4.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    assert [r.vec_id for r in nearest_rows(df, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 1, 1, 2, 3]


def test_embeddings_of_the_test_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert result(nearest_embeddings(spark, folder)) == brute_force(rows, lambda i: i % 50 == 0, 5)
