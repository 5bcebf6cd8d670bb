import os
import zlib
from collections import Counter, defaultdict

import numpy as np

from lakewright.llm import sharding
from lakewright.llm.sharding import count_table, document_shards, draw_hypergeometric, shuffle_into_shards


def test_count_table_has_exact_margins():
    for rows in ([], [0, 0], [5], [100, 0, 3, 77, 1]):
        table = count_table(rows, 8, 1)
        assert table.sum(1).tolist() == rows
        assert len(rows) == 0 or max(table.sum(0)) - min(table.sum(0)) <= 1


def test_large_urns_draw_like_small_ones(monkeypatch):
    rng = np.random.default_rng(1)
    plain = [draw_hypergeometric(rng, 60, 140, 30) for _ in range(20_000)]
    monkeypatch.setattr(sharding, "_NUMPY_LIMIT", 0)
    walked = [draw_hypergeometric(rng, 60, 140, 30) for _ in range(20_000)]
    assert abs(np.mean(plain) - np.mean(walked)) < 0.06 and abs(np.std(plain) - np.std(walked)) < 0.06
    assert draw_hypergeometric(rng, 10, 0, 4) == 4 and draw_hypergeometric(rng, 0, 10, 4) == 0
    assert 0 < draw_hypergeometric(rng, 10**11, 7 * 10**11, 10**6) < 10**6


def check_shards(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(8))


def test_odd_rows_and_uniformity(spark):
    rows = [(i if i % 5 else None, "same", "k") for i in range(4001)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(5)
    found = shuffle_into_shards(df, seed=3).collect()
    check_shards(found)
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    low = Counter(r.shard for r in found if r.doc_id and r.doc_id < 2000)
    assert all(150 < low[s] < 250 for s in range(8))
    assert shuffle_into_shards(df.limit(0)).collect() == []


def test_documents_of_the_test_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = document_shards(spark, folder).collect()
    check_shards(found)
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    expected = sorted((d.doc_id, len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode())) for d in docs)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == expected
