import os
import random
from collections import defaultdict

import numpy as np
import xxhash

from lakewright.llm import golay
from lakewright.llm.components import component_roots
from lakewright.llm.simhash import document_near_duplicates, fingerprint, keep_one_of_each, link_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Least index reachable from each fingerprint through links of at most three bits."""
    out = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and out[i] != out[j]:
                low, high = sorted((out[i], out[j]))
                out = [low if x == high else x for x in out]
    return out


def test_keys_meet_at_three_bits():
    rng = random.Random(1)
    a = [rng.getrandbits(64) for _ in range(4000)]
    b = [x ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 3))) for x in a]
    met = [defaultdict(set), defaultdict(set)]
    for found, prints in zip(met, (a, b)):
        for row, key in zip(*(x.tolist() for x in golay.keys(np.array(prints, np.uint64)))):
            found[row].add(key)
    assert all(met[0][i] & met[1][i] for i in range(len(a)))


def test_fingerprints():
    for text in ["", " \n", "One", "one  TWO", "a b c d a b c d É x", "w " * 9000, "\x1c a\x85b c"]:
        assert fingerprint(text) % 2**64 == plain_fingerprint(text), text[:20]


def test_links_equal_brute_force(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(60)}
    prints = sorted(prints | {0, 2**64 - 1})
    df = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    roots = {r.node % 2**64: r.root % 2**64 for r in component_roots(link_fingerprints(df)).collect()}
    by_root, by_group = defaultdict(set), defaultdict(set)
    for p, g in zip(prints, groups(prints)):
        by_root[roots.get(p, p)].add(p)
        by_group[g].add(p)
    assert sorted(map(sorted, by_root.values())) == sorted(map(sorted, by_group.values()))


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(200)] + [(500, 501), (500, 500)], "a long, b long")
    roots = {r.node: r.root for r in component_roots(edges).collect()}
    assert roots == {i: 0 for i in range(1, 201)} | {501: 500}


# Made-up odd rows: null and empty texts, null and repeated ids, repeated rows.
ROWS = [(5, None, "k"), (3, "", "k"), (9, "a b c d e", "k"), (7, "A b  c d e", "k"), (7, "A b  c d e", "k"), (None, "x y z", "k"), (8, "other words in here", "k")]


def test_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, fingerprint string")
    found = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (9, 7), (7, 7), (7, 7), (None, None), (8, 8)], key=str)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([3, 7, 8, None], key=str)
    assert near_duplicates(docs.limit(0)).collect() == keep_one_of_each(docs.limit(0)).collect() == []


def test_unrelated_texts_without_or_with_the_same_id_all_stay(spark):
    rows = [(None, "one two three"), (None, "one two three"), (None, "four five six"), (None, "red green blue"), (4, "up and down"), (4, "left or right")]  # made up
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(set(rows), key=str)


def test_documents_of_the_test_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = sorted((r.doc_id, plain_fingerprint(r.text or "")) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    expected = [(d, f"{p:016x}", docs[g][0]) for (d, p), g in zip(docs, groups([p for _, p in docs]))]
    assert sorted(map(tuple, document_near_duplicates(spark, folder).collect())) == expected
