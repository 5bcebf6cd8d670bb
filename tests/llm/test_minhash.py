import os
import random

import numpy as np

from lakewright.llm.minhash import document_near_duplicates, may_be_similar, near_duplicates, parities, shingle_set, similar


def shingles(text, n=4):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows):
    """Size of the shingle set and least id of the group, per row, by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and common and 100 * common >= 80 * (len(a) + len(sets[j]) - common) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        known = [x for x in (doc, least.get(g)) if x is not None]
        least[g] = min(known) if known else None
    return [(doc, len(s), least[g], doc == least[g]) for (doc, _), s, g in zip(rows, sets, group)]


def changed(rng, words, share):
    return [rng.choice("uvwxyz") + str(rng.random()) if rng.random() < share else w for w in words]


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(40):  # groups of copies with a few words changed, some of them on the edge
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(3, 200))]
        texts += [" ".join(changed(rng, words, rng.choice([0, 0.01, 0.03, 0.06]))) for _ in range(rng.randint(1, 12))]
    texts += ["one two", "ONE  two\n", "One", "É a b c d", "é a b c d", "", None, " \t\n", "", "\x1c a b c"]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    rows += [(None, "no id here at all"), (None, "No id here at all"), (None, None), rows[0], rows[0]]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, `set` string").repartition(3)
    assert in_order(near_duplicates(df).collect()) == in_order(brute_force(rows))
    assert near_duplicates(df.limit(0)).collect() == []


def test_long_group_of_near_copies(spark):
    """Hundreds of copies, each with its own change, stay one group; an unlike text stays out."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(changed(rng, words, 0.01))) for i in range(600)] + [(600, " ".join(changed(rng, words, 0.3)))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(df).collect()}
    expected = {doc: component for doc, _, component, _ in brute_force(rows)}
    assert found == expected and found[600] == 600


def test_copies_linked_with_their_original_only(spark):
    """Copies that are too unlike each other all join the original, however many stand between."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(words))]
    for doc in range(1, 3000):
        copy, first = words.copy(), rng.randrange(4, 36)
        for at in range(first, first + 160, 32):
            copy[at + rng.randrange(-4, 5) if at > 8 else at] = f"x{rng.random()}"
        rows.append((doc, " ".join(copy)))
    original, some = shingles(rows[0][1]), shingles(rows[1][1])
    assert all(10 * len(original & s) >= 8 * len(original | s) for s in (shingles(t) for _, t in rows[:50]))
    assert sum(10 * len(some & s) >= 8 * len(some | s) for s in (shingles(t) for _, t in rows[2:200])) < 20
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r.component_id for r in near_duplicates(df).collect()} == {0}


def test_parities_never_refuse_a_link():
    rng, refused = np.random.default_rng(5), 0
    for size in [1, 3, 40, 150, 3000, 60000]:
        for share in [0.0, 0.05, 0.1, 0.12, 0.2, 0.5]:
            a = np.unique(rng.integers(0, 2**64, size, np.uint64))
            b = np.unique(np.where(rng.random(len(a)) < share, rng.integers(0, 2**64, len(a), np.uint64), a))
            rows = [np.frombuffer(parities(x), np.uint8)[None] for x in (a, b)]
            allowed = bool(may_be_similar(*rows)[0])
            assert allowed or not similar(a, b)
            refused += not allowed
    assert refused >= 8


def test_set_sizes():
    for text in ["", "a", "a b c d a b c d a", "Ä ä " * 5000, "x\xa0y z"]:
        assert len(shingle_set(text.encode())) == len(shingles(text))


def test_documents_of_the_test_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert in_order(document_near_duplicates(spark, folder).collect()) == in_order(brute_force(rows))
