import os
import re

from lakewright.llm import decontaminate
from lakewright.llm.decontaminate import benchmark_windows, contamination, drop_contaminated, find_hits, remove_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(docs, items, width=10):
    """(doc_id, n_words, n_hit, items) by comparing every place with every window."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + width]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        out.append((doc, len(w), len(hit), tuple(sorted(found))))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in df.collect()), key=str)


ITEMS = [(1, "One two three, four five six seven eight nine TEN eleven twelve"), (2, "short Item"), (3, None), (4, "..."), (10, "été 東京")]
DOCS = [
    (1, "x one two-three four five six seven eight nine ten y"),
    (2, "one two three four five six seven eight nine ten eleven twelve one two three four five six seven eight nine ten"),
    (3, None),
    (4, ""),
    (5, " short item short ITEM! été 東京 Été"),
    (None, "a short item"),
    (None, "a short item"),
    (6, "word " * 3000),
    (6, "short"),
]


def test_hits_equal_brute_force(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert result(contamination(docs, items)) == brute_force(DOCS, ITEMS)


def test_many_windows_take_several_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_HASHES", 2)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert result(contamination(docs, items)) == brute_force(DOCS, ITEMS)
    plan = spark._jvm.PythonSQLUtils.explainString(find_hits(docs, benchmark_windows(items))._jdf.queryExecution(), "formatted")
    moved = [part for part in plan.split("\n\n") if re.match(r"\s*\(\d+\) (Broadcast)?Exchange", part)]
    assert sum("BroadcastExchange" in part for part in moved) >= 2
    assert not any("words#" in part for part in moved)  # whole texts stay where they are


def test_removal(spark):
    docs = spark.createDataFrame([(*d, "k") for d in DOCS], "doc_id long, text string, key string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, len(r.text or "")) for r in kept.collect()) == [(3, 0), (4, 0), (6, 5), (6, 15000)]
    assert {r.doc_id: r.text for r in remove_spans(docs, items).collect() if r.doc_id in (1, 5)} == {1: "x y", 5: "Été"}


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert result(contamination(docs, none)) == brute_force(DOCS, [])
    assert contamination(docs.limit(0), none).count() == 0


def test_documents_of_the_test_tables(spark, data_dir):
    docs, items = (spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{t}.parquet")) for t in ("documents", "benchmark"))
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert result(contamination(docs, items)) == expected
    assert any(r[2] for r in expected)
    assert benchmark_windows(items).where("length > 10").count() == 0
