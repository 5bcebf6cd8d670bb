import os
import random

import pytest

from lakewright.llm import language_id
from lakewright.llm.language_id import Parser, document_languages, fit_model, identify_languages, suffix_automaton

SAMPLES = {"xx": ["abra cadabra abra"], "yy": ["tipi tapa tipi toto"]}


def test_automaton_holds_exactly_the_substrings():
    rng = random.Random(3)
    codes = [rng.randint(0, 2) for _ in range(40)]
    edges = suffix_automaton(codes)

    def accepted(word):
        state = 0
        for c in word:
            if c not in edges[state]:
                return False
            state = edges[state][c]
        return True

    inside = {tuple(codes[i:j]) for i in range(41) for j in range(i, 41)}
    assert all(map(accepted, inside))
    for _ in range(500):
        word = tuple(rng.randint(0, 2) for _ in range(rng.randint(1, 9)))
        assert accepted(word) == (word in inside)


def longest_match_phrases(text, sample):
    n = 0
    while text:
        size = max((k for k in range(1, len(text) + 1) if text[:k] in sample), default=1)
        text, n = text[size:], n + 1
    return n


def test_phrases_equal_brute_force():
    model = fit_model(SAMPLES)
    texts = ["abra", "tipi abra", "cadtapa", "zzz a", "toto toto toto"]
    counts = Parser(model).phrases(texts)
    for row, text in zip(counts.tolist(), texts):
        assert row == [longest_match_phrases(text, SAMPLES[k][0]) for k in ("xx", "yy")], text


def test_scripts_with_many_letters():
    # Made-up texts of 400 letters each, written in characters of one block.
    han = {k: "".join(map(chr, range(first, first + 400))) for k, first in {"aa": 0x4E00, "bb": 0x6000, "cc": 0xAC00}.items()}
    parser = Parser(fit_model({k: [v] for k, v in han.items()} | {"dd": ["abra cadabra"]}))
    for i, text in enumerate(han.values()):
        best, lead = parser.identify([text[300:340], text[390:]])
        assert best.tolist() == [i, i] and min(lead) > 0.5


# Made-up odd rows.
ROWS = [(1, "ABRA!! abra", 0), (2, None, 0), (3, "", 0), (4, "12 %% 3", 0), (5, "tapa " * 30_000, 0), (5, "tapa", 0), (5, "tapa", 0)]


def test_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, score int")
    rows = sorted((r.doc_id, r.lang_pred) for r in identify_languages(docs, fit_model(SAMPLES)).collect())
    assert rows == [(1, "xx"), (2, "und"), (3, "und"), (4, "und"), (5, "yy"), (5, "yy"), (5, "yy")]
    assert {r.lang_pred for r in identify_languages(docs, fit_model({})).collect()} == {"und"}
    assert identify_languages(docs.limit(0), fit_model(SAMPLES)).collect() == []


@pytest.mark.parametrize("block", [64, 1024])
def test_held_out_accuracy(spark, data_dir, block, monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK", block)
    folder = os.path.join(data_dir, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = [r for r in document_languages(spark, folder).collect() if r.held_out]
    assert len(held) > 200 and all(0 <= r.score <= 1 for r in held)
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) / len(held) >= 0.98


def test_copies_do_not_fill_the_sample(spark):
    rows = [("xx", "same text")] * 500 + [("xx", f"text {chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(200)]
    sample = language_id.sample_texts(spark.createDataFrame(rows, "lang string, text string"))
    assert len(sample["xx"]) == len(set(sample["xx"])) == language_id.SAMPLE_TEXTS


def test_few_texts_with_many_copies_are_all_learnt(spark):
    texts = spark.range(20_000).selectExpr("'xx' AS lang", "concat('text ', chr(97 + id % 20)) AS text")
    assert sorted(language_id.sample_texts(texts)["xx"]) == [f"text {chr(97 + i)}" for i in range(20)]
