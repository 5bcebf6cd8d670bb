import os

import numpy as np

from lakewright.llm.learning import span_hashes, word_spans
from lakewright.llm.quality import document_quality, features, fit_model, score_quality

GOOD, BAD = "plain sentences about rivers and towns", "BUY!! NOW!! $$$ CLICK!!"


def test_word_hashes_do_not_depend_on_the_place():
    data = np.frombuffer(b"one two one  two three one", np.uint8)
    hashes = span_hashes(data, *word_spans(data, np.array([b > 32 for b in range(256)]))).tolist()
    assert len(hashes) == 6 and hashes[0] == hashes[2] == hashes[5] and hashes[1] == hashes[3] and len(set(hashes)) == 3


def test_odd_rows(spark):
    model = fit_model([GOOD, BAD] * 30, [1, 0] * 30)
    rows = [(1, GOOD, "k"), (2, BAD, "k"), (3, None, "k"), (4, "", "k"), (5, "a", "k"), (6, GOOD * 3000, "k"), (6, GOOD, "k")]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, predicted string")
    found = score_quality(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].predicted == by_id[6].predicted == 1 and by_id[2].predicted == 0 and by_id[3].score == by_id[4].score
    assert score_quality(docs.limit(0), model).collect() == []
    assert len(features("")) == 0


def test_one_class_or_none():
    assert fit_model([], []).score(GOOD) == 0.5
    assert fit_model([GOOD], [1]).score(BAD) > 0.5 > fit_model([GOOD], [0]).score(BAD)


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in document_quality(spark, folder).collect() if r.held_out and r.doc_id in truth]
    right = [[r.predicted == k for r in held if truth[r.doc_id] == k] for k in (0, 1)]
    assert min(map(len, right)) > 50 and all(sum(x) / len(x) >= 0.85 for x in right)
