import os
import random

import numpy as np
import pytest

from lakewright.llm.bpe_codec import cuts_of, encode_and_decode, encode_part, join_tree
from lakewright.llm.token_counts import load_tokenizer, tokenizer_file

WORD_FILE, BYTE_FILE = "word_bpe_49k.json", "byte_bpe_50k.json"


def load(name):
    return load_tokenizer(open(tokenizer_file(name), encoding="utf-8").read())


def made_up_texts():
    """Random long texts for the test: words, one endless word, digits, odd characters."""
    rng = random.Random(5)
    alphabets = ["abcdefghij eion ", "thereinganoust", "0123456789", "aé ß\n東🙂'st!?. İΣ", "x", "'s't're "]
    return ["".join(rng.choice(a) for _ in range(rng.randint(300, 3000))) for a in alphabets for _ in range(12)]


@pytest.mark.parametrize("name", [WORD_FILE, BYTE_FILE])
def test_joined_parts_equal_the_whole(name):
    tokenizer = load(name)
    for text in made_up_texts():
        starts = cuts_of(len(text), 100)
        parts = [encode_part(tokenizer, text[a:b], a) for a, b in zip(starts, [*starts[1:], len(text)])]
        ids = join_tree(tokenizer, text, parts, starts)[0].tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]


# Made-up odd rows.
ODD = [None, "", " ", "a  b\n\nC d", "same", "same", "x<|endoftext|>y", "É é İ Σας 東京 🙂", "ab" * 400, "two words " * 200]


@pytest.mark.parametrize("name", [WORD_FILE, BYTE_FILE])
def test_ids_and_text_equal_the_library(spark, name):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)], "doc_id long, text string, decoded string")
    tokenizer = load(name)
    rows = {r.doc_id: r for r in encode_and_decode(docs, tokenizer_file(name), part_chars=256).collect()}
    assert len(rows) == len(ODD)
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == ids, text
        assert rows[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_and_decode(docs, tokenizer_file(WORD_FILE)).collect() == []


def test_documents_of_the_test_tables(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    tokenizer = load(WORD_FILE)
    for r in encode_and_decode(docs, tokenizer_file(WORD_FILE), part_chars=2000).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == tokenizer.encode(r.text or "", add_special_tokens=False).ids
