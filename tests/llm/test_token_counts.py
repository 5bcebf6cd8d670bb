import os

import pytest

from lakewright.llm.token_counts import count_tokens, load_tokenizer, tokenizer_file

# Made-up texts with the cuts, runs and special strings that tokenizers treat apart.
TEXTS = [
    None,
    "",
    " ",
    "a  b   c",
    "It's 12 o'clock!!  \n\n\tnew line ",
    "same same same same",
    "same same same same",
    "before<|endoftext|>after <|endoftext|>",
    "naïve Straße 東京 🙂🙂 é  x y \x1c z",
    "x" * 5000,
    "word " * 3000,
    "don't 'tis 're'x'll $$$%%% a.b,c",
]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("byte_bpe_50k.json")


def test_counts_equal_whole_text_encoding(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    rows = {r.doc_id: r for r in count_tokens(docs, tokenizer, limit=4).collect()}
    whole = load_tokenizer(open(tokenizer, encoding="utf-8").read())
    for i, t in enumerate(TEXTS):
        n = len(whole.encode(t or "", add_special_tokens=False).ids)
        assert (rows[i].n_tokens, rows[i].n_bytes, rows[i].over_limit) == (n, len((t or "").encode()), n > 4), t


def test_empty_table(spark, tokenizer):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer).collect() == []


def test_documents_of_the_test_tables(spark, data_dir, tokenizer):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    whole = load_tokenizer(open(tokenizer, encoding="utf-8").read())
    for r in count_tokens(docs, tokenizer).collect():
        assert r.n_tokens == len(whole.encode(r.text or "", add_special_tokens=False).ids)
