"""Token counts of whole texts by a two-tier lookup inside the map tasks.

Text is cut at single spaces. The pieces that the corpus uses most are found from short
summaries of the map tasks, encoded once and broadcast with their token counts (tier one,
a table of bounded size). A worker encodes any other piece itself and remembers the count
in a cache of bounded size (tier two). The text's pieces are never shuffled, and the counts equal
those of encoding each text as a whole: pre-tokens never cross a single space. A text with
two white-space characters in a row or the string of a special token is encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from tokenizers import Tokenizer

from lakewright.llm.udfs import bound_batches, column, once_per_worker, with_fields
from lakewright.tables import read_table

FREQUENT_PIECES = 20_000
CACHE_PIECES = 400_000

def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


# How byte-level tokenizers cut text into pre-tokens.
_PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class PreTokenCounts(dict):
    """Token counts by pre-token; a missing one is encoded and kept while there is room."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= CACHE_PIECES:
            self.clear()
        n = self[pre_token] = len(self.model.tokenize(pre_token.encode().decode("latin-1").translate(BYTE_LETTERS)))
        return n


class PieceCounts(dict):
    """Token counts of the pieces between spaces: the frequent ones, then the words met."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = load_tokenizer(definition)
        self.pre_tokens = PreTokenCounts(self.tokenizer)
        special = [re.escape(t["content"]) for t in json.loads(definition)["added_tokens"]]
        self.whole = re.compile("|".join([r"\s\s", *special]))

    def __missing__(self, piece: str) -> int:
        n = sum(map(self.pre_tokens.__getitem__, _PRE_TOKENS.findall(" " + piece)))
        if piece.isalpha():  # others, such as words with marks, are too varied to keep
            if len(self) >= CACHE_PIECES + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        if self.whole.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = text.split(" ")
        return sum(map(self.pre_tokens.__getitem__, _PRE_TOKENS.findall(first))) + sum(map(self.__getitem__, rest))


def frequent_pieces(docs: DataFrame, text: Column, limit: int = FREQUENT_PIECES) -> list[str]:
    """The ``limit`` most used space-separated pieces of the whole corpus.

    A task reports only the pieces that make up more than 1 in 50,000 of its own, so at
    most 50,000 small rows leave it, whatever it has read.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                used.update(pieces := text.split(" "))
                total += len(pieces)
            if len(used) > 2_000_000:
                used = Counter({p: n for p, n in used.items() if n > 1})
                if len(used) > 1_000_000:
                    used = Counter(dict(used.most_common(500_000)))
        top = {p: n for p, n in used.items() if p and n > max(1, total // 50_000)}
        yield pa.RecordBatch.from_arrays([pa.array(top.keys(), pa.string()), pa.array(top.values(), pa.int64())], ["piece", "n"])

    bound_batches(docs.sparkSession)
    counts = docs.select(text.alias("text")).mapInArrow(summaries, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [r["piece"] for r in counts.orderBy(F.desc("n"), "piece").limit(limit).collect()]


def count_tokens(
    docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 1024, frequent: int = FREQUENT_PIECES
) -> DataFrame:
    """``docs`` plus n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a definition file that the driver can read. A null text
    counts as empty: 0 bytes, 0 tokens. Repeated rows are each counted. Columns of ``docs``
    named like a result are replaced.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    whole = F.coalesce(column(text).cast(StringType()), F.lit(""))
    encoder = PieceCounts(definition, {})
    table = {piece: encoder[piece] for piece in frequent_pieces(docs, whole, frequent)}
    run = uuid.uuid4().hex
    shared = spark.sparkContext.broadcast((definition, table))

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = once_per_worker(run, lambda: PieceCounts(*shared.value)).count
        for texts in batches:
            n = pd.Series([count(t) for t in texts], dtype="int64")
            yield pd.DataFrame({"n_tokens": n, "over_limit": n > limit})

    out = with_fields(docs.withColumn("n_bytes", F.octet_length(whole).cast("long")), [whole], "n_tokens long, over_limit boolean", counts)
    return out


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with those too long for a context of 1,024 marked."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).select("doc_id", "n_bytes", "n_tokens", "over_limit")
