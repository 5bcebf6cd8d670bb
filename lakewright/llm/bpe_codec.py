"""Byte-pair encoding and decoding of whole texts, long ones in parallel halves.

Texts of ordinary length are cut at spaces, which no token of the vocabulary crosses, and
each distinct piece is encoded once per worker. A long text is halved until its parts are
short; the parts are encoded by different tasks and joined pairwise up the tree. At each
join a window of text around the cut is encoded again and grown until its tokens agree
with those of both sides, so the result is exactly that of encoding the text at once,
also where a cut falls inside a very long word.
"""

from __future__ import annotations

import json
import re
import unicodedata
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from tokenizers import Tokenizer

from lakewright.llm.token_counts import BYTE_LETTERS, load_tokenizer, tokenizer_file
from lakewright.llm.udfs import column, once_per_worker, with_fields
from lakewright.tables import read_table

CACHE_PIECES = 400_000
PART_CHARS = 65_536  # encoding this much takes one core about a tenth of a second
WINDOW_CHARS = 64
AGREEING_TOKENS = 4

_RUNS = regex.compile(r"\p{L}+|\P{L}+")

Tokens = tuple[np.ndarray, np.ndarray, np.ndarray]  # ids, first and last + 1 character of each


class Encoded(dict):
    """Encodings by text; a missing one is made by ``encode`` and kept while there is room."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        if len(self) >= CACHE_PIECES:
            self.clear()
        ids = self[text] = self.encode(text)
        return ids


class Codec:
    """Encodes short texts piece by piece and decodes ids with one vocabulary."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.strings = {i: s for s, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.joins_with_spaces = self.tokenizer.decoder is None
        special = [re.escape(t["content"]) for t in json.loads(definition)["added_tokens"]]
        self.whole = re.compile("|".join(["['\u03a3]", *special]))  # a capital sigma has two small forms
        # What this vocabulary's texts may be cut at without changing a token.
        self.cuts_at_spaces = self._ids("a b") == self._ids("a") + self._ids("b")
        self.cuts_at_marks = self._ids("..née..") == self._ids("..") + self._encode_run("née") + self._ids("..")
        self.lowers = self._ids("Ab") == self._ids("ab")
        self.runs = Encoded(self._encode_run)
        self.pieces = Encoded(self._encode_piece)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_run(self, run: str) -> bytes:
        """Letters alone are one pre-token as they stand, so the model takes their bytes directly."""
        if run.isalpha():
            letters = run.encode().decode("latin-1").translate(BYTE_LETTERS)
            return b"".join(t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(letters))
        return self._ids(run)

    def _encode_piece(self, piece: str) -> bytes:
        """Words with marks around them are many, their letters and marks apart are few."""
        if self.cuts_at_marks and not self.whole.search(piece) and unicodedata.is_normalized("NFC", piece):
            return b"".join(map(self.runs.__getitem__, _RUNS.findall(piece.lower() if self.lowers else piece)))
        return self._ids(piece)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not self.cuts_at_spaces:  # a token may hold the space before a word
            return self._ids(text)
        return b"".join(map(self.pieces.__getitem__, text.split(" ")))

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.joins_with_spaces:  # vocabularies without a decoder: the tokens themselves
            return " ".join(map(self.strings.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


def encode_part(tokenizer: Tokenizer, text: str, start: int = 0) -> Tokens:
    encoded = tokenizer.encode(text, add_special_tokens=False)
    spans = np.array(encoded.offsets, np.int64).reshape(-1, 2) + start
    return np.array(encoded.ids, np.int64), spans[:, 0], spans[:, 1]


def _agreement(a: Tokens, b: Tokens, low: int, high: int) -> tuple[int, int] | None:
    """Where both have the same tokens over the same characters, between low and high.

    Returns the index in ``a`` and in ``b`` of the middle of such a run.
    """
    n = AGREEING_TOKENS
    rows_a, rows_b = ([*zip(*(x[lo:hi].tolist() for x in t), strict=True)] for t, lo, hi in ((a, *_within(a, low, high)), (b, *_within(b, low, high))))
    first_a, first_b = _within(a, low, high)[0], _within(b, low, high)[0]
    places = {tuple(rows_b[i : i + n]): i for i in range(len(rows_b) - n + 1)}
    for i in range(len(rows_a) - n + 1):
        run = tuple(rows_a[i : i + n])
        # Tokens that share a character look alike, so the run must hold distinct ones.
        if run in places and len({r[1] for r in run}) == n:
            return first_a + i + n // 2, first_b + places[run] + n // 2
    return None


def _within(tokens: Tokens, low: int, high: int) -> tuple[int, int]:
    return int(np.searchsorted(tokens[1], low)), int(np.searchsorted(tokens[2], high, "right"))


def join_parts(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, start: int, cut: int, end: int) -> Tokens:
    """The tokens of text[start:end] from those of text[start:cut] and text[cut:end]."""
    size = WINDOW_CHARS
    while True:
        low, high = max(start, cut - size), min(end, cut + size)
        window = encode_part(tokenizer, text[low:high], low)
        before = (0, 0) if low == start else _agreement(left, window, low, cut)
        after = (len(window[0]), len(right[0])) if high == end else _agreement(window, right, cut, high)
        if before and after:
            return tuple(
                np.concatenate([a[: before[0]], w[before[1] : after[0]], b[after[1] :]])
                for a, w, b in zip(left, window, right, strict=True)
            )
        size *= 2


def cuts_of(length: int, part: int = PART_CHARS) -> list[int]:
    """Starts of the parts of a text that is halved until no part exceeds ``part``."""
    if length <= part:
        return [0]
    half = length // 2
    return cuts_of(half, part) + [half + c for c in cuts_of(length - half, part)]


def join_tree(tokenizer: Tokenizer, text: str, parts: list[Tokens], starts: list[int]) -> Tokens:
    """Join neighbouring parts, then neighbouring pairs, until one is left."""
    edges = [*starts, len(text)]
    while len(parts) > 1:
        joined = [
            join_parts(tokenizer, text, parts[i], parts[i + 1], edges[i], edges[i + 1], edges[i + 2])
            for i in range(0, len(parts) - 1, 2)
        ]
        parts = joined + parts[len(joined) * 2 :]
        edges = [*edges[:-1:2], edges[-1]]
    return parts[0]


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", part_chars: int = PART_CHARS) -> DataFrame:
    """``docs`` plus token_ids (binary, little-endian unsigned 32-bit) and decoded (string).

    ``tokenizer`` is the path of a definition file that the driver can read. A null text
    counts as empty and has no ids. Repeated rows are each encoded. Columns of ``docs``
    named like a result are replaced. Texts longer than ``part_chars`` are encoded in parts
    by different tasks; equal long texts are encoded once.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    run, shared = uuid.uuid4().hex, spark.sparkContext.broadcast(definition)

    def codec() -> Codec:
        return once_per_worker(run, lambda: Codec(shared.value))

    whole = F.coalesce(column(text).cast(StringType()), F.lit(""))
    is_long = F.length(whole) > part_chars

    def encode_short(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        c = codec()
        for texts in batches:
            ids = [c.encode(t) for t in texts]
            yield pd.DataFrame({"token_ids": ids, "decoded": [c.decode(i) for i in ids]})

    fields = "token_ids binary, decoded string"
    short = with_fields(docs.where(~is_long), [whole], fields, encode_short)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, body in zip(batch["key"], batch["body"], strict=True):
                starts = cuts_of(len(body), part_chars)
                for start, end in zip(starts, [*starts[1:], len(body)], strict=True):
                    yield pd.DataFrame({"key": [key], "start": [start], "body": [body[start:end]]})

    def encode_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [encode_part(codec().tokenizer, body, start) for body, start in zip(batch["body"], batch["start"], strict=True)]
            yield batch.assign(**{name: [r[i].astype("<u4").tobytes() for r in rows] for i, name in enumerate(("ids", "first", "last"))})

    def join_text(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("start")
        tokens = [tuple(np.frombuffer(x, "<u4").astype(np.int64) for x in row) for row in zip(parts["ids"], parts["first"], parts["last"], strict=True)]
        body = "".join(parts["body"])
        ids = join_tree(codec().tokenizer, body, tokens, parts["start"].tolist())[0].astype("<u4").tobytes()
        return pd.DataFrame({"key": [parts["key"].iloc[0]], "token_ids": [ids], "decoded": [codec().decode(ids)]})

    key = F.sha2(whole, 256)
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = (
        docs.where(is_long).select(key.alias("key"), whole.alias("body")).dropDuplicates(["key"])
        .mapInPandas(split, "key string, start long, body string")
        .repartition(width, "key", "start")
        .mapInPandas(encode_parts, "key string, start long, body string, ids binary, first binary, last binary")
    )
    joined = parts.groupBy("key").applyInPandas(join_text, f"key string, {fields}")
    kept = [c for c in docs.columns if c.lower() not in ("token_ids", "decoded")]
    long_docs = docs.where(is_long).select(*[column(c) for c in kept], key.alias("__key"))
    long = long_docs.join(joined.withColumnRenamed("key", "__key"), "__key").select(*map(column, kept), "token_ids", "decoded")
    return short.unionByName(long)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's tokens and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
