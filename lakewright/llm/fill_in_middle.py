"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut into units, a run of ASCII letters or any other single character, so no word
and no character is torn. Units are found eight bytes at a time: the UTF-8 bytes are viewed
as 64-bit words, arithmetic on whole words marks the last byte of every unit, and the bit
counts of the words lead to the word, then to the byte, where a given unit ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm.udfs import column, with_fields
from lakewright.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10  # texts left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, those whose suffix comes first


def _each(byte: int) -> np.uint64:
    """The 64-bit word that holds ``byte`` eight times."""
    return np.uint64(int.from_bytes(bytes([byte]) * 8, "little"))


_TOP, _LOW, _CASE = _each(0x80), _each(0x7F), _each(0x20)
_FROM_A, _PAST_Z = _each(0x80 - ord("a")), _each(0x7F - ord("z"))
_BYTE, _REST, _ONE = np.uint64(8), np.uint64(56), np.uint64(1)


def unit_ends(data: bytes) -> np.ndarray:
    """64-bit words over ``data`` in which the top bit of a byte is set where a unit ends."""
    words = np.frombuffer(data + bytes(-len(data) % 8), "<u8")
    if not len(words):
        return words
    lower = (words | _CASE) & _LOW
    letter = (lower + _FROM_A) & ~(lower + _PAST_Z) & ~words & _TOP
    inside = words & ~(words << _ONE) & _TOP  # bytes 10xxxxxx go on with a character

    def following(marks: np.ndarray) -> np.ndarray:
        return (marks >> _BYTE) | (np.append(marks[1:], np.uint64(0)) << _REST)

    ends = _TOP & ~following(inside) & ~(letter & following(letter))
    if len(data) % 8:
        ends[-1] &= np.uint64((1 << 8 * (len(data) % 8)) - 1)
    return ends


def unit_offset(ends: np.ndarray, counts: np.ndarray, unit: int) -> int:
    """Bytes up to the end of the first ``unit`` units; ``counts`` sums the marks of ``ends``."""
    if not unit:
        return 0
    at = int(np.searchsorted(counts, unit))
    word = int(ends[at])
    for _ in range(unit - 1 - (int(counts[at - 1]) if at else 0)):
        word &= word - 1
    return 8 * at + (word & -word).bit_length() // 8


def _characters(data: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(data, np.int8) >= -64))


def rearrange(data: bytes, key: str) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, characters of prefix and middle, and the rearranged UTF-8 text.

    ``key`` decides the two cuts and the form. The form is plain, with the text unchanged,
    for a share of the texts, for an empty one and for one that holds a marker itself.
    """
    ends = unit_ends(data)
    counts = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    n = int(counts[-1]) if len(counts) else 0
    digest = hashlib.sha256(key.encode()).digest()
    a, b, plain, order = (int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not data or plain % 100 >= 100 - PLAIN_PERCENT or any(m in data for m in marks):
        return n, "plain", None, None, data
    first, last = sorted((a % (n + 1), b % (n + 1)))
    start, stop = unit_offset(ends, counts, first), unit_offset(ends, counts, last)
    prefix, middle, suffix = data[:start], data[start:stop], data[stop:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        form, parts = "spm", (marks[1], suffix, marks[0], prefix, marks[2], middle)
    else:
        form, parts = "psm", (marks[0], prefix, marks[1], suffix, marks[2], middle)
    return n, form, _characters(prefix), _characters(middle), b"".join(parts)


def fill_in_middle(docs: DataFrame, doc: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """``docs`` plus n (units), form, prefix_chars, middle_chars and output, the rearranged text.

    ``seed`` and the id decide the cuts, so repeated rows and later runs give the same
    output. A null id counts as an empty one, a null text as empty. Columns of ``docs`` with
    the names of the new ones are replaced.
    """

    def outputs(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for keys, texts in batches:
            rows = [rearrange(t, k) for k, t in zip(keys, texts, strict=True)]
            found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(column(doc).cast("string"), F.lit("")))
    data = F.coalesce(column(text).cast("string"), F.lit("")).cast("binary")
    out = with_fields(docs, [key, data], "n long, form string, prefix_chars long, middle_chars long, output binary", outputs)
    return out.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form alone."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def document_rearrangements(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the restored text."""
    done = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
