"""Hashed text features and the split of documents into learnt-from and held-out ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.udfs import column

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def held_out(doc: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third, chosen by its id."""
    return F.coalesce(F.crc32(column(doc).cast("string")) % 3 == 1, F.lit(False))


def thin_out(rows: DataFrame, key: Column, limit: int, by: str | None = None) -> DataFrame:
    """A sample by the hash of ``key`` with about four times ``limit`` rows, per value of ``by``.

    Groups of fewer rows stay whole. Picking exactly ``limit`` rows afterwards then costs
    the same whatever the size of the table or of its largest group.
    """
    groups = [F.lit(0).alias("__group") if by is None else F.col(by).alias("__group")]
    counts = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("__rows"))
    keyed = rows.select("*", *groups)
    share = F.lit(4.0 * limit) / F.col("__rows")
    kept = keyed.join(counts, "__group").where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(2**40)) < share * F.lit(2.0**40))
    return kept.drop("__group", "__rows")


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            _powers[i] = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(2 * n, base, np.uint64))])
    return [p[:n] for p in _powers]


def char_ngrams(data: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` bytes."""
    if len(data) < n:
        return np.zeros(0, np.uint64)
    h = np.full(len(data) - n + 1, n, np.uint64)
    for i in range(n):
        h = (h + data[i : len(data) - n + 1 + i]) * _BASE
    return h ^ (h >> np.uint64(29))


def word_spans(data: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last + 1 byte of each run of bytes that ``letters`` (256 flags) marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letters[data], [False]])))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, whatever its place in the text."""
    power, inverse = _powers_to(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1])])
    h = (sums[ends] - sums[starts]) * inverse[starts] * _BASE
    return h ^ (h >> np.uint64(31))


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return ((hashes * _BASE) >> np.uint64(64 - bits)).astype(np.int64)
