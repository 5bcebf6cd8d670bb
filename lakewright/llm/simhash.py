"""Groups of near-duplicate documents by SimHash fingerprints.

Documents with equal fingerprints are merged first, so copies cost nothing more. The
distinct fingerprints get several keys each from a Golay code (see ``golay``), meet by key,
and are linked where they truly differ in at most three bits. Groups are the connected
components of these links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakewright.llm import golay
from lakewright.llm.components import component_roots
from lakewright.llm.udfs import column, with_fields
from lakewright.session import cut_lineage
from lakewright.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
_PAIRWISE = 8  # keys shared by more fingerprints than this are searched group by group


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the XXH64 hashes (seed 42) of all word shingles, as signed.

    Words are split at ASCII white space and A-Z is lower-cased. Fewer words than a
    shingle make one shingle; no word gives 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle, len(words))
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """``docs`` plus the fingerprint of the text as a long; null counts as empty."""

    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame({name: np.array([fingerprint(t, shingle) for t in texts], np.int64)})

    return with_fields(docs, [F.coalesce(column(text).cast(StringType()), F.lit(""))], f"{name} long", fingerprints)


def _search_group(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in one group, at most one per member.

    A fingerprint that is reached leaves the group, so dense groups shrink at once.
    """
    left = prints
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            near = np.bitwise_count(left ^ front[-1]) <= MAX_BITS
            at, reached = front.pop(), left[near]
            if len(reached):
                yield np.full(len(reached), at), reached
                left = left[~near]
                front.extend(reached)


def _links(key: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between distinct fingerprints of equal key; rows are sorted by key."""
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    sizes = np.diff(np.append(starts, len(key)))
    small = np.repeat(sizes <= _PAIRWISE, sizes)
    for shift in range(1, min(_PAIRWISE, len(key))):
        at = np.flatnonzero((key[shift:] == key[:-shift]) & small[shift:])
        at = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= MAX_BITS]
        yield prints[at], prints[at + shift]
    for start, size in zip(starts[sizes > _PAIRWISE], sizes[sizes > _PAIRWISE], strict=True):
        yield from _search_group(np.unique(prints[start : start + size]))


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values up to three bits apart."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(values), 10_000):
                part = values[i : i + 10_000]
                rows, key = golay.keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int32)), pa.array(part[rows])], ["key", "fingerprint"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]  # rows whose key may go on in the next batch

        def close(key: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            pairs = [*_links(key, prints)] if len(key) else []
            if pairs:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            key = batch.column(0).to_numpy(zero_copy_only=False)
            part = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            if not len(key):
                continue
            last = int(np.searchsorted(key, key[-1]))
            if last or (len(held[0][-1]) and held[0][-1][-1] != key[0]):
                ready = [np.concatenate([*h, x[:last]]) for h, x in zip(held, (key, part), strict=True)]
                yield from close(*ready)
                held = [key[last:]], [part[last:]]
            else:
                held[0].append(key)
                held[1].append(part)
        yield from close(*(np.concatenate(h) for h in held))

    met = prints.select("fingerprint").mapInArrow(keyed, "key int, fingerprint long")
    met = met.repartition("key").sortWithinPartitions("key")
    return met.mapInArrow(linked, "a long, b long").where("a != b").distinct()


def _components(docs: DataFrame, doc: str, text: str, shingle: int) -> DataFrame:
    """Per row of ``docs``: doc, digest (a hash of its text), fingerprint, component_id and root, the fingerprint that only
    this component has. Components without an id, or with the same one, differ in root."""
    rows = docs.select(column(doc).alias("doc"), column(text).alias("text"), F.xxhash64(column(text)).alias("digest"))
    signed = cut_lineage(with_fingerprints(rows, shingle=shingle).drop("text"))
    distinct = signed.groupBy("fingerprint").agg(F.min("doc").alias("least"))
    roots = component_roots(link_fingerprints(distinct))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    grouped = cut_lineage(grouped.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    members = grouped.join(least, "root").select("fingerprint", "component_id", "root")
    return signed.join(members, "fingerprint")


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: the id, its fingerprint (long) and component_id.

    component_id is the smallest id among all documents reachable through links of at most
    three differing bits, null where these have no id. Empty texts share fingerprint 0 and
    are linked like others. Repeated rows stay and share their component.
    """
    return _components(docs, doc, text, shingle).select(F.col("doc").alias(doc), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, doc: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component the smallest id stays.

    Every component keeps one row, also where it has no id or shares its id with another.
    """
    groups = _components(docs, doc, text, shingle)
    kept = groups.where(F.col("doc").eqNullSafe(F.col("component_id"))).groupBy("root", F.col("doc").alias("id")).agg(F.min("digest").alias("digest"))
    key = F.struct(column(doc).alias("id"), F.xxhash64(column(text)).alias("digest"))
    packed = docs.select(F.struct(*map(column, docs.columns)).alias("row"), key.alias("key"))
    return packed.join(kept.select(F.struct("id", "digest").alias("key")), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
