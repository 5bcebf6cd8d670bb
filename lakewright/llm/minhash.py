"""Groups of near-duplicate documents by an LSH forest over MinHash signatures.

Every document becomes the set of its word shingles, and equal sets are merged first. Each
set gets a signature of minimum hashes. The signatures are sorted in several orders, each
starting at another place of the signature, so that similar sets come to stand side by
side; the neighbours with the longest common prefix are candidates. In a region where
signatures lie far apart two neighbours share a short prefix, in a crowded one a long one,
so the depth of comparison follows the region. Candidates whose signatures agree well enough
are confirmed on their full shingle sets, and groups are the connected components.

In a large group of loose copies the few sets that a copy is linked with may stand far from
it in every order. So wherever more sets share the start of a turned signature than stand
close enough to meet, all of them are compared that no link holds together yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm.components import component_roots
from lakewright.llm.learning import span_hashes, word_spans
from lakewright.llm.udfs import column, with_fields
from lakewright.session import cut_lineage
from lakewright.tables import read_table

SHINGLE_WORDS = 4
SIMILARITY = 80  # percent
SIGNATURE = 64  # minimum hashes of a set, one byte each
ORDERS = 16
NEIGHBOURS = 32  # how far apart in an order candidates may stand
FIRST_NEIGHBOURS = 3  # how many neighbours of a set are compared before groups are known
CROWD_PART = 2**21  # shingles in a part of a crowd, each set counted as 512 more
PARITY_BITS = 512  # bits that sum up a whole set for the comparison of groups
_SLACK = 4  # standard errors by which agreement may fall short of the similarity

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, SIGNATURE, np.uint64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False


def shingle_set(data: bytes, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a UTF-8 text.

    A-Z is lower-cased and words are split at ASCII white space. Fewer words than a shingle
    make one shingle; no word gives the empty set.
    """
    letters = np.frombuffer(data.lower(), np.uint8)
    words = span_hashes(letters, *word_spans(letters, _WORD_BYTES))
    n = min(shingle, len(words))
    if not n:
        return words
    hashes = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        hashes = (hashes ^ words[i : len(words) - n + 1 + i]) * _MIX
        hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes)


def signature(hashes: np.ndarray) -> bytes:
    """One byte of each of the minimum hashes of a set."""
    least = np.full(SIGNATURE, 2**64 - 1, np.uint64)
    for i in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[i : i + 4096, None] * _FACTORS + _OFFSETS).min(0))
    return ((least * _MIX) >> np.uint64(56)).astype(np.uint8).tobytes()


def parities(hashes: np.ndarray, bits: int = PARITY_BITS) -> bytes:
    """Whether each of ``bits`` bins holds an odd number of a set's hashes, then the set's size.

    Every element that only one of two sets has turns one bit, so two sets differ in at
    least as many elements as their bits do.
    """
    bins = np.bincount((hashes * _MIX >> np.uint64(40)).astype(np.int64) % bits, minlength=bits)
    return np.packbits(bins % 2 == 1).tobytes() + len(hashes).to_bytes(8, "little")


def may_be_similar(a: np.ndarray, b: np.ndarray, percent: int = SIMILARITY) -> np.ndarray:
    """Per row of two byte matrices of ``parities``: False only where the sets can't be similar."""
    a, b = np.ascontiguousarray(a).view(np.uint64), np.ascontiguousarray(b).view(np.uint64)
    differing = np.bitwise_count(a[:, :-1] ^ b[:, :-1]).sum(1, dtype=np.int64)
    sizes = (a[:, -1] + b[:, -1]).astype(np.int64)
    return 100 * (sizes - differing) >= percent * (sizes + differing)


def similar(a: np.ndarray, b: np.ndarray, percent: int = SIMILARITY) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _with_sets(docs: DataFrame, text: str, shingle: int) -> DataFrame:
    """``docs`` plus the size, the hash, the signature and the parities of each text's shingle set."""

    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(t, shingle) for t in texts]
            digests = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            sums = {"signature": [signature(s) for s in sets], "parities": [parities(s) for s in sets]}
            yield pd.DataFrame({"n_shingles": [len(s) for s in sets], "set": digests, **sums})

    data = F.coalesce(column(text).cast("string"), F.lit("")).cast("binary")
    return with_fields(docs, [data], "n_shingles long, set long, signature binary, parities binary", describe)


_FOUND = "turn int, key binary, root long, a long, b long, agree int"


def _found(rows: int, **columns: np.ndarray | list[bytes]) -> pa.RecordBatch:
    """A batch of the fields of ``_FOUND``; those not given are null."""
    types = {"turn": pa.int32(), "key": pa.binary(), "root": pa.int64(), "a": pa.int64(), "b": pa.int64(), "agree": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array(columns[f], t) if f in columns else pa.nulls(rows, t) for f, t in types.items()], [*types])


def _neighbours(batches: Iterator[pa.RecordBatch], percent: int, best_only: bool) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of different roots among sorted rows of (turn, key, set, root).

    With ``best_only`` each row gives its most alike neighbour before and after it, else all
    whose parities, which then follow the signature in the key, allow a link.
    The first and last rows come along without ``b``, so that the rows of two tasks that
    adjoin in the order can meet afterwards.
    """
    share = percent / 100
    enough = SIGNATURE * share - _SLACK * np.sqrt(SIGNATURE * share * (1 - share))
    kept = None

    def ends(rows: list[np.ndarray]) -> pa.RecordBatch:
        turns, keys, sets, roots = rows
        return _found(len(sets), turn=turns, key=[k.tobytes() for k in keys], root=roots, a=sets)

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.frombuffer(b"".join(batch["key"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
        rows = [batch["turn"].to_numpy(), keys, batch["set"].to_numpy(), batch["root"].to_numpy()]
        if kept is None:
            yield ends([x[:NEIGHBOURS] for x in rows])
        else:
            rows = [np.concatenate([k, x]) for k, x in zip(kept, rows, strict=True)]
        turns, keys, sets, roots = rows
        fresh = len(sets) - batch.num_rows
        best = np.zeros((2, len(sets)), np.int64)  # after and before each row: agreement, then distance
        for shift in range(1, min(NEIGHBOURS + 1, len(sets))):
            agree = (keys[shift:, :SIGNATURE] == keys[:-shift, :SIGNATURE]).sum(1)
            near = (agree >= enough) & (turns[shift:] == turns[:-shift]) & (roots[shift:] != roots[:-shift])
            near[: max(0, fresh - shift)] = False  # both rows were in the batch before
            at = np.flatnonzero(near)
            if best_only:
                mark = agree[at] * 256 + (255 - shift)  # nearer rows win ties
                best[0, at] = np.maximum(best[0, at], mark)
                best[1, at + shift] = np.maximum(best[1, at + shift], mark)
                continue
            at = at[may_be_similar(keys[at, SIGNATURE:], keys[at + shift, SIGNATURE:], percent)]
            if len(at):
                yield _found(len(at), turn=turns[at], a=sets[at], b=sets[at + shift], agree=agree[at])
        for marks, way in zip(best, (1, -1), strict=True):
            at = np.flatnonzero(marks)
            if len(at):
                yield _found(len(at), turn=turns[at], a=sets[at], b=sets[at + way * (255 - marks[at] % 256)], agree=marks[at] // 256)
        kept = [x[-NEIGHBOURS:] for x in rows]
    if kept is not None:
        yield ends(kept)


def candidates(sets: DataFrame, percent: int = SIMILARITY, best_only: bool = False) -> DataFrame:
    """Pairs (a, b, agree, turn), in both directions, whose signatures stand close in some order.

    ``sets`` has the columns set, signature, parities and root; sets of one root don't meet.
    With ``best_only`` the pairs are only enough to find each set's most alike neighbour, and
    parities aren't needed.
    """
    step = SIGNATURE // ORDERS
    rest = "" if best_only else ", parities"
    turned = sets.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1)))).withColumn(
        "key", F.expr(f"concat(substring(signature, turn * {step} + 1), substring(signature, 1, turn * {step}){rest})")
    )
    order = ["turn", "key", "set"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _neighbours(batches, percent, best_only)

    found = cut_lineage(turned.select(*order, "root").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(search, _FOUND))
    # A few rows of each task, so that pairs across the border of two tasks are seen too.
    ends = found.where("b IS NULL").select("turn", "key", F.col("a").alias("set"), "root").distinct()
    across = ends.repartition(1).sortWithinPartitions(*order).mapInArrow(search, _FOUND)
    pairs = found.unionByName(across).where("b IS NOT NULL").select("a", "b", "agree", "turn")
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "agree", "turn"))


def _crowds(sets: DataFrame) -> DataFrame:
    """Rows (set, turn, band, parts) of the sets that share ``band``, the start of their turned
    signatures, with more others than stand close enough to meet in that order."""
    step = SIGNATURE // ORDERS
    turned = sets.select("set", "n_shingles", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("turn"))
    bands = turned.select("set", "n_shingles", "turn", F.expr(f"substring(signature, turn * {step} + 1, {step})").alias("band"))
    parts = F.ceil(F.sum(F.col("n_shingles") + 512) / CROWD_PART).cast("int").alias("parts")
    full = bands.groupBy("turn", "band").agg(F.count("*").alias("members"), parts).where(F.col("members") > NEIGHBOURS)
    return bands.join(full, ["turn", "band"]).select("set", "turn", "band", "parts")


def _links_between(sets: list[np.ndarray], roots: np.ndarray, parts: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Positions of linked sets, enough of them to join all roots that links join.

    Where there are sets of two parts, sets of one part aren't compared.
    """
    bits = max(PARITY_BITS, 1 << (8 * sum(map(len, sets)) // len(sets)).bit_length())
    sums = np.frombuffer(b"".join(parities(s, bits) for s in sets), np.uint8).reshape(len(sets), -1)
    roots, one_part = np.unique(roots, return_inverse=True)[1], parts.min() == parts.max()
    for i in np.flatnonzero(roots != np.bincount(roots).argmax()):
        others = np.flatnonzero((roots != roots[i]) & (one_part | (parts != parts[i])))
        others = others[may_be_similar(sums[i : i + 1], sums[others], percent)]
        while len(others):
            j, others = others[0], others[1:]
            if similar(sets[i], sets[j], percent):
                yield i, j
                roots[roots == roots[j]] = roots[i]
                others = others[roots[others] != roots[i]]


def _crowd_links(crowds: DataFrame, roots: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between sets of different roots that meet in a crowd.

    A crowd is cut into parts, and each pair of parts is compared by itself.
    """
    rooted = crowds.join(roots, "set")
    mixed = rooted.groupBy("turn", "band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rows = rooted.join(mixed.select("turn", "band"), ["turn", "band"], "left_semi")
    rows = rows.withColumn("part", F.expr("pmod(xxhash64(set), parts)")).withColumn("other", F.expr("explode(sequence(0, parts - 1))"))

    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"hashes": [shingle_set(t, shingle).tobytes() for t in batch]})

    packed = with_fields(texts.join(rows.select("set").distinct(), "set", "left_semi"), [F.col("data")], "hashes binary", pack)
    pieces = rows.join(packed.select("set", "hashes"), "set").groupBy("turn", "band", F.least("part", "other"), F.greatest("part", "other"))

    def compare(piece: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(h, np.uint64) for h in piece["hashes"]]
        found = [*_links_between(sets, piece["root"].to_numpy(), piece["part"].to_numpy(), percent)]
        ids = piece["set"].to_numpy()
        return pd.DataFrame({"a": ids[[i for i, _ in found]], "b": ids[[j for _, j in found]]}, dtype="int64")

    return pieces.applyInPandas(compare, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar; ``texts`` has set and data."""
    both = pairs.select("a", "b").join(texts.select(F.col("set").alias("a"), F.col("data").alias("first")), "a")
    both = both.join(texts.select(F.col("set").alias("b"), F.col("data").alias("second")), "b")

    def check(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for firsts, seconds in batches:
            yield pd.DataFrame({"linked": [similar(shingle_set(x, shingle), shingle_set(y, shingle), percent) for x, y in zip(firsts, seconds, strict=True)]})

    checked = with_fields(both.select("a", "b", "first", "second"), [F.col("first"), F.col("second")], "linked boolean", check)
    return checked.where("linked").select("a", "b")


def _ordered(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Each pair once, as a < b."""
    return pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _roots(links: DataFrame) -> DataFrame:
    return component_roots(links).select(F.col("node").alias("set"), "root")


def near_duplicates(
    docs: DataFrame, doc: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, percent: int = SIMILARITY
) -> DataFrame:
    """Per row of ``docs``: the id, n_shingles, component_id and kept.

    component_id is the smallest id among all documents reachable through links, each
    between two shingle sets that share ``percent`` of their union; kept marks the rows that
    have this id. A null or empty text, or one of white space, has no shingles and is linked
    with nothing. Repeated rows stay and share their component; rows without an id form
    groups like others, whose component_id is null where no member has an id.
    """
    rows = docs.select(column(doc).alias("doc"), column(text).alias("text"), F.xxhash64(column(text)).alias("print"))
    signed = cut_lineage(_with_sets(rows, "text", shingle).drop("text"))
    sets = cut_lineage(signed.where("n_shingles > 0").groupBy("set", "n_shingles", "signature", "parities").agg(F.min("print").alias("print")))

    # Each set is first compared with its most alike neighbour in each third of the orders. Links
    # to three neighbours each are enough to hold a group of any size together.
    found = candidates(sets.select("set", "signature", F.col("set").alias("root")), percent, best_only=True)
    best = cut_lineage(found.groupBy(F.col("a").alias("set"), F.col("turn") % FIRST_NEIGHBOURS).agg(F.max(F.struct("agree", "b")).alias("best")).select("set", F.col("best.b").alias("other")))

    # One text of each set that has a neighbour is enough to confirm links.
    crowds = cut_lineage(_crowds(sets))
    wanted = sets.join(best.select("set").union(crowds.select("set")), "set", "left_semi")
    texts = rows.select("print", F.col("text").cast("binary").alias("data")).join(wanted.select("print", "set"), "print")
    texts = cut_lineage(texts.groupBy("set").agg(F.first("data").alias("data")))
    links = cut_lineage(_confirmed(_ordered(best, "set", "other"), texts, shingle, percent))

    # Then it is enough to compare neighbours that belong to different groups so far. In a large
    # group of loose copies most of them fall just short of a link, which their parities show.
    grouped = wanted.select("set", "signature", "parities").join(_roots(links), "set", "left").withColumn("root", F.coalesce("root", "set"))
    grouped = cut_lineage(grouped)
    across = _confirmed(_ordered(candidates(grouped, percent), "a", "b"), texts, shingle, percent)
    crowded = _crowd_links(crowds, grouped.select("set", "root"), texts, shingle, percent)
    roots = _roots(links.unionByName(across).unionByName(crowded))

    rooted = sets.select("set").join(roots, "set", "left").select("set", F.coalesce("root", "set").alias("root"))
    members = signed.where("n_shingles > 0").groupBy("set").agg(F.min("doc").alias("least")).join(rooted, "set")
    least = members.groupBy("root").agg(F.min("least").alias("component_id"))
    named = members.join(least, "root").select("set", "component_id")
    out = signed.join(named, "set", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc"))
    return out.select(F.col("doc").alias(doc), "n_shingles", component.alias("component_id"), F.col("doc").eqNullSafe(component).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by shared word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))
