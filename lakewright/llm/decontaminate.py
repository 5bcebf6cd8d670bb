"""Removing benchmark passages from a corpus.

The hashes of all runs of ``width`` words of the benchmark are broadcast, a bounded number at
a time. The documents' words are scanned window by window against them; only the windows that
match travel, to be verified word by word. The words they cover are counted, so that whole
documents or only the copied spans can be removed. Only Spark's own functions run on the
documents.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm.udfs import column
from lakewright.session import cut_lineage
from lakewright.tables import read_table

WIDTH = 10
BROADCAST_HASHES = 2_000_000  # most window hashes in one broadcast, about 100 MB; more take further scans
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text: runs of a-z, 0-9 and non-ASCII characters, A-Z in lower case."""
    spaced = F.regexp_replace(F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER), NOT_WORDS, " ")
    trimmed = F.trim(spaced)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """One row per distinct window: its words, their hash and number, and the items that hold it.

    An item of fewer than ``width`` words, but not none, is one window.
    """
    items = benchmark.select(column(item).cast("string").alias("item"), words(column(text)).alias("words"))
    n = F.size("words")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(n - width + 1, F.lit(1)))).alias("start")
    windows = items.where(n > 0).select("item", "words", starts).select("item", F.slice("words", F.col("start"), width).alias("window"))
    grouped = windows.groupBy("window").agg(F.collect_set("item").alias("items"))
    return grouped.select(F.xxhash64("window").alias("hash"), F.size("window").alias("length"), "window", "items")


def document_key(doc: str, text: str) -> Column:
    """Identifies a document by id and text; null ids and texts compare as equal."""
    return F.struct(column(doc).alias("id"), F.xxhash64(column(text)).alias("digest"), F.hash(column(text)).alias("check"))


def find_hits(docs: DataFrame, windows: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Verified hits: key of the document, first word (from 1), length and items."""
    windows = cut_lineage(windows)
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # 1 to width
    parts = max(1, ceil(windows.count() / BROADCAST_HASHES))
    k = max(1, len(lengths))
    tokens = docs.select(document_key(doc, text).alias("key"), words(column(text)).alias("words"))
    # One row for each start and window length, made and probed within one stage.
    places = tokens.where(F.size("words") > 0).select(
        "key", "words", F.explode(F.sequence(F.lit(0), F.size("words") * k - 1)).alias("place")
    )
    length = F.lit(lengths[0] if lengths else 1) if k == 1 else F.element_at(F.array(*map(F.lit, lengths)), F.col("place") % k + 1)
    start = (F.col("place") / k).cast("int") + 1 if k > 1 else F.col("place") + 1
    runs = places.select("key", "words", start.alias("start"), length.alias("run"))
    runs = runs.where(F.col("start") + F.col("run") - 1 <= F.size("words"))
    runs = runs.withColumn("hash", F.xxhash64(F.slice("words", F.col("start"), F.col("run"))))

    def matching(part: int) -> DataFrame:
        hashes = windows.where(F.pmod("hash", F.lit(parts)) == part).select("hash").distinct()
        found = runs.join(F.broadcast(hashes), "hash", "left_semi")
        return found.select("hash", F.slice("words", F.col("start"), F.col("run")).alias("window"), "key", "start", F.col("run").alias("length"))

    matches = reduce(DataFrame.unionByName, map(matching, range(parts)))
    return matches.join(windows.select("hash", "window", "items"), ["hash", "window"]).select("key", "start", "length", "items")


def contamination(
    docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text", width: int = WIDTH
) -> DataFrame:
    """Per row of ``docs``: its words, the words inside benchmark windows, and the items found.

    Returns ``doc``, n_words, n_hit, items (sorted strings), spans (array of start and
    length, words counted from 1). A null or wordless text has no words and no hits; a
    repeated row is judged like the first. An empty benchmark gives no hits.
    """
    hits = find_hits(docs, benchmark_windows(benchmark, width=width), doc, text)
    covered = F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)))
    found = hits.groupBy("key").agg(  # repeated rows report the same hits, which the sets merge
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
    )
    counted = docs.select(document_key(doc, text).alias("key"), F.size(words(column(text))).cast("long").alias("n_words"))
    return counted.join(found, "key", "left").select(
        F.col("key.id").alias(doc),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, unchanged.

    Null and wordless texts stay, and so do all repeats of a clean row. An empty benchmark
    drops nothing.
    """
    hit = find_hits(docs, benchmark_windows(benchmark, width=width), doc, text).select("key").distinct()
    keyed = docs.select(F.struct(*map(column, docs.columns)).alias("row"), document_key(doc, text).alias("key"))
    return keyed.join(hit, "key", "left_anti").select("row.*")


def remove_spans(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """Per row of ``docs``: the id and its normalised words without those in benchmark windows.

    A null text becomes empty. Repeated rows are each returned. An empty benchmark removes
    nothing.
    """
    hits = find_hits(docs, benchmark_windows(benchmark, width=width), doc, text)
    covered = hits.groupBy("key").agg(F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1))).alias("covered"))
    rows = docs.select(document_key(doc, text).alias("key"), words(column(text)).alias("words"))
    kept = F.expr("filter(words, (w, i) -> NOT coalesce(array_contains(covered, i + 1), false))")
    return rows.join(covered, "key", "left").select(F.col("key.id").alias(doc), F.array_join(kept, " ").alias(text))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is copied from the benchmark, and from which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
