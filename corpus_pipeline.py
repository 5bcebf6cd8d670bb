"""The corpus pipeline: from raw documents to clean, unique, tokenisable training text.

Each stage takes (spark, docs, folder of tables), works on all that its predecessor kept
and returns the columns of ``docs``; the last adds the tokens. ``run`` writes the result of
every stage to shared storage and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewright.llm import bpe_codec, decontaminate, language_id, quality, simhash
from lakewright.llm.token_counts import tokenizer_file
from lakewright.llm.udfs import keep_where
from lakewright.session import work_dir
from lakewright.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any language: null, empty or without a letter."""
    model = language_id.document_model(docs)
    return keep_where(docs, "text", lambda d: language_id.identify_languages(d, model), f"lang_pred != '{language_id.UNKNOWN}'")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learnt from the labels table, calls bad."""
    model = quality.document_model(docs, read_table(spark, folder, "labels"))
    return keep_where(docs, "text", lambda d: quality.score_quality(d, model), "predicted = 1")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def add_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text and the text that they decode to."""
    return bpe_codec.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("BPE encoding and decoding", add_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, root = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
