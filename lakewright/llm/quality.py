"""Text quality by supervised subword embeddings.

Words and short runs of bytes are hashed to buckets, each with a learnt vector. A text is
the mean of its vectors, and a softmax layer turns the mean into the chance that the text
is good. Vectors and layer are trained together by stochastic gradient descent on a
bounded sample of labelled texts. With two classes, what a bucket adds to the outcome is
one number, so scoring a text is one table lookup per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakewright.llm.learning import buckets, char_ngrams, held_out, span_hashes, thin_out, word_spans
from lakewright.llm.udfs import column, with_fields
from lakewright.tables import read_table

SAMPLE_TEXTS = 1500  # per class, each cut to SAMPLE_CHARS: the bound of what is learnt from
SAMPLE_CHARS = 20_000
BITS = 17
DIMENSIONS = 8
EPOCHS = 6
RATE = 0.5
_NOT_SPACE = np.array([b > 32 for b in range(256)])


@dataclass(frozen=True)
class QualityModel:
    """What each bucket adds to the log-odds of class 1, and the log-odds of an empty text."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        found = features(text)
        odds = self.bias + (float(self.weights[found].mean()) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def features(text: str) -> np.ndarray:
    """Buckets of all words and of all runs of three and four bytes.

    A word that repeats the one before it counts as another word, the same for all.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    words = span_hashes(data, *word_spans(data, _NOT_SPACE))
    repeats = np.zeros(np.count_nonzero(words[1:] == words[:-1]), np.uint64)
    return buckets(np.concatenate([words, repeats, char_ngrams(data, 3), char_ngrams(data, 4)]), BITS)


def fit_model(texts: list[str], labels: list[int], seed: int = 7) -> QualityModel:
    """Train vectors and softmax layer; the order of the texts does not depend on chance."""
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(2**BITS, np.float32), 1.0 if 1 in labels else -1.0 if labels else 0.0)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (2**BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    rows = []
    for text in texts:
        found, counts = np.unique(features(text), return_counts=True)
        rows.append((found, (counts / max(1, counts.sum())).astype(np.float32)))
    steps, step = EPOCHS * len(rows), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            found, share = rows[i]
            mean = share @ vectors[found]
            odds = mean @ layer + bias
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            rate = RATE * (1 - step / steps)
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            # Shares are small, so vectors take steps in proportion to the largest share.
            vectors[found] -= np.outer(rate * share / share.max(initial=1e-9), back)
            step += 1
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str = "quality", doc: str = "doc_id", text: str = "text") -> tuple[list[str], list[int]]:
    """Up to SAMPLE_TEXTS texts of each class, chosen by the hash of their id.

    Documents whose repeated labels contradict each other are left out.
    """
    known = labels.where(column(label).isin(0, 1)).groupBy(column(doc).alias("doc")).agg(F.min(label).alias("label"), F.max(label).alias("other"))
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc"), "doc")
    known = thin_out(known.where("label = other AND doc IS NOT NULL"), F.col("doc"), SAMPLE_TEXTS, "label")
    chosen = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_TEXTS)
    texts = docs.select(column(doc).alias("doc"), F.substring(column(text), 1, SAMPLE_CHARS).alias("text"))
    rows = texts.join(F.broadcast(chosen.select("doc", "label")), "doc").where("text IS NOT NULL").dropDuplicates(["doc"]).orderBy("doc").collect()
    return [r["text"] for r in rows], [int(r["label"]) for r in rows]


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` plus score (0 to 1, higher is better) and predicted (1 from 0.5 on, else 0).

    Null counts as empty; an empty text gets the score that the model has without features.
    Columns of ``docs`` named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            scores = np.array([shared.value.score(t) for t in texts], float)
            yield pd.DataFrame({"score": scores, "predicted": (scores >= 0.5).astype(np.int32)})

    return with_fields(docs, [F.coalesce(column(text).cast(StringType()), F.lit(""))], "score double, predicted int", score)


def document_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn quality from the labelled documents that are not held out."""
    return fit_model(*sample_labelled(docs, labels.where(~held_out())))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = score_quality(docs, document_model(docs, read_table(spark, folder, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
