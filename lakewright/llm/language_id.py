"""Language identification by cross-parsing against labelled text.

For each language, a suffix automaton of a sample of its text is built. A new text is cut
from left to right into the longest phrases that occur in the sample; the language whose
sample needs the fewest phrases wins. Texts are read as UTF-8 bytes, so every letter of
every script counts. All automata share one transition table, so a task steps through
thousands of text blocks and all languages at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakewright.llm.learning import held_out, thin_out
from lakewright.llm.udfs import column, once_per_worker, with_fields
from lakewright.tables import read_table

SAMPLE_TEXTS = 48  # per language, each cut to SAMPLE_CHARS: the bound of what is learnt from
SAMPLE_CHARS = 300
BLOCK = 1024  # bytes
UNKNOWN = "und"
_STEP_CHARS = 16_000_000
_FILL = 0  # the byte that fills up blocks; no letter has it


@dataclass(frozen=True)
class LanguageModel:
    """Transition table of the automata of all languages.

    A state is the offset of its row. An entry is the next state, or the complement of the
    state in which a new phrase starts. A language has one column for each byte of its
    sample, one for all other bytes and one that changes nothing, for the rest of a block.
    """

    languages: list[str]
    columns: np.ndarray  # by language and byte
    table: np.ndarray
    starts: np.ndarray


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new, state = len(edges), last
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        while state >= 0 and code not in edges[state]:
            edges[state][code] = new
            state = link[state]
        if state >= 0:
            after = edges[state][code]
            if length[after] == length[state] + 1:
                link[new] = after
            else:
                copy = len(edges)
                edges.append(dict(edges[after]))
                length.append(length[state] + 1)
                link.append(link[after])
                while state >= 0 and edges[state].get(code) == after:
                    edges[state][code] = copy
                    state = link[state]
                link[after] = link[new] = copy
        last = new
    return edges


def _fold(text: str) -> str:
    """Letters in lower case and single spaces; marks and digits tell no language."""
    kept = "".join(c for c in text.lower() if c.isalpha() or c.isspace())
    return " ".join(kept.split())


def fit_model(samples: dict[str, list[str]]) -> LanguageModel:
    """Build the automata from sample texts by language."""
    texts = {k: " ".join(map(_fold, v)).encode() for k, v in sorted(samples.items())}
    columns = np.zeros((len(texts), 256), np.uint8)
    tables, starts, base = [], [], 0
    for own, text in zip(columns, texts.values(), strict=True):
        data = np.frombuffer(text, np.uint8)
        used = np.unique(data)
        other, width = len(used), len(used) + 2
        own[:] = other
        own[used] = np.arange(other)
        own[_FILL] = other + 1
        edges = suffix_automaton(own[data].tolist())
        start = len(edges)  # where no phrase is open
        table = np.full((start + 1, width), -1, np.int64)
        for state, out in enumerate(edges):
            for c, after in out.items():
                table[state, c] = after
        restart = np.where(table[0] >= 0, table[0], start)
        table = np.where(table >= 0, table * width + base, ~(restart * width + base))
        table[:, -1] = np.arange(start + 1) * width + base
        tables.append(table.astype(np.int32).ravel())
        starts.append(start * width + base)
        base += table.size
    flat = np.concatenate(tables) if tables else np.zeros(0, np.int32)
    return LanguageModel([*texts], columns, flat, np.array(starts, np.int32))


def _folded_letters() -> np.ndarray:
    """By code point: the letter in lower case, a space for white space, 0 for what tells no language."""
    folded = np.zeros(0x110000, "<u4")
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            folded[i] = ord(c.lower()[0])
        elif c.isspace():
            folded[i] = 32
    return folded


class Parser:
    """Counts the phrases of texts in the languages of one model."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.folded = _folded_letters()

    def _bytes(self, text: str) -> np.ndarray:
        letters = self.folded[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
        return np.frombuffer(letters[letters > 0].tobytes().decode("utf-32-le").encode(), np.uint8)

    def phrases(self, texts: list[str]) -> np.ndarray:
        """One row per text, one column per language; texts are parsed in blocks."""
        parts = [self._bytes(t) for t in texts]
        rows = -(-np.array([len(p) for p in parts]) // BLOCK)
        blocks = np.full(int(rows.sum()) * BLOCK, _FILL, np.uint8)
        starts = (np.cumsum(rows) - rows) * BLOCK
        for part, at in zip(parts, starts.tolist(), strict=True):
            blocks[at : at + len(part)] = part
        states = np.repeat(self.model.starts[:, None], int(rows.sum()), 1)
        counts = np.zeros(states.shape, np.int32)
        for step in np.ascontiguousarray(blocks.reshape(-1, BLOCK).T):
            after = self.model.table[states + self.model.columns[:, step]]
            broken = after >> 31
            counts -= broken
            states = after ^ broken
        owner = np.repeat(np.arange(len(texts)), rows)
        return np.stack([np.bincount(owner, c, len(texts)) for c in counts], 1)

    def identify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and how far it leads, from 0 to 1."""
        counts = self.phrases(texts)
        best = counts.argmin(1)
        if counts.shape[1] == 1:
            return best, np.ones(len(texts))
        two = np.partition(counts, 1, axis=1)[:, :2]
        return best, 1 - two[:, 0] / np.maximum(two[:, 1], 1)


def sample_texts(labelled: DataFrame, language: str = "lang", text: str = "text") -> dict[str, list[str]]:
    """Up to SAMPLE_TEXTS texts of each language, chosen by their hash."""
    rows = labelled.select(column(language).cast("string").alias("lang"), F.substring(column(text), 1, SAMPLE_CHARS).alias("text"))
    rows = rows.where("lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}")).distinct()  # copies teach nothing
    rows = thin_out(rows, F.col("text"), SAMPLE_TEXTS, "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    chosen = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_TEXTS).orderBy("lang", "n")
    samples: dict[str, list[str]] = {}
    for r in chosen.collect():
        samples.setdefault(r["lang"], []).append(r["text"])
    return samples


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` plus lang_pred and score (the winner's lead over the next language, 0 to 1).

    A text that is null or has no letter is ``und`` with score 0, as is every text if no
    language was learnt. Ties go to the first language by name. Columns of ``docs`` named
    like a result are replaced.
    """
    run, shared = uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = once_per_worker(run, lambda: Parser(shared.value))
        names = np.array([*parser.model.languages, UNKNOWN], object)
        for texts in batches:
            best, lead = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            todo = [i for i, t in enumerate(texts) if t] if len(names) > 1 else []
            ends = np.cumsum([len(texts.iloc[i]) + BLOCK for i in todo])
            for part in np.split(np.array(todo, int), np.flatnonzero(np.diff(ends // _STEP_CHARS)) + 1) if todo else []:
                best[part], lead[part] = parser.identify([texts.iloc[i] for i in part])
            yield pd.DataFrame({"lang_pred": names[best], "score": lead})

    body = column(text).cast(StringType())
    return with_fields(docs, [F.when(body.rlike(r"\p{L}"), body)], "lang_pred string, score double", identify)


def document_model(docs: DataFrame) -> LanguageModel:
    """Learn the languages of the documents that are not held out."""
    return fit_model(sample_texts(docs.where(~held_out())))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), document_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
