"""Finding licence statements in documents, paragraph by paragraph.

A logistic regression over hashed word pairs and single words, trained on the wording of
common licences, names the licence family of overlapping windows of each paragraph or calls
them unknown, so a statement counts the same however long the line around it is. Its
probabilities are calibrated on wording kept from training. A named family counts only if
the words there also share enough word pairs with one of the family's templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakewright.llm.learning import buckets, span_hashes, thin_out, word_spans
from lakewright.llm.udfs import column, with_fields
from lakewright.tables import read_table

BITS = 16
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.5
BACKGROUND_PARAGRAPHS = 2000  # ordinary paragraphs that the unknown class is learnt from
EPOCHS = 12
WINDOWS = (24, 12, 6, 3)  # words, from the longest templates to the shortest
_STEP_WORDS = 65_536
UNKNOWN = "unknown"

# How each family is usually declared, and the sentences that open or mark its text.
TEMPLATES = {
    "Apache": """Licensed under the Apache License, Version 2.0
you may not use this file except in compliance with the License
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS
This project is released under the Apache 2.0 license""",
    "BSD": """Released under the BSD 3-Clause License
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer
Use of this source code is governed by a BSD-style license""",
    "CC-BY": """Licensed under CC BY 4.0
This work is licensed under a Creative Commons Attribution 4.0 International License""",
    "CC-BY-NC": """Licensed under CC BY-NC 4.0
This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License""",
    "CC-BY-SA": """Licensed under CC BY-SA 4.0
This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License
Text is available under the Creative Commons Attribution-ShareAlike License""",
    "GPL": """This work is licensed under the GNU General Public License, version 3
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
Released under the GPL v2 or later
This software is distributed under the terms of the GNU GPL
You should have received a copy of the GNU General Public License along with this program""",
    "LGPL": """This library is licensed under the GNU Lesser General Public License, version 2.1
you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License""",
    "MIT": """Released under the MIT License
This software is distributed under the terms of the MIT license
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software""",
    "MPL": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0
Licensed under the Mozilla Public License 2.0""",
    "Public domain": """This work is dedicated to the public domain under CC0 1.0 Universal
This is free and unencumbered software released into the public domain""",
    "Reserved": """All rights reserved
No part of this publication may be reproduced or transmitted in any form without the prior written permission of the publisher""",
}

# Sentences that use the same words but declare no licence.
LOOKALIKES = """She got her driving license in March and was free to travel
The bar lost its license after complaints from the public
Version 2.0 of the program was released in May
The general public was not permitted to enter the source of the river
The university of Berkeley and the MIT published a common study
He was granted permission to copy the documents of the foundation
The apache helicopter was distributed to several units
This work is about the common law of the commons
Software under this program is reviewed every year
Public transport is free of charge for any person under six
The notice was included in the report on creative writing
All rights of way are reserved for cyclists""".split("\n")

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_WORDS = re.compile(r"[^\W\d_]+|\d")


@dataclass(frozen=True)
class LicenceModel:
    """One weight per bucket and class; the first class is unknown."""

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-case bytes of a text, first and last + 1 byte of each word, and its hash."""
    data = _LOWER[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    starts, ends = word_spans(data, _WORD_BYTES)
    return data, starts, ends, span_hashes(data, starts, ends) if len(starts) else np.zeros(0, np.uint64)


def _pairs(words: np.ndarray) -> np.ndarray:
    return words[:-1] * np.uint64(31) + words[1:]


def features(text: str) -> np.ndarray:
    """Buckets of all words and word pairs."""
    words = _words(text)[3]
    return buckets(np.concatenate([words, _pairs(words)]), BITS)


def _windows(model: LicenceModel, words: np.ndarray, line: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First and last + 1 word of the windows that look like a licence, and their chances.

    Windows overlap by two thirds and stay inside a line; a shorter line is one window.
    Longer windows come first.
    """
    ends = np.searchsorted(line, line, "right")
    place, left = np.arange(len(line)) - np.searchsorted(line, line), ends - np.arange(len(line))
    for at in range(0, len(words), _STEP_WORDS):
        part = words[at : at + _STEP_WORDS + WINDOWS[0]]
        single = model.weights[buckets(part, BITS)]
        pair = np.zeros_like(single)
        pair[:-1] = model.weights[buckets(_pairs(part), BITS)]
        sums = np.zeros((len(part) + 1, single.shape[1]))
        np.cumsum(single + pair, axis=0, dtype=np.float64, out=sums[1:])
        for size in WINDOWS:
            nth, rest = place[at : at + _STEP_WORDS], left[at : at + _STEP_WORDS]
            # A line's last window ends with the line, so that its end is in a whole one.
            first = at + np.flatnonzero((nth == 0) | (nth % (size // 3) == 0) & (rest > size) | (rest == size))
            last = np.minimum(first + size, ends[first])
            total = sums[last - at] - sums[first - at] - pair[last - at - 1]
            odds = (total / (2 * (last - first) - 1)[:, None] + model.bias) / model.temperature
            likely = odds.argmax(1) > 0
            chances = _softmax(odds[likely])
            sure = chances.max(1) >= MIN_PROBABILITY
            yield first[likely][sure], last[likely][sure], chances[sure]


def _softmax(odds: np.ndarray) -> np.ndarray:
    chance = np.exp(odds - odds.max(-1, keepdims=True))
    return chance / chance.sum(-1, keepdims=True)


def word_pairs(text: str) -> set[tuple[str, str]]:
    words = _WORDS.findall(text.lower())
    return set(zip(words, words[1:]))


_TEMPLATE_PAIRS = {family: [word_pairs(t) for t in texts.split("\n")] for family, texts in TEMPLATES.items()}


def similarity(text: str, family: str) -> float:
    """The largest share of word pairs that text and a template of the family have in common.

    It is taken of the shorter of both, so a wrapped line of a licence is like its template.
    """
    own = word_pairs(text)
    return max((len(own & t) / min(len(own), len(t)) for t in _TEMPLATE_PAIRS[family] if own), default=0.0)


def fit_model(background: list[str], seed: int = 11) -> LicenceModel:
    """Train on varied templates against lookalikes and ordinary paragraphs."""
    rng = np.random.default_rng(seed)
    families = [UNKNOWN, *TEMPLATES]
    samples = [(0, t) for t in background if all(similarity(t, f) < MIN_SIMILARITY for f in TEMPLATES)]
    samples += [(0, t) for t in LOOKALIKES for _ in range(20)]
    for number, texts in enumerate(TEMPLATES.values(), 1):
        for template in texts.split("\n"):
            for _ in range(40):
                words = template.split()
                words = [w for w in words if rng.random() > 0.05] or words
                cut = int(rng.integers(0, max(1, len(words) // 4)))
                samples.append((number, " ".join(words[cut:] if len(words) > 8 else words)))
    samples = [samples[i] for i in rng.permutation(len(samples))]
    rows = [(label, np.unique(features(t), return_counts=True)) for label, t in samples]
    rows = [(label, found, (n / n.sum()).astype(np.float32)) for label, (found, n) in rows if len(found)]
    weights, bias = np.zeros((2**BITS, len(families)), np.float32), np.zeros(len(families), np.float32)
    train, kept = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    for epoch in range(EPOCHS):
        for label, found, share in train:
            error = _softmax(share @ weights[found] + bias)
            error[label] -= 1
            rate = 20 * (1 - epoch / EPOCHS)
            weights[found] -= rate * np.outer(share, error)
            bias -= 0.01 * error
    odds = np.array([share @ weights[found] + bias for _, found, share in kept])
    labels = np.array([label for label, *_ in kept])
    losses = {t: -np.log(_softmax(odds / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in np.geomspace(0.2, 5, 25)}
    return LicenceModel(families, weights, bias, float(min(losses, key=losses.get)))


def find_licences(model: LicenceModel, text: str) -> list[dict]:
    """The paragraphs of a text that declare a licence, each with its best window.

    A paragraph is a line; lines count from 0. Of the longest windows that are like a
    template of their family, the one most like it counts.
    """
    data, starts, ends, words = _words(text)
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    best: dict[int, tuple] = {}
    for firsts, lasts, chances in _windows(model, words, line):
        for first, last, chance in zip(firsts.tolist(), lasts.tolist(), chances, strict=True):
            number, family = int(line[first]), model.families[int(chance.argmax())]
            # The words around tell whether the window cuts a template or only shares a phrase with it.
            low = max(first - WINDOWS[0] // 2, int(np.searchsorted(line, number)))
            high = min(last + WINDOWS[0] // 2, int(np.searchsorted(line, number, "right")))
            alike = similarity(data[starts[low] : ends[high - 1]].tobytes().decode("utf-8", "replace"), family)
            found = min(last - first, WINDOWS[0]), alike, float(chance.max()), family
            # Half of a template may be a common phrase ("all rights"), unless it is the whole line.
            like = alike > MIN_SIMILARITY or (alike == MIN_SIMILARITY and (low, high) == (first, last))
            if like and found > best.get(number, ()):
                best[number] = found
    return [{"paragraph": n, "family": f, "probability": p, "similarity": s} for n, (_, s, p, f) in sorted(best.items())]


def scan_licences(docs: DataFrame, model: LicenceModel, text: str = "text") -> DataFrame:
    """``docs`` with one row per paragraph that declares a licence, in place of ``text``.

    Adds paragraph (number of the line, from 0), family, probability and similarity, which
    replace columns of the same name. Null, empty and other texts without a licence give no
    row; repeated rows each give theirs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame({"__found": pd.Series([find_licences(shared.value, t) for t in texts], dtype=object)})

    fields = ["paragraph", "family", "probability", "similarity"]
    schema = "__found array<struct<paragraph int, family string, probability double, similarity double>>"
    found = with_fields(docs, [F.coalesce(column(text).cast(StringType()), F.lit(""))], schema, scan)
    kept = [column(c) for c in docs.columns if c != text and c.lower() not in fields]
    return found.select(*kept, F.explode("__found").alias("__one")).select(*kept, *[F.col(f"__one.{f}") for f in fields])


def background_paragraphs(docs: DataFrame, text: str = "text") -> list[str]:
    """A bounded sample of the corpus's paragraphs, one per text, chosen by hash."""
    lines = docs.select(F.substring(column(text), 1, 2000).alias("text")).where("text IS NOT NULL")
    line = F.element_at(F.split("text", "\n"), -1)
    chosen = thin_out(lines.select(line.alias("line")).where("line != ''"), F.col("line"), BACKGROUND_PARAGRAPHS).distinct().orderBy(F.xxhash64("line"), "line").limit(BACKGROUND_PARAGRAPHS)
    return [r["line"] for r in chosen.collect()]


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that declares a licence, with its family."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licences(docs, fit_model(background_paragraphs(docs)))
