import os
import re

import pytest

from lakewright.llm.licences import document_licences, find_licences, fit_model, scan_licences

ORDINARY = [f"The {a} near the {b} was quiet and nobody came to the {c}" for a in ("river", "town", "house") for b in ("hill", "road") for c in ("market", "school", "bridge")]


@pytest.fixture(scope="module")
def model():
    return fit_model(ORDINARY)


def test_families_and_lookalikes(model):
    cases = {
        "This library is distributed under the terms of the MIT License.": "MIT",
        "Copyright 2020 X. Licensed under the Apache License, Version 2.0 (the License)": "Apache",
        "This work is licensed under the GNU General Public License, version 2.": "GPL",
        "licensed under cc by-nc 4.0.": "CC-BY-NC",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "MIT",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "BSD",
        "Her driving license was issued by the general office": None,
        "The public work is free": None,
        "A quiet walk along the river": None,
    }
    assert {t: next((f["family"] for f in find_licences(model, t)), None) for t in cases} == cases


def test_statements_inside_long_lines(model):
    plain = " ".join(ORDINARY)  # made up, some 230 words
    for statement, family in {
        "Released under the MIT License": "MIT",
        "All rights reserved": "Reserved",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA",
        "This library is licensed under the GNU Lesser General Public License, version 2.1": "LGPL",
    }.items():
        for text in (f"{plain} {statement}", f"{statement}. {plain}", f"{plain}. {statement}. {plain}"):
            assert [(f["paragraph"], f["family"]) for f in find_licences(model, f"x\n{text}\n{plain}")] == [(1, family)]
    assert find_licences(model, f"{plain} He sold all rights to the film in May. {plain}") == []


def test_odd_rows(spark, model):
    rows = [(1, None, "k"), (2, "", "k"), (3, "\n\nReleased under the MIT License.\nx", "k"), (3, "\n\nReleased under the MIT License.\nx", "k")]
    rows += [(4, "plain words\n" * 20_000 + "Licensed under the Apache License, Version 2.0.", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    found = sorted((r.doc_id, r.paragraph, r.family) for r in scan_licences(docs, model).collect())
    assert found == [(3, 2, "MIT"), (3, 2, "MIT"), (4, 20_000, "Apache")]
    assert scan_licences(docs.limit(0), model).collect() == []


def test_documents_of_the_test_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    patterns = {"GPL": "GNU General Public License", "MIT": "the MIT License", "Apache": "Apache License", "CC-BY-NC": "CC BY-NC", "Reserved": "All rights reserved"}
    expected = {
        (d.doc_id, i, family)
        for d in spark.read.parquet(f"{folder}/documents.parquet").collect()
        for i, line in enumerate((d.text or "").split("\n"))
        for family, words in patterns.items()
        if re.search(words, line)
    }
    found = {(r.doc_id, r.paragraph, r.family) for r in document_licences(spark, folder).collect()}
    assert len(expected) > 100 and len(found & expected) >= 0.98 * len(expected) and len(found - expected) <= 0.02 * len(expected)
