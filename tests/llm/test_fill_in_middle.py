import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from lakewright.llm.fill_in_middle import document_rearrangements, fill_in_middle, restored


def expected(doc, text):
    """Units, form, characters of prefix and middle, and output, by a regular expression."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    h = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    a, b, c, d = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or c % 100 >= 90 or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    i, j = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:i], units[i:j], units[j:]))
    if d % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_odd_texts(spark):
    rng = random.Random(1)
    alphabet = "abzAZ@[`{ \n\x00\x7fé߿ࠀ￿😀<>PSM"
    rows = [(i, "".join(rng.choices(alphabet, k=rng.randint(0, 40)))) for i in range(3000)]
    rows += [(3000, None), (3001, ""), (3002, "x" * 100_000 + "é" * 50_000), (3003, "a <P> b"), (None, "no id here"), (5, "again"), (5, "again")]
    df = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, form string").repartition(3)
    found = fill_in_middle(df).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text), (r.doc_id, r.text[:40])
        assert r.back == (r.text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(df.limit(0)).count() == 0


def test_documents_of_the_test_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = document_rearrangements(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        n, form, prefix, middle, output = expected(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
