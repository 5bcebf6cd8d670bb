import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "token_ids", "decoded"]
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    bad = [i for i, q in labels.items() if q == 0]
    assert out.count() == len(kept) > 0.5 * docs.count()
    assert sum(i in kept for i in bad) <= 0.05 * len(bad)


def test_odd_rows_pass_every_stage(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [(i, t, None, s, None, "k") for i, t, s in [(1, None, "a"), (2, "", "a"), (None, "one two", None), (3, "x " * 40_000, "a"), (3, "x " * 40_000, "a")]]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, folder).columns == table.columns, name
            assert {r.score for r in stage(spark, table, folder).collect()} <= {"k"}, name
