"""Recompression, restores, retirement, renewed specs and export loads on small made-up tables."""

import datetime as dt
import json

from lakewright import storage
from lakewright.operators.drift import refresh_spec_fields, with_fields_of
from lakewright.operators.restores import plan_table_restores
from lakewright.plans import drift
from lakewright.plans.exports import load_planning_exports
from lakewright.plans.recompress import read_copy, recompress_table

D = [dt.date(2024, 1, d) for d in range(1, 8)]


def test_recompression_replaces_and_leaves_the_source(spark, scratch):
    rows = [(f"{i % 7}", 2024, 1 + i % 2, 5) for i in range(80)] + [(None, 2024, 1, 5), ("", 2024, 1, 5)]
    df = spark.createDataFrame(rows, "v string, year int, month int, day int")
    df.repartition(9).write.partitionBy("year", "month", "day").parquet(f"{scratch}/source")
    spark.sql(f"CREATE TABLE to_compress (v string, year int, month int, day int) USING parquet PARTITIONED BY (year, month, day) LOCATION '{scratch}/source'")
    spark.catalog.recoverPartitions("to_compress")
    before = storage.list_children(spark, f"{scratch}/source/year=2024/month=1/day=5", dirs_only=False)
    for _ in range(2):
        report = recompress_table(spark, "to_compress", f"{scratch}/copy", max_files=3)
        assert [(r.partition, r.status, r.rows) for r in report] == [("year=2024/month=1/day=5", "ok", 42), ("year=2024/month=2/day=5", "ok", 40)]
        assert all(r.bytes_before > 0 and r.bytes_after > 0 for r in report)
        assert sorted(map(str, read_copy(spark, "to_compress", f"{scratch}/copy").collect())) == sorted(map(str, df.collect()))
    files = [f for f in storage.list_children(spark, f"{scratch}/copy/year=2024/month=1/day=5", dirs_only=False) if f.endswith(".parquet")]
    assert 1 <= len(files) <= 3
    assert storage.list_children(spark, f"{scratch}/source/year=2024/month=1/day=5", dirs_only=False) == before


def test_recompression_does_not_shuffle_rows(spark, scratch):
    """The rows of one file stay together and in order."""
    df = spark.range(300).selectExpr("cast(id as string) v", "1 day").coalesce(1)
    df.write.partitionBy("day").parquet(f"{scratch}/ordered")
    spark.sql(f"CREATE TABLE to_copy (v string, day int) USING parquet PARTITIONED BY (day) LOCATION '{scratch}/ordered'")
    spark.catalog.recoverPartitions("to_copy")
    recompress_table(spark, "to_copy", f"{scratch}/ordered_copy", max_files=3)
    files = storage.list_children(spark, f"{scratch}/ordered_copy/day=1", dirs_only=False)
    assert len([f for f in files if f.endswith(".parquet")]) == 1
    assert [r.v for r in read_copy(spark, "to_copy", f"{scratch}/ordered_copy").collect()] == [str(i) for i in range(300)]


def export_chunks(spark, folder, exports):
    rows = [(name, i, body) for name, bodies in exports.items() for i, body in enumerate(bodies) if body is not None]
    spark.createDataFrame(rows, "export_id string, chunk int, body string").write.mode("overwrite").parquet(f"{folder}/export_chunks.parquet")


HEADER = "version,account_code,line_item,month,amount,comment\n"


def test_exports_are_loaded_line_by_line(spark, scratch):
    good = HEADER + "v,1,l,m, 2.5 ,c\nv,1,l,m,NaN,\n\nv,1,l,m,3,a,b\nv,1,l,m,x,last"
    export_chunks(spark, scratch, {"a": [good[:60], good[60:61], good[61:]], "gap": [HEADER, None, "v"], "head": ["version\n1"], "none": [HEADER]})
    found = {r.export_id: tuple(r)[1:] for r in load_planning_exports(spark, scratch, f"{scratch}/out").collect()}
    assert found == {"a": ("loaded", 5, 3, 2, 2.5), "gap": ("rejected",) + (None,) * 4, "head": ("rejected",) + (None,) * 4, "none": ("loaded", 0, 0, 0, None)}
    lines = {(r.export_id, r.line_no, r.text) for r in spark.read.parquet(f"{scratch}/out/rejected_lines").collect()}
    assert lines == {("a", 3, ""), ("a", 4, "v,1,l,m,3,a,b")}
    reasons = {r.export_id: r.reason for r in spark.read.parquet(f"{scratch}/out/rejected_exports").collect()}
    assert reasons == {"gap": "missing chunk", "head": "unexpected header"}
    export_chunks(spark, scratch, {"a": [HEADER], "b": [HEADER + "v,1,l,m,1,c\n"]})
    load_planning_exports(spark, scratch, f"{scratch}/out")
    assert [r.export_id for r in spark.read.parquet(f"{scratch}/out/records").collect()] == ["b"]


def test_restores_name_the_first_fault(spark):
    registry = spark.createDataFrame([("Db.T", 1, True, True, 0), ("db.off", 1, True, False, 0), ("db.whole", 1, False, True, 0)],
                                     "hive_table_name string, config_version int, is_partitioned boolean, enabled boolean, priority int")
    now = dt.datetime(2024, 1, 9)
    runs = [("db.t_api", d, "FINISHED", now) for d in D[1:]] + [("DB.T", D[0], "FAILED", now)]
    runs = spark.createDataFrame(runs, "job_type string, start_date date, status string, job_start_time timestamp")
    specs = ["dt=2024-01-01", "year=2024/month=01/day=03", "year=2024/month=1/day=4", "dt=2024-01-05", "dt=2024-01-06", "dt=2024-01-07"]
    parts = spark.createDataFrame([("db.t", s, f"/l/{s}") for s in specs], "table_name string, partition_spec string, location string")
    files = [("/l/year=2024/month=01/day=03/f", 5), ("/l/year=2024/month=1/day=4/ts=1/f", 5), ("/l/dt=2024-01-05/_tmp/f", 5), ("/l/dt=2024-01-06/f", 0), ("/l/dt=2024-01-07x/f", 5)]
    files = spark.createDataFrame(files, "path string, bytes bigint")
    found = {r.dt: r.reason for r in plan_table_restores(registry, runs, parts, files).where("table_name = 'db.t'").collect()}
    assert found == {D[0]: "no_run", D[1]: "no_partition", D[4]: "no_data", D[5]: "no_data", D[6]: "no_data"}


def test_renewed_specs_stay_as_they_are(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    specs, catalog = drift.specs(spark, folder), drift.catalog(spark, folder)
    fields = refresh_spec_fields(specs, catalog)
    assert {"kept", "changed", "disabled", "added"} == {r.change for r in fields.select("change").distinct().collect()}
    renewed = with_fields_of(specs, fields)
    assert renewed.count() == specs.count() and renewed.schema == specs.schema
    again = refresh_spec_fields(spark.createDataFrame(renewed.collect(), specs.schema), catalog)
    assert {r.change for r in again.select("change").distinct().collect()} == {"kept"}
    drift.refresh_ingestion_specs(spark, folder, f"{scratch}/specs")
    texts = [json.loads(r.value) for r in spark.read.text(f"{scratch}/specs").select("value").collect()]
    assert len(texts) == specs.count() and all({"ENV", "HIVE_TABLE_NAME", "FIELDS"} <= set(t) for t in texts)
