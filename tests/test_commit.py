"""The staged commit protocol: only chosen days change, old data stays recoverable."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakewright import storage
from lakewright.dates import Days
from lakewright.plans import commit
from lakewright.sources.partitions import list_dt_partitions, scan_partitions

D = dt.date


def _table(spark, root, days, n=3):
    rows = [(i, f"r{i}", d) for d in days for i in range(n)]
    spark.createDataFrame(rows, "id int, name string, dt date").write.partitionBy("dt").parquet(root)


def _files(root, day):
    p = os.path.join(root.replace("file:", ""), f"dt={day.isoformat()}")
    return sorted((f, os.path.getmtime(os.path.join(p, f))) for f in os.listdir(p))


def test_replace_only_written_and_named_days(spark, scratch):
    days = [D(2024, 1, d) for d in (1, 2, 3)]
    _table(spark, scratch, days)
    untouched = _files(scratch, D(2024, 1, 1))
    new = spark.createDataFrame([(9, "new", D(2024, 1, 2))], "id int, name string, dt date")
    res = commit.replace_days(spark, new, scratch, [D(2024, 1, 3)])
    assert res.committed == [D(2024, 1, 2), D(2024, 1, 3)] and res.emptied == [D(2024, 1, 3)]
    assert _files(scratch, D(2024, 1, 1)) == untouched
    got = {(r.id, r.dt) for r in scan_partitions(spark, scratch, Days()).collect()}
    assert got == {(0, D(2024, 1, 1)), (1, D(2024, 1, 1)), (2, D(2024, 1, 1)), (9, D(2024, 1, 2))}
    assert D(2024, 1, 3) in list_dt_partitions(spark, scratch)
    old = spark.read.parquet(f"{res.replaced_root}/dt=2024-01-02")
    assert old.count() == 3
    assert commit.committed_days(spark, scratch) == {D(2024, 1, 2), D(2024, 1, 3)}


def test_failure_between_renames_keeps_data_recoverable(spark, scratch, monkeypatch):
    days = [D(2024, 1, d) for d in (1, 2)]
    _table(spark, scratch, days)
    new = spark.createDataFrame([(7, "x", d) for d in days], "id int, name string, dt date")
    real = storage.rename

    def flaky(s, src, dst):
        if src.endswith(f"{commit.STAGING}/run1/dt=2024-01-01"):  # old day moved aside, new one not yet in
            raise OSError("injected")
        return real(s, src, dst)

    monkeypatch.setattr(storage, "rename", flaky)
    with pytest.raises(OSError):
        commit.replace_days(spark, new, scratch, [], run_id="run1")
    monkeypatch.setattr(storage, "rename", real)
    old = spark.read.parquet(f"{scratch}/{commit.REPLACED}/run1/dt=2024-01-01")
    staged = spark.read.parquet(f"{scratch}/{commit.STAGING}/run1/dt=2024-01-01")
    assert old.count() == 3 and staged.count() == 1
    assert spark.read.parquet(f"{scratch}/dt=2024-01-02").count() in (1, 3)  # either whole old or whole new


def test_staged_count_check_blocks_swap(spark, scratch):
    _table(spark, scratch, [D(2024, 1, 1)])
    src = scan_partitions(spark, scratch, Days())
    wrong = src.where(F.col("id") > 0)
    with pytest.raises(commit.StagedCountMismatch):
        commit.replace_days(spark, wrong, scratch, [], check_counts=src.groupBy("dt").count())
    assert scan_partitions(spark, scratch, Days()).count() == 3


def test_register_partitions_in_catalog(spark, scratch):
    _table(spark, scratch, [D(2024, 1, 1), D(2024, 1, 2)])
    new = spark.createDataFrame([(1, "a", D(2024, 1, 5))], "id int, name string, dt date")
    commit.replace_days(spark, new, scratch, [], table="commit_test_tbl")
    parts = {r[0] for r in spark.sql("SHOW PARTITIONS commit_test_tbl").collect()}
    assert "dt=2024-01-05" in parts
    plan = spark.table("commit_test_tbl").where("dt = DATE'2024-01-05'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
