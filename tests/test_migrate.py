"""Legacy log migration on a small made-up legacy table with malformed values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakewright import storage
from lakewright.dates import Days
from lakewright.plans import commit
from lakewright.plans.migrate import migrate_legacy_table, migrated_rows, to_change_log

D = dt.date
CASTS = {"userid": "bigint", "calltype": "int", "callcost": "double"}


def legacy(spark, root):
    # Made-up call-log rows: numbers as text, some malformed, one row repeated, a late row.
    rows = [
        ("1", "2", "0.5", "2024-01-05 10:00:00", "x", 2024, 1, 5),
        ("12.7", "x", "NaN", "2024-01-05 11:00:00", "x", 2024, 1, 5),
        ("12.7", "x", "NaN", "2024-01-05 11:00:00", "x", 2024, 1, 5),
        (None, "3000000000", "1,25", "2024-01-03 09:00:00", "x", 2024, 1, 6),
        ("99999999999999999999", " 7 ", "1e3", "2024-01-11 00:00:00", "x", 2024, 1, 11),
        ("5", "1", "2", "2024-01-12 00:00:00", "x", 2024, 1, 12),
        ("6", "1", "2", "2024-01-04 00:00:00", "x", 2024, 1, 4),
    ]
    df = spark.createDataFrame(rows, "userid string, calltype string, callcost string, starttime string, originalschemas string, year int, month int, day int")
    df.write.partitionBy("year", "month", "day").parquet(root)
    return df


def test_migrate_range_matches_row_by_row(spark, scratch):
    src, tgt = scratch + "/legacy", scratch + "/target"
    legacy(spark, src)
    days = Days.between("2024-01-05", "2024-01-12", "left")
    res = migrate_legacy_table(spark, src, tgt, days, casts=CASTS)
    assert res.days == [D(2024, 1, 5), D(2024, 1, 6), D(2024, 1, 11)]
    got = migrated_rows(spark, tgt, days)
    assert got.columns == ["userid", "calltype", "callcost", "starttime", "operation", "ts_inserted_to_kafka", "ts_read_from_kafka", "dt"]
    rows = sorted((r.dt, r.userid, r.calltype, r.callcost, r.operation) for r in got.collect())
    nan = [r for r in rows if r[1] == 12]
    assert len(nan) == 2 and all(r[3] != r[3] for r in nan)  # NaN kept, repeats kept
    assert (D(2024, 1, 6), None, None, None, "I") in rows  # overflow int and commas become null
    assert (D(2024, 1, 11), None, 7, 1000.0, "I") in rows
    assert got.where(F.col("ts_inserted_to_kafka") != F.col("dt").cast("timestamp")).count() == 0
    data_cols = spark.read.parquet(f"{tgt}/dt=2024-01-05").columns
    assert "dt" not in data_cols and "originalschemas" not in data_cols


def _norm(rows):
    return sorted((tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in rows), key=repr)


def test_rerun_gives_same_target(spark, scratch):
    src, tgt = scratch + "/legacy", scratch + "/target"
    legacy(spark, src)
    days = Days.between("2024-01-04", "2024-01-13", "left")
    migrate_legacy_table(spark, src, tgt, days, casts=CASTS)
    first = _norm(migrated_rows(spark, tgt, days).collect())
    migrate_legacy_table(spark, src, tgt, days, casts=CASTS)
    assert _norm(migrated_rows(spark, tgt, days).collect()) == first


def test_resume_after_interruption(spark, scratch, monkeypatch):
    src, tgt = scratch + "/legacy", scratch + "/target"
    legacy(spark, src)
    days = Days()
    real = commit.swap_in

    def stop_after_staging(*a, **k):
        raise KeyboardInterrupt("stopped")

    migrate_legacy_table(spark, src, tgt, Days.listed([D(2024, 1, 4), D(2024, 1, 5)]), casts=CASTS)
    monkeypatch.setattr(commit, "swap_in", stop_after_staging)
    with pytest.raises(KeyboardInterrupt):
        migrate_legacy_table(spark, src, tgt, days, casts=CASTS, resume=True)
    monkeypatch.setattr(commit, "swap_in", real)
    res = migrate_legacy_table(spark, src, tgt, days, casts=CASTS, resume=True)
    assert res.skipped == [D(2024, 1, 4), D(2024, 1, 5)] and res.set_aside
    once = to_change_log(spark.read.parquet(src), CASTS)
    counts = {r.dt: r["count"] for r in migrated_rows(spark, tgt, days).groupBy("dt").count().collect()}
    assert counts == {r.dt: r["count"] for r in once.groupBy("dt").count().collect()}
    assert not storage.list_children(spark, f"{tgt}/{commit.STAGING}")


def test_quarantine_then_migrate_clean_rows(spark, scratch):
    from lakewright.plans.migrate import migrate_with_quarantine

    src = scratch + "/legacy"
    legacy(spark, src)
    res = migrate_with_quarantine(spark, src, scratch + "/target", scratch + "/quarantine", Days(), casts=CASTS)
    q = spark.read.parquet(scratch + "/quarantine")
    reasons = sorted(((r.userid, tuple(r.reasons)) for r in q.collect()), key=lambda x: (x[0] or "", x[1]))
    assert reasons == [
        (None, ("callcost", "calltype", "userid")),
        ("12.7", ("calltype",)),
        ("12.7", ("calltype",)),
        ("99999999999999999999", ("userid",)),
    ]
    migrated = spark.read.parquet(scratch + "/target")
    assert migrated.count() + q.count() == 7 and res.days
