"""File and partition listings: staging leftovers, footprint, stale files, notices."""

import datetime as dt
import json

from lakewright.operators import lakefiles

T = dt.datetime(2024, 1, 1)


def files(spark):
    # Made-up listing of a lake root.
    paths = [
        ("/data/lake/db/snap/ts=2/part-0.parquet", 10), ("/data/lake/db/snap/ts=1/part-0.parquet", 5),
        ("/data/lake/db/snap/dt=2024-01-01/part-0.txt", 7), ("/data/lake/db/snap/_temporary/0/part-1", 1),
        ("/data/lake/db/snap/ts=3", 2),
        ("/data/lake/db/daily/dt=2024-01-01/part-0.parquet", 3), ("/data/lake/db/daily/dt=2024-01-01/_SUCCESS", 0),
        ("/data/lake/db/daily/dt=2024-01-01/.part-0.parquet.crc", 1),
        ("/data/lake/db/gone/ts=9/x", 4),
    ]
    return spark.createDataFrame([(p, b, T) for p, b in paths], "path string, bytes bigint, modified timestamp")


def parts(spark):
    return spark.createDataFrame(
        [("db.snap", None, "/data/lake/db/snap/ts=2"), ("db.gone", None, "/data/lake/db/gone/ts=8"),
         ("db.daily", "dt=2024-01-01", "/data/lake/db/daily/dt=2024-01-01"),
         ("db.ymd", "year=2024/month=10/day=1", "/data/lake/db/ymd/year=2024/month=10/day=1"),
         ("db.ymd", "year=2024/month=2/day=1", "/data/lake/db/ymd/year=2024/month=2/day=1")],
        "table_name string, partition_spec string, location string",
    )


def test_leftovers_and_footprint(spark):
    kinds = {r.path.rsplit("/", 1)[-1]: r.kind for r in lakefiles.leftover_staging_files(files(spark)).collect()}
    assert kinds == {"part-1": "staging", "_SUCCESS": "marker", ".part-0.parquet.crc": "checksum"}
    fp = {(r.table_root, r.partition): (r.bytes, r.files) for r in lakefiles.storage_footprint(files(spark)).collect()}
    assert fp[("/data/lake/db/snap", "_temporary")] == (1, 1)
    assert fp[("/data/lake/db/snap", "")] == (2, 1)
    assert fp[("/data/lake/db/snap", None)] == (25, 5)
    assert fp[("/data/lake/db/daily", "dt=2024-01-01")] == (4, 3)


def test_stale_snapshot_files(spark):
    got = {(r.table_name, r.path, r.status) for r in lakefiles.stale_snapshot_files(parts(spark), files(spark)).collect()}
    assert got == {
        ("db.snap", "/data/lake/db/snap/dt=2024-01-01/part-0.txt", "stale"),
        ("db.snap", "/data/lake/db/snap/_temporary/0/part-1", "stale"),
        ("db.snap", "/data/lake/db/snap/ts=3", "stale"),
        ("db.gone", None, "refused"),
    }


def test_partition_manifest(spark):
    rows = lakefiles.partition_manifest(parts(spark), "REPLACE", pattern="year=2024/month=1.*").collect()
    specs = [(r.table_name, r.partition_spec) for r in rows]
    assert specs == [("db.gone", None), ("db.snap", None), ("db.ymd", "year=2024/month=10/day=1")]
    first = json.loads(rows[0].notice)
    assert first == {"requestType": "REPLACE", "sourcePath": "/lake/db/gone/ts=8", "schemaName": "db", "tableName": "gone"}
    assert lakefiles.partition_manifest(parts(spark), "APPEND", pattern="month=2").count() == 2
