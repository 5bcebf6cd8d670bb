"""Written exports on disk, file listings of real folders, and snapshot guards."""

import datetime as dt
import glob
import os

import pytest

from lakewright.operators.lakefiles import storage_footprint
from lakewright.sources import jdbc
from lakewright.sources.listing import list_files
from lakewright.sources.sinks import write_delimited, write_lines


def test_delimited_files_use_crlf_and_quote(spark, scratch):
    # Made-up report rows, one value holding a comma.
    df = spark.createDataFrame([("a,b", 1, dt.date(2024, 1, 7)), ("c", None, dt.date(2024, 1, 14))], "name string, n int, week date")
    write_delimited(df, scratch + "/csv", header=False, single_file=True)
    files = glob.glob(scratch.replace("file:", "") + "/csv/*.csv")
    assert len(files) == 1
    data = open(files[0], "rb").read()
    assert data == b'"a,b",1,2024-01-07\r\nc,,2024-01-14\r\n'
    write_delimited(df.limit(1), scratch + "/csv", header=True, single_file=True)
    data = open(glob.glob(scratch + "/csv/*.csv")[0], "rb").read()
    assert data.startswith(b"name,n,week\r\n") and data.count(b"\r\n") == 2


def test_split_lines_one_folder_per_key(spark, scratch):
    df = spark.createDataFrame([("T1", "x,1"), ("T2", "y,2"), ("T1", "z,3")], "audit_table string, line string")
    write_lines(df, scratch + "/lines", split_by=["audit_table"])
    folders = sorted(os.path.basename(p) for p in glob.glob(scratch + "/lines/audit_table=*"))
    assert folders == ["audit_table=T1", "audit_table=T2"]
    text = b"".join(open(f, "rb").read() for f in glob.glob(scratch + "/lines/audit_table=T1/*.txt"))
    assert sorted(text.split(b"\r\n")) == [b"", b"x,1", b"z,3"]


def test_listing_feeds_footprint(spark, scratch):
    root = scratch + "/data/lake/db/t"
    spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "id int, dt date").write.partitionBy("dt").parquet(root)
    files = list_files(spark, root)
    depth = len(root.strip("/").split("/"))
    fp = {(r.table_root, r.partition): r.files for r in storage_footprint(files, root_depth=depth).collect()}
    assert fp[(root, "dt=2024-01-01")] >= 1 and fp[(root, None)] == fp[(root, "dt=2024-01-01")] + fp[(root, "dt=2024-01-02")]


def test_empty_snapshot_refused_before_connecting(spark):
    empty = spark.createDataFrame([], "ngbs_account_id bigint, company_name string")
    with pytest.raises(jdbc.EmptySnapshot):
        jdbc.publish_snapshot(spark, empty, "jdbc:none://unreachable", "t", "2024-01-07", ["ngbs_account_id", "company_name"])
