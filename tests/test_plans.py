"""Plan shape: partition pruning, pushed filters, no Python in the hot path."""

import datetime as dt

from pyspark.sql import functions as F

from lakewright.dates import Days
from lakewright.operators import traffic
from lakewright.sources.partitions import scan_partitions, scan_ymd_partitions


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_selected_days(spark, scratch):
    rows = [(i, dt.date(2024, 1, 1 + i % 5)) for i in range(50)]
    spark.createDataFrame(rows, "id int, dt date").write.partitionBy("dt").parquet(scratch)
    df = scan_partitions(spark, scratch, Days.between("2024-01-02", "2024-01-04", "neither"))
    files = df.inputFiles()
    assert files and all("dt=2024-01-03" in f for f in files)
    assert df.count() == 10


def test_ymd_scan_reads_only_selected_days(spark, scratch):
    rows = [(i, 2024, 1, 1 + i % 5) for i in range(50)]
    spark.createDataFrame(rows, "id int, year int, month int, day int").write.partitionBy("year", "month", "day").parquet(scratch)
    df = scan_ymd_partitions(spark, scratch, Days.listed(["2024-01-02"]))
    files = df.inputFiles()
    assert files and all("year=2024/month=1/day=2/" in f for f in files) and df.count() == 10


def test_filters_pushed_and_no_python(spark, data_dir):
    hits = spark.read.parquet(f"{data_dir}/sf0.001/web_hits.parquet")
    df = traffic.weekly_traffic(traffic.in_range(hits, "2024-01-08", "2024-02-01"))
    p = plan(df)
    assert "PushedFilters: [IsNotNull(hit_ts), GreaterThanOrEqual(hit_ts" in p
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    assert "segments" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_report_aggregates_stay_hash_based(spark, data_dir):
    from lakewright.operators import licenses

    hits = spark.read.parquet(f"{data_dir}/sf0.001/web_hits.parquet")
    snaps = spark.read.parquet(f"{data_dir}/sf0.001/account_licenses.parquet")
    for df in (traffic.web_marketing_tracker(hits), traffic.gtm_deck(hits), traffic.report_summary(hits), licenses.mrr_usd_daily(snaps)):
        p = plan(df)
        assert "Expand" not in p and "SortAggregate" not in p and "NestedLoopJoin" not in p and "Cartesian" not in p
