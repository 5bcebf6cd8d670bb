"""License snapshot jobs: profiles, latest-only copies, increments and warehouse shaping."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright import storage
from lakewright.dates import Days
from lakewright.operators import licenses as ops
from lakewright.operators import revenue
from lakewright.operators.columns import drop_null_rows as drop_null_rows_op
from lakewright.operators.columns import select_spec, stamp_snapshot
from lakewright.operators.compare import snapshot_changes
from lakewright.plans import commit
from lakewright.plans.calllog import data_span_calendar
from lakewright.session import work_dir
from lakewright.sources.partitions import scan_partitions
from lakewright.tables import read_table


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "account_licenses")


def license_null_counts(spark: SparkSession, folder: str, column: str = "company_name") -> DataFrame:
    return ops.null_counts(snapshots(spark, folder), column)


def license_partition_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of every day between the first and last snapshot day."""
    df = snapshots(spark, folder)
    counts = df.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
    cal = data_span_calendar(counts)
    return cal.join(counts, "dt", "left").select(
        "dt",
        F.when(F.col("rows") > 0, F.lit("present")).otherwise(F.lit("missing")).alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def publish_latest_only(spark: SparkSession, df: DataFrame, table_root: str, table: str | None = None, load_ms: int | None = None) -> str:
    """Write ``df`` as a new version directory ``<root>/ts=<load epoch ms>`` and point the
    catalog table (if given) at it. Earlier versions are kept. Returns the new location."""
    load_ms = load_ms or int(_dt.datetime.now(_dt.timezone.utc).timestamp() * 1000)
    location = f"{table_root.rstrip('/')}/ts={load_ms}"
    staging = f"{table_root.rstrip('/')}/_staging/ts={load_ms}"
    df.write.mode("errorifexists").option("compression", "snappy").parquet(staging)
    storage.rename(spark, staging, location)
    if table:
        qualified = storage.qualify(spark, location)
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{qualified}'")
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{qualified}'")
        spark.catalog.refreshTable(table)
    return location


def current_licenses(
    spark: SparkSession, folder: str, table_root: str | None = None, table: str | None = None
) -> DataFrame:
    """Each license's latest row, published as a new latest-only version under
    ``<table_root>/ts=<load ms>``; the catalog table (if named) is pointed at it and the
    result is read back through it."""
    latest = ops.current_rows(snapshots(spark, folder))
    root = table_root or work_dir(spark, "current-licenses")
    location = publish_latest_only(spark, latest, root, table=table)
    return spark.table(table) if table else spark.read.parquet(location)


def license_mrr_usd_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ops.mrr_usd_daily(snapshots(spark, folder))


def license_revenue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """New, expanded, reduced and lost revenue from each license snapshot to the next."""
    return revenue.revenue_changes(snapshots(spark, folder))


def license_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """What each main license of the latest day earns together with its add-on licenses."""
    df = snapshots(spark, folder)
    return revenue.license_bundles(df.where(F.col("dt") == latest_day(df)))


MARK_FILE = "_high_water_mark"


def extract_increment(spark: SparkSession, df: DataFrame, target_root: str, since=None) -> DataFrame:
    """Write the latest day's rows modified after the previous mark, then persist the next
    mark. Without ``since`` the mark saved by the previous run is used (none: all rows)."""
    root = target_root.rstrip("/")
    if since is None:
        saved = storage.read_text(spark, f"{root}/{MARK_FILE}")
        since = saved.strip() if saved and saved.strip() else None
    out = ops.latest_day_increment(df, since)
    run = f"{root}/run={_dt.datetime.now(_dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
    out.write.mode("errorifexists").parquet(run)
    written = spark.read.parquet(run)
    mark = written.agg(F.date_format(F.max("next_mark"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    if mark is not None:
        storage.write_text(spark, f"{root}/{MARK_FILE}", mark)
    return written


def incremental_license_extract(spark: SparkSession, folder: str, since=None) -> DataFrame:
    return extract_increment(spark, snapshots(spark, folder), work_dir(spark, "license-increment"), since)


def latest_day(df: DataFrame):
    """The latest snapshot day as a scalar subquery column."""
    return df.select(F.max("dt")).scalar()


def scan_license_snapshot(spark: SparkSession, folder: str, day=None, fields=ops.LICENSE_WAREHOUSE_FIELDS) -> DataFrame:
    """One day (default: the latest) with only the warehouse spec's columns, in order."""
    df = snapshots(spark, folder)
    d = F.lit(day).cast("date") if day is not None else latest_day(df)
    return select_spec(df.where(F.col("dt") == d), list(fields))


def stamp_license_snapshot(spark: SparkSession, folder: str, day=None) -> DataFrame:
    df = snapshots(spark, folder)
    d = F.lit(day).cast("date") if day is not None else latest_day(df)
    return stamp_snapshot(select_spec(df.where(F.col("dt") == d), ops.LICENSE_WAREHOUSE_FIELDS), d)


def drop_null_rows(spark: SparkSession, folder: str, column: str = "company_name") -> DataFrame:
    """Snapshot rows whose required ``column`` is present (blank strings and NaN stay)."""
    return drop_null_rows_op(snapshots(spark, folder), column)


def license_change_log(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Every license inserted, updated or deleted from one snapshot day to the next, written
    as a table of daily partitions and read back."""
    root = target_root or work_dir(spark, "license-change-log")
    commit.replace_days(spark, snapshot_changes(snapshots(spark, folder), "licenseid"), root, [], rebalance=True)
    return scan_partitions(spark, root, Days())
