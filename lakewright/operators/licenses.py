"""Operators over daily snapshot tables (the license snapshot is the running example)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.dates import Days
from lakewright.functions.timefns import instant

# Columns the warehouse copy of the license snapshot takes, in order.
LICENSE_WAREHOUSE_FIELDS = ["ngbs_account_id", "company_name", "licenseid", "license_added", "mrr", "exchange_rate"]


def null_counts(df: DataFrame, column: str, by: str = "dt") -> DataFrame:
    """Per partition: rows and rows where ``column`` is null (empty strings and NaN are not)."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(column).isNull()).alias("null_rows"),
    )


def partition_coverage(spark: SparkSession, days: Days, row_counts: DataFrame, partitions: DataFrame) -> DataFrame:
    """Label each requested day 'present', 'empty' (partition exists, no rows) or 'missing'.

    ``row_counts`` has (dt, rows); ``partitions`` lists existing partitions as (dt).
    """
    return (
        days.calendar(spark)
        .join(row_counts, "dt", "left")
        .join(partitions.select("dt").distinct().withColumn("exists", F.lit(True)), "dt", "left")
        .select(
            "dt",
            F.when(F.col("rows") > 0, "present")
            .when(F.col("exists"), "empty")
            .otherwise("missing")
            .alias("status"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        )
    )


def current_rows(snapshots: DataFrame, key: str = "licenseid", day: str = "dt", seen: str = "last_seen") -> DataFrame:
    """Each key's row from the latest day it appears on, plus that day as ``seen``.

    The latest days come from two columns; whole rows are then read for those days only.
    Repeated rows of a day are identical copies, so whichever is kept is the same row.
    """
    others = [c for c in snapshots.columns if c not in (key, day)]
    latest = snapshots.groupBy(F.col(key).alias("_key")).agg(F.max(day).alias(seen))
    newest = snapshots.join(latest, F.col(key).eqNullSafe(F.col("_key")) & F.col(day).eqNullSafe(F.col(seen)))
    return newest.select(key, *others, seen).dropDuplicates([key])


def mrr_usd_daily(snapshots: DataFrame) -> DataFrame:
    """Per day and currency: distinct licenses and MRR in US dollars, each license once a day."""
    # Rows equal in (dt, licenseid) are copies, so a hash distinct on the few columns used
    # keeps one per license and day without a sort-based aggregate.
    per_license = snapshots.select(
        "dt", "licenseid", "currency", (F.col("mrr") * F.col("exchange_rate").cast("double")).alias("usd")
    ).distinct()
    return per_license.groupBy("dt", "currency").agg(
        F.count(F.lit(1)).alias("licenses"),
        F.sum("usd").alias("mrr_usd"),
    )


def latest_day_increment(snapshots: DataFrame, since=None, modified: str = "last_modified", day: str = "dt") -> DataFrame:
    """Rows of the latest snapshot day modified after ``since`` (all rows with no mark),
    each with ``next_mark`` = the latest modification time of that whole day.

    The latest day and the mark are scalar subqueries: Spark computes them first and the
    main scan then prunes to the one day.
    """
    latest = snapshots.select(F.max(day)).scalar()
    today = snapshots.where(F.col(day) == latest)
    mark = today.select(F.max(modified)).scalar()
    out = today if since is None else today.where(F.col(modified) > instant(since))
    return out.withColumn("next_mark", mark)
