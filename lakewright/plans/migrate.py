"""Migration of legacy year/month/day logs to typed, ``dt``-partitioned change-log tables.

One migration is: read the selected legacy days (only their partitions), retype the
numeric text columns, replace year/month/day by ``dt``, drop obsolete columns, mark the
rows as inserts, and commit every day in one staged write. The plan has no shuffle: each
output day comes from exactly one input day, so Spark streams scan -> project -> write.

Progress is recorded per day (``_commits`` markers), so an interrupted run restarted with
``resume=True`` skips the days already committed and finishes with exactly what one
uninterrupted run would have produced.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewright import storage
from lakewright.dates import Days, ymd_date
from lakewright.operators.columns import (
    CALL_LOG_CASTS,
    LEGACY_DROPPED,
    LEGACY_LOG_CASTS,
    LEGACY_TARGET_NAMES,
    add_change_envelope,
    cast_columns,
    drop_columns,
    ymd_to_dt,
)
from lakewright.operators.compare import daily_differences
from lakewright.plans import commit
from lakewright.sources.partitions import list_dt_partitions, list_ymd_partitions, scan_partitions, scan_ymd_partitions, union_days

ENVELOPE = ["operation", "ts_inserted_to_kafka", "ts_read_from_kafka"]
JOB = "migration"
YMD = ["year", "month", "day"]


def to_change_log(legacy: DataFrame, casts: Mapping[str, str] = CALL_LOG_CASTS, dropped: Sequence[str] = LEGACY_DROPPED) -> DataFrame:
    """The migrated form of legacy rows (pure transformation, no I/O).

    Output columns: the legacy columns in order without year, month, day and ``dropped``,
    then ``operation``, ``ts_inserted_to_kafka``, ``ts_read_from_kafka`` and ``dt``.
    """
    df = cast_columns(legacy, casts)
    df = ymd_to_dt(df)
    df = drop_columns(df, dropped)
    df = add_change_envelope(df)
    payload = [c for c in df.columns if c not in ENVELOPE and c != "dt"]
    return df.select(*payload, *ENVELOPE, "dt")


@dataclass
class MigrationResult:
    target_root: str
    days: list[_dt.date] = field(default_factory=list)
    skipped: list[_dt.date] = field(default_factory=list)
    set_aside: list[str] = field(default_factory=list)


def migrate_legacy_table(
    spark: SparkSession,
    source: str,
    target_root: str,
    days: Days = Days(closed="left"),
    casts: Mapping[str, str] = CALL_LOG_CASTS,
    table: str | None = None,
    resume: bool = False,
    days_per_batch: int | None = None,
) -> MigrationResult:
    """Migrate the selected legacy days of ``source`` (root path of a year/month/day table).

    Only days that have legacy rows are written; other target days are left untouched.
    With ``resume`` the days already committed are skipped and staging left by an
    interrupted run is set aside (moved under ``_abandoned``), not reused. With
    ``days_per_batch`` the days are migrated in groups, each committed before the next
    starts, which bounds the work lost to a failure.
    """
    present = sorted(d for d in list_ymd_partitions(spark, source) if days.contains(d))
    result = MigrationResult(target_root=target_root.rstrip("/"))
    if resume:
        done = commit.committed_days(spark, result.target_root, JOB)
        result.skipped = [d for d in present if d in done]
        present = [d for d in present if d not in done]
        result.set_aside = set_aside_staging(spark, result.target_root)
        if table and result.skipped:  # the stopped run may not have come to registering them
            rows = scan_partitions(spark, result.target_root, Days.listed(result.skipped[:1]))
            commit.register_partitions(spark, table, result.target_root, result.skipped, rows.drop("dt").schema)
    batch = days_per_batch or max(len(present), 1)
    for i in range(0, len(present), batch):
        group = present[i : i + batch]
        legacy = scan_ymd_partitions(spark, source, Days.listed(group))
        migrated = to_change_log(legacy, casts)
        # Only days with rows are staged, so days whose legacy files are empty keep
        # whatever the target holds for them.
        out = commit.replace_days(spark, migrated, result.target_root, [], table=table, job=JOB)
        result.days.extend(out.committed)
    return result


def migrate_tables(
    spark: SparkSession,
    legacy_root: str,
    target_root: str,
    days: Days = Days(closed="left"),
    tables: Sequence[str] | None = None,
    database: str | None = None,
    resume: bool = False,
) -> dict[str, MigrationResult]:
    """Migrate several legacy log tables (``<legacy_root>/<name>``) with their cast specs,
    one staged write per table, into ``<target_root>/<target name>``; with ``database``
    each target is registered as ``<database>.<target name>``."""
    out = {}
    for name in tables or list(LEGACY_LOG_CASTS):
        target = LEGACY_TARGET_NAMES.get(name, name)
        out[name] = migrate_legacy_table(
            spark, f"{legacy_root.rstrip('/')}/{name}", f"{target_root.rstrip('/')}/{target}", days,
            casts=LEGACY_LOG_CASTS[name], table=f"{database}.{target}" if database else None, resume=resume,
        )
    return out


class CountMismatch(RuntimeError):
    """Migrated plus quarantined rows differ from the legacy rows of some day."""


def migrate_with_quarantine(
    spark: SparkSession,
    source: str,
    target_root: str,
    quarantine_root: str,
    days: Days = Days(closed="left"),
    casts: Mapping[str, str] = CALL_LOG_CASTS,
    table: str | None = None,
) -> MigrationResult:
    """Migrate only the clean legacy rows and write the rejected ones, with the sorted
    names of their failing columns, to a quarantine table partitioned by dt.

    A row is rejected when a cast column holds a value that does not cast, or its
    sessionid or userid is missing. Nothing is swapped in unless every selected day has as
    many migrated plus quarantined rows as legacy rows.
    """
    from lakewright.operators.calllog import split_quarantine

    present = sorted(d for d in list_ymd_partitions(spark, source) if days.contains(d))
    result = MigrationResult(target_root=target_root.rstrip("/"))
    if not present:
        return result
    legacy = scan_ymd_partitions(spark, source, Days.listed(present))
    clean, rejected = split_quarantine(legacy, casts)
    run = commit.new_run_id()
    staged = []
    for rows, root in ((to_change_log(clean, casts), result.target_root), (rejected.drop(*YMD), quarantine_root.rstrip("/"))):
        staging = f"{root}/{commit.STAGING}/{run}"
        commit.stage(rows, staging)
        staged.append((root, staging, T.StructType([f for f in rows.schema.fields if f.name != "dt"])))
    counts = [
        scan_partitions(spark, staging, Days()).groupBy("dt").count()
        for _, staging, _ in staged
        if list_dt_partitions(spark, staging)
    ]
    counts.append(legacy_day(legacy).groupBy("dt").agg((-F.count(F.lit(1))).alias("count")))
    bad = union_days(counts).groupBy("dt").agg(F.sum("count").alias("more")).where("more != 0").limit(1).collect()
    if bad:
        raise CountMismatch(f"migrated and quarantined rows differ from legacy rows on {bad[0]['dt']}; nothing was changed")
    # All selected days are replaced in both tables, so a corrected day leaves no old rows.
    for (root, staging, schema), name in zip(staged, (table, None), strict=True):
        out = commit.swap_in(spark, root, staging, present, run, schema, table=name, job=JOB)
        storage.remove_own(spark, staging)
        result.days = result.days or out.committed
    return result


def verify_migration(
    spark: SparkSession, source: str, target: str, days: Days = Days(), casts: Mapping[str, str] = CALL_LOG_CASTS
) -> DataFrame:
    """Compare a migrated table with its legacy source, day by day (see ``daily_differences``).

    ``source`` and ``target`` are catalog names or root paths. Days to restore can go to
    ``migrate_legacy_table`` as they are.
    """
    expected = to_change_log(scan_ymd_partitions(spark, source, days), casts)
    return daily_differences(expected, scan_partitions(spark, target, days))


def set_aside_staging(spark: SparkSession, root: str) -> list[str]:
    """Move staging folders of interrupted runs under ``_abandoned`` (never deleted)."""
    moved = []
    staging_root = f"{root}/{commit.STAGING}"
    for name in storage.list_children(spark, staging_root):
        dst = f"{root}/_abandoned/{name}"
        storage.rename(spark, f"{staging_root}/{name}", dst)
        moved.append(dst)
    return moved


def migrated_rows(spark: SparkSession, target_root: str, days: Days) -> DataFrame:
    """Read back the target rows of the selected days."""
    return scan_partitions(spark, target_root, days)


def legacy_day(df: DataFrame) -> DataFrame:
    """Legacy rows with their partition day as ``dt`` (year/month/day kept)."""
    return df.withColumn("dt", ymd_date(F.col("year"), F.col("month"), F.col("day")))
