"""Staged commits of daily partitions.

A job writes its result for all selected days in one Spark job into a staging folder
inside the table root (a name starting with ``_``, which readers ignore), then swaps the
days in one by one:

1. the current ``dt=D`` directory (if any) is moved aside to ``_replaced/<run>/dt=D``;
2. the staged ``dt=D`` directory is moved in, or, for a day that is replaced by nothing,
   an empty partition (a schema-only Parquet file) is put in its place. Where a day is kept
   in load versions (``dt=D/ts=V``), the staged rows become its newest version instead and
   the older ones stay;
3. a marker ``_commits/<job>/dt=D`` records the day as committed, and the catalog learns the
   partition.

Until step 2 the old data is untouched, and after it the old data stays recoverable in
``_replaced``: nothing here deletes table data. A day that is only partly staged is never
visible, because Spark's job commit publishes the staging folder all at once.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewright import storage
from lakewright.session import open_partitions
from lakewright.sources.partitions import current_paths, dt_path, list_dt_partitions, read_by_schema

STAGING = "_staging"
REPLACED = "_replaced"
COMMITS = "_commits"
SWAP_THREADS = 16


@dataclass
class CommitResult:
    table_root: str
    run_id: str
    committed: list[_dt.date] = field(default_factory=list)
    emptied: list[_dt.date] = field(default_factory=list)
    replaced_root: str = ""


def new_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def stage(
    df: DataFrame, staging: str, by: str = "dt", max_files: int | None = None, rebalance: bool = False, more: bool = False
) -> None:
    """Write ``df`` partitioned by ``by`` as Snappy Parquet into a new staging folder, or,
    with ``more``, beside what this run has already staged there.

    A row without a day fails the write, since no partition could hold it. With
    ``max_files`` each day is spread over at most that many files, using a hash of the row
    (deterministic, so a retried task writes the same rows). ``rebalance`` gathers the rows
    of a day in few tasks first, a very large day in several; jobs whose tasks read one day
    each don't need it.
    """
    no_day = F.raise_error(F.lit(f"a row has no {by}, so no partition can hold it"))
    df = df.withColumn(by, F.coalesce(F.col(by), no_day.cast(df.schema[by].dataType)))
    if rebalance and not max_files:
        df = df.hint("rebalance", by)
    if max_files:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(max_files))
        df = df.repartition(F.col(by), bucket)
    with open_partitions(df.sparkSession):
        (
            df.write.mode("append" if more else "errorifexists")
            .option("compression", "snappy")
            .partitionBy(by)
            .parquet(staging)
        )


def committed_days(spark: SparkSession, table_root: str, job: str = "write") -> set[_dt.date]:
    """Days that jobs of this name have committed under ``table_root``."""
    out = set()
    for name in storage.list_children(spark, f"{table_root.rstrip('/')}/{COMMITS}/{job}", dirs_only=False):
        if name.startswith("dt="):
            out.add(_dt.date.fromisoformat(name[3:13]))
    return out


def _write_empty_partition(spark: SparkSession, schema: T.StructType, path: str, template: dict) -> None:
    """Put a schema-only Parquet file at ``path``: written once per run, then copied."""
    if "dir" not in template:
        template["dir"] = path + "-template"
        spark.createDataFrame([], schema).coalesce(1).write.mode("errorifexists").option(
            "compression", "snappy"
        ).parquet(template["dir"])
    storage.copy_tree(spark, template["dir"], path)


def swap_in(
    spark: SparkSession,
    table_root: str,
    staging: str,
    days,
    run_id: str,
    data_schema: T.StructType,
    table: str | None = None,
    job: str = "write",
) -> CommitResult:
    """Swap every staged day, plus each of ``days``, into ``table_root`` (see module doc).

    A listed day with nothing staged becomes an empty partition.
    """
    root = table_root.rstrip("/")
    staged = set(list_dt_partitions(spark, staging))
    replaced_root = f"{root}/{REPLACED}/{run_id}"
    result = CommitResult(table_root=root, run_id=run_id, replaced_root=replaced_root)
    template: dict = {}
    todo = sorted(staged | set(days))
    for day in todo:
        if day not in staged:
            _write_empty_partition(spark, data_schema, dt_path(staging, day), template)
            result.emptied.append(day)

    now_ms = int(_dt.datetime.now(_dt.timezone.utc).timestamp() * 1000)
    held = current_paths(spark, root, todo)

    def swap_day(day):
        live = held[day]
        if live != dt_path(root, day):
            held[day] = f"{dt_path(root, day)}/ts={max(now_ms, int(live.rsplit('=', 1)[1]) + 1)}"
        elif storage.exists(spark, live):
            storage.rename(spark, live, dt_path(replaced_root, day))
        storage.rename(spark, dt_path(staging, day), held[day])
        storage.write_text(
            spark,
            f"{root}/{COMMITS}/{job}/dt={day.isoformat()}",
            json.dumps({"run": run_id, "dt": day.isoformat()}),
        )
        return day

    # Each day's swap is a few metadata calls; a small pool overlaps their latency.
    with ThreadPoolExecutor(max_workers=max(1, min(SWAP_THREADS, len(todo)))) as pool:
        result.committed = sorted(pool.map(swap_day, todo))
    if "dir" in template:
        storage.remove_own(spark, template["dir"])
    if table:
        register_partitions(spark, table, root, result.committed, data_schema)
        for day in result.committed:
            if held[day] != dt_path(root, day):
                point_partition(spark, table, day, held[day])
    return result


def point_partition(spark: SparkSession, table: str, day: _dt.date, location: str) -> None:
    """Make the catalog read a day of ``table`` from ``location``."""
    spark.sql(f"ALTER TABLE {table} PARTITION (dt = DATE'{day.isoformat()}') SET LOCATION '{storage.qualify(spark, location)}'")


def register_partitions(spark: SparkSession, table: str, root: str, days, data_schema: T.StructType | None = None) -> None:
    """Create the catalog table over ``root`` if needed and add the given ``dt`` partitions.

    With ``data_schema`` (the columns in the files) the table is declared from it, so
    creating it does not list the table's files to infer a schema.
    """
    if not spark.catalog.tableExists(table):
        location = storage.qualify(spark, root)
        if data_schema is not None:
            jtype = spark._jvm.org.apache.spark.sql.types.DataType.fromJson(data_schema.json())
            spark.sql(
                f"CREATE TABLE {table} ({jtype.toDDL()}, dt DATE) USING parquet PARTITIONED BY (dt) LOCATION '{location}'"
            )
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    days = sorted(set(days))
    for i in range(0, len(days), 500):
        specs = " ".join(
            f"PARTITION (dt = DATE'{d.isoformat()}') LOCATION '{dt_path(storage.qualify(spark, root), d)}'"
            for d in days[i : i + 500]
        )
        if specs:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")


def replace_days(
    spark: SparkSession,
    df: DataFrame | list[DataFrame],
    table_root: str,
    days,
    table: str | None = None,
    max_files: int | None = None,
    run_id: str | None = None,
    check_counts: DataFrame | None = None,
    rebalance: bool = False,
    job: str = "write",
) -> CommitResult:
    """Stage ``df`` and swap in every day it has rows for, plus each of ``days``: a listed
    day without rows ends up empty. ``df`` must have a ``dt`` date column. Several frames
    stage days that differ in columns or types; each day must be in one of them only.

    ``check_counts``, when given, is a frame of (dt, rows) that the staged rows must match
    day by day before anything is swapped in.
    """
    run_id = run_id or new_run_id()
    root = table_root.rstrip("/")
    staging = f"{root}/{STAGING}/{run_id}"
    frames = df if isinstance(df, list) else [df]
    for frame in frames:
        stage(frame, staging, max_files=max_files, rebalance=rebalance, more=len(frames) > 1)
    if check_counts is not None:
        verify_staged_counts(spark, staging, check_counts)
    data_schema = T.StructType([f for f in frames[-1].schema.fields if f.name != "dt"])
    result = swap_in(spark, root, staging, days, run_id, data_schema, table=table, job=job)
    storage.remove_own(spark, staging)
    return result


class StagedCountMismatch(RuntimeError):
    """Staged rows per day differ from the source; nothing was swapped in."""


def verify_staged_counts(spark: SparkSession, staging: str, expected: DataFrame) -> None:
    if not list_dt_partitions(spark, staging):
        staged = spark.createDataFrame([], "dt date, staged bigint")
    else:
        paths = [*current_paths(spark, staging, list_dt_partitions(spark, staging)).values()]
        staged = reduce(DataFrame.unionByName, [f.select("dt") for f in read_by_schema(spark, staging, paths)])
        staged = staged.groupBy("dt").agg(F.count(F.lit(1)).alias("staged"))
    exp = expected.select(F.col("dt"), F.col(expected.columns[1]).alias("expected"))
    bad = (
        exp.join(staged, "dt", "full_outer")
        .where(~F.coalesce(F.col("expected"), F.lit(0)).eqNullSafe(F.coalesce(F.col("staged"), F.lit(0))))
        .limit(1)
        .collect()
    )
    if bad:
        raise StagedCountMismatch(f"staged rows differ from source for {bad[0]['dt']}")
