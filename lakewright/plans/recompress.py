"""Recompressing a partitioned catalog table into a copy elsewhere."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright import storage
from lakewright.plans import commit
from lakewright.plans.repair import directory_stats
from lakewright.plans.versioning import catalog_partitions
from lakewright.sources.partitions import resolve_format


@dataclass
class CopiedPartition:
    partition: str
    status: str
    rows: int
    bytes_before: int
    bytes_after: int | None
    error: str = ""


def _keys(spec: str) -> tuple[str, ...]:
    """The values of a partition spec, numbers without leading zeros."""
    values = [part.split("=", 1)[1] for part in spec.split("/")]
    return tuple(str(int(v)) if v.isdecimal() else v for v in values)


def recompress_table(spark: SparkSession, table: str, target_root: str, fmt: str = "parquet", max_files: int = 20) -> list[CopiedPartition]:
    """Copy a catalog table to ``target_root`` with Snappy, at most ``max_files`` per partition.

    The source is read through the catalog and stays as it is. Each partition is copied by
    itself, several at a time, so no rows are shuffled or sorted, and only bad ones are reported
    failed. A partition of the target is replaced once its copy has as many rows as the
    source; what it held before is set aside under ``_replaced``. Returns one entry per
    source partition with rows.
    """
    source, root, run = spark.table(table), target_root.rstrip("/"), commit.new_run_id()
    names = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    staging = f"{root}/{commit.STAGING}/{run}"
    text = [F.col(n).cast("string") for n in names]

    def counts(rows: DataFrame) -> dict[tuple[str, ...], int]:
        return {tuple(r[:-1]): r[-1] for r in rows.groupBy(*text).count().collect()}

    def chosen(keys: tuple[str, ...]) -> Column:
        return F.array(*text).eqNullSafe(F.array(*[F.lit(k) for k in keys]))

    def folder(keys: tuple[str, ...]) -> str:
        return "/".join(f"{n}={k}" for n, k in zip(names, keys, strict=True))

    def copy(keys: tuple[str, ...]) -> None:
        rows = source.where(chosen(keys)).drop(*names).coalesce(max_files)
        try:
            rows.write.option("compression", "snappy").format(resolve_format(fmt)).save(f"{staging}/{folder(keys)}")
        except Exception as error:
            failed[keys] = str(error).splitlines()[0]
            storage.remove_own(spark, f"{staging}/{folder(keys)}")

    expected, failed = counts(source), {}
    with ThreadPoolExecutor(max_workers=commit.SWAP_THREADS) as pool:
        list(pool.map(copy, expected))
    whole = storage.exists(spark, staging) and any(k not in failed for k in expected)
    staged = counts(spark.read.format(resolve_format(fmt)).schema(source.schema).load(staging)) if whole else {}

    before: dict[tuple[str, ...], int] = {}
    for r in catalog_partitions(spark, table).collect():
        before[_keys(r["partition_spec"])] = before.get(_keys(r["partition_spec"]), 0) + directory_stats(spark, r["location"])[1]

    def finish(keys: tuple[str, ...]) -> CopiedPartition:
        name, rows = folder(keys), expected[keys]
        if keys in failed or staged.get(keys) != rows:
            return CopiedPartition(name, "failed", rows, before.get(keys, 0), None, failed.get(keys, "row count differs"))
        if storage.exists(spark, f"{root}/{name}"):
            storage.rename(spark, f"{root}/{name}", f"{root}/{commit.REPLACED}/{run}/{name}")
        storage.rename(spark, f"{staging}/{name}", f"{root}/{name}")
        return CopiedPartition(name, "ok", rows, before.get(keys, 0), directory_stats(spark, f"{root}/{name}")[1])

    with ThreadPoolExecutor(max_workers=commit.SWAP_THREADS) as pool:
        report = [*pool.map(finish, sorted(expected, key=str))]
    storage.remove_own(spark, staging)
    return report


def read_copy(spark: SparkSession, table: str, target_root: str, fmt: str = "parquet") -> DataFrame:
    """The copy that ``recompress_table`` made of ``table``, with the source's columns."""
    return spark.read.format(resolve_format(fmt)).schema(spark.table(table).schema).load(target_root)
