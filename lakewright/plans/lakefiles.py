"""Jobs over the lake's file and partition listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewright.operators import lakefiles as ops
from lakewright.tables import read_table


def stale_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return ops.stale_snapshot_files(read_table(spark, folder, "table_partitions"), read_table(spark, folder, "lake_files"))


def partition_manifest(spark: SparkSession, folder: str, request_type: str = "APPEND", pattern: str = "", strip_prefix: str = "/data") -> DataFrame:
    return ops.partition_manifest(read_table(spark, folder, "table_partitions"), request_type, pattern, strip_prefix)


def storage_footprint(spark: SparkSession, folder: str) -> DataFrame:
    return ops.storage_footprint(read_table(spark, folder, "lake_files"))


def leftover_staging_files(spark: SparkSession, folder: str) -> DataFrame:
    return ops.leftover_staging_files(read_table(spark, folder, "lake_files"))


def version_storage(spark: SparkSession, folder: str) -> DataFrame:
    return ops.version_storage(read_table(spark, folder, "table_partitions"), read_table(spark, folder, "lake_files"))
