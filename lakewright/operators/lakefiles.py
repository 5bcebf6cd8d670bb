"""File and partition listings of the lake, analysed as data.

A listing is (path, bytes, modified); one can be read from storage with
``sources.listing.list_files`` or taken from a catalog export. Matching a file to the table
root it lives under is an equi-join on its ancestor directories (a path has only a few),
not a prefix comparison of every file against every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ancestors(path) -> F.Column:
    """All proper ancestor directories of a path, as an array of strings."""
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def leftover_staging_files(files: DataFrame) -> DataFrame:
    """Staging leftovers ('_temporary' segment), markers (name starts '_') and checksum or
    hidden files (name starts '.')."""
    name = F.substring_index(F.col("path"), "/", -1)
    kind = (
        F.when(F.array_contains(F.split(F.col("path"), "/"), "_temporary"), F.lit("staging"))
        .when(name.startswith("_"), F.lit("marker"))
        .when(name.startswith("."), F.lit("checksum"))
    )
    return files.select("path", kind.alias("kind"), "bytes", "modified").where(F.col("kind").isNotNull())


def storage_footprint(files: DataFrame, root_depth: int = 4) -> DataFrame:
    """Bytes and files per (table root, partition) and per table root (partition null).

    The table root is the first ``root_depth`` path segments; the partition is the path
    between the root and the file name ('' for none); files inside '_temporary' count
    under partition '_temporary'.
    """
    parts = F.split(F.col("path"), "/")
    segs = root_depth + 1  # a leading '/' gives an empty first element
    root = F.array_join(F.slice(parts, 1, segs), "/")
    middle = F.slice(parts, segs + 1, F.greatest(F.size(parts) - segs - 1, F.lit(0)))
    partition = F.when(F.array_contains(middle, "_temporary"), F.lit("_temporary")).otherwise(F.array_join(middle, "/"))
    df = files.select(root.alias("table_root"), partition.alias("partition"), "bytes")
    out = df.rollup("table_root", "partition").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("files"), F.grouping_id().alias("_g")
    )
    return out.where(F.col("_g") < 3).select("table_root", "partition", F.col("bytes").cast("bigint"), F.col("files").cast("bigint"))


def stale_snapshot_files(partitions: DataFrame, files: DataFrame) -> DataFrame:
    """For latest-only tables (null partition spec): files under the table root that are
    neither under the current location nor inside a ``ts=<digits>`` directory directly
    below the root ('stale'); a table whose current location has no file is 'refused'."""
    latest = partitions.where(F.col("partition_spec").isNull()).select(
        "table_name",
        F.regexp_replace(F.col("location"), "/+$", "").alias("current"),
    ).withColumn("root", F.regexp_replace(F.col("current"), r"/ts=[^/]*$", "")).distinct()
    by_dir = files.select("path", "bytes", F.explode(ancestors(F.col("path"))).alias("dir"))
    in_root = by_dir.join(latest, by_dir["dir"] == latest["root"], "inner").select(
        "table_name", "current", "root", "path", "bytes"
    )
    rel = F.expr("substring(path, length(root) + 2)")
    first = F.substring_index(rel, "/", 1)
    in_version_dir = first.rlike(r"^ts=[0-9]+$") & rel.contains("/")
    under_current = F.col("path").startswith(F.concat(F.col("current"), F.lit("/")))
    stale = in_root.where(~under_current & ~in_version_dir).select(
        "table_name", "path", "bytes", F.lit("stale").alias("status")
    )
    has_current = (
        by_dir.join(latest, by_dir["dir"] == latest["current"], "inner").select("table_name").distinct()
    )
    refused = latest.join(has_current, "table_name", "left_anti").select(
        "table_name", F.lit(None).cast("string").alias("path"), F.lit(None).cast("bigint").alias("bytes"),
        F.lit("refused").alias("status"),
    )
    ok_tables = latest.select("table_name").join(has_current, "table_name", "left_semi")
    return stale.join(ok_tables, "table_name", "left_semi").unionByName(refused)


def partition_manifest(partitions: DataFrame, request_type: str, pattern: str = "", strip_prefix: str = "/data") -> DataFrame:
    """One JSON notice per partition whose whole spec matches ``pattern`` (empty matches
    all); a table without partitions (null spec) gets one notice without partitionSpec."""
    if request_type not in ("APPEND", "DELETE", "REPLACE"):
        raise ValueError("request_type must be APPEND, DELETE or REPLACE")
    spec = F.col("partition_spec")
    keep = spec.isNull() | F.lit(True) if not pattern else spec.isNull() | spec.rlike(f"^(?:{pattern})$")
    loc = F.col("location")
    source = (
        F.when(loc.startswith(strip_prefix), F.expr(f"substring(location, {len(strip_prefix) + 1})")).otherwise(loc)
        if strip_prefix
        else loc
    )
    notice = F.to_json(
        F.struct(
            F.lit(request_type).alias("requestType"),
            source.alias("sourcePath"),
            F.substring_index(F.col("table_name"), ".", 1).alias("schemaName"),
            F.substring_index(F.col("table_name"), ".", -1).alias("tableName"),
            spec.alias("partitionSpec"),
        )
    )
    return partitions.where(keep).select("table_name", "partition_spec", notice.alias("notice")).orderBy(
        "table_name", "partition_spec"
    )


def version_storage(partitions: DataFrame, files: DataFrame, root_depth: int = 4) -> DataFrame:
    """Bytes and files held by each load-version directory (``ts=<epoch ms>``) of each table
    root and partition, and whether the catalog currently points at it.

    Old versions are kept after versioning; this shows what they cost. The version
    directory is found from the path alone, and currency by an equi-join on the location.
    """
    parts = F.split(F.col("path"), "/")
    segs = root_depth + 1
    root = F.array_join(F.slice(parts, 1, segs), "/")
    version_dir = F.regexp_extract(F.col("path"), r"^(.*/ts=[0-9]+)/[^/]+$", 1)
    rel = F.expr("substring(version_dir, length(table_root) + 2)")
    with_dir = files.select(root.alias("table_root"), version_dir.alias("version_dir"), "bytes").where(
        F.col("version_dir") != ""
    )
    agg = with_dir.groupBy("table_root", "version_dir").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("files")
    )
    current = partitions.select(F.regexp_replace(F.col("location"), "/+$", "").alias("version_dir")).distinct().withColumn(
        "is_current", F.lit(True)
    )
    out = agg.join(current, "version_dir", "left")
    partition = F.regexp_replace(rel, r"/?ts=[0-9]+$", "")
    return out.select(
        "table_root",
        partition.alias("partition"),
        F.regexp_extract(F.col("version_dir"), r"ts=([0-9]+)$", 1).cast("bigint").alias("version_ms"),
        F.col("bytes").cast("bigint"),
        F.col("files").cast("bigint"),
        F.coalesce(F.col("is_current"), F.lit(False)).alias("is_current"),
    )
