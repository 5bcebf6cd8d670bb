"""Reading date-partitioned tables by day, touching only the selected partitions.

Tables are addressed either by catalog name (the metastore prunes partitions) or by root
path. For a path, the partition directories are listed by name (a glob of directory
names, no file contents) and only the selected days are handed to the reader, so a
one-week job on a 16-year table does not list 16 years of files.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewright import storage
from lakewright.dates import Days, ymd_date

SCHEMA_THREADS = 16

_DT_DIR = re.compile(r"^dt=(\d{4}-\d{2}-\d{2})$")
_VERSION_DIR = re.compile(r"/dt=[^/]+/ts=\d+$")


def _glob_dirs(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jpath)
    if found is None:
        return []
    return sorted(st.getPath().toString() for st in found if st.isDirectory())


def list_dt_partitions(spark: SparkSession, root: str) -> list[_dt.date]:
    """Days with a ``dt=YYYY-MM-DD`` directory directly under ``root``."""
    days = []
    for name in storage.list_children(spark, root):
        m = _DT_DIR.match(name)
        if m:
            days.append(_dt.date.fromisoformat(m.group(1)))
    return sorted(days)


def list_ymd_partitions(spark: SparkSession, root: str) -> dict[_dt.date, list[str]]:
    """Existing ``year=/month=/day=`` directories by their date.

    A date has several where one writer padded its numbers (``month=02``) and one did not.
    """
    out: dict[_dt.date, list[str]] = {}
    for path in _glob_dirs(spark, f"{root.rstrip('/')}/year=*/month=*/day=*"):
        m = re.search(r"year=(-?\d+)/month=(\d+)/day=(\d+)$", path)
        if not m:
            continue
        try:
            out.setdefault(_dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))), []).append(path)
        except ValueError:
            continue
    return out


def dt_path(root: str, day) -> str:
    return f"{root.rstrip('/')}/dt={_dt.date.fromisoformat(str(day)).isoformat()}"


def is_catalog_table(spark: SparkSession, source: str) -> bool:
    """True when ``source`` names a catalog table rather than a path."""
    if "/" in source or ":" in source:
        return False
    return spark.catalog.tableExists(source)


def current_paths(spark: SparkSession, root: str, days: Iterable[_dt.date]) -> dict[_dt.date, str]:
    """The directory that holds each existing day: its newest load version ``ts=...``, or,
    where a day has no versions, the day's own directory."""

    def of(day: _dt.date) -> str:
        versions = [int(n[3:]) for n in storage.list_children(spark, dt_path(root, day)) if re.fullmatch(r"ts=\d+", n)]
        return f"{dt_path(root, day)}/ts={max(versions)}" if versions else dt_path(root, day)

    days = [*days]
    with ThreadPoolExecutor(max_workers=SCHEMA_THREADS) as pool:
        return dict(zip(days, pool.map(of, days), strict=True))


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The columns that Spark noted in the Parquet footers of a directory.

    Files of one write share their columns, so one footer of each write is read and no Spark
    job runs. None if the directory has no such files or its writes differ.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    writes = {re.sub(r"^part-\d+-([0-9a-f-]{36}).*", r"\1", name): name for name in storage.list_children(spark, path, dirs_only=False) if not name.startswith(("_", "."))}
    found = set()
    for name in writes.values():
        if not name.endswith(".parquet"):
            return None
        file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}"), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(file)
        try:
            found.add(reader.getFileMetaData().getKeyValueMetaData().get("org.apache.spark.sql.parquet.row.metadata"))
        finally:
            reader.close()
    return T.StructType.fromJson(json.loads(found.pop())) if len(found) == 1 and None not in found else None


def day_schemas(spark: SparkSession, root: str, paths: list[str], fmt: str = "parquet") -> list[T.StructType]:
    """The columns of each partition directory's files, without the partition keys."""

    def of(path: str) -> T.StructType:
        schema = stored_schema(spark, path) if fmt == "parquet" else None
        if schema is None:
            schema = spark.read.format(resolve_format(fmt)).option("mergeSchema", "true").option("recursiveFileLookup", "true").load(path).schema
        return T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])

    with ThreadPoolExecutor(max_workers=SCHEMA_THREADS) as pool:
        return [*pool.map(of, paths)]


def read_by_schema(spark: SparkSession, root: str, paths: list[str], fmt: str = "parquet") -> list[DataFrame]:
    """The given partition directories, read in one frame per distinct schema.

    A table's days may differ in columns and types, so each day is read with the schema
    of its own files. Only footers are read here.
    """
    groups: dict[tuple[str, bool], tuple[T.StructType, list[str]]] = {}
    for path, schema in zip(paths, day_schemas(spark, root, paths, fmt), strict=True):
        versioned = bool(_VERSION_DIR.search(path))
        groups.setdefault((schema.json(), versioned), (schema, []))[1].append(path)
    frames = []
    for (_, versioned), (schema, group) in groups.items():
        frame = spark.read.format(resolve_format(fmt)).option("basePath", root).schema(schema).load(group)
        frames.append(frame.drop("ts") if versioned else frame)
    return frames


def union_days(frames: list[DataFrame]) -> DataFrame:
    """All rows of ``frames``: a column that one lacks is null there, numbers are widened, and
    a column that is text in one is text in all."""
    text = {f.name.lower() for df in frames for f in df.schema.fields if f.dataType == T.StringType()}

    def aligned(df: DataFrame) -> DataFrame:
        odd = [f.name for f in df.schema.fields if f.name.lower() in text and f.dataType != T.StringType()]
        return df.withColumns({c: F.col(c).cast("string") for c in odd}) if odd else df

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(aligned, frames))


def _read_paths(spark: SparkSession, root: str, paths: list[str], fmt: str, schema=None) -> DataFrame | None:
    if not paths:
        return None
    if schema is not None:
        return spark.read.format(resolve_format(fmt)).option("basePath", root).schema(schema).load(paths)
    return union_days(read_by_schema(spark, root, paths, fmt))


def resolve_format(fmt: str) -> str:
    """The name that the reader and writer know a format by; Avro goes by its class."""
    return "org.apache.spark.sql.avro.AvroFileFormat" if fmt == "avro" else fmt


def scan_partitions(spark: SparkSession, source: str, days: Days, fmt: str = "parquet", schema=None) -> DataFrame:
    """Rows of a ``dt``-partitioned table whose day is selected; absent days are skipped.

    ``source`` is a catalog table name or a root path. The result keeps every column and
    every repeated row, with ``dt`` as a date.
    """
    if is_catalog_table(spark, source):
        return spark.table(source).where(days.predicate(F.col("dt")))
    existing = [d for d in list_dt_partitions(spark, source) if days.contains(d)]
    df = _read_paths(spark, source, [*current_paths(spark, source, existing).values()], fmt, schema)
    if df is None:
        return _empty_like(spark, source, fmt, schema)
    return df.where(days.predicate(F.col("dt")))


def scan_ymd_partitions(spark: SparkSession, source: str, days: Days, fmt: str = "parquet") -> DataFrame:
    """Rows of a ``year/month/day`` table whose ``date(year, month, day)`` is selected."""
    if is_catalog_table(spark, source):
        return spark.table(source).where(days.predicate(ymd_date(F.col("year"), F.col("month"), F.col("day"))))
    parts = list_ymd_partitions(spark, source)
    paths = [p for d, found in sorted(parts.items()) if days.contains(d) for p in found]
    df = _read_paths(spark, source, paths, fmt)
    if df is None:
        return _empty_like(spark, source, fmt, None, ymd=parts)
    return df


def _empty_like(spark: SparkSession, root: str, fmt: str, schema, ymd=None) -> DataFrame:
    """An empty frame with the table's schema (taken from one partition's footers)."""
    if schema is not None:
        return spark.createDataFrame([], schema)
    some = next(iter((ymd or {}).values()), [])[:1]
    if not some:
        some = [*current_paths(spark, root, list_dt_partitions(spark, root)[:1]).values()]
    if not some:
        raise FileNotFoundError(f"no partitions under {root}")
    return read_by_schema(spark, root, some, fmt)[0].limit(0)


def scan_snapshot(spark: SparkSession, source: str, day, fields) -> DataFrame:
    """One day of a snapshot table with only the spec's columns, in spec order."""
    from lakewright.operators.columns import select_spec

    return select_spec(scan_partitions(spark, source, Days.listed([day])), list(fields))
