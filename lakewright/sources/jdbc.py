"""Warehouse and source databases over JDBC.

- ``read_jdbc_chunked``: parallel read in key ranges of an id column (one task per range).
- ``write_jdbc``: typed, null-aware batch inserts, one transaction per writer task, with the
  column types checked before anything is written.
- ``publish_snapshot``: replace one day of a warehouse table through ``<table>_stage``:
  empty the stage, load it, then delete the day and insert from the stage in one
  transaction, and empty the stage again. Re-running gives the same state; an empty
  snapshot is refused unless ``allow_empty``.

Every task must be able to reach the database; the driver only runs the few statements
of the publish protocol.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewright.operators.columns import select_spec, stamp_snapshot

# Column types a warehouse table may take.
ALLOWED_TYPES = (
    T.IntegerType, T.LongType, T.DoubleType, T.BooleanType, T.StringType, T.TimestampType, T.DateType,
)
ALLOWED_DECIMAL = T.DecimalType(30, 15)


class UnsupportedColumnType(TypeError):
    """A column's type cannot be written to the warehouse; nothing was written."""


def validate_schema(schema: T.StructType) -> None:
    bad = [
        f"{f.name}: {f.dataType.simpleString()}"
        for f in schema.fields
        if not (isinstance(f.dataType, ALLOWED_TYPES) or f.dataType == ALLOWED_DECIMAL)
    ]
    if bad:
        raise UnsupportedColumnType(f"unsupported column types: {', '.join(bad)}")


def read_jdbc_chunked(
    spark: SparkSession, url: str, table: str, chunk_by: str = "id", chunks: int = 20, properties: dict | None = None
) -> DataFrame:
    """Read ``table`` in ``chunks`` parallel ranges of ``chunk_by`` (bounds from min/max).

    Rows whose key is null are read by the first range.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({chunk_by}) AS lo, MAX({chunk_by}) AS hi FROM {table}", **props)
        .load()
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
    return spark.read.jdbc(
        url, table, column=chunk_by, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=max(1, chunks), properties=props,
    )


def write_jdbc(
    df: DataFrame, url: str, table: str, fields: Sequence[str] | None = None, writers: int = 4,
    batchsize: int = 10000, properties: dict | None = None,
) -> None:
    """Append ``df`` (only ``fields``, in order) to ``table`` with at most ``writers`` tasks,
    each inserting in batches inside one transaction."""
    out = select_spec(df, list(fields)) if fields else df
    validate_schema(out.schema)
    (
        out.write.format("jdbc")
        .options(url=url, dbtable=table, numPartitions=str(writers), batchsize=str(batchsize),
                 isolationLevel="READ_COMMITTED", **dict(properties or {}))
        .mode("append")
        .save()
    )


def _connect(spark: SparkSession, url: str, properties: dict | None):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _run(conn, *statements: str) -> None:
    stmt = conn.createStatement()
    try:
        for s in statements:
            stmt.executeUpdate(s)
    finally:
        stmt.close()


class EmptySnapshot(ValueError):
    """The snapshot has no rows and ``allow_empty`` is false; the warehouse is unchanged."""


def publish_snapshot(
    spark: SparkSession, snapshot: DataFrame, url: str, table: str, day, fields: Sequence[str],
    allow_empty: bool = False, writers: int = 4, properties: dict | None = None, key: str = "dt_key",
) -> None:
    """Replace the warehouse rows of ``day`` with the stamped snapshot, atomically."""
    stamped = stamp_snapshot(select_spec(snapshot, list(fields)), day, key=key)
    validate_schema(stamped.schema)
    day_key = stamped.select(F.col(key)).limit(1).collect()
    if not day_key and not allow_empty:
        raise EmptySnapshot(f"snapshot of {day} is empty")
    dk = int(str(day).replace("-", "")[:8])
    stage = f"{table}_stage"
    conn = _connect(spark, url, properties)
    try:
        conn.setAutoCommit(True)
        _run(conn, f"DELETE FROM {stage}")
        write_jdbc(stamped, url, stage, writers=writers, properties=properties)
        conn.setAutoCommit(False)
        try:
            _run(conn, f"DELETE FROM {table} WHERE {key} = {dk}", f"INSERT INTO {table} SELECT * FROM {stage}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        conn.setAutoCommit(True)
        _run(conn, f"DELETE FROM {stage}")
    finally:
        conn.close()
