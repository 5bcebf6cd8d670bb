"""Load source objects into lake tables as their ingestion specs say.

The rows of all sources are first laid out by source, in one pass, so that each object then
reads only its own. Objects are loaded side by side, each as a new version of its own table,
and one that fails is logged without stopping the others. The driver holds the specs and
the counts of each field, never rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakewright import storage
from lakewright.functions.casts import WHITE_SPACE, lenient_cast
from lakewright.operators.drift import source_table, spark_type
from lakewright.plans import commit
from lakewright.plans.licenses import publish_latest_only
from lakewright.session import work_dir
from lakewright.tables import read_table

TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z)?\z"
LOAD_THREADS = 8  # objects loaded at a time


def loaded_value(text: Column, data_type: str | None) -> Column:
    """A source text as a value of a warehouse type; null where it isn't one.

    Text types keep it unchanged, the others ignore outer white space.
    """
    kind = spark_type(data_type)
    if kind == "string":
        return text
    if kind in ("bigint", "int", "double"):
        return lenient_cast(text, kind)
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    if kind == "boolean":
        return F.when(F.lower(trimmed).isin("true", "false"), F.lower(trimmed) == "true")
    return F.when(trimmed.rlike(TIMESTAMP_TEXT), trimmed.try_cast(kind))


def object_rows(rows: DataFrame, fields: Sequence[Row]) -> tuple[DataFrame, DataFrame]:
    """The typed table of one object, and its rejected values as (row_id, field, text).

    ``rows`` has row_id and an array ``cells`` of (name, value). A field takes the value of the
    cell named like its source, whatever the case; one that is switched off is null.
    """
    fields = sorted(fields, key=lambda f: (f["COLUMN_ORDER"] is None, f["COLUMN_ORDER"], f["HIVE_NAME"]))

    def text(field: Row) -> Column:
        if field["IS_NULL"] or field["SOURCE_NAME"] is None:
            return F.lit(None).cast("string")
        return F.get(F.filter("cells", lambda c: F.lower(c["name"]) == F.lower(F.lit(field["SOURCE_NAME"]))), F.lit(0))["value"]

    texts = rows.select("row_id", *[text(f).alias(f"text{i}") for i, f in enumerate(fields)])
    values = [loaded_value(F.col(f"text{i}"), f["DATA_TYPE"]) for i, f in enumerate(fields)]
    refused = [
        F.when(F.col(f"text{i}").isNotNull() & v.isNull(), F.struct(F.lit(f["HIVE_NAME"]).alias("field"), F.col(f"text{i}").alias("text")))
        for i, (f, v) in enumerate(zip(fields, values, strict=True))
    ]
    rejected = texts.select("row_id", F.inline(F.array_compact(F.array(*refused))))
    return texts.select(*[v.alias(f["HIVE_NAME"]) for f, v in zip(fields, values, strict=True)]), rejected


def load_objects(spark: SparkSession, specs: DataFrame, rows: DataFrame, root: str) -> DataFrame:
    """Load every enabled object and count each field's values.

    Tables are written to ``<root>/<env>/<table>/ts=<load ms>``, rejected values to
    ``<root>/_rejected/<run>/<env>/<table>`` and a log of the objects (status, rows, error) to
    ``<root>/_runs/<run>``. Returns env, table, hive_name, rows, filled and rejected per field;
    an object that failed has loaded nothing and counts 0.
    """
    run, root = commit.new_run_id(), root.rstrip("/")
    key = F.concat_ws(":", "env", F.lower("table_name"))
    wanted = specs.where("ENABLED").select(
        F.col("ENV").alias("env"), F.col("HIVE_TABLE_NAME").alias("table"), source_table(F.col("TABLE_QUERY")).alias("table_name"), "FIELDS"
    )
    wanted = wanted.withColumn("source", key).dropDuplicates(["env", "table"])
    by_source = rows.withColumn("source", key).join(wanted.select("source"), "source", "left_semi").select("row_id", "cells", "source")
    staging = f"{root}/{commit.STAGING}/{run}"
    commit.stage(by_source, staging, by="source", rebalance=True)
    staged = spark.read.schema(by_source.schema).parquet(staging)

    def load(spec: Row) -> tuple[dict, list[tuple]]:
        name, fields = f"{spec['env']}/{spec['table']}", spec["FIELDS"] or []
        log = {"env": spec["env"], "table": spec["table"], "status": "loaded", "rows": 0, "error": None}
        counts = {f["HIVE_NAME"]: (0, 0) for f in fields}
        try:
            if not fields:
                log["status"] = "no fields"
                return log, []
            table, rejected = object_rows(staged.where(F.col("source") == spec["source"]), fields)
            aside = f"{root}/_rejected/{run}/{name}"
            rejected.write.parquet(aside)
            refused = dict(spark.read.schema(rejected.schema).parquet(aside).groupBy("field").count().collect())
            written = spark.read.schema(table.schema).parquet(publish_latest_only(spark, table, f"{root}/{name}"))
            total, *filled = written.agg(F.count(F.lit(1)), *[F.count(written[f"`{c}`"]) for c in written.columns]).first()
            log["rows"] = total
            counts = {c: (n, refused.get(c, 0)) for c, n in zip(written.columns, filled, strict=True)}
        except Exception as error:  # the other objects go on; the log tells
            log.update(status="failed", error=str(error))
        return log, [(spec["env"], spec["table"], c, log["rows"], *n) for c, n in counts.items()]

    with ThreadPoolExecutor(LOAD_THREADS) as pool:
        done = list(pool.map(load, wanted.collect()))
    storage.remove_own(spark, staging)
    logs = spark.createDataFrame([log for log, _ in done], "env string, table string, status string, rows long, error string")
    logs.coalesce(1).write.json(f"{root}/_runs/{run}")
    return spark.createDataFrame(
        [count for _, counts in done for count in counts], "env string, table string, hive_name string, rows long, filled long, rejected long"
    )


def load_source_objects(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all enabled source objects into lake tables and account for every field's values."""
    tables = [read_table(spark, folder, name) for name in ("ingestion_specs", "source_rows")]
    return load_objects(spark, *tables, root or work_dir(spark, "source-objects"))
