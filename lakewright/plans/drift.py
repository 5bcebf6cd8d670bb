"""Schema-drift audit jobs over ingestion specs and source catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators import drift as ops
from lakewright.session import cut_lineage, work_dir
from lakewright.sources.sinks import write_delimited
from lakewright.tables import read_table


def specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingestion_specs")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_catalog")


def spec_object_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return ops.spec_object_inventory(specs(spark, folder))


def spec_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return ops.spec_field_inventory(specs(spark, folder))


def expected_warehouse_types(spark: SparkSession, folder: str) -> DataFrame:
    return ops.expected_warehouse_types(catalog(spark, folder))


def project_by_spec(spark: SparkSession, folder: str) -> DataFrame:
    return ops.project_rows_by_spec(read_table(spark, folder, "source_rows"), specs(spark, folder))


def missing_source_fields(spark: SparkSession, folder: str) -> DataFrame:
    return ops.missing_source_fields(specs(spark, folder), catalog(spark, folder))


def type_drift(spark: SparkSession, folder: str) -> DataFrame:
    return ops.type_drift(specs(spark, folder), catalog(spark, folder))


def suggest_names(spark: SparkSession, folder: str) -> DataFrame:
    return ops.suggest_names(specs(spark, folder), catalog(spark, folder))


def plan_new_fields(spark: SparkSession, folder: str) -> DataFrame:
    return ops.plan_new_fields(specs(spark, folder), catalog(spark, folder))


def schema_drift_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per env and object: counts of missing fields, drifted types and new source columns.

    The detail rows of each check are written as comma-separated files with a header under
    ``out`` (missing_source_fields/, type_drift/, plan_new_fields/, summary/).
    """
    out = out or work_dir(spark, "schema-drift-audit")
    s, c = specs(spark, folder), catalog(spark, folder)
    details = {
        "missing_source_fields": ops.missing_source_fields(s, c),
        "type_drift": ops.type_drift(s, c),
        "plan_new_fields": ops.plan_new_fields(s, c),
    }
    # Each detail is written and then counted, but computed only once.
    for name, df in details.items():
        details[name] = cut_lineage(df)
        write_delimited(details[name], f"{out}/{name}", header=True)
    summary = ops.schema_drift_summary(s, c, details=details)
    write_delimited(summary, f"{out}/summary", header=True, single_file=True)
    return summary


def refresh_ingestion_specs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring all ingestion specs in line with their sources (``refresh_spec_fields``).

    Each object's renewed spec is written as one JSON file, ``<out>/env=<env>/object=<table>``.
    Returns one row per field with what changed.
    """
    s, root = specs(spark, folder), out or work_dir(spark, "ingestion-specs")
    fields = cut_lineage(ops.refresh_spec_fields(s, catalog(spark, folder)))
    renewed = ops.with_fields_of(s, fields).select(F.col("ENV").alias("env_key"), F.col("HIVE_TABLE_NAME").alias("object"), F.struct(*s.columns).alias("spec"))
    lines = renewed.select(F.col("env_key").alias("env"), "object", F.to_json("spec", {"ignoreNullFields": "false"}).alias("line"))
    lines.repartition("env", "object").write.mode("overwrite").partitionBy("env", "object").text(root)
    return fields.select(
        "env", "table", F.col("field.HIVE_NAME").alias("hive_name"), F.col("field.SOURCE_NAME").alias("source_name"),
        F.col("field.DATA_TYPE").alias("data_type"), F.col("field.COLUMN_ORDER").alias("column_order"),
        (~F.coalesce("field.IS_NULL", F.lit(False))).alias("enabled"), "change",
    )
