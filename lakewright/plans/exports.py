"""Jobs over bulk planning exports delivered as numbered chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright import storage
from lakewright.plans.commit import REPLACED, new_run_id
from lakewright.session import work_dir
from lakewright.sources import exports as src
from lakewright.tables import read_table


def assemble_export_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return src.assemble_export_chunks(read_table(spark, folder, "export_chunks"))


def export_amount_totals(spark: SparkSession, folder: str) -> DataFrame:
    return src.export_amount_totals(src.assemble_export_chunks(read_table(spark, folder, "export_chunks")))


def load_planning_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all exports into ``<out>/records`` and account for every line.

    The records of an export replace those of its earlier load; an export that is rejected
    now keeps them. Lines without exactly six fields go to ``<out>/rejected_lines`` with
    export, line number and text, exports that are incomplete or lack the header to
    ``<out>/rejected_exports`` with a reason, each under its run. Returns per export its
    status, its data lines, how many were loaded and rejected, and the sum of their amounts.
    """
    out, run = (out or work_dir(spark, "planning-exports")).rstrip("/"), new_run_id()
    lines, rejected = src.check_exports(read_table(spark, folder, "export_chunks"))
    records = src.export_records(lines.where("valid")).select("*", F.col("export_id").alias("export"))
    written = records.hint("rebalance", "export").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    written.partitionBy("export").parquet(f"{out}/records")
    lines.where("NOT valid").select("export_id", "line_no", "text").write.parquet(f"{out}/rejected_lines/run={run}")
    rejected.write.parquet(f"{out}/rejected_exports/run={run}")

    counts = lines.groupBy("export_id").agg(F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("loaded_lines"))
    amounts = records.groupBy("export_id").agg(F.sum("amount").alias("amount"))
    exports = read_table(spark, folder, "export_chunks").select("export_id").distinct().join(rejected, "export_id", "left")
    joined = exports.join(counts, "export_id", "left").join(amounts, "export_id", "left")
    loaded = F.col("reason").isNull()

    def count(value: F.Column, name: str) -> F.Column:
        return F.when(loaded, F.coalesce(value, F.lit(0))).cast("bigint").alias(name)

    report = joined.select(
        "export_id", F.when(loaded, "loaded").otherwise("rejected").alias("status"), count(F.col("lines"), "lines"),
        count(F.col("loaded_lines"), "loaded_lines"), count(F.col("lines") - F.col("loaded_lines"), "rejected_lines"), "amount",
    )
    # Exports that no longer hold a record overwrite nothing, so their earlier ones are set aside.
    for r in report.where("status = 'loaded' AND loaded_lines = 0").collect():
        if storage.exists(spark, f"{out}/records/export={r['export_id']}"):
            storage.rename(spark, f"{out}/records/export={r['export_id']}", f"{out}/{REPLACED}/{run}/export={r['export_id']}")
    return report
