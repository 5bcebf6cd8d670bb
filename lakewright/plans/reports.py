"""Report-page jobs: flatten fetched pages, merge report parts, load whole runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators import traffic
from lakewright.session import work_dir
from lakewright.sources import report_pages as pages_src
from lakewright.sources.sinks import write_lines
from lakewright.functions.text import csv_line
from lakewright.tables import read_table


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_pages")


def flatten_report_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages_src.flatten_report_pages(pages(spark, folder))


def merge_report_parts(spark: SparkSession, folder: str) -> DataFrame:
    return pages_src.merge_report_parts(pages_src.flatten_report_pages(pages(spark, folder)))


def load_report_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Accepted runs merged per week. Rejected runs' pages go to ``<out>/quarantine`` with a
    reason; each report's weekly rows are written to ``<out>/reports/report=<name>`` as
    CRLF comma-separated lines (run, week, metrics...), replacing earlier output."""
    out = out or work_dir(spark, "report-load")
    merged, quarantine = pages_src.load_report_runs(pages(spark, folder))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    values = F.array_join(F.transform("metrics", lambda v: F.coalesce(v.cast("string"), F.lit(""))), ",")
    lines = merged.select(
        "report",
        F.concat_ws(",", csv_line(F.col("run_id"), F.col("week")), values).alias("line"),
    )
    write_lines(lines, f"{out}/reports", split_by=["report"], keep_others=True)
    return merged


def reconcile_weekly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each figure of the loaded report runs beside the one computed from the web hits.

    The n-th metric of a run is the n-th column after week of the report of that name. A
    figure is null where the run or the hits have none, and so is the difference then.
    """
    hits = read_table(spark, folder, "web_hits")
    computed, names = [], {}
    for report, build in (("gtm_deck", traffic.gtm_deck), ("web_marketing_tracker", traffic.web_marketing_tracker)):
        wide = build(hits)
        names[report] = [c for c in wide.columns if c != "week"]
        long = wide.unpivot(["week"], names[report], "metric", "computed")
        computed.append(long.select(F.lit(report).alias("report"), "week", "metric", F.col("computed").cast("bigint")))
    labels = F.create_map(*[x for report, columns in names.items() for x in (F.lit(report), F.array(*map(F.lit, columns)))])
    merged, _ = pages_src.load_report_runs(pages(spark, folder))
    reported = merged.select("run_id", "report", "week", F.posexplode("metrics").alias("at", "reported"))
    reported = reported.withColumn("metric", F.get(F.element_at(labels, F.col("report")), F.col("at")))
    both = reported.join(computed[0].unionByName(computed[1]), ["report", "week", "metric"], "left")
    return both.select("run_id", "report", "week", "metric", "reported", "computed", (F.col("reported") - F.col("computed")).alias("difference"))
