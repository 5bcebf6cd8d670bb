"""Fetched report pages (JSON) to weekly report rows.

A reporting service answers each report part with pages of rows; each row is one week
(labelled like ``Jan 7, 2024``) with one value per metric of the part. Pages are parsed
with ``from_json`` against a fixed schema (unknown keys are ignored, malformed bodies are
caught in a corrupt-record column), flattened with ``posexplode``, and the parts of a run
are stitched into one row per week with a fixed-width aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewright.session import cut_lineage
from lakewright.functions.timefns import week_label_date

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("totalPages", T.IntegerType()),
        T.StructField("firstPage", T.BooleanType()),
        T.StructField("lastPage", T.BooleanType()),
        T.StructField("numberOfElements", T.IntegerType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("totalElements", T.IntegerType()),
        T.StructField(
            "columns",
            T.StructType(
                [
                    T.StructField("dimension", T.StructType([T.StructField("id", T.StringType()), T.StructField("type", T.StringType())])),
                    T.StructField("columnIds", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField(
            "rows",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("itemId", T.StringType()),
                        T.StructField("value", T.StringType()),
                        T.StructField("data", T.ArrayType(T.LongType())),
                    ]
                )
            ),
        ),
        T.StructField(
            "summaryData",
            T.StructType(
                [
                    T.StructField("filteredTotals", T.ArrayType(T.DoubleType())),
                    T.StructField("totals", T.ArrayType(T.DoubleType())),
                    T.StructField("col-max", T.ArrayType(T.DoubleType())),
                    T.StructField("col-min", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
        T.StructField("_corrupt", T.StringType()),
    ]
)

# Metric counts of the parts of each report, in part order.
REPORT_LAYOUTS: dict[str, list[int]] = {
    "gtm_deck": [1, 6, 1, 6],
    "web_marketing_tracker": [2, 2, 6, 2, 2, 2],
}

PAGE_KEY = ["run_id", "part_no", "page_no"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages once each, with the parsed body in ``page`` and ``valid`` (is JSON)."""
    parsed = F.from_json(F.col("body"), PAGE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    return (
        pages.dropDuplicates(PAGE_KEY)
        .withColumn("page", parsed)
        .withColumn("valid", F.col("page").isNotNull() & F.col("page._corrupt").isNull())
    )


def flatten_report_pages(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """(run_id, report, part_no, week, position, value) for every metric value of valid pages."""
    parsed = (parsed if parsed is not None else parse_pages(pages)).where("valid")
    rows = parsed.select("run_id", "report", "part_no", F.explode("page.rows").alias("r"))
    return rows.select(
        "run_id",
        "report",
        "part_no",
        week_label_date(F.col("r.value")).alias("week"),
        F.posexplode("r.data").alias("position", "value"),
    ).select("run_id", "report", "part_no", "week", F.col("position").cast("int"), F.col("value").cast("bigint"))


def _layout_offset(report: F.Column, part_no: F.Column) -> F.Column:
    """Index of a part's first metric in the merged row, from the fixed layouts."""
    entries = []
    for name, sizes in REPORT_LAYOUTS.items():
        offset = 0
        for part, size in enumerate(sizes):
            entries += [F.lit(f"{name}#{part}"), F.lit(offset)]
            offset += size
    return F.element_at(F.create_map(*entries), F.concat(report, F.lit("#"), part_no.cast("string")))


def _layout_width(report: F.Column) -> F.Column:
    entries = []
    for name, sizes in REPORT_LAYOUTS.items():
        entries += [F.lit(name), F.lit(sum(sizes))]
    return F.element_at(F.create_map(*entries), report)


def _part_size(report: F.Column, part_no: F.Column) -> F.Column:
    """How many metrics the fixed layouts give a part; null for reports and parts unknown to them."""
    entries = [x for name, sizes in REPORT_LAYOUTS.items() for part, n in enumerate(sizes) for x in (F.lit(f"{name}#{part}"), F.lit(n))]
    return F.element_at(F.create_map(*entries), F.concat(report, F.lit("#"), part_no.cast("string")))


def merge_report_parts(flat: DataFrame) -> DataFrame:
    """One row per (run_id, week) with all parts' metrics in part and position order.

    A part lacking the week leaves nulls at its positions; equal values are kept.
    """
    width = max(sum(s) for s in REPORT_LAYOUTS.values())
    offset = _layout_offset(F.col("report"), F.col("part_no"))
    part_size = _part_size(F.col("report"), F.col("part_no"))
    idx = (
        flat.where(F.col("week").isNotNull() & (F.col("position") < part_size))
        .withColumn("idx", offset + F.col("position"))
        .where(F.col("idx").isNotNull())
    )
    merged = idx.groupBy("run_id", "report", "week").agg(
        *[F.max(F.when(F.col("idx") == i, F.col("value"))).alias(f"v{i}") for i in range(width)]
    )
    metrics = F.slice(F.array(*[F.col(f"v{i}") for i in range(width)]), F.lit(1), _layout_width(F.col("report")))
    return (
        merged.where(_layout_width(F.col("report")).isNotNull())
        .select("run_id", "report", "week", metrics.alias("metrics"))
        .orderBy("run_id", "week")
    )


def run_rejections(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Runs to reject, with a reason: an invalid page body, a part whose pages do not run
    from 0 to totalPages - 1, a part that is missing as a whole, or a report, part or metric
    that the layouts don't know. Columns: run_id, reason."""
    parsed = parsed if parsed is not None else parse_pages(pages)
    size = _part_size(F.col("report"), F.col("part_no"))
    longer = F.exists("page.rows", lambda r: F.size(r["data"]) > size)
    per_part = parsed.groupBy("run_id", "part_no").agg(
        F.count_if(size.isNull() | F.coalesce(longer, F.lit(False))).alias("unknown"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_distinct("page_no").alias("pages"),
        F.min("page_no").alias("first"),
        F.max("page_no").alias("last"),
        F.min("page.totalPages").alias("tp_min"),
        F.max("page.totalPages").alias("tp_max"),
    )
    reason = (
        F.when(F.col("invalid") > 0, F.lit("invalid page body"))
        .when(F.col("unknown") > 0, F.lit("not in the report's layout"))
        .when(
            ~(
                (F.col("first") == 0)
                & (F.col("tp_min") == F.col("tp_max"))
                & (F.col("last") == F.col("tp_max") - 1)
                & (F.col("pages") == F.col("tp_max"))
            )
            | F.col("tp_max").isNull(),
            F.lit("incomplete page sequence"),
        )
    )
    parts = F.element_at(F.create_map(*[F.lit(x) for name, sizes in REPORT_LAYOUTS.items() for x in (name, len(sizes))]), F.col("report"))
    lacking = parsed.groupBy("run_id", "report").agg(F.count_distinct("part_no").alias("parts")).where(F.col("parts") < parts)
    bad = per_part.select("run_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    bad = bad.unionByName(lacking.select("run_id", F.lit("missing part").alias("reason")))
    return bad.groupBy("run_id").agg(F.array_join(F.array_sort(F.collect_set("reason")), "; ").alias("reason"))


def load_report_runs(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged weekly rows of accepted runs, quarantined pages of rejected runs with a reason)."""
    # Bodies are parsed once: the page checks and the flattening both read them.
    parsed = cut_lineage(parse_pages(pages))
    rejected = run_rejections(pages, parsed)
    accepted = parsed.join(rejected.select("run_id"), "run_id", "left_anti")
    merged = merge_report_parts(flatten_report_pages(pages, accepted))
    quarantine = pages.dropDuplicates(PAGE_KEY).join(rejected, "run_id", "inner")
    return merged, quarantine
