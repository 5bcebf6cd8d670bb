"""Weekly web-traffic reports from the collected hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewright.operators import traffic as ops
from lakewright.operators import visits
from lakewright.session import work_dir
from lakewright.sources.sinks import write_delimited
from lakewright.tables import read_table


def hits(spark: SparkSession, folder: str, start=None, as_of=None) -> DataFrame:
    return ops.in_range(read_table(spark, folder, "web_hits"), start, as_of)


def weekly_traffic(spark: SparkSession, folder: str, start=None, as_of=None) -> DataFrame:
    return ops.weekly_traffic(hits(spark, folder, start, as_of))


def weekly_segment_metrics(spark: SparkSession, folder: str, start=None, as_of=None) -> DataFrame:
    return ops.weekly_segment_metrics(hits(spark, folder, start, as_of))


def report_summary(spark: SparkSession, folder: str, start=None, as_of=None) -> DataFrame:
    return ops.report_summary(hits(spark, folder, start, as_of))


def filter_segments(spark: SparkSession, folder: str, segments=("seg_global_net",), start=None, as_of=None) -> DataFrame:
    return ops.filter_segments(read_table(spark, folder, "web_hits"), list(segments), start, as_of)


# Exact distinct visitors per Sunday week and channel, the figure the sketch estimates.
EXACT_WEEKLY_CHANNEL_VISITORS_SQL = """
SELECT CAST(hit_ts AS DATE) - CAST(dayofweek(CAST(hit_ts AS DATE)) AS INTEGER) AS week, channel,
       count(DISTINCT visitor_id) AS visitors
FROM web_hits GROUP BY 1, 2
"""


def approx_weekly_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_weekly_visitors(read_table(spark, folder, "web_hits"))


def web_visits(spark: SparkSession, folder: str, start=None, as_of=None) -> DataFrame:
    """The hits grouped into visits, the basis for visit and bounce figures."""
    return visits.web_visits(hits(spark, folder, start, as_of))


def written_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report as a CRLF comma-separated file without header and read that file back,
    so that the hits are only read once."""
    write_delimited(report, path, header=False, single_file=True)
    return report.sparkSession.read.schema(report.schema).csv(path)


def gtm_deck_report(spark: SparkSession, folder: str, start=None, as_of=None, out: str | None = None) -> DataFrame:
    """The 14-metric deck, also written as a CRLF comma-separated file without header."""
    report = ops.gtm_deck(hits(spark, folder, start, as_of))
    return written_report(report, out or work_dir(spark, "gtm-deck"))


def web_marketing_tracker_report(spark: SparkSession, folder: str, start=None, as_of=None, out: str | None = None) -> DataFrame:
    """The 16-metric tracker, also written as a CRLF comma-separated file without header."""
    report = ops.web_marketing_tracker(hits(spark, folder, start, as_of))
    return written_report(report, out or work_dir(spark, "web-marketing-tracker"))
