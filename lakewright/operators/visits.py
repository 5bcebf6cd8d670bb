"""Visits: runs of one visitor's hits without a long pause.

Hits of one visitor that fall into the same half hour of the clock always belong to the same
visit. They are therefore combined first, by plain aggregates that start before the shuffle.
What has to be put in order is at most one row per visitor and half hour, however many hits a
crawler makes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MINUTES = 30  # a longer pause ends a visit


def _ordered(value: str, when: Column) -> Column:
    """A value that sorts by the hit it comes from; null unless ``when``."""
    return F.when(when, F.struct("hit_ts", "hit_id", F.col(value).alias("value")))


def web_visits(hits: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit: visitor, start and end, hits, page views, entry and exit page, channel.

    A hit delivered twice counts once. Pages come without their query string and are null for
    a visit without page views; the channel is the first one known in the visit.
    """
    once = hits.select("visitor_id", "hit_ts", "hit_id", "is_page_view", "page_url", "channel").distinct()
    part = F.floor(F.unix_micros("hit_ts") / F.lit(pause_minutes * 60_000_000))
    page = _ordered("page_url", F.col("is_page_view"))
    parts = once.groupBy("visitor_id", part.alias("part")).agg(
        F.min("hit_ts").alias("visit_start"),
        F.max("hit_ts").alias("visit_end"),
        F.count(F.lit(1)).alias("hits"),
        F.count_if("is_page_view").alias("page_views"),
        F.min(page).alias("entry"),
        F.max(page).alias("exit"),
        F.min(_ordered("channel", F.col("channel").isNotNull())).alias("source"),
    )
    in_order = Window.partitionBy("visitor_id").orderBy("part")
    waited = F.unix_micros("visit_start") - F.unix_micros(F.lag("visit_end").over(in_order))
    begins = parts.withColumn("begins", F.coalesce(waited > pause_minutes * 60_000_000, F.lit(True)).cast("int"))
    visits = begins.withColumn("visit", F.sum("begins").over(in_order)).groupBy("visitor_id", "visit").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("hits").alias("hits"),
        F.sum("page_views").alias("page_views"),
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
        F.min("source").alias("source"),
    )
    return visits.select(
        "visitor_id",
        "visit_start",
        "visit_end",
        "hits",
        "page_views",
        F.substring_index("entry.value", "?", 1).alias("entry_page"),
        F.substring_index("exit.value", "?", 1).alias("exit_page"),
        F.col("source.value").alias("channel"),
    )
