"""Weekly web-traffic metrics from collected hits.

Weeks start on Sunday. Hits may be delivered twice (same ``hit_id``, identical row), so
page views count distinct hit ids and visitors count distinct visitor ids.

Segmented reports would need one distinct count per (metric, segment), which Spark
evaluates by copying every row once per distinct aggregate. Instead visitor metrics come
from one row per (week, visitor) with a flag per segment, which repeated deliveries cannot
change, and page views from one row per (week, page-view hit). The weekly metrics are sums
of these flags. Both steps combine map-side, so a very frequent visitor (a crawler) never
reaches the shuffle as more than one partial row per task and week.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.timefns import instant, sunday_week

# Marketing channels of the reports, in column order.
CHANNELS = ["paid_search", "organic_search", "direct", "social", "email", "referral"]
# Visitor types of the prospect-versus-customer split, in column order.
VISITOR_TYPES = ["prospect", "customer"]


def with_week(hits: DataFrame, ts: str = "hit_ts") -> DataFrame:
    return hits.withColumn("week", sunday_week(F.col(ts)))


def in_range(hits: DataFrame, start=None, as_of=None, ts: str = "hit_ts") -> DataFrame:
    """Hits with ``start <= ts < as_of`` (either bound optional)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= instant(start))
    if as_of is not None:
        cond = cond & (F.col(ts) < instant(as_of))
    return hits.where(cond)


def has_all_segments(segments: Column, wanted: Sequence[str]) -> Column:
    """True when the array holds every wanted id; a null array matches only no ids."""
    if not wanted:
        return F.lit(True)
    return F.coalesce(F.forall(F.array(*[F.lit(s) for s in wanted]), lambda s: F.array_contains(segments, s)), F.lit(False))


def filter_segments(hits: DataFrame, segments: Sequence[str], start=None, as_of=None) -> DataFrame:
    """Hits in every listed segment with ``start <= hit_ts < as_of``, each hit once."""
    kept = in_range(hits, start, as_of).where(has_all_segments(F.col("segments"), segments))
    return kept.dropDuplicates(["hit_id"])


@dataclass(frozen=True)
class Metric:
    """A weekly metric over the hits matching ``when``: distinct visitors, distinct page-view
    hits, or (kind "seen") whether there is any such hit, as a number above 0."""

    name: str
    kind: str  # "visitors", "page_views" or "seen"
    when: Column | None = None


def weekly_metrics(hits: DataFrame, metrics: Sequence[Metric], ordered: bool = True) -> DataFrame:
    """One row per week with any hit, one column per metric, in the given order; rows are
    sorted by week unless ``ordered`` is false (for intermediate results). A hit without a
    visitor counts for no visitor metric."""
    unknown = {m.kind for m in metrics} - {"visitors", "page_views", "seen"}
    if unknown:
        raise ValueError(f"unknown metric kinds {sorted(unknown)}")

    def flagged(rows: DataFrame, key: str, wanted: list[Metric]) -> DataFrame:
        flags = [F.max(F.lit(True) if m.when is None else F.coalesce(m.when, F.lit(False))).alias(m.name) for m in wanted]
        per_key = rows.groupBy("week", key).agg(*flags)
        known = F.col(key).isNotNull()
        return per_key.groupBy("week").agg(
            *[F.count_if(F.col(m.name) if m.kind == "seen" else F.col(m.name) & known).alias(m.name) for m in wanted]
        )

    weeks = with_week(hits)
    views = [m for m in metrics if m.kind == "page_views"]
    weekly = flagged(weeks, "visitor_id", [m for m in metrics if m.kind != "page_views"])
    if views:
        both = weekly.unionByName(flagged(weeks.where("is_page_view"), "hit_id", views), allowMissingColumns=True)
        weekly = both.groupBy("week").agg(*[F.coalesce(F.sum(m.name), F.lit(0)).alias(m.name) for m in metrics])
    weekly = weekly.select("week", *[m.name for m in metrics])
    return weekly.orderBy("week") if ordered else weekly


def weekly_traffic(hits: DataFrame, ordered: bool = True) -> DataFrame:
    """Unique visitors and page views per Sunday week."""
    return weekly_metrics(hits, [Metric("visitors", "visitors"), Metric("page_views", "page_views")], ordered)


def weekly_segment_metrics(hits: DataFrame) -> DataFrame:
    """Distinct visitors per visitor type and per channel; columns may overlap."""
    metrics = [Metric(f"visitors_{t}", "visitors", F.col("visitor_type") == t) for t in VISITOR_TYPES]
    metrics += [Metric(f"visitors_{c}", "visitors", F.col("channel") == c) for c in CHANNELS]
    return weekly_metrics(hits, metrics)


def segment_part_metrics(prefix: str, segment: str) -> list[Metric]:
    """Visitors, then visitors per channel, of hits in one global segment."""
    seg = has_all_segments(F.col("segments"), [segment])
    out = [Metric(f"{prefix}_visitors", "visitors", seg)]
    out += [Metric(f"{prefix}_{c}", "visitors", seg & (F.col("channel") == c)) for c in CHANNELS]
    return out


def gtm_deck(hits: DataFrame, part_segments=(("a", "seg_global_net"), ("b", "seg_meetings"))) -> DataFrame:
    """The 14-metric deck: per part (global segment) visitors and visitors per channel.

    A week appears when any part has hits; a part with no hits that week gives nulls.
    """
    metrics: list[Metric] = []
    for prefix, seg in part_segments:
        metrics += segment_part_metrics(prefix, seg)
    presence = [Metric(f"_{p}_hits", "seen", has_all_segments(F.col("segments"), [s])) for p, s in part_segments]
    weekly = weekly_metrics(hits, metrics + presence, ordered=False)
    cols = [F.col("week")]
    for prefix, _ in part_segments:
        has = F.col(f"_{prefix}_hits") > 0
        cols += [F.when(has, F.col(m.name)).alias(m.name) for m in metrics if m.name.startswith(prefix + "_")]
    any_part = None
    for prefix, _ in part_segments:
        c = F.col(f"_{prefix}_hits") > 0
        any_part = c if any_part is None else (any_part | c)
    return weekly.where(any_part).select(*cols).orderBy("week")


# Regional and product segments of the tracker, with their column prefixes.
TRACKER_SEGMENTS = [("uk", "seg_uk"), ("emea", "seg_emea"), ("video", "seg_video")]


def web_marketing_tracker(hits: DataFrame) -> DataFrame:
    """The 16-metric tracker: traffic, prospect and customer, channels, three segments."""
    metrics = [Metric("visitors", "visitors"), Metric("page_views", "page_views")]
    metrics += [Metric(t, "visitors", F.col("visitor_type") == t) for t in VISITOR_TYPES]
    metrics += [Metric(c, "visitors", F.col("channel") == c) for c in CHANNELS]
    for prefix, seg in TRACKER_SEGMENTS:
        inseg = has_all_segments(F.col("segments"), [seg])
        metrics += [Metric(f"{prefix}_visitors", "visitors", inseg), Metric(f"{prefix}_page_views", "page_views", inseg)]
    return weekly_metrics(hits, metrics)


def report_summary(hits: DataFrame) -> DataFrame:
    """Per metric (visitors, page_views): weekly minimum and maximum, and the period total.

    The visitor total is a distinct count over the whole period, not a sum of weeks; the
    page-view total is the sum of the weeks (a hit belongs to one week). The figures are
    unioned as (metric, value) rows and combined in one small grouped aggregate, so no
    join of the partial results is needed.
    """
    weekly = weekly_traffic(hits, ordered=False)
    per_week = weekly.select(
        F.explode(
            F.array(
                F.struct(F.lit("visitors").alias("metric"), F.col("visitors").alias("v")),
                F.struct(F.lit("page_views").alias("metric"), F.col("page_views").alias("v")),
            )
        ).alias("x")
    ).select("x.metric", F.col("x.v").alias("week_value"), F.lit(None).cast("bigint").alias("distinct_total"))
    visitors = (
        hits.select("visitor_id").where("visitor_id IS NOT NULL").distinct()
        .groupBy(F.lit("visitors").alias("metric"))
        .agg(F.count(F.lit(1)).alias("distinct_total"))
        .select("metric", F.lit(None).cast("bigint").alias("week_value"), "distinct_total")
    )
    both = per_week.unionByName(visitors)
    out = both.groupBy("metric").agg(
        F.min("week_value").alias("week_min"),
        F.max("week_value").alias("week_max"),
        F.sum("week_value").alias("week_sum"),
        F.max("distinct_total").alias("distinct_total"),
    )
    return out.select(
        "metric",
        F.col("week_min").cast("bigint"),
        F.col("week_max").cast("bigint"),
        F.when(F.col("metric") == "visitors", F.coalesce(F.col("distinct_total"), F.lit(0)))
        .otherwise(F.col("week_sum"))
        .cast("bigint")
        .alias("total"),
    )


def approx_weekly_visitors(hits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct visitors per week and channel with mergeable HLL sketches.

    ``lg_k=14`` gives a relative standard error near 0.8% (about 1.6% at 95%); small
    counts are held exactly in the sketch's list mode.
    """
    return (
        with_week(hits)
        .groupBy("week", "channel")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("visitor_id"), lg_k)).alias("approx_visitors"))
    )
