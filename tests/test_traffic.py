"""Weekly traffic metrics against a pandas computation of the same made-up hits."""

import datetime as dt
import random

import pandas as pd

from lakewright.operators import traffic

CH = traffic.CHANNELS + [None]


def hits(spark, n=2000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(60 * 24 * 40))
        visitor = "v-crawler" if rnd.random() < 0.3 else f"v{rnd.randrange(150)}"
        segs = None if rnd.random() < 0.05 else [s for s in ("seg_global_net", "seg_meetings", "seg_uk") if rnd.random() < 0.4]
        row = (i, visitor, ts, ts, "u", rnd.choice([True, False, None]), rnd.choice(CH), rnd.choice(["prospect", "customer", None]), "GB", segs)
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)  # delivered twice
    schema = "hit_id bigint, visitor_id string, hit_ts timestamp, received_ts timestamp, page_url string, is_page_view boolean, channel string, visitor_type string, country string, segments array<string>"
    return spark.createDataFrame(rows, schema)


def brute_weekly(pdf, when=None):
    pdf = pdf.drop_duplicates("hit_id").copy()
    day = pdf["hit_ts"].dt.normalize()
    pdf["week"] = (day - pd.to_timedelta((day.dt.dayofweek + 1) % 7, unit="D")).dt.date
    sel = pdf if when is None else pdf[when(pdf)]
    return sel.groupby("week")["visitor_id"].nunique().to_dict()


def test_weekly_traffic_matches_pandas(spark):
    df = hits(spark)
    pdf = df.toPandas()
    got = {r.week: (r.visitors, r.page_views) for r in traffic.weekly_traffic(df).collect()}
    vis = brute_weekly(pdf)
    d = pdf.drop_duplicates("hit_id").copy()
    day = d["hit_ts"].dt.normalize()
    d["week"] = (day - pd.to_timedelta((day.dt.dayofweek + 1) % 7, unit="D")).dt.date
    pv = d[d["is_page_view"].eq(True)].groupby("week")["hit_id"].nunique().to_dict()
    assert got == {w: (vis[w], pv.get(w, 0)) for w in vis}
    assert all(w.weekday() == 6 for w in got)


def test_segment_metrics_and_deck(spark):
    df = hits(spark)
    pdf = df.toPandas()
    got = {r.week: r.asDict() for r in traffic.weekly_segment_metrics(df).collect()}
    direct = brute_weekly(pdf, lambda p: p["channel"] == "direct")
    assert {w: r["visitors_direct"] for w, r in got.items()} == {w: direct.get(w, 0) for w in got}
    deck = {r.week: r.asDict() for r in traffic.gtm_deck(df).collect()}
    def in_segment(p):
        return p["segments"].apply(lambda a: a is not None and "seg_global_net" in list(a))

    a = brute_weekly(pdf, in_segment)
    for w, r in deck.items():
        assert r["a_visitors"] == a.get(w)


def test_deck_part_without_hits_is_null(spark):
    df = hits(spark).where("NOT array_contains(coalesce(segments, array()), 'seg_meetings')")
    rows = traffic.gtm_deck(df).collect()
    assert rows and all(r.b_visitors is None and r.b_email is None for r in rows)


def test_approx_visitors_within_error(spark):
    # Held-out accuracy: one week with many distinct made-up visitors, one with few.
    rows = [(i, f"v{i}", dt.datetime(2024, 1, 7, 12), "direct") for i in range(40000)]
    rows += [(10**6 + i, f"w{i % 60}", dt.datetime(2024, 1, 14, 12), "direct") for i in range(500)]
    df = spark.createDataFrame(rows, "hit_id bigint, visitor_id string, hit_ts timestamp, channel string")
    got = {r.week: r.approx_visitors for r in traffic.approx_weekly_visitors(df).collect()}
    assert abs(got[dt.date(2024, 1, 7)] - 40000) / 40000 < 0.02
    assert got[dt.date(2024, 1, 14)] == 60


def test_filter_segments_all_required(spark):
    df = hits(spark)
    kept = traffic.filter_segments(df, ["seg_global_net", "seg_uk"])
    pdf = df.toPandas().drop_duplicates("hit_id")
    want = pdf["segments"].apply(lambda a: a is not None and "seg_global_net" in list(a) and "seg_uk" in list(a)).sum()
    assert kept.count() == want
    assert traffic.filter_segments(df, []).count() == len(pdf)
