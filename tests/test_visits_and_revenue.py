import datetime as dt
import math

from lakewright.operators.revenue import license_bundles, revenue_changes
from lakewright.operators.visits import web_visits


def at(minutes, seconds=0):
    return dt.datetime(2024, 1, 5, 23, 0) + dt.timedelta(minutes=minutes, seconds=seconds)


def test_visits_split_at_long_pauses_only(spark):
    rows = [
        ("a", at(0), "h1", False, "/start?x", None),
        ("a", at(30), "h2", True, "/in?a=1?b", "email"),  # exactly 30 minutes later
        ("a", at(60), "h4", True, "/out", "direct"),  # after midnight
        ("a", at(60), "h3", None, "/other", "social"),
        ("a", at(60), "h4", True, "/out", "direct"),  # delivered twice
        ("a", at(90, 1), "h5", False, "/end", None),
        ("A", at(1), "h6", True, "/x", "direct"),
    ]
    hits = spark.createDataFrame(rows, "visitor_id string, hit_ts timestamp, hit_id string, is_page_view boolean, page_url string, channel string")
    assert sorted(map(tuple, web_visits(hits).collect())) == [
        ("A", at(1), at(1), 1, 1, "/x", "/x", "direct"),
        ("a", at(0), at(60), 4, 2, "/in", "/out", "email"),
        ("a", at(90, 1), at(90, 1), 1, 0, None, None, None),
    ]


def day(n):
    return dt.date(2024, 1, n)


def test_revenue_moves_between_snapshots(spark):
    rows = [
        (1, day(1), 10.0, 2.0), (2, day(1), 5.0, 1.0), (3, day(1), math.nan, 1.0), (1, day(1), 10.0, 2.0),
        (1, day(4), 15.0, 2.0), (3, day(4), 7.0, 1.0),
        (1, day(5), None, 2.0), (2, day(5), math.nan, 1.0), (3, day(5), 4.0, 1.0),  # 2 is back with its old revenue
    ]
    df = spark.createDataFrame(rows, "licenseid long, dt date, mrr double, exchange_rate double")
    assert sorted(map(tuple, revenue_changes(df).collect())) == [
        (day(1), 0.0, 25.0, 0.0, 0.0, 0.0, 25.0),
        (day(4), 25.0, 0.0, 17.0, 0.0, 5.0, 37.0),
        (day(5), 37.0, 5.0, 0.0, 3.0, 0.0, 39.0),
    ]


def test_bundles_of_deep_chains_and_rings(spark):
    chain = [(i, float(i - 1) if i > 100 else None, 1.0) for i in range(100, 140)]
    rings = [(7, 9.0, 1.0), (8, 7.0, None), (9, 8.0, 2.0), (20, 9.0, 4.0), (1, 20.0, 8.0), (5, 5.0, None)]
    alone = [(30, 31.0, 3.0), (40, 30.5, None), (41, math.nan, 1.0), (30, 31.0, 3.0)]
    df = spark.createDataFrame(chain + rings + alone, "licenseid long, parentid double, mrr double").selectExpr("*", "1.0 AS exchange_rate")
    assert sorted(map(tuple, license_bundles(df).collect())) == [
        (5, 1, 0, None),
        (7, 5, 4, 15.0),  # 1 -> 20 -> 9 -> 8 -> 7
        (30, 1, 0, 3.0),
        (40, 1, 0, None),
        (41, 1, 0, 1.0),
        (100, 40, 39, 40.0),
    ]
    assert license_bundles(df.limit(0)).collect() == []
