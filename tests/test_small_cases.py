"""Reports over a few hand-made rows whose results can be read off."""

import datetime as dt

from pyspark.sql import functions as F

from lakewright.operators import  licenses, traffic

D = dt.date


def test_current_rows_takes_the_last_day_of_each_license(spark):
    rows = [(1, "old", D(2024, 1, 1)), (1, "new", D(2024, 1, 2)), (1, "new", D(2024, 1, 2)), (2, "gone", D(2024, 1, 1)), (None, "x", D(2024, 1, 1))]
    df = spark.createDataFrame(rows, "licenseid long, name string, dt date")
    got = {tuple(r) for r in licenses.current_rows(df).collect()}
    assert got == {(1, "new", D(2024, 1, 2)), (2, "gone", D(2024, 1, 1)), (None, "x", D(2024, 1, 1))}


def events(spark, rows):
    return spark.createDataFrame(rows, "resource string, username string, command string, timestamp string")


def test_weekly_metrics_ignore_repeats_and_unknown_visitors(spark):
    t = dt.datetime(2024, 1, 8)
    rows = [(1, "v", t, True, "direct"), (1, "v", t, True, "direct"), (2, "v", t, None, None), (3, None, t, True, "email"),
            (4, "w", t + dt.timedelta(days=7), False, None)]
    hits = spark.createDataFrame(rows, "hit_id long, visitor_id string, hit_ts timestamp, is_page_view boolean, channel string")
    assert [tuple(r) for r in traffic.weekly_traffic(hits).collect()] == [(D(2024, 1, 7), 1, 2), (D(2024, 1, 14), 1, 0)]
    direct = traffic.weekly_metrics(hits, [traffic.Metric("direct", "visitors", F.col("channel") == "direct")])
    assert [tuple(r) for r in direct.collect()] == [(D(2024, 1, 7), 1), (D(2024, 1, 14), 0)]
    grouped = [line for line in direct._jdf.queryExecution().executedPlan().toString().splitlines() if "keys=" in line]
    assert grouped and not any("hit_id" in line for line in grouped)
