import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakewright.dates import Days, ymd_date

D = dt.date


@pytest.mark.parametrize(
    "closed,first,last",
    [("both", D(2024, 1, 5), D(2024, 1, 12)), ("left", D(2024, 1, 5), D(2024, 1, 11)),
     ("right", D(2024, 1, 6), D(2024, 1, 12)), ("neither", D(2024, 1, 6), D(2024, 1, 11))],
)
def test_range_ends(spark, closed, first, last):
    days = Days.between("2024-01-05", "2024-01-12", closed)
    assert (days.first, days.last) == (first, last)
    got = [r.dt for r in days.calendar(spark).orderBy("dt").collect()]
    assert got == days.iter_days() and got[0] == first and got[-1] == last
    df = spark.createDataFrame([(D(2024, 1, d),) for d in range(1, 20)], "dt date")
    kept = sorted(r.dt for r in df.where(days.predicate(F.col("dt"))).collect())
    assert kept == got


def test_list_and_unbounded(spark):
    days = Days.listed(["2024-01-03", "2024-01-01", "2024-01-03"])
    assert days.days == (D(2024, 1, 1), D(2024, 1, 3))
    assert Days().contains("1999-01-01")
    with pytest.raises(ValueError):
        Days().calendar(spark)


def test_ymd_date_rejects_impossible_dates(spark):
    df = spark.createDataFrame([(2024, 2, 29), (2023, 2, 29), (2024, 13, 1), (None, 1, 1), (2024, 1, 5)], "y int, m int, d int")
    got = [r[0] for r in df.select(ymd_date(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [D(2024, 2, 29), None, None, None, D(2024, 1, 5)]


def test_weeks_and_midnights_ignore_session_time_zone(spark):
    import datetime as _dt

    from lakewright.functions.timefns import instant, midnight, sunday_week

    df = spark.createDataFrame([(_dt.date(2024, 1, 7),)], "d date").select(
        sunday_week(instant("2024-01-07T02:30:00Z")).alias("w1"),
        sunday_week(instant("2024-01-06T23:30:00")).alias("w2"),
        F.unix_micros(midnight(F.col("d"))).alias("m"),
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = df.first()
            assert (r.w1, r.w2, r.m) == (D(2024, 1, 7), D(2023, 12, 31), 1704585600000000), tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
