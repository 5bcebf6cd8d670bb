"""Skew-safe positions and running sums against window functions on the same rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakewright.operators.ordering import positions_within_groups, running_sums_before


def test_positions_match_row_number_with_hot_group(spark):
    rnd = random.Random(7)
    # One group holds most rows, as a very frequent table would.
    rows = [("hot" if rnd.random() < 0.6 else f"g{rnd.randrange(20)}", rnd.randrange(50), rnd.randrange(1000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, a int, b int").distinct()
    got = positions_within_groups(df, ["g"], [F.col("a").desc(), F.col("b").asc()], name="pos", partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(F.col("a").desc(), "b")) - 1)
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == want.count()


def test_running_sums_match_window(spark):
    rows = [(f"e{i % 3}", c, (i * 7) % 5) for i in range(300) for c in [i]]
    df = spark.createDataFrame(rows, "g string, c int, v int")
    got = running_sums_before(df, ["g"], [F.col("c")], "v", partitions=5)
    w = Window.partitionBy("g").orderBy("c").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.coalesce(F.sum("v").over(w), F.lit(0)).cast("bigint"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_identical_rows_of_a_hot_group_are_spread(spark):
    rows = [("hot", 1)] * 4000 + [("cold", 2)] * 10
    df = spark.createDataFrame(rows, "g string, a int")
    got = positions_within_groups(df, ["g"], [F.col("a")], name="pos", partitions=8)
    hot = sorted(r.pos for r in got.where("g = 'hot'").collect())
    assert hot == list(range(4000))
    assert sorted(r.pos for r in got.where("g = 'cold'").collect()) == list(range(10))
