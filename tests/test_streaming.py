"""Streaming jobs: a restart neither loses nor repeats rows, late rows land in their day."""

import datetime as dt

from pyspark.sql import functions as F

from lakewright.plans.migrate import to_change_log
from lakewright.streaming.changelog import start_changelog_stream
from lakewright.streaming.traffic import start_weekly_traffic_stream, weekly_traffic_from_increments
from lakewright.operators.traffic import weekly_traffic

LEGACY = "userid string, calltype string, callcost string, starttime string, originalschemas string"


def test_changelog_stream_restart_and_late_rows(spark, scratch):
    src, tgt, ck = scratch + "/legacy", scratch + "/target", scratch + "/ck"
    casts = {"userid": "bigint", "calltype": "int", "callcost": "double"}

    def land(rows, day):
        y, m, d = day
        # Made-up legacy rows arriving for one day.
        spark.createDataFrame(rows, LEGACY).write.mode("append").parquet(f"{src}/year={y}/month={m}/day={d}")

    land([("1", "1", "1.5", "2024-01-01 10:00:00", "s"), ("1", "1", "1.5", "2024-01-01 10:00:00", "s")], (2024, 1, 1))
    land([("2", "x", "2", "2024-01-02 10:00:00", "s")], (2024, 1, 2))
    start_changelog_stream(spark, src, tgt, ck, casts=casts, available_now=True).awaitTermination()
    first = spark.read.parquet(tgt).count()
    land([("3", "3", "3", "2024-01-01 23:00:00", "s")], (2024, 1, 1))  # late row for a written day
    land([("4", "4", "4", "2024-01-03 10:00:00", "s")], (2024, 1, 3))
    start_changelog_stream(spark, src, tgt, ck, casts=casts, available_now=True).awaitTermination()
    start_changelog_stream(spark, src, tgt, ck, casts=casts, available_now=True).awaitTermination()
    out = spark.read.parquet(tgt)
    batch = to_change_log(spark.read.parquet(src), casts)
    assert first == 3
    assert out.exceptAll(batch.select(*out.columns)).count() == 0 and batch.count() == out.count() == 5
    assert out.where((F.col("userid") == 3) & (F.col("dt") == dt.date(2024, 1, 1))).count() == 1


def test_weekly_traffic_stream_matches_batch(spark, scratch):
    src, inc, ck = scratch + "/hits", scratch + "/inc", scratch + "/ck"
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        ts = base + dt.timedelta(hours=3 * i)
        late = dt.timedelta(days=6) if i % 17 == 0 else dt.timedelta(minutes=1)
        rows.append((i, f"v{i % 37}", ts, ts + late, i % 3 != 0))
    rows += [rows[5], rows[40]]  # delivered twice, in different batches below
    schema = "hit_id bigint, visitor_id string, hit_ts timestamp, received_ts timestamp, is_page_view boolean"
    df = spark.createDataFrame(rows, schema)
    order = sorted(rows, key=lambda r: r[3])
    for k in range(0, len(order), 60):
        spark.createDataFrame(order[k : k + 60], schema).coalesce(1).write.parquet(f"{src}/batch-{k:05d}")
    glob = f"{src}/batch-*/*.parquet"
    q = start_weekly_traffic_stream(spark, glob, inc, ck, max_files_per_trigger=2, available_now=True)
    q.awaitTermination()
    q = start_weekly_traffic_stream(spark, glob, inc, ck, max_files_per_trigger=2, available_now=True)
    q.awaitTermination()
    got = {tuple(r) for r in weekly_traffic_from_increments(spark, inc).collect()}
    want = {tuple(r) for r in weekly_traffic(df).collect()}
    assert got == want
