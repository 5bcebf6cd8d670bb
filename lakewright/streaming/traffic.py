"""Weekly visitors and page views kept current while hits arrive.

Hits arrive in ``received_ts`` order, up to 7 days after ``hit_ts``. The stream keeps two
de-duplication states keyed by week: (week, visitor) and, for page views, (week, hit_id).
The watermark is on the week start with a 14-day delay, so a week's state lives at least
7 days after the week ends and a hit that is at most 7 days late still finds its week.
Each key is emitted once, the first time it is seen; a micro-batch turns the new keys into
per-week increments and writes them under ``batch=<id>`` (overwriting that folder), so a
replayed batch replaces rather than doubles its increments. The weekly figures are the
sums of the increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright import storage
from lakewright.functions.timefns import midnight, sunday_week, utc_date

LATENESS = "14 days"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def new_week_keys(hits: DataFrame) -> DataFrame:
    """First sightings of (week, visitor) and (week, page-view hit) as (week_ts, kind)."""
    base = hits.withColumn("week_ts", midnight(sunday_week(F.col("hit_ts")))).withWatermark("week_ts", LATENESS)
    visitors = base.dropDuplicates(["week_ts", "visitor_id"]).select("week_ts", F.lit("visitors").alias("kind"))
    views = (
        base.where(F.coalesce(F.col("is_page_view"), F.lit(False)))
        .dropDuplicates(["week_ts", "hit_id"])
        .select("week_ts", F.lit("page_views").alias("kind"))
    )
    return visitors.unionByName(views)


def _increments_writer(increments_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        inc = batch.groupBy("week_ts", "kind").agg(F.count(F.lit(1)).alias("n"))
        inc.coalesce(1).write.mode("overwrite").parquet(f"{increments_root}/batch={batch_id}")

    return write


def start_weekly_traffic_stream(
    spark: SparkSession,
    hits_root: str,
    increments_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = False,
) -> StreamingQuery:
    if not storage.exists(spark, checkpoint):
        # A new query keeps its de-duplication state in RocksDB, so state larger than
        # executor memory (weeks of distinct hit ids) spills to local disk.
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    schema = spark.read.parquet(hits_root).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hits = reader.parquet(hits_root)
    writer = (
        new_week_keys(hits)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_increments_writer(increments_root))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def weekly_traffic_from_increments(spark: SparkSession, increments_root: str) -> DataFrame:
    """The current weekly figures: (week, visitors, page_views)."""
    inc = spark.read.parquet(increments_root)
    return (
        inc.groupBy(utc_date(F.col("week_ts")).alias("week"))
        .agg(
            F.sum(F.when(F.col("kind") == "visitors", F.col("n")).otherwise(0)).cast("bigint").alias("visitors"),
            F.sum(F.when(F.col("kind") == "page_views", F.col("n")).otherwise(0)).cast("bigint").alias("page_views"),
        )
        .orderBy("week")
    )
