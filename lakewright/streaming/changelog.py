"""Continuous migration of the legacy call log with Structured Streaming.

New legacy files are picked up as they land under the year/month/day root, migrated with
the same transformation as the batch job (``plans.migrate.to_change_log``), and appended
to the ``dt``-partitioned target by the file sink. Each row goes to its own ``dt`` (taken
from its legacy partition), so late rows for days already written land in those days.
The checkpoint records which files were consumed and the sink's ``_spark_metadata`` log
records committed output, so a stop and restart neither loses nor repeats rows; readers
of the target go through that log.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakewright.operators.columns import CALL_LOG_CASTS
from lakewright.plans.migrate import to_change_log


def start_changelog_stream(
    spark: SparkSession,
    legacy_root: str,
    target_root: str,
    checkpoint: str,
    casts=CALL_LOG_CASTS,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = "1 minute",
) -> StreamingQuery:
    """Start the stream; ``available_now`` consumes what is there and stops."""
    schema = spark.read.parquet(legacy_root).schema
    reader = spark.readStream.schema(schema).option("basePath", legacy_root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    legacy = reader.parquet(legacy_root)
    migrated = to_change_log(legacy, casts)
    writer = (
        migrated.writeStream.format("parquet")
        .option("path", target_root)
        .option("checkpointLocation", checkpoint)
        .option("compression", "snappy")
        .partitionBy("dt")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
