"""Which table days need a reload, from the registry, the run log and two listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.dates import ymd_date
from lakewright.operators.registry import latest_enabled_versions, latest_successful_runs


def partition_day(spec: Column) -> Column:
    """The day of ``dt=YYYY-MM-DD`` or ``year=Y/month=M/day=D``, zero-padded or not; else null."""
    parts = [F.regexp_extract(spec, r"^year=([0-9]+)/month=([0-9]+)/day=([0-9]+)$", i).try_cast("int") for i in (1, 2, 3)]
    plain = F.try_to_date(F.regexp_extract(spec, r"^dt=([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1), "yyyy-MM-dd")
    return F.coalesce(plain, ymd_date(*parts))


def folders_with_data(files: DataFrame) -> DataFrame:
    """Every folder with a file of some bytes below it, not counting files under a name that
    starts with '_' or '.'. Files are reduced to their folders before these are expanded."""
    parts = F.split("path", "/")
    shown = (F.col("bytes") > 0) & ~F.element_at(parts, -1).rlike(r"^[_.]")
    held = files.where(shown).select(F.slice(parts, F.lit(1), F.size(parts) - 1).alias("names")).distinct()
    # The folder itself may have such a name, but none between it and the file.
    hidden = F.array_max(F.transform("names", lambda name, i: F.when(name.rlike(r"^[_.]"), i + 1).otherwise(F.lit(1))))
    depth = F.explode(F.sequence(hidden, F.size("names")))
    return held.select("names", depth.alias("depth")).select(F.array_join(F.slice("names", F.lit(1), F.col("depth")), "/").alias("location")).distinct()


def plan_table_restores(registry: DataFrame, runs: DataFrame, partitions: DataFrame, files: DataFrame) -> DataFrame:
    """(table_name, dt, reason) for each faulty day of the active partitioned tables.

    Days run from the first to the last of the run log. The reason is the first that
    applies: no_run (no finished run), no_partition (none in the catalog), no_data (none of
    the day's locations holds a data file).
    """
    span = runs.agg(F.min("start_date").alias("first"), F.max("start_date").alias("last"))
    days = F.explode(F.sequence(span.select("first").scalar(), span.select("last").scalar()))
    tables = latest_enabled_versions(registry).where("is_partitioned").select(F.lower("hive_table_name").alias("table_name")).distinct()
    wanted = tables.select("table_name", days.alias("dt"))
    done = latest_successful_runs(runs, loose=True).select(F.col("job"), F.col("start_date").alias("dt"), F.lit(True).alias("ran"))
    located = partitions.select(F.lower("table_name").alias("table_name"), partition_day(F.col("partition_spec")).alias("dt"), "location").where("dt IS NOT NULL")
    located = located.join(folders_with_data(files).withColumn("held", F.lit(True)), "location", "left")
    located = located.groupBy("table_name", "dt").agg(F.coalesce(F.bool_or("held"), F.lit(False)).alias("held"))
    found = wanted.withColumn("job", F.upper("table_name")).join(done, ["job", "dt"], "left").join(located, ["table_name", "dt"], "left")
    reason = F.when(F.col("ran").isNull(), "no_run").when(F.col("held").isNull(), "no_partition").when(~F.col("held"), "no_data")
    return found.select("table_name", "dt", reason.alias("reason")).where("reason IS NOT NULL")
