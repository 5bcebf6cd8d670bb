"""Table registry, run log and partition versioning, as joins and aggregations.

The registry keeps several configuration versions per table; a run log records every
job run. From them we derive which tables to process, the load time of each table day,
the journal of a versioning pass and the plan of its rollback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.timefns import epoch_millis, midnight

VERSIONED_LOCATION = r"/ts=[0-9]+$"


def latest_enabled_versions(registry: DataFrame, key: str = "hive_table_name", version: str = "config_version") -> DataFrame:
    """Each key's rows at its highest version (ties all stay), then only enabled ones, ordered
    by absolute priority then name. A disabled latest version hides the key."""
    top = registry.groupBy(key).agg(F.max(version).alias(version))
    latest = registry.join(top, [key, version], "inner").where(F.col("enabled"))
    return latest.select(key, version, "is_partitioned", "priority").orderBy(F.abs(F.col("priority")), F.col(key))


def active_tables(registry: DataFrame, derived: DataFrame | None = None) -> DataFrame:
    """Tables to process: latest enabled tables of the registry (source 'table'), then of
    the derived registry (source 'derived', always partitioned). Duplicates stay."""
    parts = [
        latest_enabled_versions(registry).select(
            F.lit(0).alias("_part"), F.lit("table").alias("source"), "hive_table_name", "is_partitioned", "priority"
        )
    ]
    if derived is not None:
        parts.append(
            latest_enabled_versions(derived).select(
                F.lit(1).alias("_part"), F.lit("derived").alias("source"), "hive_table_name",
                F.lit(True).alias("is_partitioned"), "priority",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_part", F.abs(F.col("priority")), "hive_table_name").select("source", "hive_table_name", "is_partitioned")


def run_job(job_type, loose: bool):
    if not loose:
        return job_type
    up = F.upper(job_type)
    return F.regexp_replace(up, "_API$", "")


def latest_successful_runs(runs: DataFrame, loose: bool = False) -> DataFrame:
    """Per (job, data day): the latest start of a FINISHED run and the number of such runs.

    Strict: the job is ``job_type`` as written. Loose: upper-cased, trailing ``_API`` removed.
    """
    ok = runs.where((F.col("status") == "FINISHED") & F.col("job_start_time").isNotNull())
    return ok.groupBy(run_job(F.col("job_type"), loose).alias("job"), F.col("start_date")).agg(
        F.max("job_start_time").alias("latest_start"),
        F.count(F.lit(1)).alias("runs"),
    )


def dt_partitions(partitions: DataFrame) -> DataFrame:
    """Partitions whose spec is exactly ``dt=YYYY-MM-DD``, with the day as ``dt``."""
    return partitions.where(F.col("partition_spec").rlike(r"^dt=[0-9]{4}-[0-9]{2}-[0-9]{2}$")).withColumn(
        "dt", F.try_to_date(F.substring("partition_spec", 4, 10), "yyyy-MM-dd")
    ).where(F.col("dt").isNotNull())


def resolve_partition_versions(partitions: DataFrame, runs: DataFrame) -> DataFrame:
    """(table_name, dt, version_ms): the latest finished run's start, or midnight of the day."""
    parts = dt_partitions(partitions).select("table_name", "dt").distinct()
    latest = latest_successful_runs(runs, loose=True)
    joined = parts.join(
        latest,
        (F.upper(parts["table_name"]) == latest["job"]) & (parts["dt"] == latest["start_date"]),
        "left",
    )
    return joined.select(
        "table_name", "dt",
        epoch_millis(F.coalesce(F.col("latest_start").cast("timestamp"), midnight(F.col("dt")))).alias("version_ms"),
    )


def versioning_journal(registry: DataFrame, partitions: DataFrame, runs: DataFrame, days=None, derived: DataFrame | None = None) -> DataFrame:
    """Journal of a versioning pass: (table_name, dt, version_ms, old_location, new_location).

    Tables are the active partitioned tables (matched ignoring case); partitions whose
    location already ends in ``/ts=<digits>`` are skipped; each other ``dt=`` partition
    moves to ``<root>/dt=D/ts=V``.
    """
    active = active_tables(registry, derived).where("is_partitioned").select(
        F.lower("hive_table_name").alias("_key")
    ).distinct()
    parts = dt_partitions(partitions).where(~F.col("location").rlike(VERSIONED_LOCATION))
    if days is not None:
        parts = parts.where(days.predicate(F.col("dt")))
    parts = parts.join(active, F.lower(parts["table_name"]) == active["_key"], "left_semi")
    return _moves(parts, resolve_partition_versions(partitions, runs))


def table_journal(partitions: DataFrame, runs: DataFrame, days=None) -> DataFrame:
    """Journal of a versioning pass over the given partitions, whatever the registry says."""
    parts = dt_partitions(partitions).where(~F.col("location").rlike(VERSIONED_LOCATION))
    if days is not None:
        parts = parts.where(days.predicate(F.col("dt")))
    return _moves(parts, resolve_partition_versions(partitions, runs))


def _moves(parts: DataFrame, versions: DataFrame) -> DataFrame:
    j = parts.join(versions, ["table_name", "dt"], "inner")
    root = F.regexp_replace(F.col("location"), r"/dt=[^/]*/?$", "")
    return j.select(
        "table_name", "dt", "version_ms",
        F.col("location").alias("old_location"),
        F.format_string("%s/dt=%s/ts=%d", root, F.date_format("dt", "yyyy-MM-dd"), F.col("version_ms")).alias("new_location"),
    )


def repoint(partitions: DataFrame, journal: DataFrame) -> DataFrame:
    """The partition listing after the catalog is repointed as the journal says."""
    j = journal.select(
        F.col("table_name").alias("_t"),
        F.format_string("dt=%s", F.date_format("dt", "yyyy-MM-dd")).alias("_spec"),
        F.col("old_location").alias("_old"),
        F.col("new_location").alias("_new"),
    )
    joined = partitions.join(
        j,
        (partitions["table_name"] == j["_t"]) & (partitions["partition_spec"] == j["_spec"]) & (partitions["location"] == j["_old"]),
        "left",
    )
    return joined.select("table_name", "partition_spec", F.coalesce(F.col("_new"), F.col("location")).alias("location"))


def rollback_plan(journal: DataFrame, current: DataFrame) -> DataFrame:
    """Per journal row: 'restored' (to old_location) when the partition currently points at
    new_location, else 'skipped' with its current location."""
    cur = current.select(
        F.col("table_name").alias("_t"), F.col("partition_spec").alias("_spec"), F.col("location").alias("_loc")
    )
    spec = F.format_string("dt=%s", F.date_format(journal["dt"], "yyyy-MM-dd"))
    joined = journal.join(cur, (journal["table_name"] == cur["_t"]) & (spec == cur["_spec"]), "left")
    hit = F.coalesce(F.col("_loc") == F.col("new_location"), F.lit(False))
    return joined.select(
        "table_name", "dt",
        F.when(hit, F.col("old_location")).otherwise(F.col("_loc")).alias("location"),
        F.when(hit, F.lit("restored")).otherwise(F.lit("skipped")).alias("status"),
    )


def job_run_health(runs: DataFrame) -> DataFrame:
    """Per job (loose name) and data day: runs by status, the first finished start, hours
    from the end of the data day to that start, and the first line of the latest failure message.

    One grouped aggregate; the latest failure is picked with ``max_by`` on (start time,
    run id), so no window over a job's history is needed.
    """
    status = F.col("status")
    failed = status == "FAILED"
    first_ok = F.min(F.when(status == "FINISHED", F.col("job_start_time")))
    last_failure = F.max_by(
        F.when(failed, F.substring_index(F.col("message"), "\n", 1)),
        F.when(failed, F.struct(F.col("job_start_time"), F.col("etl_log_id"))),
    )
    out = runs.groupBy(run_job(F.col("job_type"), True).alias("job"), "start_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == "FINISHED").alias("finished"),
        F.count_if(failed).alias("failed"),
        F.count_if(status == "RUNNING").alias("running"),
        first_ok.alias("first_finished_start"),
        last_failure.alias("last_failure"),
    )
    day_end = midnight(F.date_add(F.col("start_date"), 1))
    hours = (F.unix_micros(F.col("first_finished_start").cast("timestamp")) - F.unix_micros(day_end)) / F.lit(3.6e9)
    return out.select(
        "job", "start_date", "runs", "finished", "failed", "running", "first_finished_start",
        hours.alias("hours_to_finish"), "last_failure",
    )


def table_daily_growth(runs: DataFrame, low_ratio: float = 0.5) -> DataFrame:
    """Rows written per job (loose name) and data day by its latest finished run, the
    average of the days written in the seven days before, and ``low`` when the day wrote
    less than ``low_ratio`` of that average.

    Runs are first reduced to one row per job and day; the trailing average is then a
    range window over those daily rows, so a job's window holds one row per day.
    """
    from pyspark.sql import Window

    done = runs.where((F.col("status") == "FINISHED") & F.col("counts").isNotNull())
    daily = done.groupBy(run_job(F.col("job_type"), True).alias("job"), "start_date").agg(
        F.max_by(F.col("counts"), F.struct(F.col("job_start_time"), F.col("etl_log_id"))).alias("rows")
    )
    day_no = F.unix_date(F.col("start_date"))
    w = Window.partitionBy("job").orderBy(day_no).rangeBetween(-7, -1)
    avg_before = F.avg(F.col("rows")).over(w)
    return daily.select(
        "job", "start_date", "rows", avg_before.alias("prev_week_avg"),
    ).withColumn("low", F.coalesce(F.col("rows") < F.lit(low_ratio) * F.col("prev_week_avg"), F.lit(False)))
