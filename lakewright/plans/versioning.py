"""Registry-driven partition versioning: which tables run, load versions, journal, rollback.

The journal is computed as a join of the registry, the partition listing and the run
log. Applying it to a catalog table copies each partition's rows to ``<root>/dt=D/ts=V``
(staged, counted, then renamed in), writes the journal, and only then repoints the
partitions. What a partition held before is set aside under ``_replaced``, never deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakewright import storage
from lakewright.dates import Days
from lakewright.operators import registry as ops
from lakewright.operators import restores
from lakewright.plans import commit
from lakewright.tables import read_table


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "table_registry")


def latest_enabled_versions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.latest_enabled_versions(registry(spark, folder))


def active_tables(spark: SparkSession, folder: str, derived: DataFrame | None = None) -> DataFrame:
    return ops.active_tables(registry(spark, folder), derived)


def latest_successful_runs(spark: SparkSession, folder: str, loose: bool = False) -> DataFrame:
    return ops.latest_successful_runs(read_table(spark, folder, "etl_runs"), loose)


def resolve_partition_versions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.resolve_partition_versions(read_table(spark, folder, "table_partitions"), read_table(spark, folder, "etl_runs"))


def version_partitions(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """The versioning journal of the active partitioned tables' plain ``dt=`` partitions."""
    return ops.versioning_journal(
        registry(spark, folder),
        read_table(spark, folder, "table_partitions"),
        read_table(spark, folder, "etl_runs"),
        days,
    )


def rollback_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Versioning followed by its rollback: the listing after repointing is rolled back with
    the journal, which restores every journalled partition to its old location."""
    partitions = read_table(spark, folder, "table_partitions")
    journal = version_partitions(spark, folder)
    return ops.rollback_plan(journal, ops.repoint(partitions, journal))


def catalog_partitions(spark: SparkSession, table: str, name: str | None = None) -> DataFrame:
    """(table_name, partition_spec, location) of a catalog table's partitions, under ``name``
    if given.

    One call to the session catalog lists every partition with its location (partition
    metadata only), instead of one describe call per partition.
    """
    jss = spark._jsparkSession
    ident = jss.sessionState().sqlParser().parseTableIdentifier(table)
    parts = jss.sessionState().catalog().listPartitions(ident, spark._jvm.scala.Option.empty())
    rows = []
    it = parts.iterator()
    while it.hasNext():
        p = it.next()
        spec_it = p.spec().iterator()
        spec = []
        while spec_it.hasNext():
            kv = spec_it.next()
            spec.append(f"{kv._1()}={kv._2()}")
        rows.append((name or table, "/".join(spec), spark._jvm.org.apache.hadoop.fs.Path(p.location()).toString()))
    return spark.createDataFrame(rows, "table_name string, partition_spec string, location string")


def _each_day(steps: list, action: Callable[[Any], None]) -> None:
    """Run the few metadata calls of each day, several days at a time."""
    with ThreadPoolExecutor(max_workers=commit.SWAP_THREADS) as pool:
        for _ in pool.map(action, steps):
            pass


def apply_versioning(spark: SparkSession, table: str, journal: DataFrame, journal_path: str) -> list[dict]:
    """Copy each journalled partition to its new location, persist the journal, repoint.

    ``journal`` rows must belong to ``table``. The copy of all partitions is one Spark job
    (partitioned by dt and load version) into a staging folder; once the rows of every day
    are counted, each copied directory is renamed to its new location. The files that a
    partition had are moved under ``_replaced`` after the catalog has left them. Returns the
    journal rows as written.
    """
    steps = [r.asDict() for r in journal.orderBy("dt").collect()]
    if not steps:
        return []
    versions = spark.createDataFrame([(s["dt"], s["version_ms"]) for s in steps], "dt date, ts bigint")
    old = spark.table(table).where(F.col("dt").isin([s["dt"] for s in steps]))
    root = steps[0]["new_location"].rsplit("/dt=", 1)[0]
    run = f"versioning-{commit.new_run_id()}"
    staging = f"{root}/{commit.STAGING}/{run}"
    old.join(versions, "dt").write.option("compression", "snappy").partitionBy("dt", "ts").parquet(staging)
    commit.verify_staged_counts(spark, staging, old.groupBy("dt").count())
    for s in steps:
        copied = f"{staging}/dt={s['dt'].isoformat()}/ts={s['version_ms']}"
        if storage.exists(spark, s["new_location"]):  # left by a stopped attempt
            storage.rename(spark, s["new_location"], f"{root}/_abandoned/{run}/dt={s['dt'].isoformat()}")
        if storage.exists(spark, copied):
            storage.rename(spark, copied, s["new_location"])
        else:  # the day has no rows
            old.drop("dt").limit(0).coalesce(1).write.parquet(s["new_location"])
    journal.sparkSession.createDataFrame(steps, journal.schema).coalesce(1).write.mode("errorifexists").json(journal_path)
    for s in steps:
        commit.point_partition(spark, table, s["dt"], s["new_location"])
    _each_day(steps, lambda s: storage.move_files(spark, s["old_location"], f"{root}/{commit.REPLACED}/{run}/dt={s['dt'].isoformat()}"))
    storage.remove_own(spark, staging)
    spark.catalog.refreshTable(table)
    return steps


def version_table(
    spark: SparkSession, table: str, runs: DataFrame, journal_path: str, name: str | None = None, days: Days | None = None
) -> list[dict]:
    """Move the days of a catalog table from ``<root>/dt=D`` to ``<root>/dt=D/ts=V``.

    V is the start of the day's latest finished run in the run log, which knows the table as
    ``name`` (default: its catalog name), or midnight UTC of the day. Days already under a
    version stay, so a second run moves nothing. Returns the journal written to
    ``journal_path``, which ``roll_table_back`` takes.
    """
    journal = ops.table_journal(catalog_partitions(spark, table, name), runs, days)
    return apply_versioning(spark, table, journal, journal_path)


def read_with_versions(spark: SparkSession, table: str) -> DataFrame:
    """A catalog table's rows plus version_ms, the load version that each was read from."""
    version = F.regexp_extract(F.col("_metadata.file_path"), r"/ts=([0-9]+)/[^/]*$", 1)
    return spark.table(table).select("*", F.when(version != "", version.cast("bigint")).alias("version_ms"))


def apply_rollback(spark: SparkSession, table: str, journal: DataFrame) -> DataFrame:
    """Return journalled partitions to the location they had before versioning.

    A partition that points elsewhere than its journalled version, because it was loaded
    again since, is skipped. The rows of the others are copied back and counted before the
    catalog is repointed; then their version directories are set aside under ``_replaced``.
    Returns each journal row's table, day, location and status, restored or skipped; a
    partition that is back already counts as skipped.
    """
    name = journal.select("table_name").first()
    now = catalog_partitions(spark, table, name[0] if name else None)
    plan = ops.rollback_plan(journal, now)
    steps = plan.where(F.col("status") == "restored").join(journal.select("dt", "new_location"), "dt").collect()
    done = spark.createDataFrame(plan.collect(), plan.schema)
    if not steps:
        return done
    current = spark.table(table).where(F.col("dt").isin([s["dt"] for s in steps]))
    root = steps[0]["new_location"].rsplit("/dt=", 1)[0]
    run = f"rollback-{commit.new_run_id()}"
    staging, aside = f"{root}/{commit.STAGING}/{run}", f"{root}/{commit.REPLACED}/{run}"
    commit.stage(current, staging)
    commit.verify_staged_counts(spark, staging, current.groupBy("dt").count())

    def return_day(s: Row) -> None:
        day = f"dt={s['dt'].isoformat()}"
        storage.move_files(spark, s["location"], f"{aside}/{day}")  # left by a stopped attempt
        if storage.exists(spark, f"{staging}/{day}"):
            storage.move_files(spark, f"{staging}/{day}", s["location"])

    _each_day(steps, return_day)
    for s in steps:
        commit.point_partition(spark, table, s["dt"], s["location"])
    used = {r["location"] for r in catalog_partitions(spark, table).collect()}
    for s in steps:
        if s["new_location"] not in used:
            storage.rename(spark, s["new_location"], f"{aside}/dt={s['dt'].isoformat()}/{s['new_location'].rsplit('/', 1)[1]}")
    storage.remove_own(spark, staging)
    spark.catalog.refreshTable(table)
    return done


def roll_table_back(spark: SparkSession, table: str, journal_path: str) -> DataFrame:
    """Undo ``version_table`` by the journal it wrote (see ``apply_rollback``)."""
    fields = "table_name string, dt date, version_ms bigint, old_location string, new_location string"
    return apply_rollback(spark, table, spark.read.schema(fields).json(journal_path))


def plan_table_restores(spark: SparkSession, folder: str) -> DataFrame:
    """Days of active tables without a finished run, a catalog partition or data files."""
    tables = [read_table(spark, folder, name) for name in ("table_registry", "etl_runs", "table_partitions", "lake_files")]
    return restores.plan_table_restores(*tables)


def job_run_health(spark: SparkSession, folder: str) -> DataFrame:
    return ops.job_run_health(read_table(spark, folder, "etl_runs"))


def table_daily_growth(spark: SparkSession, folder: str) -> DataFrame:
    return ops.table_daily_growth(read_table(spark, folder, "etl_runs"))
