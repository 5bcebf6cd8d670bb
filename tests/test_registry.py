"""Registry, run log and versioning, including a versioning and rollback round trip."""

import datetime as dt

from pyspark.sql import functions as F

from lakewright import storage
from lakewright.operators import registry
from lakewright.plans import commit, versioning

D = dt.date
REG = "hive_table_name string, config_version int, is_partitioned boolean, enabled boolean, priority int"
RUNS = ("etl_log_id bigint, job_type string, start_date date, data_path string, jobid string, status string, "
        "job_start_time timestamp, job_end_time timestamp, message string, counts bigint")


def test_latest_enabled_versions_and_active(spark):
    reg = spark.createDataFrame(
        [("a.t1", 1, True, True, 5), ("a.t1", 2, True, False, 1),  # latest disabled hides t1
         ("a.t2", 3, True, True, -4), ("a.t2", 3, False, True, 2),  # tied top versions both stay
         ("a.t3", 1, True, True, -1)],
        REG,
    )
    got = [(r.hive_table_name, r.priority) for r in registry.latest_enabled_versions(reg).collect()]
    assert got == [("a.t3", -1), ("a.t2", 2), ("a.t2", -4)]
    derived = spark.createDataFrame([("d.x", 1, False, True, 0)], REG)
    act = [(r.source, r.hive_table_name, r.is_partitioned) for r in registry.active_tables(reg, derived).collect()]
    assert act[-1] == ("derived", "d.x", True) and len(act) == 4


def test_runs_and_versions(spark):
    t = dt.datetime(2024, 1, 3, 5, 0)
    runs = spark.createDataFrame(
        [(1, "DB.T", D(2024, 1, 2), "p", "j", "FINISHED", t, t, None, 1),
         (2, "db.t_api", D(2024, 1, 2), "p", "j", "FINISHED", t + dt.timedelta(hours=1), t, None, 1),
         (3, "DB.T", D(2024, 1, 1), "p", "j", "FAILED", t, t, None, None)],
        RUNS,
    )
    strict = {(r.job, r.start_date): r.runs for r in registry.latest_successful_runs(runs).collect()}
    assert strict == {("DB.T", D(2024, 1, 2)): 1, ("db.t_api", D(2024, 1, 2)): 1}
    loose = registry.latest_successful_runs(runs, loose=True).collect()
    assert [(r.job, r.runs) for r in loose] == [("DB.T", 2)]
    parts = spark.createDataFrame(
        [("db.t", "dt=2024-01-01", "/l/db/t/dt=2024-01-01"), ("db.t", "dt=2024-01-02", "/l/db/t/dt=2024-01-02")],
        "table_name string, partition_spec string, location string",
    )
    v = {r.dt: r.version_ms for r in registry.resolve_partition_versions(parts, runs).collect()}
    assert v[D(2024, 1, 1)] == 1704067200000
    assert v[D(2024, 1, 2)] == int((t + dt.timedelta(hours=1)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_versioning_round_trip_on_catalog_table(spark, scratch):
    root = scratch + "/tbl"
    rows = [(i, D(2024, 1, 1 + i % 3)) for i in range(30)]
    spark.createDataFrame(rows, "id int, dt date").write.partitionBy("dt").parquet(root)
    spark.sql(f"CREATE TABLE ver_t (id int, dt date) USING parquet PARTITIONED BY (dt) LOCATION '{root}'")
    spark.catalog.recoverPartitions("ver_t")
    before = sorted(map(tuple, spark.table("ver_t").collect()))
    listing = versioning.catalog_partitions(spark, "ver_t")
    reg = spark.createDataFrame([("ver_t", 1, True, True, 0)], REG)
    runs = spark.createDataFrame([], RUNS)
    journal = registry.versioning_journal(reg, listing, runs)
    steps = versioning.apply_versioning(spark, "ver_t", journal, scratch + "/journal.json")
    assert len(steps) == 3 and all("/ts=" in s["new_location"] for s in steps)
    assert sorted(map(tuple, spark.table("ver_t").collect())) == before
    locs = {r.location for r in versioning.catalog_partitions(spark, "ver_t").collect()}
    assert all("/ts=" in loc for loc in locs)
    plan = versioning.apply_rollback(spark, "ver_t", spark.createDataFrame(steps, journal.schema))
    assert {r.status for r in plan.collect()} == {"restored"}
    assert sorted(map(tuple, spark.table("ver_t").collect())) == before
    locs = {r.location for r in versioning.catalog_partitions(spark, "ver_t").collect()}
    assert not any("/ts=" in loc for loc in locs)


def test_rollback_skips_a_day_loaded_again(spark, scratch):
    root, table = scratch + "/tbl", "rolled_back"
    rows = [(i, D(2024, 1, 1 + i % 2)) for i in range(10)]
    spark.createDataFrame(rows, "id int, dt date").write.partitionBy("dt").parquet(root)
    storage.mkdirs(spark, root + "/dt=2024-01-03")
    days = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)]
    commit.register_partitions(spark, table, root, days, spark.createDataFrame([], "id int").schema)
    t = dt.datetime(2024, 1, 3, 5, 0, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([(1, "DB.T_API", days[1], "p", "j", "FINISHED", t, t, None, 1)], RUNS)
    steps = versioning.version_table(spark, table, runs, scratch + "/journal", "db.t")
    assert [s["version_ms"] for s in steps] == [1704067200000, int(t.timestamp() * 1000), 1704240000000]
    assert {(r.id, r.dt, r.version_ms) for r in versioning.read_with_versions(spark, table).collect()} == {(i, d, steps[d.day - 1]["version_ms"]) for i, d in rows}
    assert versioning.version_table(spark, table, runs, scratch + "/again", "db.t") == []

    again = root + "/dt=2024-01-02/ts=1"
    spark.createDataFrame([(99,)], "id int").write.parquet(again)
    commit.point_partition(spark, table, days[1], again)
    found = {r.dt: r.status for r in versioning.roll_table_back(spark, table, scratch + "/journal").collect()}
    assert found == {days[0]: "restored", days[1]: "skipped", days[2]: "restored"}
    spark.catalog.refreshTable(table)
    assert sorted(map(tuple, spark.table(table).collect())) == [(i, days[0]) for i in range(0, 10, 2)] + [(99, days[1])]
    locations = [r.location.rsplit("/tbl/", 1)[1] for r in versioning.catalog_partitions(spark, table).orderBy("partition_spec").collect()]
    assert locations == ["dt=2024-01-01", "dt=2024-01-02/ts=1", "dt=2024-01-03"]
    assert storage.list_children(spark, root + "/dt=2024-01-01") == []
    assert {r.status for r in versioning.roll_table_back(spark, table, scratch + "/journal").collect()} == {"skipped"}


def test_run_health_and_daily_growth(spark):
    t = dt.datetime(2024, 1, 2, 6, 0)
    # Made-up run log: a failure, a retry that finished, an _API alias, a day that wrote little.
    rows = [
        (1, "DB.T", D(2024, 1, 1), "p", "j", "FAILED", t, t, "boom\nstack", None),
        (2, "DB.T", D(2024, 1, 1), "p", "j", "FINISHED", t + dt.timedelta(hours=2), t, None, 100),
        (3, "db.t_api", D(2024, 1, 2), "p", "j", "FINISHED", t + dt.timedelta(days=1), t, None, 120),
        (4, "DB.T", D(2024, 1, 3), "p", "j", "FINISHED", t + dt.timedelta(days=2), t, None, 40),
    ]
    runs = spark.createDataFrame(rows, RUNS)
    health = {r.start_date: r for r in registry.job_run_health(runs).collect()}
    d1 = health[D(2024, 1, 1)]
    assert (d1.job, d1.runs, d1.finished, d1.failed, d1.last_failure) == ("DB.T", 2, 1, 1, "boom")
    assert abs(d1.hours_to_finish - 8.0) < 1e-9
    growth = {r.start_date: (r.rows, r.prev_week_avg, r.low) for r in registry.table_daily_growth(runs).collect()}
    assert growth == {D(2024, 1, 1): (100, None, False), D(2024, 1, 2): (120, 100.0, False), D(2024, 1, 3): (40, 110.0, True)}
