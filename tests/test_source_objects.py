import datetime as dt

from lakewright.plans.objects import load_objects

FIELDS = "array<struct<HIVE_NAME string, SOURCE_NAME string, DATA_TYPE string, COLUMN_ORDER int, IS_NULL boolean>>"


def test_objects_are_loaded_and_accounted_for(spark, scratch):
    good = [("at", "At", "timestamp", 3, False), ("id", "ID", "bigint", 1, False), ("name", "Name", "varchar(10)", 2, False), ("off", "ID", "bigint", 4, True), ("flag", "Flag", "boolean", 5, False)]
    twice = [("same", "ID", "bigint", 1, False), ("SAME", "Name", "varchar", 2, False)]  # no table can hold both
    specs = spark.createDataFrame(
        [("prod", "users", "select * FROM App.Users", True, good), ("prod", "broken", "select 1 from app.users", True, twice),
         ("lab", "users", "select * from app.users", True, good[:2]), ("prod", "old", "select * from app.users", False, good)],
        f"ENV string, HIVE_TABLE_NAME string, TABLE_QUERY string, ENABLED boolean, FIELDS {FIELDS}",
    )
    rows = spark.createDataFrame(
        [(1, "prod", "app.users", [("id", " 7 "), ("name", " Ann "), ("AT", "2024-02-29"), ("flag", "TRUE ")]),
         (2, "prod", "APP.users", [("Id", "x7"), ("at", "2023-02-29T00:00:00.000Z"), ("flag", None)]),
         (3, "prod", "other", [("id", "1")])],
        "row_id long, env string, table_name string, cells array<struct<name string, value string>>",
    )
    counts = {(r.env, r.table, r.hive_name): (r.rows, r.filled, r.rejected) for r in load_objects(spark, specs, rows, scratch).collect()}
    assert counts == {
        ("prod", "users", "id"): (2, 1, 1), ("prod", "users", "name"): (2, 1, 0), ("prod", "users", "at"): (2, 1, 1),
        ("prod", "users", "off"): (2, 0, 0), ("prod", "users", "flag"): (2, 1, 0),
        ("prod", "broken", "same"): (0, 0, 0), ("prod", "broken", "SAME"): (0, 0, 0),
        ("lab", "users", "at"): (0, 0, 0), ("lab", "users", "id"): (0, 0, 0),
    }
    table = spark.read.parquet(f"{scratch}/prod/users/ts=*")
    assert table.columns == ["id", "name", "at", "off", "flag"]
    assert table.where("id = 7").first()[:] == (7, " Ann ", dt.datetime(2024, 2, 29), None, True)
    rejected = spark.read.parquet(f"{scratch}/_rejected/*/prod/users")
    assert sorted(map(tuple, rejected.collect())) == [(2, "at", "2023-02-29T00:00:00.000Z"), (2, "id", "x7")]
    log = {(r.env, r.table): (r.status, r.rows) for r in spark.read.json(f"{scratch}/_runs/*").collect()}
    assert log == {("prod", "users"): ("loaded", 2), ("prod", "broken"): ("failed", 0), ("lab", "users"): ("loaded", 0)}
