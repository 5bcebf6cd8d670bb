"""Schema drift checks on made-up specs and catalogs."""

from lakewright.operators import drift

SPEC_SCHEMA = ("ENV string, HIVE_TABLE_NAME string, TABLE_QUERY string, DESTINATION_TABLE_NAME string, INGESTION_TYPE string, "
               "IS_PARTITIONED boolean, ENABLED boolean, PRIORITY int, MISC string, FIELDS array<struct<HIVE_NAME:string, "
               "SOURCE_NAME:string, DESTINATION_NAME:string, DATA_TYPE:string, INGESTION_TYPE:string, COLUMN_ORDER:int, "
               "IS_NULL:boolean, MISC:string>>")
CAT_SCHEMA = "env string, dialect string, table_name string, field_name string, type string, length int, ordinal int"


def data(spark):
    # Made-up ingestion spec: a misspelled source name, a drifted type, an API name, an object without fields.
    fields = [
        ("name", "NAME", "name", "varchar(72)", "jdbc", 1, False, '{"API_NAME": null}'),
        ("amount", "AMOUNT", "amount", "bigint", "jdbc", 4, None, '{"API_NAME": "Amount__c"}'),
        ("stat", "STATSU", "stat", "varchar", "jdbc", 2, True, "not json"),
    ]
    specs = spark.createDataFrame(
        [("prod", "crm.acct", "select * from ACCT", "dwh.acct", "jdbc", True, True, 1, "{}", fields),
         ("prod", "crm.none", "SELECT * FROM NONE_T", "dwh.none", "jdbc", False, True, 2, "{}", [])],
        SPEC_SCHEMA,
    )
    cat = spark.createDataFrame(
        [("prod", "postgresql", "Acct", "name", "character varying", 18, 1),
         ("prod", "postgresql", "Acct", "amount", "double precision", None, 2),
         ("prod", "postgresql", "Acct", "status", "text", None, 3),
         ("prod", "postgresql", "Acct", "state", "jsonb", None, 4),
         ("prod", "postgresql", "Acct", "stats", "integer", None, 5)],
        CAT_SCHEMA,
    )
    return specs, cat


def test_expected_types(spark):
    _, cat = data(spark)
    got = {r.field_name: (r.expected, r.mapped) for r in drift.expected_warehouse_types(cat).collect()}
    assert got["name"] == ("varchar(72)", True) and got["amount"] == ("float", True)
    assert got["status"] == ("long varchar(65000)", True) and got["state"] == (None, False)


def test_inventories(spark):
    specs, _ = data(spark)
    inv = {r.table: r.fields for r in drift.spec_object_inventory(specs).collect()}
    assert inv == {"crm.acct": 3, "crm.none": 0}
    f = {r.hive_name: (r.enabled, r.api_name) for r in drift.spec_field_inventory(specs).collect()}
    assert f == {"name": (True, None), "amount": (True, "Amount__c"), "stat": (False, None)}


def test_missing_drift_suggestions_new_fields(spark):
    specs, cat = data(spark)
    missing = {(r.hive_name, r.checked, r.value) for r in drift.missing_source_fields(specs, cat).collect()}
    assert missing == {("stat", "source_name", "STATSU"), ("amount", "api_name", "Amount__c")}
    dr = {r.hive_name: (r.configured, r.expected) for r in drift.type_drift(specs, cat).collect()}
    assert dr == {"amount": ("bigint", "float")}
    sugg = [(r.rank, r.suggestion, r.distance) for r in drift.suggest_names(specs, cat).orderBy("rank").collect()]
    assert sugg == [(1, "stats", 1), (2, "status", 2), (3, "state", 2)]
    new = sorted((r.column_order, r.hive_name, r.data_type) for r in drift.plan_new_fields(specs, cat).collect())
    assert new == [(5, "status", "long varchar(65000)"), (6, "state", "unmapped"), (7, "stats", "bigint")]
    summary = {r.table: (r.catalog_found, r.missing, r.drifted, r.new_columns) for r in drift.schema_drift_summary(specs, cat).collect()}
    assert summary == {"crm.acct": (True, 2, 1, 3), "crm.none": (False, 0, 0, 0)}


def test_project_by_spec(spark):
    specs, _ = data(spark)
    fields = drift.spec_field_inventory(specs).where("table = 'crm.acct'")
    # Made-up source rows of the object.
    rows = spark.createDataFrame([("Acme", "12.5", "open")], "NAME string, AMOUNT string, STATSU string")
    out = drift.project_by_spec(rows, fields)
    assert out.columns == ["name", "stat", "amount"]
    assert tuple(out.first()) == ("Acme", None, 12)
