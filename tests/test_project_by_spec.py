from lakewright.operators.drift import project_rows_by_spec
from lakewright.plans.drift import project_by_spec

FIELDS = "array<struct<HIVE_NAME:string,SOURCE_NAME:string,DESTINATION_NAME:string,DATA_TYPE:string,INGESTION_TYPE:string,COLUMN_ORDER:int,IS_NULL:boolean,MISC:string>>"


def field(name, source, kind, order, removed=False):
    return (name, source, name, kind, "full", order, removed, None)


def test_fields_are_renamed_cast_and_ordered(spark):
    fields = [field("b", "Amount__c", "int", 2), field("a", "Name", "varchar(20)", 1), field("c", "Gone", "date", 3, removed=True), field("d", "Day", "date", 4)]
    specs = spark.createDataFrame(
        [("prod", "crm.t", "select * from Accounts", fields), ("prod", "crm.empty", "select * from Accounts", None)],
        f"ENV string, HIVE_TABLE_NAME string, TABLE_QUERY string, FIELDS {FIELDS}",
    )
    rows = spark.createDataFrame(
        [
            (1, "prod", "ACCOUNTS", [("name", " Ä "), ("amount__c", "12.7"), ("Gone", "2024-01-01"), ("Day", "2024-13-45")]),
            (2, "prod", "accounts", [("AMOUNT__C", "x"), ("day", "2024-01-02")]),
            (3, "prod", "other", []),
            (4, "lab", "accounts", []),
        ],
        "row_id long, env string, table_name string, cells array<struct<name:string,value:string>>",
    )
    found = {r.row_id: [(f.name, f.value) for f in r.fields] for r in project_rows_by_spec(rows, specs).collect()}
    assert found == {
        1: [("a", " Ä "), ("b", "12"), ("c", None), ("d", None)],
        2: [("a", None), ("b", None), ("c", None), ("d", "2024-01-02")],
    }


def test_rows_of_the_test_tables(spark, data_dir):
    result = project_by_spec(spark, f"{data_dir}/sf0.001")
    assert result.count() > 0 and all(r.fields for r in result.collect())
