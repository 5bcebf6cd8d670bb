"""Audit events: flattening, filtering, paging up to first use, usage summary."""

import datetime as dt

from pyspark.sql import functions as F

SCHEMA = ("timestamp string, service string, username string, ipAddress string, command string, resource string, "
          "operationText string, allowed boolean, serviceValues struct<operation_text:string, database_name:string, "
          "query_id:string, object_type:string, session_id:string, privilege:string, table_name:string, status:string>")


def events(spark, uses_at=(), table="hive:ops:clog", n=250):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        t = (base + dt.timedelta(minutes=n - i)).strftime("%Y-%m-%dT%H:%M:%S.000Z")  # i = 0 is the newest
        cmd = "QUERY" if i in uses_at else "DESCRIBE_TABLE"
        sv = None if i % 7 == 0 else ("x", "ops", "q", None, "s", "SELECT", "clog", "")
        rows.append((t, "hive", f"u{i % 3}", None, cmd, table, None, None if i % 5 == 0 else True, sv))
    return spark.createDataFrame(rows, SCHEMA)


def test_csv_line_quoting(spark):
    from lakewright.functions.text import csv_line

    # Made-up values holding a comma, a quote and a line break.
    df = spark.createDataFrame([("a,b", 'say "hi"', "x\ny", True)], "a string, b string, c string, d boolean")
    assert df.select(csv_line(*[F.col(c) for c in df.columns])).first()[0] == '"a,b","say ""hi""","x\ny",true'
