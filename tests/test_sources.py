"""JDBC type checks and paged endpoint draining (with a made-up endpoint)."""

import json

import pytest
from pyspark.sql import types as T

from lakewright.sources import jdbc
from lakewright.sources.paged import ServerError, read_paged


def test_jdbc_rejects_unsupported_types():
    ok = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DecimalType(30, 15)), T.StructField("c", T.TimestampType())])
    jdbc.validate_schema(ok)
    for bad in (T.ArrayType(T.StringType()), T.MapType(T.StringType(), T.StringType()), T.BinaryType(), T.DecimalType(10, 2)):
        with pytest.raises(jdbc.UnsupportedColumnType):
            jdbc.validate_schema(T.StructType([T.StructField("x", bad)]))


def test_read_paged_by_number_and_offset(spark):
    failures = {"n": 0}

    def by_number(req, page):
        # A made-up endpoint: three pages per request, one transient failure.
        if req["request_id"] == "r2" and page == 1 and failures["n"] < 2:
            failures["n"] += 1
            raise ServerError("503")
        return json.dumps({"number": page, "lastPage": page == 2, "rows": [req["request_id"], page]})

    reqs = spark.createDataFrame([("r1",), ("r2",)], "request_id string")
    got = sorted((r.request_id, r.page) for r in read_paged(reqs, by_number, backoff=0.0).collect())
    assert got == [(r, p) for r in ("r1", "r2") for p in range(3)]

    def by_offset(req, offset):
        return json.dumps(list(range(offset, min(offset + 10, 25))))

    got = sorted(r.page for r in read_paged(reqs, by_offset, paging="offset", page_size=10).where("request_id = 'r1'").collect())
    assert got == [0, 1, 2]
