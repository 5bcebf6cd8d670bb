"""Lenient casts against a plain-Python statement of the rule."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakewright.functions.casts import lenient_cast

INT_RE = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
DBL_RE = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
LIMITS = {"bigint": 2**63, "int": 2**31}


def expected(text, target):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\x0c\r")
    if target == "double":
        low = t.lower()
        if re.fullmatch(r"[+-]?(nan|infinity)", low):
            return math.nan if low.endswith("nan") else (-math.inf if low.startswith("-") else math.inf)
        if DBL_RE.match(t):
            v = float(t)
            return v if math.isfinite(v) else None
        return None
    if not INT_RE.match(t):
        return None
    whole = int(t.split(".")[0])
    lim = LIMITS[target]
    return whole if -lim <= whole < lim else None


# Made-up legacy values, including the malformed kinds found in old logs.
ODD = ["12.7", " 17 ", "-0", "+5", "0x1F", "1e3", "1,25", "", ".5", "5.", "1.e5", "x", "NULL", "NaN", "-nan",
       "Infinity", "-INFINITY", "inf", "1e400", "99999999999999999999", "2147483648", "-2147483648", "-12.9",
       "3.5e-2", "007", "1 2", "\t5", None]


def _check(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v", *[lenient_cast(F.col("v"), t).alias(t) for t in ("bigint", "int", "double")]
    ).collect()
    for r in rows:
        for t in ("bigint", "int", "double"):
            got, want = r[t], expected(r["v"], t)
            if isinstance(want, float) and math.isnan(want):
                assert got is not None and math.isnan(got), (r["v"], t, got)
            else:
                assert got == want, (r["v"], t, got, want)


def test_odd_values(spark):
    _check(spark, ODD)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eE ,xnaNIfity", max_size=8), min_size=20, max_size=60))
def test_random_texts(spark, values):
    _check(spark, values)
