"""Compare a Spark query with the SQL statement of its result, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from collections import Counter

TABLES = [
    "call_log_legacy", "account_licenses", "web_hits", "report_pages", "audit_events", "etl_runs",
    "export_chunks", "lake_files", "table_partitions", "table_registry", "ingestion_specs", "source_catalog", "source_rows",
]


def duckdb_rows(sql: str, sf_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def diff(spark_df, sql: str, sf_dir: str, limit: int = 5):
    """(ok, message): equal as multisets of rows, with column names compared too."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, sf_dir)
    d_rows = [tuple(norm(x) for x in r) for r in d_rows]
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: spark {s_cols} vs sql {d_cols}"
    a, b = Counter(s_rows), Counter(d_rows)
    if a == b:
        return True, f"{len(s_rows)} rows equal"
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return False, f"spark {len(s_rows)} rows, sql {len(d_rows)} rows; only spark: {only_s}; only sql: {only_d}"
