"""Column-shaping operators used by migrations and rewrites.

Each function returns one projection over its input, so stacked calls collapse into a
single ``Project`` and the scan reads only the columns that survive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewright.dates import ymd_date
from lakewright.functions.casts import cast_failed, lenient_cast, to_type
from lakewright.functions.timefns import midnight

# Target types of the call log's numeric text columns (legacy table ``clog``).
CALL_LOG_CASTS: dict[str, str] = {
    **dict.fromkeys(
        [
            "sessionid", "userid", "mailboxid", "instanceid", "serverid", "lineno", "limitid",
            "providerid", "id_location", "messageid", "recordingid", "callresult", "answerno",
            "agentid", "recipientid", "retryno", "destinationid", "representedby", "bizlocationid",
        ],
        "bigint",
    ),
    **dict.fromkeys(["calltype", "callertype", "actioncode", "rejectreason", "hidden", "dialingplan"], "int"),
    **dict.fromkeys(
        ["meteredtime", "callcost", "callrate", "extracost", "pricepercall", "startrate", "accesscharge"],
        "double",
    ),
}

# Target types of the other legacy log tables migrated the same way.
LEGACY_LOG_CASTS: dict[str, dict[str, str]] = {
    "abentrylog": {
        **dict.fromkeys(["abentryid", "fmcounter", "mailboxid", "agentinstance"], "bigint"),
        **dict.fromkeys(["entrytype", "objecttype", "actiontype"], "int"),
    },
    "mobilelog": dict.fromkeys(["userid", "mailboxid"], "bigint"),
    "clog": CALL_LOG_CASTS,
    "emaillog": {
        **dict.fromkeys(
            ["templateid", "userid", "mailboxid", "brandid", "servicelevel", "planid", "testerflag"], "bigint"
        ),
        **dict.fromkeys(["srvtypeid", "privilegeid"], "int"),
    },
    "eventslog": {
        **dict.fromkeys(["sessionid", "duration", "countcode", "mailboxid"], "bigint"),
        "actioncode": "int",
    },
    "packagesstatus": {
        **dict.fromkeys(["packageid", "userid", "externid", "limitid"], "bigint"),
        **dict.fromkeys(["blockno", "recordtype", "islimit"], "int"),
        **dict.fromkeys(["amountchange", "allamount"], "double"),
    },
    "sessionlog": dict.fromkeys(["sessionid", "ipaddress", "mailboxid", "userid", "serverid", "adminid"], "bigint"),
    "sipagent": dict.fromkeys(
        ["userid", "mailboxid", "instanceid", "version", "edition", "skintype", "skinschema"], "bigint"
    ),
}

# Legacy tables written under another name after migration.
LEGACY_TARGET_NAMES = {"sipagent": "sipagentlog"}

# Columns of legacy logs that migration removes besides the year/month/day keys.
LEGACY_DROPPED = ("originalschemas",)


def _resolve(df: DataFrame, name: str) -> str:
    lowered = {c.lower(): c for c in df.columns}
    return lowered.get(name.lower(), name)


def cast_columns(df: DataFrame, casts: Mapping[str, str] | None = None, on_error: str = "null") -> DataFrame:
    """Retype named text columns to bigint, int or double in place, keeping column order.

    ``on_error="null"`` turns unreadable values into null; ``on_error="fail"`` makes the
    job fail on the first present value that cannot be cast, so nothing gets written.
    """
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'")
    casts = {_resolve(df, k): to_type(v) for k, v in (casts or CALL_LOG_CASTS).items()}
    exprs = []
    for name in df.columns:
        if name not in casts:
            exprs.append(F.col(name))
            continue
        src = F.col(name)
        value = lenient_cast(src, casts[name])
        if on_error == "fail":
            value = F.when(
                cast_failed(src, casts[name]),
                F.raise_error(F.concat(F.lit(f"cannot cast {name} value: "), src.cast("string"))).cast(casts[name]),
            ).otherwise(value)
        exprs.append(value.alias(name))
    return df.select(*exprs)


def add_change_envelope(df: DataFrame, day: str = "dt") -> DataFrame:
    """Mark rows as inserts: ``operation='I'`` and both ingestion times at midnight UTC of the day."""
    stamp = midnight(F.col(day))
    return df.withColumns(
        {"operation": F.lit("I"), "ts_inserted_to_kafka": stamp, "ts_read_from_kafka": stamp}
    )


def ymd_to_dt(df: DataFrame, year: str = "year", month: str = "month", day: str = "day", name: str = "dt") -> DataFrame:
    """Replace year, month and day by one date column (null for impossible dates)."""
    return df.withColumn(name, ymd_date(F.col(year), F.col(month), F.col(day))).drop(year, month, day)


def drop_columns(df: DataFrame, names: Sequence[str] = LEGACY_DROPPED) -> DataFrame:
    """Remove columns by name (resolved case-insensitively); absent names are ignored."""
    present = {c.lower() for c in df.columns}
    return df.drop(*[_resolve(df, n) for n in names if n.lower() in present])


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is not null; empty strings and NaN stay (unlike ``dropna``)."""
    return df.where(F.col(column).isNotNull())


class SchemaMismatch(ValueError):
    """A target column is missing from the input and may not be added as nulls."""


def conform_to_schema(df: DataFrame, target: T.StructType, add: Sequence[str] = ()) -> DataFrame:
    """Exactly the target columns in target order.

    Present columns are taken unchanged (no cast); columns listed in ``add`` that are
    missing become typed nulls; extra input columns are dropped; any other missing target
    column raises ``SchemaMismatch`` before anything runs.
    """
    have = {c.lower(): c for c in df.columns}
    allowed = {a.lower() for a in add}
    missing = [f.name for f in target.fields if f.name.lower() not in have and f.name.lower() not in allowed]
    if missing:
        raise SchemaMismatch(f"input lacks target columns {missing} that may not be added")
    exprs: list[Column] = []
    for field in target.fields:
        if field.name.lower() in have:
            exprs.append(F.col(have[field.name.lower()]).alias(field.name))
        else:
            exprs.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*exprs)


def stamp_snapshot(df: DataFrame, day, stamp: str = "snapshot_dt", key: str = "dt_key") -> DataFrame:
    """Append the snapshot day as a timestamp and its ``yyyymmdd`` integer key."""
    d = F.lit(day).cast("date")
    return df.withColumns(
        {
            stamp: midnight(d),
            key: (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"),
        }
    )


def select_spec(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Only the spec's columns, in spec order; a column the input lacks is an error."""
    have = {c.lower(): c for c in df.columns}
    missing = [f for f in fields if f.lower() not in have]
    if missing:
        raise SchemaMismatch(f"table lacks spec columns {missing}")
    return df.select(*[F.col(have[f.lower()]).alias(f) for f in fields])
