"""Time helpers: Sunday-based weeks, UTC epoch milliseconds, English week labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(MICROS_PER_DAY)).cast("int"))


def sunday_week(ts: Column) -> Column:
    """The Sunday on or before the UTC date of ``ts`` (``date_trunc('week')`` gives Monday)."""
    day = utc_date(ts)
    return F.date_sub(day, F.dayofweek(day) - F.lit(1))


def epoch_millis(ts: Column) -> Column:
    """UTC epoch milliseconds of a timestamp (``timestamp_ntz`` values are read as UTC)."""
    return F.unix_millis(ts.cast("timestamp"))


def midnight(day: Column) -> Column:
    """Midnight UTC of a date, as a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(day.cast("date")).cast("bigint") * F.lit(MICROS_PER_DAY))


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text such as ``2024-01-01T01:54:52.558Z`` as a timestamp; null if unparseable."""
    cleaned = F.regexp_replace(F.trim(text), r"Z$", "+00:00")
    return F.coalesce(
        F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
    )


def week_label_date(label: Column) -> Column:
    """Week labels such as ``May 12, 2019`` (English month abbreviations) as dates."""
    return F.try_to_date(F.trim(label), "MMM d, yyyy")


def instant(value) -> Column:
    """A time parameter as a timestamp Column: a Column is taken as is; a datetime, date or
    ISO text without a zone is read as UTC (not in the session time zone)."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
