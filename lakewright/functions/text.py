"""Text helpers: CSV lines with RFC 4180 quoting, wildcard user patterns, path parts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_field(value: Column) -> Column:
    """One CSV field: quoted (with doubled quotes) when it holds a comma, quote or line break.

    Booleans print as ``true``/``false`` and nulls as the empty field.
    """
    text = F.coalesce(value.cast("string"), F.lit(""))
    needs_quotes = text.rlike("[,\"\r\n]")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def csv_line(*values: Column) -> Column:
    """Join fields into one CSV line (no line end)."""
    return F.concat_ws(",", *[csv_field(v) for v in values])


def wildcard_regex(pattern: str) -> str:
    """A whole-string regex for a user pattern in which ``*`` matches any run of characters."""
    return "^" + ".*".join(re.escape(part) for part in pattern.split("*")) + "$"


def matches_any_wildcard(value: Column, patterns) -> Column:
    """True when ``value`` matches one of the ``*`` patterns (case-sensitive, whole name)."""
    patterns = [p for p in (patterns or []) if p is not None]
    if not patterns:
        return F.lit(False)
    regex = "|".join(f"(?:{wildcard_regex(p)})" for p in patterns)
    return F.coalesce(value.rlike(regex), F.lit(False))


def last_segment_after(value: Column, sep: str) -> Column:
    """Everything after the last ``sep`` (the whole value when there is none)."""
    return F.substring_index(value, sep, -1)
