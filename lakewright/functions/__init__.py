"""Column-level helpers shared by the operators; all are built-in JVM expressions."""

from lakewright.functions.casts import cast_failed, lenient_cast
from lakewright.functions.text import csv_field, csv_line, matches_any_wildcard, wildcard_regex
from lakewright.functions.timefns import epoch_millis, midnight, parse_iso_utc, sunday_week, week_label_date

__all__ = [
    "cast_failed",
    "lenient_cast",
    "csv_field",
    "csv_line",
    "matches_any_wildcard",
    "wildcard_regex",
    "epoch_millis",
    "midnight",
    "parse_iso_utc",
    "sunday_week",
    "week_label_date",
]
