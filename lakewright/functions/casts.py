"""Lenient numeric casts of legacy text columns.

Legacy logs store numbers as text. Migration keeps what reads as a number and turns
everything else into null instead of failing a whole day:

- integer targets: after trimming white space, an optional sign, digits and an optional fraction;
  the fraction is truncated toward zero; out-of-range values are null;
- double targets: the same plus an exponent, and ``NaN`` / ``Infinity`` in any case;
  a finite text that overflows to infinity is null.

Anything else (empty, letters, hex, thousands separators, ``NULL``) is null. All of it is
built from JVM expressions so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\x0b\x0c\r"
INTEGER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DOUBLE_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
SPECIAL_DOUBLE_TEXT = r"^[+-]?(nan|infinity)\z"

TYPE_NAMES = {
    "bigint": T.LongType(),
    "long": T.LongType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "double": T.DoubleType(),
}


def to_type(name_or_type) -> T.DataType:
    if isinstance(name_or_type, T.DataType):
        return name_or_type
    try:
        return TYPE_NAMES[str(name_or_type).lower()]
    except KeyError as exc:
        raise ValueError(f"unsupported cast target {name_or_type!r}") from exc


def lenient_integer(text: Column, target: T.DataType) -> Column:
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    # After the shape check the whole part is everything before the '.', if any.
    return F.when(trimmed.rlike(INTEGER_TEXT), F.substring_index(trimmed, ".", 1).try_cast(target))


def lenient_double(text: Column) -> Column:
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    number = trimmed.try_cast(T.DoubleType())
    low = F.lower(trimmed)
    special = F.when(
        low.rlike(SPECIAL_DOUBLE_TEXT),
        F.when(low.endswith("nan"), F.lit(float("nan")))
        .when(low.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf"))),
    )
    finite = ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    # Parse first; the shape checks then only confirm, and the special-value check runs
    # only for the few values that did not parse to a finite number.
    return (
        F.when(number.isNull(), special)
        .when(finite, F.when(trimmed.rlike(DOUBLE_TEXT), number))
        .otherwise(special)
    )


def lenient_cast(text: Column, target) -> Column:
    """Cast legacy text to bigint, int or double under the migration rules."""
    target = to_type(target)
    if isinstance(target, T.DoubleType):
        return lenient_double(text.cast("string"))
    return lenient_integer(text.cast("string"), target)


def cast_failed(text: Column, target) -> Column:
    """True where a value is present but the lenient cast gives null."""
    return text.isNotNull() & lenient_cast(text, target).isNull()
