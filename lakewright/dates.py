"""Day selections: a date range with explicit open or closed ends, or a list of days.

The jobs of the lake select days in four ways (both ends open, end open, start open, both
closed) or by an explicit list; one value type covers all of them so that every job states
its default explicitly.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CLOSED_VALUES = ("both", "left", "right", "neither")


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Days:
    """A selection of calendar days.

    Either ``days`` (an explicit list) or a range ``start``/``end`` whose ends are included
    according to ``closed``. A missing bound leaves that side unbounded.
    """

    start: _dt.date | None = None
    end: _dt.date | None = None
    closed: str = "both"
    days: tuple[_dt.date, ...] | None = None

    def __post_init__(self):
        if self.closed not in CLOSED_VALUES:
            raise ValueError(f"closed must be one of {CLOSED_VALUES}")
        if self.start is not None:
            object.__setattr__(self, "start", as_date(self.start))
        if self.end is not None:
            object.__setattr__(self, "end", as_date(self.end))
        if self.days is not None:
            object.__setattr__(self, "days", tuple(sorted({as_date(d) for d in self.days})))

    @classmethod
    def listed(cls, days) -> "Days":
        return cls(days=tuple(days))

    @classmethod
    def between(cls, start, end, closed: str = "both") -> "Days":
        return cls(start=start, end=end, closed=closed)

    @classmethod
    def all(cls) -> "Days":
        return cls()

    @property
    def first(self) -> _dt.date | None:
        if self.days is not None:
            return self.days[0] if self.days else None
        if self.start is None:
            return None
        return self.start if self.closed in ("both", "left") else self.start + _dt.timedelta(days=1)

    @property
    def last(self) -> _dt.date | None:
        if self.days is not None:
            return self.days[-1] if self.days else None
        if self.end is None:
            return None
        return self.end if self.closed in ("both", "right") else self.end - _dt.timedelta(days=1)

    def contains(self, day) -> bool:
        day = as_date(day)
        if self.days is not None:
            return day in self.days
        first, last = self.first, self.last
        return (first is None or day >= first) and (last is None or day <= last)

    def predicate(self, day: Column) -> Column:
        """A Column predicate on a date column; literal bounds so scans prune partitions."""
        if self.days is not None:
            if not self.days:
                return F.lit(False)
            return day.isin([F.lit(d) for d in self.days])
        cond = F.lit(True)
        if self.first is not None:
            cond = cond & (day >= F.lit(self.first))
        if self.last is not None:
            cond = cond & (day <= F.lit(self.last))
        return cond

    def calendar(self, spark: SparkSession, name: str = "dt") -> DataFrame:
        """One row per selected calendar day; ranges must be bounded."""
        if self.days is not None:
            return spark.createDataFrame([(d,) for d in self.days], f"{name} date")
        if self.first is None or self.last is None:
            raise ValueError("an unbounded range has no calendar")
        return spark.range(1).select(
            F.explode(F.sequence(F.lit(self.first), F.lit(self.last))).alias(name)
        ).where(F.lit(self.first) <= F.lit(self.last))

    def iter_days(self):
        """Python list of the selected days (partition names only, never rows)."""
        if self.days is not None:
            return list(self.days)
        if self.first is None or self.last is None:
            raise ValueError("an unbounded range cannot be listed")
        out, d = [], self.first
        while d <= self.last:
            out.append(d)
            d += _dt.timedelta(days=1)
        return out


def ymd_date(year: Column, month: Column, day: Column) -> Column:
    """date(year, month, day); null when a part is null or the date does not exist."""
    return F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")
