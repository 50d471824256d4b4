"""Helpers for ``yyyyMMdd`` integer dates, the partition key format of all tables."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_COLUMN = "stat_date"
DAYS_BACK = 7


def as_date(day: int) -> date:
    """Convert a ``yyyyMMdd`` integer to a date, raising ``ValueError`` if it is invalid."""
    try:
        return date.fromisoformat(f"{day:d}")
    except (TypeError, ValueError):
        raise ValueError(f"{day!r} is not a day of the form yyyyMMdd") from None


def as_day(value: date) -> int:
    """Convert a date to a ``yyyyMMdd`` integer."""
    return value.year * 10000 + value.month * 100 + value.day


def shift_day(day: int, offset: int) -> int:
    """Add ``offset`` calendar days to ``day``."""
    return as_day(as_date(day) + timedelta(offset))


@dataclass(frozen=True)
class DayRange:
    """Inclusive date range from ``first`` to ``last``; ``first=None`` means no lower bound."""

    first: int | None
    last: int

    def __post_init__(self):
        last_date = as_date(self.last)
        if self.first is not None and as_date(self.first) > last_date:
            raise ValueError(f"first day {self.first} lies after last day {self.last}")

    def days(self) -> list[int]:
        """Return every day in the range. Requires ``first`` to be set."""
        num_days = (as_date(self.last) - as_date(self.first)).days + 1
        return [shift_day(self.first, offset) for offset in range(num_days)]

    def holds(self, day: Column) -> Column:
        """Build a range predicate on the untransformed column to allow partition pruning."""
        return (
            day <= self.last
            if self.first is None
            else day.between(self.first, self.last)
        )


def rolling_range(run_day: int, days_back: int = DAYS_BACK) -> DayRange:
    """Return the training window: the day before ``run_day`` plus ``days_back`` earlier days."""
    return DayRange(shift_day(run_day, -1 - days_back), shift_day(run_day, -1))


def day_to_date(day: Column) -> Column:
    """Convert a ``yyyyMMdd`` column to a date column, with null for invalid dates."""
    date_parts = [
        part.cast("int") for part in (day / 10000, day % 10000 / 100, day % 100)
    ]
    timestamp = F.try_make_timestamp_ntz(*date_parts, F.lit(0), F.lit(0), F.lit(0))
    return F.when(day.between(10000101, 99991231), timestamp.cast("date"))


def date_to_day(value: Column) -> Column:
    """Convert a date column to a ``yyyyMMdd`` integer column."""
    return (F.year(value) * 10000 + F.month(value) * 100 + F.dayofmonth(value)).cast(
        "long"
    )
