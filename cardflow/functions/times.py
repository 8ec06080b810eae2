"""Date and time helpers. Timestamps are timezone-naive, and results do not depend on the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp format used in files and messages.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first_day: date
    last_day: date

    @property
    def days(self) -> list[date]:
        day_count = (self.last_day - self.first_day).days + 1
        return [self.first_day + timedelta(days=offset) for offset in range(day_count)]

    @property
    def month_starts(self) -> list[date]:
        return sorted({day.replace(day=1) for day in self.days})

    def contains(self, day: Column) -> Column:
        return day.between(self.first_day, self.last_day)


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, ignoring daylight saving time."""
    return F.expr(f"CAST(`{timestamp_col}` - {_EPOCH} AS bigint)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. This is the inverse of ``epoch_seconds``."""
    return F.expr(_EPOCH) + seconds.cast("interval second")


def day_of(timestamp_col: str) -> Column:
    """Return the date part of a timestamp."""
    return F.col(timestamp_col).cast("date")


def month_start(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp_col), "month")


def format_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp as ``TIME_FORMAT``. Avoids ``date_format``, which shifts values in a DST gap."""
    return F.substring(F.col(timestamp_col).cast("string"), 1, len(TIME_FORMAT))
