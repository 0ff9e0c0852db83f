"""Date and time arithmetic for ``timestamp_ntz`` values.

Spark's ``date_trunc`` and ``timestampdiff`` convert these values through the session time zone,
which shifts them around DST transitions. The expressions here are independent of the time zone.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)

# Sentinel end bound for open-ended windows.
END_OF_TIME = datetime(9999, 12, 31, 23)

# Format of load window bounds, for example "2024:06:01 10".
BOUND_FORMAT = "%Y:%m:%d %H"


def timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def floor_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def day_of(time: str) -> Column:
    return F.col(time).cast("date")


def truncate_to_hour(time: str) -> Column:
    """Truncate the ``time`` column to the start of the hour."""
    return day_of(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` in seconds, as a decimal so that sums are exact and order-independent."""
    return (F.col(end) - F.col(start)).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole hours."""
    return (end - start).cast("interval hour").cast("bigint")


def mean_seconds(total_seconds: Column, count: Column) -> Column:
    """Return the mean duration from an exact total in seconds, or null if ``count`` is zero.

    The division uses whole microseconds so that equal means give identical doubles and tie in rankings.
    """
    return F.try_divide((total_seconds * 1_000_000).cast("double"), count) / 1e6


@dataclass(frozen=True)
class TimeWindow:
    """An hour-aligned, half-open interval ``[start, end)``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start != floor_to_hour(self.start) or self.end != floor_to_hour(
            self.end
        ):
            raise ValueError(f"a window is cut on whole hours, unlike {self}")
        if self.end < self.start:
            raise ValueError(f"the window {self} ends before it starts")

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"

    @classmethod
    def parse(cls, start: str | None, end: str | None) -> Self:
        """Parse two ``YYYY:MM:DD HH`` bounds, raising ``ValueError`` if either is missing or malformed."""
        if not start or not end:
            raise ValueError(
                "a window needs both a start and an end, as 'YYYY:MM:DD HH'"
            )
        return cls(
            datetime.strptime(start, BOUND_FORMAT), datetime.strptime(end, BOUND_FORMAT)
        )

    @classmethod
    def if_given(cls, start: str | None, end: str | None) -> Self | None:
        """Parse a window if both bounds are provided, otherwise return ``None``."""
        return cls.parse(start, end) if start and end else None

    @classmethod
    def covering(cls, first: datetime, last: datetime) -> Self:
        """Return the smallest window that contains both timestamps."""
        return cls(
            min(floor_to_hour(first), END_OF_TIME - HOUR),
            min(floor_to_hour(last), END_OF_TIME - HOUR) + HOUR,
        )

    @classmethod
    def since(cls, start: datetime) -> Self:
        """Return an open-ended window beginning at ``start``."""
        return cls(start, END_OF_TIME)

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return (self.end - HOUR).date()

    def contains(self, time: str) -> Column:
        at_or_after_start = F.col(time) >= timestamp_literal(self.start)
        if self.start < self.end == END_OF_TIME:
            return at_or_after_start
        return at_or_after_start & (F.col(time) < timestamp_literal(self.end))
