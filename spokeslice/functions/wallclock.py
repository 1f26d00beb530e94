"""Calendar arithmetic on wall-clock (``timestamp_ntz``) values.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight saving gap. These expressions are independent of the session time zone.
"""

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, hour, lit, make_dt_interval, trunc

from spokeslice.functions.columns import ColumnOrName, as_column

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


@dataclass(frozen=True)
class Period:
    """A reporting period of whole months, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    months: int = 12

    def __post_init__(self) -> None:
        if self.months < 1:
            raise ValueError(f"a period needs at least one month, not {self.months}")

    @property
    def end(self) -> date:
        year, month = divmod(
            self.start.year * 12 + self.start.month - 1 + self.months, 12
        )
        return date(
            year,
            month + 1,
            min(self.start.day, calendar.monthrange(year, month + 1)[1]),
        )

    def contains(self, timestamp: ColumnOrName) -> Column:
        """Check whether a timestamp is in the period. Compares the raw column to allow predicate pushdown."""
        timestamp = as_column(timestamp)
        return (timestamp >= midnight(self.start)) & (timestamp < midnight(self.end))


def midnight(day: date | ColumnOrName) -> Column:
    return (lit(day.isoformat()) if isinstance(day, date) else date_of(day)).cast(
        "timestamp_ntz"
    )


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(date_of(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(date_of(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a month index in which consecutive months differ by one, including across year boundaries."""
    day = date_of(timestamp)
    return F.year(day) * 12 + F.month(day)


def hour_start(timestamp: ColumnOrName) -> Column:
    return midnight(timestamp) + make_dt_interval(lit(0), hour(timestamp))


def interval(days: int = 0, hours: int = 0, minutes: int = 0) -> Column:
    return make_dt_interval(lit(days), lit(hours), lit(minutes))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference in seconds, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def iso_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_of(timestamp)) + 1


def is_weekend(timestamp: ColumnOrName) -> Column:
    return iso_weekday(timestamp) >= 6


def weekday_name(weekday: ColumnOrName) -> Column:
    """Return the full English name for an ISO weekday number."""
    return get(lit(list(WEEKDAY_NAMES)), as_column(weekday) - 1)


def month_name(month: ColumnOrName) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return get(lit(list(MONTH_NAMES)), as_column(month) - 1)
