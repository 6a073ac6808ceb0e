"""Date arithmetic that is independent of the session time zone.

A *month number* counts months from year 0, so month ranges can be handled as integer ranges.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    datediff,
    greatest,
    last_day,
    lit,
    to_date,
    trunc,
)


def month_number_of(day: date) -> int:
    """Return the month number of a Python date."""
    return day.year * 12 + day.month - 1


def month_start_of(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(month_number_of(day) + month_offset, 12)
    return date(year, month + 1, 1)


def month_end_of(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month ``month_offset`` months after ``day``."""
    return month_start_of(day, month_offset + 1) - timedelta(days=1)


def month_number(day: Column | str) -> Column:
    """Return the month number of a date column."""
    return F.year(day) * 12 + F.month(day) - 1


def month_end(month_num: Column) -> Column:
    """Return the last day of the month for a month number."""
    return last_day(add_months(lit(date(2000, 1, 1)), month_num - 2000 * 12))


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def start_of_day(day: Column | str | date) -> Column:
    """Truncate a date or timestamp to midnight, as ``timestamp_ntz``."""
    return (lit(day) if isinstance(day, date) else to_date(day)).cast("timestamp_ntz")


def start_of_next_day(day: Column | str) -> Column:
    """Return the start of the day after ``day``, as ``timestamp_ntz``."""
    return date_add(day, 1).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(end, start).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two ``timestamp_ntz`` values."""
    return (end - start).cast("long")


def months_spanned(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months a period overlaps. Return 1 if it is reversed or either bound is null."""
    return greatest(month_number(end) - month_number(start) + 1, lit(1)).cast("long")
