"""Calendar arithmetic.

The reporting calendar runs from 18 months before the reporting date to 30
days after it.  Every calendar attribute is a pure function of the date, so
reports derive them with column expressions instead of joining a calendar
table; the calendar table itself is still built for the star schema.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS_BACK = 18
DAYS_AHEAD = 30

# Weekday names in display order, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def as_date(value: str | dt.date | None, default: str) -> dt.date:
    if value is None:
        value = default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift by whole months, clamping to the last day of a shorter month."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def calendar_bounds(as_of: dt.date, months_back: int = MONTHS_BACK,
                    days_ahead: int = DAYS_AHEAD) -> tuple[dt.date, dt.date]:
    """First and last day of the reporting calendar, both included."""
    return add_months(as_of, -months_back), as_of + dt.timedelta(days=days_ahead)


def in_range(col: Column | str, bounds: tuple[dt.date, dt.date]) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(bounds[0]), F.lit(bounds[1]))


def date_key(col: Column | str) -> Column:
    """``yyyyMMdd`` as an integer."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMMM")


def day_name(col: Column | str) -> Column:
    """Full English weekday name."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "EEEE")


def day_position(col: Column | str) -> Column:
    """1 for Monday up to 7 for Sunday."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.weekday(c) + 1).cast("int")


def week_number(col: Column | str) -> Column:
    """Week of the year, 1 to 54: week 1 holds 1 January and weeks start on Sunday."""
    c = F.col(col) if isinstance(col, str) else col
    jan1_weekday = F.dayofweek(F.trunc(c, "year"))  # Sunday = 1 .. Saturday = 7
    return (F.floor((F.dayofyear(c) + jan1_weekday - 2) / 7) + 1).cast("int")


def age_years(dob: Column | str, on: Column | str) -> Column:
    """Completed years from ``dob`` to ``on``.

    A year counts once the month and day of birth are reached; a 29 February
    birthday is reached on 1 March in other years."""
    b = F.col(dob) if isinstance(dob, str) else dob
    d = F.col(on) if isinstance(on, str) else on
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")
