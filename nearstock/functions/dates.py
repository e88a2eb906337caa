"""Conversions for the source systems' three date encodings, and helpers for Sunday-to-Saturday weeks.

Decoders return null for invalid dates. The Python encoders convert a job's date bounds to the stored
column's encoding, so filters compare against the raw column and can be pushed down to the scan.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    dayofyear,
    last_day,
    lit,
    make_date,
    next_day,
    regexp_extract,
    try_to_date,
    when,
)

from nearstock.functions.columns import ColumnOrName, as_column

# Epoch for spreadsheet serial dates.
SERIAL_ORIGIN = date(1899, 12, 30)

LEADING_DAY_MONTH_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"


def to_serial_day(day: date) -> int:
    """Convert a Python date to a spreadsheet serial date."""
    return (day - SERIAL_ORIGIN).days


def key_of(day: date) -> int:
    """Convert a Python date to a ``yyyyMMdd`` integer key."""
    return day.year * 10000 + day.month * 100 + day.day


def weekly_dates(anchor: date, weeks: int) -> list[date]:
    """Return ``weeks`` dates at weekly intervals, counting back from and including ``anchor``."""
    return [anchor - timedelta(weeks=offset) for offset in range(weeks)]


def is_date_serial(serial: ColumnOrName) -> Column:
    """Check whether a spreadsheet serial date is between 1899-12-31 and 9999-12-31."""
    return as_column(serial).between(1, to_serial_day(date.max))


def date_from_serial(serial: ColumnOrName) -> Column:
    """Decode a spreadsheet serial date."""
    serial = as_column(serial)
    return when(
        is_date_serial(serial), date_add(lit(SERIAL_ORIGIN), serial.cast("int"))
    )


def date_to_serial(day: ColumnOrName) -> Column:
    """Encode a date as a spreadsheet serial date."""
    return datediff(day, lit(SERIAL_ORIGIN))


def date_from_key(key: ColumnOrName) -> Column:
    """Decode an eight-digit ``yyyyMMdd`` integer. Uses arithmetic because string parsing is much slower."""
    key = as_column(key)
    year = (key / 10000).cast("int")
    month = (key % 10000 / 100).cast("int")
    day = (key % 100).cast("int")
    in_month = (day <= 28) | (
        day <= dayofmonth(last_day(make_date(year, month, lit(1))))
    )
    in_range = key.between(10000101, 99991231) & month.between(1, 12) & (day >= 1)
    return when(in_range, when(in_month, make_date(year, month, day)))


def date_to_key(day: ColumnOrName) -> Column:
    """Encode a date as a ``yyyyMMdd`` integer."""
    return F.year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)


def date_from_dmy(text: ColumnOrName) -> Column:
    """Parse a leading day/month/year date from a string, ignoring any trailing text."""
    return try_to_date(regexp_extract(text, LEADING_DAY_MONTH_YEAR, 0), "d/M/yyyy")


def week_floor_sunday(day: ColumnOrName) -> Column:
    """Return the Sunday on or before a date."""
    return next_day(date_sub(day, 7), "Sunday")


def week_number(day: ColumnOrName) -> Column:
    """Return the week of the year, where week 1 is 1 to 7 January. This is not the ISO week."""
    return ceil(dayofyear(day) / 7).cast("int")


def ceil_weeks(days: ColumnOrName) -> Column:
    """Convert days to weeks, rounding up; null on integer overflow."""
    return ceil(as_column(days) / 7).try_cast("int")
