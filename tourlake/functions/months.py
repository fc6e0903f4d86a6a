"""Helpers for ``yyyyMM`` strings and integer month indexes, where consecutive months differ by one."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    substring,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from tourlake.functions.text import column, is_full_match

MONTH_PATTERN = r"(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])"


def is_month(text: Column | str) -> Column:
    """Return true for a valid ``yyyyMM`` string between 1900 and 2099. The result is never null."""
    return is_full_match(text, MONTH_PATTERN)


def year_of(month: Column | str) -> Column:
    """Extract the year from a valid ``yyyyMM`` string."""
    return substring(column(month), 1, 4).try_cast("int")


def month_of_year(month: Column | str) -> Column:
    """Extract the calendar month (1 to 12) from a valid ``yyyyMM`` string."""
    return substring(column(month), 5, 2).try_cast("int")


def to_month_index(text: Column | str) -> Column:
    """Convert a ``yyyyMM`` string to a month index, or null if it is invalid."""
    return when(is_month(text), year_of(text) * 12 + month_of_year(text) - 1)


def parse_month_index(month: str) -> int:
    """Parse a Python string like ``to_month_index``, but raise ``ValueError`` if it is invalid."""
    if not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"not a month in the form yyyyMM: {month!r}")
    return int(month[:4]) * 12 + int(month[4:]) - 1


def date_to_month_index(date_col: Column | str) -> Column:
    """Return the month index of a date."""
    return year(date_col) * 12 + F.month(date_col) - 1


def format_month_index(month_index: Column | str) -> Column:
    """Format a month index as ``yyyyMM``."""
    month_index = column(month_index)
    return lpad(
        (floor(month_index / 12) * 100 + pmod(month_index, lit(12)) + 1).cast("string"),
        6,
        "0",
    )


def date_to_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyyMM``."""
    return format_month_index(date_to_month_index(date_col))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def within_days(start: Column | str, end: Column | str, days: int) -> Column:
    """Return true if ``end`` is at most ``days * 24`` hours after ``start``."""
    return unix_micros(end) - unix_micros(start) <= days * 86_400_000_000
