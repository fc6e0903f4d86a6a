"""Parsing and aggregation of numeric measures. Invalid input yields null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    regexp_replace,
    replace,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import DataType

from tourlake.functions.text import column, is_full_match
from tourlake.names import (
    PASSENGERS,
    PASSENGERS_TOTAL_TYPE,
    PASSENGERS_TYPE,
    RAW_PASSENGERS,
    RAW_REVENUE,
    REVENUE,
    REVENUE_TOTAL_TYPE,
    REVENUE_TYPE,
)

# Expected source format: an optional sign, digits and at most one decimal separator, ending in a digit.
PLAIN_NUMBER_PATTERN = r"[+-]?(?:[0-9]*+[.,])?[0-9]++"
# Even ``try_cast`` hangs or fails on a decimal like ``1e-999999999``. Capping the exponent at 9999 gives the same value.
_HUGE_EXPONENT = r"[eE](?<sign>[+-]?)0*[1-9][0-9]{4,}"


def to_number(text: Column | str, number_type: DataType) -> Column:
    """Parse a number with a comma or dot as the decimal separator. Thousands separators are not supported."""
    text = column(text)
    capped_text = regexp_replace(text, _HUGE_EXPONENT, "e${sign}9999")
    sanitized_text = when(
        text.contains("e") | text.contains("E"), capped_text
    ).otherwise(text)
    return replace(sanitized_text, lit(","), lit(".")).try_cast(number_type)


def parse_passengers(text: Column | str = RAW_PASSENGERS) -> Column:
    """Parse the raw passenger count as a decimal, rounding half away from zero."""
    return to_number(text, PASSENGERS_TYPE)


def parse_revenue(text: Column | str = RAW_REVENUE) -> Column:
    """Parse the raw revenue as a decimal, rounding half away from zero."""
    return to_number(text, REVENUE_TYPE)


def is_plain_number(text: Column | str) -> Column:
    """Return true if the text matches the expected source format, which is stricter than ``to_number``."""
    return is_full_match(trim(column(text)), PLAIN_NUMBER_PATTERN)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(column(value), lit(0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``. Null input yields the upper bound."""
    return greatest(least(value, lit(high)), lit(low))


def sum_passengers(passengers: Column | str = PASSENGERS) -> Column:
    """Sum passengers, casting to a fixed type so repeated aggregation does not widen the precision."""
    return F.sum(passengers).cast(PASSENGERS_TOTAL_TYPE)


def sum_revenue(revenue: Column | str = REVENUE) -> Column:
    """Sum revenue, casting to a fixed type so repeated aggregation does not widen the precision."""
    return F.sum(revenue).cast(REVENUE_TOTAL_TYPE)
