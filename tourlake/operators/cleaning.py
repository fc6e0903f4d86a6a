"""Row-level data cleaning. Every operator preserves all rows and requires no shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, substring, trim, when
from pyspark.sql.types import DecimalType, DoubleType, StringType

from tourlake.functions.numbers import to_number
from tourlake.functions.text import column, is_blank


def _text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces in all string columns. Tabs and non-breaking spaces are kept."""
    return df.withColumns({name: trim(column(name)) for name in _text_columns(df)})


def blank_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty or space-only strings with null."""
    return df.withColumns(
        {name: when(~is_blank(name), column(name)) for name in columns}
    )


def parse_decimals(df: DataFrame, types: Mapping[str, DecimalType]) -> DataFrame:
    """Parse numeric strings as decimals. Invalid and overflowing values become null."""
    return df.withColumns(
        {name: to_number(name, dtype) for name, dtype in types.items()}
    )


def parse_doubles(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse numeric strings as doubles. Invalid values become null."""
    return df.withColumns({name: to_number(name, DoubleType()) for name in columns})


def fill_and_flag(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill null or blank values with defaults and flag the affected rows.

    Adds ``<column>_filled`` for each column and a row-level ``needs_review`` flag.
    """
    string_cols = _text_columns(df)
    is_missing = {
        name: is_blank(name) if name in string_cols else column(name).isNull()
        for name in defaults
    }
    filled_cols = {
        name: when(
            is_missing[name], lit(default).cast(df.schema[name].dataType)
        ).otherwise(column(name))
        for name, default in defaults.items()
    }
    flag_cols = {f"{name}_filled": condition for name, condition in is_missing.items()}
    return df.withColumns(
        {**filled_cols, **flag_cols, "needs_review": reduce(or_, is_missing.values())}
    )


def limit_text_length(
    df: DataFrame, limits: Mapping[str, int], truncate: bool = True
) -> DataFrame:
    """Truncate strings to the length limits of downstream systems, measured in code points.

    Adds ``<column>_length`` with the original length and a ``too_long`` flag. With ``truncate=False``,
    values are flagged but left unchanged.
    """
    lengths = {name: F.length(column(name)) for name in limits}
    too_long = reduce(or_, (lengths[name] > limit for name, limit in limits.items()))
    truncated_cols = {
        name: substring(column(name), 1, limit)
        for name, limit in limits.items()
        if truncate
    }
    length_cols = {f"{name}_length": length for name, length in lengths.items()}
    return df.withColumns(
        {**truncated_cols, **length_cols, "too_long": coalesce(too_long, lit(False))}
    )
