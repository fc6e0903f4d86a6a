"""Rename, add and reorder columns. These operators never inspect row data."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, lit
from pyspark.sql.types import DataType

from tourlake.functions.headers import (
    GARBLED_REVENUE_RULES,
    RAW_REVENUE_RULES,
    NORMALIZED_REVENUE_RULES,
    HeaderError,
    HeaderRule,
    normalize_header,
    rename_first_match,
    sanitize_column_names,
)
from tourlake.functions.text import column
from tourlake.names import DATA_VERSION, INGESTION_DATE, INPUT_FILE, RAW_REVENUE


def add_lineage(
    df: DataFrame, ingestion_date: date, file_name: str | None = None
) -> DataFrame:
    """Add the ingestion date and source file, which defaults to the file each row was read from."""
    source_file = input_file_name() if file_name is None else lit(file_name)
    return df.withColumns(
        {INGESTION_DATE: lit(ingestion_date), INPUT_FILE: source_file}
    )


def add_data_version(df: DataFrame, run_id: str) -> DataFrame:
    """Add the ID of the run that produced the rows."""
    return df.withColumn(DATA_VERSION, lit(run_id).cast("string"))


def ensure_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Add missing columns as typed nulls, leaving existing columns unchanged."""
    missing_cols = {
        name: dtype for name, dtype in types.items() if name not in df.columns
    }
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing_cols.items()}
    )


def conform_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns. ``column_mapping`` maps output names to input names, in output order."""
    return df.select(
        *(column(source).alias(name) for name, source in column_mapping.items())
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Convert all column names to snake case, raising ``HeaderError`` if any of them collide."""
    names = [normalize_header(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise HeaderError(f"headers coincide once normalised: {', '.join(duplicates)}")
    return df.toDF(*names)


def rename_by_marker(
    df: DataFrame,
    target: str = RAW_REVENUE,
    rules: Iterable[HeaderRule] = RAW_REVENUE_RULES,
) -> DataFrame:
    """Rename the first column matching ``rules``, if any, to ``target`` unless that name already exists."""
    return df.toDF(
        *sanitize_column_names(rename_first_match(df.columns, target, rules))
    )


def resolve_normalized_column(
    df: DataFrame,
    target: str = RAW_REVENUE,
    rules: Iterable[HeaderRule] = NORMALIZED_REVENUE_RULES,
) -> DataFrame:
    """Apply ``rename_by_marker`` to column names that are already in snake case."""
    return rename_by_marker(df, target, rules)


def resolve_garbled_column(
    df: DataFrame,
    target: str = RAW_REVENUE,
    rules: Iterable[HeaderRule] = GARBLED_REVENUE_RULES,
) -> DataFrame:
    """Apply ``rename_by_marker`` to a required column whose name may be garbled.

    Raises ``HeaderError`` if the column cannot be found.
    """
    renamed_df = rename_by_marker(df, target, rules)
    if target not in renamed_df.columns:
        raise HeaderError(f"no column for {target} among: {', '.join(df.columns)}")
    return renamed_df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
