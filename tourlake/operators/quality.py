"""Data quality checks and metrics. All counts in a report are computed in a single pass."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, struct, when

from tourlake.functions.numbers import is_plain_number, null_to_zero, safe_divide
from tourlake.functions.text import column, is_blank
from tourlake.names import CORRUPT_RECORD


class Thresholds(NamedTuple):
    """Fractions of invalid rows above which a delivery is held for review or rejected."""

    hold: float = 0.05
    reject: float = 0.20

    def verdict_on(self, error_rate: float) -> str:
        """Return ``pass``, ``hold`` or ``reject``. A rate equal to a threshold does not trigger it."""
        return (
            "reject"
            if error_rate > self.reject
            else "hold" if error_rate > self.hold else "pass"
        )

    def verdict(self, error_rate: Column) -> Column:
        """Return the equivalent of ``verdict_on`` as a column expression."""
        return (
            when(error_rate > self.reject, "reject")
            .when(error_rate > self.hold, "hold")
            .otherwise("pass")
        )


def split_corrupt(
    df: DataFrame, corrupt_col: str = CORRUPT_RECORD
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and malformed rows. Only the latter keep ``corrupt_col``, which holds their raw text."""
    return df.filter(column(corrupt_col).isNull()).drop(corrupt_col), df.filter(
        column(corrupt_col).isNotNull()
    )


def any_null(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when any key column is null."""
    return reduce(or_, (column(key).isNull() for key in keys))


def find_missing_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows in which any key column is null."""
    return df.filter(any_null(keys))


def find_invalid_number_rows(df: DataFrame, col_name: str) -> DataFrame:
    """Return the rows in which ``col_name`` is not a plain numeric string."""
    return df.filter(~is_plain_number(col_name))


def find_defective_rows(df: DataFrame, defects: Mapping[str, Column]) -> DataFrame:
    """Return the rows with at least one defect, adding a flag column per defect."""
    return df.withColumns(dict(defects)).filter(reduce(or_, map(column, defects)))


def record_count_aggregates(corrupt_col: str = CORRUPT_RECORD) -> list[Column]:
    """Return the ``ok_rows`` and ``err_rows`` aggregate expressions for ``agg`` or ``observe``."""
    return [
        count_if(column(corrupt_col).isNull()).alias("ok_rows"),
        count(column(corrupt_col)).alias("err_rows"),
    ]


def compute_ingest_metrics(
    df: DataFrame, group_by: Sequence[str] = (), corrupt_col: str = CORRUPT_RECORD
) -> DataFrame:
    """Count valid and malformed records, in total or per group."""
    return df.groupBy(*group_by).agg(*record_count_aggregates(corrupt_col))


def count_defects(
    df: DataFrame, defects: Mapping[str, Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and the number of rows with each defect, in total or per group."""
    count_exprs = [
        count_if(condition).alias(name) for name, condition in defects.items()
    ]
    return df.groupBy(*group_by).agg(count("*").alias("row_count"), *count_exprs)


def compute_fact_metrics(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, in total or per group."""
    return count_defects(df, {}, group_by)


def evaluate_quality_gate(
    df: DataFrame,
    is_invalid: Column,
    group_by: Sequence[str],
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Compute each group's error rate and verdict. Also supports streaming DataFrames."""
    counts = count_defects(df, {"bad_rows": is_invalid}, group_by)
    error_rate = safe_divide("bad_rows", "row_count")
    return counts.withColumns(
        {"bad_share": error_rate, "verdict": thresholds.verdict(error_rate)}
    )


def check_rules(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate quality rules, returning one row per group and rule.

    ``failure_conditions`` maps each rule name to a predicate that is true for failing rows.
    """
    counts = count_defects(df, failure_conditions, group_by)
    return counts.unpivot(
        [*group_by, "row_count"],
        [column(name) for name in failure_conditions],
        "rule_name",
        "failed_rows",
    ).withColumns(
        {
            "failed_share": safe_divide("failed_rows", "row_count"),
            "passed": col("failed_rows") == 0,
        }
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact completeness, cardinality, length and mode statistics for string columns.

    Rows are counted per value first, so partial aggregation collapses skewed values before the shuffle.
    """
    value, frequency = col("value"), col("count")
    value_counts = (
        df.unpivot(
            list(group_by), [column(name) for name in columns], "column_name", "value"
        )
        .groupBy(*group_by, "column_name", "value")
        .count()
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
    )
    return value_counts.groupBy(*group_by, "column_name").agg(
        F.sum(frequency).alias("row_count"),
        null_to_zero(F.sum(when(value.isNull(), frequency))).alias("null_rows"),
        null_to_zero(F.sum(when(value.isNotNull() & is_blank(value), frequency))).alias(
            "blank_rows"
        ),
        count(value).alias("distinct_values"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        null_to_zero(-most_frequent["rarity"]).alias("top_rows"),
    )
