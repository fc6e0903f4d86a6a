"""Referential integrity checks between tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from tourlake.functions.text import column, trim_to_null
from tourlake.operators.columns import union_by_name
from tourlake.sources.scratch import materialize

_VALUE_COLUMNS = ["column_name", "missing_value"]


class Reference(NamedTuple):
    """A foreign key: every value of ``source[name]`` should exist in ``target[target_name]``."""

    source: DataFrame
    name: str
    target: DataFrame
    target_name: str


def _select_trimmed_values(df: DataFrame, column_name: str, label: str) -> DataFrame:
    return (
        df.select(lit(label), trim_to_null(column(column_name).cast("string")))
        .toDF(*_VALUE_COLUMNS)
        .dropna()
    )


def find_orphan_values(references: Sequence[Reference]) -> DataFrame:
    """Return each ``missing_value`` per source column, with its ``orphan_rows`` and the column's ``checked_rows``.

    Values are trimmed on both sides and then compared exactly, and blanks are ignored. Both sides are
    deduplicated before the join, so it is unaffected by skewed source values or duplicate target values.
    """
    source_values = union_by_name(
        _select_trimmed_values(source, name, name) for source, name, _, _ in references
    )
    target_values = union_by_name(
        _select_trimmed_values(target, target_name, name)
        for _, name, target, target_name in references
    )
    value_counts = materialize(
        source_values.groupBy(*_VALUE_COLUMNS).agg(count("*").alias("orphan_rows"))
    )
    column_totals = value_counts.groupBy("column_name").agg(
        F.sum("orphan_rows").alias("checked_rows")
    )
    orphans = value_counts.join(target_values.distinct(), _VALUE_COLUMNS, "left_anti")
    return orphans.join(broadcast(column_totals), "column_name")
