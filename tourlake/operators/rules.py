"""Infer data-quality rules from historical deliveries and validate new deliveries against them."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    length,
    lit,
    log10,
    percentile,
    rint,
    sqrt,
    when,
)
from pyspark.sql.types import StringType

from tourlake.functions.numbers import null_to_zero
from tourlake.functions.text import column, is_blank, is_full_match
from tourlake.operators.joins import join_lookup
from tourlake.operators.quality import check_rules
from tourlake.session import create_local_dataframe
from tourlake.sources.scratch import materialize, temporary_folder

# A rule is suggested only if at least this share of historical values satisfies it.
_MIN_SUPPORT = 0.95
# Thresholds for including a value in a value set. The minimum share of rows caps a set at 1,000 values,
# and the minimum share of deliveries excludes values that change over time, such as months.
_MIN_VALUE_ROW_SHARE = 0.001
_MIN_VALUE_DELIVERY_SHARE = 0.5
_RANGE_QUANTILES = [0.005, 0.995]


@dataclass(frozen=True)
class Rule:
    """An inferred constraint on one column, with its baseline failure rate in ``usual_share``.

    ``kind`` is ``complete``, ``digits_only``, ``value_set``, ``length`` or ``range``. ``limits``
    holds the allowed values of a value set, or the lower and upper bounds of a length or range.
    """

    column_name: str
    kind: str
    limits: tuple = ()
    usual_share: float = 0.0

    @property
    def name(self) -> str:
        return f"{self.column_name}:{self.kind}"

    def failure(self) -> Column:
        """Return a predicate for rows that violate the rule. Blank values only violate completeness."""
        value = column(self.column_name)
        blank = is_blank(value.cast("string"))
        match self.kind:
            case "complete":
                return blank
            case "digits_only":
                return ~blank & ~is_full_match(value, "[0-9]+")
            case "value_set":
                return ~blank & ~value.isin(*self.limits)
            case "length":
                return ~blank & ~length(value).between(*self.limits)
            case "range":
                return ~blank & ~value.between(*self.limits)
        raise ValueError(f"unknown kind of rule: {self.kind}")


def suggest_rules(
    history: DataFrame, columns: Sequence[str], delivery_column: str
) -> list[Rule]:
    """Infer rules for string and numeric columns from the deliveries identified by ``delivery_column``."""
    string_columns = [
        name
        for name in columns
        if isinstance(history.schema[name].dataType, StringType)
    ]
    with temporary_folder(history.sparkSession, "rules") as temp_dir:
        counts = materialize(
            _count_values(history, columns, string_columns, delivery_column), temp_dir
        )
        summaries = _summarize_columns(counts, string_columns)
        frequent_values = _collect_frequent_values(
            counts, string_columns, delivery_column
        )
    rules = [
        rule
        for name in columns
        if name in summaries
        for rule in _generate_candidate_rules(
            name, name in string_columns, summaries[name], frequent_values[name]
        )
    ]
    if not rules:
        return []
    # Use a quantile instead of the mean so that outlier deliveries do not inflate the baseline.
    historical_results = check_rules(
        history, {rule.name: rule.failure() for rule in rules}, [delivery_column]
    )
    baseline_rates = dict(
        historical_results.groupBy("rule_name")
        .agg(percentile("failed_share", 0.75))
        .collect()
    )
    return [replace(rule, usual_share=baseline_rates[rule.name]) for rule in rules]


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], delivery_column: str
) -> DataFrame:
    """Return one result per delivery and rule, which passes unless the failure rate exceeds a threshold.

    The threshold is 1.5 times the baseline rate, plus three standard errors to allow for small deliveries.
    """
    rules_df = create_local_dataframe(
        df.sparkSession,
        (
            {
                **vars(rule),
                "rule_name": rule.name,
                "limits": [str(limit) for limit in rule.limits],
            }
            for rule in rules
        ),
        "rule_name string, column_name string, kind string, limits array<string>, usual_share double",
    )
    failure_conditions = {rule.name: rule.failure() for rule in rules} or {
        "none": lit(False)
    }
    baseline_rate = col("usual_share")
    row_count = col("row_count")
    threshold = 1.5 * baseline_rate + 3 * sqrt(
        (baseline_rate + 1 / row_count) / row_count
    )
    return join_lookup(
        check_rules(df, failure_conditions, [delivery_column]), rules_df, ["rule_name"]
    ).select(
        delivery_column,
        *rules_df.columns[1:],
        threshold.alias("allowed_share"),
        "row_count",
        "failed_rows",
        "failed_share",
        (col("failed_share") <= threshold).alias("passed"),
    )


def _to_two_significant_digits(number: Column) -> Column:
    """Round to two significant digits, reducing cardinality so that exact quantiles need little memory."""
    unit = F.pow(10.0, floor(log10(F.abs(number))) - 1)
    return when(number == 0, 0.0).otherwise(rint(number / unit) * unit)


def _count_values(
    history: DataFrame,
    columns: Sequence[str],
    string_columns: Sequence[str],
    delivery_column: str,
) -> DataFrame:
    """Count ``rows`` per delivery, column and value. All candidate rules are inferred from these counts."""
    values = {
        name: (
            column(name)
            if name in string_columns
            else _to_two_significant_digits(column(name).cast("double")).cast("string")
        )
        for name in columns
    }
    unpivoted_df = history.withColumns(values).unpivot(
        [delivery_column], list(map(column, columns)), "column_name", "value"
    )
    return unpivoted_df.groupBy(delivery_column, "column_name", "value").agg(
        count("*").alias("rows")
    )


def _summarize_columns(
    counts: DataFrame, string_columns: Sequence[str]
) -> dict[str, Row]:
    """Profile each column: total, non-blank and digits-only row counts, plus length or value quantiles."""
    value = col("value")
    row_count = col("rows")
    is_populated = ~is_blank("value")
    length_or_value = when(
        col("column_name").isin(string_columns), length(value)
    ).otherwise(value.try_cast("double"))
    summaries = counts.groupBy("column_name").agg(
        F.sum(row_count).alias("rows"),
        null_to_zero(F.sum(when(is_populated, row_count))).alias("filled"),
        null_to_zero(F.sum(when(is_full_match(value, "[0-9]+"), row_count))).alias(
            "digits_only"
        ),
        percentile(
            when(is_populated, length_or_value), _RANGE_QUANTILES, row_count
        ).alias("usual"),
    )
    return {summary.column_name: summary for summary in summaries.collect()}


def _collect_frequent_values(
    counts: DataFrame, string_columns: Sequence[str], delivery_column: str
) -> dict[str, dict]:
    """Return, per string column, the row count of each frequent value that recurs across deliveries."""
    string_counts = counts.filter(col("column_name").isin(string_columns))
    cell_count, delivery_count = string_counts.agg(
        null_to_zero(F.sum("rows")), count_distinct(delivery_column)
    ).first()
    frequent_df = (
        string_counts.filter(~is_blank("value"))
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"), count("*").alias("deliveries"))
        .filter(col("rows") * len(string_columns) >= _MIN_VALUE_ROW_SHARE * cell_count)
        .filter(col("deliveries") >= _MIN_VALUE_DELIVERY_SHARE * delivery_count)
    )
    frequent_values: dict[str, dict] = defaultdict(dict)
    for row in frequent_df.collect():
        frequent_values[row.column_name][row.value] = row.rows
    return frequent_values


def _generate_candidate_rules(
    column_name: str, is_string: bool, summary: Row, frequent_values: dict
) -> Iterator[Rule]:
    if not summary.filled:
        return
    low, high = summary.usual
    if summary.filled >= _MIN_SUPPORT * summary.rows:
        yield Rule(column_name, "complete")
    if summary.digits_only >= _MIN_SUPPORT * summary.filled:
        yield Rule(column_name, "digits_only")
    if sum(frequent_values.values()) >= _MIN_SUPPORT * summary.filled:
        yield Rule(column_name, "value_set", tuple(sorted(frequent_values)))
    elif is_string:
        yield Rule(column_name, "length", (int(low), int(high)))
    else:
        # Widen each bound by 50% to allow for business growth.
        yield Rule(
            column_name,
            "range",
            (round(low - abs(low) / 2, 6), round(high + abs(high) / 2, 6)),
        )
