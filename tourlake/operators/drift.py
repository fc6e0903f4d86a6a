"""Detect distribution drift in deliveries whose individual rows are well-formed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct

from tourlake.functions.numbers import null_to_zero, safe_divide
from tourlake.operators.joins import join_lookup
from tourlake.sources.scratch import materialize


def compute_distribution_drift(
    df: DataFrame, features: Mapping[str, Column], delivery_col: str
) -> DataFrame:
    """Compare each feature's distribution per delivery against all earlier deliveries combined.

    The first delivery has no baseline and is omitted. ``distance`` is the total variation distance:
    the fraction of rows that would have to change value to match the baseline. ``rising_value`` is
    the value whose share increased most, from ``usual_share`` to ``share``. Total increases equal total
    decreases, so only values present in the delivery need comparing, not every historical value.
    """
    features_df = df.select(
        delivery_col,
        *(feature.cast("string").alias(name) for name, feature in features.items())
    )
    unpivoted_df = features_df.unpivot(
        [delivery_col], list(features), "feature", "value"
    )
    counts = materialize(
        unpivoted_df.groupBy("feature", "value", delivery_col).agg(
            count("*").alias("rows")
        )
    )

    def sum_preceding(name: str, *keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(delivery_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return null_to_zero(F.sum(name).over(window))

    totals = (
        counts.groupBy("feature", delivery_col)
        .agg(F.sum("rows").alias("row_count"))
        .withColumn("count_before", sum_preceding("row_count", "feature"))
        .filter(col("count_before") > 0)
    )
    counts_with_baseline = counts.withColumn(
        "rows_before", sum_preceding("rows", "feature", "value")
    )
    value_count, total_count, baseline_count, baseline_total = (
        col(name).cast("decimal(18,0)")
        for name in ("rows", "row_count", "rows_before", "count_before")
    )
    # Compare shares over a common denominator so that rounding cannot break ties.
    scaled_delta = value_count * baseline_total - baseline_count * total_count
    top_increase = F.min(
        struct((-scaled_delta).alias("loss"), "value", "rows", "rows_before")
    )
    return (
        join_lookup(
            counts_with_baseline, totals, ["feature", delivery_col], probe=counts
        )
        .groupBy(delivery_col, "feature", "row_count", "count_before")
        .agg(
            safe_divide(
                F.sum(greatest(scaled_delta, lit(0))), total_count * baseline_total
            ).alias("distance"),
            top_increase["value"].alias("rising_value"),
            safe_divide(top_increase["rows"], total_count).alias("share"),
            safe_divide(top_increase["rows_before"], baseline_total).alias(
                "usual_share"
            ),
        )
        .drop("count_before")
    )
