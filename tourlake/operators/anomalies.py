"""Detect outliers within groups of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log10,
    percentile,
    rint,
    stddev_samp,
)

from tourlake.functions.numbers import safe_divide
from tourlake.operators.columns import union_by_name
from tourlake.operators.joins import join_lookup
from tourlake.sources.scratch import materialize

# Prevents floating-point error from removing a value that lies exactly on the threshold.
_EPSILON = 1e-9
# Ratios are binned on a log scale with this many bins per power of ten.
_STEPS_PER_DECADE = 20
_TOLERANCE_STEPS = 3


def _summary_aggregates(value: Column) -> list[Column]:
    return [
        count(value).alias("_rows"),
        avg(value).alias("_mean"),
        stddev_samp(value).alias("_deviation"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    ]


def _has_outliers(max_distance: Column) -> Column:
    mean = col("_mean")
    min_value = col("_min")
    max_value = col("_max")
    return (min_value < max_value) & (
        greatest(max_value - mean, mean - min_value) > max_distance
    )


def flag_anomalies(
    df: DataFrame, keys: Sequence[str], value_col: str, z: float = 3.0
) -> DataFrame:
    """Return rows more than ``z`` sample standard deviations from their group mean, with their ``z_score``.

    Group statistics are aggregated and joined back rather than computed in a window, and only
    groups whose minimum or maximum is an outlier are included in the join.
    """
    value = col(value_col).cast("double")
    non_null_df = df.filter(col(value_col).isNotNull())
    stats_df = (
        non_null_df.groupBy(*keys)
        .agg(*_summary_aggregates(value))
        .filter(_has_outliers(z * col("_deviation")))
    )
    joined_df = join_lookup(
        non_null_df, materialize(stats_df.select(*keys, "_mean", "_deviation")), keys
    )
    z_score = (value - col("_mean")) / col("_deviation")
    return joined_df.select(*df.columns, z_score.alias("z_score")).filter(
        F.abs("z_score") > z
    )


def clip_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    z: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Apply iterative sigma clipping to each group, so that large outliers cannot mask smaller ones.

    Returns, per group, the number of ``passes`` that removed rows, ``kept_rows``, ``removed_rows``, and
    the ``mean``, ``min`` and ``max`` of the retained values. These always form a contiguous range, so
    each pass is a single aggregation with updated bounds over the groups that have not converged.
    """
    value = col(value_col)
    max_distance = z * col("_deviation") + _EPSILON
    values_df = materialize(
        df.select(*keys, value.cast("double")).dropna(subset=[value_col])
    )
    stats_df = values_df.groupBy(*keys).agg(
        *_summary_aggregates(value), count("*").alias("_total")
    )
    result_dfs = []
    for passes in range(max_passes + 1):
        stats_df = materialize(stats_df).withColumn("passes", lit(passes))
        needs_clipping = _has_outliers(max_distance) & lit(passes < max_passes)
        result_dfs.append(stats_df.filter(~needs_clipping))
        bounds_df = stats_df.filter(needs_clipping).select(
            *keys,
            "_total",
            greatest("_min", col("_mean") - max_distance).alias("_low"),
            least("_max", col("_mean") + max_distance).alias("_high"),
        )
        if bounds_df.isEmpty():
            break
        inliers_df = join_lookup(values_df, bounds_df, keys).filter(
            value.between(col("_low"), col("_high"))
        )
        stats_df = inliers_df.groupBy(*keys, "_total").agg(*_summary_aggregates(value))
    return union_by_name(result_dfs).select(
        *keys,
        "passes",
        col("_rows").alias("kept_rows"),
        (col("_total") - col("_rows")).alias("removed_rows"),
        *(col(f"_{name}").alias(name) for name in ("mean", "min", "max")),
    )


def find_misplaced_decimals(
    df: DataFrame, keys: Sequence[str], value_col: str, per: str, min_rows: int = 10
) -> DataFrame:
    """Return rows whose ratio of ``value_col`` to ``per`` is off from the group median by about a power of ten.

    ``places`` is how far the decimal point would have to shift left, and ``usual_ratio`` is the median.
    The median is computed from a log-scale histogram, which has at most a few hundred bins per group.
    Groups with fewer than ``min_rows`` rows have no reliable median and are skipped.
    """
    log_bin = rint(log10(safe_divide(value_col, per)) * _STEPS_PER_DECADE).cast("int")
    binned_df = df.filter((col(value_col) > 0) & (col(per) > 0)).withColumn(
        "_step", log_bin
    )
    medians_df = (
        binned_df.groupBy(*keys, "_step")
        .count()
        .groupBy(*keys)
        .agg(
            percentile("_step", 0.5, col("count")).alias("_median"),
            F.sum("count").alias("_rows"),
        )
        .filter(col("_rows") >= min_rows)
    )
    offset = col("_step") - col("_median")
    decimal_shift = rint(offset / _STEPS_PER_DECADE).cast("int")
    median_ratio = F.pow(10.0, col("_median") / _STEPS_PER_DECADE)
    return (
        join_lookup(binned_df, materialize(medians_df), keys)
        .filter(
            (decimal_shift != 0)
            & (F.abs(offset - decimal_shift * _STEPS_PER_DECADE) <= _TOLERANCE_STEPS)
        )
        .select(
            *df.columns,
            decimal_shift.alias("places"),
            median_ratio.alias("usual_ratio"),
        )
    )
