"""Forecast each airline's monthly revenue as its share of a market with trend and seasonality."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    percentile,
    regr_r2,
    regr_slope,
    sequence,
)

from tourlake.functions.months import (
    to_month_index,
    format_month_index,
    parse_month_index,
)
from tourlake.functions.numbers import clamp, null_to_zero, safe_divide, sum_revenue
from tourlake.names import AIRLINE, BOOKING_MONTH
from tourlake.operators.joins import join_lookup
from tourlake.session import create_local_dataframe
from tourlake.sources.scratch import materialize

# Exponential decay of sample weights per month, so that isolated old months do not distort the trend.
_DECAY = 0.98
# Months whose residual exceeds this multiple of the median absolute error are down-weighted.
_HUBER_THRESHOLD = 3
_ITERATIONS = 100


def forecast_revenue(
    silver_df: DataFrame, last_known_month: str, horizon: int = 12, min_months: int = 24
) -> DataFrame:
    """Return ``forecast``, ``actual`` and ``baseline`` revenue for the months after ``last_known_month``.

    A single airline's series is too noisy to estimate twelve seasonal factors, so trend and
    seasonality are fitted on the market total, which collects one value per month to the driver.
    Each airline with at least ``min_months`` monthly totals is forecast as its share of the market.
    ``baseline`` is the mean of its historical totals.
    """
    cutoff_month = parse_month_index(last_known_month)
    step = col("step")
    totals_df = materialize(
        silver_df.groupBy(AIRLINE, BOOKING_MONTH)
        .agg(sum_revenue().alias("actual"))
        .select(
            AIRLINE,
            (to_month_index(BOOKING_MONTH) - cutoff_month).alias("step"),
            "actual",
        )
        .dropna()
    )
    history_df = totals_df.filter(step <= 0)
    market_by_step = _fit_market(
        dict(history_df.groupBy("step").agg(F.sum("actual")).collect()), horizon
    )
    market_df = create_local_dataframe(
        silver_df.sparkSession, market_by_step.items(), "step int, market double"
    )
    shares_df = _fit_shares(join_lookup(history_df, market_df, ["step"])).filter(
        col("months") >= min_months
    )

    future_df = shares_df.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    share = col("share") + col("drift") * (step - col("middle"))
    return (
        join_lookup(future_df, market_df, ["step"])
        .join(totals_df, [AIRLINE, "step"], "left")
        .select(
            AIRLINE,
            format_month_index(step + cutoff_month).alias(BOOKING_MONTH),
            "actual",
            "baseline",
            coalesce(share * col("market"), "baseline").alias("forecast"),
        )
    )


def _fit_market(totals: dict[int, float], horizon: int) -> dict[int, float]:
    """Fit a linear trend with multiplicative monthly seasonality, and predict historical and future steps.

    Trend and seasonality are fitted alternately, with Huber weights so that an outlier month distorts neither.
    """
    if not totals:
        return {}
    steps = np.array(sorted(totals))
    revenue = np.array([totals[step] for step in steps], dtype=float)
    month = steps % 12
    recency_weight = _DECAY ** -steps.astype(float)
    seasonality = np.ones(12)
    fitted = np.median(revenue)
    for _ in range(_ITERATIONS):
        abs_error = np.abs(revenue - fitted)
        weight = recency_weight / np.maximum(
            abs_error, _HUBER_THRESHOLD * np.median(abs_error) + 1e-9
        )
        sqrt_weight = np.sqrt(weight)
        design_matrix = np.column_stack(
            [seasonality[month], seasonality[month] * steps]
        )
        level, slope = np.linalg.lstsq(
            design_matrix * sqrt_weight[:, None], revenue * sqrt_weight
        )[0]
        trend = level + slope * steps
        sum_squares = np.bincount(month, weight * trend**2, 12)
        np.divide(
            np.bincount(month, weight * trend * revenue, 12),
            sum_squares,
            out=seasonality,
            where=sum_squares > 0,
        )
        fitted = trend * seasonality[month]
    output_steps = [*totals, *range(1, horizon + 1)]
    return {
        step: float((level + slope * step) * seasonality[step % 12])
        for step in output_steps
    }


def _fit_shares(history_df: DataFrame) -> DataFrame:
    """Estimate each airline's market ``share`` at its mean step (``middle``) and its monthly ``drift``.

    Shares far outside the airline's interquartile range are clipped first. Drift is shrunk towards
    zero according to its noise-to-signal ratio. Each window partition has only one row per month.
    """
    observed_share = safe_divide("actual", "market")
    quartiles = percentile(observed_share, [0.25, 0.75]).over(
        Window.partitionBy(AIRLINE)
    )
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    margin = (q3 - q1) / 2

    r_squared = regr_r2("tamed", "step")
    noise_to_signal = safe_divide(1 - r_squared, r_squared * (count("*") - 2))
    shrinkage_factor = greatest(lit(0.0), 1 - 4 * noise_to_signal)
    return (
        history_df.withColumn("quartiles", quartiles)
        .withColumn("tamed", clamp(observed_share, q1 - margin, q3 + margin))
        .groupBy(AIRLINE)
        .agg(
            count("*").alias("months"),
            safe_divide(F.sum("actual"), count("*")).alias("baseline"),
            avg("tamed").alias("share"),
            avg("step").alias("middle"),
            null_to_zero(regr_slope("tamed", "step") * shrinkage_factor).alias("drift"),
        )
    )
