"""Impute revenue from passenger counts and a fitted model of revenue per passenger."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    pmod,
    regr_avgx,
    regr_sxx,
    regr_sxy,
)

from tourlake.functions.months import date_to_month_index, to_month_index
from tourlake.functions.numbers import clamp, null_to_zero, safe_divide
from tourlake.names import (
    AIRLINE,
    BOOKING_MONTH,
    CHANNEL,
    INGESTION_DATE,
    PASSENGERS,
    PRODUCT,
    REVENUE,
    TRAVEL_MONTH,
)
from tourlake.operators.joins import join_lookup
from tourlake.sources.scratch import materialize

# Each factor scales the revenue per passenger. They are fitted in this order, coarse to fine.
_FACTORS = ((PRODUCT,), (AIRLINE,), (CHANNEL,), (PRODUCT, "_season"))
# Pseudo-count: a category's effect is shrunk as if it had this many extra rows with a zero residual.
_PRIOR_ROWS = 1.0
# Log residuals are clipped to this magnitude to limit the influence of misplaced decimal points.
_MAX_RESIDUAL = 1.5
_MAX_MONTHS_LATE = 24


def impute_revenue(silver_df: DataFrame, train_before: date) -> DataFrame:
    """Return an ``estimate`` for each row with passengers whose revenue is null or held out from training.

    The model is trained on rows ingested before ``train_before``. It multiplies a price trend by one
    factor each for product, airline, channel and product season, where each factor is a lookup table of
    shrunk mean log residuals. Unseen categories get a factor of 1. ``baseline`` is the estimate at the
    overall revenue per passenger, and ``imputed`` distinguishes missing revenue from held-out revenue.
    """
    ingestion_month = date_to_month_index(INGESTION_DATE)
    features_df = silver_df.filter(col(PASSENGERS) > 0).withColumns(
        {
            "_time": clamp(
                to_month_index(BOOKING_MONTH),
                ingestion_month - _MAX_MONTHS_LATE,
                ingestion_month,
            ),
            "_season": pmod(to_month_index(TRAVEL_MONTH), lit(12)),
        }
    )
    is_training = col(REVENUE).isNotNull() & (col(INGESTION_DATE) < train_before)
    log_yield = log(safe_divide(REVENUE, PASSENGERS))
    factor_cols = sorted({name for factor in _FACTORS for name in factor})
    train_df = materialize(
        features_df.filter(is_training).select(
            *factor_cols, "_time", PASSENGERS, REVENUE, log_yield.alias("_target")
        )
    )
    global_stats = train_df.agg(
        safe_divide(F.sum(REVENUE), F.sum(PASSENGERS)).alias("per_passenger"),
        avg("_target").alias("level"),
        regr_avgx("_target", "_time").alias("time"),
        safe_divide(
            regr_sxy("_target", "_time"), regr_sxx("_target", "_time") + 1e4
        ).alias("slope"),
    ).first()

    scoring_df = features_df.filter(~is_training)
    baseline = estimate = col(PASSENGERS) * lit(global_stats.per_passenger).cast(
        "double"
    )
    if global_stats.level is not None:
        trend = global_stats.level + clamp(
            global_stats.slope * (col("_time") - global_stats.time), -2.0, 2.0
        )
        labelled_df = train_df.filter(col("_target").isNotNull())
        scoring_df = _fit_factors(
            labelled_df.withColumn("_fit", trend), scoring_df.withColumn("_fit", trend)
        )
        estimate = col(PASSENGERS) * exp("_fit")
    return scoring_df.select(
        *silver_df.columns,
        col(REVENUE).isNull().alias("imputed"),
        baseline.alias("baseline"),
        estimate.alias("estimate"),
    )


def _fit_factors(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit each factor to the residuals of the previous ones, and add its effect to ``_fit``."""

    def apply_effects(
        df: DataFrame, effects_df: DataFrame, probe_df: DataFrame
    ) -> DataFrame:
        joined_df = join_lookup(
            df, effects_df, effects_df.columns[:-1], "left", probe_df
        )
        return joined_df.withColumn("_fit", col("_fit") + null_to_zero("_effect")).drop(
            "_effect"
        )

    clipped_residual = clamp(
        col("_target") - col("_fit"), -_MAX_RESIDUAL, _MAX_RESIDUAL
    )
    effect = (F.sum(clipped_residual) / (count("*") + _PRIOR_ROWS)).alias("_effect")
    fit_df, pred_df = train_df, scoring_df
    for factor in _FACTORS:
        effects_df = materialize(fit_df.groupBy(*factor).agg(effect))
        fit_df = apply_effects(fit_df, effects_df, train_df)
        pred_df = apply_effects(pred_df, effects_df, scoring_df)
    return pred_df
