"""Predict the cancellation risk of new bookings with logistic regression on fare, product and lead time."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, exp, floor, lit, trim

from tourlake.functions.months import utc_date, within_days
from tourlake.functions.numbers import clamp, null_to_zero
from tourlake.names import BOOKING_ID, FARE, PRODUCT, TRAVEL_DAY
from tourlake.operators.bookings import get_booking_outcomes
from tourlake.sources.scratch import materialize

_CATEGORICAL_FEATURES = (FARE, PRODUCT)
# Minimum share of training bookings for a category to be one-hot encoded, giving at most 100 per column.
_MIN_CATEGORY_SHARE = 0.01
_MAX_LEAD_WEEKS = 60


def predict_cancellations(
    events_df: DataFrame, train_before: date, score_from: date, horizon_days: int = 90
) -> DataFrame:
    """Return the predicted ``risk`` and actual ``cancelled`` flag of bookings made on or after ``score_from``.

    The model is trained on bookings made before ``train_before``. Their outcome horizon must end by
    ``score_from`` to prevent label leakage from the scoring period.
    """
    if train_before + timedelta(horizon_days) > score_from:
        raise ValueError("training outcomes would reach into the scored period")
    booked_on = utc_date("start")
    bookings_df = materialize(
        get_booking_outcomes(events_df, *_CATEGORICAL_FEATURES, TRAVEL_DAY).select(
            BOOKING_ID,
            booked_on.alias("booked_on"),
            within_days("start", "cancelled_at", horizon_days)
            .eqNullSafe(True)
            .alias("cancelled"),
            *(trim(name).alias(name) for name in _CATEGORICAL_FEATURES),
            floor(datediff(TRAVEL_DAY, booked_on) / 7).alias("lead_weeks"),
        )
    )
    risk = _fit_risk(bookings_df.filter(col("booked_on") < train_before))
    scoring_df = bookings_df.filter(col("booked_on") >= score_from)
    return scoring_df.select(BOOKING_ID, "cancelled", risk.alias("risk"))


def _fit_risk(train_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression.

    Bookings with identical features are pre-aggregated, so the optimizer iterates over few weighted rows.
    """
    counts_df = materialize(
        train_df.groupBy(*_CATEGORICAL_FEATURES, "lead_weeks", "cancelled").count()
    )
    label = col("cancelled").cast("double")
    total, cancelled = counts_df.agg(
        null_to_zero(F.sum("count")), null_to_zero(F.sum(label * col("count")))
    ).first()
    if cancelled in (0, total):
        return lit((cancelled + 1) / (total + 2))

    categories_df = (
        counts_df.unpivot("count", list(_CATEGORICAL_FEATURES), "name", "value")
        .groupBy("name", "value")
        .agg(F.sum("count").alias("bookings"))
        .filter(col("bookings") >= _MIN_CATEGORY_SHARE * total)
    )
    features = [
        clamp(null_to_zero("lead_weeks"), 0, _MAX_LEAD_WEEKS) / 26,
        col("lead_weeks").isNull().cast("double"),
        *(
            col(row.name).eqNullSafe(row.value).cast("double")
            for row in sorted(categories_df.collect(), key=str)
        ),
    ]
    features_df = counts_df.withColumns(
        {"features": array_to_vector(array(*features)), "label": label}
    )
    model = LogisticRegression(
        weightCol="count", regParam=4 / total, standardization=False
    ).fit(features_df)
    logit_terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-(model.intercept + sum(logit_terms))))
