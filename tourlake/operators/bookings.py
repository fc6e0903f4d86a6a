"""Derive bookings from booking events, which may be redelivered, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros

from tourlake.names import BOOKING_ID, EVENT_ID, EVENT_TIME, EVENT_TYPE
from tourlake.operators.skew import find_hot_keys
from tourlake.operators.windows import as_of_join


def is_booked() -> Column:
    """Return a predicate matching events that create a booking."""
    return col(EVENT_TYPE) == "booked"


def is_cancelled() -> Column:
    """Return a predicate matching events that cancel a booking."""
    return col(EVENT_TYPE) == "cancelled"


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the event ID and ``columns`` once per event.

    Duplicates are exact copies, so partial aggregation can collapse them before the shuffle.
    """
    return events.select(EVENT_ID, *columns).distinct()


def get_booking_outcomes(events: DataFrame, *features: str) -> DataFrame:
    """Return each booking's ``start``, features and ``cancelled_at``.

    The start and features come from the first booked event. ``cancelled_at`` is the first cancellation
    at or after the start, if any. It is found by an as-of join on negated timestamps, which also
    handles skew from bookings with many cancellation events.
    """
    negated_time = (-unix_micros(EVENT_TIME)).alias("_backwards")
    booking_starts = (
        events.filter(is_booked())
        .groupBy(BOOKING_ID)
        .agg(F.min(struct(EVENT_TIME, EVENT_ID, *features)).alias("first"))
        .select(BOOKING_ID, "first.*")
        .select(BOOKING_ID, col(EVENT_TIME).alias("start"), *features, negated_time)
    )
    cancellations = events.filter(is_cancelled())
    timeline = cancellations.select(
        BOOKING_ID, negated_time, col(EVENT_TIME).alias("cancelled_at")
    )
    hot_keys = find_hot_keys(cancellations, [BOOKING_ID])
    if hot_keys:
        timeline = timeline.distinct()
    return as_of_join(
        booking_starts, timeline, [BOOKING_ID], "_backwards", hot_keys
    ).drop("_backwards")
