"""Reports on individual bookings and the agencies that sell them."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from tourlake.functions.months import date_to_month, utc_date, within_days
from tourlake.functions.numbers import (
    null_to_zero,
    safe_divide,
    sum_passengers,
    sum_revenue,
)
from tourlake.names import (
    AGENCY,
    AGENCY_NAME,
    BOOKING_ID,
    BOOKING_MONTH,
    BOOKING_SOURCE,
    CHANNEL_LABELS,
    ENTRY_ID,
    EVENT_ID,
    EVENT_TIME,
    FARE,
    FIGURE_KEY,
    HEAD_OFFICE,
    EFFECTIVE_FROM,
    PASSENGERS,
    REVENUE,
    REVENUE_TOTAL_TYPE,
    TRAVEL_DAY,
    TRAVEL_MONTH,
)
from tourlake.operators.bookings import (
    get_booking_outcomes,
    deduplicate_events,
    is_booked,
)
from tourlake.operators.hierarchy import resolve_roots
from tourlake.operators.joins import enrich
from tourlake.operators.skew import find_hot_keys
from tourlake.operators.windows import as_of_join
from tourlake.sources.scratch import materialize


def aggregate_monthly_totals(events_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated events to the sales-channel feed's grain, using event month as booking month."""
    deduplicated_df = deduplicate_events(
        events_df,
        BOOKING_ID,
        *CHANNEL_LABELS,
        date_to_month(utc_date(EVENT_TIME)).alias(BOOKING_MONTH),
        date_to_month(TRAVEL_DAY).alias(TRAVEL_MONTH),
        PASSENGERS,
        REVENUE,
    )
    return deduplicated_df.groupBy(*FIGURE_KEY).agg(
        sum_passengers().alias(PASSENGERS),
        sum_revenue().alias(REVENUE),
        count("*").alias("event_count"),
        count_distinct(BOOKING_ID).alias("booking_count"),
    )


def find_duplicate_bookings(events_df: DataFrame) -> DataFrame:
    """Return bookings entered more than once, with the revenue in excess of their first entry.

    ``kind`` is ``resent`` for duplicates of one event, ``double_entry`` for distinct events with
    matching passengers and revenue, and ``conflict`` for distinct events that differ in either.
    """
    measures = struct(PASSENGERS, REVENUE)
    bookings_df = (
        events_df.filter(is_booked())
        .groupBy(BOOKING_ID)
        .agg(
            count("*").alias("row_count"),
            count_distinct(EVENT_ID).alias("event_count"),
            (F.min(measures) == F.max(measures)).alias("agree"),
            F.min(
                struct(EVENT_TIME, EVENT_ID, null_to_zero(REVENUE).alias("revenue"))
            ).alias("kept"),
            sum_revenue(null_to_zero(REVENUE)).alias("revenue"),
        )
    )
    duplicate_kind = when(col("event_count") == 1, "resent").when(
        col("agree"), "double_entry"
    )
    return bookings_df.filter(col("row_count") > 1).select(
        BOOKING_ID,
        "row_count",
        "event_count",
        duplicate_kind.otherwise("conflict").alias("kind"),
        col("kept")[EVENT_ID].alias("kept_event_id"),
        (col("revenue") - col("kept.revenue"))
        .cast(REVENUE_TOTAL_TYPE)
        .alias("excess_revenue"),
    )


def cancellation_cohorts(
    events_df: DataFrame, horizons: tuple[int, ...] = (7, 30, 90)
) -> DataFrame:
    """Count cancellations per booking-month cohort and fare, in total and within each horizon in days."""
    horizon_counts = [
        count_if(within_days("start", "cancelled_at", days)).alias(f"within_{days}")
        for days in horizons
    ]
    return (
        get_booking_outcomes(events_df, FARE)
        .groupBy(date_to_month(utc_date("start")).alias("cohort_month"), FARE)
        .agg(
            count("*").alias("bookings"),
            *horizon_counts,
            count("cancelled_at").alias("cancelled"),
        )
        .withColumn("cancel_rate", safe_divide("cancelled", "bookings"))
    )


def with_booking_source(
    events_df: DataFrame, agency_entries_df: DataFrame
) -> DataFrame:
    """Join each deduplicated event to its agency's name and booking source as of the event date."""
    event_date = utc_date(EVENT_TIME).alias("event_date")
    agency_history_df = agency_entries_df.select(
        AGENCY,
        col(EFFECTIVE_FROM).alias("event_date"),
        ENTRY_ID,
        AGENCY_NAME,
        BOOKING_SOURCE,
    )
    hot_keys = Counter(find_hot_keys(events_df, [AGENCY])) + Counter(
        find_hot_keys(agency_entries_df, [AGENCY])
    )
    deduplicated_df = deduplicate_events(
        events_df, BOOKING_ID, event_date, AGENCY, REVENUE
    )
    return as_of_join(
        deduplicated_df, agency_history_df, [AGENCY], "event_date", hot_keys
    )


def chain_revenue(agency_entries_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return each agency's root office and depth in the latest hierarchy, with its own and chain revenue."""
    latest_parent = F.max(struct(EFFECTIVE_FROM, ENTRY_ID, HEAD_OFFICE))[HEAD_OFFICE]
    edges_df = (
        agency_entries_df.dropna(subset=[AGENCY])
        .groupBy(AGENCY)
        .agg(latest_parent.alias(HEAD_OFFICE))
    )
    sales_df = (
        deduplicate_events(events_df, AGENCY, REVENUE)
        .groupBy(AGENCY)
        .agg(sum_revenue().alias("sales"))
    )
    agencies_df = materialize(
        resolve_roots(edges_df, AGENCY, HEAD_OFFICE)
        .join(sales_df, AGENCY, "left")
        .select(
            AGENCY,
            col("root").alias("top_office"),
            "depth",
            null_to_zero("sales").alias("own_revenue"),
        )
    )
    chain_totals_df = agencies_df.groupBy("top_office").agg(
        sum_revenue("own_revenue").alias("chain_revenue")
    )
    return enrich(agencies_df, chain_totals_df, ["top_office"])
