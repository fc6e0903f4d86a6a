"""Daily totals and booking states from a stream with duplicate, late and out-of-order events.

No watermark is used, because duplicates and late events must be handled correctly whenever they arrive.
Each micro-batch emits only the rows that changed, and upserting them is idempotent.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from tourlake.functions.months import utc_date, within_days
from tourlake.functions.numbers import null_to_zero, sum_passengers, sum_revenue
from tourlake.names import (
    BOOKING_ID,
    EVENT_ID,
    EVENT_TIME,
    EVENT_TYPE,
    PASSENGERS,
    PRODUCT,
    REVENUE,
)
from tourlake.operators.bookings import is_booked, is_cancelled
from tourlake.sources.versions import VersionedTable
from tourlake.streaming.runs import run_available_now

DAILY_KEY = ("event_date", PRODUCT)


def _deduplicate_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate by event ID, selecting the core event columns and ``extra_columns``.

    Streaming deduplication shuffles every duplicate to the task that holds the state for its ID, with no
    partial aggregation. To reduce that shuffle, duplicates within each Arrow batch are dropped first.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[EVENT_ID].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    projected_df = events.select(
        EVENT_ID, EVENT_TYPE, EVENT_TIME, PASSENGERS, REVENUE, *extra_columns
    )
    return projected_df.mapInArrow(
        deduplicate_within_batches, projected_df.schema
    ).dropDuplicates([EVENT_ID])


def _net_measures() -> list[Column]:
    return [
        sum_passengers(null_to_zero(PASSENGERS)).alias("net_passengers"),
        sum_revenue(null_to_zero(REVENUE)).alias("net_revenue"),
    ]


def daily_totals(events: DataFrame) -> DataFrame:
    """Aggregate events, bookings, cancellations and net measures by UTC date and product."""
    return (
        _deduplicate_events(events, PRODUCT, "received_at")
        .groupBy(utc_date(EVENT_TIME).alias("event_date"), PRODUCT)
        .agg(
            count("*").alias("event_count"),
            count_if(is_booked()).alias("booked"),
            count_if(is_cancelled()).alias("cancelled"),
            count_if(~within_days(EVENT_TIME, "received_at", 1)).alias("late_events"),
            *_net_measures(),
        )
    )


def booking_states(events: DataFrame) -> DataFrame:
    """Compute each booking's current state. Its status is ``orphan`` until the booked event arrives."""
    booked_at = F.min(when(is_booked(), col(EVENT_TIME)))
    status = when(booked_at.isNull(), "orphan").when(
        bool_or(is_cancelled()), "cancelled"
    )
    return (
        _deduplicate_events(events, BOOKING_ID)
        .groupBy(BOOKING_ID)
        .agg(
            status.otherwise("active").alias("status"),
            booked_at.alias("booked_at"),
            F.max(struct(EVENT_TIME, EVENT_ID))[EVENT_ID].alias("last_event_id"),
            count("*").alias("event_count"),
            *_net_measures(),
        )
    )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, table: VersionedTable, checkpoint: str
) -> None:
    """Upsert the changed rows of a streaming aggregate into a table with the same key."""
    run_available_now(
        aggregate_df, checkpoint, lambda batch_df, _: table.upsert(batch_df), "update"
    )
