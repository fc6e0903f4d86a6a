"""Streaming jobs. Input arrives in two batches, and the stream stops and restarts between them."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_date, unix_seconds

from tourlake.names import BOOKING_ID, INGESTION_DATE
from tourlake.plans.bronze import read_bronze
from tourlake.plans.gold import read_fact
from tourlake.queries import sql
from tourlake.queries.staging import (
    split_into_two_batches,
    create_lake,
    create_versioned_table,
    restore_live_files,
)
from tourlake.sources.archive import land_files
from tourlake.sources.inputs import read_input
from tourlake.sources.scratch import new_scratch_path
from tourlake.streaming import landing
from tourlake.streaming.alerts import maintain_alerts
from tourlake.streaming.bookings import (
    DAILY_KEY,
    booking_states,
    daily_totals,
    upsert_streaming_aggregate,
)
from tourlake.streaming.momentum import maintain_momentum
from tourlake.streaming.runs import read_parquet_stream


def _stream_batches(df: DataFrame, arrival_col: Column) -> Iterator[DataFrame]:
    """Append each batch to a source directory, and yield a new streaming DataFrame over it after each write."""
    source_dir = new_scratch_path(df.sparkSession, "inbox")
    for batch_df in split_into_two_batches(df, arrival_col):
        batch_df.write.mode("append").parquet(source_dir)
        yield read_parquet_stream(df.sparkSession, source_dir, df.schema)


def _stream_feed_batches(
    spark: SparkSession, data_dir: str, table_name: str
) -> Iterator[DataFrame]:
    return _stream_batches(
        read_input(spark, data_dir, table_name), unix_date(INGESTION_DATE)
    )


def _stream_event_batches(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return _stream_batches(
        read_input(spark, data_dir, "booking_events"), unix_seconds("received_at")
    )


def ingest_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the live files in arrival order, ingest each once, and return the bronze table."""
    lake = create_lake(spark)
    checkpoint = new_scratch_path(spark, "progress")
    restored_files = restore_live_files(spark, data_dir)
    midpoint = len(restored_files) // 2
    for batch in (restored_files[:midpoint], restored_files[midpoint:]):
        encodings = land_files(spark, batch, lake.landing)
        landing.ingest_new_deliveries(spark, lake, checkpoint, encodings)
    return read_bronze(spark, lake)


def stream_booking_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the channel feed into the silver and fact tables, and return the fact table."""
    lake = create_lake(spark)
    checkpoint = new_scratch_path(spark, "progress")
    for bronze_df in _stream_feed_batches(spark, data_dir, "channel_feed"):
        maintain_momentum(bronze_df, lake, checkpoint)
    return read_fact(spark, lake)


# ``data_version`` is omitted because it depends on which micro-batch last wrote the row.
FEED_MOMENTUM_SQL = sql.mom_fact(sql.channel_silver(), None, stored=True)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the route feed, and return the alerts still open after the last batch."""
    alerts_table = create_versioned_table(spark, "alerts")
    checkpoint = new_scratch_path(spark, "progress")
    for bronze_df in _stream_feed_batches(spark, data_dir, "route_feed"):
        maintain_alerts(bronze_df, alerts_table, checkpoint)
    return alerts_table.read()


OPEN_ALERTS_SQL = f"""
SELECT *, bad_rows / row_count AS bad_share, if(5 * bad_rows > row_count, 'reject', 'hold') AS severity
FROM (SELECT ingestion_date, nullif(trim(abflughafen, ' '), '') AS abflughafen, count(*) AS row_count,
             count(*) FILTER ({sql.BAD_ROUTE_ROW}) AS bad_rows
      FROM route_feed GROUP BY ALL)
WHERE 20 * bad_rows > row_count
"""


def stream_daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking events, and return the stored totals per day and product."""
    totals_table = create_versioned_table(spark, "daily_bookings", DAILY_KEY)
    checkpoint = new_scratch_path(spark, "progress")
    for events_df in _stream_event_batches(spark, data_dir):
        upsert_streaming_aggregate(daily_totals(events_df), totals_table, checkpoint)
    return totals_table.read()


_NET_MEASURES = """coalesce(sum(personenzahl), 0)::DECIMAL(28,2) AS net_passengers,
       coalesce(sum(erloeswert_tsd_eur), 0)::DECIMAL(28,3) AS net_revenue"""
DAILY_BOOKINGS_SQL = f"""
SELECT {sql.utc_day('event_time')} AS event_date, produkttyp, count(*) AS event_count,
       count(*) FILTER (event_type = 'booked') AS booked,
       count(*) FILTER (event_type = 'cancelled') AS cancelled,
       count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 86400000000) AS late_events,
       {_NET_MEASURES}
FROM (SELECT DISTINCT * FROM booking_events) GROUP BY ALL
"""


def stream_booking_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking events, and return the stored state of every booking."""
    states_table = create_versioned_table(spark, "booking_states", [BOOKING_ID])
    checkpoint = new_scratch_path(spark, "progress")
    for events_df in _stream_event_batches(spark, data_dir):
        upsert_streaming_aggregate(booking_states(events_df), states_table, checkpoint)
    return states_table.read()


BOOKING_STATES_SQL = f"""
SELECT booking_id,
       CASE WHEN NOT bool_or(event_type = 'booked') THEN 'orphan'
            WHEN bool_or(event_type = 'cancelled') THEN 'cancelled' ELSE 'active' END AS status,
       min(event_time) FILTER (event_type = 'booked') AS booked_at,
       last(event_id ORDER BY event_time, event_id) AS last_event_id, count(*) AS event_count,
       {_NET_MEASURES}
FROM (SELECT DISTINCT * FROM booking_events) GROUP BY booking_id
"""
