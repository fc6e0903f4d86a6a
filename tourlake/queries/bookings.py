"""Booking-level reports."""

from pyspark.sql import DataFrame, SparkSession

from tourlake.queries import sql
from tourlake.reports import bookings
from tourlake.sources.inputs import read_input

_DISTINCT_EVENTS_SQL = "(SELECT DISTINCT * FROM booking_events)"


def roll_up_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booking events into monthly sales-channel totals."""
    return bookings.aggregate_monthly_totals(
        read_input(spark, data_dir, "booking_events")
    )


MONTHLY_FIGURES_SQL = f"""
SELECT vertriebskanal, produkttyp, fluggesellschaft,
       strftime({sql.utc_day('event_time')}, '%Y%m') AS buchungsmonat,
       strftime(reisedatum, '%Y%m') AS reisemonat, sum(personenzahl)::DECIMAL(28,2) AS personenzahl,
       sum(erloeswert_tsd_eur)::DECIMAL(28,3) AS erloeswert_tsd_eur, count(*) AS event_count,
       count(DISTINCT booking_id) AS booking_count
FROM {_DISTINCT_EVENTS_SQL} GROUP BY ALL
"""


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings that were sent or entered more than once, with the resulting excess revenue."""
    return bookings.find_duplicate_bookings(
        read_input(spark, data_dir, "booking_events")
    )


DUPLICATE_BOOKINGS_SQL = """
SELECT booking_id, count(*) AS row_count, count(DISTINCT event_id) AS event_count,
       CASE WHEN event_count = 1 THEN 'resent'
            WHEN count(DISTINCT (personenzahl, erloeswert_tsd_eur)) = 1 THEN 'double_entry'
            ELSE 'conflict' END AS kind,
       min(event_id) FILTER (place = 1) AS kept_event_id,
       coalesce(sum(erloeswert_tsd_eur) FILTER (place > 1), 0)::DECIMAL(28,3) AS excess_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY event_time, event_id) AS place
      FROM booking_events WHERE event_type = 'booked')
GROUP BY booking_id HAVING count(*) > 1
"""


def cancellation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings cancelled within 7, 30 and 90 days, by monthly cohort and fare."""
    return bookings.cancellation_cohorts(read_input(spark, data_dir, "booking_events"))


BOOKING_OUTCOMES_SQL = f"""
SELECT booking_id, tarif, {sql.utc_day('event_time')} AS booked_on,
       (SELECT min(epoch_us(c.event_time) - epoch_us(b.event_time)) / 86400e6 FROM booking_events c
        WHERE c.booking_id = b.booking_id AND c.event_type = 'cancelled' AND c.event_time >= b.event_time)
           AS days_to_cancel
FROM (FROM booking_events WHERE event_type = 'booked'
      QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY event_time, event_id) = 1) b
"""
CANCELLATION_COHORTS_SQL = f"""
SELECT strftime(booked_on, '%Y%m') AS cohort_month, tarif, count(*) AS bookings,
       count(*) FILTER (days_to_cancel <= 7) AS within_7, count(*) FILTER (days_to_cancel <= 30) AS within_30,
       count(*) FILTER (days_to_cancel <= 90) AS within_90, count(days_to_cancel) AS cancelled,
       cancelled / bookings AS cancel_rate
FROM ({BOOKING_OUTCOMES_SQL}) GROUP BY cohort_month, tarif
"""


def enrich_booking_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the agency name and booking source as of the event date."""
    events_df = read_input(spark, data_dir, "booking_events")
    return bookings.with_booking_source(
        events_df, read_input(spark, data_dir, "agency_feed")
    )


EVENT_SOURCES_SQL = f"""
SELECT event_id, booking_id, {sql.utc_day('event_time')} AS event_date, e.agenturnummer, erloeswert_tsd_eur,
       entry_id, agenturname, buchungsquelle
FROM booking_events e LEFT JOIN agency_feed a
  ON a.agenturnummer = e.agenturnummer AND gueltig_ab <= {sql.utc_day('event_time')}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY gueltig_ab DESC, entry_id DESC) = 1
"""


def agency_chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each agency's root office, at any hierarchy depth, and roll up booking revenue by chain."""
    agencies_df = read_input(spark, data_dir, "agency_feed")
    return bookings.chain_revenue(
        agencies_df, read_input(spark, data_dir, "booking_events")
    )


CHAIN_REVENUE_SQL = f"""
WITH RECURSIVE agencies AS (
    SELECT agenturnummer, zentrale FROM agency_feed WHERE agenturnummer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agenturnummer ORDER BY gueltig_ab DESC, entry_id DESC) = 1
), chains AS (
    SELECT agenturnummer, agenturnummer AS top_office, 0 AS depth FROM agencies
    WHERE zentrale IS NULL OR zentrale NOT IN (SELECT agenturnummer FROM agencies)
    UNION ALL
    SELECT a.agenturnummer, top_office, depth + 1
    FROM agencies a JOIN chains c ON a.zentrale = c.agenturnummer
), sales AS (
    SELECT agenturnummer, sum(erloeswert_tsd_eur) AS revenue FROM {_DISTINCT_EVENTS_SQL} GROUP BY agenturnummer
)
SELECT agenturnummer, top_office, depth, coalesce(revenue, 0)::DECIMAL(28,3) AS own_revenue,
       if(top_office IS NULL, NULL, sum(own_revenue) OVER (PARTITION BY top_office))::DECIMAL(28,3)
           AS chain_revenue
FROM agencies LEFT JOIN chains USING (agenturnummer) LEFT JOIN sales USING (agenturnummer)
"""
