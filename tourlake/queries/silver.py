"""Jobs that build and maintain silver tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, width_bucket

from tourlake.functions.numbers import sum_passengers, sum_revenue
from tourlake.names import INGESTION_DATE
from tourlake.operators.columns import union_by_name
from tourlake.operators.windows import add_duplicate_flag
from tourlake.plans import compaction
from tourlake.plans.backfill import backfill, reconcile_backfill
from tourlake.plans.feeds import (
    AIRPORT_ROUTES,
    FEEDS,
    SALES_CHANNELS,
    TOUR_OPERATORS,
    Feed,
)
from tourlake.plans.silver import build_silver, read_silver, write_silver
from tourlake.queries import sql
from tourlake.queries.staging import (
    read_bronze_feeds,
    create_lake_with_history,
    create_lake,
)
from tourlake.session import map_concurrently
from tourlake.sources.inputs import read_input

_build_and_read_silver = date(2025, 6, 30)
_SMALL_LOADS = 4


def _stored_silver(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    lake = create_lake(bronze_df.sparkSession)
    build_silver(bronze_df, lake, feed)
    return read_silver(bronze_df.sparkSession, lake, feed)


def silver_tour_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tour-operator silver table from bronze and read it back."""
    return _stored_silver(read_input(spark, data_dir, "operator_feed"), TOUR_OPERATORS)


OPERATOR_SILVER_SQL = f"FROM {sql.operator_silver()}"


def silver_airport_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport-route silver table from bronze and read it back."""
    return _stored_silver(read_input(spark, data_dir, "route_feed"), AIRPORT_ROUTES)


ROUTE_SILVER_SQL = f"FROM {sql.route_silver()}"


def silver_sales_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales-channel silver table from bronze and read it back."""
    return _stored_silver(read_input(spark, data_dir, "channel_feed"), SALES_CHANNELS)


CHANNEL_SILVER_SQL = f"FROM {sql.channel_silver()}"


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a backfill failure between a write and its ledger entry, then resume and reconcile."""
    lake = create_lake(spark)
    bronze_dfs = read_bronze_feeds(spark, data_dir)
    backfill(spark, lake, bronze_dfs, until=_build_and_read_silver)

    def write_next_partition_without_ledger_entry(dataset: str) -> None:
        feed = FEEDS[dataset]
        bronze_df = bronze_dfs[dataset]
        date_col = col(INGESTION_DATE)
        next_date = (
            bronze_df.filter(date_col > _build_and_read_silver)
            .agg(F.min(date_col))
            .first()[0]
        )
        write_silver(feed.clean(bronze_df.filter(date_col == next_date)), lake, feed)

    map_concurrently(spark, write_next_partition_without_ledger_entry, bronze_dfs)
    backfill(spark, lake, bronze_dfs)
    return reconcile_backfill(spark, lake, bronze_dfs)


BACKFILL_RECONCILIATION_SQL = f"""
SELECT dataset, ingestion_date, if(ingestion_date <= DATE '2025-06-30', 1, 2) AS attempt,
       count(*) AS bronze_rows, count(*) AS silver_rows, count(revenue) AS revenue_rows
FROM (SELECT 'Reiseveranstalter', ingestion_date, erloeswert_tsd_eur FROM {sql.operator_silver()}
      UNION ALL SELECT 'Airports', ingestion_date, erloeswert_tsd_eur FROM {sql.route_silver()}
      UNION ALL SELECT 'Vertriebskanal', ingestion_date, erloeswert_tsd_eur FROM {sql.channel_silver()}
     ) AS silver(dataset, ingestion_date, revenue)
GROUP BY ALL
"""


def replace_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the channel feed, overwriting matching date partitions in the history, and return the table."""
    lake = create_lake_with_history(spark, data_dir)
    build_silver(read_input(spark, data_dir, "channel_feed"), lake, SALES_CHANNELS)
    return read_silver(spark, lake, SALES_CHANNELS)


HISTORY_WITH_FEED_DATES_SQL = f"""
FROM channel_history WHERE ingestion_date NOT IN (SELECT ingestion_date FROM channel_feed)
UNION ALL FROM {sql.channel_silver()}
"""


def append_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the channel feed to the stored history, and return totals by ingestion date."""
    lake = create_lake_with_history(spark, data_dir)
    # A DataFrame's file listing is fixed at creation, so this remains a snapshot from before the append.
    before_df = read_silver(spark, lake, SALES_CHANNELS).select(
        INGESTION_DATE, lit(True).alias("before")
    )
    build_silver(
        read_input(spark, data_dir, "channel_feed"),
        lake,
        SALES_CHANNELS,
        overwrite=False,
    )
    rows_before = count("before")
    rows_after = count_if(col("before").isNull())
    return (
        union_by_name([before_df, read_silver(spark, lake, SALES_CHANNELS)])
        .groupBy(INGESTION_DATE)
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("rows_added"),
            rows_after.alias("rows_after"),
            sum_passengers().alias("passengers"),
            sum_revenue().alias("revenue"),
        )
    )


APPENDED_TOTALS_SQL = f"""
SELECT ingestion_date, count(*) FILTER (old) AS rows_before, count(*) FILTER (NOT old) AS rows_added,
       count(*) AS rows_after, sum(personenzahl)::DECIMAL(28,2) AS passengers,
       sum(erloeswert_tsd_eur)::DECIMAL(28,3) AS revenue
FROM (SELECT *, true AS old FROM channel_history UNION ALL SELECT *, false FROM {sql.channel_silver()})
GROUP BY ingestion_date
"""


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history in several small batches, compact it, and return statistics per date partition."""
    lake = create_lake(spark)
    history_df = read_input(spark, data_dir, "channel_history")
    hash_bucket = width_bucket(
        F.hash(*history_df.columns), lit(-(2.0**31)), lit(2.0**31), _SMALL_LOADS
    )
    for bucket_id in range(1, _SMALL_LOADS + 1):
        write_silver(
            history_df.filter(hash_bucket == bucket_id),
            lake,
            SALES_CHANNELS,
            overwrite=False,
        )
    file_counts_df = compaction.compact_silver(spark, lake, SALES_CHANNELS)
    partition_stats_df = (
        add_duplicate_flag(read_silver(spark, lake, SALES_CHANNELS), "is_repeat")
        .groupBy(INGESTION_DATE)
        .agg(
            count("*").alias("row_count"),
            count_if(~col("is_repeat")).alias("distinct_rows"),
            sum_passengers().alias("passengers"),
            sum_revenue().alias("revenue"),
        )
    )
    return partition_stats_df.join(file_counts_df, INGESTION_DATE)


# File counts are omitted because they depend on how the batches were written.
DELIVERY_CONTENTS_SQL = """
SELECT ingestion_date, count(*) AS row_count, count(DISTINCT channel_history) AS distinct_rows,
       sum(personenzahl)::DECIMAL(28,2) AS passengers, sum(erloeswert_tsd_eur)::DECIMAL(28,3) AS revenue
FROM channel_history GROUP BY ingestion_date
"""
