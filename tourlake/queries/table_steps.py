"""Individual bronze-to-gold transformations, each run in isolation on a full table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tourlake.names import (
    CHANNEL_SERIES_KEY,
    CORRUPT_RECORD,
    DESTINATION,
    INGESTION_DATE,
    INPUT_FILE,
    PASSENGERS_TYPE,
    RAW_PASSENGERS,
    RAW_REVENUE,
    REVENUE,
    REVENUE_TYPE,
)
from tourlake.operators import cleaning, columns, joins, momentum, quality
from tourlake.operators.figures import list_ingestion_dates
from tourlake.operators.momentum import SERIES_ORDER
from tourlake.plans.feeds import AIRPORT_ROUTES, SALES_CHANNELS, TOUR_OPERATORS
from tourlake.plans.gold import build_gold
from tourlake.plans.silver import read_silver
from tourlake.queries import sql
from tourlake.queries.momentum import MANUAL_RUN
from tourlake.queries.staging import create_lake_with_history, create_lake
from tourlake.reports.bookings import aggregate_monthly_totals
from tourlake.session import map_concurrently
from tourlake.sources import lake, tables
from tourlake.sources.inputs import SCHEMAS, read_input


def _read_channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "channel_history")


def _read_route_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "route_feed")


def _write_snapshots(spark: SparkSession, data_dir: str) -> tuple[str, list[date]]:
    feed_df = read_input(spark, data_dir, "channel_feed")
    bronze_root = create_lake(spark).bronze
    ingestion_dates = list_ingestion_dates(feed_df)

    def write_partition(day: date) -> None:
        lake.write_snapshot(
            feed_df.filter(col(INGESTION_DATE) == day),
            bronze_root,
            SALES_CHANNELS.dataset,
            day,
        )

    map_concurrently(spark, write_partition, ingestion_dates)
    return bronze_root, ingestion_dates


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sales-channel delivery as a bronze snapshot and return the row count per partition."""
    bronze_root, _ = _write_snapshots(spark, data_dir)
    schema = read_input(spark, data_dir, "channel_feed").schema
    bronze_df = tables.read_partitioned_table(
        spark, f"{bronze_root}/{SALES_CHANNELS.dataset}", schema
    )
    return quality.compute_fact_metrics(bronze_df, [INGESTION_DATE])


SNAPSHOT_SIZES_SQL = "SELECT ingestion_date, count(*) AS row_count FROM channel_feed GROUP BY ingestion_date"


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales-channel deliveries as bronze snapshots, then read each back and union them."""
    bronze_root, ingestion_dates = _write_snapshots(spark, data_dir)
    snapshots = map_concurrently(
        spark,
        partial(lake.read_snapshot, spark, bronze_root, SALES_CHANNELS.dataset),
        ingestion_dates,
    )
    return tables.union_all(spark, snapshots, SCHEMAS["channel_feed"])


CHANNEL_BRONZE_SQL = "FROM channel_feed"


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by date and read it back, taking dates from the partition paths."""
    return read_silver(spark, create_lake_with_history(spark, data_dir), SALES_CHANNELS)


CHANNEL_HISTORY_SQL = "FROM channel_history"


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unsorted monthly booking totals clustered by booking month to limit the file count."""
    totals_df = aggregate_monthly_totals(read_input(spark, data_dir, "booking_events"))
    path = f"{create_lake(spark).gold}/figures"
    tables.write_clustered(totals_df, path, "buchungsmonat")
    return tables.read_partitioned_table(spark, path, totals_df.schema)


def ensure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing corrupt-record column to the operator feed, preserving its lineage column."""
    feed_df = read_input(spark, data_dir, "operator_feed")
    return columns.ensure_columns(
        feed_df, {INPUT_FILE: "string", CORRUPT_RECORD: "string"}
    )


FEED_WITH_CORRUPT_RECORD_SQL = (
    "SELECT *, NULL::VARCHAR AS _corrupt_record FROM operator_feed"
)


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the route feed's string columns."""
    return cleaning.trim_strings(_read_route_feed(spark, data_dir))


TRIMMED_ROUTES_SQL = "SELECT trim(COLUMNS(* EXCLUDE (ingestion_date)), ' '), ingestion_date FROM route_feed"


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and reorder the operator feed's columns to match the silver schema, without casting."""
    feed_df = read_input(spark, data_dir, "operator_feed")
    return columns.conform_columns(feed_df, TOUR_OPERATORS.silver_columns)


CONFORMED_OPERATORS_SQL = """
SELECT reiseveranstalter_konzern_ebene AS rv_konzern, reiseveranstalter_marken_ebene AS rv_marke,
       buchungsmonate AS buchungsmonat, reisemonate AS reisemonat, input_file, personenanzahl AS personenzahl,
       erloeswert_tsd_eur_raw AS erloeswert_tsd_eur, ingestion_date
FROM operator_feed
"""


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank airports in the route feed with null."""
    return cleaning.blank_to_null(
        _read_route_feed(spark, data_dir), AIRPORT_ROUTES.keys
    )


NULLED_AIRPORTS_SQL = f"""
SELECT * REPLACE (if({sql.is_blank('abflughafen')}, NULL, abflughafen) AS abflughafen,
                  if({sql.is_blank('zielflughafen')}, NULL, zielflughafen) AS zielflughafen)
FROM route_feed
"""


def missing_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales-channel rows with a missing channel or airline."""
    return quality.find_missing_key_rows(
        read_input(spark, data_dir, "channel_feed"), SALES_CHANNELS.keys
    )


NULL_KEY_ROWS_SQL = (
    "FROM channel_feed WHERE vertriebskanal IS NULL OR fluggesellschaft IS NULL"
)


def invalid_number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route rows whose revenue is not a valid number."""
    return quality.find_invalid_number_rows(
        _read_route_feed(spark, data_dir), RAW_REVENUE
    )


INVALID_REVENUE_ROWS_SQL = (
    f"FROM route_feed WHERE NOT {sql.is_valid_number('erloeswert_tsd_eur_raw')}"
)


def parse_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the channel feed's passenger and revenue columns as decimals."""
    feed_df = read_input(spark, data_dir, "channel_feed")
    return cleaning.parse_decimals(
        feed_df, {RAW_PASSENGERS: PASSENGERS_TYPE, RAW_REVENUE: REVENUE_TYPE}
    )


DECIMAL_MEASURES_SQL = f"""
SELECT * REPLACE ({sql.PASSENGERS} AS personenanzahl, {sql.REVENUE} AS erloeswert_tsd_eur_raw)
FROM channel_feed
"""


def parse_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the route feed's passenger and revenue columns as doubles."""
    return cleaning.parse_doubles(
        _read_route_feed(spark, data_dir), [RAW_PASSENGERS, RAW_REVENUE]
    )


DOUBLE_MEASURES_SQL = f"""
SELECT * REPLACE ({sql.to_double('personenanzahl')} AS personenanzahl,
                  {sql.to_double('erloeswert_tsd_eur_raw')} AS erloeswert_tsd_eur_raw)
FROM route_feed
"""


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the silver route rows with all destination attributes from the airport lookup."""
    airports_df = read_input(spark, data_dir, "airports").withColumnRenamed(
        "flughafen", DESTINATION
    )
    return joins.enrich(
        AIRPORT_ROUTES.clean(_read_route_feed(spark, data_dir)),
        airports_df,
        [DESTINATION],
    )


ROUTES_WITH_DESTINATIONS_SQL = f"""
SELECT * EXCLUDE (flughafen) FROM {sql.route_silver()} LEFT JOIN airports ON flughafen = zielflughafen
"""


def stamp_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a run ID to the history as its data version."""
    return columns.add_data_version(_read_channel_history(spark, data_dir), MANUAL_RUN)


HISTORY_WITH_VERSION_SQL = "SELECT *, 'manual-run' AS data_version FROM channel_history"


def fact_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the month-over-month fact table and return its row count."""
    return quality.compute_fact_metrics(
        build_gold(spark, create_lake_with_history(spark, data_dir))
    )


FACT_SIZE_SQL = (
    f"SELECT count(*) AS row_count FROM {sql.with_revenue_changes('channel_history')}"
)


def _history_with_column_sql(extra_column: str) -> str:
    base_columns = f"{sql.BUSINESS_KEY}, personenzahl, erloeswert_tsd_eur, input_file, ingestion_date"
    return f"SELECT {base_columns}, {extra_column} FROM {sql.with_revenue_changes('channel_history')}"


def previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous revenue in the series to each history row."""
    return momentum.previous_value(
        _read_channel_history(spark, data_dir),
        CHANNEL_SERIES_KEY,
        SERIES_ORDER,
        REVENUE,
    )


PREVIOUS_REVENUE_SQL = _history_with_column_sql("previous_value")


def absolute_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the absolute revenue change to each history row."""
    return momentum.add_absolute_change(
        _read_channel_history(spark, data_dir),
        CHANNEL_SERIES_KEY,
        SERIES_ORDER,
        REVENUE,
    )


ABSOLUTE_CHANGE_SQL = _history_with_column_sql("erloeswert_mom_abs")


def relative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the relative revenue change, as a fraction, to each history row."""
    return momentum.add_relative_change(
        _read_channel_history(spark, data_dir),
        CHANNEL_SERIES_KEY,
        SERIES_ORDER,
        REVENUE,
    )


RELATIVE_CHANGE_SQL = _history_with_column_sql("erloeswert_mom_pct")


def previous_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the history rows that have no previous revenue to compare against."""
    return momentum.add_previous_missing_flag(
        _read_channel_history(spark, data_dir),
        CHANNEL_SERIES_KEY,
        SERIES_ORDER,
        REVENUE,
    )


PREVIOUS_MISSING_SQL = _history_with_column_sql("mom_prev_missing")
