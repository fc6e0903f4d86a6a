"""Helpers that create an isolated lake for a job and stage its input data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tourlake.plans.feeds import AIRPORT_ROUTES, SALES_CHANNELS, TOUR_OPERATORS
from tourlake.plans.silver import write_silver
from tourlake.sources.archive import (
    RestoredFile,
    land_files,
    get_loadable_files,
    restore_files,
)
from tourlake.sources.inputs import read_input
from tourlake.sources.lake import Lake
from tourlake.sources.landing import Delivery, list_deliveries
from tourlake.sources.scratch import new_scratch_path
from tourlake.sources.versions import VersionedTable

_FEED_TABLES = {
    TOUR_OPERATORS.dataset: "operator_feed",
    AIRPORT_ROUTES.dataset: "route_feed",
    SALES_CHANNELS.dataset: "channel_feed",
}


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a scratch directory."""
    return Lake.under(new_scratch_path(spark, "lake"))


def create_versioned_table(
    spark: SparkSession, name: str, keys: Sequence[str] = (), scope: Sequence[str] = ()
) -> VersionedTable:
    """Create a versioned table with no committed versions."""
    return VersionedTable(spark, new_scratch_path(spark, name), keys, scope=scope)


def create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and seed its sales-channel silver table with ``channel_history``."""
    lake = create_lake(spark)
    write_silver(read_input(spark, data_dir, "channel_history"), lake, SALES_CHANNELS)
    return lake


def read_bronze_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three bronze feeds, keyed by dataset."""
    return {
        dataset: read_input(spark, data_dir, table)
        for dataset, table in _FEED_TABLES.items()
    }


def archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the archive's ``deliveries`` and ``delivery_records`` tables."""
    return read_input(spark, data_dir, "deliveries"), read_input(
        spark, data_dir, "delivery_records"
    )


def restore_live_files(
    spark: SparkSession, data_dir: str, *datasets: str
) -> list[RestoredFile]:
    """Restore the live files of the given datasets (default: all) to a scratch directory without landing them."""
    deliveries_df, records_df = archive(spark, data_dir)
    live_files_df = get_loadable_files(deliveries_df).filter("live")
    selected_files_df = (
        live_files_df.filter(col("dataset").isin(*datasets))
        if datasets
        else live_files_df
    )
    return restore_files(
        selected_files_df, records_df, new_scratch_path(spark, "restored")
    )


def land_live_files(
    spark: SparkSession, data_dir: str, *datasets: str
) -> tuple[Lake, list[Delivery]]:
    """Stage the live files in a new lake's landing zone, and return the lake and its deliveries."""
    lake = create_lake(spark)
    encodings = land_files(
        spark, restore_live_files(spark, data_dir, *datasets), lake.landing
    )
    return lake, list_deliveries(spark, lake.landing, encodings)


def split_into_two_batches(df: DataFrame, arrival_col: Column) -> list[DataFrame]:
    """Split rows at the mean of ``arrival_col``, which must be numeric, non-null and increase with arrival time."""
    split_point = df.agg(avg(arrival_col)).first()[0]
    return [df.filter(arrival_col <= split_point), df.filter(arrival_col > split_point)]
