"""Bronze to silver: idempotent loads of typed rows, partitioned by ingestion date."""

import logging
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tourlake.functions.headers import HeaderError
from tourlake.names import INGESTION_DATE
from tourlake.operators.columns import union_by_name
from tourlake.plans.feeds import Feed
from tourlake.session import run_concurrently
from tourlake.sources.lake import Lake, read_snapshots_by_schema
from tourlake.sources.tables import (
    append_partitions,
    truncate_partitions,
    read_partitioned_table,
    replace_partitions,
)

log = logging.getLogger(__name__)


class SilverLoadResult(NamedTuple):
    """Quality metrics for each loaded date and the error for each failed date."""

    quality: dict[date, dict[str, int]]
    failures: dict[date, HeaderError]


def silver_path(lake: Lake, feed: Feed) -> str:
    """Return the path of a feed's silver table."""
    return f"{lake.silver}/{feed.dataset}"


def read_silver(spark: SparkSession, lake: Lake, feed: Feed) -> DataFrame:
    """Read all partitions of a feed's silver table."""
    return read_partitioned_table(spark, silver_path(lake, feed), feed.silver_schema)


def write_silver(
    silver: DataFrame,
    lake: Lake,
    feed: Feed,
    overwrite: bool = True,
    day_count: int | None = None,
) -> None:
    """Overwrite the date partitions present in ``silver``, or append to them if ``overwrite`` is False.

    Pass the number of distinct dates as ``day_count`` so that the input is scanned only once.
    """
    write = replace_partitions if overwrite else append_partitions
    write(silver, silver_path(lake, feed), INGESTION_DATE, day_count)


def count_silver_rows(
    spark: SparkSession, lake: Lake, feed: Feed, days: Collection[date]
) -> dict[date, int]:
    """Count the stored rows for each of the given dates, using the Parquet footers."""
    stored_df = read_silver(spark, lake, feed).filter(
        col(INGESTION_DATE).isin(list(days))
    )
    return dict.fromkeys(days, 0) | dict(
        stored_df.groupBy(INGESTION_DATE).count().collect()
    )


def clear_silver_partitions(
    spark: SparkSession, lake: Lake, feed: Feed, days: Collection[date]
) -> None:
    """Truncate the silver partitions for the given dates."""
    truncate_partitions(
        spark,
        silver_path(lake, feed),
        INGESTION_DATE,
        map(str, days),
        feed.silver_schema,
    )


def build_silver(
    bronze: DataFrame,
    lake: Lake,
    feed: Feed,
    days: Collection[date] | None = None,
    overwrite: bool = True,
) -> dict[date, dict[str, int]]:
    """Clean bronze rows, write them to silver and return quality metrics per ingestion date.

    If ``days`` is given, only those dates are read. In overwrite mode, any without rows are truncated.
    """
    spark = bronze.sparkSession
    if days is not None:
        bronze = bronze.filter(col(INGESTION_DATE).isin(list(days)))
    silver = feed.clean(bronze)
    quality_df = feed.quality_metrics(bronze)
    metric_rows, _ = run_concurrently(
        spark, quality_df.collect, lambda: write_silver(silver, lake, feed, overwrite)
    )
    metric_names = quality_df.columns[1:]
    metrics = {
        day: dict(zip(metric_names, counts)) for day, *counts in sorted(metric_rows)
    }
    empty_days = set(days or ()) - set(metrics)
    metrics |= {day: dict.fromkeys(metric_names, 0) for day in empty_days}
    if overwrite:
        clear_silver_partitions(spark, lake, feed, empty_days)
    for day, counts in metrics.items():
        log.info("silver %s %s: %s", feed.dataset, day, counts)
    return metrics


def load_silver(
    spark: SparkSession,
    lake: Lake,
    feed: Feed,
    days: Collection[date],
    overwrite: bool = True,
) -> SilverLoadResult:
    """Load the given dates from stored bronze snapshots into silver.

    A date that fails header validation does not block the others. In overwrite mode its partition is
    truncated, which also removes rows from earlier loads.
    """
    valid_dfs, failures = [], {}
    for snapshot_days, snapshot_df in read_snapshots_by_schema(
        spark, lake.bronze, feed.dataset, days
    ):
        try:
            valid_dfs.append(feed.select_columns(snapshot_df))
        except HeaderError as error:
            failures.update(dict.fromkeys(snapshot_days, error))
    for day, error in failures.items():
        log.error("silver %s %s failed: %s", feed.dataset, day, error)
    metrics = {}
    if valid_dfs:
        metrics = build_silver(
            union_by_name(valid_dfs), lake, feed, set(days) - set(failures), overwrite
        )
    if overwrite:
        clear_silver_partitions(spark, lake, feed, failures)
    return SilverLoadResult(metrics, failures)
