"""Per-delivery storage statistics for each layer of the lake."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tourlake.functions.records import build_file_name
from tourlake.names import INPUT_FILE
from tourlake.plans.admission import held_bytes
from tourlake.plans.bronze import count_stored_records
from tourlake.plans.feeds import FEEDS
from tourlake.plans.gold import read_fact
from tourlake.plans.silver import count_silver_rows
from tourlake.session import run_concurrently
from tourlake.sources.lake import Lake


class StorageStats(NamedTuple):
    """Stored row and byte counts for one dataset and ingestion date."""

    bronze_rows: int
    error_rows: int
    silver_rows: int
    gold_rows: int
    held_bytes: int


def collect_storage_stats(
    spark: SparkSession, lake: Lake, deliveries: Collection[tuple[str, date]]
) -> dict[tuple[str, date], StorageStats]:
    """Collect statistics for each dataset and date from the stored files rather than from run metrics."""
    days = {day for _, day in deliveries}
    file_names = [build_file_name(*delivery) for delivery in deliveries]
    fact_df = read_fact(spark, lake).filter(col(INPUT_FILE).isin(file_names))
    bronze_counts, silver_counts, gold_counts = run_concurrently(
        spark,
        lambda: {
            (dataset, day): counts
            for dataset, day, *counts in count_stored_records(spark, lake).collect()
        },
        lambda: {
            dataset: count_silver_rows(spark, lake, feed, days)
            for dataset, feed in FEEDS.items()
        },
        lambda: dict(fact_df.groupBy(INPUT_FILE).count().collect()),
    )
    return {
        (dataset, day): StorageStats(
            *bronze_counts.get((dataset, day), (0, 0)),
            silver_counts.get(dataset, {}).get(day, 0),
            gold_counts.get(build_file_name(dataset, day), 0),
            held_bytes(spark, lake, dataset, day) if lake.holding else 0,
        )
        for dataset, day in deliveries
    }
