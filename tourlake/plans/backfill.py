"""Resumable backfill of the silver layer from historical deliveries."""

import logging
from collections.abc import Mapping
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from tourlake.names import INGESTION_DATE, REVENUE
from tourlake.operators.columns import union_by_name
from tourlake.operators.figures import list_ingestion_dates
from tourlake.plans.feeds import FEEDS
from tourlake.plans.silver import read_silver, write_silver
from tourlake.session import create_local_dataframe, map_concurrently
from tourlake.sources import files
from tourlake.sources.lake import Lake
from tourlake.sources.tables import list_partition_folders, read_partitioned_table

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = "ingestion_date date, attempt int, dataset string"


def _ledger_path(lake: Lake) -> str:
    return f"{lake.silver}/backfill_ledger"


def read_ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the completed deliveries, each with the attempt that completed it."""
    return read_partitioned_table(
        spark, _ledger_path(lake), StructType.fromDDL(_LEDGER_SCHEMA)
    )


def backfill(
    spark: SparkSession,
    lake: Lake,
    bronze: Mapping[str, DataFrame],
    until: date = date.max,
    days_per_step: int = 100,
) -> int:
    """Build silver for all deliveries through ``until`` that are not in the ledger, and return their count.

    ``bronze`` maps each dataset to its DataFrame. Dates are recorded in the ledger only after they are
    written, and writes overwrite, so an interrupted batch is reprocessed without creating duplicates.
    """
    completed = {
        (row.dataset, row[INGESTION_DATE]) for row in read_ledger(spark, lake).collect()
    }

    def list_pending_days(dataset: str) -> list[date]:
        return [
            day
            for day in list_ingestion_dates(bronze[dataset])
            if (dataset, day) not in completed
        ]

    pending_days = dict(zip(bronze, map_concurrently(spark, list_pending_days, bronze)))
    if not any(pending_days.values()):
        return 0
    attempt = len(list_partition_folders(spark, _ledger_path(lake), "attempt")) + 1
    attempt_path = f"{_ledger_path(lake)}/attempt={attempt}"
    files.make_folder(spark, attempt_path)

    def backfill_dataset(dataset: str) -> int:
        feed = FEEDS[dataset]
        days_to_process = [day for day in pending_days[dataset] if day <= until]
        for days in batched(days_to_process, days_per_step):
            write_silver(
                feed.clean(bronze[dataset].filter(col(INGESTION_DATE).isin(*days))),
                lake,
                feed,
            )
            ledger_entries = create_local_dataframe(
                spark, ({INGESTION_DATE: day} for day in days), "ingestion_date date"
            )
            ledger_entries.coalesce(1).write.mode("append").parquet(
                f"{attempt_path}/dataset={dataset}"
            )
            log.info(
                "backfill attempt %d: %s is done up to %s", attempt, dataset, days[-1]
            )
        return len(days_to_process)

    return sum(map_concurrently(spark, backfill_dataset, pending_days))


def reconcile_backfill(
    spark: SparkSession, lake: Lake, bronze: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each delivery's bronze and stored silver row counts, and the attempt that completed it."""

    def union_layers(dataset: str) -> DataFrame:
        bronze_df = bronze[dataset].select(INGESTION_DATE, lit(1).alias("in_bronze"))
        silver_df = read_silver(spark, lake, FEEDS[dataset]).select(
            INGESTION_DATE, col(REVENUE).isNotNull().alias("has_revenue")
        )
        return union_by_name([bronze_df, silver_df]).withColumn("dataset", lit(dataset))

    combined_df = union_by_name(
        [read_ledger(spark, lake), *map_concurrently(spark, union_layers, bronze)]
    )
    return combined_df.groupBy("dataset", INGESTION_DATE).agg(
        F.min("attempt").alias("attempt"),
        count("in_bronze").alias("bronze_rows"),
        count("has_revenue").alias("silver_rows"),
        count_if("has_revenue").alias("revenue_rows"),
    )
