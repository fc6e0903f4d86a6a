"""Landing to bronze: store every delivery as strings with lineage, and quarantine malformed records."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit
from pyspark.sql.types import StructType

from tourlake.functions.headers import to_bronze_headers
from tourlake.functions.text import column
from tourlake.names import INGESTION_DATE, INPUT_FILE
from tourlake.operators.columns import (
    add_lineage,
    conform_columns,
    union_by_name,
    rename_by_marker,
)
from tourlake.operators.quality import record_count_aggregates
from tourlake.plans.feeds import normalized_bronze_headers
from tourlake.session import map_concurrently
from tourlake.sources import files
from tourlake.sources.lake import (
    Lake,
    quarantine_folder,
    read_snapshots_by_schema,
    read_quarantine,
    snapshot_folder,
    write_quarantine,
    write_snapshot,
)
from tourlake.sources.landing import (
    Delivery,
    get_source_headers,
    scan_deliveries,
    read_valid_and_malformed,
)
from tourlake.sources.scratch import temporary_folder
from tourlake.sources.tables import (
    create_empty_dataframe,
    read_partitioned_table,
    read_schema,
    union_all,
)

log = logging.getLogger(__name__)

_LINEAGE_SCHEMA = "ingestion_date date, input_file string"
_FIELDS_SCHEMA = "field_names array<string>, field_values array<string>"


class RecordCounts(NamedTuple):
    """Valid and malformed record counts for one delivery."""

    ok_rows: int = 0
    err_rows: int = 0


def ingest_delivery(
    spark: SparkSession, lake: Lake, delivery: Delivery
) -> RecordCounts:
    """Overwrite one day's bronze and quarantine partitions with ``delivery``, even if it is empty.

    Each record is parsed once. Malformed records are read from the output staged by ``scan_deliveries``.
    """
    with temporary_folder(spark, "ingest") as temp_dir:
        [delivery] = scan_deliveries(spark, [delivery], temp_dir)
        counts = RecordCounts(delivery.contents.ok_rows, delivery.contents.err_rows)
        dfs = read_valid_and_malformed(spark, delivery)
        valid_df, malformed_df = (
            add_lineage(df, delivery.day, delivery.name) for df in dfs
        )
        write_snapshot(
            rename_by_marker(valid_df), lake.bronze, delivery.dataset, delivery.day
        )
        quarantine_partition = lake.quarantine, delivery.dataset, delivery.day
        if counts.err_rows or files.exists(
            spark, quarantine_folder(*quarantine_partition)
        ):
            write_quarantine(malformed_df, *quarantine_partition)
    log.info("bronze %s: ok_rows=%d err_rows=%d", delivery.name, *counts)
    return counts


def ingest_deliveries(
    spark: SparkSession, lake: Lake, deliveries: Sequence[Delivery]
) -> list[RecordCounts]:
    """Ingest deliveries concurrently. Each has its own schema, so each is written separately."""
    with temporary_folder(spark, "ingest") as temp_dir:
        scanned_deliveries = scan_deliveries(spark, deliveries, temp_dir)
        return map_concurrently(
            spark,
            lambda delivery: ingest_delivery(spark, lake, delivery),
            scanned_deliveries,
        )


def clear_bronze_partition(
    spark: SparkSession, lake: Lake, dataset: str, day: date
) -> None:
    """Truncate one day's bronze and quarantine partitions, if they exist."""
    if files.exists(spark, folder := snapshot_folder(lake.bronze, dataset, day)):
        empty_df = create_empty_dataframe(spark, read_schema(spark, folder))
        if files.exists(spark, quarantine_folder(lake.quarantine, dataset, day)):
            write_quarantine(empty_df, lake.quarantine, dataset, day)
        write_snapshot(empty_df, lake.bronze, dataset, day)


def list_bronze_datasets(spark: SparkSession, lake: Lake) -> list[str]:
    """List the datasets in the bronze layer."""
    return [
        entry.name for entry in files.list_folder(spark, lake.bronze) if entry.is_folder
    ]


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all bronze datasets into one DataFrame, with each row's headers and values as two arrays."""

    def read_dataset(dataset: str) -> list[DataFrame]:
        return [
            _pack_fields(df, dataset)
            for _, df in read_snapshots_by_schema(spark, lake.bronze, dataset)
        ]

    dfs_per_dataset = map_concurrently(
        spark, read_dataset, list_bronze_datasets(spark, lake)
    )
    dfs = (df for dataset_dfs in dfs_per_dataset for df in dataset_dfs)
    return union_all(spark, dfs, f"dataset string, {_LINEAGE_SCHEMA}, {_FIELDS_SCHEMA}")


def _pack_fields(df: DataFrame, dataset: str) -> DataFrame:
    headers = get_source_headers(df)
    field_names = [
        header or None for header in to_bronze_headers(list(headers.values()))
    ]
    return df.select(
        lit(dataset).alias("dataset"),
        INGESTION_DATE,
        INPUT_FILE,
        lit(field_names).cast("array<string>").alias("field_names"),
        array(*map(column, headers)).alias("field_values"),
    )


def read_quarantines(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the quarantined records of all datasets."""
    dfs = (
        read_quarantine(spark, lake.quarantine, dataset).withColumn(
            "dataset", lit(dataset)
        )
        for dataset in list_bronze_datasets(spark, lake)
    )
    return union_all(
        spark,
        dfs,
        f"dataset string, {_LINEAGE_SCHEMA}, raw_record string, {_FIELDS_SCHEMA}",
    )


def count_stored_records(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count ``ok_rows`` and ``err_rows`` per dataset and day from the stored files."""
    date_schema = StructType().add(INGESTION_DATE, "date")
    valid_dfs = (
        read_partitioned_table(
            spark, f"{lake.bronze}/{dataset}", date_schema
        ).withColumn("dataset", lit(dataset))
        for dataset in list_bronze_datasets(spark, lake)
    )
    malformed_df = read_quarantines(spark, lake).select(
        "dataset", INGESTION_DATE, lit(1).alias("bad")
    )
    return (
        union_by_name([malformed_df, *valid_dfs])
        .groupBy("dataset", INGESTION_DATE)
        .agg(*record_count_aggregates("bad"))
    )


def merge_deliveries(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame:
    """Union a dataset's bronze deliveries into one DataFrame, handling schema drift.

    Columns are matched by normalised header, never by position. If a delivery has duplicate headers,
    the first is used. Columns missing from a delivery are filled with nulls.
    """
    dfs = []
    for _, df in read_snapshots_by_schema(spark, lake.bronze, dataset):
        headers = get_source_headers(df)
        column_mapping = {INGESTION_DATE: INGESTION_DATE, INPUT_FILE: INPUT_FILE}
        for target, source in zip(
            normalized_bronze_headers(list(headers.values())), headers
        ):
            column_mapping.setdefault(target, source)
        dfs.append(conform_columns(df, column_mapping))
    return union_all(spark, dfs, _LINEAGE_SCHEMA)
