"""Lake layer paths and I/O for the per-delivery bronze and quarantine partitions."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, map_filter, map_keys, map_values
from pyspark.sql.types import StructType

from tourlake.names import CORRUPT_RECORD, INGESTION_DATE, INPUT_FILE
from tourlake.session import map_concurrently
from tourlake.sources.tables import (
    create_empty_dataframe,
    list_partition_folders,
    read_schema,
    write_schema,
)


@dataclass(frozen=True)
class Lake:
    """Root paths of the lake's layers.

    Malformed records are written to ``errors`` if set, otherwise alongside the valid rows in bronze.
    ``holding`` is only required for runs that put suspect files on hold.
    """

    landing: str
    bronze: str
    silver: str
    gold: str
    errors: str | None = None
    holding: str | None = None

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return the default layout, with each layer directly under ``root``."""
        layer_paths = (
            f"{root}/{layer}" for layer in ("landing", "bronze", "silver", "gold")
        )
        return cls(*layer_paths, holding=f"{root}/holding")

    @property
    def quarantine(self) -> str:
        return self.errors or self.bronze


def snapshot_folder(root: str, dataset: str, day: date) -> str:
    """Return the partition path for a delivery's valid rows (bronze) or raw file (holding)."""
    return f"{root}/{dataset}/{INGESTION_DATE}={day}"


def quarantine_folder(root: str, dataset: str, day: date) -> str:
    """Return the partition path for a delivery's malformed records."""
    return f"{root}/{dataset}/_errors/{INGESTION_DATE}={day}"


def write_snapshot(df: DataFrame, root: str, dataset: str, day: date) -> None:
    """Write a delivery's rows as Parquet, overwriting the partition for that day."""
    folder = snapshot_folder(root, dataset, day)
    df.write.mode("overwrite").parquet(folder)
    write_schema(df, folder)


def read_snapshot(spark: SparkSession, root: str, dataset: str, day: date) -> DataFrame:
    """Read a delivery's rows with their stored schema, without listing other partitions."""
    folder = snapshot_folder(root, dataset, day)
    return spark.read.schema(read_schema(spark, folder)).parquet(folder)


def stored_days(spark: SparkSession, root: str, dataset: str) -> list[date]:
    """Return the sorted ingestion dates of a dataset's partitions in a layer."""
    return sorted(
        map(
            date.fromisoformat,
            list_partition_folders(spark, f"{root}/{dataset}", INGESTION_DATE),
        )
    )


def read_snapshots_by_schema(
    spark: SparkSession, root: str, dataset: str, days: Iterable[date] | None = None
) -> list[tuple[list[date], DataFrame]]:
    """Read a dataset's snapshots with one scan per distinct schema, returning ``(days, df)`` pairs."""
    days = stored_days(spark, root, dataset) if days is None else list(days)
    schemas = map_concurrently(
        spark, lambda day: read_schema(spark, snapshot_folder(root, dataset, day)), days
    )
    days_by_schema: dict[StructType, list[date]] = defaultdict(list)
    for day, schema in zip(days, schemas):
        days_by_schema[schema].append(day)
    return [
        (
            schema_days,
            spark.read.schema(schema).parquet(
                *(snapshot_folder(root, dataset, day) for day in schema_days)
            ),
        )
        for schema, schema_days in days_by_schema.items()
    ]


def write_quarantine(
    df: DataFrame, root: str, dataset: str, day: date, mode: str = "overwrite"
) -> None:
    """Write a delivery's malformed records as JSON Lines, keeping nulls so that every header appears."""
    df.write.mode(mode).option("ignoreNullFields", False).json(
        quarantine_folder(root, dataset, day)
    )


def read_quarantine(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read a dataset's quarantine as lineage columns, ``raw_record``, ``field_names`` and ``field_values``.

    Parsing lines as maps lets one scan read deliveries with different headers. It also preserves the raw
    text, which the JSON reader would treat as its own corrupt record column and set to null.
    """
    folders = list_partition_folders(spark, f"{root}/{dataset}/_errors", INGESTION_DATE)
    if folders:
        lines_df = spark.read.text(list(folders.values()))
    else:
        lines_df = create_empty_dataframe(spark, StructType().add("value", "string"))
    record = col("record")
    fields = map_filter(
        record, lambda name, _: ~name.isin(INGESTION_DATE, INPUT_FILE, CORRUPT_RECORD)
    )
    return lines_df.select(
        from_json("value", "map<string,string>").alias("record")
    ).select(
        record[INGESTION_DATE].cast("date").alias(INGESTION_DATE),
        record[INPUT_FILE].alias(INPUT_FILE),
        record[CORRUPT_RECORD].alias("raw_record"),
        map_keys(fields).alias("field_names"),
        map_values(fields).alias("field_values"),
    )
