"""Read the two-table archive of landed files and replay it into a landing folder.

``deliveries`` has one row per file with its name, declared charset and header. ``delivery_records``
has one row per record. Files with the same name are versions, and the latest loadable one is ``live``.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    length,
    lit,
    regexp_replace,
    when,
)

from tourlake.functions.charsets import BYTE_ORDER_MARK, LATIN_1, UTF_8
from tourlake.functions.records import (
    extract_dataset,
    extract_ingestion_date,
    decode,
    field_count,
)
from tourlake.names import CORRUPT_RECORD, INGESTION_DATE
from tourlake.operators.joins import join_lookup
from tourlake.session import map_concurrently
from tourlake.sources import files
from tourlake.sources.landing import Delivery, list_parts, open_delivery

_RECORDS_PER_PART = 1_000_000


class RestoredFile(NamedTuple):
    """Metadata for a file restored from the archive."""

    delivery_id: int
    name: str
    declared_encoding: str | None
    has_header: bool
    path: str

    @property
    def encoding(self) -> str:
        """The charset of the archived bytes: ISO-8859-1 if exactly that was declared, else UTF-8."""
        return LATIN_1 if self.declared_encoding == LATIN_1 else UTF_8


def get_loadable_files(deliveries_df: DataFrame) -> DataFrame:
    """Return the files that have a valid name and a non-empty header.

    Adds ``dataset``, ``ingestion_date``, ``live`` and the ids of the previous and next versions.
    """
    version_window = Window.partitionBy("file_name").orderBy("delivery_id")
    return (
        deliveries_df.withColumns(
            {
                "dataset": extract_dataset("file_name"),
                INGESTION_DATE: extract_ingestion_date("file_name"),
            }
        )
        .filter(col(INGESTION_DATE).isNotNull() & (length("header_bytes") > 0))
        .withColumns(
            {
                "previous_delivery_id": lag("delivery_id").over(version_window),
                "next_delivery_id": lead("delivery_id").over(version_window),
            }
        )
        .withColumn("live", col("next_delivery_id").isNull())
    )


def decode_header() -> Column:
    """Decode an archived file's header and strip any byte order mark."""
    return regexp_replace(
        decode("header_bytes", "file_encoding"), rf"\A{BYTE_ORDER_MARK}", ""
    )


def decode_records(deliveries_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Join non-empty records to their file metadata in ``deliveries_df`` and decode them.

    Adds ``record_text``, and sets ``_corrupt_record`` where the field count differs from the header's.
    """
    text = col("record_text")
    field_counts_df = deliveries_df.withColumn(
        "_width", field_count(decode_header())
    ).drop("header_bytes")
    return (
        join_lookup(
            records_df.filter(length("record_bytes") > 0),
            field_counts_df,
            ["delivery_id"],
        )
        .withColumn("record_text", decode("record_bytes", "file_encoding"))
        .withColumn(CORRUPT_RECORD, when(field_count(text) != col("_width"), text))
        .drop("_width")
    )


def restore_files(
    deliveries_df: DataFrame, records_df: DataFrame, folder: str
) -> list[RestoredFile]:
    """Restore archived files byte for byte into a new ``folder``, partitioned by delivery id.

    Records are range partitioned, so multiple tasks write a large file as consecutive part files.
    Only file metadata is collected to the driver.
    """
    has_header = coalesce(length("header_bytes") > 0, lit(False))
    file_rows = deliveries_df.select(
        "delivery_id", "file_name", "file_encoding", has_header
    ).collect()
    headers_df = deliveries_df.filter(col("header_bytes").isNotNull()).select(
        "delivery_id", col("header_bytes").alias("record_bytes")
    )
    matched_records_df = join_lookup(
        records_df, deliveries_df.select("delivery_id"), ["delivery_id"], "left_semi"
    )
    # A header has a null record_id, so it sorts before the records of its file.
    lines_df = matched_records_df.unionByName(headers_df, allowMissingColumns=True)
    (
        lines_df.repartitionByRange("delivery_id", "record_id")
        .sortWithinPartitions("delivery_id", "record_id")
        .select("delivery_id", col("record_bytes").cast("string"))
        .write.option("maxRecordsPerFile", _RECORDS_PER_PART)
        .partitionBy("delivery_id")
        .text(folder)
    )
    return sorted(
        RestoredFile(*row, f"{folder}/delivery_id={row.delivery_id}")
        for row in file_rows
    )


def open_restored(spark: SparkSession, file: RestoredFile) -> Delivery:
    """Open a restored file in place as a ``Delivery`` with its original file name."""
    if file.has_header:
        return replace(open_delivery(spark, file.path, file.encoding), name=file.name)
    parts = list_parts(spark, file.path) if files.exists(spark, file.path) else ()
    return Delivery(file.name, parts, file.encoding)


def land_files(
    spark: SparkSession, restored_files: Sequence[RestoredFile], landing_dir: str
) -> dict[str, str]:
    """Move restored files to ``landing_dir`` under their original names and return charsets by name."""

    def move_to_landing(file: RestoredFile) -> None:
        parts = list_parts(spark, file.path)
        files.rename(
            spark,
            parts[0].path if len(parts) == 1 else file.path,
            f"{landing_dir}/{file.name}",
        )

    files.make_folder(spark, landing_dir)
    map_concurrently(spark, move_to_landing, restored_files)
    return {file.name: file.encoding for file in restored_files}
