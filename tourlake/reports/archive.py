"""Reports on the archive of landed files, including superseded versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    col,
    count_if,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
)

from tourlake.functions.headers import normalized
from tourlake.functions.records import split_fields
from tourlake.names import INGESTION_DATE, REVENUE
from tourlake.operators.quality import compute_ingest_metrics
from tourlake.plans.feeds import FEEDS
from tourlake.sources.archive import decode_records, decode_header, get_loadable_files


def count_records_per_file(
    deliveries_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Count the valid and malformed records in each loadable file."""
    files_df = get_loadable_files(deliveries_df)
    counts_df = compute_ingest_metrics(
        decode_records(files_df, records_df), ["delivery_id"]
    )
    metadata_df = files_df.select("delivery_id", "dataset", INGESTION_DATE)
    return metadata_df.join(counts_df, "delivery_id", "left").fillna(0)


def detect_schema_drift(deliveries_df: DataFrame) -> DataFrame:
    """Compare each file's normalised header with the expected columns, for the three known feeds."""
    expected_headers = map_from_arrays(
        lit(list(FEEDS)),
        lit([[*feed.bronze_columns[:-1], REVENUE] for feed in FEEDS.values()]),
    )
    headers_df = (
        get_loadable_files(deliveries_df)
        .filter(col("dataset").isin(*FEEDS))
        .withColumns(
            {
                "expected": expected_headers[col("dataset")],
                "found": transform(split_fields(decode_header()), normalized),
            }
        )
    )
    expected = col("expected")
    actual = col("found")
    duplicates = F.filter(
        actual, lambda name, i: array_contains(F.slice(actual, 1, i), name)
    )
    return headers_df.select(
        "delivery_id",
        "dataset",
        sort_array(array_except(expected, actual)).alias("missing"),
        sort_array(array_except(actual, expected)).alias("unexpected"),
        sort_array(array_distinct(duplicates)).alias("repeated"),
        (array_intersect(actual, expected) != array_intersect(expected, actual)).alias(
            "reordered"
        ),
        (actual == expected).alias("conforms"),
    )


def diff_corrected_files(deliveries_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the records whose count differs between a corrected file and its previous version.

    Each record is counted as "after" for its own file and as "before" for the next version, so a
    single aggregation compares all versions. Files that were never corrected are not decoded.
    """
    previous_id, current_id, next_id = map(
        col, ("previous_delivery_id", "delivery_id", "next_delivery_id")
    )
    versions_df = get_loadable_files(deliveries_df).filter(
        previous_id.isNotNull() | next_id.isNotNull()
    )
    diff_sides = [
        struct(
            new_id.alias("delivery_id"),
            old_id.alias("previous_delivery_id"),
            lit(is_after).alias("after"),
        )
        for new_id, old_id, is_after in (
            (current_id, previous_id, True),
            (next_id, current_id, False),
        )
    ]
    return (
        decode_records(versions_df, records_df)
        .select("record_text", "file_name", inline(array(*diff_sides)))
        .dropna()
        .groupBy("delivery_id", "record_text", "previous_delivery_id", "file_name")
        .agg(
            count_if(~col("after")).alias("rows_before"),
            count_if("after").alias("rows_after"),
        )
        .filter(col("rows_before") != col("rows_after"))
    )
