"""Individual landing-to-bronze steps, each run in isolation on all live files.

Each query shows one step's output on real deliveries, which helps debug unexpected load results.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, lit

from tourlake.functions.headers import HeaderError
from tourlake.functions.text import column
from tourlake.names import CORRUPT_RECORD, INGESTION_DATE, INPUT_FILE
from tourlake.operators import columns, quality
from tourlake.plans.bronze import read_quarantines
from tourlake.queries import sql
from tourlake.queries.staging import archive, land_live_files
from tourlake.session import map_concurrently
from tourlake.sources import lake as layers
from tourlake.sources import landing
from tourlake.sources.archive import decode_records, get_loadable_files
from tourlake.sources.landing import (
    Delivery,
    get_source_headers,
    scan_deliveries,
    read_records,
)
from tourlake.sources.tables import union_all

log = logging.getLogger(__name__)

_FIELDS_SCHEMA = (
    "input_file string, field_names array<string>, field_values array<string>"
)

# Adds the ``stored`` CTE: live files with their headers sanitized for use as column names.
_STORED_CTE = f"""{sql.ARCHIVE},
stored AS (
    SELECT delivery_id, list_transform(headers, lambda name, i: CASE
               WHEN name = '' THEN '_c' || (i - 1)
               WHEN lower(name) IN ('ingestion_date', 'input_file', '_corrupt_record')
                 OR list_position([lower(h) FOR h IN headers], lower(name)) < i THEN name || '_' || (i - 1)
               ELSE name END) AS column_names
    FROM files WHERE live
)"""


def _pack_fields(df: DataFrame, delivery: Delivery, *extra_columns: str) -> DataFrame:
    headers = list(get_source_headers(df))
    return df.select(
        lit(delivery.name).alias(INPUT_FILE),
        lit(headers).alias("field_names"),
        array(*map(column, headers)).alias("field_values"),
        *extra_columns,
    )


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records for each dataset and day as strings, keeping the raw text of malformed records."""
    lake, deliveries = land_live_files(spark, data_dir)

    def read_file(delivery: Delivery) -> DataFrame:
        df = landing.read_delivery(
            spark, lake.landing, delivery.dataset, delivery.day, delivery.encoding
        )
        return _pack_fields(df, delivery, CORRUPT_RECORD).withColumnRenamed(
            CORRUPT_RECORD, "raw_record"
        )

    return union_all(
        spark,
        map_concurrently(spark, read_file, deliveries),
        f"{_FIELDS_SCHEMA}, raw_record string",
    )


ALL_RECORDS_SQL = f"""{_STORED_CTE}
SELECT input_file, column_names AS field_names, field_values, if(good, NULL, text) AS raw_record
FROM records JOIN stored USING (delivery_id)
"""


def read_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each file using its charset and count records containing the Unicode replacement character."""
    lake, deliveries = land_live_files(spark, data_dir)

    def read_file(delivery: Delivery) -> DataFrame:
        df = landing.read_encoded(
            spark, f"{lake.landing}/{delivery.name}", delivery.encoding
        )
        return df.select(
            lit(delivery.name).alias(INPUT_FILE),
            lit(delivery.encoding).alias("charset"),
            concat_ws("", *map(column, df.columns)).alias("text"),
        )

    text_df = union_all(
        spark,
        map_concurrently(spark, read_file, deliveries),
        "input_file string, charset string, text string",
    )
    is_garbled = col("text").contains("\N{REPLACEMENT CHARACTER}")
    return quality.count_defects(
        text_df, {"garbled_rows": is_garbled}, [INPUT_FILE, "charset"]
    )


GARBLED_RECORD_COUNTS_SQL = f"""{sql.ARCHIVE}
SELECT input_file, if(file_encoding = 'ISO-8859-1', file_encoding, 'UTF-8') AS charset, count(*) AS row_count,
       count(*) FILTER (contains(text, chr(65533))) AS garbled_rows
FROM records WHERE live GROUP BY ALL
"""


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its ingestion date and source file name."""
    deliveries = scan_deliveries(spark, land_live_files(spark, data_dir)[1])

    def read_file(delivery: Delivery) -> DataFrame:
        df = columns.add_lineage(
            read_records(spark, delivery), delivery.day, delivery.name
        )
        field_values = array(*map(column, get_source_headers(df))).alias("field_values")
        return df.select(field_values, INGESTION_DATE, INPUT_FILE)

    schema = "field_values array<string>, ingestion_date date, input_file string"
    return union_all(spark, map_concurrently(spark, read_file, deliveries), schema)


RECORDS_WITH_LINEAGE_SQL = f"""{sql.ARCHIVE}
SELECT field_values, ingestion_date, input_file FROM records WHERE live
"""


def split_corrupt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record of every loadable file version with its destination: bronze or quarantine."""
    deliveries_df, records_df = archive(spark, data_dir)
    split_dfs = quality.split_corrupt(
        decode_records(get_loadable_files(deliveries_df), records_df)
    )
    return columns.union_by_name(
        df.select("delivery_id", "record_text", lit(destination).alias("side"))
        for destination, df in zip(("bronze", "quarantine"), split_dfs)
    )


RECORD_SIDES_SQL = f"""{sql.ARCHIVE}
SELECT delivery_id, text AS record_text, if(good, 'bronze', 'quarantine') AS side FROM records WHERE loadable
"""


def write_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each file's malformed records and read them back, without loading valid records."""
    lake, deliveries = land_live_files(spark, data_dir)

    def quarantine_malformed(delivery: Delivery) -> None:
        records_df = columns.add_lineage(
            read_records(spark, delivery), delivery.day, delivery.name
        )
        _, malformed_df = quality.split_corrupt(records_df)
        layers.write_quarantine(
            malformed_df, lake.quarantine, delivery.dataset, delivery.day
        )

    map_concurrently(spark, quarantine_malformed, scan_deliveries(spark, deliveries))
    return read_quarantines(spark, lake).drop("field_names")


def _read_renamed_rows(
    spark: SparkSession, data_dir: str, rename_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``rename_fn`` to each file's valid rows, logging and skipping files that raise ``HeaderError``."""

    def read_and_rename(delivery: Delivery) -> DataFrame | None:
        valid_df, _ = quality.split_corrupt(read_records(spark, delivery))
        try:
            return _pack_fields(rename_fn(valid_df), delivery)
        except HeaderError as error:
            log.error("%s: %s", delivery.name, error)
            return None

    renamed_dfs = map_concurrently(
        spark,
        read_and_rename,
        scan_deliveries(spark, land_live_files(spark, data_dir)[1]),
    )
    return union_all(
        spark, (df for df in renamed_dfs if df is not None), _FIELDS_SCHEMA
    )


def _renamed_rows_sql(names_expr: str, predicate: str = "true") -> str:
    return f"""{_STORED_CTE},
snake AS (SELECT *, {sql.normalized('column_names')} AS snake_names FROM stored),
renamed AS (SELECT delivery_id, snake_names, {names_expr} AS field_names FROM snake)
SELECT input_file, field_names, field_values FROM records JOIN renamed USING (delivery_id)
WHERE good AND {predicate}
"""


_UNIQUE_NAMES_PREDICATE = "list_unique(snake_names) = len(snake_names)"


def rename_by_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rows with the revenue column, if present, renamed to its canonical name."""
    return _read_renamed_rows(spark, data_dir, columns.rename_by_marker)


MARKED_REVENUE_ROWS_SQL = _renamed_rows_sql(
    sql.rename_revenue_header("column_names", *sql.MARKED_REVENUE_PREDICATES)
)


def resolve_garbled_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rows from files whose revenue header can be resolved, even if garbled or renamed."""
    return _read_renamed_rows(spark, data_dir, columns.resolve_garbled_column)


GARBLED_REVENUE_ROWS_SQL = _renamed_rows_sql(
    sql.rename_revenue_header("column_names", *sql.GARBLED_REVENUE_PREDICATES),
    "list_contains(field_names, 'erloeswert_tsd_eur_raw')",
)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rows with snake_case column names, skipping files whose normalized names collide."""
    return _read_renamed_rows(spark, data_dir, columns.normalize_headers)


SNAKE_CASE_ROWS_SQL = _renamed_rows_sql("snake_names", _UNIQUE_NAMES_PREDICATE)


def resolve_normalized_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``normalize_headers``, then resolve the revenue column from the snake_case names."""
    return _read_renamed_rows(
        spark,
        data_dir,
        lambda df: columns.resolve_normalized_column(columns.normalize_headers(df)),
    )


NORMALIZED_REVENUE_ROWS_SQL = _renamed_rows_sql(
    sql.rename_revenue_header("snake_names", *sql.NORMALIZED_REVENUE_PREDICATES),
    _UNIQUE_NAMES_PREDICATE,
)
