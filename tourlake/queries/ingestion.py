"""Jobs that audit landed files and ingest them into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from tourlake.functions.months import utc_date
from tourlake.functions.records import extract_ingestion_date
from tourlake.names import INGESTION_DATE, INPUT_FILE
from tourlake.operators.columns import ensure_columns
from tourlake.plans import audit, bronze, repair
from tourlake.plans.feeds import SALES_CHANNELS
from tourlake.plans.runner import require_bronze, run_deliveries
from tourlake.queries import sql
from tourlake.queries.staging import archive, land_live_files, create_lake
from tourlake.reports import archive as archive_reports
from tourlake.session import create_local_dataframe, map_concurrently
from tourlake.sources.archive import open_restored, restore_files
from tourlake.sources.inputs import read_input

# Columns that the data provider has added to the sales-channel feed or renamed over time.
_LATER_CHANNEL_COLUMNS = ("wert_tsd_eur", "naechte", "buchungs_quelle")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every live file and return the valid rows written to bronze."""
    lake, deliveries = land_live_files(spark, data_dir)
    bronze.ingest_deliveries(spark, lake, deliveries)
    return bronze.read_bronze(spark, lake)


BRONZE_ROWS_SQL = f"""{sql.ARCHIVE}
SELECT dataset, ingestion_date, input_file, [nullif(h, '') FOR h IN bronze_headers] AS field_names,
       field_values
FROM records WHERE live AND good
"""


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every live file and return the malformed records written to quarantine."""
    lake, deliveries = land_live_files(spark, data_dir)
    bronze.ingest_deliveries(spark, lake, deliveries)
    return bronze.read_quarantines(spark, lake).drop("field_names")


QUARANTINED_RECORDS_SQL = f"""{sql.ARCHIVE}
SELECT dataset, ingestion_date, input_file, text AS raw_record, field_values
FROM records WHERE live AND NOT good
"""


def repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every live file, replay malformed records that can be realigned, and return all repair outcomes."""
    lake, deliveries = land_live_files(spark, data_dir)
    require_bronze(run_deliveries(spark, lake, deliveries, gold=False))
    outcomes_df = repair.repair_quarantine(spark, lake)
    return outcomes_df.select(
        "dataset", INGESTION_DATE, INPUT_FILE, "raw_record", "outcome", "field_values"
    )


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and malformed records in each archived file version."""
    return archive_reports.count_records_per_file(*archive(spark, data_dir))


RECORD_COUNTS_SQL = f"""{sql.ARCHIVE}
SELECT delivery_id, dataset, ingestion_date, ok_rows, err_rows FROM counted WHERE loadable
"""


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every archived file and report the days between its ingestion date and its arrival.

    Versions of a file share the same name, so each is restored under its delivery ID.
    """
    deliveries_df, records_df = archive(spark, data_dir)
    restored_files = restore_files(
        deliveries_df, records_df, create_lake(spark).landing
    )
    opened_files = map_concurrently(
        spark, lambda file: open_restored(spark, file), restored_files
    )
    audit_results = audit.inspect_deliveries(spark, opened_files)
    audit_rows = (
        (file.delivery_id, *result)
        for file, result in zip(restored_files, audit_results)
    )
    days_late = datediff(
        utc_date("arrived_at"), extract_ingestion_date("file_name")
    ).alias("days_late")
    report_df = create_local_dataframe(
        spark, audit_rows, f"delivery_id bigint, {audit.AUDIT_SCHEMA}"
    )
    return report_df.join(deliveries_df.select("delivery_id", days_late), "delivery_id")


FILE_VERDICTS_SQL = f"""{sql.ARCHIVE}
SELECT delivery_id, file_name,
       (SELECT coalesce(sum(octet_length(bytes) + 1), 0)::BIGINT FROM lines
        WHERE lines.delivery_id = counted.delivery_id) AS size_bytes,
       ok_rows + err_rows AS record_count,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'wrong_type'
            WHEN ingestion_date IS NULL THEN 'bad_name'
            WHEN headers IS NULL OR ok_rows + err_rows = 0 THEN 'empty'
            WHEN undecodable THEN 'bad_encoding'
            ELSE 'ok' END AS verdict,
       ({sql.utc_day('arrived_at')} - ingestion_date)::INT AS days_late
FROM counted
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the headers of each archived file version with its feed's expected schema."""
    return archive_reports.detect_schema_drift(
        read_input(spark, data_dir, "deliveries")
    )


SCHEMA_DRIFT_SQL = f"""{sql.ARCHIVE},
agreed(dataset, labels) AS (VALUES
    ('Vertriebskanal', ['vertriebskanal', 'produkttyp', 'fluggesellschaft']),
    ('Reiseveranstalter', ['reiseveranstalter_konzern_ebene', 'reiseveranstalter_marken_ebene']),
    ('Airports', ['reiseveranstalter_x_trad_', 'abflughafen', 'zielflughafen'])
), compared AS (
    SELECT delivery_id, dataset, {sql.normalized('headers')} AS found,
           labels || ['buchungsmonate', 'reisemonate', 'personenanzahl', 'erloeswert_tsd_eur'] AS expected,
           [list_position(found, e) FOR e IN expected IF list_contains(found, e)] AS places
    FROM files JOIN agreed USING (dataset) WHERE loadable
)
SELECT delivery_id, dataset,
       list_sort([e FOR e IN expected IF NOT list_contains(found, e)]) AS missing,
       list_sort(list_distinct([f FOR f IN found IF NOT list_contains(expected, f)])) AS unexpected,
       list_sort(list_distinct([f FOR f IN found IF len([g FOR g IN found IF g = f]) > 1])) AS repeated,
       places <> list_sort(places) AS reordered, found = expected AS conforms
FROM compared
"""


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sales-channel files and read them as one table, merging their schemas."""
    lake, deliveries = land_live_files(spark, data_dir, SALES_CHANNELS.dataset)
    bronze.ingest_deliveries(spark, lake, deliveries)
    merged_df = bronze.merge_deliveries(spark, lake, SALES_CHANNELS.dataset)
    column_types = dict.fromkeys(
        [*SALES_CHANNELS.bronze_columns, *_LATER_CHANNEL_COLUMNS], "string"
    )
    return ensure_columns(merged_df, column_types).select(
        *column_types, INPUT_FILE, INGESTION_DATE
    )


_MERGED_COLUMNS = ", ".join(
    f"field_values[list_position(bronze_names, '{name}')] AS {name}"
    for name in (
        "vertriebskanal",
        "produkttyp",
        "fluggesellschaft",
        *sql.RAW_FACT_COLUMNS,
        *_LATER_CHANNEL_COLUMNS,
    )
)
MERGED_DELIVERIES_SQL = f"""{sql.ARCHIVE}
SELECT {_MERGED_COLUMNS}, input_file, ingestion_date
FROM records WHERE live AND good AND dataset = 'Vertriebskanal'
"""


def diff_corrected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that each corrected file added or removed."""
    return archive_reports.diff_corrected_files(*archive(spark, data_dir))


CORRECTION_DIFFERENCES_SQL = f"""{sql.ARCHIVE},
pairs AS (
    SELECT delivery_id, file_name,
           lag(delivery_id) OVER (PARTITION BY file_name ORDER BY delivery_id) AS previous_delivery_id
    FROM files WHERE loadable QUALIFY previous_delivery_id IS NOT NULL
)
SELECT p.delivery_id, r.text AS record_text, p.previous_delivery_id, p.file_name,
       count(*) FILTER (r.delivery_id = p.previous_delivery_id) AS rows_before,
       count(*) FILTER (r.delivery_id = p.delivery_id) AS rows_after
FROM pairs p JOIN records r USING (file_name)
GROUP BY ALL HAVING rows_before <> rows_after
"""
