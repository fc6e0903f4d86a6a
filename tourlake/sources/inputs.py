"""Schemas and reader for the job input tables, stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_LINEAGE_FIELDS = "input_file string, ingestion_date date"
_RAW_FACT_FIELDS = (
    "buchungsmonate string, reisemonate string, personenanzahl string, "
    f"erloeswert_tsd_eur_raw string, {_LINEAGE_FIELDS}"
)
_CHANNEL_LABEL_FIELDS = (
    "vertriebskanal string, produkttyp string, fluggesellschaft string"
)
_MEASURE_FIELDS = "personenzahl decimal(18,2), erloeswert_tsd_eur decimal(18,3)"

SCHEMAS = {
    # The archive of landed files: one row per file, and one per CSV record.
    "deliveries": (
        "delivery_id bigint, file_name string, arrived_at timestamp, file_encoding string, "
        "header_bytes binary"
    ),
    "delivery_records": "record_id bigint, delivery_id bigint, record_bytes binary",
    # Bronze tables for the three feeds.
    "operator_feed": (
        f"reiseveranstalter_konzern_ebene string, reiseveranstalter_marken_ebene string, {_RAW_FACT_FIELDS}"
    ),
    "route_feed": (
        f"reiseveranstalter_x_trad_ string, abflughafen string, zielflughafen string, {_RAW_FACT_FIELDS}"
    ),
    "channel_feed": f"{_CHANNEL_LABEL_FIELDS}, {_RAW_FACT_FIELDS}",
    # Silver table for the sales channel feed.
    "channel_history": (
        f"{_CHANNEL_LABEL_FIELDS}, buchungsmonat string, reisemonat string, {_MEASURE_FIELDS}, {_LINEAGE_FIELDS}"
    ),
    # Individual bookings and the agencies that sell them. Rows sharing an event_id are exact duplicates.
    "booking_events": (
        "event_id bigint, booking_id bigint, event_type string, event_time timestamp, "
        f"received_at timestamp, agenturnummer bigint, {_CHANNEL_LABEL_FIELDS}, tarif string, "
        f"reisedatum date, {_MEASURE_FIELDS}"
    ),
    "agency_feed": (
        "entry_id bigint, agenturnummer bigint, agenturname string, zentrale bigint, "
        "buchungsquelle string, gueltig_ab date"
    ),
    # Lookup tables.
    "airports": (
        "flughafen string, flughafenname string, land string, zielregion string, waehrung string"
    ),
    "fx_rates": "waehrung string, kursdatum date, kurs decimal(18,6)",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
