"""Maintain the SCD Type 2 agency dimension from master data that can arrive late."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, struct, trim, when

from tourlake.names import (
    AGENCY,
    AGENCY_NAME,
    BOOKING_SOURCE,
    ENTRY_ID,
    HEAD_OFFICE,
    EFFECTIVE_FROM,
)
from tourlake.sources.versions import VersionedTable

_TRACKED_COLUMNS = (AGENCY_NAME, HEAD_OFFICE, BOOKING_SOURCE)


def merge_agency_entries(table: VersionedTable, entries: DataFrame) -> None:
    """Upsert a batch of entries into ``table``, which is keyed by agency. Batches may arrive in any order.

    The table keeps each day's entry with the highest ID even if it changes nothing, because a late-arriving
    earlier entry can make it the start of a period. Only the batch's agencies are recomputed, and
    each is deduplicated to one row per day before the window functions run.
    """
    updates = entries.filter(col(AGENCY).isNotNull()).select(
        AGENCY,
        col(EFFECTIVE_FROM).alias("valid_from"),
        ENTRY_ID,
        trim(AGENCY_NAME).alias(AGENCY_NAME),
        HEAD_OFFICE,
        BOOKING_SOURCE,
    )
    if table.exists():
        existing_entries = table.read().join(
            updates.select(AGENCY).distinct(), AGENCY, "left_semi"
        )
        updates = updates.unionByName(existing_entries.select(*updates.columns))
    daily_entries = (
        updates.groupBy(AGENCY, "valid_from")
        .agg(F.max(struct(ENTRY_ID, *_TRACKED_COLUMNS)).alias("entry"))
        .select(AGENCY, "valid_from", "entry.*")
    )
    agency_window = Window.partitionBy(AGENCY)
    attributes = struct(*_TRACKED_COLUMNS)
    has_changed = ~attributes.eqNullSafe(
        lag(attributes).over(agency_window.orderBy("valid_from"))
    )
    later_days_window = agency_window.orderBy(desc("valid_from")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_start = F.min(when(col("starts_period"), col("valid_from"))).over(
        later_days_window
    )
    table.upsert(
        daily_entries.withColumn("starts_period", has_changed).withColumn(
            "valid_to", next_start
        )
    )


def build_agency_periods(table: VersionedTable) -> DataFrame:
    """Return one row per agency and validity period. ``valid_to`` is exclusive, and null for the current period."""
    is_current = col("valid_to").isNull().alias("is_current")
    return (
        table.read()
        .filter("starts_period")
        .select(AGENCY, "valid_from", "valid_to", is_current, *_TRACKED_COLUMNS)
    )
