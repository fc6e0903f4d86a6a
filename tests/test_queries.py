"""Tests for each job against its reference SQL."""

import re

import pytest
from tests.hostile_tables import write_tables
from tourlake.queries import (
    bookings,
    business,
    file_steps,
    ingestion,
    momentum,
    predictions,
    quality,
    silver,
    streams,
    table_steps,
    warehouse,
)

STEP_REFERENCE_SQL = {
    file_steps.read_delivery: file_steps.ALL_RECORDS_SQL,
    file_steps.read_encoded: file_steps.GARBLED_RECORD_COUNTS_SQL,
    file_steps.add_lineage: file_steps.RECORDS_WITH_LINEAGE_SQL,
    file_steps.split_corrupt: file_steps.RECORD_SIDES_SQL,
    file_steps.write_quarantine: ingestion.QUARANTINED_RECORDS_SQL,
    file_steps.rename_by_marker: file_steps.MARKED_REVENUE_ROWS_SQL,
    file_steps.resolve_garbled_column: file_steps.GARBLED_REVENUE_ROWS_SQL,
    file_steps.normalize_headers: file_steps.SNAKE_CASE_ROWS_SQL,
    file_steps.resolve_normalized_column: file_steps.NORMALIZED_REVENUE_ROWS_SQL,
    table_steps.write_snapshot: table_steps.SNAPSHOT_SIZES_SQL,
    table_steps.read_snapshot: table_steps.CHANNEL_BRONZE_SQL,
    table_steps.read_history: table_steps.CHANNEL_HISTORY_SQL,
    table_steps.write_clustered: bookings.MONTHLY_FIGURES_SQL,
    table_steps.ensure_columns: table_steps.FEED_WITH_CORRUPT_RECORD_SQL,
    table_steps.trim_strings: table_steps.TRIMMED_ROUTES_SQL,
    table_steps.conform_columns: table_steps.CONFORMED_OPERATORS_SQL,
    table_steps.blank_to_null: table_steps.NULLED_AIRPORTS_SQL,
    table_steps.missing_key_rows: table_steps.NULL_KEY_ROWS_SQL,
    table_steps.invalid_number_rows: table_steps.INVALID_REVENUE_ROWS_SQL,
    table_steps.parse_decimals: table_steps.DECIMAL_MEASURES_SQL,
    table_steps.parse_doubles: table_steps.DOUBLE_MEASURES_SQL,
    table_steps.enrich: table_steps.ROUTES_WITH_DESTINATIONS_SQL,
    table_steps.stamp_version: table_steps.HISTORY_WITH_VERSION_SQL,
    table_steps.fact_metrics: table_steps.FACT_SIZE_SQL,
    table_steps.previous_value: table_steps.PREVIOUS_REVENUE_SQL,
    table_steps.absolute_change: table_steps.ABSOLUTE_CHANGE_SQL,
    table_steps.relative_change: table_steps.RELATIVE_CHANGE_SQL,
    table_steps.previous_missing: table_steps.PREVIOUS_MISSING_SQL,
}
# Run-dependent columns that the reference SQL omits. Other tests cover them.
COLUMNS_NOT_IN_SQL = {
    momentum.refresh_gold: ["data_version"],
    momentum.withdraw_deliveries: ["data_version"],
    streams.stream_booking_momentum: ["data_version"],
    silver.compact_silver: ["files_before", "files_after"],
}
# Jobs that switch execution strategy when keys are skewed or a lookup table is too large to broadcast.
SIZE_DEPENDENT = [
    momentum.booking_momentum,
    momentum.gold_build,
    momentum.refresh_gold,
    momentum.withdraw_deliveries,
    momentum.momentum_latest_only,
    momentum.operator_momentum,
    momentum.preview_fact_changes,
    ingestion.ingest_metrics,
    ingestion.diff_corrected_deliveries,
    quality.standardize_labels,
    quality.link_route_operators,
    quality.duplicate_keys,
    quality.flag_anomalies,
    quality.clip_anomalies,
    quality.misplaced_decimals,
    quality.delivery_drift,
    warehouse.star_schema,
    warehouse.upsert_silver,
    business.operator_market_share,
    business.channel_concentration,
    business.enrich_route_regions,
    business.convert_revenue_currency,
    bookings.cancellation_cohorts,
    bookings.enrich_booking_source,
    bookings.agency_chain_rollup,
]
# Jobs whose control flow depends on a value computed from the input data.
ROW_DEPENDENT = [
    ingestion.audit_deliveries,
    ingestion.repair_quarantine,
    silver.resume_backfill,
    silver.compact_silver,
    momentum.refresh_gold,
    quality.clip_anomalies,
    quality.suggest_quality_rules,
    warehouse.figures_as_of,
    bookings.agency_chain_rollup,
    predictions.forecast_revenue,
    predictions.predict_cancellations,
    predictions.impute_revenue,
    predictions.cluster_destination_seasons,
    streams.stream_booking_state,
]


def name_of(job) -> str:
    return job.__name__


@pytest.mark.parametrize("job", ROW_DEPENDENT, ids=name_of)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, {})).collect() == []
