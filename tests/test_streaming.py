"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import FEB, JAN, list_data_files, write_landing_file
from tests.compare import assert_matches_sql, assert_rows_equal
from tourlake.names import BOOKING_ID, DATA_VERSION
from tourlake.operators.momentum import booking_momentum
from tourlake.plans import gold
from tourlake.plans.bronze import count_stored_records
from tourlake.plans.compaction import compact_silver
from tourlake.queries import streams
from tourlake.session import create_local_dataframe
from tourlake.sources.inputs import SCHEMAS, read_input
from tourlake.sources.versions import VersionedTable
from tourlake.streaming import bookings, landing
from tourlake.streaming.alerts import maintain_alerts
from tourlake.streaming.momentum import maintain_momentum
from tourlake.streaming.runs import read_parquet_stream


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to a source directory and returns a new stream over it."""

    def append_and_read_stream(df):
        df.write.mode("append").parquet(str(tmp_path / "inbox"))
        return read_parquet_stream(spark, str(tmp_path / "inbox"), df.schema)

    return append_and_read_stream


@pytest.fixture
def crash_after(monkeypatch):
    """Return a helper that runs a job and injects a failure right after the named function completes."""

    def run_with_failure(target, func_name, job):
        original_func = getattr(target, func_name)

        def call_then_fail(*args):
            original_func(*args)
            raise ValueError("stopped by the test")

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="by the test"
        ):
            patched.setattr(target, func_name, call_then_fail)
            job()

    return run_with_failure


@pytest.mark.parametrize(
    ("aggregate", "keys", "expected"),
    [
        pytest.param(
            bookings.daily_totals,
            bookings.DAILY_KEY,
            streams.DAILY_BOOKINGS_SQL,
            id="daily",
        ),
        pytest.param(
            bookings.booking_states,
            [BOOKING_ID],
            streams.BOOKING_STATES_SQL,
            id="states",
        ),
    ],
)
def test_out_of_order_events_are_counted_exactly_once_across_restart(
    spark,
    hostile_dir,
    tmp_path,
    progress,
    arrive,
    crash_after,
    aggregate,
    keys,
    expected,
):
    table = VersionedTable(spark, str(tmp_path / "table"), keys)

    def run_stream(events_df):
        bookings.upsert_streaming_aggregate(
            aggregate(arrive(events_df)), table, progress
        )

    first_df, second_df, third_df = read_input(
        spark, hostile_dir, "booking_events"
    ).randomSplit([1.0] * 3, seed=1)
    run_stream(first_df)
    crash_after(VersionedTable, "upsert", lambda: run_stream(second_df))
    run_stream(third_df.union(first_df))
    assert_matches_sql(table.read(), expected, hostile_dir)


def test_fact_table_matches_batch_result_after_out_of_order_input_and_restart(
    spark, hostile_dir, lake, progress, arrive, crash_after
):
    def run_stream(df):
        maintain_momentum(arrive(df), lake, progress)

    first_df, second_df, third_df = read_input(
        spark, hostile_dir, "channel_feed"
    ).randomSplit([1.0] * 3, seed=1)
    run_stream(first_df)
    crash_after(gold, "materialize", lambda: run_stream(second_df))
    run_stream(third_df)
    assert_matches_sql(
        gold.read_fact(spark, lake).drop(DATA_VERSION),
        streams.FEED_MOMENTUM_SQL,
        hostile_dir,
    )


def test_later_valid_rows_downgrade_then_clear_alert(spark, tmp_path, progress, arrive):
    alerts_table = VersionedTable(spark, str(tmp_path / "alerts"))
    for revenue, row_count, expected in [
        (None, 1, [("reject",)]),
        ("2", 9, [("hold",)]),
        ("2", 10, []),
    ]:
        row = ("X", "AAA", "BBB", "202412", "202507", "1", revenue, "a.csv", JAN)
        maintain_alerts(
            arrive(
                create_local_dataframe(spark, [row] * row_count, SCHEMAS["route_feed"])
            ),
            alerts_table,
            progress,
        )
        assert_rows_equal(alerts_table.read().select("severity"), expected)


def test_landing_files_are_ingested_exactly_once(spark, lake, progress, crash_after):
    def run_ingestion():
        return landing.ingest_new_deliveries(spark, lake, progress)

    write_landing_file(lake, "Orte_20250209.csv", "Ort;Nächte", "Köln;2", "malformed")
    write_landing_file(lake, "notes [draft].txt", "not a delivery")
    assert run_ingestion() == ["Orte_20250209.csv"]

    Path(lake.landing, "Orte_20250109.csv").mkdir()
    write_landing_file(lake, "Orte_20250109.csv/part-0", "Ort", "Bonn")
    write_landing_file(lake, "Orte_20250109.csv/part-1", "Ulm")
    crash_after(landing, "ingest_deliveries", run_ingestion)
    assert run_ingestion() == ["Orte_20250109.csv"]

    files_before = list_data_files(lake.bronze)
    assert run_ingestion() == []
    assert list_data_files(lake.bronze) == files_before
    assert_rows_equal(
        count_stored_records(spark, lake), [("Orte", JAN, 2, 0), ("Orte", FEB, 1, 1)]
    )
