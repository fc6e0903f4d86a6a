"""Tests for full builds and incremental refreshes of the gold fact table."""

import re
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    make_bronze_df,
    list_data_files,
    make_sales_row,
    largest_task_rows,
    make_series_df,
    get_physical_plan,
    make_silver_df,
)
from tests.compare import assert_rows_equal
from tourlake.names import BOOKING_MONTH, CHANNEL, DATA_VERSION, MOM_ABS
from tourlake.operators import joins
from tourlake.operators.momentum import booking_momentum
from tourlake.plans import gold
from tourlake.plans.feeds import SALES_CHANNELS
from tourlake.plans.silver import read_silver, write_silver
from tourlake.queries import table_steps
from tourlake.session import settings
from tourlake.sources import tables
from tourlake.sources.scratch import materialize


def read_mom_changes(spark, lake):
    return gold.read_fact(spark, lake).select(BOOKING_MONTH, MOM_ABS, DATA_VERSION)


def list_partition_files(lake, month):
    return list_data_files(Path(gold.fact_path(lake), f"{BOOKING_MONTH}={month}"))


@pytest.fixture
def built(spark, lake):
    """Return a lake with gold built for a single series, with one booking month per delivery."""
    silver_df = make_silver_df(
        spark,
        make_sales_row("202401", 10, JAN),
        make_sales_row("202403", 30, FEB),
        make_sales_row("202404", 70, MAR),
    )
    write_silver(silver_df, lake, SALES_CHANNELS)
    gold.build_gold(spark, lake, "first")
    return lake


def test_build_accepts_arbitrary_booking_month_strings(spark, lake):
    months = [
        "000000",
        "202401",
        "2024-01",
        "other",
        "a/b=%20",
        "März",
        "9" * 400,
        None,
    ]
    write_silver(
        make_silver_df(spark, *(make_sales_row(month, 1) for month in [*months, ""])),
        lake,
        SALES_CHANNELS,
    )
    fact_df = gold.build_gold(spark, lake).select(BOOKING_MONTH, DATA_VERSION)
    assert_rows_equal(fact_df, [(month, "2025-01-09") for month in [*months, None]])
    assert (
        len(list_partition_files(lake, "000000"))
        == len(list_partition_files(lake, "2024-01"))
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_multi_task_build_writes_one_file_per_month(spark, lake):
    rows = (
        make_sales_row(month, 1, channel=str(channel))
        for month in ("202401", "202402")
        for channel in range(50)
    )
    write_silver(make_silver_df(spark, *rows), lake, SALES_CHANNELS)
    assert gold.build_gold(spark, lake).count() == 100
    assert len(list_data_files(lake.gold)) == 2


def test_writes_one_file_per_month_above_open_file_limit(spark, lake, open_files):
    rows = (
        make_sales_row(str(month), 1, channel=str(channel))
        for month in range(70)
        for channel in range(3)
    )
    with settings(spark, {"spark.sql.files.openCostInBytes": 1}):
        write_silver(make_silver_df(spark, *rows), lake, SALES_CHANNELS)
        assert gold.build_gold(spark, lake).count() == 210
    assert open_files == [64, 64]
    assert len(list_data_files(lake.gold)) == 70


def test_read_fact_prunes_partitions_by_month(spark, built):
    fact_df = gold.read_fact(spark, built, ["202403", "März"])
    assert_rows_equal(fact_df.select(BOOKING_MONTH, MOM_ABS), [("202403", 20)])
    assert "PartitionFilters: []" not in get_physical_plan(fact_df)


def test_rebuild_preserves_partitions_missing_from_silver(spark, built):
    write_silver(
        make_silver_df(spark, make_sales_row("202402", 25, JAN)), built, SALES_CHANNELS
    )
    gold.build_gold(spark, built, "next")
    assert_rows_equal(
        read_mom_changes(spark, built),
        [
            ("202401", None, "first"),
            ("202402", None, "next"),
            ("202403", 5, "next"),
            ("202404", 40, "next"),
        ],
    )


def test_late_row_rewrites_only_its_own_and_successor_partitions(spark, built):
    unaffected_files = list_partition_files(built, "202401") | list_partition_files(
        built, "202404"
    )
    gold.apply_deliveries(
        make_bronze_df(spark, make_sales_row("202402", 25, APR)), built, "late"
    )
    assert_rows_equal(
        read_mom_changes(spark, built),
        [
            ("202401", None, "first"),
            ("202402", 15, "late"),
            ("202403", 5, "late"),
            ("202404", 40, "first"),
        ],
    )
    assert unaffected_files < list_data_files(built.gold)


def test_unchanged_redelivery_rewrites_no_gold_files(spark, built):
    files_before = list_data_files(built.gold)
    gold.apply_deliveries(
        make_bronze_df(spark, make_sales_row("202403", 30, FEB)), built, "again"
    )
    assert list_data_files(built.gold) == files_before


def test_redelivery_with_changed_key_recomputes_original_series(spark, built):
    gold.apply_deliveries(
        make_bronze_df(spark, make_sales_row("202401", 5, FEB, travel=None)),
        built,
        "moved",
    )
    assert_rows_equal(
        read_mom_changes(spark, built),
        [("202401", None, "moved"), ("202401", None, "moved"), ("202404", 60, "moved")],
    )


def test_withdrawal_drops_emptied_partition(spark, built):
    gold.withdraw_deliveries(spark, built, [FEB], "withdrawn")
    assert_rows_equal(
        read_mom_changes(spark, built),
        [("202401", None, "first"), ("202404", 60, "withdrawn")],
    )


def test_retry_recovers_from_failure_before_gold_refresh(spark, built, monkeypatch):
    def failing_refresh(*_):
        raise ConnectionError

    redelivery_df = make_bronze_df(
        spark, make_sales_row("202405", 5, FEB, travel="202512")
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(gold, "refresh_gold", failing_refresh)
        gold.apply_deliveries(redelivery_df, built, "died")
    gold.apply_deliveries(redelivery_df, built, "again")
    assert_rows_equal(
        read_mom_changes(spark, built),
        [("202401", None, "first"), ("202404", 60, "again"), ("202405", None, "again")],
    )


def test_default_data_version_ignores_withdrawn_dates(spark, built):
    gold.withdraw_deliveries(spark, built, [MAR])
    assert_rows_equal(
        gold.build_gold(spark, built).select(DATA_VERSION).distinct(), [("2025-02-09",)]
    )


def test_refresh_skips_older_partitions_and_unaffected_series(
    spark, built, monkeypatch
):
    gold.apply_deliveries(
        make_bronze_df(spark, make_sales_row("202404", 1, APR, channel="Laden")), built
    )
    # Corrupt the older partitions so that the refresh fails if it reads them.
    for path, _ in list_partition_files(built, "202401") | list_partition_files(
        built, "202403"
    ):
        path.write_bytes(b"no Parquet")
    input_counts = []
    original_momentum = gold.booking_momentum

    def spy_momentum(silver_df, run_id):
        input_counts.append(silver_df.count())
        return original_momentum(silver_df, run_id)

    monkeypatch.setattr(gold, "booking_momentum", spy_momentum)
    gold.apply_deliveries(
        make_bronze_df(spark, make_sales_row("202405", 75, date(2025, 5, 9))), built
    )
    assert input_counts == [4]
    assert_rows_equal(
        gold.read_fact(spark, built, ["202404", "202405"]).select(MOM_ABS),
        [(None,), (40,), (5,)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_refresh_avoids_shuffle_joins(spark, built, written_plans):
    gold.apply_deliveries(
        make_bronze_df(spark, make_sales_row("202402", 25, APR)), built, "late"
    )
    assert written_plans
    assert not [
        plan
        for plan in written_plans
        if "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    ]
    assert_rows_equal(
        gold.read_fact(spark, built).select(MOM_ABS), [(None,), (15,), (5,), (40,)]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_rows", [0, 100])
def test_large_build_scans_silver_once_for_sample_and_once_for_fact(
    spark, lake, reads, hot_rows
):
    silver_df = make_series_df(spark, 500, hot_rows)
    write_silver(silver_df, lake, SALES_CHANNELS)
    fact_df = gold.build_gold(spark, lake, "first")
    assert sum(lake.silver in files for files in reads) == 2
    assert_rows_equal(fact_df, booking_momentum(silver_df, "first", hot={}))


@pytest.mark.usefixtures("as_if_large")
def test_large_refresh_scans_scratch_tables_at_most_twice(
    spark, built, tmp_path, reads
):
    feed_df = materialize(
        make_bronze_df(spark, make_sales_row("202402", 25, APR)), str(tmp_path / "feed")
    )
    gold.apply_deliveries(feed_df, built, "late")
    # The join prefilter is the only scratch table that is read together with silver.
    prefilter_files = next(
        files for files in reads if built.silver in files and "/refresh-" in files
    )
    scratch_reads = (
        set(re.findall(r"/(?:moved|refresh)-\w+/table-\w+", files)) for files in reads
    )
    scan_counts = Counter(
        table
        for read in scratch_reads
        for table in read
        if table not in prefilter_files
    )
    assert list(scan_counts.values()) == [2, 2, 2]
    assert sum("/feed/" in files for files in reads) == 3


@pytest.mark.usefixtures("as_if_large")
def test_refresh_matches_rebuild_with_malformed_months_and_duplicates(spark, built):
    # The malformed months are synthetic test data.
    malformed_rows = [
        make_sales_row(month, None, APR, None, None)
        for month in (None, "", "other", "a/b")
    ]
    for rows in (
        malformed_rows * 2 + [make_sales_row("202403/", 5, APR)],
        malformed_rows,
        [make_sales_row("202404", 70, APR)],
    ):
        gold.apply_deliveries(make_bronze_df(spark, *rows), built)
        rebuilt_df = booking_momentum(
            read_silver(spark, built, SALES_CHANNELS), "rebuilt", hot={}
        )
        expected_df = rebuilt_df.replace("", None, BOOKING_MONTH).drop(DATA_VERSION)
        assert_rows_equal(gold.read_fact(spark, built).drop(DATA_VERSION), expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_empty_feed_rewrites_no_gold_files(spark, built):
    files_before = list_data_files(built.gold)
    gold.apply_deliveries(materialize(make_bronze_df(spark)), built)
    assert list_data_files(built.gold) == files_before


def test_refresh_keeps_all_booking_months_above_travel_month_limit(
    spark, built, monkeypatch
):
    monkeypatch.setattr(gold, "_MAX_LISTED_MONTHS", 1)
    late_rows = (
        make_sales_row(str(202301 + offset), 1, APR, travel=str(offset))
        for offset in range(8)
    )
    gold.apply_deliveries(make_bronze_df(spark, *late_rows), built)
    assert gold.read_fact(spark, built).count() == 11


@pytest.mark.usefixtures("as_if_large")
def test_writes_one_silver_file_per_date_above_open_file_limit(spark, lake):
    days = [JAN + timedelta(offset) for offset in range(3)]
    with settings(spark, {tables.MAX_OPEN_FILES_KEY: 2}):
        gold.apply_deliveries(
            make_bronze_df(
                spark, *(make_sales_row("202401", 1, day) for day in days * 4)
            ),
            lake,
        )
    assert len(list_data_files(lake.silver)) == 3


def test_refresh_matches_rebuild_despite_prefilter_false_positives(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_ROWS", 1)
    channels = [None, *map(str, range(60))]
    rows = (
        make_sales_row(month, 10, channel=channel)
        for month in ("202401", "202403")
        for channel in channels
    )
    write_silver(make_silver_df(spark, *rows), lake, SALES_CHANNELS)
    gold.build_gold(spark, lake)
    unaffected_files = list_partition_files(lake, "202401")
    late_rows = (
        make_sales_row("202402", 25, FEB, channel) for channel in channels[:30]
    )
    gold.apply_deliveries(make_bronze_df(spark, *late_rows), lake)
    rebuilt_df = booking_momentum(read_silver(spark, lake, SALES_CHANNELS), "rebuilt")
    assert_rows_equal(
        gold.read_fact(spark, lake).drop(DATA_VERSION), rebuilt_df.drop(DATA_VERSION)
    )
    assert list_partition_files(lake, "202401") == unaffected_files


@pytest.mark.usefixtures("as_if_large")
def test_series_with_same_labels_are_colocated_except_for_hot_keys(spark):
    row_counts = {"Laden": 15, "Web": 60}
    rows = (
        make_sales_row("202401", 1, JAN, channel, str(month))
        for channel in row_counts
        for month in range(row_counts[channel])
    )
    fact_df = booking_momentum(make_silver_df(spark, *rows), "first").withColumn(
        "task", spark_partition_id()
    )
    channel_partitions = {(row[CHANNEL], row.task) for row in fact_df.collect()}
    assert sorted(channel for channel, _ in channel_partitions) == [
        "Laden",
        *["Web"] * 4,
    ]


@pytest.mark.parametrize(
    ("small_file", "gathered_rows", "files"), [("1", 1, 2), ("4m", 11, 1)]
)
def test_withdrawal_shuffles_unaffected_rows_only_from_small_files(
    spark, lake, monkeypatch, small_file, gathered_rows, files
):
    unaffected_rows = (
        make_sales_row("202402", 1, FEB, str(channel)) for channel in range(10)
    )
    silver_df = make_silver_df(
        spark,
        make_sales_row("202401", 10, JAN),
        make_sales_row("202402", 30, FEB),
        *unaffected_rows,
    )
    write_silver(silver_df, lake, SALES_CHANNELS)
    gold.build_gold(spark, lake, "first")
    shuffled_counts = []
    original_arrange = tables.arrange

    def spy_arrange(df, by, cluster):
        shuffled_counts.append(df.count())
        return original_arrange(df, by, cluster)

    monkeypatch.setattr(tables, "arrange", spy_arrange)
    with settings(spark, {"spark.sql.files.openCostInBytes": small_file}):
        gold.withdraw_deliveries(spark, lake, [JAN], "withdrawn")
    assert shuffled_counts == [gathered_rows]
    assert len(list_partition_files(lake, "202402")) == files
    assert_rows_equal(
        read_mom_changes(spark, lake),
        [("202402", None, "withdrawn"), *[("202402", None, "first")] * 10],
    )


def test_fact_metrics_writes_and_counts_without_sorting_by_partition(
    spark, tmp_path, open_files
):
    history_df = make_silver_df(
        spark,
        make_sales_row("202401", 1),
        make_sales_row("202401", 1),
        make_sales_row(None, None, FEB),
    )
    history_df.write.parquet(str(tmp_path / "channel_history.parquet"))
    assert_rows_equal(table_steps.fact_metrics(spark, str(tmp_path)), [(3,)])
    assert open_files == [64, 64]


def test_fact_metrics_bounds_task_size_for_long_history(
    spark, tmp_path, monkeypatch, task_rows
):
    make_series_df(spark, 8_000).write.parquet(
        str(tmp_path / "channel_history.parquet")
    )
    max_task_sizes = []
    original_write = gold.write_clustered

    def spy_write(fact_df, *args):
        max_task_sizes.append(largest_task_rows(fact_df))
        original_write(fact_df, *args)

    monkeypatch.setattr(gold, "write_clustered", spy_write)
    assert_rows_equal(table_steps.fact_metrics(spark, str(tmp_path)), [(8_000,)])
    assert max(max_task_sizes) < 2 * task_rows
