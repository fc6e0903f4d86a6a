"""Tests for silver layer writes, backfills and compaction."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import bool_or, col, count, date_add, lit, udf

from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    make_bronze_df,
    list_data_files,
    make_sales_row,
    get_physical_plan,
    make_silver_df,
)
from tests.compare import assert_rows_equal
from tourlake.functions.headers import HeaderError
from tourlake.names import CHANNEL, INGESTION_DATE, RAW_REVENUE, REVENUE
from tourlake.plans import backfill
from tourlake.plans.compaction import compact_silver
from tourlake.plans.feeds import SALES_CHANNELS
from tourlake.plans.silver import (
    build_silver,
    clear_silver_partitions,
    read_silver,
    silver_path,
    write_silver,
)
from tourlake.queries import silver as silver_queries
from tourlake.sources import files, tables


def read_silver_revenue(spark, lake):
    return read_silver(spark, lake, SALES_CHANNELS).select(INGESTION_DATE, REVENUE)


def list_partition_files(lake, day):
    return list_data_files(
        Path(silver_path(lake, SALES_CHANNELS), f"{INGESTION_DATE}={day}")
    )


@pytest.fixture
def loaded(spark, lake):
    """Return a lake with January and February partitions in silver."""
    write_silver(
        make_silver_df(
            spark, make_sales_row("202412", 1, JAN), make_sales_row("202501", 2, FEB)
        ),
        lake,
        SALES_CHANNELS,
    )
    return lake


@pytest.fixture
def arriving(spark):
    """Return bronze rows for an existing partition (February) and a new one (March)."""
    return make_bronze_df(
        spark,
        make_sales_row("202501", 20, FEB, channel=None),
        make_sales_row("202502", 30, MAR),
    )


def test_load_overwrites_only_incoming_partitions(spark, loaded, arriving):
    january_files = list_partition_files(loaded, JAN)
    for _ in range(2):
        metrics = build_silver(arriving, loaded, SALES_CHANNELS)
        assert_rows_equal(
            read_silver_revenue(spark, loaded), [(JAN, 1), (FEB, 20), (MAR, 30)]
        )
    assert metrics == {
        FEB: {"row_count": 1, "null_key_cols": 1},
        MAR: {"row_count": 1, "null_key_cols": 0},
    }
    assert list_partition_files(loaded, JAN) == january_files


@pytest.mark.usefixtures("as_if_large")
def test_overwrite_repartitions_when_dates_exceed_concurrent_writer_limit(
    spark, loaded
):
    january_files = list_partition_files(loaded, JAN)
    days = [FEB + timedelta(offset) for offset in range(70)]
    write_silver(
        make_silver_df(spark, *(make_sales_row("202501", 7, day) for day in days * 4)),
        loaded,
        SALES_CHANNELS,
    )
    assert [len(list_partition_files(loaded, day)) for day in days] == [1] * 70
    assert list_partition_files(loaded, JAN) == january_files
    assert_rows_equal(
        read_silver_revenue(spark, loaded), [(JAN, 1), *((day, 7) for day in days * 4)]
    )


def test_append_preserves_existing_files(spark, loaded, arriving):
    files_before = list_data_files(loaded.silver)
    build_silver(arriving, loaded, SALES_CHANNELS, overwrite=False)
    assert_rows_equal(
        read_silver_revenue(spark, loaded), [(JAN, 1), (FEB, 2), (FEB, 20), (MAR, 30)]
    )
    assert files_before < list_data_files(loaded.silver)


@pytest.mark.usefixtures("as_if_large")
def test_large_append_avoids_sort_and_restores_session_config(
    spark, loaded, arriving, open_files
):
    original_conf = spark.conf.getAll
    build_silver(arriving.coalesce(1), loaded, SALES_CHANNELS, overwrite=False)
    assert open_files == [64]
    assert spark.conf.getAll == original_conf
    assert_rows_equal(
        read_silver_revenue(spark, loaded), [(JAN, 1), (FEB, 2), (FEB, 20), (MAR, 30)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_multi_partition_write_starts_before_task_finishes_reading(spark, lake):
    silver_dir = Path(lake.silver)
    # Without padding, the Python worker would buffer all UDF results until the last row.
    write_started_udf = udf(
        lambda _: str(any(silver_dir.rglob("part-*"))).ljust(20_000),
        "string",
        useArrow=False,
    )
    date_col = date_add(lit(JAN), (col("id") % 3).cast("int")).alias(INGESTION_DATE)
    input_df = spark.range(3_000, numPartitions=1).select(
        date_col, write_started_udf("id").startswith("True").alias("begun")
    )
    tables.replace_partitions(input_df, lake.silver, INGESTION_DATE)
    written_df = tables.read_partitioned_table(spark, lake.silver, input_df.schema)
    assert_rows_equal(written_df.agg(count("*"), bool_or("begun")), [(3_000, True)])
    assert len(list_data_files(lake.silver)) == 3


def test_loads_only_selected_dates_and_clears_those_without_rows(
    spark, loaded, arriving
):
    build_silver(arriving, loaded, SALES_CHANNELS, days=[JAN, MAR])
    assert_rows_equal(read_silver_revenue(spark, loaded), [(FEB, 2), (MAR, 30)])


def test_missing_revenue_column_raises_before_writing(lake, arriving):
    with pytest.raises(HeaderError):
        build_silver(arriving.drop(RAW_REVENUE), lake, SALES_CHANNELS)
    assert not list_data_files(lake.silver)


def test_backfill_resumes_from_ledger_after_post_write_failure(
    spark, lake, monkeypatch
):
    days = (JAN, FEB, MAR)
    bronze_dfs = {
        "Vertriebskanal": make_bronze_df(
            spark, *(make_sales_row("202412", 1, day) for day in days)
        )
    }

    def fail_after_february_write(silver_df, *args):
        write_silver(silver_df, *args)
        if list_partition_files(lake, FEB):
            raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(backfill, "write_silver", fail_after_february_write)
        backfill.backfill(spark, lake, bronze_dfs, days_per_step=1)
    january_files = list_partition_files(lake, JAN)

    assert backfill.backfill(spark, lake, bronze_dfs) == 2
    assert list_partition_files(lake, JAN) == january_files
    assert_rows_equal(
        backfill.reconcile_backfill(spark, lake, bronze_dfs),
        [
            ("Vertriebskanal", day, attempt, 1, 1, 1)
            for day, attempt in zip(days, (1, 2, 2))
        ],
    )

    backfilled_files = list_data_files(lake.silver)
    assert backfill.backfill(spark, lake, bronze_dfs) == 0
    assert list_data_files(lake.silver) == backfilled_files


@pytest.fixture
def fragmented(spark, loaded):
    """Return a lake with one silver file for January, four for February and three for March."""
    for batch_index in range(3):
        batch_df = make_silver_df(
            spark,
            make_sales_row("202501", batch_index, FEB),
            make_sales_row("202502", 5, MAR),
        )
        write_silver(batch_df, loaded, SALES_CHANNELS, overwrite=False)
    return loaded


@pytest.mark.parametrize(("rows_per_file", "files_after"), [(100, 1), (2, 2)])
def test_compaction_rewrites_only_fragmented_partitions(
    spark, fragmented, rows_per_file, files_after
):
    original_rows = read_silver_revenue(spark, fragmented).collect()
    january_files = list_partition_files(fragmented, JAN)
    report_df = compact_silver(spark, fragmented, SALES_CHANNELS, rows_per_file)
    assert_rows_equal(
        report_df, [(JAN, 1, 1), (FEB, 4, files_after), (MAR, 3, files_after)]
    )
    assert_rows_equal(read_silver_revenue(spark, fragmented), original_rows)
    assert list_partition_files(fragmented, JAN) == january_files


def test_compaction_report_counts_files_without_table_scan(spark, fragmented):
    report_df = compact_silver(spark, fragmented, SALES_CHANNELS)
    assert "FileScan" not in get_physical_plan(report_df)
    assert_rows_equal(report_df, [(JAN, 1, 1), (FEB, 4, 1), (MAR, 3, 1)])


def test_compaction_report_excludes_null_partition_and_empty_files(spark, loaded):
    clear_silver_partitions(spark, loaded, SALES_CHANNELS, [JAN, FEB])
    repeated_rows = [
        make_sales_row(None, None, MAR, None),
        make_sales_row(None, 1, None),
    ]
    for rows in (repeated_rows, [*repeated_rows, make_sales_row("", 2, FEB)]):
        write_silver(
            make_silver_df(spark, *rows), loaded, SALES_CHANNELS, overwrite=False
        )
    assert_rows_equal(
        compact_silver(spark, loaded, SALES_CHANNELS), [(FEB, 1, 1), (MAR, 2, 1)]
    )
    assert_rows_equal(
        read_silver_revenue(spark, loaded), [(FEB, 2), *[(MAR, None), (None, 1)] * 2]
    )


@pytest.mark.parametrize(
    ("step", "completed"),
    [("write_file", 0), *(("rename", num_calls) for num_calls in range(5))],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, fragmented, monkeypatch, step, completed
):
    original_rows = read_silver_revenue(spark, fragmented).collect()
    original_func, calls = getattr(files, step), []

    def fail_after_n_calls(*args):
        if len(calls) == completed:
            raise ConnectionError
        calls.append(original_func(*args))

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(files, step, fail_after_n_calls)
        compact_silver(spark, fragmented, SALES_CHANNELS)
    files_after_failure = list_data_files(fragmented.silver)
    assert_rows_equal(read_silver_revenue(spark, fragmented), original_rows)
    assert (
        list_data_files(fragmented.silver) == files_after_failure
    ), "reading must not move any file"

    new_df = make_silver_df(
        spark, make_sales_row("202502", 9, MAR), make_sales_row("202503", 9, APR)
    )
    write_silver(new_df, fragmented, SALES_CHANNELS, overwrite=False)
    compact_silver(spark, fragmented, SALES_CHANNELS)
    assert_rows_equal(
        read_silver_revenue(spark, fragmented), [*original_rows, (MAR, 9), (APR, 9)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_compaction_writes_and_counts_rows_without_buffering_them(
    spark, tmp_path, open_files
):
    rows = (
        [make_sales_row("202412", 1)] * 100
        + [make_sales_row(None, None)] * 2
        + [make_sales_row(None, 1), make_sales_row(None, 1, FEB)]
    )
    make_silver_df(spark, *rows).write.parquet(
        str(tmp_path / "channel_history.parquet")
    )
    report_df = silver_queries.compact_silver(spark, str(tmp_path))
    assert open_files == [64] * 5
    assert not [
        line
        for line in get_physical_plan(report_df).splitlines()
        if "Aggregate" in line and CHANNEL in line
    ]
    assert_rows_equal(
        report_df.select(INGESTION_DATE, "row_count", "distinct_rows"),
        [(JAN, 103, 3), (FEB, 1, 1)],
    )
