"""Tests for the month-over-month fact table against hand-calculated results."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, rand

from tests.builders import (
    FEB,
    JAN,
    MAR,
    make_sales_row,
    largest_task_rows,
    make_series_df,
    get_physical_plan,
    make_silver_df,
)
from tests.compare import assert_rows_equal
from tourlake.names import (
    BOOKING_MONTH,
    CHANNEL,
    INGESTION_DATE,
    MOM_ABS,
    MOM_PCT,
    REVENUE,
    TRAVEL_MONTH,
)
from tourlake.operators import momentum
from tourlake.sources.inputs import read_input

MAX_DECIMAL_TEXT = "999999999999999.999"


@pytest.mark.parametrize(
    ("previous", "current", "changes"),
    [
        pytest.param(8, 10, (2, 0.25, False), id="rise"),
        pytest.param(0, 4.5, (Decimal("4.5"), None, False), id="from zero"),
        pytest.param(-10, 5, (15, -1.5, False), id="from a cancellation"),
        pytest.param(None, 5, (None, None, True), id="after null"),
        pytest.param(10, None, (None, None, False), id="to null"),
        pytest.param(
            f"-{MAX_DECIMAL_TEXT}", MAX_DECIMAL_TEXT, (None, -2.0, False), id="overflow"
        ),
    ],
)
def test_computes_change_from_previous_row(spark, previous, current, changes):
    fact_df = momentum.booking_momentum(
        make_silver_df(
            spark, make_sales_row("202503", current), make_sales_row("202501", previous)
        ),
        "run-1",
    )
    assert_rows_equal(
        fact_df.select(BOOKING_MONTH, *momentum.CHANGE_COLUMNS, "data_version"),
        [("202501", None, None, True, "run-1"), ("202503", *changes, "run-1")],
    )


def test_series_are_independent_and_null_keys_are_grouped(spark):
    silver_df = make_silver_df(
        spark,
        make_sales_row("202501", 1),
        make_sales_row("202502", 20, travel="202508"),
        make_sales_row("202502", 300, channel=None),
        make_sales_row("202503", 350, channel=None),
        make_sales_row("202504", 4000, channel=""),
    )
    fact_df = momentum.booking_momentum(silver_df, "run-1")
    assert_rows_equal(
        fact_df.select(REVENUE, MOM_ABS),
        [(1, None), (20, None), (300, None), (350, 50), (4000, None)],
    )


def test_exact_ratio_is_decimal_and_ingestion_date_is_optional(spark):
    silver_df = make_silver_df(
        spark, make_sales_row("202501", 3), make_sales_row("202502", 4)
    ).drop(INGESTION_DATE)
    ratios_df = momentum.booking_momentum(silver_df, "run-1", exact_ratio=True).select(
        MOM_PCT
    )
    assert ratios_df.dtypes == [(MOM_PCT, "decimal(38,19)")]
    assert_rows_equal(ratios_df, [(None,), (Decimal("0." + "3" * 19),)])


@pytest.fixture
def restated(spark):
    """Return a series in which January is restated and March is missing."""
    return make_silver_df(
        spark,
        make_sales_row("202501", 10, JAN),
        make_sales_row("202501", 8, FEB),
        make_sales_row("202502", 12, FEB),
        make_sales_row("202504", 20, MAR),
    )


def test_restatement_is_ordered_after_original_record(restated):
    fact_df = momentum.booking_momentum(restated, "run-1")
    assert_rows_equal(
        fact_df.select(REVENUE, MOM_ABS), [(10, None), (8, -2), (12, 4), (20, 8)]
    )


def test_latest_momentum_excludes_superseded_records(restated):
    fact_df = momentum.latest_momentum(restated, "run-1")
    assert_rows_equal(fact_df.select(REVENUE, MOM_ABS), [(8, None), (12, 4), (20, 8)])


def test_calendar_momentum_is_null_after_missing_month(restated):
    fact_df = momentum.compute_calendar_momentum(restated)
    assert_rows_equal(
        fact_df.select("revenue", "mom_abs"), [(8, None), (12, 4), (20, None)]
    )


def test_find_series_gaps_reports_missing_month(restated):
    assert_rows_equal(
        momentum.find_series_gaps(restated),
        [("Web", "Paket", "Air", "202507", "202503", "202503", 1)],
    )


def test_fact_diff_includes_late_row_and_updated_successor(spark):
    existing_df = make_silver_df(
        spark, make_sales_row("202501", 10), make_sales_row("202503", 30)
    )
    diff_df = momentum.compute_fact_diff(
        existing_df, make_silver_df(spark, make_sales_row("202502", 25, FEB))
    )
    assert_rows_equal(
        diff_df.select(BOOKING_MONTH, MOM_ABS, "rows_before", "rows_after"),
        [("202502", 15, 0, 1), ("202503", 20, 1, 0), ("202503", 5, 0, 1)],
    )


def test_input_order_does_not_matter(spark, hostile_dir):
    history_df = read_input(spark, hostile_dir, "channel_history")
    shuffled_df = history_df.orderBy(rand(seed=1))
    assert_rows_equal(
        momentum.booking_momentum(shuffled_df, "run-1"),
        momentum.booking_momentum(history_df, "run-1"),
    )


@pytest.mark.parametrize("build", [momentum.booking_momentum, momentum.latest_momentum])
def test_fact_plan_has_single_shuffle_and_predicate_pushdown(spark, hostile_dir, build):
    fact_df = build(read_input(spark, hostile_dir, "channel_history"), "run-1")
    plan = get_physical_plan(fact_df.filter(col(TRAVEL_MONTH) == "202401"))
    assert plan.count("Exchange") == 1
    assert "EqualTo(reisemonat,202401)" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("count", "hot_rows", "series"), [(4_000, 0, 400), (12_000, 3_000, 901)]
)
def test_task_size_stays_bounded_as_history_grows(
    spark, task_rows, count, hot_rows, series
):
    fact_df = momentum.booking_momentum(make_series_df(spark, count, hot_rows), "run-1")
    assert largest_task_rows(fact_df) < 2 * task_rows
    assert_rows_equal(
        fact_df.groupBy(MOM_ABS).count(), [(None, series), (1, count - series)]
    )


def test_add_previous_value_without_labels_bounds_task_size_with_single_shuffle(
    spark, task_rows
):
    lagged_df = momentum.previous_value(
        make_series_df(spark, 6_000), [CHANNEL], [BOOKING_MONTH], REVENUE
    )
    assert get_physical_plan(lagged_df).count("Exchange") == 1
    assert largest_task_rows(lagged_df) < 2 * task_rows
    assert_rows_equal(
        lagged_df.groupBy(col(REVENUE) - col("previous_value")).count(),
        [(None, 600), (1, 5_400)],
    )


def test_latest_momentum_bounds_task_size_with_single_shuffle(spark, task_rows):
    fact_df = momentum.latest_momentum(make_series_df(spark, 6_000), "run-1")
    assert get_physical_plan(fact_df).count("Exchange") == 1
    assert largest_task_rows(fact_df) < 2 * task_rows
    assert_rows_equal(fact_df.groupBy(MOM_ABS).count(), [(None, 600), (1, 5_400)])
