"""Tests for versioned tables and the figures, dimensions and cardinality sketches they store."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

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
from tests.compare import assert_matches_sql, assert_rows_equal, connect
from tourlake.names import (
    AGENCY,
    BOOKING_MONTH,
    CHANNEL,
    FIGURE_KEY,
    INGESTION_DATE,
    REVENUE,
)
from tourlake.operators.dimensions import (
    find_invalid_foreign_keys,
    build_dimension_tables,
    add_surrogate_keys,
)
from tourlake.operators.figures import get_current_figures, build_figure_versions
from tourlake.plans import figures
from tourlake.plans.agencies import build_agency_periods, merge_agency_entries
from tourlake.plans.cardinality import estimate_cardinality, summarize_deliveries
from tourlake.plans.figures import upsert_figures, initialize_figures
from tourlake.plans.star import (
    CHANNEL_DIMENSIONS,
    MEMBER_NATURAL_KEY,
    upsert_dimension_members,
)
from tourlake.queries import warehouse
from tourlake.session import create_local_dataframe, settings
from tourlake.sources import files, versions
from tourlake.sources.inputs import read_input
from tourlake.sources.scratch import materialize
from tourlake.sources.versions import VersionedTable


@pytest.fixture
def table_keyed_by(spark, tmp_path):
    return lambda *keys, **options: VersionedTable(
        spark, str(tmp_path / "table"), keys, **options
    )


def make_key_value_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, value int")


def test_upserts_replace_matching_keys_across_compactions(spark, table_keyed_by):
    table = table_keyed_by("key", fold_after=3)
    expected = {}
    input_dir_counts = []
    for value, key in enumerate(["a", None, None, "b", "a", "a", "c", None, "b", "c"]):
        table.upsert(make_key_value_df(spark, (key, value)))
        expected[key] = value
        assert_rows_equal(table.read(), list(expected.items()))
        input_dir_counts.append(
            len({Path(path).parent for path in table.read().inputFiles()})
        )
    assert input_dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]

    table.publish(make_key_value_df(spark, ("z", 0)))
    assert_rows_equal(table.read(), [("z", 0)])


def test_partial_writes_are_not_visible_to_readers(spark, table_keyed_by, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    table = table_keyed_by("key")
    table.publish(make_key_value_df(spark, ("a", 1), ("b", 1)))
    updates_df = make_key_value_df(spark, ("a", 2), ("b", 2)).repartition(2, "key")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(
            updates_df.withColumn(
                "value", expr("if(key = 'b', raise_error('lost'), value)")
            )
        )
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(files, "write_file", raise_connection_error)
        table.upsert(updates_df)
    assert_rows_equal(table.read(), [("a", 1), ("b", 1)])

    table.upsert(updates_df)
    assert_rows_equal(table.read(), [("a", 2), ("b", 2)])


@pytest.mark.parametrize("small_file", ["1", "4m"], ids=["large", "small"])
def test_figure_versions_use_one_shuffle_and_one_sort(spark, small_file):
    with settings(spark, {"spark.sql.files.openCostInBytes": small_file}):
        plan = get_physical_plan(build_figure_versions(make_series_df(spark, 100)))
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_figure_versions_limit_task_size_for_long_history(spark, task_rows):
    assert (
        largest_task_rows(build_figure_versions(make_series_df(spark, 8_000)))
        < task_rows
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("copies", "listed", "shuffles"), [(2, 9, 1), (50, 9, 3), (50, 1, 2)]
)
def test_figure_versions_handle_nulls_and_duplicates_with_and_without_skew(
    spark, monkeypatch, copies, listed, shuffles
):
    monkeypatch.setattr("tourlake.operators.figures.MAX_HOT_GROUPS", listed)
    null_key_rows = [
        make_sales_row(None, revenue, day, None)
        for revenue, day in ((None, JAN), (None, FEB), (1, MAR))
    ]
    restatements = ((4, JAN), (2, FEB), (2, FEB), (None, MAR))
    empty_key_rows = [
        make_sales_row("", revenue, day, "", passengers=None)
        for revenue, day in restatements
    ]
    versions_df = build_figure_versions(
        materialize(make_silver_df(spark, *null_key_rows * copies, *empty_key_rows))
    )
    assert get_physical_plan(versions_df).count("Exchange") == shuffles
    assert_rows_equal(
        versions_df.select(CHANNEL, "version", REVENUE, "valid_from", "valid_to"),
        [
            (None, 1, None, JAN, MAR),
            (None, 2, copies, MAR, None),
            ("", 1, 4, JAN, MAR),
            ("", 2, None, MAR, None),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_empty_history_has_no_versions(spark):
    assert_rows_equal(build_figure_versions(materialize(make_silver_df(spark))), [])


def test_upsert_keeps_latest_figures_and_is_idempotent(spark, table_keyed_by):
    table = table_keyed_by(*FIGURE_KEY)
    initialize_figures(
        table,
        make_silver_df(
            spark, make_sales_row("202401", 1, FEB), make_sales_row("202402", 2, FEB)
        ),
    )
    stale_row = make_sales_row("202401", 10, JAN)
    same_day_row = make_sales_row("202402", None, FEB)
    new_row = make_sales_row(None, 3, MAR)
    updates_df = make_silver_df(spark, stale_row, same_day_row, new_row)
    upsert_figures(table, updates_df)
    merged_df = table.read()
    assert_rows_equal(
        merged_df.select(BOOKING_MONTH, REVENUE, "outcome"),
        [("202401", 1, "kept"), ("202402", None, "updated"), (None, 3, "inserted")],
    )
    upsert_figures(table, updates_df)
    assert_rows_equal(table.read().drop("outcome"), merged_df.drop("outcome"))


@pytest.mark.usefixtures("as_if_large")
def test_current_figures_use_one_shuffle_and_preaggregate_hot_keys(spark):
    rows = [
        make_sales_row("202401", 1, JAN),
        make_sales_row("202401", 2, FEB),
        make_sales_row("202401", 3, FEB),
        make_sales_row(None, None),
    ]
    expected = [("202401", 5, FEB), (None, None, JAN)]
    current_df = get_current_figures(make_silver_df(spark, *rows)).select(
        BOOKING_MONTH, REVENUE, INGESTION_DATE
    )
    assert get_physical_plan(current_df).count("Exchange") == 1
    assert_rows_equal(current_df, expected)

    hot_key_rows = [
        make_sales_row("202402", 1, JAN),
        make_sales_row("202402", 2, MAR),
    ] * 50
    current_df = get_current_figures(
        make_silver_df(spark, *rows, *hot_key_rows)
    ).select(*current_df.columns)
    assert "partial_sum" in get_physical_plan(current_df)
    assert_rows_equal(current_df, [*expected, ("202402", 100, MAR)])


def test_upsert_joins_only_affected_booking_months(spark, table_keyed_by, monkeypatch):
    joined_months = set()
    original_join = versions.null_safe_join

    def join_spy(left_df, right_df, *args):
        joined_months.update(
            row[BOOKING_MONTH] for df in (left_df, right_df) for row in df.collect()
        )
        return original_join(left_df, right_df, *args)

    for module in (figures, versions):
        monkeypatch.setattr(module, "null_safe_join", join_spy)
    table = table_keyed_by(*FIGURE_KEY, scope=[BOOKING_MONTH])
    initialize_figures(
        table,
        make_silver_df(
            spark,
            make_sales_row("202301", 1),
            make_sales_row("202401", 2),
            make_sales_row(None, 3),
        ),
    )
    upsert_figures(
        table,
        make_silver_df(
            spark,
            make_sales_row("202401", 4, FEB, "Laden"),
            make_sales_row(None, 5, FEB),
        ),
    )
    assert_rows_equal(
        table.read().select(BOOKING_MONTH, REVENUE, "outcome"),
        [
            ("202301", 1, "kept"),
            ("202401", 2, "kept"),
            ("202401", 4, "inserted"),
            (None, 5, "updated"),
        ],
    )
    assert joined_months == {"202401", None}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(table.read())
    assert plan.index("SortMergeJoin") < plan.index(
        "BroadcastHashJoin"
    ), "rows must be sifted first"


def test_agency_periods_are_independent_of_batching(spark, hostile_dir, table_keyed_by):
    table = table_keyed_by(AGENCY)
    batches = read_input(spark, hostile_dir, "agency_feed").randomSplit(
        [1.0] * 3, seed=1
    )
    for batch_df in [*batches, batches[0]]:
        merge_agency_entries(table, batch_df)
    assert_matches_sql(
        build_agency_periods(table), warehouse.AGENCY_PERIODS_SQL, hostile_dir
    )


def test_dimension_upsert_preserves_externally_assigned_surrogate_key(
    spark, table_keyed_by
):
    table = table_keyed_by(*MEMBER_NATURAL_KEY)
    upsert_dimension_members(
        table, make_silver_df(spark, make_sales_row("202401", 1, FEB)), [CHANNEL]
    )
    table.publish(table.read().withColumn("member_key", lit("issued by hand")))
    updates_df = make_silver_df(
        spark,
        make_sales_row("202401", 1, JAN),
        make_sales_row("202401", 1, MAR, channel=None),
    )
    for _ in range(2):
        upsert_dimension_members(table, updates_df, [CHANNEL])
        assert_rows_equal(
            table.read().select(
                "member",
                "first_seen",
                "last_seen",
                col("member_key") == "issued by hand",
            ),
            [("Web", JAN, FEB, True), (None, MAR, MAR, False)],
        )


def test_detects_foreign_keys_with_missing_or_duplicate_dimension_rows(spark):
    silver_df = make_silver_df(spark, make_sales_row(None, 1, channel=""))
    fact_df = add_surrogate_keys(silver_df, CHANNEL_DIMENSIONS)
    dimension_dfs = build_dimension_tables(silver_df, CHANNEL_DIMENSIONS)
    assert not set(FIGURE_KEY) & set(fact_df.columns)
    assert find_invalid_foreign_keys(
        fact_df, dimension_dfs, CHANNEL_DIMENSIONS
    ).isEmpty()

    dimension_dfs |= {
        "channel": dimension_dfs["channel"].limit(0),
        "product": dimension_dfs["product"].union(dimension_dfs["product"]),
    }
    invalid_keys_df = find_invalid_foreign_keys(
        fact_df, dimension_dfs, CHANNEL_DIMENSIONS
    )
    assert_rows_equal(
        invalid_keys_df.select("dimension", "rows"), [("channel", 0), ("product", 2)]
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_cardinality_estimates_are_within_five_percent(spark, samples, size):
    data_dir = str(samples / size)
    exact_rows = sorted(
        connect(data_dir).sql(warehouse.EXACT_CARDINALITY_SQL).fetchall()
    )
    estimated_rows = sorted(
        warehouse.approx_feed_cardinality(spark, data_dir).collect()
    )
    for estimated_row, exact_row in zip(estimated_rows, exact_rows, strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_duplicate_rows_do_not_change_cardinality_estimates(
    spark, samples, table_keyed_by
):
    table = table_keyed_by(INGESTION_DATE)
    history_df = read_input(spark, str(samples / "sf0.1"), "channel_history")
    summarize_deliveries(table, history_df)
    baseline_df = estimate_cardinality(table)
    summarize_deliveries(table, history_df.union(history_df).repartition(3))
    assert_rows_equal(
        estimate_cardinality(table).drop("row_count"), baseline_df.drop("row_count")
    )


@pytest.mark.parametrize(("hot_rows", "keys"), [(0, 6_000), (1_000, 5_001)])
def test_current_figures_limit_task_size_for_long_history(
    spark, task_rows, hot_rows, keys
):
    current_df = get_current_figures(make_series_df(spark, 6_000, hot_rows))
    assert largest_task_rows(current_df) < 2 * task_rows
    assert_rows_equal(
        current_df.agg(count("*"), F.sum(REVENUE)), [(keys, sum(range(6_000)))]
    )
