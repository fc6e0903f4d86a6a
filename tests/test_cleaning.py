"""Tests for column renaming and value cleaning."""

import pytest

from tests.builders import get_physical_plan
from tests.compare import assert_rows_equal
from tourlake.functions.headers import HeaderError
from tourlake.names import RAW_REVENUE
from tourlake.operators import cleaning, columns, labels
from tourlake.plans.feeds import FEEDS
from tourlake.queries.staging import read_bronze_feeds
from tourlake.session import create_local_dataframe


def make_df_with_headers(spark, *names):
    return spark.range(1).selectExpr(*["' x '"] * len(names)).toDF(*names)


def test_header_collision_after_normalization_raises(spark):
    with pytest.raises(HeaderError, match="flug_nr"):
        columns.normalize_headers(make_df_with_headers(spark, "Flug Nr", "Flug-Nr"))


def test_renamed_revenue_header_is_resolved_only_by_garbled_column_lookup(spark):
    source_df = make_df_with_headers(spark, "Marke", "U.m.s.a.t.z netto")
    assert columns.rename_by_marker(source_df).columns == source_df.columns
    assert columns.resolve_garbled_column(source_df).columns == ["Marke", RAW_REVENUE]


def test_missing_revenue_column_raises_only_when_required(spark):
    source_df = make_df_with_headers(spark, "marke", "betrag")
    assert columns.resolve_normalized_column(source_df).columns == source_df.columns
    with pytest.raises(HeaderError, match=RAW_REVENUE):
        columns.resolve_garbled_column(source_df)


def test_trim_strings_handles_special_characters_in_column_names(spark):
    trimmed_df = cleaning.trim_strings(make_df_with_headers(spark, "a.b", "`c`"))
    assert trimmed_df.first().asDict() == {"a.b": "x", "`c`": "x"}


def test_source_value_equal_to_default_is_not_flagged(spark):
    df = create_local_dataframe(
        spark, [("UNKNOWN", 0), (" ", 1), ("a", None)], "label string, amount int"
    )
    assert_rows_equal(
        cleaning.fill_and_flag(df, {"label": "UNKNOWN", "amount": 0}),
        [
            ("UNKNOWN", 0, False, False, False),
            ("UNKNOWN", 1, True, False, True),
            ("a", 0, False, True, True),
        ],
    )


@pytest.mark.parametrize(("truncate", "kept"), [(True, 2), (False, 3)])
def test_text_length_counts_code_points(spark, truncate, kept):
    emoji = "\N{PALM TREE}"
    df = create_local_dataframe(
        spark, [(emoji * 2,), (emoji * 3,), (None,)], "label string"
    )
    assert_rows_equal(
        cleaning.limit_text_length(df, {"label": 2}, truncate),
        [(emoji * 2, 2, False), (emoji * kept, 3, True), (None, None, False)],
    )


def test_standardize_labels_maps_all_variants_and_preserves_rows(spark):
    # The third variant is intentional mojibake.
    variants = [
        "Süd",
        " Süd\t",
        "SÃ¼d",
        "SÜD",
        "Su\N{COMBINING DIAERESIS}d",
        "***",
        None,
    ]
    df = create_local_dataframe(spark, enumerate(variants), "id int, label string")
    standardized_df = labels.standardize_labels(
        df, labels.build_label_mapping(df, ["label"]), ["label"]
    )
    assert_rows_equal(standardized_df, list(enumerate(["Süd"] * 5 + [None] * 2)))


@pytest.mark.parametrize("dataset", FEEDS)
def test_feed_cleaning_plan_has_no_shuffle_or_python_udf(spark, hostile_dir, dataset):
    feed = FEEDS[dataset]
    silver_df = feed.clean(read_bronze_feeds(spark, hostile_dir)[dataset])
    assert silver_df.schema == feed.silver_schema
    assert "Exchange" not in get_physical_plan(silver_df)
    assert "Python" not in get_physical_plan(silver_df)
