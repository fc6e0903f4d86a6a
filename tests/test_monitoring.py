"""Tests that inferred quality rules, drift checks and outlier checks find injected faults without false positives."""

import random

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tourlake.operators.anomalies import (
    clip_outliers,
    flag_anomalies,
    find_misplaced_decimals,
)
from tourlake.operators.drift import compute_distribution_drift
from tourlake.operators.rules import apply_rules, suggest_rules
from tourlake.session import create_local_dataframe

SCHEMA = "delivery int, product string, month string, amount double, note string"
COLUMNS = ["product", "month", "amount", "note"]


def make_delivery_rows(delivery_id: int, **overrides) -> list[dict]:
    """Generate 200 synthetic rows with 1% null products, applying ``overrides`` to the first 60."""
    rng = random.Random(delivery_id)
    rows = [
        {
            "delivery": delivery_id,
            "product": rng.choice(["Paket", "Hotel"]) if index % 100 else None,
            "month": str(202400 + delivery_id),
            "amount": rng.uniform(10, 90),
            "note": None,
        }
        for index in range(200)
    ]
    return [row | overrides for row in rows[:60]] + rows[60:]


@pytest.fixture(scope="module")
def rules(spark):
    history_df = create_local_dataframe(
        spark,
        (row for delivery_id in range(1, 7) for row in make_delivery_rows(delivery_id)),
        SCHEMA,
    )
    return suggest_rules(history_df, COLUMNS, "delivery")


def test_suggested_rules_match_column_profiles(rules):
    limits = {rule.name: rule.limits for rule in rules}
    assert limits == {
        "product:complete": (),
        "product:value_set": ("Hotel", "Paket"),
        "month:complete": (),
        "month:digits_only": (),
        "month:length": (6, 6),
        "amount:complete": (),
        "amount:range": pytest.approx((5, 135), rel=0.15),
    }


def test_injected_fault_fails_only_matching_rule(spark, rules):
    faults = [
        {},
        {"product": " "},
        {"product": "Boot"},
        {"month": "2024-9"},
        {"amount": 500.0},
    ]
    new_rows = [
        row
        for delivery_id, fault in enumerate(faults, 7)
        for row in make_delivery_rows(delivery_id, **fault)
    ]
    failed_df = apply_rules(
        create_local_dataframe(spark, new_rows, SCHEMA), rules, "delivery"
    ).filter("not passed")
    assert_rows_equal(
        failed_df.select("delivery", "column_name", "kind"),
        [
            (8, "product", "complete"),
            (9, "product", "value_set"),
            (10, "month", "digits_only"),
            (11, "amount", "range"),
        ],
    )


def test_drift_reports_value_with_largest_share_increase(spark):
    kinds_by_day = {1: "aabb", 2: "ab", 3: "accc"}
    rows = [(day, kind) for day, kinds in kinds_by_day.items() for kind in kinds]
    df = create_local_dataframe(spark, rows, "day int, kind string")
    assert_rows_equal(
        compute_distribution_drift(df, {"kind": col("kind")}, "day"),
        [(2, "kind", 2, 0.0, "a", 0.5, 0.5), (3, "kind", 4, 0.75, "c", 0.75, 0.0)],
    )


def test_clipping_detects_outlier_masked_by_larger_outlier(spark):
    rows = [(None, value) for value in [9.0, 11.0] * 20 + [100.0, 10_000.0]] + [
        ("flat", 0.1)
    ] * 30
    df = create_local_dataframe(spark, rows, "key string, value double")
    assert_rows_equal(
        flag_anomalies(df, ["key"], "value").select("value"), [(10_000.0,)]
    )
    assert_rows_equal(
        clip_outliers(df, ["key"], "value"),
        [(None, 2, 40, 2, 10.0, 9.0, 11.0), ("flat", 0, 30, 0, 0.1, 0.1, 0.1)],
    )


def test_only_powers_of_ten_count_as_misplaced_decimals(spark):
    amounts = [4.0] * 20 + [41.0, 0.04, 13.0, -40.0, None]
    df = create_local_dataframe(
        spark,
        (("a", amount, 2) for amount in amounts),
        "key string, amount double, n int",
    )
    flagged_df = find_misplaced_decimals(df, ["key"], "amount", per="n")
    assert_rows_equal(flagged_df.select("amount", "places"), [(41.0, 1), (0.04, -2)])
