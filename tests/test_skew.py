"""Tests that skew handling matches brute-force results and distributes hot keys across tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tests.builders import largest_task_share, get_physical_plan
from tests.compare import assert_rows_equal
from tourlake.operators import windows
from tourlake.operators.hierarchy import resolve_roots
from tourlake.operators.joins import enrich, join_lookup
from tourlake.operators.skew import HOT_GROUP_ROWS_CONF, find_hot_keys, is_hot
from tourlake.session import create_local_dataframe, settings
from tourlake.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "key string, step int, value bigint, id int"


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def make_skewed_rows(seed: int) -> list[tuple]:
    """Generate rows with two hot keys (one null) and many small groups. Step values are unique."""
    rng = random.Random(seed)
    keys = ["hot"] * 300 + [None] * 100 + [f"small {i // 4}" for i in range(200)]
    steps = rng.sample([None, *range(len(keys) - 1)], len(keys))
    return [
        (key, step, rng.choice([None, None, -1, 0, 7]), i)
        for i, (key, step) in enumerate(zip(keys, steps))
    ]


def brute_force_running_aggregate(rows: list[tuple], agg_func) -> list[tuple]:
    """Append to each row the result of ``agg_func`` over its group's values up to and including that row."""
    result = []
    for _, group in groupby(sorted(rows, key=nulls_first), key=lambda row: row[0]):
        values = []
        for row in group:
            values.append(row[2])
            result.append((*row, agg_func(values)))
    return result


def previous(values):
    return values[-2] if len(values) > 1 else None


def last_known(values):
    return next((value for value in reversed(values) if value is not None), None)


def running_total(values):
    return None if last_known(values) is None else sum(filter(None, values))


def test_finds_hot_keys_with_row_counts(spark):
    df = create_local_dataframe(spark, make_skewed_rows(1), SCHEMA)
    hot_keys = find_hot_keys(df, ["key"])
    assert sorted(hot_keys.values()) == [100, 300]
    assert_rows_equal(
        df.filter(is_hot(["key"], hot_keys)).select("key").distinct(),
        [("hot",), (None,)],
    )


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize(
    ("window", "answer"),
    [
        (windows.with_previous, previous),
        (windows.with_last_known, last_known),
        (windows.with_running_total, running_total),
    ],
)
def test_chunked_windows_match_brute_force(spark, window, answer, seed):
    rows = make_skewed_rows(seed)
    result_df = window(
        create_local_dataframe(spark, rows, SCHEMA),
        ["key"],
        ["step"],
        "value",
        "answer",
    )
    assert "_chunk" in get_physical_plan(result_df)
    assert_rows_equal(result_df, brute_force_running_aggregate(rows, answer))


@pytest.mark.parametrize(
    "distinct_ids", [1, 3, 1_000], ids=["exact copies", "some copies", "ties"]
)
def test_lag_matches_brute_force_with_duplicates_and_ties(spark, distinct_ids):
    rng = random.Random(3)
    rows = [
        (key, rng.choice([None, 1, 2]), value, rng.randrange(distinct_ids))
        for key, _, value, _ in make_skewed_rows(3)
    ]
    result_df = windows.with_previous(
        create_local_dataframe(spark, rows, SCHEMA),
        ["key"],
        ["step"],
        "value",
        "answer",
    )
    assert_rows_equal(result_df.drop("answer"), rows)
    assert_rows_equal(
        result_df.drop("id"),
        brute_force_running_aggregate([row[:3] for row in rows], previous),
    )


@pytest.mark.parametrize("hot_value", ["id", "0L"], ids=["one key", "one row"])
def test_hot_key_rows_are_distributed_across_tasks(spark, hot_value):
    range_df = spark.range(0, 600_000, numPartitions=8)
    df = materialize(
        range_df.selectExpr(
            "if(id < 200000, -1, id div 10) AS key",
            f"if(id < 200000, {hot_value}, id) AS value",
        )
    )
    with settings(
        spark, {HOT_GROUP_ROWS_CONF: 20_000, "spark.sql.shuffle.partitions": 16}
    ):
        balanced_df = windows.with_previous(df, ["key"], ["value"], "value", "previous")
        skewed_df = windows.with_previous(
            df, ["key"], ["value"], "value", "previous", hot={}
        )
        assert largest_task_share(balanced_df) < 0.2 < largest_task_share(skewed_df)


def test_thousands_of_hot_keys_are_all_split_into_chunks(spark):
    range_df = spark.range(2_500 * 100, numPartitions=4)
    df = materialize(range_df.selectExpr("id % 2500 AS key", "id AS value"))
    result_df = windows.with_previous(df, ["key"], ["value"], "value", "previous")
    assert (
        result_df.filter("previous <=> if(value < 2500, NULL, value - 2500)").count()
        == df.count()
    )
    chunked_df = windows._assign_chunks(
        df, ["key"], ["value"], windows._sample_split_points(df, ["key"], None)
    )
    assert (
        chunked_df.groupBy("key", "_chunk").count().agg(F.max("count")).first()[0] <= 30
    )


def test_split_points_are_downsampled_to_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(windows, "MAX_CUT_BYTES", 1_000)
    rows = make_skewed_rows(6)
    df = create_local_dataframe(spark, rows, SCHEMA)
    split_points_df = windows._sample_split_points(df, ["key"], None).rows
    assert (
        0
        < split_points_df.selectExpr("sum(length(to_json(struct(*))))").first()[0]
        <= 1_000
    )
    assert_rows_equal(
        windows.with_previous(df, ["key"], ["step"], "value", "answer"),
        brute_force_running_aggregate(rows, previous),
    )


def test_as_of_join_matches_latest_entry_at_or_before_each_row(spark):
    rows = [(key, row_id) for key, _, _, row_id in make_skewed_rows(4)]
    entries = [
        (key, step // 10 * 10, row_id)
        for key, step, _, row_id in make_skewed_rows(5)
        if step
    ]

    def find_latest_entry(key, step):
        candidates = [
            entry
            for entry in entries
            if key is not None and entry[0] == key and entry[1] <= step
        ]
        return max(candidates)[2] if candidates else None

    joined_df = windows.as_of_join(
        create_local_dataframe(spark, rows, "key string, step int"),
        create_local_dataframe(spark, entries, "key string, step int, entry int"),
        ["key"],
        "step",
    )
    assert_rows_equal(
        joined_df, [(key, step, find_latest_entry(key, step)) for key, step in rows]
    )


def test_lookup_is_broadcast_only_within_threshold(spark):
    df = spark.range(0, 3_000, numPartitions=30).select(
        greatest("id", lit(999)).alias("key")
    )
    lookup_df = spark.range(3_000).selectExpr("id AS key", "-id AS negated")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert "Broadcast" in get_physical_plan(join_lookup(df, lookup_df, ["key"]))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1KB",
            "spark.sql.shuffle.partitions": 16,
        },
    ):
        salted_df = join_lookup(df, lookup_df, ["key"])
        assert "Broadcast" not in get_physical_plan(salted_df)
        assert largest_task_share(salted_df) < 0.2
        assert_rows_equal(salted_df, df.select("key", -col("key")))


def test_null_keys_match_in_lookup_but_not_in_enrichment(spark):
    df = create_local_dataframe(spark, [(None,), ("a",), ("b",)], "key string")
    lookup_df = create_local_dataframe(
        spark, [(None, 0), ("a", 1)], "key string, found int"
    )
    assert_rows_equal(join_lookup(df, lookup_df, ["key"]), [(None, 0), ("a", 1)])
    assert_rows_equal(
        enrich(df, lookup_df, ["key"]), [(None, None), ("a", 1), ("b", None)]
    )


def test_resolves_roots_at_any_depth_and_returns_null_for_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(70)]
    cycle_edges = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 103)]
    edges_df = create_local_dataframe(
        spark, [*chain_edges, *cycle_edges, (200, None)], "node bigint, parent bigint"
    )
    expected = [(node, 0, node) for node, _ in chain_edges] + [
        (node, None, None) for node, _ in cycle_edges
    ]
    assert_rows_equal(
        resolve_roots(edges_df, "node", "parent"), [*expected, (200, 200, 0)]
    )
