"""Ordered window operations that remain exact and parallel on skewed data.

Spark processes each window partition in one task. Hot groups are therefore split into consecutive chunks
at sampled split points, and each chunk is a window partition seeded with the preceding state. All rows,
hot or not, go through a single shuffle. Chunk assignment depends only on row values, so it is
deterministic across task retries.

Ordering is ascending with nulls first, and null keys form a regular group. As ``hot``, pass the result of
``find_hot_keys`` on a cheaper DataFrame, or ``{}`` if no group can be large. An empty mapping skips sampling.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    get,
    lag,
    last,
    lit,
    max_by,
    octet_length,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tourlake.functions.keys import fingerprint
from tourlake.operators.joins import null_safe_join
from tourlake.operators.skew import (
    MAX_HOT_GROUPS,
    HotKeys,
    repartition_by_keys,
    draw_sample,
    get_hot_group_threshold,
    find_hot_keys,
    is_hot,
    get_sample_fraction,
    get_sort_partitions,
    split_duplicates,
)
from tourlake.session import fits_one_task
from tourlake.sources.scratch import materialize, temporary_folder

# Chunk sizes vary, so keep the average well below the hot group threshold.
_CHUNKS_PER_HOT_GROUP = 10
# Caps the broadcast size of the split points. Beyond this, chunks grow in size rather than in number.
MAX_CUT_BYTES = 32 << 20


class _SplitPoints(NamedTuple):
    """Materialized split point rows, their count, and the fingerprints of the heavily duplicated ones.

    ``tasks`` and ``hot_labels`` are the sort partition count and hot labels of the source DataFrame.
    """

    rows: DataFrame | None = None
    count: int = 0
    copied: Sequence[int] = ()
    tasks: int | None = None
    hot_labels: HotKeys | None = None


def group_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys``, optimized for high-cardinality keys.

    Spark sorts fastest when keys differ in their first eight bytes. Labels have common prefixes,
    so a hash is prepended to the keys.
    """
    return Window.partitionBy(xxhash64(*keys), *keys)


def colocated_window(
    df: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    tasks: int | None = None,
    hot_labels: HotKeys | None = None,
) -> tuple[DataFrame, WindowSpec]:
    """Return ``df`` and a window over ``keys``, colocating groups that share ``labels`` in one partition.

    ``labels`` is a subset of ``keys``. Keeping rows with equal labels together greatly improves compression in
    this and later shuffles. Groups with hot labels are distributed by full key. May add a ``_bundle`` column.
    Pass the result of ``get_sort_partitions`` as ``tasks`` to scale the partition count with the row count.
    ``df`` is scanned for ``hot_labels`` unless they are provided.
    """
    if hot_labels is None and labels and not fits_one_task(df):
        hot_labels = find_hot_keys(df, labels)
    if hot_labels is None or len(hot_labels) == MAX_HOT_GROUPS:
        return (repartition_by_keys(df, keys, tasks) if tasks else df), group_window(
            *keys
        )
    partition_key = when(is_hot(labels, hot_labels), F.hash(*keys)).otherwise(
        F.hash(*labels)
    )
    partitioned_df = repartition_by_keys(
        df.withColumn("_bundle", partition_key), ["_bundle"], tasks
    )
    return partitioned_df, Window.partitionBy("_bundle", *keys)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    hot: HotKeys | None = None,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the ``value`` of the group's previous row. Ties are ordered by ``value``.

    The row preceding a chunk is its split point, so chunks can be processed independently.
    Heavily duplicated rows cannot be split, but each duplicate after the first has its own value as its lag.
    For ``labels``, see ``colocated_window``.
    """
    order = list(dict.fromkeys([*order, value]))
    split_points = _sample_split_points(df, keys, hot, labels)
    if not split_points.count:
        rows, window = colocated_window(
            df, keys, labels, split_points.tasks, split_points.hot_labels
        )
        return rows.withColumn(name, lag(value).over(window.orderBy(*order))).drop(
            "_bundle"
        )

    rows, duplicates = split_duplicates(df, split_points.copied)
    chunked_df = _assign_chunks(rows, keys, order, split_points)
    rows, chunk_window = colocated_window(
        chunked_df,
        [*keys, "_chunk"],
        labels,
        split_points.tasks,
        split_points.hot_labels,
    )
    previous = call_function("lag", col(value), lit(1), col("_cut")[value])
    lagged_df = rows.select(
        *df.columns, previous.over(chunk_window.orderBy(*order)).alias(name)
    )
    return lagged_df.unionByName(duplicates.withColumn(name, col(value)))


def add_duplicate_flag(df: DataFrame, name: str) -> DataFrame:
    """Add boolean column ``name``, which is true for all but one row in each set of exact duplicates.

    Unlike a distinct aggregate, this buffers no rows before the shuffle, where a task may read many millions.
    """
    rows, duplicates = split_duplicates(df, find_hot_keys(df, df.columns))
    is_duplicate = row_number().over(group_window(*df.columns).orderBy(lit(0))) > 1
    return rows.withColumn(name, is_duplicate).unionByName(
        duplicates.withColumn(name, lit(True))
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``value``, including the current row.

    ``value`` must have a type that ``sum`` preserves: bigint or a decimal with precision 38.
    """
    return _add_running_aggregate(
        df, keys, order, value, name, F.sum(value), F.sum(value), hot
    )


def with_last_known(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` up to and including each row (forward fill)."""
    last_in_chunk = max_by(value, when(col(value).isNotNull(), struct(*order)))
    return _add_running_aggregate(
        df, keys, order, value, name, last(value, ignorenulls=True), last_in_chunk, hot
    )


def as_of_join(
    df: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    on: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each row to the latest ``timeline`` entry for its key whose ``on`` is at or before the row's.

    Unmatched rows get nulls, and null keys never match. Ties in ``on`` are broken by taking the
    greatest entry by the timeline's other columns. Both sides are unioned and sorted, which
    avoids the intermediate fan-out of a range join.
    """
    value_columns = [name for name in timeline.columns if name not in (*keys, on)]
    entries = timeline.dropna(subset=[*keys, on]).select(
        *keys, on, struct(*value_columns).alias("_entry")
    )
    combined_df = df.withColumn("_is_row", lit(True)).unionByName(
        entries, allowMissingColumns=True
    )
    matched_df = with_last_known(
        combined_df, keys, [on, "_is_row", "_entry"], "_entry", "_match", hot
    )
    return matched_df.filter("_is_row").select(*df.columns, "_match.*")


def _add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    running_agg: Column,
    chunk_agg: Column,
    hot: HotKeys | None,
) -> DataFrame:
    """Add column ``name`` with ``running_agg`` evaluated over the current and all preceding rows.

    Each chunk is prefixed with a carry-over row that aggregates the earlier chunks. Exact duplicates
    share a chunk, so input that may be heavily duplicated should be deduplicated first.
    """

    def aggregate_up_to(frame_end: int, window: WindowSpec) -> Column:
        return running_agg.over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    split_points = _sample_split_points(df, keys, hot)
    if not split_points.count:
        return df.withColumn(
            name, aggregate_up_to(0, Window.partitionBy(*keys).orderBy(*order))
        )

    chunked_df = _assign_chunks(df, keys, order, split_points).drop("_cut")
    carryover_df = (
        chunked_df.filter("_is_cut")
        .groupBy(*keys, "_chunk")
        .agg(chunk_agg.alias(value))
        .withColumn(
            value, aggregate_up_to(-1, Window.partitionBy(*keys).orderBy("_chunk"))
        )
        .withColumn("_carried", lit(True))
    )
    chunk_window = group_window(*keys, "_chunk").orderBy(
        asc_nulls_last("_carried"), *order
    )
    return (
        chunked_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn(name, aggregate_up_to(0, chunk_window))
        .filter(col("_carried").isNull())
        .drop("_chunk", "_is_cut", "_carried")
    )


def _sample_split_points(
    df: DataFrame, keys: Sequence[str], hot: HotKeys | None, labels: Sequence[str] = ()
) -> _SplitPoints:
    """Sample split points for all hot groups. One sample yields the groups, split points and partition count.

    Split points are materialized so that every use sees the same rows, and downsampled to fit ``MAX_CUT_BYTES``.
    The same sample identifies the hot ``labels``. If no label is hot, no group is hot either.
    """
    may_be_skewed = not fits_one_task(df) if hot is None else bool(hot)
    if not may_be_skewed:
        return _SplitPoints()
    spark = df.sparkSession
    fraction = min(_CHUNKS_PER_HOT_GROUP / get_hot_group_threshold(spark), 0.5)
    is_frequent = col("count") >= _CHUNKS_PER_HOT_GROUP / 2
    with temporary_folder(spark, "sample") as temp_dir:
        sample = draw_sample(
            df, get_sample_fraction(spark) if labels else fraction, temp_dir
        )
        num_partitions = get_sort_partitions(spark, sample.frame_rows)
        hot_labels = find_hot_keys(df, labels, sample) if labels else None
        if labels and not hot_labels:
            return _SplitPoints(tasks=num_partitions, hot_labels=hot_labels)
        candidates = sample.rows.sample(fraction / sample.fraction, seed=1)
        hot_groups = candidates.groupBy(*keys).count().filter(is_frequent)
        split_rows = materialize(
            null_safe_join(candidates, hot_groups, keys, "left_semi")
        )
    # JSON includes field names, so this overestimates the in-memory row size.
    size_bytes = F.sum(
        octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))
    )
    while True:
        by_fingerprint = split_rows.groupBy(
            fingerprint(*split_rows.columns).alias("row")
        )
        row_stats = by_fingerprint.agg(
            F.count("*").alias("count"), size_bytes.alias("size")
        )
        duplicates_agg = collect_list(when(is_frequent, col("row")))
        count, total_bytes, duplicate_fingerprints = row_stats.agg(
            F.sum("count"), F.sum("size"), duplicates_agg
        ).first()
        if not count or total_bytes <= MAX_CUT_BYTES:
            return _SplitPoints(
                split_rows,
                count or 0,
                duplicate_fingerprints,
                num_partitions,
                hot_labels,
            )
        split_rows = materialize(
            split_rows.sample(0.9 * MAX_CUT_BYTES / total_bytes, seed=count)
        )


def _assign_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], split_points: _SplitPoints
) -> DataFrame:
    """Add ``_chunk`` (count of the group's earlier split points), ``_cut`` (the last of them) and ``_is_cut``."""
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    tiebreaker = fingerprint(*other_columns) if other_columns else lit(0)
    sort_key = struct(*order, tiebreaker.alias("_tie_break"))
    splits_by_group = split_points.rows.groupBy(*keys).agg(
        sort_array(collect_set(sort_key)).alias("_cuts")
    )
    chunked_df = null_safe_join(
        df, broadcast(splits_by_group), keys, "left"
    ).withColumns(
        {"_position": when(col("_cuts").isNotNull(), sort_key), "_chunk": lit(0)}
    )
    chunk = col("_chunk")
    # Unroll the binary search into one projection per step so that it stays in whole-stage codegen.
    for bit in reversed(range(split_points.count.bit_length())):
        is_after_split = get("_cuts", chunk + 2**bit - 1) < col("_position")
        chunked_df = chunked_df.withColumn(
            "_chunk", when(is_after_split, chunk + 2**bit).otherwise(chunk)
        )
    previous_split = get("_cuts", chunk - 1)
    is_split = col("_cuts").isNotNull()
    return chunked_df.select(
        *df.columns, chunk, previous_split.alias("_cut"), is_split.alias("_is_cut")
    )
