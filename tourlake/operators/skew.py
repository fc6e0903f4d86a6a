"""Detect and mitigate data skew from groups that are too large for a single task.

Skew estimates only affect how work is partitioned, never the query results.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc, explode, least, lit, sequence

from tourlake.functions.keys import fingerprint
from tourlake.session import fits_one_task, shuffle_partitions
from tourlake.sources.scratch import materialize

HOT_GROUP_ROWS_CONF = "spark.tourlake.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000
SORT_TASK_ROWS_CONF = "spark.tourlake.sortTaskRows"
DEFAULT_SORT_TASK_ROWS = 500_000

# Joins salt at most this many groups, and adaptive query execution (AQE) splits the rest. Windows split
# every hot group, including those beyond this limit.
MAX_HOT_GROUPS = 2_000
_SAMPLES_PER_HOT_GROUP = 100
_COPIES_PER_BLOCK = 50_000

# Maps the key fingerprint of each hot group to its estimated row count.
HotKeys = Mapping[int, int]


class Sample(NamedTuple):
    """A materialized sample, its sampling ``fraction``, and the estimated row count of its source."""

    rows: DataFrame
    fraction: float
    frame_rows: int


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS_CONF, str(DEFAULT_HOT_GROUP_ROWS)))


def get_sort_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count targeting ``spark.tourlake.sortTaskRows`` each, or None if the session has enough.

    A sort buffers all rows of its partition. The session's shuffle partition count does not scale with
    table size, and AQE coalesces partitions by compressed size, down to one per core.
    """
    required_partitions = math.ceil(
        row_count
        / int(spark.conf.get(SORT_TASK_ROWS_CONF, str(DEFAULT_SORT_TASK_ROWS)))
    )
    configured_partitions = shuffle_partitions(spark)
    if required_partitions <= min(
        configured_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return max(required_partitions, configured_partitions)


def get_table_sort_partitions(df: DataFrame) -> int | None:
    """Return ``get_sort_partitions`` for a DataFrame that is cheap to count, such as a stored table."""
    return (
        None if fits_one_task(df) else get_sort_partitions(df.sparkSession, df.count())
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition ``df`` by ``keys``, into exactly ``num_partitions`` if given."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect hot groups."""
    return min(1.0, _SAMPLES_PER_HOT_GROUP / get_hot_group_threshold(spark))


def draw_sample(df: DataFrame, fraction: float, temp_dir: str) -> Sample:
    """Materialize a sample under ``temp_dir`` so that several estimates can share one scan of ``df``."""
    observation = Observation()
    sample_df = materialize(
        df.sample(fraction, seed=0).observe(observation, count("*").alias("rows")),
        temp_dir,
    )
    return Sample(sample_df, fraction, round(observation.get["rows"] / fraction))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], sample: Sample | None = None
) -> HotKeys:
    """Find the groups whose estimated row count exceeds ``spark.tourlake.hotGroupRows``.

    This costs one scan of the key columns and a minimal shuffle. The scan is skipped if the input
    fits in a single task, or if a ``sample`` drawn at ``get_sample_fraction`` is provided.
    """
    if fits_one_task(df):
        return {}
    threshold = get_hot_group_threshold(df.sparkSession)
    fraction = sample.fraction if sample else get_sample_fraction(df.sparkSession)
    sample_df = sample.rows if sample else df.select(*keys).sample(fraction, seed=0)
    hot_groups = (
        sample_df.groupBy(fingerprint(*keys))
        .count()
        .filter(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_GROUPS)
    )
    return {
        key: round(sample_count / fraction)
        for key, sample_count in hot_groups.collect()
    }


def is_hot(keys: Sequence[str], hot_fingerprints: Collection[int]) -> Column:
    """Return a predicate for rows whose key fingerprint is in ``hot_fingerprints``. Never null."""
    return fingerprint(*keys).isin(list(hot_fingerprints))


def split_duplicates(
    df: DataFrame, duplicate_fingerprints: Collection[int]
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with the rows matching ``duplicate_fingerprints`` deduplicated, and the removed duplicates.

    Duplicates are counted map-side and regenerated in blocks, so they are never shuffled.
    """
    if not duplicate_fingerprints:
        return df, df.limit(0)
    is_duplicated = is_hot(df.columns, duplicate_fingerprints)
    copy_count = col("_copies")
    block_start = col("_start")
    counts = materialize(
        df.filter(is_duplicated).groupBy(*df.columns).agg(count("*").alias("_copies"))
    )
    duplicates = (
        counts.withColumn(
            "_start", explode(sequence(lit(1), copy_count, lit(_COPIES_PER_BLOCK)))
        )
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, block_start)
        .withColumn(
            "_copy",
            explode(
                sequence(
                    block_start, least(block_start + _COPIES_PER_BLOCK - 1, copy_count)
                )
            ),
        )
        .filter(col("_copy") > 1)
    )
    return df.filter(~is_duplicated).unionByName(
        counts.select(*df.columns)
    ), duplicates.select(*df.columns)
