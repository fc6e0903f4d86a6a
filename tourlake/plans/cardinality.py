"""Estimate distinct figure counts from stored HyperLogLog sketches without scanning the full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
)

from tourlake.functions.keys import fingerprint
from tourlake.names import FIGURE_KEY, INGESTION_DATE
from tourlake.sources.versions import VersionedTable

# 2^15 HyperLogLog buckets take 32 KB and have a standard error of 0.6%.
_SKETCH_LG_K = 15


def summarize_deliveries(
    table: VersionedTable, df: DataFrame, keys: Sequence[str] = FIGURE_KEY
) -> None:
    """Upsert each delivery's row count and a sketch of its keys. ``table`` is keyed by ingestion date."""
    sketch = hll_sketch_agg(fingerprint(*keys), _SKETCH_LG_K)
    table.upsert(
        df.groupBy(INGESTION_DATE).agg(
            count("*").alias("row_count"), sketch.alias("sketch")
        )
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    """Estimate cardinality. The self-union forces a bucket-only estimate, unaffected by row order or duplicates."""
    return hll_sketch_estimate(hll_union(sketch_column, sketch_column))


def estimate_cardinality(table: VersionedTable) -> DataFrame:
    """Estimate the per-delivery and cumulative distinct key counts.

    The window is unpartitioned because it holds only one sketch per delivery date.
    """
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy(INGESTION_DATE))
    return (
        table.read()
        .withColumn("so_far", cumulative_sketch)
        .select(
            INGESTION_DATE,
            "row_count",
            _estimate_distinct_count("sketch").alias("delivery_keys"),
            _estimate_distinct_count("so_far").alias("total_keys"),
        )
    )
