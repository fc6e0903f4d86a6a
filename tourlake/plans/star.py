"""Publish the sales-channel star schema and maintain dimensions incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from tourlake.functions.keys import surrogate_key
from tourlake.names import (
    AIRLINE,
    BOOKING_MONTH,
    CHANNEL,
    INGESTION_DATE,
    PRODUCT,
    TRAVEL_MONTH,
)
from tourlake.operators.dimensions import (
    MEMBER,
    MEMBER_KEY,
    Dimensions,
    find_invalid_foreign_keys,
    build_dimension_tables,
    add_surrogate_keys,
)
from tourlake.operators.joins import null_safe_join
from tourlake.session import map_concurrently, run_concurrently
from tourlake.sources.scratch import temporary_folder
from tourlake.sources.tables import (
    read_partitioned_table,
    replace_partitions,
    write_table,
)
from tourlake.sources.versions import VersionedTable

CHANNEL_DIMENSIONS: Dimensions = {
    "channel": {"channel_key": CHANNEL},
    "product": {"product_key": PRODUCT},
    "airline": {"airline_key": AIRLINE},
    "month": {"booking_month_key": BOOKING_MONTH, "travel_month_key": TRAVEL_MONTH},
}
MEMBER_NATURAL_KEY = ("dimension", MEMBER)


def publish_star_schema(
    silver: DataFrame, output_dir: str, dimensions: Dimensions = CHANNEL_DIMENSIONS
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the ``fact`` and ``dim_<name>`` tables, validate foreign keys and return the tables."""
    spark = silver.sparkSession
    fact_df = add_surrogate_keys(silver, dimensions)

    def write_fact() -> DataFrame:
        replace_partitions(fact_df, f"{output_dir}/fact", INGESTION_DATE)
        return read_partitioned_table(spark, f"{output_dir}/fact", fact_df.schema)

    def write_dimensions() -> dict[str, DataFrame]:
        with temporary_folder(spark, "members") as temp_dir:
            tables = build_dimension_tables(silver, dimensions, temp_dir)
            stored_dfs = map_concurrently(
                spark,
                lambda name: write_table(tables[name], f"{output_dir}/dim_{name}"),
                tables,
            )
        return dict(zip(tables, stored_dfs))

    stored_fact, stored_dimensions = run_concurrently(
        spark, write_fact, write_dimensions
    )
    if violation := find_invalid_foreign_keys(
        stored_fact, stored_dimensions, dimensions
    ).first():
        raise ValueError(
            f"dimension {violation.dimension} has {violation.rows} rows for {violation[MEMBER_KEY]}"
        )
    return stored_fact, stored_dimensions


def upsert_dimension_members(
    table: VersionedTable, silver: DataFrame, columns: Sequence[str]
) -> None:
    """Insert each column's new dimension members and extend the first/last seen dates of existing ones.

    ``table`` is keyed by ``MEMBER_NATURAL_KEY``. Existing surrogate keys never change, and only new
    or changed rows are written.
    """
    members_df = (
        silver.unpivot([INGESTION_DATE], list(columns), *MEMBER_NATURAL_KEY)
        .groupBy(*MEMBER_NATURAL_KEY)
        .agg(
            F.min(INGESTION_DATE).alias("first_seen"),
            F.max(INGESTION_DATE).alias("last_seen"),
        )
        .withColumn(MEMBER_KEY, surrogate_key(MEMBER))
    )
    if table.exists():
        attributes = struct("first_seen", "last_seen", MEMBER_KEY)
        existing_df = table.read().select(
            *MEMBER_NATURAL_KEY, attributes.alias("stored")
        )
        merged_df = null_safe_join(
            members_df, existing_df, MEMBER_NATURAL_KEY, "left"
        ).withColumns(
            {
                "first_seen": least("first_seen", "stored.first_seen"),
                "last_seen": greatest("last_seen", "stored.last_seen"),
                MEMBER_KEY: coalesce(f"stored.{MEMBER_KEY}", MEMBER_KEY),
            }
        )
        members_df = merged_df.filter(~attributes.eqNullSafe(col("stored"))).drop(
            "stored"
        )
    table.upsert(members_df)
