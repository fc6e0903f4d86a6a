"""Split a denormalized table into a fact table and dimension tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tourlake.functions.keys import surrogate_key
from tourlake.operators.columns import union_by_name
from tourlake.operators.joins import join_lookup
from tourlake.sources.scratch import materialize

MEMBER = "member"
MEMBER_KEY = "member_key"

# Dimension name -> {foreign key column in the fact table -> source column}.
Dimensions = Mapping[str, Mapping[str, str]]


def _distinct_values(
    df: DataFrame, columns: Mapping[str, Iterable[str]], output_col: str
) -> DataFrame:
    """Return the distinct values across each dimension's columns, using one scan for all dimensions."""
    pairs = (
        struct(lit(dimension).alias("dimension"), col(source).alias(output_col))
        for dimension, source_cols in columns.items()
        for source in source_cols
    )
    return df.select(inline(array(*pairs))).distinct()


def add_surrogate_keys(df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the fact table by replacing dimension members with surrogate keys.

    Keys are hashes of the member values, including null, so no join or shuffle is needed
    and keys are stable across rebuilds.
    """
    source_by_key = {
        key: source for roles in dimensions.values() for key, source in roles.items()
    }
    other_cols = [name for name in df.columns if name not in source_by_key.values()]
    return df.select(
        *(surrogate_key(source).alias(key) for key, source in source_by_key.items()),
        *other_cols
    )


def build_dimension_tables(
    df: DataFrame, dimensions: Dimensions, scratch_dir: str | None = None
) -> dict[str, DataFrame]:
    """Build a table for each dimension, with one row per member."""
    source_cols = {name: roles.values() for name, roles in dimensions.items()}
    members = materialize(_distinct_values(df, source_cols, MEMBER), scratch_dir)
    keyed_df = members.withColumn(MEMBER_KEY, surrogate_key(MEMBER))
    return {
        name: keyed_df.filter(col("dimension") == name).select(MEMBER_KEY, MEMBER)
        for name in dimensions
    }


def find_invalid_foreign_keys(
    fact: DataFrame, dim_tables: Mapping[str, DataFrame], dimensions: Dimensions
) -> DataFrame:
    """Return the keys that do not have exactly one row in their dimension table."""
    dim_keys = (
        dim_tables[name].select(
            lit(name).alias("dimension"), MEMBER_KEY, lit(1).alias("issued")
        )
        for name in dimensions
    )
    all_keys = union_by_name(
        [_distinct_values(fact, dimensions, MEMBER_KEY), *dim_keys]
    )
    key_counts = all_keys.groupBy("dimension", MEMBER_KEY).agg(
        count("issued").alias("rows")
    )
    return key_counts.filter(col("rows") != 1)


def join_dimensions(
    fact: DataFrame, dim_tables: Mapping[str, DataFrame], dimensions: Dimensions
) -> DataFrame:
    """Denormalize the fact table by looking up the dimension member for each foreign key."""
    joined_df = fact
    for name, roles in dimensions.items():
        for key, source in roles.items():
            members = dim_tables[name].select(
                col(MEMBER_KEY).alias(key), col(MEMBER).alias(source)
            )
            joined_df = join_lookup(joined_df, members, [key], probe=fact)
    return joined_df
