"""Link operators in the route feed to brands and groups in the tour-operator feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    sequence,
    split,
    struct,
    transform,
    when,
)

from tourlake.functions.numbers import parse_revenue, sum_revenue
from tourlake.functions.text import trim_to_null
from tourlake.names import (
    BRAND,
    GROUP,
    INGESTION_DATE,
    RAW_BRAND,
    RAW_GROUP,
    ROUTE_OPERATOR,
)
from tourlake.operators.joins import join_lookup
from tourlake.operators.labels import clean_label
from tourlake.sources.scratch import materialize, temporary_folder
from tourlake.sources.tables import read_partitioned_table, replace_partitions


def _build_brand_lookup(operators_df: DataFrame) -> DataFrame:
    """Return each cleaned, lowercased brand with its row count (``rows``) and most frequent group."""
    row_count, group = col("rows"), col(GROUP)
    most_frequent_group = F.min(when(group.isNotNull(), struct(-row_count, group)))[
        GROUP
    ]
    return (
        operators_df.groupBy(RAW_BRAND, trim_to_null(RAW_GROUP).alias(GROUP))
        .count()
        .withColumn(BRAND, lower(clean_label(col(RAW_BRAND))))
        .groupBy(BRAND, GROUP)
        .agg(F.sum("count").alias("rows"))
        .groupBy(BRAND)
        .agg(F.sum(row_count).alias("rows"), most_frequent_group.alias(GROUP))
    )


def match_operators_to_brands(
    routes_df: DataFrame, operators_df: DataFrame, temp_dir: str | None = None
) -> DataFrame:
    """Match operator names in ``routes_df`` to a brand and group by whole-word prefix.

    If several brands match, pick the one with the most rows, then the longest name. Unmatched operators
    are omitted. Using each name's prefixes as join keys avoids a cross join of names and brands.
    """
    normalized_name = col("form")
    word_counts = sequence(lit(1), array_size(split(normalized_name, " ")))
    prefixes = transform(
        word_counts,
        lambda n: call_function("substring_index", normalized_name, lit(" "), n),
    )
    normalize_expr = lower(clean_label(col(ROUTE_OPERATOR)))
    names_df = (
        routes_df.select(ROUTE_OPERATOR).distinct().withColumn("form", normalize_expr)
    )
    candidates_df = materialize(
        names_df.select(ROUTE_OPERATOR, explode(prefixes).alias(BRAND)), temp_dir
    )
    matched_df = join_lookup(
        candidates_df, materialize(_build_brand_lookup(operators_df), temp_dir), [BRAND]
    )
    best_match = F.max(struct("rows", length(BRAND), BRAND, GROUP))
    return matched_df.groupBy(ROUTE_OPERATOR).agg(
        best_match[BRAND].alias(BRAND), best_match[GROUP].alias(GROUP)
    )


def link_routes(routes_df: DataFrame, operators_df: DataFrame, path: str) -> DataFrame:
    """Enrich bronze routes with brand and group (null if unmatched), then write and return the table."""
    spark = routes_df.sparkSession
    with temporary_folder(spark, "links") as temp_dir:
        links_df = materialize(
            match_operators_to_brands(routes_df, operators_df, temp_dir), temp_dir
        )
        linked_df = join_lookup(routes_df, links_df, [ROUTE_OPERATOR], "left")
        replace_partitions(linked_df, path, INGESTION_DATE)
    return read_partitioned_table(spark, path, linked_df.schema)


def aggregate_linked_routes(linked_df: DataFrame) -> DataFrame:
    """Aggregate row count and revenue by operator name, brand and group."""
    group_columns = (
        col(ROUTE_OPERATOR).alias("operator"),
        col(BRAND).alias("brand"),
        GROUP,
    )
    aggregations = count("*").alias("row_count"), sum_revenue(parse_revenue()).alias(
        "revenue"
    )
    return linked_df.groupBy(*group_columns).agg(*aggregations)
