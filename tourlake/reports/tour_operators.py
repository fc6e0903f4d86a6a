"""Reports on the bronze tour-operator feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tourlake.functions.months import is_month
from tourlake.functions.numbers import safe_divide, sum_passengers, sum_revenue
from tourlake.names import BRAND, GROUP, REVENUE, TRAVEL_MONTH
from tourlake.operators.cleaning import trim_strings
from tourlake.operators.joins import join_lookup
from tourlake.operators.momentum import add_change_columns
from tourlake.operators.skew import find_hot_keys
from tourlake.operators.windows import with_running_total
from tourlake.plans.feeds import TOUR_OPERATORS
from tourlake.sources.scratch import materialize


def operator_momentum(bronze_df: DataFrame) -> DataFrame:
    """Add each row's revenue change within its group, brand and travel month."""
    return add_change_columns(
        TOUR_OPERATORS.clean(bronze_df), [GROUP, BRAND, TRAVEL_MONTH]
    )


def market_shares(bronze_df: DataFrame) -> DataFrame:
    """Compute each brand's rank and share of group and market revenue per travel month.

    A window partitioned by month would send every brand to one task. Instead, totals are
    aggregated and joined back, and ranks are derived from a distributed running count.
    """
    brands_df = materialize(
        TOUR_OPERATORS.clean(trim_strings(bronze_df))
        .filter(is_month(TRAVEL_MONTH) & col(REVENUE).isNotNull())
        .groupBy(TRAVEL_MONTH, GROUP, BRAND)
        .agg(sum_passengers().alias("passengers"), sum_revenue().alias("revenue"))
    )
    tie_counts_df = (
        brands_df.groupBy(TRAVEL_MONTH, "revenue")
        .count()
        .withColumn("falling", -col("revenue"))
    )
    hot_keys = find_hot_keys(brands_df, [TRAVEL_MONTH])
    ranks_df = with_running_total(
        tie_counts_df, [TRAVEL_MONTH], ["falling"], "count", "last", hot_keys
    ).select(
        TRAVEL_MONTH, "revenue", (col("last") - col("count") + 1).alias("market_rank")
    )
    group_totals_df = brands_df.groupBy(TRAVEL_MONTH, GROUP).agg(
        F.sum("revenue").alias("group_total")
    )
    market_totals_df = brands_df.groupBy(TRAVEL_MONTH).agg(
        F.sum("revenue").alias("market_total")
    )
    joined_df = brands_df
    for lookup_df in (ranks_df, group_totals_df, market_totals_df):
        join_keys = lookup_df.columns[:-1]
        joined_df = join_lookup(joined_df, lookup_df, join_keys, probe=brands_df)
    return joined_df.select(
        *brands_df.columns,
        safe_divide("revenue", "group_total").alias("group_share"),
        safe_divide("revenue", "market_total").alias("market_share"),
        "market_rank",
    )
