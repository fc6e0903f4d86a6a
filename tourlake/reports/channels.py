"""Reports on the sales-channel history. Duplicate and restated rows are not deduplicated.

Reports aggregate by month before applying window functions, so the number of months bounds the window size.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain, combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping_id,
    lag,
    length,
    lit,
    struct,
    try_multiply,
    try_subtract,
    when,
)

from tourlake.functions.months import is_month, month_of_year, to_month_index, year_of
from tourlake.functions.numbers import safe_divide, sum_passengers, sum_revenue
from tourlake.functions.text import is_blank
from tourlake.names import (
    AIRLINE,
    BOOKING_MONTH,
    CHANNEL,
    CHANNEL_LABELS,
    PASSENGERS,
    PRODUCT,
    REVENUE,
    REVENUE_TOTAL_TYPE,
    TRAVEL_MONTH,
)
from tourlake.operators.anomalies import clip_outliers
from tourlake.operators.joins import join_lookup
from tourlake.operators.quality import any_null
from tourlake.operators.windows import with_running_total
from tourlake.sources.scratch import materialize

# Maximum label length accepted by downstream systems, in code points.
MAX_LABEL_LENGTH = 60


def silver_rules() -> Mapping[str, Column]:
    """Return the sales-channel silver data quality rules, mapping each name to its failure condition."""
    months_valid = is_month(BOOKING_MONTH) & is_month(TRAVEL_MONTH)
    return {
        "keys_filled": reduce(or_, map(is_blank, CHANNEL_LABELS)),
        "text_length": greatest(*map(length, CHANNEL_LABELS)) > MAX_LABEL_LENGTH,
        "months_valid": ~months_valid,
        "travel_not_before_booking": (col(TRAVEL_MONTH) < col(BOOKING_MONTH))
        & months_valid,
        "measures_filled": any_null([PASSENGERS, REVENUE]),
        "passengers_not_negative": col(PASSENGERS) < 0,
    }


def violates_any_rule() -> Column:
    """Return a predicate that is true for rows failing any of ``silver_rules``."""
    return reduce(or_, silver_rules().values())


def lead_months() -> Column:
    """Return the number of months from booking to travel, or null if either month is invalid."""
    return to_month_index(TRAVEL_MONTH) - to_month_index(BOOKING_MONTH)


def cancellation_trend(
    df: DataFrame, keys: Sequence[str], month_col: str, value_col: str
) -> DataFrame:
    """Compute gross, cancelled and net revenue per valid month, treating negative revenue as cancelled."""
    amount = col(value_col)
    totals_df = df.groupBy(*keys, month_col).agg(
        sum_revenue(when(amount > 0, amount).otherwise(0)).alias("gross"),
        sum_revenue(when(amount < 0, -amount).otherwise(0)).alias("cancelled"),
        count_if(amount < 0).alias("cancelled_rows"),
    )
    return totals_df.filter(is_month(month_col)).select(
        *keys,
        month_col,
        "gross",
        "cancelled",
        (col("gross") - col("cancelled")).cast(REVENUE_TOTAL_TYPE).alias("net"),
        "cancelled_rows",
        safe_divide("cancelled", "gross").alias("cancel_rate"),
    )


def seasonality_index(
    df: DataFrame, keys: Sequence[str], month_col: str, value_col: str
) -> DataFrame:
    """Compute each calendar month's mean total across years, relative to the series' monthly mean."""
    calendar_months_df = (
        df.filter(col(value_col).isNotNull() & is_month(month_col))
        .groupBy(*keys, month_of_year(month_col).alias("month_of_year"))
        .agg(count_distinct(month_col).alias("years"), F.sum(value_col).alias("total"))
    )
    series_window = Window.partitionBy(*keys)
    return calendar_months_df.select(
        *keys,
        "month_of_year",
        "years",
        safe_divide("total", "years").alias("month_mean"),
        safe_divide(
            F.sum("total").over(series_window), F.sum("years").over(series_window)
        ).alias("series_mean"),
    ).withColumn("season_index", safe_divide("month_mean", "series_mean"))


def channel_cube(silver_df: DataFrame) -> DataFrame:
    """Compute yearly totals for every grouping set of channel, product and airline.

    ``rollup_level`` is a bitmask of the rolled-up columns (4, 2 and 1 respectively), which
    distinguishes subtotal nulls from nulls in the data. Rows are pre-aggregated to the finest
    grain, so only those totals are expanded into the eight grouping sets.
    """
    base_totals_df = (
        silver_df.filter(is_month(BOOKING_MONTH))
        .groupBy(year_of(BOOKING_MONTH).alias("booking_year"), *CHANNEL_LABELS)
        .agg(
            count("*").alias("rows"),
            sum_passengers().alias("people"),
            sum_revenue().alias("sum"),
        )
    )
    subsets = chain.from_iterable(
        combinations(CHANNEL_LABELS, size) for size in range(4)
    )
    grouping_sets = [["booking_year", *subset] for subset in subsets]
    cube_df = base_totals_df.groupingSets(
        grouping_sets, "booking_year", *CHANNEL_LABELS
    ).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("rows").alias("row_count"),
        sum_passengers("people").alias("passengers"),
        sum_revenue("sum").alias("revenue"),
    )
    return cube_df.select(
        "booking_year",
        "rollup_level",
        *CHANNEL_LABELS,
        "row_count",
        "passengers",
        "revenue",
    ).withColumn("revenue_per_passenger", safe_divide("revenue", "passengers"))


def booking_pace(silver_df: DataFrame) -> DataFrame:
    """Compare cumulative booked revenue per airline and travel month with the previous year.

    Each monthly total is duplicated with a 12-month offset, so one window covers both years.
    """
    totals_df = (
        silver_df.filter(
            col(REVENUE).isNotNull() & is_month(TRAVEL_MONTH) & is_month(BOOKING_MONTH)
        )
        .groupBy(AIRLINE, TRAVEL_MONTH, BOOKING_MONTH)
        .agg(sum_revenue().alias("revenue"))
    )
    offset = col("shift")
    travel_index = col("travel")
    booking_index = col("booking")
    shifted_df = totals_df.withColumn("shift", explode(lit([0, 12]))).withColumns(
        {
            "travel": to_month_index(TRAVEL_MONTH) + offset,
            "booking": to_month_index(BOOKING_MONTH) + offset,
        }
    )
    running_window = Window.partitionBy(AIRLINE, "travel").orderBy("booking")

    def cumulative_revenue(months_ago: int) -> Column:
        return (
            F.sum(when(offset == months_ago, col("revenue")))
            .over(running_window)
            .cast(REVENUE_TOTAL_TYPE)
        )

    cumulative_df = shifted_df.withColumns(
        {
            "on_books": cumulative_revenue(0),
            "on_books_last_year": cumulative_revenue(12),
        }
    )
    return cumulative_df.filter(offset == 0).select(
        AIRLINE,
        TRAVEL_MONTH,
        BOOKING_MONTH,
        (travel_index - booking_index).alias("lead_months"),
        "revenue",
        "on_books",
        "on_books_last_year",
        safe_divide("on_books", "on_books_last_year").alias("pace"),
    )


def price_volume_bridge(silver_df: DataFrame) -> DataFrame:
    """Decompose the revenue change from the previous calendar month into volume and price effects."""
    totals_df = (
        silver_df.filter(
            (col(PASSENGERS) > 0) & col(REVENUE).isNotNull() & is_month(BOOKING_MONTH)
        )
        .groupBy(CHANNEL, PRODUCT, BOOKING_MONTH)
        .agg(sum_passengers().alias("passengers"), sum_revenue().alias("revenue"))
        .withColumn("month", to_month_index(BOOKING_MONTH))
    )
    series_window = Window.partitionBy(CHANNEL, PRODUCT).orderBy("month")
    lagged_df = totals_df.withColumn(
        "before", lag(struct("month", "passengers", "revenue")).over(series_window)
    )
    volume, revenue, prev_volume, prev_revenue = map(
        col, ("passengers", "revenue", "before.passengers", "before.revenue")
    )
    volume_effect = (volume - prev_volume) * safe_divide(prev_revenue, prev_volume)
    # Use decimals so an unchanged price gives exactly zero. Fall back to doubles only on overflow.
    price_numerator = try_subtract(
        try_multiply(revenue, prev_volume), try_multiply(prev_revenue, volume)
    )
    return lagged_df.filter(col("before.month") == col("month") - 1).select(
        CHANNEL,
        PRODUCT,
        BOOKING_MONTH,
        "passengers",
        "revenue",
        (revenue - prev_revenue).cast(REVENUE_TOTAL_TYPE).alias("revenue_change"),
        volume_effect.alias("volume_effect"),
        coalesce(
            safe_divide(price_numerator, prev_volume),
            revenue - prev_revenue - volume_effect,
        ).alias("price_effect"),
    )


def normal_yield_ranges(silver_df: DataFrame) -> DataFrame:
    """Compute the mean and range of revenue per passenger by product and airline, excluding outliers."""
    yields_df = silver_df.filter((col(PASSENGERS) > 0) & (col(REVENUE) > 0)).select(
        PRODUCT, AIRLINE, safe_divide(REVENUE, PASSENGERS).alias("yield")
    )
    return clip_outliers(yields_df, [PRODUCT, AIRLINE], "yield").withColumnsRenamed(
        {
            "passes": "rounds",
            "mean": "mean_yield",
            "min": "min_yield",
            "max": "max_yield",
        }
    )


def channel_concentration(
    silver_df: DataFrame, class_a_pct: int = 80, class_b_pct: int = 95
) -> DataFrame:
    """Compute each channel's cumulative share of yearly revenue and ABC class, by descending revenue.

    A channel is in class A if the higher-ranked channels total less than ``class_a_pct`` percent,
    and likewise for B. Channels without positive net revenue are excluded. A year's partition
    contains every channel, so this uses a running total that can be distributed across tasks.
    """
    channels_df = materialize(
        silver_df.filter(is_month(BOOKING_MONTH))
        .groupBy(year_of(BOOKING_MONTH).alias("booking_year"), CHANNEL)
        .agg(F.sum(REVENUE).cast("decimal(38,3)").alias("revenue"))
        .filter(col("revenue") > 0)
        .withColumn("falling", -col("revenue"))
    )
    year_totals_df = channels_df.groupBy("booking_year").agg(
        sum_revenue("revenue").alias("year_total")
    )
    cumulative_df = with_running_total(
        channels_df, ["booking_year"], ["falling", CHANNEL], "revenue", "so_far"
    )
    preceding_revenue = col("so_far") - col("revenue")
    year_total = col("year_total")
    abc_class = (
        when(100 * preceding_revenue < class_a_pct * year_total, "A")
        .when(100 * preceding_revenue < class_b_pct * year_total, "B")
        .otherwise("C")
    )
    return join_lookup(
        cumulative_df, materialize(year_totals_df), ["booking_year"], probe=channels_df
    ).select(
        "booking_year",
        CHANNEL,
        col("revenue").cast(REVENUE_TOTAL_TYPE),
        safe_divide("revenue", year_total).alias("share"),
        safe_divide("so_far", year_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def booking_lead_times(silver_df: DataFrame) -> DataFrame:
    """Compute passenger-weighted mean, median and p90 lead times per product and travel month.

    A percentile is the shortest lead time, in months, whose cumulative passenger share reaches that
    percentage. Percentiles are exact and computed from a histogram with one row per lead time.
    """
    lead_time = col("lead")
    passengers = col("passengers")
    histogram_df = (
        silver_df.filter(col(PASSENGERS) > 0)
        .groupBy(PRODUCT, TRAVEL_MONTH, lead_months().alias("lead"))
        .agg(sum_passengers().alias("passengers"))
        .filter(lead_time >= 0)
    )
    travel_month_window = Window.partitionBy(PRODUCT, TRAVEL_MONTH)
    cumulative_df = histogram_df.withColumns(
        {
            "so_far": F.sum(passengers).over(travel_month_window.orderBy(lead_time)),
            "total": F.sum(passengers).over(travel_month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("so_far") >= percent * col("total"), lead_time))

    return cumulative_df.groupBy(PRODUCT, TRAVEL_MONTH).agg(
        sum_passengers(passengers).alias("passengers"),
        safe_divide(F.sum(lead_time * passengers), F.sum(passengers)).alias(
            "mean_lead"
        ),
        percentile(50).alias("median_lead"),
        percentile(90).alias("p90_lead"),
    )
