"""Cross-feed reconciliation and delivery monitoring reports for the bronze feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    trim,
    when,
)

from tourlake.functions.months import (
    date_to_month_index,
    is_month,
    to_month_index,
    format_month_index,
)
from tourlake.functions.numbers import safe_divide, parse_revenue, sum_revenue
from tourlake.names import (
    BOOKING_MONTH,
    INGESTION_DATE,
    RAW_BOOKING_MONTH,
    RAW_TRAVEL_MONTH,
    REVENUE_TOTAL_TYPE,
    TRAVEL_MONTH,
)
from tourlake.operators.columns import union_by_name


def reconcile_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compare revenue per booking and travel month across two or more feeds and compute the spread.

    Each feed's total is named ``<feed name>_revenue``. The feeds are unioned rather than joined.
    """
    combined_df = union_by_name(
        bronze_df.select(
            trim(RAW_BOOKING_MONTH).alias(BOOKING_MONTH),
            trim(RAW_TRAVEL_MONTH).alias(TRAVEL_MONTH),
            parse_revenue().alias(f"{name}_revenue"),
        )
        for name, bronze_df in feeds.items()
    )
    revenue_cols = combined_df.columns[2:]
    feed_count = sum(col(name).isNotNull().cast("int") for name in revenue_cols)
    spread = when(feed_count > 1, greatest(*revenue_cols) - least(*revenue_cols)).cast(
        REVENUE_TOTAL_TYPE
    )
    return (
        combined_df.filter(is_month(BOOKING_MONTH) & is_month(TRAVEL_MONTH))
        .groupBy(BOOKING_MONTH, TRAVEL_MONTH)
        .agg(*(sum_revenue(name).alias(name) for name in revenue_cols))
        .filter(feed_count > 0)
        .withColumns({"feeds_present": feed_count, "spread": spread})
        .withColumn(
            "relative_spread",
            safe_divide("spread", greatest(*map(F.abs, revenue_cols))),
        )
    )


def monitor_deliveries(
    feeds: Mapping[str, DataFrame], baseline_months: int = 6
) -> DataFrame:
    """Report missing deliveries, late rows and volume against a trailing average per dataset and month.

    A row is late if its booking month is at least two months before its delivery month.
    """
    month = col("month")
    combined_df = union_by_name(
        bronze_df.select(
            lit(dataset).alias("dataset"),
            date_to_month_index(INGESTION_DATE).alias("month"),
            to_month_index(trim(RAW_BOOKING_MONTH)).alias("booked"),
        )
        for dataset, bronze_df in feeds.items()
    )
    monthly_counts_df = combined_df.groupBy("dataset", "month").agg(
        count("*").alias("row_count"),
        count_if(month - col("booked") >= 2).alias("late_rows"),
    )
    dataset_window = Window.partitionBy("dataset").orderBy("month")
    gap_months = coalesce(lead(month).over(dataset_window) - month - 1, lit(0))
    offset = col("offset")
    counts = {
        name: when(offset == 0, col(name)).otherwise(0)
        for name in ("row_count", "late_rows")
    }
    gap_filled_df = (
        monthly_counts_df.withColumn("silent", gap_months)
        .withColumn("offset", explode(sequence(lit(0), "silent")))
        .withColumns({"month": month + offset, **counts})
    )
    baseline_count = avg("row_count").over(
        dataset_window.rowsBetween(-baseline_months, -1)
    )
    return gap_filled_df.select(
        "dataset",
        format_month_index(month).alias("delivery_month"),
        "row_count",
        (col("row_count") == 0).alias("missing"),
        "late_rows",
        safe_divide("row_count", baseline_count).alias("volume_ratio"),
    )
