"""Track figures over time. The source restates them, so a key can be reported in many deliveries.

Potentially hot keys are pre-aggregated to one row per delivery. This limits their window partitions
to one row per ingestion date, regardless of how often a key occurs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tourlake.functions.keys import fingerprint
from tourlake.functions.numbers import null_to_zero, sum_passengers, sum_revenue
from tourlake.names import (
    BOOKING_MONTH,
    CHANNEL_LABELS,
    FIGURE_KEY,
    INGESTION_DATE,
    PASSENGERS,
    PASSENGERS_TOTAL_TYPE,
    REVENUE,
    REVENUE_TOTAL_TYPE,
)
from tourlake.operators.joins import join_lookup
from tourlake.operators.skew import (
    MAX_HOT_GROUPS,
    repartition_by_keys,
    draw_sample,
    find_hot_keys,
    is_hot,
    get_sample_fraction,
    get_sort_partitions,
    get_table_sort_partitions,
)
from tourlake.operators.windows import colocated_window, group_window
from tourlake.session import fits_one_task
from tourlake.sources.scratch import materialize, temporary_folder

# A task that aggregates and sorts reports buffers each three times: partial aggregate, final aggregate, sort.
_TIMES_HELD = 3


def list_ingestion_dates(df: DataFrame) -> list[date]:
    """Return the sorted, distinct ingestion dates. Safe to collect, as there is at most one per day."""
    return sorted(row[0] for row in df.select(INGESTION_DATE).distinct().collect())


def aggregate_figure_reports(silver: DataFrame) -> DataFrame:
    """Sum passengers and revenue per figure key and delivery."""
    return silver.groupBy(*FIGURE_KEY, INGESTION_DATE).agg(
        sum_passengers().alias(PASSENGERS), sum_revenue().alias(REVENUE)
    )


def _aggregate_latest_reports(
    silver: DataFrame, labels: Sequence[str] = (), num_partitions: int | None = None
) -> DataFrame:
    """Sum each key's latest delivery. The window frame of a key's first row covers only that date's rows."""
    df, figure_window = colocated_window(silver, FIGURE_KEY, labels, num_partitions)
    latest_first = figure_window.orderBy(desc(INGESTION_DATE))
    has_date = col(INGESTION_DATE).isNotNull()
    totals = [
        when(has_date, F.sum(name).over(latest_first)).cast(total_type).alias(name)
        for name, total_type in (
            (PASSENGERS, PASSENGERS_TOTAL_TYPE),
            (REVENUE, REVENUE_TOTAL_TYPE),
        )
    ]
    is_first = (row_number().over(latest_first) == 1).alias("_first")
    return (
        df.select(*FIGURE_KEY, *totals, INGESTION_DATE, is_first)
        .filter("_first")
        .drop("_first")
    )


def get_current_figures(silver: DataFrame) -> DataFrame:
    """Return the latest report for each figure key.

    Only hot keys are pre-aggregated. Most keys have a single row, so pre-aggregating would just add a shuffle.
    """
    hot_keys = find_hot_keys(silver, FIGURE_KEY)
    num_partitions = get_table_sort_partitions(silver)
    if not hot_keys:
        return _aggregate_latest_reports(silver, CHANNEL_LABELS, num_partitions)
    is_hot_key = is_hot(FIGURE_KEY, hot_keys)
    hot_figures = _aggregate_latest_reports(
        aggregate_figure_reports(silver.filter(is_hot_key))
    )
    return _aggregate_latest_reports(
        silver.filter(~is_hot_key), CHANNEL_LABELS, num_partitions
    ).unionByName(hot_figures)


def _assign_versions(reports: DataFrame) -> DataFrame:
    """Assign a version and validity interval to each report that differs from the previous one.

    ``reports`` must already be partitioned by a subset of the figure key columns.
    """
    date_window = group_window(*FIGURE_KEY).orderBy(INGESTION_DATE)
    measures = struct(PASSENGERS, REVENUE)
    # Sort once in ``date_window`` order so the windows before and after the filter can share the sort.
    sorted_df = reports.sortWithinPartitions(
        xxhash64(*FIGURE_KEY), *FIGURE_KEY, INGESTION_DATE
    )
    flagged_df = sorted_df.withColumn(
        "_same", measures.eqNullSafe(lag(measures).over(date_window))
    )
    return flagged_df.filter(~col("_same")).select(
        *FIGURE_KEY,
        row_number().over(date_window).alias("version"),
        PASSENGERS,
        REVENUE,
        col(INGESTION_DATE).alias("valid_from"),
        lead(INGESTION_DATE).over(date_window).alias("valid_to"),
    )


def build_figure_versions(silver: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each figure, with version numbers and validity intervals.

    Most reports are a single row, so pre-aggregating would just add a shuffle. Instead, one shuffle by
    channel labels serves both the aggregation and the windows. Rows with hot labels are pre-aggregated
    and then repartitioned by figure key.
    """
    if fits_one_task(silver):
        return _assign_versions(
            aggregate_figure_reports(silver.repartition(*CHANNEL_LABELS))
        )
    spark = silver.sparkSession
    with temporary_folder(spark, "sample") as scratch_dir:
        sample = draw_sample(
            silver.select(*CHANNEL_LABELS), get_sample_fraction(spark), scratch_dir
        )
        hot_keys = find_hot_keys(silver, CHANNEL_LABELS, sample)
    if len(hot_keys) == MAX_HOT_GROUPS:
        return _assign_versions(
            aggregate_figure_reports(silver).repartition(*FIGURE_KEY)
        )
    is_hot_key = is_hot(CHANNEL_LABELS, hot_keys)
    num_partitions = get_sort_partitions(
        spark, _TIMES_HELD * (sample.frame_rows - sum(hot_keys.values()))
    )
    versions = _assign_versions(
        aggregate_figure_reports(
            repartition_by_keys(
                silver.filter(~is_hot_key), CHANNEL_LABELS, num_partitions
            )
        )
    )
    if not hot_keys:
        return versions
    return versions.unionByName(
        _assign_versions(
            aggregate_figure_reports(silver.filter(is_hot_key)).repartition(*FIGURE_KEY)
        )
    )


def get_figures_as_of(silver: DataFrame) -> DataFrame:
    """Return each booking month's key count and revenue as of every delivery date.

    Each report is reduced to a delta, and the deltas are accumulated into running totals. Only the
    monthly totals, not the individual figures, are exploded over the collected delivery dates.
    """
    ingestion_dates = list_ingestion_dates(silver)
    revenue = null_to_zero(REVENUE)
    previous_revenue = lag(revenue).over(
        group_window(*FIGURE_KEY).orderBy(INGESTION_DATE)
    )
    deltas = (
        aggregate_figure_reports(silver)
        .withColumns(
            {
                "is_new": previous_revenue.isNull(),
                "change": revenue - null_to_zero(previous_revenue),
            }
        )
        .groupBy(BOOKING_MONTH, INGESTION_DATE)
        .agg(
            count_if("is_new").alias("new_keys"), sum_revenue("change").alias("change")
        )
    )
    month_window = Window.partitionBy(BOOKING_MONTH).orderBy(INGESTION_DATE)
    running_totals = deltas.withColumns(
        {
            "known_keys": F.sum("new_keys").over(month_window),
            "revenue": F.sum("change").over(month_window).cast(REVENUE_TOTAL_TYPE),
            "until": lead(INGESTION_DATE).over(month_window),
        }
    )
    valid_from = col(INGESTION_DATE)
    valid_to = col("until")
    as_of_dates = F.filter(
        lit(ingestion_dates).cast("array<date>"),
        lambda day: (day >= valid_from) & (valid_to.isNull() | (day < valid_to)),
    )
    revision = when(col("as_of") == valid_from, col("change")).otherwise(0)
    return running_totals.withColumn("as_of", explode(as_of_dates)).select(
        "as_of", BOOKING_MONTH, "known_keys", "revenue", revision.alias("revision")
    )


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str] = FIGURE_KEY,
    measures: Sequence[str] = (PASSENGERS, REVENUE),
) -> DataFrame:
    """Return duplicate keys with their date range and counts of rows, deliveries and distinct measure values.

    Distinct counts are expensive and most keys are unique, so rows are first filtered to those
    whose key hash occurs more than once.
    """
    hashed_df = df.withColumn("_key", fingerprint(*keys))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_key").count().filter(col("count") > 1).select("_key")
    )
    candidates = join_lookup(hashed_df, duplicate_hashes, ["_key"], "left_semi")
    key_stats = candidates.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count_distinct(INGESTION_DATE).alias("delivery_count"),
        count_distinct(struct(*measures)).alias("distinct_figures"),
        F.min(INGESTION_DATE).alias("first_date"),
        F.max(INGESTION_DATE).alias("last_date"),
    )
    return key_stats.filter(col("row_count") > 1)
