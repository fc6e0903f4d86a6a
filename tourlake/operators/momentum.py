"""Compute changes in a measure between consecutive rows of a series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, try_divide, when

from tourlake.functions.months import is_month, to_month_index, format_month_index
from tourlake.functions.numbers import safe_divide, sum_revenue
from tourlake.names import (
    BOOKING_MONTH,
    CHANNEL_LABELS,
    CHANNEL_SERIES_KEY,
    DATA_VERSION,
    FIGURE_KEY,
    INGESTION_DATE,
    INPUT_FILE,
    MOM_ABS,
    MOM_PCT,
    MOM_PREV_MISSING,
    PASSENGERS,
    REVENUE,
    REVENUE_TOTAL_TYPE,
)
from tourlake.operators.columns import add_data_version
from tourlake.operators.figures import list_ingestion_dates
from tourlake.operators.joins import join_lookup
from tourlake.operators.skew import (
    HotKeys,
    repartition_by_keys,
    find_hot_keys,
    get_table_sort_partitions,
)
from tourlake.operators.windows import group_window, with_previous
from tourlake.sources.scratch import materialize

# Series are ordered by booking month. The other columns are tie-breakers, so the result does
# not depend on the order in which rows are read.
SERIES_ORDER = (BOOKING_MONTH, INGESTION_DATE, INPUT_FILE, REVENUE, PASSENGERS)
CHANGE_COLUMNS = (MOM_ABS, MOM_PCT, MOM_PREV_MISSING)
FACT_COLUMNS = (
    *FIGURE_KEY,
    PASSENGERS,
    REVENUE,
    *CHANGE_COLUMNS,
    INPUT_FILE,
    DATA_VERSION,
)


def previous_value(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous_value`` from the preceding row of the series, regardless of any time gap."""
    return with_previous(df, keys, order_by, value_col, "previous_value")


def add_change_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = SERIES_ORDER,
    value_col: str = REVENUE,
    exact_ratio: bool = False,
    hot: HotKeys | None = None,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Add the absolute change, the relative change and a flag for a missing previous value.

    The relative change is a double unless ``exact_ratio`` is set, which divides in the value's own type.
    """
    previous = col("_previous")
    change = col(value_col) - previous
    change_cols = {
        MOM_ABS: change.try_cast(df.schema[value_col].dataType),
        MOM_PCT: (
            try_divide(change, previous)
            if exact_ratio
            else safe_divide(change, previous)
        ),
        MOM_PREV_MISSING: previous.isNull(),
    }
    lagged_df = with_previous(df, keys, order_by, value_col, "_previous", hot, labels)
    return lagged_df.withColumns(change_cols).drop("_previous")


def add_absolute_change(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the current value minus the previous one, or null if either is null or the result overflows."""
    return add_change_columns(df, keys, order_by, value_col).drop(
        MOM_PCT, MOM_PREV_MISSING
    )


def add_relative_change(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    exact_ratio: bool = False,
) -> DataFrame:
    """Add the change as a fraction of the signed previous value. For example, -10 to 5 gives -1.5."""
    return add_change_columns(df, keys, order_by, value_col, exact_ratio).drop(
        MOM_ABS, MOM_PREV_MISSING
    )


def add_previous_missing_flag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add a flag that is true on the first row of a series or when the previous value is null."""
    return add_change_columns(df, keys, order_by, value_col).drop(MOM_ABS, MOM_PCT)


def booking_momentum(
    silver: DataFrame,
    run_id: str,
    exact_ratio: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build the month-over-month fact table in one shuffle, adding each sales-channel row's revenue change.

    A series is identified by channel, product, airline and travel month. Series are colocated by their
    labels unless the caller passes ``hot``, in which case the input may already be partitioned by series.
    """
    order_by = [name for name in SERIES_ORDER if name in silver.columns]
    labels = CHANNEL_LABELS if hot is None else ()
    changes_df = add_change_columns(
        silver, CHANNEL_SERIES_KEY, order_by, REVENUE, exact_ratio, hot, labels
    )
    return add_data_version(changes_df, run_id).select(*FACT_COLUMNS)


def latest_momentum(silver: DataFrame, run_id: str) -> DataFrame:
    """Build the fact table from each figure's latest delivery, so restatements do not count as changes.

    Without hot series, one repartition serves both the latest-date window and the lag window. A figure
    in a hot series may itself be a hot key, so in that case the latest dates are aggregated and joined.
    """

    def build_fact_from_latest(dated_df: DataFrame, hot: HotKeys) -> DataFrame:
        latest_df = dated_df.filter(col(INGESTION_DATE) == col("_latest")).drop(
            "_latest"
        )
        return booking_momentum(latest_df, run_id, hot=hot)

    hot_keys = find_hot_keys(silver, CHANNEL_SERIES_KEY)
    max_date = F.max(INGESTION_DATE)
    if not hot_keys:
        partitioned_df = repartition_by_keys(
            silver, CHANNEL_SERIES_KEY, get_table_sort_partitions(silver)
        )
        dated_df = partitioned_df.withColumn(
            "_latest", max_date.over(group_window(*FIGURE_KEY))
        )
        return build_fact_from_latest(dated_df, hot_keys)
    latest_dates = materialize(
        silver.groupBy(*FIGURE_KEY).agg(max_date.alias("_latest"))
    )
    return build_fact_from_latest(
        join_lookup(silver, latest_dates, FIGURE_KEY), hot_keys
    )


def compute_calendar_momentum(silver: DataFrame) -> DataFrame:
    """Compare each figure's current revenue with that of the previous calendar month.

    Rows are pre-aggregated per figure and delivery, leaving each series at most one row per month
    and delivery, so the window needs no skew handling. A month's last row holds its current revenue.
    """
    window = group_window(*CHANNEL_SERIES_KEY).orderBy("_month", INGESTION_DATE)
    month = col("_month")
    revenue = col("revenue")
    previous = col("previous_revenue")
    current_df = (
        silver.filter(is_month(BOOKING_MONTH))
        .groupBy(*FIGURE_KEY, INGESTION_DATE)
        .agg(sum_revenue().alias("revenue"))
        .withColumn("_month", to_month_index(BOOKING_MONTH))
        .withColumn("_restated", lead(month).over(window).eqNullSafe(month))
        .filter(~col("_restated"))
    )
    prior_month_revenue = when(
        lag(month).over(window) == month - 1, lag(revenue).over(window)
    )
    return current_df.select(
        *FIGURE_KEY, revenue, prior_month_revenue.alias("previous_revenue")
    ).withColumns(
        {
            "mom_abs": (revenue - previous).try_cast(REVENUE_TOTAL_TYPE),
            "mom_pct": safe_divide(revenue - previous, previous),
            MOM_PREV_MISSING: previous.isNull(),
        }
    )


def find_series_gaps(silver: DataFrame) -> DataFrame:
    """Return the ranges of missing booking months per series. The fact table still compares across these gaps."""
    window = group_window(*CHANNEL_SERIES_KEY).orderBy("month")
    month = col("month")
    next_month = col("following")
    return (
        silver.select(*CHANNEL_SERIES_KEY, to_month_index(BOOKING_MONTH).alias("month"))
        .filter(month.isNotNull())
        .distinct()
        .withColumn("following", lead(month).over(window))
        .filter(next_month > month + 1)
        .select(
            *CHANNEL_SERIES_KEY,
            format_month_index(month + 1).alias("first_missing"),
            format_month_index(next_month - 1).alias("last_missing"),
            (next_month - month - 1).alias("missing_months"),
        )
    )


def compute_fact_diff(silver: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the fact rows added or removed if ``incoming_df`` overwrote its ingestion dates in ``silver``.

    Each row has ``rows_before`` and ``rows_after`` counts, so an updated row appears in both its old
    and new form. Only the affected series are recomputed.
    """
    is_replaced = col(INGESTION_DATE).isin(list_ingestion_dates(incoming_df))
    affected_series = (
        incoming_df.unionByName(silver.filter(is_replaced))
        .select(*CHANNEL_SERIES_KEY)
        .distinct()
    )
    before_df = materialize(
        join_lookup(
            silver, materialize(affected_series), CHANNEL_SERIES_KEY, "left_semi"
        )
    )
    after_df = before_df.filter(~is_replaced).unionByName(incoming_df)
    combined_df = booking_momentum(before_df, "before").unionByName(
        booking_momentum(after_df, "after")
    )
    count_exprs = [
        count_if(col(DATA_VERSION) == side).alias(f"rows_{side}")
        for side in ("before", "after")
    ]
    row_counts = combined_df.groupBy(*combined_df.drop(DATA_VERSION).columns).agg(
        *count_exprs
    )
    return row_counts.filter(col("rows_before") != col("rows_after"))
