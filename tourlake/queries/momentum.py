"""Jobs for the month-over-month fact table and its variants."""

from pyspark.sql import DataFrame, SparkSession

from tourlake.names import INGESTION_DATE
from tourlake.operators import momentum
from tourlake.operators.quality import evaluate_quality_gate
from tourlake.plans import gold
from tourlake.plans.feeds import SALES_CHANNELS
from tourlake.queries import sql
from tourlake.queries.silver import HISTORY_WITH_FEED_DATES_SQL
from tourlake.queries.staging import create_lake_with_history
from tourlake.reports import tour_operators
from tourlake.reports.channels import violates_any_rule
from tourlake.sources.inputs import read_input

MANUAL_RUN = "manual-run"


def booking_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue change between booking months per channel, product, airline and travel month."""
    return momentum.booking_momentum(
        read_input(spark, data_dir, "channel_history"), MANUAL_RUN
    )


BOOKING_MOMENTUM_SQL = sql.mom_fact("channel_history", "'manual-run'")


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to silver, build the gold fact table from it, and return the stored table."""
    return gold.build_gold(spark, create_lake_with_history(spark, data_dir))


STORED_FACT_SQL = sql.mom_fact(
    "channel_history",
    "(SELECT max(ingestion_date)::VARCHAR FROM channel_history)",
    stored=True,
)


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the history, apply the channel feed, and return the refreshed table."""
    lake = create_lake_with_history(spark, data_dir)
    gold.build_gold(spark, lake)
    gold.apply_deliveries(read_input(spark, data_dir, "channel_feed"), lake)
    return gold.read_fact(spark, lake)


# Exclude ``data_version`` because it depends on which run last wrote each row.
REFRESHED_FACT_SQL = sql.mom_fact(f"({HISTORY_WITH_FEED_DATES_SQL})", None, stored=True)


def preview_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows that loading the channel feed would add or remove, without loading it."""
    incoming_df = SALES_CHANNELS.clean(read_input(spark, data_dir, "channel_feed"))
    return momentum.compute_fact_diff(
        read_input(spark, data_dir, "channel_history"), incoming_df
    )


FACT_CHANGES_SQL = f"""
SELECT * EXCLUDE (data_version), count(*) FILTER (data_version = 'old') AS rows_before,
       count(*) FILTER (data_version = 'new') AS rows_after
FROM ({sql.mom_fact('channel_history', "'old'")}
      UNION ALL {sql.mom_fact(f'({HISTORY_WITH_FEED_DATES_SQL})', "'new'")})
GROUP BY ALL HAVING rows_before <> rows_after
"""


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back loaded deliveries in which over 20% of rows fail validation, and return the fact table."""
    lake = create_lake_with_history(spark, data_dir)
    gold.build_gold(spark, lake)
    verdicts_df = evaluate_quality_gate(
        read_input(spark, data_dir, "channel_history"),
        violates_any_rule(),
        [INGESTION_DATE],
    )
    rejected_dates = [
        row[INGESTION_DATE] for row in verdicts_df.collect() if row.verdict == "reject"
    ]
    gold.withdraw_deliveries(spark, lake, rejected_dates, run_id="withdrawal")
    return gold.read_fact(spark, lake)


_VALID_DELIVERIES_SQL = f"""(
    FROM channel_history WHERE ingestion_date IN (
        SELECT ingestion_date FROM {sql.RULE_FLAGS} GROUP BY ingestion_date
        HAVING count(*) >= 5 * count(*) FILTER (keys_filled OR text_length OR months_valid
            OR travel_not_before_booking OR measures_filled OR passengers_not_negative)))"""
# Exclude ``data_version`` because it depends on which run last wrote each row.
VALID_DELIVERIES_FACT_SQL = sql.mom_fact(_VALID_DELIVERIES_SQL, None, stored=True)


def momentum_latest_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum from the latest delivery per business key, so restatements do not count as changes."""
    return momentum.latest_momentum(
        read_input(spark, data_dir, "channel_history"), MANUAL_RUN
    )


_LATEST_ROWS_SQL = f"""(
    FROM channel_history QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY {sql.BUSINESS_KEY}))"""
LATEST_MOMENTUM_SQL = sql.mom_fact(_LATEST_ROWS_SQL, "'manual-run'")


def momentum_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest revenue per business key with the immediately preceding calendar month."""
    return momentum.compute_calendar_momentum(
        read_input(spark, data_dir, "channel_history")
    )


CALENDAR_MOMENTUM_SQL = f"""
WITH figures AS (
    SELECT {sql.BUSINESS_KEY}, sum(erloeswert_tsd_eur)::DECIMAL(28,3) AS revenue,
           [{sql.CHANNEL_SERIES_KEY}] AS series, {sql.month_start('buchungsmonat')} AS month
    FROM {_LATEST_ROWS_SQL} WHERE {sql.is_valid_month('buchungsmonat')} GROUP BY ALL
)
SELECT a.* EXCLUDE (series, month), b.revenue AS previous_revenue,
       (a.revenue - b.revenue)::DECIMAL(28,3) AS mom_abs,
       {sql.safe_divide('a.revenue - b.revenue', 'b.revenue')} AS mom_pct,
       b.revenue IS NULL AS mom_prev_missing
FROM figures a LEFT JOIN figures b
  ON a.series IS NOT DISTINCT FROM b.series AND a.month = b.month + INTERVAL 1 MONTH
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing booking months in each series, where a change spans more than one month."""
    return momentum.find_series_gaps(read_input(spark, data_dir, "channel_history"))


SERIES_GAPS_SQL = f"""
SELECT {sql.CHANNEL_SERIES_KEY}, strftime(earlier + INTERVAL 1 MONTH, '%Y%m') AS first_missing,
       strftime(later - INTERVAL 1 MONTH, '%Y%m') AS last_missing,
       (datediff('month', earlier, later) - 1)::INT AS missing_months
FROM (SELECT *, {sql.month_start('buchungsmonat')} AS later,
             lag(later) OVER (PARTITION BY {sql.CHANNEL_SERIES_KEY} ORDER BY buchungsmonat) AS earlier
      FROM channel_history WHERE {sql.is_valid_month('buchungsmonat')})
WHERE missing_months > 0
"""


def operator_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue change between booking months per tour-operator brand and travel month."""
    return tour_operators.operator_momentum(
        read_input(spark, data_dir, "operator_feed")
    )


OPERATOR_MOMENTUM_SQL = f"""
SELECT * EXCLUDE (previous_value)
FROM {sql.with_revenue_changes(sql.operator_silver(), 'rv_konzern, rv_marke, reisemonat')}
"""
