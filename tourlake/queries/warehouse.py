"""Warehouse jobs that maintain fact and dimension tables and their history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tourlake.names import (
    AGENCY,
    BOOKING_MONTH,
    CHANNEL_LABELS,
    ENTRY_ID,
    FIGURE_KEY,
    INGESTION_DATE,
)
from tourlake.operators import figures
from tourlake.operators.dimensions import MEMBER_KEY, join_dimensions
from tourlake.operators.joins import null_safe_join
from tourlake.plans.agencies import build_agency_periods, merge_agency_entries
from tourlake.plans.cardinality import estimate_cardinality, summarize_deliveries
from tourlake.plans.feeds import SALES_CHANNELS
from tourlake.plans.figures import upsert_figures, initialize_figures
from tourlake.plans.star import (
    CHANNEL_DIMENSIONS,
    MEMBER_NATURAL_KEY,
    upsert_dimension_members,
    publish_star_schema,
)
from tourlake.queries import sql
from tourlake.queries.staging import (
    split_into_two_batches,
    create_lake,
    create_versioned_table,
)
from tourlake.sources.inputs import read_input
from tourlake.sources.tables import write_table


def _delivery_totals_sql(silver_relation: str) -> str:
    return f"""(
        SELECT {sql.BUSINESS_KEY}, sum(personenzahl)::DECIMAL(28,2) AS personenzahl,
               sum(erloeswert_tsd_eur)::DECIMAL(28,3) AS erloeswert_tsd_eur, ingestion_date
        FROM {silver_relation} GROUP BY ALL)"""


def upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current figures from the history, upsert the channel feed, and return the table."""
    table = create_versioned_table(
        spark, "current_figures", FIGURE_KEY, scope=[BOOKING_MONTH]
    )
    initialize_figures(table, read_input(spark, data_dir, "channel_history"))
    upsert_figures(
        table, SALES_CHANNELS.clean(read_input(spark, data_dir, "channel_feed"))
    )
    return table.read()


MERGED_FACTS_SQL = f"""
SELECT * EXCLUDE (fed),
       CASE WHEN NOT fed THEN 'kept' WHEN bool_and(fed) OVER (PARTITION BY {sql.BUSINESS_KEY})
            THEN 'inserted' ELSE 'updated' END AS outcome
FROM (SELECT *, false AS fed FROM {_delivery_totals_sql('channel_history')}
      UNION ALL SELECT *, true FROM {_delivery_totals_sql(sql.channel_silver())})
QUALIFY row_number() OVER (PARTITION BY {sql.BUSINESS_KEY} ORDER BY ingestion_date DESC, fed DESC) = 1
"""


def figure_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each figure's versions with their validity periods (SCD Type 2) and return the table."""
    versions_df = figures.build_figure_versions(
        read_input(spark, data_dir, "channel_history")
    )
    return write_table(versions_df, f"{create_lake(spark).gold}/figure_history")


FACT_VERSIONS_SQL = f"""
SELECT {sql.BUSINESS_KEY}, row_number() OVER dates::INT AS version, personenzahl, erloeswert_tsd_eur,
       ingestion_date AS valid_from, lead(ingestion_date) OVER dates AS valid_to
FROM (FROM {_delivery_totals_sql('channel_history')}
      WINDOW earlier AS (PARTITION BY {sql.BUSINESS_KEY} ORDER BY ingestion_date)
      QUALIFY row_number() OVER earlier = 1 OR personenzahl IS DISTINCT FROM lag(personenzahl) OVER earlier
           OR erloeswert_tsd_eur IS DISTINCT FROM lag(erloeswert_tsd_eur) OVER earlier)
WINDOW dates AS (PARTITION BY {sql.BUSINESS_KEY} ORDER BY ingestion_date)
"""


def figures_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time revenue per booking month as of each ingestion date."""
    return figures.get_figures_as_of(read_input(spark, data_dir, "channel_history"))


FACTS_AS_OF_SQL = f"""
WITH known AS (
    SELECT as_of, buchungsmonat, arg_max(coalesce(erloeswert_tsd_eur, 0), ingestion_date) AS amount
    FROM {_delivery_totals_sql('channel_history')}
    JOIN (SELECT DISTINCT ingestion_date AS as_of FROM channel_history) ON ingestion_date <= as_of
    GROUP BY as_of, {sql.BUSINESS_KEY}
)
SELECT as_of, buchungsmonat, count(*) AS known_keys, sum(amount)::DECIMAL(28,3) AS revenue,
       (revenue - coalesce(lag(revenue) OVER (PARTITION BY buchungsmonat ORDER BY as_of), 0))::DECIMAL(28,3)
           AS revision
FROM known GROUP BY as_of, buchungsmonat
"""


def agency_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge agency master data into a dimension table in arrival order and return its SCD Type 2 history."""
    table = create_versioned_table(spark, "dim_agency", [AGENCY])
    for batch_df in split_into_two_batches(
        read_input(spark, data_dir, "agency_feed"), col(ENTRY_ID)
    ):
        merge_agency_entries(table, batch_df)
    return build_agency_periods(table)


AGENCY_PERIODS_SQL = """
WITH daily AS (
    SELECT agenturnummer, gueltig_ab AS valid_from, trim(agenturname, ' ') AS agenturname, zentrale,
           buchungsquelle
    FROM agency_feed WHERE agenturnummer IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY agenturnummer, gueltig_ab)
), starts AS (
    FROM daily WINDOW days AS (PARTITION BY agenturnummer ORDER BY valid_from)
    QUALIFY row_number() OVER days = 1 OR agenturname IS DISTINCT FROM lag(agenturname) OVER days
         OR zentrale IS DISTINCT FROM lag(zentrale) OVER days
         OR buchungsquelle IS DISTINCT FROM lag(buchungsquelle) OVER days
)
SELECT agenturnummer, valid_from,
       lead(valid_from) OVER (PARTITION BY agenturnummer ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, agenturname, zentrale, buchungsquelle
FROM starts
"""


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history as a star schema and return the fact table joined to its dimensions."""
    history_df = read_input(spark, data_dir, "channel_history")
    fact_df, dim_tables = publish_star_schema(
        history_df, f"{create_lake(spark).gold}/sales_channels"
    )
    foreign_keys = [key for roles in CHANNEL_DIMENSIONS.values() for key in roles]
    return join_dimensions(fact_df, dim_tables, CHANNEL_DIMENSIONS).select(
        *foreign_keys, *history_df.columns
    )


def _surrogate_key_sql(column: str) -> str:
    return f"sha256(coalesce('=' || {column}, 'null'))[:32]"


KEYED_HISTORY_SQL = f"""
SELECT {_surrogate_key_sql('vertriebskanal')} AS channel_key, {_surrogate_key_sql('produkttyp')} AS product_key,
       {_surrogate_key_sql('fluggesellschaft')} AS airline_key, {_surrogate_key_sql('buchungsmonat')} AS booking_month_key,
       {_surrogate_key_sql('reisemonat')} AS travel_month_key, *
FROM channel_history
"""


def star_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dimensions from the history, upsert the feed, and return surrogate keys before and after."""
    table = create_versioned_table(spark, "dimensions", MEMBER_NATURAL_KEY)
    upsert_dimension_members(
        table, read_input(spark, data_dir, "channel_history"), CHANNEL_LABELS
    )
    before_df = table.read().select(
        *MEMBER_NATURAL_KEY, col(MEMBER_KEY).alias("key_before")
    )
    upsert_dimension_members(
        table,
        SALES_CHANNELS.clean(read_input(spark, data_dir, "channel_feed")),
        CHANNEL_LABELS,
    )
    is_new = col("key_before").isNull().alias("is_new")
    return null_safe_join(table.read(), before_df, MEMBER_NATURAL_KEY, "left").select(
        *MEMBER_NATURAL_KEY, MEMBER_KEY, "key_before", "first_seen", "last_seen", is_new
    )


DIMENSION_MEMBERS_SQL = f"""
SELECT dimension, member, {_surrogate_key_sql('member')} AS member_key, if(bool_or(old), member_key, NULL) AS key_before,
       min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen, NOT bool_or(old) AS is_new
FROM (SELECT *, true AS old FROM channel_history UNION ALL SELECT *, false FROM {sql.channel_silver()})
     UNPIVOT INCLUDE NULLS (member FOR dimension IN (vertriebskanal, produkttyp, fluggesellschaft))
GROUP BY dimension, member
"""


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per delivery and estimate the per-date and cumulative distinct key counts."""
    table = create_versioned_table(spark, "key_sketches", [INGESTION_DATE])
    summarize_deliveries(table, read_input(spark, data_dir, "channel_history"))
    return estimate_cardinality(table)


# Exact counts, which the sketch estimates only approximate.
EXACT_CARDINALITY_SQL = f"""
SELECT ingestion_date, count(*) AS row_count, count(DISTINCT ({sql.BUSINESS_KEY})) AS delivery_keys,
       sum(count(*) FILTER (place = 1)) OVER (ORDER BY ingestion_date)::BIGINT AS total_keys
FROM (SELECT *, row_number() OVER (PARTITION BY {sql.BUSINESS_KEY} ORDER BY ingestion_date) AS place
      FROM channel_history)
GROUP BY ingestion_date
"""
