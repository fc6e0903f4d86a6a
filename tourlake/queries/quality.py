"""Data quality jobs: metrics, quality gates and cleansing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tourlake.names import (
    AGENCY,
    AIRLINE,
    BRAND,
    CHANNEL_LABELS,
    DESTINATION,
    FIGURE_KEY,
    GROUP,
    HEAD_OFFICE,
    INGESTION_DATE,
    ORIGIN,
    PASSENGERS,
    PRODUCT,
    RAW_BRAND,
    RAW_GROUP,
    REVENUE,
    ROUTE_OPERATOR,
)
from tourlake.operators import anomalies, cleaning, figures, labels, quality
from tourlake.operators.drift import compute_distribution_drift
from tourlake.operators.references import Reference, find_orphan_values
from tourlake.operators.rules import apply_rules, suggest_rules
from tourlake.plans.feeds import AIRPORT_ROUTES, SALES_CHANNELS
from tourlake.plans.gates import gated_load, release_held
from tourlake.plans.linking import link_routes, aggregate_linked_routes
from tourlake.plans.silver import read_silver
from tourlake.queries import sql
from tourlake.queries.staging import create_lake
from tourlake.reports.channels import (
    MAX_LABEL_LENGTH,
    lead_months,
    normal_yield_ranges,
    silver_rules,
)
from tourlake.session import create_local_dataframe
from tourlake.sources.inputs import read_input
from tourlake.sources.scratch import new_scratch_path
from tourlake.sources.tables import write_clustered, write_table


def route_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing airports and invalid numbers in each route delivery."""
    return AIRPORT_ROUTES.quality_metrics(read_input(spark, data_dir, "route_feed"))


ROUTE_DEFECT_COUNTS_SQL = f"""
SELECT ingestion_date, count(*) AS row_count, count(*) FILTER ({sql.MISSING_AIRPORT}) AS null_key_cols,
       count(*) FILTER (NOT {sql.is_valid_number('personenanzahl')}) AS bad_personen,
       count(*) FILTER (NOT {sql.is_valid_number('erloeswert_tsd_eur_raw')}) AS bad_revenue
FROM route_feed GROUP BY ingestion_date
"""


def compute_channel_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and rows with a null channel or airline in each sales-channel delivery."""
    return SALES_CHANNELS.quality_metrics(read_input(spark, data_dir, "channel_feed"))


CHANNEL_DEFECT_COUNTS_SQL = """
SELECT ingestion_date, count(*) AS row_count,
       count(*) FILTER (vertriebskanal IS NULL OR fluggesellschaft IS NULL) AS null_key_cols
FROM channel_feed GROUP BY ingestion_date
"""


def get_invalid_route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid raw route rows with their failure reasons, for the data provider to correct."""
    invalid_df = quality.find_defective_rows(
        read_input(spark, data_dir, "route_feed"), AIRPORT_ROUTES.defects()
    )
    return invalid_df.withColumnRenamed("null_key_cols", "missing_key")


DEFECTIVE_ROUTE_ROWS_SQL = f"""
SELECT *, {sql.MISSING_AIRPORT} AS missing_key, NOT {sql.is_valid_number('personenanzahl')} AS bad_personen,
       NOT {sql.is_valid_number('erloeswert_tsd_eur_raw')} AS bad_revenue
FROM route_feed WHERE {sql.BAD_ROUTE_ROW}
"""


def apply_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, quarantine or reject each route delivery based on its fraction of invalid rows."""
    routes_df = read_input(spark, data_dir, "route_feed")
    return gated_load(
        routes_df,
        create_lake(spark),
        AIRPORT_ROUTES,
        holding=new_scratch_path(spark, "holding"),
    )


GATE_VERDICTS_SQL = f"""
SELECT ingestion_date, count(*) AS row_count, count(*) FILTER ({sql.BAD_ROUTE_ROW}) AS bad_rows,
       bad_rows / row_count AS bad_share,
       CASE WHEN 5 * bad_rows > row_count THEN 'reject' WHEN 20 * bad_rows > row_count THEN 'hold'
            ELSE 'pass' END AS verdict,
       if(verdict = 'pass', row_count, 0) AS silver_rows, if(verdict = 'hold', row_count, 0) AS held_rows
FROM route_feed GROUP BY ingestion_date
"""


def release_held_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the route quality gate, load the valid rows of quarantined deliveries, and return the silver table."""
    lake = create_lake(spark)
    quarantine_path = new_scratch_path(spark, "holding")
    verdicts_df = gated_load(
        read_input(spark, data_dir, "route_feed"), lake, AIRPORT_ROUTES, quarantine_path
    )
    quarantined_dates = [
        row[INGESTION_DATE]
        for row in verdicts_df.filter(col("verdict") == "hold").collect()
    ]
    release_held(spark, lake, AIRPORT_ROUTES, quarantine_path, quarantined_dates)
    return read_silver(spark, lake, AIRPORT_ROUTES)


_ACCEPTED_ROUTES = f"""(
    FROM route_feed JOIN ({GATE_VERDICTS_SQL}) USING (ingestion_date)
    WHERE verdict = 'pass' OR verdict = 'hold' AND NOT {sql.BAD_ROUTE_ROW})"""
RELEASED_ROUTES_SQL = f"FROM {sql.route_silver(_ACCEPTED_ROUTES)}"


def fill_and_flag_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing labels and unparseable measures in the channel feed with defaults, and flag them."""
    defaults = {**dict.fromkeys(CHANNEL_LABELS, "UNKNOWN"), PASSENGERS: 0, REVENUE: 0}
    return cleaning.fill_and_flag(
        SALES_CHANNELS.clean(read_input(spark, data_dir, "channel_feed")), defaults
    )


FILLED_ROWS_SQL = f"""
SELECT * REPLACE (
           if(vertriebskanal_filled, 'UNKNOWN', vertriebskanal) AS vertriebskanal,
           if(produkttyp_filled, 'UNKNOWN', produkttyp) AS produkttyp,
           if(fluggesellschaft_filled, 'UNKNOWN', fluggesellschaft) AS fluggesellschaft,
           coalesce(personenzahl, 0) AS personenzahl, coalesce(erloeswert_tsd_eur, 0) AS erloeswert_tsd_eur),
       vertriebskanal_filled OR produkttyp_filled OR fluggesellschaft_filled OR personenzahl_filled
           OR erloeswert_tsd_eur_filled AS needs_review
FROM (SELECT *, {sql.is_blank('vertriebskanal')} AS vertriebskanal_filled,
             {sql.is_blank('produkttyp')} AS produkttyp_filled,
             {sql.is_blank('fluggesellschaft')} AS fluggesellschaft_filled,
             personenzahl IS NULL AS personenzahl_filled,
             erloeswert_tsd_eur IS NULL AS erloeswert_tsd_eur_filled
      FROM {sql.channel_silver()})
"""


def truncate_long_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate group and brand names to the maximum length, and flag the affected rows."""
    return (
        read_input(spark, data_dir, "operator_feed")
        .withColumnsRenamed({RAW_GROUP: GROUP, RAW_BRAND: BRAND})
        .transform(
            cleaning.limit_text_length,
            {GROUP: MAX_LABEL_LENGTH, BRAND: MAX_LABEL_LENGTH},
        )
        .withColumnsRenamed(
            {f"{GROUP}_length": "konzern_length", f"{BRAND}_length": "marke_length"}
        )
    )


TRUNCATED_NAMES_SQL = """
SELECT left(reiseveranstalter_konzern_ebene, 60) AS rv_konzern,
       left(reiseveranstalter_marken_ebene, 60) AS rv_marke,
       * EXCLUDE (reiseveranstalter_konzern_ebene, reiseveranstalter_marken_ebene),
       length(reiseveranstalter_konzern_ebene)::INT AS konzern_length,
       length(reiseveranstalter_marken_ebene)::INT AS marke_length,
       coalesce(konzern_length > 60 OR marke_length > 60, false) AS too_long
FROM operator_feed
"""


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the channel feed with standardized labels, and return the raw-to-standard mapping."""
    feed_df = read_input(spark, data_dir, "channel_feed")
    output_dir = new_scratch_path(spark, "standardized")
    mapping_df = write_table(
        labels.build_label_mapping(feed_df, CHANNEL_LABELS), f"{output_dir}/spellings"
    )
    standardized_df = labels.standardize_labels(feed_df, mapping_df, CHANNEL_LABELS)
    write_clustered(
        standardized_df, f"{output_dir}/{SALES_CHANNELS.dataset}", INGESTION_DATE
    )
    return mapping_df


LABEL_SPELLINGS_SQL = f"""
WITH spellings AS (
    SELECT column_name, raw_value, count(*) AS row_count
    FROM (UNPIVOT channel_feed ON vertriebskanal, produkttyp, fluggesellschaft
          INTO NAME column_name VALUE raw_value)
    GROUP BY ALL
), cleaned AS (SELECT *, {sql.clean_text('raw_value')} AS cleaned FROM spellings)
SELECT * EXCLUDE (total), first_value(cleaned) OVER (
           PARTITION BY column_name, lower(cleaned) ORDER BY total DESC, cleaned) AS standard
FROM (SELECT *, sum(row_count) OVER (PARTITION BY column_name, cleaned) AS total FROM cleaned)
"""


def link_route_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the route rows enriched with operator brand and group, and return totals by operator."""
    routes_df, operators_df = (
        read_input(spark, data_dir, name) for name in ("route_feed", "operator_feed")
    )
    return aggregate_linked_routes(
        link_routes(routes_df, operators_df, new_scratch_path(spark, "linked-routes"))
    )


LINKED_OPERATORS_SQL = f"""
WITH spellings AS (
    SELECT lower({sql.clean_text('name')}) AS brand, rv_konzern, sum(n) AS n
    FROM (SELECT reiseveranstalter_marken_ebene AS name,
                 nullif(trim(reiseveranstalter_konzern_ebene, ' '), '') AS rv_konzern, count(*) AS n
          FROM operator_feed GROUP BY ALL)
    GROUP BY ALL
), brands AS (
    SELECT brand, sum(n) AS total,
           first(rv_konzern ORDER BY rv_konzern IS NULL, n DESC, rv_konzern) AS rv_konzern
    FROM spellings GROUP BY brand
), operators AS (
    SELECT *, lower({sql.clean_text('operator')}) AS form
    FROM (SELECT reiseveranstalter_x_trad_ AS operator, count(*) AS row_count,
                 sum({sql.REVENUE})::DECIMAL(28,3) AS revenue
          FROM route_feed GROUP BY ALL)
)
SELECT operator, brand, rv_konzern, row_count, revenue
FROM operators LEFT JOIN brands ON starts_with(form || ' ', brand || ' ')
QUALIFY row_number() OVER (PARTITION BY operator ORDER BY total DESC, length(brand) DESC) = 1
"""


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referenced airports, operators, agencies and currencies missing from their master tables."""
    read_table = partial(read_input, spark, data_dir)
    routes_df = read_table("route_feed")
    operators_df = read_table("operator_feed")
    events_df = read_table("booking_events")
    agencies_df = read_table("agency_feed")
    airports_df = read_table("airports")
    rates_df = read_table("fx_rates")
    currencies_df = rates_df.select("waehrung").union(
        create_local_dataframe(spark, [("EUR",)], "waehrung string")
    )
    return find_orphan_values(
        [
            Reference(routes_df, ORIGIN, airports_df, "flughafen"),
            Reference(routes_df, DESTINATION, airports_df, "flughafen"),
            Reference(routes_df, ROUTE_OPERATOR, operators_df, RAW_BRAND),
            Reference(events_df, AGENCY, agencies_df, AGENCY),
            Reference(agencies_df, HEAD_OFFICE, agencies_df, AGENCY),
            Reference(airports_df, "waehrung", currencies_df, "waehrung"),
        ]
    )


def _unknown_values_sql(table: str, column: str, reference_query: str) -> str:
    return f"""
SELECT '{column}' AS column_name, trim({column}::VARCHAR, ' ') AS missing_value, count(*) AS orphan_rows,
       (SELECT count(*) FROM {table} WHERE trim({column}::VARCHAR, ' ') <> '') AS checked_rows
FROM {table} ANTI JOIN ({reference_query}) known(value) ON trim(value::VARCHAR, ' ') = trim({column}::VARCHAR, ' ')
WHERE missing_value <> '' GROUP BY missing_value
"""


UNKNOWN_VALUES_SQL = "UNION ALL".join(
    _unknown_values_sql(*reference)
    for reference in [
        ("route_feed", "abflughafen", "SELECT flughafen FROM airports"),
        ("route_feed", "zielflughafen", "SELECT flughafen FROM airports"),
        (
            "route_feed",
            "reiseveranstalter_x_trad_",
            "SELECT reiseveranstalter_marken_ebene FROM operator_feed",
        ),
        ("booking_events", "agenturnummer", "SELECT agenturnummer FROM agency_feed"),
        ("agency_feed", "zentrale", "SELECT agenturnummer FROM agency_feed"),
        ("airports", "waehrung", "SELECT waehrung FROM fx_rates UNION SELECT 'EUR'"),
    ]
)


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each silver quality rule in each stored delivery."""
    history_df = read_input(spark, data_dir, "channel_history")
    results_df = quality.check_rules(history_df, silver_rules(), [INGESTION_DATE])
    return results_df.select(
        INGESTION_DATE,
        "rule_name",
        "row_count",
        "failed_rows",
        "failed_share",
        "passed",
    )


RULE_FAILURES_SQL = f"""
SELECT ingestion_date, rule_name, count(*) AS row_count, count(*) FILTER (failed) AS failed_rows,
       failed_rows / row_count AS failed_share, failed_rows = 0 AS passed
FROM {sql.RULE_FLAGS} UNPIVOT INCLUDE NULLS (failed FOR rule_name IN (* EXCLUDE (ingestion_date)))
GROUP BY ingestion_date, rule_name
"""


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer quality rules from the sales-channel history, and validate each new delivery against them."""
    history_df = read_input(spark, data_dir, "channel_history")
    rules = suggest_rules(
        history_df, [*FIGURE_KEY, PASSENGERS, REVENUE], INGESTION_DATE
    )
    incoming_df = SALES_CHANNELS.clean(read_input(spark, data_dir, "channel_feed"))
    return apply_rules(incoming_df, rules, INGESTION_DATE)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's distribution drift from prior deliveries for product, airline and lead time."""
    features = {
        PRODUCT: col(PRODUCT),
        AIRLINE: col(AIRLINE),
        "lead_months": lead_months(),
    }
    return compute_distribution_drift(
        read_input(spark, data_dir, "channel_history"), features, INGESTION_DATE
    )


DELIVERY_DRIFT_SQL = f"""
WITH features AS (
    SELECT ingestion_date, produkttyp, fluggesellschaft,
           if({sql.is_valid_month('buchungsmonat')} AND {sql.is_valid_month('reisemonat')},
              datediff('month', {sql.month_start('buchungsmonat')}, {sql.month_start('reisemonat')})::VARCHAR,
              NULL) AS lead_months
    FROM channel_history
), counts AS (
    SELECT ingestion_date, feature, cell, count(*) AS n
    FROM features UNPIVOT INCLUDE NULLS (cell FOR feature IN (* EXCLUDE (ingestion_date))) GROUP BY ALL
), compared AS (
    SELECT *, sum(n) OVER (PARTITION BY feature, ingestion_date) AS total,
           sum(n) OVER (PARTITION BY feature ORDER BY ingestion_date) - total AS total_before,
           sum(n) OVER (PARTITION BY feature, cell ORDER BY ingestion_date) - n AS n_before
    FROM counts QUALIFY total_before > 0
)
SELECT ingestion_date, feature, total::BIGINT AS row_count,
       1 - sum(least(n / total, n_before / total_before)) OVER delivery AS distance,
       cell AS rising_value, n / total AS share, n_before / total_before AS usual_share
FROM compared WINDOW delivery AS (PARTITION BY feature, ingestion_date)
QUALIFY row_number() OVER (delivery ORDER BY n * total_before - n_before * total DESC, cell NULLS FIRST) = 1
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column of each route delivery."""
    routes_df = read_input(spark, data_dir, "route_feed")
    return quality.profile_columns(
        routes_df, AIRPORT_ROUTES.bronze_columns, [INGESTION_DATE]
    )


COLUMN_PROFILES_SQL = """
WITH cells AS (
    SELECT *, count(cell) OVER (PARTITION BY ingestion_date, column_name, cell) AS times
    FROM route_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (input_file, ingestion_date)))
)
SELECT ingestion_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_rows,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_rows, count(DISTINCT cell) AS distinct_values,
       min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
       first(cell ORDER BY times DESC, cell) AS top_value, max(times) AS top_rows
FROM cells GROUP BY ingestion_date, column_name
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the sales-channel history."""
    return figures.find_duplicate_keys(read_input(spark, data_dir, "channel_history"))


DUPLICATE_KEYS_SQL = f"""
SELECT {sql.BUSINESS_KEY}, count(*) AS row_count, count(DISTINCT ingestion_date) AS delivery_count,
       count(DISTINCT (personenzahl, erloeswert_tsd_eur)) AS distinct_figures,
       min(ingestion_date) AS first_date, max(ingestion_date) AS last_date
FROM channel_history GROUP BY ALL HAVING count(*) > 1
"""


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose absolute revenue z-score exceeds 3 within their channel, product and airline."""
    return anomalies.flag_anomalies(
        read_input(spark, data_dir, "channel_history"), CHANNEL_LABELS, REVENUE
    )


ANOMALOUS_ROWS_SQL = """
SELECT *, (erloeswert_tsd_eur - avg(erloeswert_tsd_eur) OVER same)
          / nullif(stddev_samp(erloeswert_tsd_eur) OVER same, 0) AS z_score
FROM channel_history WHERE erloeswert_tsd_eur IS NOT NULL
WINDOW same AS (PARTITION BY vertriebskanal, produkttyp, fluggesellschaft)
QUALIFY abs(z_score) > 3
"""


def clip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal revenue-per-passenger range by product and airline using iterative sigma clipping."""
    return normal_yield_ranges(read_input(spark, data_dir, "channel_history"))


NORMAL_YIELDS_SQL = """
WITH RECURSIVE kept AS (
    SELECT 0 AS pass, produkttyp, fluggesellschaft, erloeswert_tsd_eur::DOUBLE / personenzahl::DOUBLE AS y
    FROM channel_history WHERE personenzahl > 0 AND erloeswert_tsd_eur > 0
    UNION ALL
    SELECT pass + 1, produkttyp, fluggesellschaft, y FROM kept WHERE pass < 10
    WINDOW same AS (PARTITION BY produkttyp, fluggesellschaft)
    QUALIFY abs(y - avg(y) OVER same) <= 3 * coalesce(stddev_samp(y) OVER same, 0) + 1e-9
), passes AS (
    SELECT pass, produkttyp, fluggesellschaft, count(*) AS n, avg(y) AS mean, min(y) AS low, max(y) AS high
    FROM kept GROUP BY ALL
)
SELECT produkttyp, fluggesellschaft, (count(DISTINCT n) - 1)::INT AS rounds, min(n) AS kept_rows,
       max(n) - min(n) AS removed_rows, arg_max(mean, pass) AS mean_yield, max(low) AS min_yield,
       min(high) AS max_yield
FROM passes GROUP BY ALL
"""


def misplaced_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose revenue per passenger is off by a power of ten, along with the exponent."""
    history_df = read_input(spark, data_dir, "channel_history")
    return anomalies.find_misplaced_decimals(
        history_df, CHANNEL_LABELS, REVENUE, per=PASSENGERS
    )


MISPLACED_DECIMALS_SQL = """
WITH measured AS (
    SELECT *, round(20 * log10(erloeswert_tsd_eur::DOUBLE / personenzahl::DOUBLE)) AS step,
           quantile_cont(step, 0.5) OVER same AS usual
    FROM channel_history WHERE erloeswert_tsd_eur > 0 AND personenzahl > 0
    WINDOW same AS (PARTITION BY vertriebskanal, produkttyp, fluggesellschaft)
    QUALIFY count(*) OVER same >= 10
)
SELECT * EXCLUDE (step, usual), round((step - usual) / 20)::INT AS places, pow(10, usual / 20) AS usual_ratio
FROM measured WHERE places <> 0 AND abs(step - usual - 20 * places) <= 3
"""
