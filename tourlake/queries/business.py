"""Business reports on sales channels, tour operators, routes and cross-feed data quality."""

from pyspark.sql import DataFrame, SparkSession

from tourlake.names import (
    AIRLINE,
    BOOKING_MONTH,
    CHANNEL,
    PRODUCT,
    REVENUE,
    TRAVEL_MONTH,
)
from tourlake.queries import sql
from tourlake.queries.staging import read_bronze_feeds, create_lake
from tourlake.reports import channels, feeds, routes, tour_operators
from tourlake.sources.inputs import read_input
from tourlake.sources.tables import write_table

_ROUTES_SQL = f"""(
    SELECT {sql.trim_columns('reiseveranstalter_x_trad_')}, nullif(trim(abflughafen, ' '), '') AS abflughafen,
           nullif(trim(zielflughafen, ' '), '') AS zielflughafen,
           {sql.trim_columns('buchungsmonate', 'reisemonate')}, ingestion_date,
           {sql.PASSENGERS} AS passengers, {sql.REVENUE} AS revenue
    FROM route_feed)"""


def cancellation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross, cancelled and net revenue per sales channel and booking month."""
    history_df = read_input(spark, data_dir, "channel_history")
    return channels.cancellation_trend(history_df, [CHANNEL], BOOKING_MONTH, REVENUE)


CANCELLATION_TREND_SQL = f"""
SELECT vertriebskanal, buchungsmonat, sum(greatest(erloeswert_tsd_eur, 0))::DECIMAL(28,3) AS gross,
       sum(greatest(-erloeswert_tsd_eur, 0))::DECIMAL(28,3) AS cancelled,
       (gross - cancelled)::DECIMAL(28,3) AS net, count(*) FILTER (erloeswert_tsd_eur < 0) AS cancelled_rows,
       {sql.safe_divide('cancelled', 'gross')} AS cancel_rate
FROM channel_history WHERE {sql.is_valid_month('buchungsmonat')} GROUP BY vertriebskanal, buchungsmonat
"""


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue seasonality index per product, airline and calendar month of travel."""
    history_df = read_input(spark, data_dir, "channel_history")
    return channels.seasonality_index(
        history_df, [PRODUCT, AIRLINE], TRAVEL_MONTH, REVENUE
    )


SEASONALITY_SQL = f"""
SELECT DISTINCT produkttyp, fluggesellschaft, month_of_year, count(*) OVER months AS years,
       avg(total) OVER months AS month_mean, avg(total) OVER series AS series_mean,
       {sql.safe_divide('month_mean', 'series_mean')} AS season_index
FROM (SELECT produkttyp, fluggesellschaft, reisemonat[5:]::INT AS month_of_year,
             sum(erloeswert_tsd_eur) AS total
      FROM channel_history WHERE {sql.is_valid_month('reisemonat')} AND erloeswert_tsd_eur IS NOT NULL
      GROUP BY produkttyp, fluggesellschaft, reisemonat)
WINDOW series AS (PARTITION BY produkttyp, fluggesellschaft),
       months AS (PARTITION BY produkttyp, fluggesellschaft, month_of_year)
"""


def channel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cube of yearly totals and subtotals to a gold table and return it."""
    cube_df = channels.channel_cube(read_input(spark, data_dir, "channel_history"))
    return write_table(cube_df, f"{create_lake(spark).gold}/channel_cube")


CHANNEL_CUBE_SQL = f"""
SELECT buchungsmonat[:4]::INT AS booking_year,
       grouping(vertriebskanal, produkttyp, fluggesellschaft)::INT AS rollup_level,
       vertriebskanal, produkttyp, fluggesellschaft, count(*) AS row_count,
       sum(personenzahl)::DECIMAL(28,2) AS passengers, sum(erloeswert_tsd_eur)::DECIMAL(28,3) AS revenue,
       {sql.safe_divide('revenue', 'passengers')} AS revenue_per_passenger
FROM channel_history WHERE {sql.is_valid_month('buchungsmonat')}
GROUP BY booking_year, CUBE (vertriebskanal, produkttyp, fluggesellschaft)
"""


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cumulative booked revenue per airline and travel month with the previous year."""
    return channels.booking_pace(read_input(spark, data_dir, "channel_history"))


BOOKING_PACE_SQL = f"""
WITH totals AS (
    SELECT fluggesellschaft, reisemonat, buchungsmonat, sum(erloeswert_tsd_eur)::DECIMAL(28,3) AS revenue,
           {sql.month_start('reisemonat')} AS travel, {sql.month_start('buchungsmonat')} AS booking
    FROM channel_history
    WHERE {sql.is_valid_month('reisemonat')} AND {sql.is_valid_month('buchungsmonat')}
      AND erloeswert_tsd_eur IS NOT NULL
    GROUP BY ALL
)
SELECT fluggesellschaft, reisemonat, buchungsmonat, datediff('month', booking, travel)::INT AS lead_months,
       revenue, on_books, on_books_last_year, {sql.safe_divide('on_books', 'on_books_last_year')} AS pace
FROM (SELECT *,
             sum(revenue) OVER (PARTITION BY fluggesellschaft, travel ORDER BY booking)::DECIMAL(28,3)
                 AS on_books,
             (SELECT sum(revenue)::DECIMAL(28,3) FROM totals b
              WHERE b.fluggesellschaft IS NOT DISTINCT FROM a.fluggesellschaft
                AND b.travel = a.travel - INTERVAL 1 YEAR AND b.booking <= a.booking - INTERVAL 1 YEAR)
                 AS on_books_last_year
      FROM totals a)
"""


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly revenue change per channel and product into volume and price effects."""
    return channels.price_volume_bridge(read_input(spark, data_dir, "channel_history"))


PRICE_VOLUME_BRIDGE_SQL = f"""
WITH totals AS (
    SELECT vertriebskanal, produkttyp, buchungsmonat, sum(personenzahl)::DECIMAL(28,2) AS passengers,
           sum(erloeswert_tsd_eur)::DECIMAL(28,3) AS revenue
    FROM channel_history
    WHERE {sql.is_valid_month('buchungsmonat')} AND personenzahl > 0 AND erloeswert_tsd_eur IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, (a.revenue - b.revenue)::DECIMAL(28,3) AS revenue_change,
       {sql.safe_divide('(a.passengers - b.passengers) * b.revenue', 'b.passengers')} AS volume_effect,
       {sql.safe_divide('a.revenue * b.passengers - b.revenue * a.passengers', 'b.passengers')} AS price_effect
FROM totals a JOIN totals b
  ON a.vertriebskanal IS NOT DISTINCT FROM b.vertriebskanal AND a.produkttyp IS NOT DISTINCT FROM b.produkttyp
 AND {sql.month_start('a.buchungsmonat')} = {sql.month_start('b.buchungsmonat')} + INTERVAL 1 MONTH
"""


def channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share and ABC class per channel and booking year."""
    return channels.channel_concentration(
        read_input(spark, data_dir, "channel_history")
    )


CHANNEL_CLASSES_SQL = f"""
WITH channels AS (
    SELECT buchungsmonat[:4]::INT AS booking_year, vertriebskanal,
           sum(erloeswert_tsd_eur)::DECIMAL(28,3) AS revenue
    FROM channel_history WHERE {sql.is_valid_month('buchungsmonat')} GROUP BY ALL HAVING revenue > 0
)
SELECT booking_year, vertriebskanal, revenue, {sql.safe_divide('revenue', 'total')} AS share,
       {sql.safe_divide('so_far', 'total')} AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT *, sum(revenue) OVER (PARTITION BY booking_year) AS total,
             sum(revenue) OVER (PARTITION BY booking_year ORDER BY revenue DESC, vertriebskanal NULLS FIRST)
                 AS so_far
      FROM channels)
"""


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger-weighted booking lead times, in months, per product and travel month."""
    return channels.booking_lead_times(read_input(spark, data_dir, "channel_history"))


LEAD_TIMES_SQL = f"""
WITH booked AS (
    SELECT produkttyp, reisemonat, personenzahl::DECIMAL(28,2) AS people,
           datediff('month', {sql.month_start('buchungsmonat')}, {sql.month_start('reisemonat')})::INT AS ahead
    FROM channel_history
    WHERE {sql.is_valid_month('buchungsmonat')} AND {sql.is_valid_month('reisemonat')} AND people > 0 AND ahead >= 0
)
SELECT produkttyp, reisemonat, sum(people)::DECIMAL(28,2) AS passengers,
       {sql.safe_divide('sum(ahead * people)', 'sum(people)')} AS mean_lead,
       min(ahead) FILTER (so_far >= 0.5 * total) AS median_lead,
       min(ahead) FILTER (so_far >= 0.9 * total) AS p90_lead
FROM (SELECT *, sum(people) OVER (PARTITION BY produkttyp, reisemonat) AS total,
             sum(people) OVER (PARTITION BY produkttyp, reisemonat ORDER BY ahead) AS so_far
      FROM booked)
GROUP BY produkttyp, reisemonat
"""


def operator_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's revenue rank, group share and market share per travel month."""
    return tour_operators.market_shares(read_input(spark, data_dir, "operator_feed"))


MARKET_SHARES_SQL = f"""
SELECT *, {sql.safe_divide('revenue', 'sum(revenue) OVER (PARTITION BY reisemonat, rv_konzern)')} AS group_share,
       {sql.safe_divide('revenue', 'sum(revenue) OVER (PARTITION BY reisemonat)')} AS market_share,
       rank() OVER (PARTITION BY reisemonat ORDER BY revenue DESC) AS market_rank
FROM (SELECT {sql.trim_columns('reisemonat', 'rv_konzern', 'rv_marke')},
             sum(personenzahl)::DECIMAL(28,2) AS passengers, sum(erloeswert_tsd_eur)::DECIMAL(28,3) AS revenue
      FROM {sql.operator_silver()} WHERE erloeswert_tsd_eur IS NOT NULL GROUP BY ALL)
WHERE {sql.is_valid_month('reisemonat')}
"""


def enrich_route_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each route record with its origin and destination countries and destination region."""
    airports_df = read_input(spark, data_dir, "airports")
    return routes.with_regions(read_input(spark, data_dir, "route_feed"), airports_df)


ROUTE_REGIONS_SQL = f"""
SELECT r.*, o.land AS origin_country, d.flughafenname AS destination_name, d.land AS destination_country,
       d.zielregion AS destination_region, o.flughafen IS NOT NULL AND d.flughafen IS NOT NULL AS matched
FROM {_ROUTES_SQL} r
LEFT JOIN airports o ON o.flughafen = r.abflughafen LEFT JOIN airports d ON d.flughafen = r.zielflughafen
"""


def convert_revenue_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each destination's monthly revenue to its local currency."""
    input_dfs = (
        read_input(spark, data_dir, name)
        for name in ("route_feed", "airports", "fx_rates")
    )
    return routes.revenue_in_local_currency(*input_dfs)


LOCAL_REVENUE_SQL = f"""
WITH totals AS (
    SELECT zielflughafen, buchungsmonate AS buchungsmonat, waehrung,
           sum(revenue)::DECIMAL(28,3) AS revenue_eur
    FROM {_ROUTES_SQL} JOIN airports ON flughafen = zielflughafen
    WHERE {sql.is_valid_month('buchungsmonate')} AND revenue IS NOT NULL GROUP BY ALL
), priced AS (
    SELECT t.*, kursdatum, if(t.waehrung = 'EUR', 1, kurs)::DECIMAL(18,6) AS kurs
    FROM totals t ASOF LEFT JOIN (FROM fx_rates WHERE kurs IS NOT NULL AND waehrung <> 'EUR') f
      ON t.waehrung = f.waehrung AND last_day({sql.month_start('buchungsmonat')}) >= kursdatum
)
SELECT *, revenue_eur::DOUBLE * kurs AS revenue_local FROM priced
"""


def top_route_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by revenue gain and the top ten by revenue loss per booking month."""
    return routes.top_movers(read_input(spark, data_dir, "route_feed"))


TOP_MOVERS_SQL = f"""
WITH totals AS (
    SELECT abflughafen, zielflughafen, {sql.month_start('buchungsmonate')} AS month,
           sum(revenue)::DECIMAL(28,3) AS total
    FROM {_ROUTES_SQL}
    WHERE abflughafen IS NOT NULL AND zielflughafen IS NOT NULL AND revenue IS NOT NULL
      AND {sql.is_valid_month('buchungsmonate')}
    GROUP BY ALL
), shifted AS (
    SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM totals
), changes AS (
    SELECT month, abflughafen, zielflughafen, coalesce(a.total, 0) AS revenue,
           coalesce(b.total, 0) AS previous_revenue,
           (revenue - previous_revenue)::DECIMAL(28,3) AS revenue_change
    FROM totals a FULL JOIN shifted b USING (abflughafen, zielflughafen, month)
)
SELECT strftime(month, '%Y%m') AS buchungsmonat, if(revenue_change > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY month, revenue_change > 0
                          ORDER BY abs(revenue_change) DESC, abflughafen, zielflughafen)::INT AS place,
       * EXCLUDE (month)
FROM changes
WHERE revenue_change <> 0 AND month IN (SELECT month FROM totals) AND month IN (SELECT month FROM shifted)
QUALIFY place <= 10
"""


def approx_yield_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of yield (revenue per passenger) for each destination."""
    return routes.yield_quantiles(read_input(spark, data_dir, "route_feed"))


# Sorted yields per destination, used to check the rank error of the approximate quantiles.
SORTED_YIELDS_SQL = f"""
SELECT zielflughafen, list_sort(list(revenue::DOUBLE / passengers::DOUBLE)) AS yields
FROM {_ROUTES_SQL} WHERE zielflughafen IS NOT NULL AND passengers > 0 AND revenue > 0 GROUP BY zielflughafen
"""


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue across the three feeds by booking month and travel month."""
    feed_names = ("operator", "route", "channel")
    return feeds.reconcile_feeds(
        {name: read_input(spark, data_dir, f"{name}_feed") for name in feed_names}
    )


_ALL_FEEDS_SQL = """(
    SELECT 'Reiseveranstalter' AS dataset, * FROM operator_feed
    UNION ALL BY NAME SELECT 'Airports' AS dataset, * FROM route_feed
    UNION ALL BY NAME SELECT 'Vertriebskanal' AS dataset, * FROM channel_feed)"""
FEED_SPREADS_SQL = f"""
WITH figures AS (
    SELECT dataset, trim(buchungsmonate, ' ') AS buchungsmonat, trim(reisemonate, ' ') AS reisemonat,
           sum({sql.REVENUE})::DECIMAL(28,3) AS revenue
    FROM {_ALL_FEEDS_SQL} GROUP BY ALL
)
SELECT buchungsmonat, reisemonat, max(revenue) FILTER (dataset = 'Reiseveranstalter') AS operator_revenue,
       max(revenue) FILTER (dataset = 'Airports') AS route_revenue,
       max(revenue) FILTER (dataset = 'Vertriebskanal') AS channel_revenue, count(*)::INT AS feeds_present,
       if(count(*) > 1, max(revenue) - min(revenue), NULL)::DECIMAL(28,3) AS spread,
       {sql.safe_divide('spread', 'max(abs(revenue))')} AS relative_spread
FROM figures
WHERE revenue IS NOT NULL AND {sql.is_valid_month('buchungsmonat')} AND {sql.is_valid_month('reisemonat')}
GROUP BY buchungsmonat, reisemonat
"""


def delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing deliveries, volume anomalies and late-arriving records per feed and month."""
    return feeds.monitor_deliveries(read_bronze_feeds(spark, data_dir))


DELIVERY_MONITOR_SQL = f"""
WITH delivered AS (
    SELECT dataset, date_trunc('month', ingestion_date) AS month, trim(buchungsmonate, ' ') AS booked
    FROM {_ALL_FEEDS_SQL}
), calendar AS (
    SELECT dataset, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM delivered GROUP BY dataset
)
SELECT c.dataset, strftime(c.month, '%Y%m') AS delivery_month, count(d.month) AS row_count,
       row_count = 0 AS missing,
       count(*) FILTER ({sql.is_valid_month('booked')}
                        AND datediff('month', {sql.month_start('booked')}, c.month) >= 2) AS late_rows,
       row_count / nullif(avg(row_count) OVER (
           PARTITION BY c.dataset ORDER BY c.month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
       ), 0) AS volume_ratio
FROM calendar c LEFT JOIN delivered d ON c.dataset = d.dataset AND c.month = d.month
GROUP BY c.dataset, c.month
"""
