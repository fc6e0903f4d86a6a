"""Reports on the bronze route feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    last_day,
    lit,
    make_date,
    percentile_approx,
    row_number,
    trim,
    when,
)

from tourlake.functions.months import (
    is_month,
    month_of_year,
    to_month_index,
    format_month_index,
    year_of,
)
from tourlake.functions.numbers import (
    null_to_zero,
    safe_divide,
    parse_passengers,
    parse_revenue,
    sum_revenue,
)
from tourlake.functions.text import trim_to_null
from tourlake.names import (
    BOOKING_MONTH,
    DESTINATION,
    INGESTION_DATE,
    ORIGIN,
    RAW_BOOKING_MONTH,
    RAW_TRAVEL_MONTH,
    REVENUE_TOTAL_TYPE,
    ROUTE_OPERATOR,
)
from tourlake.operators.columns import conform_columns
from tourlake.operators.joins import enrich, join_lookup
from tourlake.operators.windows import as_of_join

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def parse_route_measures(bronze_df: DataFrame) -> DataFrame:
    """Trim the route columns and parse ``passengers`` and ``revenue`` as decimals for exact sums."""
    return bronze_df.select(
        trim(ROUTE_OPERATOR).alias(ROUTE_OPERATOR),
        *(trim_to_null(name).alias(name) for name in (ORIGIN, DESTINATION)),
        *(trim(name).alias(name) for name in (RAW_BOOKING_MONTH, RAW_TRAVEL_MONTH)),
        INGESTION_DATE,
        parse_passengers().alias("passengers"),
        parse_revenue().alias("revenue"),
    )


def with_regions(bronze_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Enrich each route row with its origin country and its destination name, country and region."""
    lookup_df = airports_df.withColumn("found", lit(True))
    origins_df = conform_columns(
        lookup_df, {ORIGIN: "flughafen", "origin_country": "land", "_origin": "found"}
    )
    destinations_df = conform_columns(
        lookup_df,
        {
            DESTINATION: "flughafen",
            "destination_name": "flughafenname",
            "destination_country": "land",
            "destination_region": "zielregion",
            "_destination": "found",
        },
    )
    enriched_df = enrich(
        enrich(parse_route_measures(bronze_df), origins_df, [ORIGIN]),
        destinations_df,
        [DESTINATION],
    )
    is_matched = col("_origin").isNotNull() & col("_destination").isNotNull()
    return enriched_df.withColumn("matched", is_matched).drop("_origin", "_destination")


def revenue_in_local_currency(
    bronze_df: DataFrame, airports_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Convert each known destination's monthly revenue using the latest exchange rate as of month end."""
    totals_df = (
        parse_route_measures(bronze_df)
        .filter(is_month(RAW_BOOKING_MONTH))
        .groupBy(DESTINATION, col(RAW_BOOKING_MONTH).alias(BOOKING_MONTH))
        .agg(sum_revenue("revenue").alias("revenue_eur"))
        .dropna()
    )
    currencies_df = airports_df.select(col("flughafen").alias(DESTINATION), "waehrung")
    month_end = last_day(
        make_date(year_of(BOOKING_MONTH), month_of_year(BOOKING_MONTH), lit(1))
    )
    quotes_df = rates_df.dropna().select(
        "waehrung", col("kursdatum").alias("day"), "kursdatum", "kurs"
    )
    monthly_df = join_lookup(totals_df, currencies_df, [DESTINATION]).withColumn(
        "day", month_end
    )
    # Each currency has at most one row per airport and month, so there are no hot keys.
    joined_df = as_of_join(monthly_df, quotes_df, ["waehrung"], "day", hot={})
    is_eur = col("waehrung") == "EUR"
    rate = when(is_eur, 1).otherwise(col("kurs")).cast(rates_df.schema["kurs"].dataType)
    return joined_df.select(
        DESTINATION,
        BOOKING_MONTH,
        "waehrung",
        "revenue_eur",
        when(~is_eur, col("kursdatum")).alias("kursdatum"),
        rate.alias("kurs"),
        (col("revenue_eur").cast("double") * rate).alias("revenue_local"),
    )


def _with_previous_month_revenue(bronze_df: DataFrame) -> DataFrame:
    """Return ``revenue`` and ``previous_revenue`` per route and ``month``, with null where missing.

    Each total is duplicated into the next month, so routes absent from that month are still compared.
    """
    totals_df = (
        parse_route_measures(bronze_df)
        .groupBy(ORIGIN, DESTINATION, RAW_BOOKING_MONTH)
        .agg(sum_revenue("revenue").alias("total"))
        .withColumn("month", to_month_index(RAW_BOOKING_MONTH))
        .dropna()
    )
    offset = col("later")
    return (
        totals_df.withColumn("later", explode(lit([0, 1])))
        .groupBy(ORIGIN, DESTINATION, (col("month") + offset).alias("month"))
        .agg(
            F.max(when(offset == 0, col("total"))).alias("revenue"),
            F.max(when(offset == 1, col("total"))).alias("previous_revenue"),
        )
    )


def top_movers(bronze_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the routes with the largest month-over-month revenue gains and losses.

    Spark limits each partition to ``top_n`` rows per month and direction before the ranking shuffle.
    """
    monthly_df = _with_previous_month_revenue(bronze_df)
    # Small enough to broadcast: one row per valid month, so at most 2,400 rows.
    comparable_months_df = (
        monthly_df.groupBy("month")
        .agg(F.max("revenue"), F.max("previous_revenue"))
        .dropna()
    )
    change = col("revenue_change")
    rank_window = Window.partitionBy("month", "direction").orderBy(
        F.abs(change).desc(), ORIGIN, DESTINATION
    )
    return (
        monthly_df.join(broadcast(comparable_months_df), "month", "left_semi")
        .withColumns(
            {name: null_to_zero(name) for name in ("revenue", "previous_revenue")}
        )
        .withColumn("revenue_change", col("revenue") - col("previous_revenue"))
        .filter(change != 0)
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            format_month_index("month").alias(BOOKING_MONTH),
            "direction",
            "place",
            ORIGIN,
            DESTINATION,
            "revenue",
            "previous_revenue",
            change.cast(REVENUE_TOTAL_TYPE),
        )
    )


def yield_quantiles(bronze_df: DataFrame) -> DataFrame:
    """Estimate revenue-per-passenger quantiles for each destination using mergeable sketches."""
    # As a filter, this predicate would be pushed below the projection, parsing both measures twice.
    has_positive_measures = (col("passengers") > 0) & (col("revenue") > 0)
    quantiles = percentile_approx("yield", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        parse_route_measures(bronze_df)
        .filter(col(DESTINATION).isNotNull())
        .select(
            DESTINATION,
            when(has_positive_measures, safe_divide("revenue", "passengers")).alias(
                "yield"
            ),
        )
        .groupBy(DESTINATION)
        .agg(
            count("yield").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))),
        )
        .filter(col("row_count") > 0)
    )
