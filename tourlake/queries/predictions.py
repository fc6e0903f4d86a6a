"""Jobs that fit a model and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tourlake.models import cancellations, forecast, imputation, projection, seasons
from tourlake.sources.inputs import read_input


def project_final_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the final passenger count per product and travel month from bookings to date."""
    return projection.project_passengers(read_input(spark, data_dir, "channel_history"))


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airline's revenue for the 2024 booking months, training on earlier months."""
    return forecast.forecast_revenue(
        read_input(spark, data_dir, "channel_history"), "202312"
    )


def predict_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cancellation probabilities for bookings from April 2025 onward, training on pre-2025 bookings."""
    events_df = read_input(spark, data_dir, "booking_events")
    return cancellations.predict_cancellations(
        events_df, date(2025, 1, 1), date(2025, 4, 1)
    )


def impute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing revenue and predict it for deliveries from July 2024 onward, training on earlier ones."""
    return imputation.impute_revenue(
        read_input(spark, data_dir, "channel_history"), date(2024, 7, 1)
    )


def cluster_destination_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster destinations into four groups by seasonal profile."""
    routes_df = read_input(spark, data_dir, "route_feed")
    airports_df = read_input(spark, data_dir, "airports")
    return seasons.cluster_seasons(
        seasons.build_season_profiles(routes_df, airports_df)
    )
