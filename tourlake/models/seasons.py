"""Cluster destinations by the seasonal distribution of their passengers."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from tourlake.functions.months import is_month, month_of_year
from tourlake.functions.numbers import null_to_zero, safe_divide
from tourlake.names import DESTINATION, RAW_TRAVEL_MONTH
from tourlake.operators.joins import join_lookup
from tourlake.reports.routes import parse_route_measures
from tourlake.session import map_concurrently
from tourlake.sources.scratch import materialize

_MIN_KMEANS_RUNS = 3
_MAX_KMEANS_RUNS = 30


def build_season_profiles(bronze_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Return each known destination's ``month_shares``: its passenger share per calendar month, January first."""
    routes_df = parse_route_measures(bronze_df).filter(
        (col("passengers") > 0) & is_month(RAW_TRAVEL_MONTH)
    )
    matched_df = join_lookup(
        routes_df,
        airports_df.select(col("flughafen").alias(DESTINATION)),
        [DESTINATION],
    )
    passengers = col("passengers")
    shares = [
        safe_divide(
            null_to_zero(F.sum(when(col("month") == month, passengers))),
            F.sum(passengers),
        )
        for month in range(1, 13)
    ]
    return (
        matched_df.groupBy(DESTINATION, month_of_year(RAW_TRAVEL_MONTH).alias("month"))
        .agg(F.sum(passengers).alias("passengers"))
        .groupBy(DESTINATION)
        .agg(array(*shares).alias("month_shares"))
    )


def cluster_seasons(profiles_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign a ``season_type`` cluster by running k-means to convergence. Clusters are numbered by peak month."""
    features_df = materialize(profiles_df).withColumn(
        "features", array_to_vector("month_shares")
    )
    num_clusters = (
        features_df.select("month_shares").distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return features_df.select(*profiles_df.columns, lit(0).alias("season_type"))
    model = _fit_best_kmeans(features_df, num_clusters)
    clusters_by_peak = np.argsort(
        [center.argmax() for center in model.clusterCenters()], kind="stable"
    )
    season_type = lit(np.argsort(clusters_by_peak).tolist())[col("prediction")]
    return model.transform(features_df).select(
        *profiles_df.columns, season_type.alias("season_type")
    )


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the best of several k-means runs, since a run can end in a poor local optimum or an empty cluster."""

    def fit_with_seed(seed: int) -> tuple[float, KMeansModel]:
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=3, maxIter=500, tol=1e-9
        ).fit(features_df)
        sizes = model.summary.clusterSizes
        return (
            model.summary.trainingCost
            if len(sizes) == num_clusters and all(sizes)
            else np.inf
        ), model

    for start in range(0, _MAX_KMEANS_RUNS, _MIN_KMEANS_RUNS):
        results = map_concurrently(
            features_df.sparkSession,
            fit_with_seed,
            range(start, start + _MIN_KMEANS_RUNS),
        )
        cost, model = min(results, key=lambda result: result[0])
        if cost < np.inf:
            return model
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty clusters in {_MAX_KMEANS_RUNS} starts"
    )
