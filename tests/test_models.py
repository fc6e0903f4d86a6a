"""Tests for model accuracy on holdout data, agreement with brute-force references, and data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.builders import FEB, JAN, make_sales_row, make_silver_df
from tests.compare import assert_rows_equal, connect
from tourlake.functions.months import parse_month_index, utc_date
from tourlake.models.cancellations import predict_cancellations
from tourlake.models.forecast import forecast_revenue
from tourlake.models.imputation import impute_revenue
from tourlake.models.seasons import cluster_seasons
from tourlake.names import AIRLINE, BOOKING_MONTH, EVENT_TIME, INGESTION_DATE, REVENUE
from tourlake.operators.bookings import is_booked
from tourlake.queries import bookings, business, predictions
from tourlake.session import create_local_dataframe
from tourlake.sources.inputs import read_input


def relative_error(pdf, actual_col: str, prediction_col: str) -> float:
    """Return the ratio of the model's total absolute error to the baseline's."""
    actual = pdf[actual_col].astype(float)
    return (actual - pdf[prediction_col]).abs().sum() / (
        actual - pdf.baseline
    ).abs().sum()


def with_revenue_negated(history_df, condition):
    return history_df.withColumn(
        REVENUE, when(condition, -col(REVENUE)).otherwise(col(REVENUE))
    )


@pytest.mark.parametrize(("size", "bound"), [("sf0.01", 1.0), ("sf0.1", 0.65)])
def test_forecast_outperforms_mean_baseline(spark, samples, size, bound):
    forecast_pdf = predictions.forecast_revenue(spark, str(samples / size)).toPandas()
    assert set(forecast_pdf.groupby(AIRLINE).size()) == {12}
    assert np.isfinite(forecast_pdf.forecast).all()
    assert relative_error(forecast_pdf.dropna(), "actual", "forecast") < bound


@pytest.mark.parametrize("freak", [None, 1_000_000])
def test_forecast_extrapolates_trend_and_seasonality_despite_outlier(spark, freak):
    def compute_revenue(step):
        return (100 + 2 * step) * (3 if step % 12 == 6 else 1)

    monthly_rows = [
        make_sales_row(f"{2021 + step // 12}{step % 12 + 1:02d}", compute_revenue(step))
        for step in range(48)
    ]
    dirty_rows = [
        make_sales_row("offen", 9),
        make_sales_row(None, 9),
        make_sales_row("202301", freak),
    ]
    forecast_pdf = forecast_revenue(
        make_silver_df(spark, *monthly_rows, *dirty_rows), "202312"
    ).toPandas()
    assert list(forecast_pdf.forecast) == pytest.approx(
        list(forecast_pdf.actual.astype(float)), rel=0.01
    )
    assert len(forecast_pdf) == 12


def test_bookings_after_cutoff_do_not_leak_into_forecast(spark, samples):
    history_df = read_input(spark, str(samples / "sf0.001"), "channel_history")
    perturbed_df = with_revenue_negated(history_df, col(BOOKING_MONTH) > "202312")
    assert_rows_equal(
        *(
            forecast_revenue(df, "202312").drop("actual")
            for df in (perturbed_df, history_df)
        )
    )


def test_imputation_error_is_under_half_of_flat_price_baseline(spark, samples):
    estimates_pdf = predictions.impute_revenue(
        spark, str(samples / "sf0.01")
    ).toPandas()
    assert list(estimates_pdf.imputed) == list(estimates_pdf[REVENUE].isna())
    assert (
        relative_error(estimates_pdf[~estimates_pdf.imputed], REVENUE, "estimate") < 0.5
    )


def test_estimates_are_finite_and_independent_of_holdout_revenue(spark, hostile_dir):
    history_df = read_input(spark, hostile_dir, "channel_history")
    cutoff = date(2024, 7, 1)
    estimates = impute_revenue(history_df, cutoff).drop(REVENUE).collect()
    assert estimates and all(math.isfinite(row.estimate) for row in estimates)
    perturbed_df = with_revenue_negated(history_df, col(INGESTION_DATE) >= cutoff)
    assert_rows_equal(impute_revenue(perturbed_df, cutoff).drop(REVENUE), estimates)


def test_estimates_are_null_without_training_rows(spark):
    estimates_df = impute_revenue(
        make_silver_df(
            spark, make_sales_row("202401", None, JAN), make_sales_row("202402", 5, FEB)
        ),
        FEB,
    )
    assert_rows_equal(
        estimates_df.select("imputed", "baseline", "estimate"),
        [(True, None, None), (False, None, None)],
    )


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(spark, samples):
    data_dir = str(samples / "sf0.01")
    outcomes_pdf = (
        connect(data_dir)
        .sql(bookings.BOOKING_OUTCOMES_SQL)
        .filter("booked_on >= '2025-04-01'")
        .df()
    )
    scored_pdf = (
        predictions.predict_cancellations(spark, data_dir)
        .toPandas()
        .merge(outcomes_pdf, how="outer")
    )
    assert len(scored_pdf) == len(outcomes_pdf)
    assert list(scored_pdf.cancelled) == list(scored_pdf.days_to_cancel <= 90)

    matured_pdf = scored_pdf[scored_pdf.booked_on < "2025-10-01"]
    num_positive = matured_pdf.cancelled.sum()
    num_negative = (~matured_pdf.cancelled).sum()
    concordant_pairs = (
        matured_pdf.risk.rank()[matured_pdf.cancelled].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert concordant_pairs / (num_positive * num_negative) >= 0.70
    assert matured_pdf.risk.mean() == pytest.approx(
        matured_pdf.cancelled.mean(), abs=0.05
    )


def test_scoring_period_outcomes_do_not_leak_into_risk(spark, hostile_dir):
    events_df = read_input(spark, hostile_dir, "booking_events")
    cutoffs = (date(2025, 1, 1), date(2025, 4, 1))
    risks = predict_cancellations(events_df, *cutoffs).drop("cancelled").collect()
    assert risks and all(0 <= row.risk <= 1 for row in risks)
    censored_df = events_df.where(is_booked() | (utc_date(EVENT_TIME) < cutoffs[1]))
    assert_rows_equal(
        predict_cancellations(censored_df, *cutoffs).drop("cancelled"), risks
    )


def test_rejects_label_horizon_overlapping_scoring_period(spark, hostile_dir):
    with pytest.raises(ValueError, match="scored period"):
        predict_cancellations(
            read_input(spark, hostile_dir, "booking_events"), JAN, FEB
        )


def test_assigns_each_destination_to_nearest_centroid(spark, samples):
    clustered_pdf = predictions.cluster_destination_seasons(
        spark, str(samples / "sf0.01")
    ).toPandas()
    shares = np.stack(clustered_pdf.month_shares)
    labels = clustered_pdf.season_type.to_numpy()
    assert shares.sum(axis=1) == pytest.approx(1)
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.stack([shares[labels == label].mean(axis=0) for label in range(4)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-4).all()
    assert (
        assigned_distances.sum() <= 0.55 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "peaks", [[3, 3], [0] * 40 + [5, 6, 11]], ids=["one profile", "four profiles"]
)
def test_few_distinct_profiles_each_get_own_cluster(spark, peaks):
    rows = [(peak, [float(month == peak) for month in range(12)]) for peak in peaks]
    clustered_df = cluster_seasons(
        create_local_dataframe(spark, rows, "peak int, month_shares array<double>")
    )
    assert_rows_equal(
        clustered_df.drop("month_shares"),
        [(peak, sorted(set(peaks)).index(peak)) for peak in peaks],
    )


def reference_projection(cells: Counter) -> list[tuple]:
    """Compute (travel month, booked, completion, projected) rows from passengers per (travel month, lead time)."""

    def fit_factors(axis: int, fixed_factors: dict) -> dict:
        booked, expected = Counter(), Counter()
        for cell, passengers in cells.items():
            booked[cell[axis]] += float(passengers)
            expected[cell[axis]] += fixed_factors[cell[1 - axis]]
        return {key: booked[key] / expected[key] for key in booked}

    weights = {lead: 1.0 for _, lead in cells}
    for _ in range(20):
        levels = fit_factors(0, weights)
        weights = fit_factors(1, levels)
    result = []
    for month in levels:
        leads = [lead for cell_month, lead in cells if cell_month == month]
        booked = sum(cells[month, lead] for lead in leads)
        completion = sum(weights[lead] for lead in leads) / sum(weights.values())
        result.append((month, booked, completion, float(booked) / completion))
    return result


def test_projection_matches_brute_force(spark, hostile_dir):
    cells_by_product = defaultdict(Counter)
    for row in (
        read_input(spark, hostile_dir, "channel_history")
        .where("personenzahl > 0")
        .collect()
    ):
        try:
            lead = parse_month_index(row.reisemonat or "") - parse_month_index(
                row.buchungsmonat or ""
            )
        except ValueError:
            continue
        if lead >= 0:
            cells_by_product[row.produkttyp][row.reisemonat, lead] += row.personenzahl
    expected = [
        (product, *row)
        for product, cells in cells_by_product.items()
        for row in reference_projection(cells)
    ]
    assert_rows_equal(
        predictions.project_final_passengers(spark, hostile_dir), expected
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_yield_quantile_rank_error_is_within_one_percent(spark, samples, size):
    data_dir = str(samples / size)
    yields = dict(connect(data_dir).sql(business.SORTED_YIELDS_SQL).fetchall())
    rows = business.approx_yield_quantiles(spark, data_dir).collect()
    assert {row[0]: row.row_count for row in rows} == {
        code: len(values) for code, values in yields.items()
    }
    for code, count, *estimates in rows:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert pytest.approx(estimate) in yields[code][min_rank - 1 : max_rank]
