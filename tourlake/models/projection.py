"""Project each travel month's final passenger count from its bookings to date."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tourlake.functions.numbers import safe_divide, sum_passengers
from tourlake.names import BOOKING_MONTH, PASSENGERS, PRODUCT, TRAVEL_MONTH
from tourlake.reports.channels import lead_months


def project_passengers(silver_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Return ``booked`` passengers, ``completion`` and the ``projected`` total per product and travel month.

    Passengers booked at a given lead time are modelled as a travel-month level times a lead-time
    weight, and the two are fitted alternately. Spark pre-aggregates each product to at most one row
    per pair of valid months, so each pandas group is small regardless of the input size.
    """

    def fit_booking_curve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([TRAVEL_MONTH, "lead"])
        month_codes, months = pd.factorize(pdf[TRAVEL_MONTH])
        lead_codes, leads = pd.factorize(pdf["lead"])
        booked = pdf["booked"].to_numpy(float)
        month_totals = np.bincount(month_codes, booked)
        lead_totals = np.bincount(lead_codes, booked)
        weights = np.ones(len(leads))
        for _ in range(iterations):
            levels = month_totals / np.bincount(month_codes, weights[lead_codes])
            weights = lead_totals / np.bincount(lead_codes, levels[month_codes])
        return pd.DataFrame(
            {
                PRODUCT: pdf[PRODUCT].iloc[0],
                TRAVEL_MONTH: months,
                "booked": pdf["booked"].groupby(month_codes).sum(),
                "completion": np.minimum(
                    np.bincount(month_codes, weights[lead_codes]) / weights.sum(), 1.0
                ),
            }
        )

    output_schema = f"{PRODUCT} string, {TRAVEL_MONTH} string, booked decimal(28,2), completion double"
    return (
        silver_df.where(col(PASSENGERS) > 0)
        .groupBy(PRODUCT, TRAVEL_MONTH, BOOKING_MONTH)
        .agg(sum_passengers().alias("booked"))
        .select(PRODUCT, TRAVEL_MONTH, lead_months().alias("lead"), "booked")
        .where(col("lead") >= 0)
        .groupBy(PRODUCT)
        .applyInPandas(fit_booking_curve, output_schema)
        .withColumn("projected", safe_divide("booked", "completion"))
    )
