"""Statistical models fitted on Spark: forecasting, imputation, cancellation risk and seasonality clustering."""
