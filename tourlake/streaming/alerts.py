"""Data quality alerts for streaming route rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tourlake.functions.text import trim_to_null
from tourlake.names import INGESTION_DATE, ORIGIN
from tourlake.operators.quality import Thresholds, evaluate_quality_gate
from tourlake.plans.feeds import AIRPORT_ROUTES
from tourlake.sources.versions import VersionedTable
from tourlake.streaming.runs import run_available_now


def maintain_alerts(
    bronze_df: DataFrame,
    alerts_table: VersionedTable,
    checkpoint: str,
    thresholds: Thresholds = Thresholds(),
) -> None:
    """Publish an alert for each delivery and origin airport whose invalid row rate breaches ``thresholds``.

    The streaming state holds two counts per pair. Each micro-batch replaces ``alerts_table`` with all
    open alerts, so an alert is removed once later rows resolve it.
    """
    routes = bronze_df.withColumn(ORIGIN, trim_to_null(ORIGIN))
    gate_results = evaluate_quality_gate(
        routes, AIRPORT_ROUTES.is_defective(), [INGESTION_DATE, ORIGIN], thresholds
    )
    open_alerts = gate_results.filter(col("verdict") != "pass").withColumnRenamed(
        "verdict", "severity"
    )
    run_available_now(
        open_alerts,
        checkpoint,
        lambda batch_df, _: alerts_table.publish(batch_df),
        "complete",
    )
