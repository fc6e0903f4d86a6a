"""Incremental updates to silver and the month-over-month fact table from a stream of bronze rows."""

from pyspark.sql import DataFrame

from tourlake.names import INGESTION_DATE, TRAVEL_MONTH
from tourlake.plans.feeds import SALES_CHANNELS
from tourlake.plans.gold import changing_silver
from tourlake.plans.silver import silver_path
from tourlake.sources.lake import Lake
from tourlake.sources.tables import append_idempotent
from tourlake.streaming.runs import run_available_now, get_stream_id


def maintain_momentum(bronze_df: DataFrame, lake: Lake, checkpoint: str) -> None:
    """Append each micro-batch of sales-channel rows to silver exactly once, then refresh the fact table.

    Silver keeps its usual layout, so batch loads and compactions can run while the stream is stopped. Files
    are sorted by travel month because later refreshes filter on it. Late rows are never dropped: each one
    updates its successor in the fact table, whichever month that falls in.
    """

    def append_batch(silver_df: DataFrame, batch_id: int) -> None:
        batch_key = f"{get_stream_id(silver_df.sparkSession, checkpoint)}-{batch_id}"
        with changing_silver(silver_df, lake, f"batch-{batch_id}"):
            append_idempotent(
                silver_df,
                silver_path(lake, SALES_CHANNELS),
                INGESTION_DATE,
                batch_key,
                TRAVEL_MONTH,
            )

    run_available_now(SALES_CHANNELS.clean(bronze_df), checkpoint, append_batch)
