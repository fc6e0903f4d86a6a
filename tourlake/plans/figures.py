"""Maintain the current figures table, which holds the latest record for each business key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tourlake.names import FIGURE_KEY, INGESTION_DATE
from tourlake.operators.figures import get_current_figures
from tourlake.operators.joins import null_safe_join
from tourlake.sources.versions import VersionedTable


def initialize_figures(table: VersionedTable, silver: DataFrame) -> None:
    """Initialize ``table``, keyed by ``FIGURE_KEY``, with the current figures from ``silver``."""
    table.publish(get_current_figures(silver).withColumn("outcome", lit("kept")))


def upsert_figures(table: VersionedTable, silver: DataFrame) -> None:
    """Insert new figures and update existing ones, unless the stored record is newer.

    ``outcome`` records the last operation applied to each row. Only inserted and updated rows are
    written, and they are committed atomically. Both sides of the join have one row per key.
    """
    candidates_df = table.divide(table.read(), silver).caught
    existing_df = candidates_df.select(
        *FIGURE_KEY, col(INGESTION_DATE).alias("_stored")
    )
    is_new = col("_stored").isNull()
    table.upsert(
        null_safe_join(get_current_figures(silver), existing_df, FIGURE_KEY, "left")
        .filter(is_new | (col(INGESTION_DATE) >= col("_stored")))
        .withColumn("outcome", when(is_new, "inserted").otherwise("updated"))
        .drop("_stored")
    )
