"""Recover quarantined records and replay them into bronze and silver."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat, get, lit

from tourlake.names import INGESTION_DATE, INPUT_FILE
from tourlake.operators.joins import join_lookup
from tourlake.operators.realign import RECORD_KEY, realign_records
from tourlake.plans.bronze import read_bronze, read_quarantines
from tourlake.plans.feeds import FEEDS, Feed
from tourlake.plans.silver import load_silver
from tourlake.session import map_concurrently
from tourlake.sources.lake import Lake, snapshot_folder
from tourlake.sources.scratch import materialize
from tourlake.sources.tables import read_schema

log = logging.getLogger(__name__)

# Appended to the source file name to distinguish replayed rows from originally ingested ones.
REPAIRED_SUFFIX = "#repaired"
_LINEAGE_COLUMNS = (INGESTION_DATE, INPUT_FILE)


def repair_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Replay records that can be confidently realigned, and return every record with its outcome.

    The quarantine is left unchanged as an audit trail. The replay is idempotent: a rerun appends
    only rows that are still missing from bronze.
    """
    bronze_df = read_bronze(spark, lake)
    quarantine_df = read_quarantines(spark, lake)
    is_replayed = col(INPUT_FILE).endswith(REPAIRED_SUFFIX)
    repairs_df = materialize(
        realign_records(quarantine_df, bronze_df.filter(~is_replayed))
    )
    outcomes_df = materialize(
        join_lookup(
            quarantine_df.select("dataset", INGESTION_DATE, *RECORD_KEY),
            repairs_df,
            RECORD_KEY,
        )
    )
    recovered_df = outcomes_df.filter(col("field_values").isNotNull()).select(
        "dataset",
        INGESTION_DATE,
        concat(INPUT_FILE, lit(REPAIRED_SUFFIX)).alias(INPUT_FILE),
        "field_values",
    )
    pending_df = _exclude_replayed_rows(
        recovered_df, bronze_df.filter(is_replayed).select(*recovered_df.columns)
    )
    pending_df = materialize(
        pending_df.hint("rebalance", INPUT_FILE).sortWithinPartitions(INPUT_FILE)
    )
    map_concurrently(
        spark,
        lambda delivery: _append_to_bronze(pending_df, lake, delivery),
        _collect_deliveries(pending_df),
    )

    repaired_deliveries = _collect_deliveries(recovered_df)

    def rebuild_silver(feed: Feed) -> None:
        load_silver(
            spark,
            lake,
            feed,
            [day for dataset, day, _ in repaired_deliveries if dataset == feed.dataset],
        )

    map_concurrently(spark, rebuild_silver, FEEDS.values())
    return outcomes_df


def _collect_deliveries(df: DataFrame) -> list[Row]:
    return df.select("dataset", INGESTION_DATE, INPUT_FILE).distinct().collect()


def _exclude_replayed_rows(
    recovered_df: DataFrame, replayed_df: DataFrame
) -> DataFrame:
    """Exclude rows that have already been replayed.

    ``exceptAll`` emits all duplicates of a row in one task, so it is applied only to files with replayed rows.
    """
    replay_started = col(INPUT_FILE).isin(
        [delivery[INPUT_FILE] for delivery in _collect_deliveries(replayed_df)]
    )
    return recovered_df.filter(~replay_started).unionByName(
        recovered_df.filter(replay_started).exceptAll(replayed_df)
    )


def _append_to_bronze(df: DataFrame, lake: Lake, delivery: Row) -> None:
    """Append one delivery's recovered rows to its bronze snapshot, using that snapshot's schema."""
    dataset, day, source_file = delivery
    path = snapshot_folder(lake.bronze, dataset, day)
    columns = [
        name
        for name in read_schema(df.sparkSession, path).names
        if name not in _LINEAGE_COLUMNS
    ]
    fields = [get("field_values", index) for index in range(len(columns))]
    delivery_df = (
        df.filter(col(INPUT_FILE) == source_file)
        .select(*fields, *_LINEAGE_COLUMNS)
        .toDF(*columns, *_LINEAGE_COLUMNS)
    )
    delivery_df.write.mode("append").parquet(path)
    log.info("replayed %s", source_file)
