"""Helpers for running streaming queries incrementally with the ``availableNow`` trigger."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tourlake.session import settings
from tourlake.sources import files

# By default, Spark's file source ignores files a week older than the newest. Late files must still be processed.
UNLIMITED_FILE_AGE = "36500d"

# Late data is never dropped, so state grows without bound. RocksDB keeps it on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_batch_bytes: int = 8 << 30
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, in micro-batches of bounded size."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(folder)


def get_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Return a started stream's query ID, which is stable across restarts and unique to its checkpoint."""
    metadata = files.get_entry(spark, f"{checkpoint}/metadata")
    return json.loads(files.read_start(spark, metadata.path, metadata.size))["id"]


def run_available_now(
    stream_df: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all data that is new since ``checkpoint``, then stop.

    An interrupted micro-batch is replayed on the next run, so ``handle_batch`` must be
    idempotent.
    """
    spark = stream_df.sparkSession
    default_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    with settings(spark, default_conf):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(handle_batch)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
