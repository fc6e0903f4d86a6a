"""Incremental ingestion of CSV deliveries from the landing zone."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr, substring_index

from tourlake.plans.admission import Gate
from tourlake.plans.bronze import ingest_deliveries
from tourlake.plans.feeds import with_feed_encodings
from tourlake.plans.runner import Run, run_deliveries
from tourlake.sources import files
from tourlake.sources.lake import Lake
from tourlake.sources.landing import (
    Delivery,
    Encodings,
    filter_loadable,
    open_deliveries,
)
from tourlake.streaming.runs import UNLIMITED_FILE_AGE, run_available_now

_FILES_PER_BATCH = 10_000


def ingest_new_deliveries(
    spark: SparkSession, lake: Lake, checkpoint: str, encodings: Encodings = None
) -> list[str]:
    """Load the deliveries that have landed since the last run into bronze, and return their names."""
    loaded_names: list[str] = []

    def ingest(deliveries: Sequence[Delivery]) -> None:
        ingest_deliveries(spark, lake, deliveries)
        loaded_names.extend(delivery.name for delivery in deliveries)

    _stream_new_deliveries(spark, lake, checkpoint, encodings, ingest)
    return loaded_names


def process_new_deliveries(
    spark: SparkSession,
    lake: Lake,
    checkpoint: str,
    encodings: Encodings = None,
    gate: Gate | None = None,
) -> list[Run]:
    """Run the deliveries that have landed since the last run through all pipeline layers.

    A failed delivery is reported but not retried, so it cannot block later deliveries.
    """
    runs: list[Run] = []

    def process(deliveries: Sequence[Delivery]) -> None:
        runs.extend(run_deliveries(spark, lake, deliveries, gate=gate))

    _stream_new_deliveries(spark, lake, checkpoint, encodings, process)
    return runs


def _stream_new_deliveries(
    spark: SparkSession,
    lake: Lake,
    checkpoint: str,
    encodings: Encodings,
    load: Callable[[Sequence[Delivery]], None],
) -> None:
    """Call ``load`` on each micro-batch of deliveries not yet recorded in ``checkpoint``.

    The stream carries only file names, because each file has its own header. Loading overwrites a
    delivery's partitions, so replaying a batch after a crash creates no duplicates. Files must arrive
    atomically, via a rename. A corrected file that reuses a name is not detected and needs a batch run.
    """
    landing_path = files.get_entry(spark, lake.landing).path

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        paths = sorted(
            f"{landing_path}/{row.name}" for row in batch_df.distinct().collect()
        )
        load(
            filter_loadable(
                open_deliveries(spark, paths, with_feed_encodings(encodings))
            )
        )

    new_files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=_FILES_PER_BATCH,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        .load(files.escape_glob(landing_path))
    )
    relative_path = substr("path", lit(len(landing_path) + 2))
    delivery_names = new_files.select(
        substring_index(relative_path, "/", 1).alias("name")
    )
    run_available_now(delivery_names, checkpoint, load_batch)
