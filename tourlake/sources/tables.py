"""Read and write Parquet tables partitioned by one column. Each table supports one writer at a time."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tourlake.operators.columns import union_by_name
from tourlake.session import (
    default_setting,
    fits_one_task,
    map_concurrently,
    small_file_bytes,
)
from tourlake.sources import files
from tourlake.sources.scratch import new_scratch_path

FILE_SIZE = "_file_size"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark's readers skip names that start with an underscore.
_INCOMING_FOLDER = "_incoming"
_REPLACED_FOLDER = "_replaced"
_BATCHES_FOLDER = "_batches"
_READY_MARKER = "_ready"
_SCHEMA_FILE = "_schema.json"
MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_DEFAULT_MAX_OPEN_FILES = 64


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns)


def union_all(
    spark: SparkSession, frames: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union zero or more DataFrames by name. The result has at least the columns in ``schema``."""
    return union_by_name(
        [create_empty_dataframe(spark, StructType.fromDDL(schema)), *frames]
    )


def write_schema(df: DataFrame, folder: str) -> None:
    """Write the schema to a sidecar file in ``folder`` so that readers avoid a schema inference job."""
    files.write_file(
        df.sparkSession, f"{folder}/{_SCHEMA_FILE}", df.schema.json().encode()
    )


def read_schema(spark: SparkSession, folder: str) -> StructType:
    """Read the schema saved by ``write_schema``, or infer it from the Parquet files if there is none."""
    try:
        schema_file = files.get_entry(spark, f"{folder}/{_SCHEMA_FILE}")
    except FileNotFoundError:
        return spark.read.parquet(folder).schema
    return StructType.fromJson(
        json.loads(files.read_start(spark, schema_file.path, schema_file.size))
    )


def read_partitioned_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read all partitions of a table, or return an empty DataFrame if it does not exist yet.

    The explicit schema prevents partition type inference, so a month such as ``000000`` stays a string.
    """
    if not files.exists(spark, path):
        return create_empty_dataframe(spark, schema)
    df = spark.read.schema(schema).parquet(path)
    for folder in _find_partially_swapped_partitions(spark, path):
        staged_df = (
            spark.read.schema(schema)
            .option("basePath", f"{path}/{_INCOMING_FOLDER}")
            .parquet(folder.path)
        )
        df = df.unionByName(staged_df)
    return df.select(*schema.names)


def with_file_size(df: DataFrame) -> DataFrame:
    """Add a ``FILE_SIZE`` column with the size in bytes of each row's source file."""
    return df.withColumn(FILE_SIZE, col("_metadata.file_size"))


def list_partition_folders(
    spark: SparkSession, path: str, by: str
) -> dict[str | None, str]:
    """Map each partition value, as encoded in its folder name, to the folder's path."""
    entries = [
        *files.list_folder(spark, path),
        *_find_partially_swapped_partitions(spark, path),
    ]
    partitions = (entry for entry in entries if entry.name.startswith(f"{by}="))
    folders = {entry.name.partition("=")[2]: entry.path for entry in partitions}
    return {
        None if value == _NULL_PARTITION else value: folder
        for value, folder in folders.items()
    }


def _may_exceed_open_file_limit(df: DataFrame, by: str, folders: int | None) -> bool:
    """Return True if a task may be unable to keep one file open per output partition."""
    max_open_files = int(
        df.sparkSession.conf.get(MAX_OPEN_FILES_KEY, str(_DEFAULT_MAX_OPEN_FILES))
    )
    if folders is None:
        folders = len(df.select(by).distinct().take(max_open_files))
    return folders >= max_open_files


def arrange(
    df: DataFrame, by: str, cluster: bool = False, folders: int | None = None
) -> DataFrame:
    """Distribute rows across tasks for a partitioned write.

    A small input is repartitioned across all cores, since one task would otherwise write every partition
    sequentially. A large input is rebalanced only if ``cluster`` is set or there are very many partitions.
    Rebalancing groups each partition's rows into tasks of the advisory size, which limits the file count
    and splits skewed partitions. Pass the partition count as ``folders`` to skip the scan that computes it.
    """
    if fits_one_task(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, by)
    return (
        df.hint("rebalance", by)
        if cluster or _may_exceed_open_file_limit(df, by, folders)
        else df
    )


def _write_partitioned(
    df: DataFrame, path: str, by: str, mode: str, **options: str | int | None
) -> None:
    """Write with concurrent output writers so that tasks need not buffer and sort their rows by partition."""
    write_options = {
        name: value for name, value in options.items() if value is not None
    }
    with default_setting(df.sparkSession, MAX_OPEN_FILES_KEY, _DEFAULT_MAX_OPEN_FILES):
        df.write.mode(mode).options(**write_options).partitionBy(by).parquet(path)


def _overwrite_partitions(
    df: DataFrame, path: str, by: str, compression: str | None = None
) -> None:
    finish_swap(df.sparkSession, path)
    _write_partitioned(
        df,
        path,
        by,
        "overwrite",
        partitionOverwriteMode="dynamic",
        compression=compression,
    )


def replace_partitions(
    df: DataFrame, path: str, by: str, folders: int | None = None
) -> None:
    """Overwrite the partitions present in ``df``, leaving all others untouched.

    Intended for input that is already grouped by partition, such as deliveries. Large inputs are not
    shuffled unless there are very many partitions. See ``arrange`` for ``folders``.
    """
    _overwrite_partitions(arrange(df, by, folders=folders), path, by)


def write_clustered(
    df: DataFrame, path: str, by: str, compression: str | None = None
) -> None:
    """Like ``replace_partitions``, but cluster the rows first to avoid a small file per task and partition."""
    _overwrite_partitions(arrange(df, by, cluster=True), path, by, compression)


def rewrite_clustered(
    kept: DataFrame,
    added: DataFrame,
    path: str,
    by: str,
    compression: str | None = None,
) -> None:
    """Like ``write_clustered``, but retain the existing rows in ``kept``, which must include ``FILE_SIZE``.

    Rows from large files are already clustered and are copied without a shuffle. Rows from small files
    are compacted with the added rows, so repeated rewrites do not accumulate small files.
    """
    is_large_file = col(FILE_SIZE) > small_file_bytes(kept.sparkSession)
    large_file_df, small_file_df = (
        kept.filter(cond).drop(FILE_SIZE) for cond in (is_large_file, ~is_large_file)
    )
    clustered_df = arrange(small_file_df.unionByName(added), by, cluster=True)
    _overwrite_partitions(
        clustered_df.unionByName(large_file_df), path, by, compression
    )


def append_partitions(
    df: DataFrame, path: str, by: str, folders: int | None = None
) -> None:
    """Append rows to their partitions without modifying existing files. See ``arrange`` for ``folders``."""
    finish_swap(df.sparkSession, path)
    _write_partitioned(arrange(df, by, folders=folders), path, by, "append")


def append_idempotent(
    df: DataFrame, path: str, by: str, batch_id: str, *sort_by: str
) -> None:
    """Like ``append_partitions``, but append each ``batch_id`` exactly once across retries and failures.

    The batch is fully written to a staging folder, then its files are moved into their partitions. The
    ready marker is retained, so a retry adds nothing even after a compaction.
    """
    spark = df.sparkSession
    staging_path = f"{path}/{_BATCHES_FOLDER}/{batch_id}"
    finish_swap(spark, path)
    if not files.exists(spark, f"{staging_path}/{_READY_MARKER}"):
        sorted_df = arrange(df, by).sortWithinPartitions(by, *sort_by)
        writer = sorted_df.write.option("partitionOverwriteMode", "static")
        writer.mode("overwrite").partitionBy(by).parquet(staging_path)
        files.write_file(spark, f"{staging_path}/{_READY_MARKER}")

    def publish(folder: files.FileEntry) -> None:
        for file in files.list_folder(spark, folder.path):
            files.rename(spark, file.path, f"{path}/{folder.name}/{file.name}")

    map_concurrently(
        spark,
        publish,
        (entry for entry in files.list_folder(spark, staging_path) if entry.is_folder),
    )


def swap_partitions(df: DataFrame, path: str, by: str, rows_per_file: int) -> None:
    """Like ``replace_partitions``, but safe when the replaced partitions hold the only copy of the data.

    All new partitions are staged before any is swapped in, and the old ones are retained under
    ``_replaced``. A failure during staging leaves the table unchanged. After a later failure,
    ``read_partitioned_table`` still returns every row, and the next writer completes the swap.
    """
    spark = df.sparkSession
    staging_path = f"{path}/{_INCOMING_FOLDER}"
    finish_swap(spark, path)
    options = {"partitionOverwriteMode": "static", "maxRecordsPerFile": rows_per_file}
    _write_partitioned(df, staging_path, by, "overwrite", **options)
    files.write_file(spark, f"{staging_path}/{_READY_MARKER}")
    finish_swap(spark, path)


def _is_swap_in_progress(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{_INCOMING_FOLDER}/{_READY_MARKER}")


def _list_incoming_partitions(spark: SparkSession, path: str) -> list[files.FileEntry]:
    return [
        entry
        for entry in files.list_folder(spark, f"{path}/{_INCOMING_FOLDER}")
        if entry.is_folder
    ]


def _find_partially_swapped_partitions(
    spark: SparkSession, path: str
) -> list[files.FileEntry]:
    """Return any staged partition that has not been swapped in although its old folder was moved out."""
    if not _is_swap_in_progress(spark, path):
        return []
    return [
        staged
        for staged in _list_incoming_partitions(spark, path)
        if not files.exists(spark, f"{path}/{staged.name}")
    ]


def finish_swap(spark: SparkSession, path: str) -> None:
    """Move the partitions staged by ``swap_partitions`` into place. Only the table's writer may call this."""
    if not _is_swap_in_progress(spark, path):
        return
    backup_path = new_scratch_path(spark, "swap", f"{path}/{_REPLACED_FOLDER}")
    for staged in _list_incoming_partitions(spark, path):
        target_path = f"{path}/{staged.name}"
        if files.exists(spark, target_path):
            files.rename(spark, target_path, f"{backup_path}/{staged.name}")
        files.rename(spark, staged.path, target_path)
    files.rename(
        spark,
        f"{path}/{_INCOMING_FOLDER}/{_READY_MARKER}",
        f"{backup_path}/{_READY_MARKER}",
    )


def truncate_partitions(
    spark: SparkSession,
    path: str,
    by: str,
    values: Iterable[str | None],
    schema: StructType,
) -> None:
    """Remove all rows from the given partitions. A dynamic overwrite with an empty DataFrame would not."""
    targets = set(values)
    if not targets:
        return
    finish_swap(spark, path)
    empty_df = create_empty_dataframe(spark, schema).drop(by)
    folders = [
        folder
        for value, folder in list_partition_folders(spark, path, by).items()
        if value in targets
    ]
    map_concurrently(
        spark, lambda folder: empty_df.write.mode("overwrite").parquet(folder), folders
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
