"""Compact the small files that incremental loads leave in a silver table."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, lit, pmod

from tourlake.names import INGESTION_DATE
from tourlake.operators.joins import join_lookup
from tourlake.plans.feeds import Feed
from tourlake.plans.silver import read_silver, silver_path
from tourlake.session import create_local_dataframe, shuffle_partitions
from tourlake.sources.lake import Lake
from tourlake.sources.scratch import materialize, temporary_folder
from tourlake.sources.tables import finish_swap, swap_partitions


def _add_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("file", col("_metadata.file_name"))


def _plan_compaction_bins(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Assign each data file to a bin (``pack``). Each date's window has only one row per file."""
    file_rows_df = (
        _add_file_name(df).groupBy(INGESTION_DATE, "file").agg(count("*").alias("rows"))
    )
    rows_before = F.sum("rows").over(
        Window.partitionBy(INGESTION_DATE).orderBy("file")
    ) - col("rows")
    return file_rows_df.select(
        INGESTION_DATE, "file", floor(rows_before / rows_per_file).alias("pack")
    )


def _repartition_by_bin(df: DataFrame) -> DataFrame:
    """Assign each date's bins to shuffle partitions round-robin to avoid hash collisions."""
    num_partitions = shuffle_partitions(df.sparkSession)
    partition_id = pmod(F.hash(INGESTION_DATE) + col("pack"), lit(num_partitions)).cast(
        "int"
    )
    return df.drop("file").repartitionById(num_partitions, partition_id).drop("pack")


def compact_silver(
    spark: SparkSession, lake: Lake, feed: Feed, rows_per_file: int = 5_000_000
) -> DataFrame:
    """Compact each date partition into files of about ``rows_per_file`` rows, capped at twice that.

    Partitions that would not benefit are skipped, and a skewed partition is written by one task per
    output file. An interruption never loses or duplicates rows. Returns ``files_before`` and
    ``files_after`` for every date, counting only non-empty files.
    """
    finish_swap(spark, silver_path(lake, feed))
    silver_df = read_silver(spark, lake, feed)
    with temporary_folder(spark, "compact") as temp_dir:
        bins_df = materialize(_plan_compaction_bins(silver_df, rows_per_file), temp_dir)
        date_stats = (
            bins_df.groupBy(INGESTION_DATE)
            .agg(count("*"), count_distinct("pack"))
            .collect()
        )
        if fragmented_days := [
            day for day, num_files, num_bins in date_stats if num_bins < num_files
        ]:
            fragmented_df = _add_file_name(silver_df).filter(
                col(INGESTION_DATE).isin(fragmented_days)
            )
            compacted_df = _repartition_by_bin(
                join_lookup(fragmented_df, bins_df, [INGESTION_DATE, "file"])
            )
            swap_partitions(
                compacted_df, silver_path(lake, feed), INGESTION_DATE, 2 * rows_per_file
            )

    # Rewritten partitions have no empty files, so a file listing gives the count without a scan.
    file_counts = Counter(
        path.split("/")[-2] for path in read_silver(spark, lake, feed).inputFiles()
    )
    files_after = {
        day: file_counts[f"{INGESTION_DATE}={day}"] for day in fragmented_days
    }
    counts = (
        (day, num_files, files_after.get(day, num_files))
        for day, num_files, _ in date_stats
        if day is not None
    )
    return create_local_dataframe(
        spark, counts, "ingestion_date date, files_before bigint, files_after bigint"
    )
