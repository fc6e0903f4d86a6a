"""Silver to gold: build and refresh the month-over-month fact table, partitioned by booking month."""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tourlake.functions.keys import fingerprint
from tourlake.functions.text import is_full_match
from tourlake.names import (
    BOOKING_MONTH,
    CHANNEL_SERIES_KEY,
    DATA_VERSION,
    FIGURE_KEY,
    INGESTION_DATE,
    INPUT_FILE,
    TRAVEL_MONTH,
)
from tourlake.operators.figures import list_ingestion_dates
from tourlake.operators.joins import (
    BloomSplit,
    build_bloom_filter,
    split_by_bloom_filter,
)
from tourlake.operators.momentum import FACT_COLUMNS, booking_momentum
from tourlake.operators.quality import compute_fact_metrics
from tourlake.plans.feeds import SALES_CHANNELS
from tourlake.plans.silver import clear_silver_partitions, read_silver, write_silver
from tourlake.sources import files
from tourlake.sources.lake import Lake, stored_days
from tourlake.sources.scratch import materialize, new_scratch_path, temporary_folder
from tourlake.sources.tables import (
    truncate_partitions,
    read_partitioned_table,
    rewrite_clustered,
    with_file_size,
    write_clustered,
)

log = logging.getLogger(__name__)

# Months are not validated and can be any string. Values that are unsafe as a partition directory
# name are stored in this column, and their rows go to a shared fallback partition.
_UNSAFE_MONTH_COLUMN = "buchungsmonat_text"
_FALLBACK_PARTITION = "other"
_SAFE_PARTITION_PATTERN = "[0-9A-Za-z.-]{1,32}"
_STORED_FACT_SCHEMA = (
    "vertriebskanal string, produkttyp string, fluggesellschaft string, buchungsmonat string, "
    "reisemonat string, personenzahl decimal(18,2), erloeswert_tsd_eur decimal(18,3), "
    "erloeswert_mom_abs decimal(18,3), erloeswert_mom_pct double, mom_prev_missing boolean, "
    f"input_file string, data_version string, {_UNSAFE_MONTH_COLUMN} string"
)
_MAX_LISTED_MONTHS = 1_000
_CODEC = "zstd"

Months = Collection[str | None]
# Maps each month partition to its ``_checksum``, or to None if the partition is empty.
_Checksums = Mapping[str | None, Row | None]


class _AffectedMonths(NamedTuple):
    """The travel months, booking month partitions and earliest booking month of the changed rows."""

    travel: Months | None = ()
    folders: Months = ()
    earliest: str | None = None


def fact_path(lake: Lake) -> str:
    """Return the path of the month-over-month fact table."""
    return f"{lake.gold}/fact_booking_momentum"


def _to_storage_layout(fact_df: DataFrame) -> DataFrame:
    month = col(BOOKING_MONTH)
    is_safe = is_full_match(month, _SAFE_PARTITION_PATTERN)
    is_unsafe = ~is_safe & (month != "")
    return fact_df.withColumns(
        {
            BOOKING_MONTH: when(is_safe, month).when(is_unsafe, _FALLBACK_PARTITION),
            _UNSAFE_MONTH_COLUMN: when(is_unsafe, month),
        }
    )


def _month_sort_key() -> Column:
    """Return a stored row's booking month as a string that sorts in series order."""
    return coalesce(_UNSAFE_MONTH_COLUMN, BOOKING_MONTH, lit(""))


def _read_stored_fact(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_partitioned_table(
        spark, fact_path(lake), StructType.fromDDL(_STORED_FACT_SCHEMA)
    )


def _write_stored_fact(df: DataFrame, lake: Lake) -> None:
    write_clustered(df, fact_path(lake), BOOKING_MONTH, _CODEC)


def _null_safe_isin(name: str, months: Months) -> Column:
    in_months = col(name).isNotNull() & col(name).isin(
        [month for month in months if month is not None]
    )
    return in_months | col(name).isNull() if None in months else in_months


def read_fact(
    spark: SparkSession, lake: Lake, months: Months | None = None
) -> DataFrame:
    """Read the fact table, optionally pruned to the booking month partitions in ``months``.

    An empty booking month is read as null, since both share one partition.
    """
    stored_df = _read_stored_fact(spark, lake)
    if months is not None:
        stored_df = stored_df.filter(
            _null_safe_isin(BOOKING_MONTH, {*months, _FALLBACK_PARTITION})
        )
    fact_df = stored_df.withColumn(
        BOOKING_MONTH, coalesce(_UNSAFE_MONTH_COLUMN, BOOKING_MONTH)
    ).select(*FACT_COLUMNS)
    return (
        fact_df
        if months is None
        else fact_df.filter(_null_safe_isin(BOOKING_MONTH, months))
    )


def _get_latest_ingestion_date(silver: DataFrame, lake: Lake) -> str:
    """Return the latest ingestion date that has rows. Withdrawn deliveries leave empty partitions."""
    days = reversed(
        stored_days(silver.sparkSession, lake.silver, SALES_CHANNELS.dataset)
    )
    return str(
        next(
            (
                day
                for day in days
                if not silver.filter(col(INGESTION_DATE) == day).isEmpty()
            ),
            "",
        )
    )


def build_gold(spark: SparkSession, lake: Lake, run_id: str | None = None) -> DataFrame:
    """Rebuild the fact table from all of silver and return the stored result.

    Only the booking month partitions present in silver are overwritten. ``run_id`` defaults
    to silver's latest ingestion date.
    """
    silver = read_silver(spark, lake, SALES_CHANNELS)
    fact_df = booking_momentum(
        silver, run_id or _get_latest_ingestion_date(silver, lake)
    )
    _write_stored_fact(_to_storage_layout(fact_df), lake)
    stored_df = read_fact(spark, lake)
    log.info(
        "gold %s: rows=%d",
        fact_path(lake),
        compute_fact_metrics(stored_df).first().row_count,
    )
    return stored_df


def drop_superseded_months(
    spark: SparkSession, lake: Lake, file_names: Collection[str]
) -> None:
    """Truncate month partitions that a rebuild left with stale rows from earlier versions of these files."""
    stored_df = _read_stored_fact(spark, lake)
    silver_months_df = (
        _to_storage_layout(read_silver(spark, lake, SALES_CHANNELS))
        .select(BOOKING_MONTH)
        .distinct()
    )
    file_months_df = (
        stored_df.filter(col(INPUT_FILE).isin(list(file_names)))
        .select(BOOKING_MONTH)
        .distinct()
    )
    superseded_months = {row[0] for row in file_months_df.collect()} - {
        row[0] for row in silver_months_df.collect()
    }
    truncate_partitions(
        spark, fact_path(lake), BOOKING_MONTH, superseded_months, stored_df.schema
    )


def _collect_travel_months(df: DataFrame) -> Months | None:
    """Collect the distinct travel months in ``df``, or return None (no filter) if there are too many."""
    # Sorting forces a full scan, which the limit could otherwise short-circuit.
    rows = (
        df.select(TRAVEL_MONTH)
        .distinct()
        .orderBy(TRAVEL_MONTH)
        .limit(_MAX_LISTED_MONTHS + 1)
        .collect()
    )
    return [row[0] for row in rows] if len(rows) <= _MAX_LISTED_MONTHS else None


def _collect_affected_months(moved: DataFrame) -> _AffectedMonths:
    """Collect the travel months of the changed rows, observing their booking months in the same scan."""
    observation = Observation()
    partitions = collect_set(coalesce(BOOKING_MONTH, lit(""))).alias("folders")
    months_df = _to_storage_layout(moved.select(BOOKING_MONTH, TRAVEL_MONTH))
    travel_months = _collect_travel_months(
        months_df.observe(
            observation, partitions, F.min(_month_sort_key()).alias("earliest")
        )
    )
    # Spark prunes empty stages from the plan, along with their observed metrics.
    if travel_months == []:
        return _AffectedMonths()
    return _AffectedMonths(
        travel_months,
        {month or None for month in observation.get["folders"]},
        observation.get["earliest"],
    )


def _make_affected_series_splitter(
    moved: DataFrame, travel_months: Months | None, temp_dir: str
) -> Callable[[DataFrame], BloomSplit]:
    """Return a function that splits a DataFrame into the affected series and all other rows.

    The Bloom filter allows false positives. The travel month predicate is pushed down to the scan.
    """
    bloom_filter = materialize(build_bloom_filter(moved, CHANNEL_SERIES_KEY), temp_dir)
    month_filter = (
        None if travel_months is None else _null_safe_isin(TRAVEL_MONTH, travel_months)
    )
    return lambda df: split_by_bloom_filter(
        df, bloom_filter, CHANNEL_SERIES_KEY, month_filter
    )


def _checksum() -> Column:
    """Return an aggregate of the row count and the sum of row hashes, ignoring the data version."""
    row_hash = fingerprint(
        *(
            name
            for name in (*FACT_COLUMNS, _UNSAFE_MONTH_COLUMN)
            if name != DATA_VERSION
        )
    )
    return struct(count("*"), F.sum(row_hash.cast("decimal(20,0)")))


def _find_candidate_partitions(
    moved: _AffectedMonths, recomputed_df: DataFrame
) -> _Checksums:
    """Find the partitions of the changed rows, plus those of their series from the earliest change onward.

    The same scan computes each partition's checksum in ``recomputed_df``.
    """
    stats_df = recomputed_df.groupBy(BOOKING_MONTH).agg(
        _checksum(), bool_or(_month_sort_key() >= lit(moved.earliest))
    )
    return dict.fromkeys(moved.folders) | {
        month: checksum
        for month, checksum, is_later in stats_df.collect()
        if is_later or month in moved.folders
    }


def refresh_gold(
    spark: SparkSession,
    lake: Lake,
    run_id: str | None = None,
    moved: DataFrame | None = None,
) -> None:
    """Refresh the fact table to match a full rebuild, rewriting only the partitions that change.

    ``moved`` holds the business keys of rows added to or removed from silver. Their series are selected
    with a Bloom filter, without a shuffle, and recomputed; fact partitions before the earliest change
    are not read. False positives are harmless, as they get the same result as in a rebuild. Without
    ``moved``, all partitions are compared, which also recovers from an interrupted run.
    """
    silver = read_silver(spark, lake, SALES_CHANNELS)
    run_id = run_id or _get_latest_ingestion_date(silver, lake)
    if not files.exists(spark, fact_path(lake)):
        _write_stored_fact(_to_storage_layout(booking_momentum(silver, run_id)), lake)
        return
    stored_df = _read_stored_fact(spark, lake)
    with temporary_folder(spark, "refresh") as temp_dir:
        if moved is None:
            recomputed_df = materialize(
                _to_storage_layout(booking_momentum(silver, run_id)), temp_dir, _CODEC
            )
            retained_df, changed_months = with_file_size(stored_df).limit(
                0
            ), _find_changed_partitions(
                stored_df, _collect_partition_checksums(recomputed_df)
            )
        else:
            affected_months = _collect_affected_months(moved)
            split_affected = _make_affected_series_splitter(
                moved, affected_months.travel, temp_dir
            )
            affected_df = materialize(split_affected(silver).caught, temp_dir, _CODEC)
            recomputed_df = materialize(
                _to_storage_layout(booking_momentum(affected_df, run_id)),
                temp_dir,
                _CODEC,
            )
            candidate_checksums = _find_candidate_partitions(
                affected_months, recomputed_df
            )
            stale_df, retained_df = split_affected(
                with_file_size(stored_df).filter(
                    _null_safe_isin(BOOKING_MONTH, candidate_checksums)
                )
            )
            changed_months = _find_changed_partitions(stale_df, candidate_checksums)
        if not changed_months:
            return
        retained_df, recomputed_df = (
            df.filter(_null_safe_isin(BOOKING_MONTH, changed_months))
            for df in (retained_df, recomputed_df)
        )
        empty_months = {
            month for month, has_rows in changed_months.items() if not has_rows
        }
        if empty_months:
            retained_months_df = retained_df.filter(
                _null_safe_isin(BOOKING_MONTH, empty_months)
            ).select(BOOKING_MONTH)
            empty_months -= {row[0] for row in retained_months_df.distinct().collect()}
        rewrite_clustered(
            retained_df, recomputed_df, fact_path(lake), BOOKING_MONTH, _CODEC
        )
    truncate_partitions(
        spark, fact_path(lake), BOOKING_MONTH, empty_months, stored_df.schema
    )
    log.info(
        "gold refreshed: %d months changed, %d of them emptied",
        len(changed_months),
        len(empty_months),
    )


def _collect_partition_checksums(df: DataFrame) -> _Checksums:
    return dict(df.groupBy(BOOKING_MONTH).agg(_checksum()).collect())


def _find_changed_partitions(
    old_df: DataFrame, new_checksums: _Checksums
) -> dict[str | None, bool]:
    """Map each changed month partition to whether it has rows according to ``new_checksums``.

    Comparing checksums limits the shuffle to one row per task and month.
    """
    old_checksums = _collect_partition_checksums(old_df)
    changed_months = (
        month
        for month in {*old_checksums, *new_checksums}
        if old_checksums.get(month) != new_checksums.get(month)
    )
    return {month: new_checksums.get(month) is not None for month in changed_months}


@contextmanager
def changing_silver(
    moving: DataFrame, lake: Lake, run_id: str | None = None
) -> Iterator[None]:
    """Refresh the fact table after a block that adds the ``moving`` rows to silver or removes them.

    A marker file exists while the fact table is stale. If a crashed run left one behind, its changed
    keys are unknown, so the refresh falls back to comparing all partitions.
    """
    spark = moving.sparkSession
    marker_path = f"{lake.gold}/_refreshes/due"
    with temporary_folder(spark, "moved") as temp_dir:
        if files.exists(spark, marker_path):
            changed_keys_df = None
        else:
            changed_keys_df = materialize(moving.select(*FIGURE_KEY), temp_dir)
            files.write_file(spark, marker_path)
        yield
        refresh_gold(spark, lake, run_id, changed_keys_df)
    files.rename(
        spark, marker_path, new_scratch_path(spark, "done", f"{lake.gold}/_refreshes")
    )


def _read_silver_partitions(
    spark: SparkSession, lake: Lake, days: Collection[date]
) -> DataFrame:
    return read_silver(spark, lake, SALES_CHANNELS).filter(
        col(INGESTION_DATE).isin(list(days))
    )


def apply_deliveries(bronze: DataFrame, lake: Lake, run_id: str | None = None) -> None:
    """Overwrite the silver partitions for the dates in ``bronze`` and refresh the fact table.

    Rows removed by a redelivery affect their series just as new rows do.
    """
    incoming_df = SALES_CHANNELS.clean(bronze)
    days = list_ingestion_dates(incoming_df)
    replaced_df = _read_silver_partitions(bronze.sparkSession, lake, days)
    with changing_silver(incoming_df.unionByName(replaced_df), lake, run_id):
        write_silver(incoming_df, lake, SALES_CHANNELS, day_count=len(days))


def withdraw_deliveries(
    spark: SparkSession, lake: Lake, days: Collection[date], run_id: str | None = None
) -> None:
    """Remove incorrect sales-channel deliveries from silver and the fact table.

    Later rows are recomputed against their new predecessors. Bronze is kept to allow a reload.
    """
    with changing_silver(_read_silver_partitions(spark, lake, days), lake, run_id):
        clear_silver_partitions(spark, lake, SALES_CHANNELS, days)
