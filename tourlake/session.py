"""SparkSession creation, configuration and concurrent job utilities."""

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 12
_DEFAULTS_LOCK = threading.Lock()


def create_local_session(
    cores: int | str = "*", overrides: Mapping[str, Any] | None = None
) -> SparkSession:
    """Create a local-mode session. On a cluster, ``spark-submit`` configures the session instead."""
    defaults = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": 8 if cores == "*" else cores,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": 2_000,
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tourlake")
    return builder.config(map={**defaults, **(overrides or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def default_setting(spark: SparkSession, key: str, value: Any) -> Iterator[None]:
    """Temporarily set a config value, unless the session already sets it explicitly.

    Contexts may overlap across threads, so they are reference counted and the last to exit unsets the key.
    """
    ref_count_key = f"spark.tourlake.usersOf.{key}"
    with _DEFAULTS_LOCK:
        ref_count = int(spark.conf.get(ref_count_key, "0"))
        if uses_default := ref_count > 0 or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            spark.conf.set(ref_count_key, ref_count + 1)
    try:
        yield
    finally:
        if uses_default:
            with _DEFAULTS_LOCK:
                if ref_count := int(spark.conf.get(ref_count_key)) - 1:
                    spark.conf.set(ref_count_key, ref_count)
                else:
                    spark.conf.unset(key)
                    spark.conf.unset(ref_count_key)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool and return the results in input order.

    All calls run to completion before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables through ``map_concurrently`` and return their results."""
    return map_concurrently(spark, lambda job: job(), jobs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any] | tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of run metadata without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size config such as ``10MB`` or ``4194304b`` into a number of bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def scan_task_bytes(spark: SparkSession) -> int:
    """Return the maximum partition size of a file scan, in bytes."""
    return _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")


def small_file_bytes(spark: SparkSession) -> int:
    """Return the small-file threshold, below which opening a file costs more than reading it."""
    return _get_conf_bytes(spark, "spark.sql.files.openCostInBytes")


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for stored tables."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_one_task(df: DataFrame) -> bool:
    """Return True if the estimated size of ``df`` is too small for Spark to split its scan."""
    return _estimated_bytes(df) <= small_file_bytes(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return True if the estimated size of ``df`` is within the broadcast join threshold."""
    return _estimated_bytes(df) <= _get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
