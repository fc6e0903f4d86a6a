"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tourlake.session import settings
from tourlake.sources import files

_SCOPE_KEY = "spark.tourlake.scratchScope"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tourlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, defaulting to the active ``scratch_scope``, then the shared folder."""
    parent = parent or spark.conf.get(_SCOPE_KEY, None) or shared_folder(spark)
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique folder path and delete it recursively on exit."""
    folder = new_scratch_path(spark, label)
    file_system, hadoop_path = files.resolve_path(spark, folder)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables that the session created inside the block.

    DataFrames built inside the block may depend on these tables, so write them out before it exits.
    """
    with temporary_folder(spark, "run") as folder, settings(
        spark, {_SCOPE_KEY: folder}
    ):
        yield


def materialize(
    df: DataFrame, parent: str | None = None, compression: str | None = None
) -> DataFrame:
    """Truncate the lineage by writing ``df`` to shared storage and reading it back.

    The result survives executor loss, is computed only once, and has accurate size statistics
    that Spark can use to decide whether to broadcast it.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table", parent)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
