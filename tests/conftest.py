"""Shared fixtures for the Spark session, sample tables and a temporary data lake."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.builders import get_physical_plan
from tests.hostile_tables import TableGenerator, write_tables
from tourlake.operators.skew import HOT_GROUP_ROWS_CONF, SORT_TASK_ROWS_CONF
from tourlake.session import create_local_session, settings
from tourlake.sources.lake import Lake
from tourlake.sources.tables import MAX_OPEN_FILES_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_local_session(
        cores=4,
        overrides={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone far from UTC to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # Skip checksum files, since the tests write thousands of tiny files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), TableGenerator(seed=1).tables()
    )


@pytest.fixture
def lake(tmp_path) -> Lake:
    (tmp_path / "landing").mkdir()
    return Lake.under(str(tmp_path))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Lower the size thresholds so small tables exercise the code paths for large and skewed data."""
    overrides = {
        HOT_GROUP_ROWS_CONF: 20,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def task_rows(spark) -> Iterator[int]:
    """Set and yield a low row limit per sort task, leaving shuffle partition coalescing enabled."""
    with settings(
        spark,
        {
            SORT_TASK_ROWS_CONF: 500,
            HOT_GROUP_ROWS_CONF: 400,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        yield 500


@pytest.fixture
def written_plans(tmp_path, monkeypatch) -> list[str]:
    """Record the physical plan of each Parquet write that reads from the test's temporary directory."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        if any(str(tmp_path) in path for path in writer._df.inputFiles()):
            plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture
def reads(spark, monkeypatch) -> list[str]:
    """Record the input files of each collect, count and Parquet write as one space-separated string."""
    input_files = []
    dataframe_cls = type(spark.range(0))

    def make_spy(action):
        def spy(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            input_files.append(" ".join(df.inputFiles()))
            return action(target, *args, **kwargs)

        return spy

    for cls, method_name in (
        (dataframe_cls, "collect"),
        (dataframe_cls, "count"),
        (DataFrameWriter, "parquet"),
    ):
        monkeypatch.setattr(cls, method_name, make_spy(getattr(cls, method_name)))
    return input_files


@pytest.fixture
def open_files(monkeypatch) -> list[int]:
    """Record the per-task open file limit of each partitioned write. At 0, a task sorts all its rows."""
    limits = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        limits.append(int(writer._df.sparkSession.conf.get(MAX_OPEN_FILES_KEY)))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    return limits
