"""Tests for session configuration, concurrent jobs and scratch storage."""

from contextlib import ExitStack
from pathlib import Path

import pytest

from tourlake.session import (
    default_setting,
    map_concurrently,
    scan_task_bytes,
    settings,
)
from tourlake.sources.scratch import (
    materialize,
    scratch_scope,
    shared_folder,
    temporary_folder,
)


@pytest.mark.parametrize(
    ("text", "size"), [("512", 512), ("512b", 512), ("3k", 3 << 10), ("1GB", 1 << 30)]
)
def test_parses_byte_size_units_and_restores_settings(spark, text, size):
    original_size = scan_task_bytes(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": text}):
        assert scan_task_bytes(spark) == size
    assert scan_task_bytes(spark) == original_size


def test_default_setting_lasts_until_last_context_exits_and_respects_session_value(
    spark,
):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as stack:
        with default_setting(spark, key, 8):
            stack.enter_context(default_setting(spark, key, 8))
        assert spark.conf.get(key) == "8"
    assert spark.conf.get(key, None) is None

    with settings(spark, {key: 3}):
        with default_setting(spark, key, 8):
            assert spark.conf.get(key) == "3"
        assert spark.conf.get(key) == "3"


def test_map_concurrently_processes_remaining_items_after_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: results.append(60 // divisor), range(4))
    assert sorted(results) == [20, 30, 60]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with temporary_folder(spark, "work") as temp_dir:
        materialized_df = materialize(spark.range(3), temp_dir)
        assert materialized_df.count() == 3
        assert all(checkpoint_dir in path for path in materialized_df.inputFiles())
    assert Path(checkpoint_dir).exists() and not Path(temp_dir).exists()


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before and existing_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)
