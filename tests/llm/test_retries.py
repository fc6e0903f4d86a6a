"""Tests that jobs return the same rows when tasks fail after producing all their output and are retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext

import corpus_pipeline
from tests.compare import assert_rows_equal
from tourlake.llm import queries
from tourlake.session import create_local_session

JOBS = (corpus_pipeline.run, queries.deduplicated_passages, queries.stored_tokens)


def run_with_losses(data_dir: str, shared: str) -> list[tuple[list, int]]:
    """Return each job's rows and retry count under injected failures, in a session that allows two task attempts."""
    spark = create_local_session(
        "4,2", {"spark.checkpoint.dir": shared, "spark.sql.shuffle.partitions": 3}
    )
    spark.sparkContext.setLogLevel("OFF")
    retry_count = spark.sparkContext.accumulator(0)
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_failures(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this failure is made up for the test")
            retry_count.add(1)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    def run_job(job):
        retry_count.value = 0
        return job(spark, data_dir).collect(), retry_count.value

    dataframe_cls.mapInArrow = map_in_arrow_with_failures
    with spark:
        return list(map(run_job, JOBS))


def test_task_retries_do_not_drop_or_duplicate_rows(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(run_with_losses, data_dir, str(tmp_path))
        baseline = [job(spark, data_dir).collect() for job in JOBS]
        for (rows, retry_count), expected in zip(
            retry_future.result(), baseline, strict=True
        ):
            assert rows and retry_count
            assert_rows_equal(rows, expected)
