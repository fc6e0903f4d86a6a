"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.util import find_spec
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tourlake.sources import files
from tourlake.sources.scratch import new_scratch_path, shared_folder

Batches = Iterator[pa.RecordBatch]

# Small enough that arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Approximate memory overhead of a Python tuple holding a few numbers.
_ROW_BYTES = 256
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def _ensure_package_shipped(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, unless it is already installed there."""
    package_dir = Path(__file__).parents[1]
    package_name = package_dir.name

    def can_import(rows: pa.Array) -> pa.Array:
        return pa.repeat(find_spec(package_name) is not None, len(rows))

    if spark.sparkContext not in _SHIPPED_CONTEXTS:
        if (
            not spark.range(1, numPartitions=1)
            .select(arrow_udf(can_import, "boolean")("id"))
            .first()[0]
        ):
            _ship_package(spark, package_dir)
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _ship_package(spark: SparkSession, package_dir: Path) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name, shared_folder(spark))}.zip"
    files.write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict | list]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It may yield either dicts of columns or lists of row tuples."""
    _ensure_package_shipped(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for result in func(batches):
            if result:
                columns = (
                    result
                    if isinstance(result, dict)
                    else dict(zip(arrow_schema.names, zip(*result)))
                )
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused across tasks and would otherwise retain peak memory that the JVM needs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.Array], object],
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives slices of whole, non-null texts and returns one value per text."""
    _ensure_package_shipped(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batch, data_type)(text_or_empty(text))


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes`` bytes. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        byte_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, byte_offset + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split each batch by the byte size of its ``text`` column, using ``iter_text_slices``."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def batch_rows_by_bytes(
    rows: Iterable[tuple], flush_bytes: int = 8 << 20
) -> Iterator[list[tuple]]:
    """Batch rows whose last field is bytes, flushing each batch once its estimated size reaches ``flush_bytes``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        if (batch_bytes := batch_bytes + len(row[-1]) + _ROW_BYTES) >= flush_bytes:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no key spans two batches. Group sizes must be bounded."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        if len(keys) and (last_group_start := int(np.searchsorted(keys, keys[-1]))):
            yield pending[:last_group_start]
            pending = pending[last_group_start:]
    if pending is not None and len(pending):
        yield pending
