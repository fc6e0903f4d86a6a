"""Distributed byte-for-byte file copy, with one line-aligned byte range per task."""

from collections.abc import Iterator, Sequence
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tourlake.session import create_local_dataframe, scan_task_bytes
from tourlake.sources import files
from tourlake.sources.files import FileEntry
from tourlake.sources.scratch import new_scratch_path

_BUFFER_BYTES = 1 << 20
# A scan strips a BOM at the start of a file, so only the first part may start with these bytes.
_UTF_8_BOM = b"\xef\xbb\xbf"


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a percent-encoded URI that Arrow can resolve on an executor."""
    return quote(files.to_uri(spark, path), safe="%/:@")


def copy_parts(
    spark: SparkSession,
    parts: Sequence[FileEntry],
    target: str,
    line_feed: bytes = b"\n",
) -> None:
    """Atomically copy the file made up of ``parts`` to ``target``, which must not exist.

    A single-task copy produces a file. Otherwise the result is a folder of part files that concatenate,
    in name order, to the original bytes. The paths must be accessible to both Spark and Arrow.
    """
    split_size = -(-scan_task_bytes(spark) // len(line_feed)) * len(line_feed)
    staging_dir = new_scratch_path(spark, "_copy", target.rpartition("/")[0])
    files.make_folder(spark, staging_dir)
    staging_uri = to_arrow_uri(spark, staging_dir)

    def find_line_boundary(source: pa.NativeFile, offset: int) -> int:
        while 0 < offset < source.size():
            buffer = source.read_at(_BUFFER_BYTES + len(_UTF_8_BOM), offset)
            line_end = 0
            while (
                newline_index := buffer.find(line_feed, line_end, _BUFFER_BYTES)
            ) >= 0:
                line_end = newline_index + len(line_feed)
                if newline_index % len(line_feed) == 0 and not buffer.startswith(
                    _UTF_8_BOM, line_end
                ):
                    return offset + line_end
            offset += _BUFFER_BYTES
        return min(offset, source.size())

    def copy_range(number: int, uri: str, start: int) -> None:
        (source_fs, path), (target_fs, folder) = FileSystem.from_uri(
            uri
        ), FileSystem.from_uri(staging_uri)
        with source_fs.open_input_file(path) as source:
            range_start = find_line_boundary(source, start)
            range_end = find_line_boundary(source, start + split_size)
            with target_fs.open_output_stream(
                temp_path := f"{folder}/_{uuid4().hex}"
            ) as output:
                for offset in range(range_start, range_end, _BUFFER_BYTES):
                    output.write(
                        source.read_at(min(_BUFFER_BYTES, range_end - offset), offset)
                    )
        target_fs.move(temp_path, f"{folder}/part-{number:08d}")

    def copy_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                copy_range(**row)
            yield batch

    uris = {part: to_arrow_uri(spark, part.path) for part in parts}
    splits = [
        (uris[part], start)
        for part in parts
        for start in range(0, max(part.size, 1), split_size)
    ]
    numbered_splits = ((number, *split) for number, split in enumerate(splits))
    splits_df = create_local_dataframe(
        spark, numbered_splits, "number int, uri string, start long"
    )
    copied_df = splits_df.repartitionById(len(splits), "number").mapInArrow(
        copy_ranges, splits_df.schema
    )
    copied_df.write.format("noop").mode("overwrite").save()
    files.rename(
        spark, staging_dir if len(splits) > 1 else f"{staging_dir}/part-{0:08d}", target
    )
