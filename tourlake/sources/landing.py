"""Discover and read CSV deliveries in a landing folder.

A delivery is a file named ``<dataset>_<yyyyMMdd>.csv``, or a folder of that name containing line-aligned
part files that concatenate in name order. Each part may start with a byte order mark.
"""

import codecs
import logging
import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tourlake.functions.charsets import BYTE_ORDER_MARK, UTF_8, resolve_charset
from tourlake.functions.headers import sanitize_column_names
from tourlake.functions.records import (
    build_file_name,
    extract_first_record,
    leading_fields,
    parse_file_name,
    split_header,
)
from tourlake.names import CORRUPT_RECORD, INGESTION_DATE, INPUT_FILE
from tourlake.session import map_concurrently
from tourlake.sources import files
from tourlake.sources.copying import copy_parts
from tourlake.sources.files import FileEntry
from tourlake.sources.lines import (
    ScanResult,
    FileLayout,
    scan_files,
    read_raw_malformed_records,
    read_raw_valid_records,
)
from tourlake.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# One charset for all files, or a mapping keyed by file name or dataset. Defaults to UTF-8.
Encodings = str | Mapping[str, str | None] | None

# Errors that can be isolated to a single file without failing the others.
FILE_ERRORS = (LookupError, OSError, ValueError, Py4JJavaError, PySparkException)

_HEADER_METADATA = "delivered_header"
# A header longer than the largest read size cannot be a valid schema, so the file fails.
_HEADER_READ_SIZES = (1 << 12, 1 << 17, 1 << 22, 1 << 27)
# File names that Spark skips or treats as compressed regardless of content.
_SPECIAL_FILE_NAME_PATTERN = re.compile(
    r"[._].*|.*\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd|_COPYING_)", re.I | re.S
)


@dataclass(frozen=True)
class Delivery:
    """Metadata for a landed file, including its part files and parsed header.

    ``error`` is set if the file is unreadable. ``contents`` is populated by ``scan_deliveries``.
    """

    name: str
    parts: tuple[FileEntry, ...]
    encoding: str = UTF_8
    headers: tuple[str, ...] = ()
    layout: FileLayout = FileLayout()
    error: Exception | None = field(default=None, compare=False)
    contents: ScanResult | None = field(default=None, compare=False)

    @property
    def dataset(self) -> str:
        return parse_file_name(self.name)[0]

    @property
    def day(self) -> date:
        return parse_file_name(self.name)[1]

    @property
    def size(self) -> int:
        return sum(part.size for part in self.parts)

    @property
    def obstacle(self) -> str | None:
        """The reason to skip this file, if any. Read errors must fail the load, so they do not count."""
        if not self.name.endswith(".csv"):
            return "wrong_type"
        if parse_file_name(self.name) is None:
            return "bad_name"
        return None if self.headers or self.error else "empty"


def resolve_encoding(file_name: str, encodings: Encodings) -> str:
    """Return the charset configured for a file, ignoring blank values and defaulting to UTF-8."""
    candidates = [encodings]
    if isinstance(encodings, Mapping):
        candidates = [
            encodings.get(file_name),
            encodings.get(file_name.partition("_")[0]),
        ]
    return next(
        filter(None, ((charset or "").strip(" ") for charset in candidates)), UTF_8
    )


def _natural_sort_key(entry: FileEntry) -> list[int | str]:
    return [
        int(token) if token.isdecimal() else token
        for token in re.split(r"(\d+)", entry.name)
    ]


def list_parts(spark: SparkSession, path: str) -> tuple[FileEntry, ...]:
    """Return the file at ``path`` or, for a folder, its part files in natural sort order."""
    entry = files.get_entry(spark, path)
    if not entry.is_folder:
        return (entry,)
    children = files.list_folder(spark, path)
    parts = [
        part for part in children if not part.is_folder and part.name[0] not in "._"
    ]
    return tuple(sorted(parts, key=_natural_sort_key))


def _extract_first_line(buffer: bytes, charset: str) -> bytes:
    """Return the first line's bytes as a scan reads them, without the line feed or UTF-8 BOM."""
    return buffer.partition("\n".encode(charset))[0].removeprefix(codecs.BOM_UTF8)


def _read_header(
    spark: SparkSession, parts: Sequence[FileEntry], encoding: str
) -> tuple[tuple[str, ...], FileLayout]:
    """Return the header fields and file layout, increasing the read size until the header is complete."""
    for size in _HEADER_READ_SIZES:
        buffer = b""
        for part in parts:
            if len(buffer) < size:
                buffer += files.read_start(spark, part.path, size - len(buffer))
        charset = resolve_charset(encoding, buffer)
        at_eof = len(buffer) < size
        raw_text = buffer.decode(charset, errors="replace")
        text = raw_text.removeprefix(BYTE_ORDER_MARK)
        header = extract_first_record(text)
        if header is not None and (len(header) < len(text) or at_eof):
            record = header.removesuffix("\r")
            headers = split_header(record) if record or text != raw_text else ()
            first_line_crc = zlib.crc32(_extract_first_line(buffer, charset))
            return headers, FileLayout(
                charset, len(headers), record != header, first_line_crc
            )
        if at_eof:
            break
    raise ValueError(
        f"the header of {parts[0].path} does not end within {len(buffer)} bytes"
    )


def open_delivery(
    spark: SparkSession, path: str, encodings: Encodings = None
) -> Delivery:
    """Build a ``Delivery`` for ``path``, reading only its header. The path must exist."""
    file_name = path.rsplit("/", 1)[-1]
    delivery = Delivery(
        file_name, list_parts(spark, path), resolve_encoding(file_name, encodings)
    )
    try:
        headers, layout = _read_header(spark, delivery.parts, delivery.encoding)
    except FILE_ERRORS as error:
        return _mark_unreadable(delivery, error)
    return replace(delivery, headers=headers, layout=layout)


def _mark_unreadable(delivery: Delivery, error: Exception) -> Delivery:
    log.error("%s cannot be read: %s", delivery.name, error)
    return replace(delivery, error=error, contents=ScanResult())


def find_delivery(
    spark: SparkSession,
    landing_dir: str,
    dataset: str,
    day: date,
    encoding: Encodings = None,
) -> Delivery:
    """Open the delivery for a dataset and day. Raises ``FileNotFoundError`` if it is missing."""
    return open_delivery(
        spark, f"{landing_dir}/{build_file_name(dataset, day)}", encoding
    )


def open_deliveries(
    spark: SparkSession, paths: Sequence[str], encodings: Encodings = None
) -> list[Delivery]:
    """Open deliveries concurrently, setting ``error`` on any that are missing or cannot be listed."""

    def try_open(path: str) -> Delivery:
        try:
            return open_delivery(spark, path, encodings)
        except FILE_ERRORS as error:
            return _mark_unreadable(Delivery(path.rsplit("/", 1)[-1], ()), error)

    return map_concurrently(spark, try_open, paths)


def list_deliveries(
    spark: SparkSession, landing_dir: str, encodings: Encodings = None
) -> list[Delivery]:
    """Return a ``Delivery`` for every entry in a landing folder, whether or not it is loadable."""
    return open_deliveries(
        spark,
        [entry.path for entry in files.list_folder(spark, landing_dir)],
        encodings,
    )


def filter_loadable(deliveries: Sequence[Delivery]) -> list[Delivery]:
    """Return the loadable deliveries and log the reason for each one skipped."""
    for delivery in deliveries:
        if delivery.obstacle:
            log.warning("skipping %s: %s", delivery.name, delivery.obstacle)
    return [delivery for delivery in deliveries if not delivery.obstacle]


def _copy_with_safe_name(
    spark: SparkSession, delivery: Delivery, scratch_dir: str | None
) -> Delivery:
    if not any(
        _SPECIAL_FILE_NAME_PATTERN.fullmatch(part.name) for part in delivery.parts
    ):
        return delivery
    copy_path = new_scratch_path(spark, "renamed", scratch_dir)
    copy_parts(spark, delivery.parts, copy_path, "\n".encode(delivery.layout.charset))
    return replace(delivery, parts=list_parts(spark, copy_path))


def scan_deliveries(
    spark: SparkSession, deliveries: Sequence[Delivery], scratch_dir: str | None = None
) -> list[Delivery]:
    """Return the deliveries with ``contents`` populated, scanning all unscanned files in one batch.

    If the batch fails, each file is retried individually and ``error`` is set on those that fail again.
    """

    def scan_batch(batch: Sequence[Delivery]) -> list[Delivery]:
        try:
            prepared = map_concurrently(
                spark,
                lambda delivery: _copy_with_safe_name(spark, delivery, scratch_dir),
                batch,
            )
            scan_results = scan_files(
                spark,
                [(delivery.parts, delivery.layout) for delivery in prepared],
                scratch_dir,
            )
        except FILE_ERRORS as error:
            if len(batch) == 1:
                return [_mark_unreadable(batch[0], error)]
            return map_concurrently(
                spark, lambda delivery: scan_batch([delivery])[0], batch
            )
        return [
            replace(delivery, contents=scan_result)
            for delivery, scan_result in zip(prepared, scan_results)
        ]

    unscanned = list(
        dict.fromkeys(delivery for delivery in deliveries if delivery.contents is None)
    )
    scanned = dict(zip(unscanned, scan_batch(unscanned)))
    return [scanned.get(delivery, delivery) for delivery in deliveries]


def copy_delivery(spark: SparkSession, delivery: Delivery, folder: str) -> None:
    """Copy a delivery byte for byte to ``folder``, keeping its name so that it can be loaded later."""
    copy_parts(
        spark,
        delivery.parts,
        f"{folder}/{delivery.name}",
        "\n".encode(delivery.layout.charset),
    )


def get_source_headers(df: DataFrame) -> dict[str, str]:
    """Map each source column name in ``df`` to its original CSV header."""
    return {
        column.name: column.metadata.get(_HEADER_METADATA, column.name)
        for column in df.schema
        if column.name not in (INGESTION_DATE, INPUT_FILE, CORRUPT_RECORD)
    }


@lru_cache
def _build_field_expressions(
    headers: tuple[str, ...],
) -> tuple[Column, tuple[Column, ...]]:
    """Build expressions that split ``text`` into ``fields`` and extract one column per header.

    Cached because most files in a dataset share the same headers.
    """
    column_names = sanitize_column_names(
        headers, reserved=(INGESTION_DATE, INPUT_FILE, CORRUPT_RECORD)
    )
    value_columns = tuple(
        expr(f"nullif(get(fields, {index}), '')").alias(
            name, metadata={_HEADER_METADATA: header}
        )
        for index, (name, header) in enumerate(zip(column_names, headers))
    )
    return leading_fields(col("text"), len(column_names)), value_columns


def _parse_records(
    raw_df: DataFrame, headers: tuple[str, ...], *extra_columns: Column
) -> DataFrame:
    fields, value_columns = _build_field_expressions(headers)
    return raw_df.withColumn("fields", fields).select(*value_columns, *extra_columns)


def _read_raw_records(
    spark: SparkSession, delivery: Delivery, scratch_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    [delivery] = scan_deliveries(spark, [delivery], scratch_dir)
    if delivery.error or not delivery.headers:
        raise delivery.error or ValueError(f"{delivery.name} has no header")
    scan_result = delivery.contents
    return read_raw_valid_records(
        spark, delivery.parts, delivery.layout, scan_result
    ), read_raw_malformed_records(spark, scan_result)


def read_records(
    spark: SparkSession, delivery: Delivery, scratch_dir: str | None = None
) -> DataFrame:
    """Read all records of a delivery with one string column per header. Raises if the file is unreadable.

    Records with too few or too many fields also keep their raw text in ``_corrupt_record``.
    """
    valid_df, malformed_df = _read_raw_records(spark, delivery, scratch_dir)
    raw_df = valid_df.unionByName(
        malformed_df.withColumn(CORRUPT_RECORD, col("text")), allowMissingColumns=True
    )
    return _parse_records(raw_df, delivery.headers, col(CORRUPT_RECORD))


def read_valid_and_malformed(
    spark: SparkSession, delivery: Delivery, scratch_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read a delivery's valid and malformed records as two DataFrames with independent scans.

    Columns match ``read_records``, except that only the malformed DataFrame has ``_corrupt_record``.
    """
    valid_df, malformed_df = _read_raw_records(spark, delivery, scratch_dir)
    raw_text = col("text").alias(CORRUPT_RECORD)
    return _parse_records(valid_df, delivery.headers), _parse_records(
        malformed_df, delivery.headers, raw_text
    )


def read_encoded(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Read the file at ``path`` with ``read_records``, using ``encoding`` (UTF-8 by default)."""
    return read_records(spark, open_delivery(spark, path, encoding))


def read_delivery(
    spark: SparkSession,
    landing_dir: str,
    dataset: str,
    day: date,
    encoding: str | None = None,
) -> DataFrame:
    """Read the delivery for a dataset and day with ``read_records``. Raises if the file is missing."""
    return read_records(
        spark, find_delivery(spark, landing_dir, dataset, day, encoding)
    )
