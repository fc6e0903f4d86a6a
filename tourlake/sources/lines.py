"""Splittable CSV record reader whose results do not depend on file size or task count.

A quoted field may contain line feeds, so Spark's CSV reader assigns such a file to a single task.
Lines, in contrast, can be read from any offset, and nearly every line is *plain*: a complete, well-formed
record with the expected field count. Plain lines are parsed in place and never shuffled or copied.

A single pass finds the remaining lines and assembles them into *irregular* records, which are materialized.
Whether a line starts inside a quoted field depends on all preceding lines. Each file block is therefore
evaluated for both initial quote states, and one summary row per block then resolves the actual state.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    explode,
    get,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tourlake.functions.charsets import (
    UTF_8,
    decode_as,
    is_decodable,
    line_feed_charset,
)
from tourlake.functions.numbers import null_to_zero
from tourlake.functions.records import field_count, is_well_quoted, get_quote_flags
from tourlake.operators.columns import union_by_name
from tourlake.session import fits_one_task, create_local_dataframe
from tourlake.sources import files
from tourlake.sources.files import FileEntry
from tourlake.sources.scratch import materialize

_BLOCK_KEY = ["file", "part", "block_start", "block_length"]


class FileLayout(NamedTuple):
    """Line format inferred from a file's header. ``width`` is 0 if the file has no header."""

    charset: str = UTF_8
    width: int = 0
    crlf: bool = False
    first_line_crc: int = -1


class ScanResult(NamedTuple):
    """Row counts and irregular records from scanning one file.

    Each DataFrame has a ``text`` column and is None if it would be empty. ``sound`` and ``malformed`` hold
    the valid and invalid irregular records. ``doubtful`` holds lines that look plain but occur inside a
    quoted field. If the same text also occurs as a real record, that record is treated as irregular.
    """

    ok_rows: int = 0
    err_rows: int = 0
    decodable: bool = True
    sound: DataFrame | None = None
    malformed: DataFrame | None = None
    doubtful: DataFrame | None = None


def _scan(spark: SparkSession, parts: Sequence[FileEntry], charset: str) -> DataFrame:
    reader = spark.read.option("encoding", line_feed_charset(charset))
    return reader.text([files.escape_glob(part.path) for part in parts], lineSep="\n")


def _strip_line_ending(line: Column, crlf: Column) -> Column:
    return when(crlf & line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )


def _is_plain(
    line: Column, width: Column, crlf: Column, first_line_crc: Column
) -> Column:
    """Check whether a line is plain. No other line is consulted, so all scans agree regardless of splits."""
    record = _strip_line_ending(line, crlf)
    matches_header = crc32("value") == first_line_crc
    return (
        ~matches_header
        & (record != "")
        & (field_count(record) == width)
        & is_well_quoted(record)
    )


def _read_lines(
    spark: SparkSession, sources: Sequence[tuple[Sequence[FileEntry], FileLayout]]
) -> DataFrame:
    """Read the lines of all files, with an ``id`` that is consecutive within each block."""
    parts_by_charset = defaultdict(list)
    layout_rows = []
    for file_index, (parts, layout) in enumerate(sources):
        parts_by_charset[layout.charset] += parts
        for part_index, part in enumerate(parts):
            layout_rows.append(
                (files.to_uri(spark, part.path), file_index, part_index, *layout[1:])
            )
    scans = (
        _scan(spark, parts, charset).select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("block_start"),
            col("_metadata.file_block_length").alias("block_length"),
            monotonically_increasing_id().alias("id"),
            "value",
            decode_as(col("value"), charset).alias("text"),
            is_decodable(col("value"), charset).alias("decodable"),
        )
        for charset, parts in parts_by_charset.items()
        if parts
    )
    layout_schema = "path string, file int, part int, width int, crlf boolean, crc long"
    layouts = create_local_dataframe(spark, layout_rows, layout_schema)
    lines = union_by_name(scans).join(broadcast(layouts), "path")
    return lines.withColumn(
        "plain", _is_plain(*map(col, ("text", "width", "crlf", "crc")))
    )


def _with_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``inside``: whether a quoted field is open after each row, for initial states [closed, open].

    Each row sets, toggles or preserves the state, so the result depends only on the last row that set it
    and the number of toggles since.
    """
    opens = col("opens")
    stays = col("stays")
    flips = col("flips")
    with_flips = df.withColumn("flips", count_if(opens & ~stays).over(window))
    anchor = last(
        when(opens == stays, opens.cast("int") + flips), ignorenulls=True
    ).over(window)
    end_states = (
        (coalesce("anchor", lit(initial_state)) + flips) % 2 == 1
        for initial_state in (0, 1)
    )
    with_anchor = with_flips.withColumn("anchor", anchor)
    return with_anchor.withColumn("inside", array(*end_states)).drop("flips", "anchor")


def _running_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _select_candidate_lines(lines: DataFrame) -> DataFrame:
    """Select non-plain lines and lines with quotes. Aggregate the rest into one null-``id`` row per block."""
    text, is_plain = col("text"), col("plain")
    candidates = lines.groupBy(
        *_BLOCK_KEY,
        "width",
        "crlf",
        when(~is_plain | text.contains('"'), col("id")).alias("id"),
        when(~is_plain, text).alias("text"),
        *(flag.alias(name) for name, flag in get_quote_flags(text).items()),
    ).agg(
        F.count("*").alias("lines"),
        F.min("id").alias("first_id"),
        bool_and("decodable").alias("decodable"),
    )
    window = Window.partitionBy(*_BLOCK_KEY).orderBy("id")
    start_flags = (
        col("voids") | ~lag(col("inside")[state], 1, bool(state)).over(window)
        for state in (0, 1)
    )
    start_counts = (
        count_if(col("starts")[state]).over(_running_window(window)) for state in (0, 1)
    )
    flagged = _with_quote_state(candidates, _running_window(window)).withColumn(
        "starts", array(*start_flags)
    )
    return flagged.withColumn("started", array(*start_counts)).drop(
        "opens", "voids", "stays"
    )


def _summarize_blocks(candidates: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state (``case``) and count the lines and records preceding it."""
    end_states, start_counts = (
        max_by(name, coalesce("id", lit(-1))) for name in ("inside", "started")
    )
    blocks = candidates.groupBy(*_BLOCK_KEY).agg(
        F.sum("lines").alias("lines"),
        F.min("first_id").alias("first_id"),
        end_states[0].alias("opens"),
        end_states[1].alias("stays"),
        start_counts.alias("started"),
    )
    window = Window.partitionBy("file").orderBy("part", "block_start")
    initial_state = lag(col("inside")[0], 1, False).over(window).cast("int")
    resolved = _with_quote_state(blocks, _running_window(window)).withColumn(
        "case", initial_state
    )
    counts = {"lines_before": col("lines"), "records_before": get("started", "case")}
    offsets = (
        (F.sum(count).over(_running_window(window)) - count).alias(name)
        for name, count in counts.items()
    )
    return resolved.select(*_BLOCK_KEY, "case", "first_id", "lines", *offsets)


def _line_number() -> Column:
    return (col("lines_before") + col("id") - col("first_id")).alias("line")


def _assemble_irregular_records(candidates: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each irregular record's ``first`` and ``last`` line numbers and non-plain lines (``pieces``).

    Lines are merged only if one of them closes the quoted field. Otherwise each is a separate record.
    """
    in_quotes, starts_record, start_count = (
        get(name, "case") for name in ("inside", "starts", "started")
    )
    record_number = (col("records_before") + start_count).alias("record")
    with_offsets = (
        candidates.filter(col("id").isNotNull())
        .drop("first_id", "lines")
        .join(blocks, _BLOCK_KEY)
    )
    closed = with_offsets.filter(~starts_record & ~in_quotes).select(
        "file", record_number, lit(True).alias("closed")
    )
    return (
        with_offsets.select(
            "file", "width", "crlf", record_number, _line_number(), "text"
        )
        .join(closed, ["file", "record"], "left")
        .filter(col("closed") | col("text").isNotNull())
        .withColumn("alone", when(col("closed").isNull(), col("line")))
        .groupBy("file", "width", "crlf", "record", "alone")
        .agg(
            F.min("line").alias("first"),
            F.max("line").alias("last"),
            collect_list(when(col("text").isNotNull(), struct("line", "text"))).alias(
                "pieces"
            ),
        )
        .drop("record", "alone")
    )


def _store_records(assembled: DataFrame, scratch_dir: str | None) -> DataFrame:
    """Materialize records with their ``text`` and validity flag (``sound``, null for headers and empty lines).

    ``pieces`` is retained only for records with missing lines (``absent``). Rows are sorted by file so that
    a scan filtered to one file can skip the others.
    """
    text = col("text")
    missing_count = col("last") - col("first") + 1 - size("pieces")
    joined_text = _strip_line_ending(
        array_join(sort_array("pieces")["text"], "\n"), col("crlf")
    )
    is_header = (col("first") == 0) & (col("width") > 0)
    is_valid = when(~is_header & (text != ""), field_count(text) == col("width"))
    columns = {
        "sound": is_valid,
        "absent": missing_count,
        "pieces": when(missing_count > 0, col("pieces")),
    }
    records = assembled.withColumn("text", joined_text).withColumns(columns)
    return materialize(records.sortWithinPartitions("file"), scratch_dir)


def _fill_missing_plain_lines(
    irregular: DataFrame, lines: DataFrame, blocks: DataFrame, scratch_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Complete records that span plain lines. Return all irregular records and those embedded lines."""
    incomplete = irregular.filter("absent > 0").drop("text", "sound", "absent")
    id_in_range = (col("id") - col("first_id")).between(0, col("lines") - 1)
    is_plain = when(id_in_range, col("plain")).otherwise(
        raise_error("the files changed while being read")
    )
    with_offsets = lines.join(blocks, _BLOCK_KEY, "left").filter(is_plain)
    plain = with_offsets.select("file", "width", "crlf", _line_number(), "text")
    missing_line_number = explode(
        array_except(sequence("first", "last"), "pieces.line")
    ).alias("line")
    missing_lines = materialize(
        incomplete.select("file", "first", missing_line_number), scratch_dir
    )
    embedded = materialize(plain.join(missing_lines, ["file", "line"]), scratch_dir)
    piece = struct("line", "text")
    recovered = embedded.groupBy("file", "first").agg(
        collect_list(piece).alias("found")
    )
    pieces = concat("pieces", coalesce("found", array()))
    completed = (
        incomplete.join(recovered, ["file", "first"], "left")
        .withColumn("pieces", pieces)
        .drop("found")
    )
    text_matches = plain.join(embedded, ["file", "text"], "left_semi").join(
        embedded, ["file", "line"], "left_anti"
    )
    standalone = text_matches.withColumns(
        {"first": col("line"), "last": col("line"), "pieces": array(piece)}
    )
    new_records = _store_records(
        completed.unionByName(standalone.drop("line", "text")), scratch_dir
    )
    return irregular.filter("absent = 0").unionByName(new_records), embedded


def _count_records_per_file(
    candidates: DataFrame, irregular: DataFrame
) -> dict[int, dict]:
    """Return counts by file index. Every line outside an irregular record counts as a valid record."""
    validity_exprs = "bigint(sound) AS sound", "bigint(NOT sound) AS bad"
    partial_counts = (
        candidates.selectExpr(
            "file", "lines AS plain", "bigint(NOT decodable) AS garbled"
        ),
        irregular.selectExpr(
            "file", "first - last - 1 AS plain", "absent", *validity_exprs
        ),
    )
    sums = (
        null_to_zero(F.sum(name)).alias(name)
        for name in ("plain", "sound", "bad", "garbled", "absent")
    )
    return {
        row.file: row.asDict()
        for row in union_by_name(partial_counts).groupBy("file").agg(*sums).collect()
    }


def scan_files(
    spark: SparkSession,
    sources: Sequence[tuple[Sequence[FileEntry], FileLayout]],
    scratch_dir: str | None = None,
) -> list[ScanResult]:
    """Scan multiple files, each given as a ``(parts, layout)`` pair, in a single pass.

    The intermediate tables under ``scratch_dir`` must exist for as long as the records are being read.
    """
    if not any(parts for parts, _ in sources):
        return [ScanResult()] * len(sources)
    lines = _read_lines(spark, sources)
    candidates = materialize(_select_candidate_lines(lines), scratch_dir)
    if fits_one_task(candidates):
        # A single partition avoids shuffles in the following steps.
        candidates = candidates.coalesce(1)
    irregular, embedded = (
        _store_records(
            _assemble_irregular_records(candidates, _summarize_blocks(candidates)),
            scratch_dir,
        ),
        None,
    )
    counts_by_file = _count_records_per_file(candidates, irregular)
    incomplete_files = {
        index for index, counts in counts_by_file.items() if counts["absent"]
    }
    if incomplete_files:
        irregular, embedded = _fill_missing_plain_lines(
            irregular,
            lines,
            materialize(_summarize_blocks(candidates), scratch_dir),
            scratch_dir,
        )
        counts_by_file = _count_records_per_file(candidates, irregular)
    text = col("text")

    def build_result(file_index: int) -> ScanResult:
        counts = counts_by_file[file_index]
        file_filter = f"file = {file_index}"
        return ScanResult(
            ok_rows=counts["plain"] + counts["sound"],
            err_rows=counts["bad"],
            decodable=not counts["garbled"],
            sound=(
                irregular.filter(f"{file_filter} AND sound").select(text)
                if counts["sound"]
                else None
            ),
            malformed=(
                irregular.filter(f"{file_filter} AND NOT sound").select(text)
                if counts["bad"]
                else None
            ),
            doubtful=(
                embedded.filter(file_filter) if file_index in incomplete_files else None
            ),
        )

    return [
        build_result(index) if index in counts_by_file else ScanResult()
        for index in range(len(sources))
    ]


@lru_cache
def _build_plain_line_expressions(layout: FileLayout) -> tuple[Column, Column]:
    """Build the plain-line predicate and text column. Cached because most files in a dataset share a layout."""
    text, (width, crlf, first_line_crc) = decode_as(col("value"), layout.charset), map(
        lit, layout[1:]
    )
    return _is_plain(text, width, crlf, first_line_crc), _strip_line_ending(
        text, crlf
    ).alias("text")


def read_raw_valid_records(
    spark: SparkSession,
    parts: Sequence[FileEntry],
    layout: FileLayout,
    scan_result: ScanResult,
) -> DataFrame:
    """Return the ``text`` of every data record whose field count matches the header."""
    is_plain, text = _build_plain_line_expressions(layout)
    plain = _scan(spark, parts, layout.charset).filter(is_plain)
    if scan_result.doubtful is not None:
        lines = plain.withColumn("text", decode_as(col("value"), layout.charset))
        plain = lines.join(scan_result.doubtful, "text", "left_anti")
    records = plain.select(text)
    return records if scan_result.sound is None else records.union(scan_result.sound)


def read_raw_malformed_records(
    spark: SparkSession, scan_result: ScanResult
) -> DataFrame:
    """Return the ``text`` of every non-empty malformed record without rereading the file."""
    return (
        create_local_dataframe(spark, [], "text string")
        if scan_result.malformed is None
        else scan_result.malformed
    )
