"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

A variant of a line has a gap marker wherever a word was deleted from it, or could have been deleted
from a longer line. Two lines are within ``k`` word edits if and only if they share a variant with ``k``
gaps. Gap positions are part of the join key, so all lines with the same key are near duplicates of each
other and each only needs to be compared with the first occurrence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from tourlake.llm.alignment import edit_distance
from tourlake.llm.arrays import (
    HASH_BASE,
    Words,
    mix64,
    get_powers,
    prefix_hashes,
    run_hashes,
)
from tourlake.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    Materializer,
    select_keyed_texts,
    look_up,
    filter_duplicate_keys,
    stored,
    unpack_row,
    with_first_occurrence,
    join_findings,
    workspace,
)
from tourlake.llm.tasks import Batches, map_batches, slice_batches

LINE_KEY_COLUMNS = (*DOCUMENT_KEY_COLUMNS, "line")

_LINE_KEY_SCHEMA = "doc long, edition int, line int"
# Sentinel word hash that marks a gap. The value is arbitrary (digits of pi).
_GAP_HASH = np.uint64(0x243F6A8885A308D3)
_KEYS_PER_BATCH = 1 << 18


def variant_keys(word_hashes: np.ndarray, num_gaps: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all variants of a line with ``num_gaps`` gaps. May contain duplicates."""
    if num_gaps > 1:
        for gap_start in range(len(word_hashes) + 1):
            for gap_end in {gap_start, min(gap_start + 1, len(word_hashes))}:
                yield from variant_keys(
                    np.concatenate(
                        [word_hashes[:gap_start], [_GAP_HASH], word_hashes[gap_end:]]
                    ),
                    num_gaps - 1,
                )
        return
    prefixes = prefix_hashes(word_hashes)
    suffixes = prefixes[-1] - prefixes
    gap_prefixes = prefixes + _GAP_HASH * get_powers(HASH_BASE, len(prefixes))
    yield np.concatenate(
        [
            gap_prefixes[:-1] + suffixes[1:],
            gap_prefixes + suffixes * np.uint64(HASH_BASE),
        ]
    )


def _hash_lines(texts_df: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the line key, a 128-bit digest and the segment keys for each line with at least one word."""

    def hash_batches(batches: Batches):
        for batch in slice_batches(batches):
            doc_lines = pc.split_pattern(batch["text"].cast(pa.large_binary()), b"\n")
            lines = doc_lines.flatten()
            row_indices = pc.list_parent_indices(doc_lines).to_numpy()
            words = Words.of(lines)
            non_blank = np.flatnonzero(words.counts)
            yield {
                "doc": batch["doc"].take(row_indices[non_blank]),
                "edition": batch["edition"].take(row_indices[non_blank]),
                "line": non_blank
                - doc_lines.offsets.to_numpy()[row_indices[non_blank]],
                "digest": list(
                    map(
                        xxh3_128_digest,
                        lines.take(non_blank).to_numpy(zero_copy_only=False),
                    )
                ),
                "segments": segment_keys(words, max_edits, min_words).take(non_blank),
            }

    return map_batches(
        texts_df,
        hash_batches,
        f"{_LINE_KEY_SCHEMA}, digest binary, segments array<long>",
    )


def segment_keys(words: Words, max_edits: int, min_words: int) -> pa.Array:
    """Return blocking keys for each line, such that any two lines within ``max_edits`` share at least one.

    If the shorter line is split into ``max_edits + 1`` segments, then by the pigeonhole principle one
    segment is unedited and has no more edits than segments on either side. Each line is therefore hashed
    at every position where such a segment from a line of equal or slightly shorter length could match.
    """
    is_eligible = (words.counts >= min_words) & (max_edits > 0)
    word_counts = words.counts[is_eligible]
    line_starts = words.bounds[:-1][is_eligible]
    segments, starts, ends = [], [], []
    for length_diff in range(max_edits + 1):
        segment_size = np.maximum(word_counts - length_diff, 0) // (max_edits + 1)
        for segment in range(max_edits + 1):
            segments_after = max_edits - segment
            base_offset = (
                segment * segment_size
                if segments_after
                else word_counts - length_diff - segment_size
            )
            for shift in range(
                max(-segment, length_diff - segments_after),
                min(segment, length_diff + segments_after) + 1,
            ):
                starts.append(
                    line_starts
                    + np.clip(base_offset + shift, 0, word_counts - segment_size)
                )
                ends.append(starts[-1] + segment_size)
                segments.append(segment)
    keys = (
        run_hashes(words.hashes, np.column_stack(starts), np.column_stack(ends)).view(
            np.int64
        )
        + segments
    )
    offsets = np.append(0, np.cumsum(is_eligible)) * len(segments)
    return pa.ListArray.from_arrays(offsets, keys.ravel())


def _find_candidate_lines(
    texts_df: DataFrame, distinct_lines_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the key and text of lines that share a segment key. Only these can be near duplicates."""
    segments_df = distinct_lines_df.select(
        *LINE_KEY_COLUMNS, explode(array_distinct("segments")).alias("key")
    )
    by_document = filter_duplicate_keys(segments_df, materialize).groupBy(
        *DOCUMENT_KEY_COLUMNS
    )
    line_numbers_df = materialize(by_document.agg(collect_set("line").alias("wanted")))
    split_df = look_up(
        texts_df, line_numbers_df, list(DOCUMENT_KEY_COLUMNS)
    ).withColumn("all", split("text", "\n"))
    exploded_df = split_df.select(
        *DOCUMENT_KEY_COLUMNS, "all", explode("wanted").alias("line")
    )
    return materialize(
        exploded_df.select(*LINE_KEY_COLUMNS, get("all", "line").alias("text"))
    )


def _generate_variants(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    def build_columns(
        batch: pa.RecordBatch, row_indices: list[int], keys: list[np.ndarray]
    ) -> dict:
        parent_indices = np.repeat(row_indices, list(map(len, keys)))
        line_keys = {
            name: batch[name].take(parent_indices) for name in LINE_KEY_COLUMNS
        }
        return {**line_keys, "key": mix64(np.concatenate(keys)).view(np.int64)}

    def generate_key_batches(batches: Batches):
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            row_indices, keys, num_keys = [], [], 0
            for row_index, word_hashes in enumerate(
                np.split(words.hashes, words.bounds[1:-1])
            ):
                for key_chunk in variant_keys(word_hashes, max_edits):
                    if num_keys >= _KEYS_PER_BATCH:
                        yield build_columns(batch, row_indices, keys)
                        row_indices, keys, num_keys = [], [], 0
                    row_indices.append(row_index)
                    keys.append(key_chunk)
                    num_keys += len(key_chunk)
            yield build_columns(batch, row_indices, keys)

    return map_batches(
        candidates_df, generate_key_batches, f"{_LINE_KEY_SCHEMA}, key long"
    )


def _find_near_duplicate_lines(
    candidates_df: DataFrame, max_edits: int, materialize: Materializer
) -> DataFrame:
    """Return the keys of lines that are within ``max_edits`` of an earlier line."""
    variants_df = materialize(
        filter_duplicate_keys(
            materialize(_generate_variants(candidates_df, max_edits)), materialize
        )
    )
    matches_df = with_first_occurrence(
        variants_df, "key", LINE_KEY_COLUMNS, materialize
    ).filter(struct(*LINE_KEY_COLUMNS) != col("earliest"))
    pairs_df = materialize(matches_df.drop("key").distinct())
    earlier_df = candidates_df.select(
        struct(*LINE_KEY_COLUMNS).alias("earliest"),
        col("text").cast("binary").alias("other"),
    )
    text_pairs_df = look_up(
        look_up(pairs_df, candidates_df, list(LINE_KEY_COLUMNS)), earlier_df, "earliest"
    )

    def verify_pairs(batches: Batches):
        for batch in batches:
            text_pairs = zip(batch["text"].to_pylist(), batch["other"].to_pylist())
            is_match = [
                edit_distance(left.split(), right.split(), max_edits) <= max_edits
                for left, right in text_pairs
            ]
            yield {name: batch[name].filter(is_match) for name in LINE_KEY_COLUMNS}

    return map_batches(
        text_pairs_df.select(*LINE_KEY_COLUMNS, col("text").cast("binary"), "other"),
        verify_pairs,
        _LINE_KEY_SCHEMA,
    )


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 6
) -> DataFrame:
    """Return the key of each document with duplicate lines, and their sorted 0-based indices as ``repeated``.

    Exact duplicates are removed first, so even a very common line enters the near-duplicate join only once.
    """
    texts_df = select_keyed_texts(docs)
    with workspace(docs.sparkSession, "line-dedup") as materialize:
        lines_df = materialize(_hash_lines(texts_df, max_edits, min_words))
        line_key = struct(*LINE_KEY_COLUMNS)
        digest_stats_df = lines_df.groupBy("digest").agg(
            F.min(line_key).alias("earliest"), count("*").alias("count")
        )
        duplicate_digests_df = materialize(
            digest_stats_df.filter(col("count") > 1).drop("count")
        )
        is_exact_duplicate = coalesce(line_key != col("earliest"), lit(False))
        joined_df = look_up(lines_df, duplicate_digests_df, "digest", "left")
        flagged_df = materialize(
            joined_df.select(
                *LINE_KEY_COLUMNS, "segments", is_exact_duplicate.alias("is_copy")
            )
        )
        duplicates_df = flagged_df.filter("is_copy").select(*LINE_KEY_COLUMNS)
        if max_edits:
            candidates_df = _find_candidate_lines(
                texts_df, flagged_df.filter(~col("is_copy")), materialize
            )
            duplicates_df = duplicates_df.union(
                _find_near_duplicate_lines(candidates_df, max_edits, materialize)
            )
        return stored(
            duplicates_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                array_sort(collect_set("line")).alias("repeated")
            )
        )


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = 6,
    report_as: str | None = "removed_lines",
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their 0-based indices in the ``report_as`` column.

    A line is removed if it exactly matches an earlier line in any document, or if both have at least
    ``min_words`` words and differ by at most ``max_edits`` word insertions, deletions or substitutions.
    Shorter lines require an exact match, since one word carries much of their meaning. Lines are split on
    line feeds and ordered by ``doc_id`` (nulls last), then by position. Each line generates about
    ``(2 * words) ** max_edits`` variants, so ``max_edits`` above 1 is only practical for short lines.

    All rows and other columns are preserved, but an existing ``report_as`` column is overwritten. Blank
    lines are kept, null text stays null, and a text with all lines removed becomes empty. Long lines are not
    truncated. Rows with the same id and text get the same result; different texts with the same id are
    ordered by hash. Empty input returns no rows.
    """
    joined_df = join_findings(docs, find_repeated_lines(docs, max_edits, min_words))
    text = col("row.text")
    duplicate_indices = col("repeated")

    def remove_duplicates(lines):
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), duplicate_indices
        )
        return array_join(
            transform(retained_indices, lambda index: get(lines, index)), "\n"
        )

    # Wrap the lines in a single-element array so the split is evaluated once, not once per index.
    deduped_text = transform(array(split(text, "\n")), remove_duplicates)[0]
    report_cols = (
        {report_as: coalesce(duplicate_indices, array().cast("array<int>"))}
        if report_as
        else {}
    )
    return unpack_row(
        joined_df,
        text=when(duplicate_indices.isNull(), text).otherwise(deduped_text),
        **report_cols,
    )
