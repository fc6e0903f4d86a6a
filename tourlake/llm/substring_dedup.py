"""Fuzzy substring deduplication: remove passages that match an earlier document, using collinear chaining.

1. Extract each text's minimizers as seeds: the k-mer with the smallest hash in every ``window`` consecutive k-mers.
2. Join on the seed to pair each occurrence with the earliest one, so n occurrences produce n anchors.
3. Chain the anchors for each document pair, and align each chain on excerpts of both texts.
4. Merge overlapping alignments into passages, and remove those that meet the minimum length.

Any run of ``seed_words + window - 1`` words shared by two texts contains a seed, and adjacent seeds overlap. A
duplicate passage is therefore covered even if its parts first appeared in different documents. Only in that
case can up to ``window - 1`` words be missed at either end.
"""

import re
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lit,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tourlake.llm.alignment import align_chain
from tourlake.llm.arrays import STARTS_CHARACTER, Words, lengths_to_bounds
from tourlake.llm.chaining import Match, build_chains, merge_seeds
from tourlake.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    Materializer,
    key_to_doc_id,
    select_keyed_texts,
    look_up,
    filter_duplicate_keys,
    stored,
    unpack_row,
    with_first_occurrence,
    join_findings,
    workspace,
)
from tourlake.llm.tasks import (
    Batches,
    batch_rows_by_bytes,
    map_batches,
    slice_batches,
    text_or_empty,
    rebatch_by_key,
)

# Minimum padding around a chain's excerpt, in words. Excerpt bounds are rounded to multiples of this value,
# so that the many chains pointing to a heavily duplicated passage share the same excerpt.
_MARGIN = 32
_SPAN_TYPE = "struct<doc long, edition int, first int, last int>"
_PHASE_BITS = 6
_WORD_PATTERN = re.compile(r"[^ \t-\r]+")


@dataclass(frozen=True)
class SeedConfig:
    """Seeding and chaining parameters.

    One k-mer of ``seed_words`` words is selected per ``window`` k-mers. ``gap_cost`` is the chaining
    penalty per skipped word.
    """

    seed_words: int = 8
    window: int = 7
    gap_cost: float = 0.2

    def __post_init__(self):
        if not 0 < self.window < min(self.seed_words, 1 << _PHASE_BITS):
            raise ValueError(
                "the window must be shorter than a seed, so that neighbouring seeds overlap"
            )


def minimizers(words: Words, config: SeedConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the hash of each minimizer seed.

    The low bits of a k-mer's rank store its position modulo the window size. They identify the position of
    the minimum, and ensure that a run of identical k-mers produces one seed per window rather than per word.
    """
    window = config.window
    starts, hashes = words.shingles(config.seed_words)
    phases = ((starts - words.bounds[words.text_of[starts]]) % window).astype(np.int8)
    ranks = hashes >> _PHASE_BITS << _PHASE_BITS | phases.view(np.uint8)
    n_windows = max(len(starts) - window + 1, 0)
    min_ranks = ranks[:n_windows].copy()
    for offset in range(1, window):
        np.minimum(min_ranks, ranks[offset : offset + n_windows], out=min_ranks)
    min_offsets = (
        (min_ranks & (1 << _PHASE_BITS) - 1).astype(np.int8) - phases[:n_windows]
    ) % window
    within_text = starts[window - 1 :] - starts[:n_windows] == window - 1
    is_minimizer = np.zeros(len(starts), bool)
    is_minimizer[(np.arange(n_windows) + min_offsets)[within_text]] = True
    return starts[is_minimizer], hashes[is_minimizer]


def _find_anchors(
    texts: DataFrame, config: SeedConfig, materialize: Materializer
) -> DataFrame:
    """Return the seeds that also occur in an earlier document, with their first occurrence as ``earliest``."""

    def emit_seeds(batches: Batches):
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            starts, hashes = minimizers(words, config)
            row_indices = words.text_of[starts]
            keys = {
                name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS
            }
            yield {
                **keys,
                "at": starts - words.bounds[row_indices],
                "key": hashes.view(np.int64),
            }

    with workspace(texts.sparkSession, "seeds") as materialize_temp:
        seeds = materialize_temp(
            map_batches(texts, emit_seeds, "doc long, edition int, at int, key long")
        )
        duplicates = materialize(filter_duplicate_keys(seeds, materialize_temp))
    doc_key = struct(*DOCUMENT_KEY_COLUMNS)
    source_key = col("earliest").dropFields("at")
    return with_first_occurrence(
        duplicates, "key", (*DOCUMENT_KEY_COLUMNS, "at"), materialize
    ).filter(doc_key != source_key)


def _chain_anchors(anchors: DataFrame, config: SeedConfig) -> DataFrame:
    """Chain anchors, returning each chain's matches and the word ranges (``span``, ``source_span``) to align."""

    def pad_span(start: int, end: int) -> tuple[int, int]:
        return max(start // _MARGIN - 1, 0) * _MARGIN, (end // _MARGIN + 2) * _MARGIN

    def emit_chains(batches: Batches):
        # Group size is bounded: a document has fewer anchors than words, regardless of the corpus.
        for batch in rebatch_by_key(batches, "document"):
            rows = zip(*(column.to_numpy().tolist() for column in batch.columns[1:]))
            chain_rows = []
            for doc_pair, seeds in groupby(rows, key=lambda row: row[:4]):
                matches = merge_seeds((seed[4:] for seed in seeds), config.seed_words)
                for chain in build_chains(matches, config.gap_cost):
                    span = pad_span(chain[0].at, chain[-1].end)
                    source_span = pad_span(chain[0].source_at, chain[-1].source_end)
                    shifted = [
                        [pos - span[0], source_pos - source_span[0], length]
                        for pos, source_pos, length in chain
                    ]
                    chain_rows.append(
                        ((*doc_pair[:2], *span), (*doc_pair[2:], *source_span), shifted)
                    )
            yield chain_rows

    source_cols = [
        col("earliest")[name].alias(f"source_{name}")
        for name in (*DOCUMENT_KEY_COLUMNS, "at")
    ]
    flat = anchors.select(
        xxhash64(*DOCUMENT_KEY_COLUMNS).alias("document"),
        *DOCUMENT_KEY_COLUMNS,
        *source_cols[:2],
        "at",
        source_cols[2],
    )
    partitioned = flat.repartition("document").sortWithinPartitions(*flat.columns)
    return map_batches(
        partitioned,
        emit_chains,
        f"span {_SPAN_TYPE}, source_span {_SPAN_TYPE}, matches array<array<int>>",
    )


def _extract_excerpts(
    texts: DataFrame, chains: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the text and character offset of each span referenced by a chain."""
    spans = chains.select(inline(array("span", "source_span")))
    spans_by_doc = materialize(
        spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            collect_set(array("first", "last")).alias("wanted")
        )
    )

    def emit_excerpts(batches: Batches):
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            char_offsets = lengths_to_bounds(STARTS_CHARACTER.take(words.data))
            keys = zip(*(batch[name].to_pylist() for name in DOCUMENT_KEY_COLUMNS))
            for i, (key, doc_spans) in enumerate(
                zip(keys, batch["wanted"].to_pylist())
            ):
                word_offset = words.bounds[i]
                n_words = words.counts[i]
                byte_offset = words.byte_bounds[i]
                for first, last in doc_spans:
                    start = words.starts[word_offset + first]
                    end = words.ends[word_offset + min(last, n_words) - 1]
                    excerpt_offset = int(
                        char_offsets[start] - char_offsets[byte_offset]
                    )
                    yield (*key, first, last), excerpt_offset, words.data[
                        start:end
                    ].tobytes()

    schema = f"span {_SPAN_TYPE}, before int, text string"
    return map_batches(
        look_up(texts, spans_by_doc, list(DOCUMENT_KEY_COLUMNS)),
        lambda batches: batch_rows_by_bytes(emit_excerpts(batches)),
        schema,
    )


def _align_chains(chains: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Align each chain against its source and return the aligned segments with word and character offsets."""
    sources = excerpts.select(
        col("span").alias("source_span"), col("text").alias("source")
    )

    def emit_alignments(batches: Batches):
        for batch in slice_batches(batches):
            rows = []
            for chain in batch.to_pylist():
                word_matches = list(_WORD_PATTERN.finditer(chain["text"]))
                words = [match[0] for match in word_matches]
                source_words = _WORD_PATTERN.findall(chain["source"])
                doc, text_hash, word_offset, _ = chain["span"].values()
                source_doc, _, source_word_offset, _ = chain["source_span"].values()
                for segment in align_chain(
                    words, source_words, [Match(*match) for match in chain["matches"]]
                ):
                    start = word_matches[segment.start].start()
                    end = word_matches[segment.end - 1].end()
                    word_range = word_offset + segment.start, word_offset + segment.end
                    char_range = chain["before"] + start, chain["before"] + end
                    source_pos = source_doc, source_word_offset + segment.source_start
                    rows.append(
                        (
                            doc,
                            text_hash,
                            *word_range,
                            *char_range,
                            *source_pos,
                            segment.edits,
                        )
                    )
            yield rows

    fields_ddl = "first_word int, end_word int, start int, end int, source_doc long, source_word int, edits int"
    with_excerpts = look_up(look_up(chains, excerpts, "span"), sources, "source_span")
    return map_batches(
        with_excerpts, emit_alignments, f"doc long, edition int, {fields_ddl}"
    )


def _merge_alignments(alignments: DataFrame, min_words: int) -> DataFrame:
    """Merge each document's overlapping alignments into passages, taking the source from the longest alignment."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(
        "first_word", "end_word"
    )
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_passage_start = coalesce(col("first_word") >= prev_max_end, lit(True))
    length = col("end_word") - col("first_word")
    longest = F.min(
        struct((-length).alias("negated"), "edits", "source_doc", "source_word")
    )
    passage = struct(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("first_word").alias("first_word"),
        (F.max("end_word") - F.min("first_word")).alias("n_words"),
        key_to_doc_id(longest["source_doc"]).alias("source_doc_id"),
        longest["source_word"].alias("source_word"),
        (1 + longest["edits"] / longest["negated"]).alias("identity"),
    )
    return (
        alignments.withColumn("opens", is_passage_start)
        .withColumn("number", count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "number")
        .agg(passage.alias("passage"))
        .filter(col("passage.n_words") >= min_words)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(array_sort(collect_list("passage")).alias("passages"))
    )


def find_repeated_passages(
    docs: DataFrame, min_words: int = 50, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return the document key and ``passages`` for each document that contains duplicate passages."""
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession, "substring-dedup") as materialize:
        chains = materialize(
            _chain_anchors(_find_anchors(texts, config, materialize), config)
        )
        return stored(
            _merge_alignments(
                _align_chains(
                    chains, materialize(_extract_excerpts(texts, chains, materialize))
                ),
                min_words,
            )
        )


def _remove_passages(text: Column, passages: Column) -> Column:
    starts = array_prepend(passages["end"], 0)
    ends = array_append(passages["start"], F.length(text))
    remaining_parts = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return array_join(remaining_parts, "")


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 50, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that align with earlier documents.

    A passage is kept in the document with the smallest ``doc_id``, nulls last. Words are split on ASCII
    whitespace and compared exactly, and an alignment allows at most one edit per five words. Two columns are
    added or replaced: ``removed_words`` and ``passages``. Each passage has ``start`` and ``end`` (zero-based
    code point offsets), ``first_word``, ``n_words``, and the source and identity score of its longest alignment.

    All rows and other columns are preserved. Null and empty texts are unchanged, and long texts are searched
    in full. Repetition within a single document is not removed. Rows with the same id and text get the same
    result; different texts with the same id are ordered by hash. Empty input returns no rows.
    """
    joined = join_findings(docs, find_repeated_passages(docs, min_words, config))
    text = col("row.text")
    passages = coalesce("passages", array().cast(joined.schema["passages"].dataType))
    return unpack_row(
        joined,
        text=when(col("passages").isNull(), text).otherwise(
            _remove_passages(text_or_empty(text), passages)
        ),
        removed_words=aggregate(
            passages["n_words"], lit(0).cast("long"), lambda total, n: total + n
        ),
        passages=passages,
    )
