"""Detect benchmark contamination in documents using sliding-window SimHash.

For each item length, a window of that length slides over each text. Its fingerprint is looked up in a
multi-index of the items' fingerprints, and each candidate is verified by the exact weighted Jaccard
similarity of the shingles. Both steps weight a shingle by the byte length of its words: long words tend
to be rarer and more informative, and this requires no corpus statistics.

The search never shuffles the documents. Instead, the benchmark is broadcast in blocks of bounded size.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_count,
    split,
    xxhash64,
)

from tourlake.llm.arrays import DIGIT, LETTER, Words, lengths_to_bounds, concat_ranges
from tourlake.llm.hamming_index import BITS, HammingIndex
from tourlake.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    Materializer,
    document_key,
    select_keyed_texts,
    look_up,
    stored,
    unpack_row,
    join_findings,
    workspace,
)
from tourlake.llm.tasks import Batches, map_batches, slice_batches, text_or_empty

# A benchmark item as (item_id, text).
Item = tuple[int | None, str]

LEAK_TYPE = "struct<item_id long, first_word long, n_words long, distance int, similarity double>"

# Per-item index overhead, expressed as the equivalent number of text bytes.
_ITEM_BYTES = 200
_PREFILTER_BITS = 22
_WINDOWS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class MatchConfig:
    """Shingle size and thresholds for leak detection.

    An exact copy of an item has Hamming distance 0. At similarity 0.8, the distance averages 10, exceeds
    14 about 5% of the time and exceeds 20 less than 0.1% of the time. The large radius is cheap because
    only windows that are mostly benchmark text pass the prefilter and reach the index.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 20


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words, so matching ignores case and ASCII punctuation."""
    return Words.of(pc.utf8_lower(texts), LETTER | DIGIT)


class Shingles(NamedTuple):
    """Weighted shingles for a batch of texts. Text ``t`` spans shingles ``bounds[t]:bounds[t + 1]``."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, size: int) -> "Shingles":
        starts, hashes = words.shingles(size)
        cum_bytes = lengths_to_bounds(words.ends - words.starts)
        return cls(
            hashes,
            cum_bytes[starts + size] - cum_bytes[starts],
            np.searchsorted(starts, words.bounds),
        )

    def bag(self, start: int, end: int) -> Counter[int]:
        """Return the total weight of each distinct shingle in a window."""
        bag = Counter()
        for shingle, weight in zip(
            self.hashes[start:end].tolist(), self.weights[start:end].tolist()
        ):
            bag[shingle] += weight
        return bag

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash using prefix sums over only the covered shingles.

        Windows must be in ascending order.
        """
        new_counts = ends - np.maximum(starts, np.append(0, ends[:-1]))
        covered = concat_ranges(ends - new_counts, new_counts)
        compact_ends = np.cumsum(new_counts)
        signs = (
            2
            * np.unpackbits(self.hashes[covered].view(np.uint8))
            .view(np.int8)
            .reshape(-1, BITS)
            - 1
        )
        cum_votes = np.zeros((len(covered) + 1, BITS), np.int64)
        np.cumsum(signs * self.weights[covered, None], axis=0, out=cum_votes[1:])
        return np.packbits(
            cum_votes[compact_ends] > cum_votes[compact_ends - (ends - starts)]
        ).view(np.uint64)


class ItemIndex:
    """A SimHash index of benchmark items that share the same shingle size."""

    def __init__(self, items: Sequence[Item], shingle_words: int, config: MatchConfig):
        self._shingle_words = shingle_words
        self._min_similarity = config.min_similarity
        self._ids, texts = zip(*items)
        self._items = Shingles.of(
            extract_normalized_words(pa.array(texts)), shingle_words
        )
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._items.hashes >> BITS - _PREFILTER_BITS] = True
        self._by_length = {}
        bounds = self._items.bounds
        for length in np.unique(np.diff(bounds)).tolist():
            item_indices = np.flatnonzero(np.diff(bounds) == length)
            fingerprints = self._items.fingerprints(
                bounds[item_indices], bounds[item_indices + 1]
            )
            self._by_length[length] = item_indices.tolist(), HammingIndex(
                fingerprints, config.radius
            )

    def leaks(self, words: Words) -> Iterator[tuple[int, tuple]]:
        """Yield the text index and a ``LEAK_TYPE`` tuple for the best match of each item in each text."""
        shingles = Shingles.of(words, self._shingle_words)
        best_matches = {}
        for length, starts, ends in self._windows(shingles):
            item_indices, index = self._by_length[length]
            for window_idx, entry_idx, distance in index.search(
                shingles.fingerprints(starts, ends)
            ):
                start = int(starts[window_idx])
                end = int(ends[window_idx])
                item_idx = item_indices[entry_idx]
                window_bag = shingles.bag(start, end)
                item_bag = self._items.bag(*self._items.bounds[item_idx : item_idx + 2])
                similarity = (window_bag & item_bag).total() / (
                    window_bag | item_bag
                ).total()
                if similarity >= self._min_similarity:
                    text_idx = int(np.searchsorted(shingles.bounds, start, "right")) - 1
                    rank = (
                        -similarity,
                        start - int(shingles.bounds[text_idx]),
                        end - start,
                        distance,
                    )
                    best_matches[text_idx, item_idx] = min(
                        best_matches.get((text_idx, item_idx), rank), rank
                    )
        for (text_idx, item_idx), (
            neg_similarity,
            first_word,
            length,
            distance,
        ) in best_matches.items():
            yield text_idx, (
                self._ids[item_idx],
                first_word,
                length + self._shingle_words - 1,
                distance,
                -neg_similarity,
            )

    def _windows(
        self, shingles: Shingles
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield candidate windows for each item length. A shorter text is treated as a single window.

        The fraction of a window's weight that occurs anywhere in the benchmark is an upper bound on its
        similarity to any item. Windows whose bound is below the threshold are pruned before fingerprinting.
        """
        hit_mask = self._sieve[shingles.hashes >> BITS - _PREFILTER_BITS]
        hits = np.flatnonzero(hit_mask)
        lookback = np.minimum(np.diff(hits, prepend=-1), max(self._by_length))
        candidate_starts = concat_ranges(hits - lookback + 1, lookback)
        cum_weight = lengths_to_bounds(shingles.weights)
        cum_hit_weight = lengths_to_bounds(shingles.weights * hit_mask)
        for offset in range(0, len(candidate_starts), _WINDOWS_PER_BATCH):
            starts = candidate_starts[offset : offset + _WINDOWS_PER_BATCH]
            text_indices = np.searchsorted(shingles.bounds, starts, "right") - 1
            is_text_start = starts == shingles.bounds[text_indices]
            text_ends = shingles.bounds[text_indices + 1]
            for length in self._by_length:
                ends = np.minimum(starts + length, text_ends)
                hit_ratio = (cum_hit_weight[ends] - cum_hit_weight[starts]) / (
                    cum_weight[ends] - cum_weight[starts]
                )
                is_candidate = (is_text_start | (ends - starts == length)) & (
                    hit_ratio >= self._min_similarity
                )
                if is_candidate.any():
                    yield length, starts[is_candidate], ends[is_candidate]


def _build_indexes(items: Sequence[Item], config: MatchConfig) -> list[ItemIndex]:
    """Build one index per shingle size. Items shorter than a shingle use their word count as the size."""
    items_by_size = defaultdict(list)
    for item, word_count in zip(
        items,
        extract_normalized_words(
            pa.array([text for _, text in items], pa.string())
        ).counts,
    ):
        items_by_size[min(int(word_count), config.shingle_words)].append(item)
    return [
        ItemIndex(group, size, config) for size, group in items_by_size.items() if size
    ]


def _iter_item_blocks(items_df: DataFrame, block_bytes: int) -> Iterator[list[Item]]:
    """Yield hash-partitioned blocks of items, each at most ``block_bytes`` excluding its largest item."""
    item_size = octet_length("text") + _ITEM_BYTES
    num_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        sizes_df = items_df.groupBy(block_id).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        max_block_size = sizes_df.agg(F.max("size")).first()[0] or 0
        if max_block_size <= block_bytes:
            break
        num_blocks = math.ceil(1.25 * num_blocks * max_block_size / block_bytes)
    for i in range(num_blocks):
        yield list(map(tuple, items_df.filter(block_id == i).collect()))


def _search_items(
    texts_df: DataFrame,
    items: list[Item],
    config: MatchConfig,
    materialize: Materializer,
) -> DataFrame:
    broadcast_items = texts_df.sparkSession.sparkContext.broadcast(items)

    def scan_partition(batches: Batches):
        indexes = _build_indexes(broadcast_items.value, config)
        for batch in slice_batches(batches):
            words = extract_normalized_words(batch["text"])
            leaks = (leak for index in indexes for leak in index.leaks(words))
            yield [
                (
                    batch["doc"][text_idx].as_py(),
                    batch["edition"][text_idx].as_py(),
                    leak,
                )
                for text_idx, leak in leaks
            ]

    leaks_df = materialize(
        map_batches(
            texts_df, scan_partition, f"doc long, edition int, leak {LEAK_TYPE}"
        )
    )
    broadcast_items.unpersist()
    return leaks_df


def _find_document_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig, block_bytes: int
) -> DataFrame:
    """Return the key columns and ``leaks`` of each contaminated document."""
    if config.min_similarity <= 0:
        raise ValueError("min_similarity must be positive")
    with workspace(docs_df.sparkSession, "decontamination") as materialize:
        columns = col("item_id").cast("long"), text_or_empty("text").alias("text")
        items_df = materialize(benchmark_df.select(*columns).distinct())
        block_dfs = [
            _search_items(select_keyed_texts(docs_df), block, config, materialize)
            for block in _iter_item_blocks(items_df, block_bytes)
        ]
        leaks_df = reduce(lambda left, right: left.union(right), block_dfs)
        return stored(
            leaks_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                array_sort(collect_set("leak")).alias("leaks")
            )
        )


def with_line_dedup_variants(benchmark_df: DataFrame, min_words: int = 8) -> DataFrame:
    """Extend the benchmark with item fragments that may remain in a document after line deduplication.

    The variants of a multi-line item are each individual line, and its first and last lines joined.
    Variants with fewer than ``min_words`` words are dropped.
    """
    lines = split("text", "\n")
    variants = array_append(lines, concat_ws(" ", lines[0], element_at(lines, -1)))
    items_df = benchmark_df.select("item_id", "text")
    variants_df = items_df.filter(F.size(lines) > 1).select(
        "item_id", explode(variants).alias("text")
    )
    return items_df.union(
        variants_df.filter(regexp_count("text", lit(r"[\p{L}\p{N}]+")) >= min_words)
    )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``leaks`` for each row of ``docs_df``.

    ``leaks`` holds the most similar window for each matched item, with ties broken by earliest position.
    Every window within the Hamming radius that meets the similarity threshold is detected. The corpus is
    scanned once per benchmark block of about ``block_bytes``; the block size does not affect the result.

    Null or empty document and item texts never match. Long texts are searched in full. Items shorter
    than a shingle require a word-for-word match. Null IDs and duplicate documents are preserved, while
    duplicate items count once. Other columns are ignored. An empty benchmark marks all documents as
    clean, and an empty ``docs_df`` returns no rows.
    """
    contaminated_df = _find_document_leaks(docs_df, benchmark_df, config, block_bytes)
    joined_df = look_up(
        docs_df.select("doc_id", *document_key()),
        contaminated_df,
        list(DOCUMENT_KEY_COLUMNS),
        "left",
    )
    leaks = coalesce("leaks", array().cast(f"array<{LEAK_TYPE}>"))
    return joined_df.select(
        "doc_id",
        (F.size(leaks) > 0).alias("contaminated"),
        leaks["item_id"].alias("item_ids"),
        leaks.alias("leaks"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop the rows of ``docs_df`` that ``find_leaks`` flags as contaminated, preserving all columns."""
    contaminated_df = _find_document_leaks(
        docs_df, benchmark_df, config, block_bytes
    ).select(*DOCUMENT_KEY_COLUMNS, lit(True).alias("leaks"))
    return unpack_row(
        join_findings(docs_df, contaminated_df).filter(col("leaks").isNull())
    )
