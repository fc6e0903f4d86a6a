"""Train word embeddings with random indexing and pool them into document vectors.

Every word has a sparse index vector with a few +1 and -1 entries, derived from its hash. Its context
vector is the sum of the index vectors of all its neighbours in the corpus.

The embedding table has a fixed number of hash buckets, regardless of the corpus. Only words with the
same shape share a bucket, so an out-of-vocabulary word still gets an informative vector.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.llm.arrays import (
    DIGIT,
    LETTER,
    NOT_SPACE,
    UPPER_CASE,
    Words,
    lengths_to_bounds,
    byte_class,
)
from tourlake.llm.tasks import Batches, map_batches, slice_batches, text_or_empty

EMBEDDING_DIM = 64
# The mean embedding, the variance around it, three adjacent-word similarity features, and the log word count.
NUM_FEATURES = EMBEDDING_DIM + 5
# Down-weight the many mean-embedding dimensions so that a network does not overfit a small labelled set.
FEATURE_WEIGHTS = np.where(np.arange(NUM_FEATURES) < EMBEDDING_DIM, 0.25, 1.0)

# The non-zero entries of an index vector. One byte of the word's hash selects the dimension of each.
_INDEX_ENTRIES = (1, 1, -1, -1)
_WORD_BATCH_SIZE = 1 << 12

# A word shape is a bitmask of its character classes: lowercase, uppercase, digits, symbols rare in prose.
_SPECIAL_CHARS = NOT_SPACE & ~LETTER & ~DIGIT & ~byte_class(b".,'-")
_SHAPE_BITS = (
    (LETTER & ~UPPER_CASE) + 2 * UPPER_CASE + 4 * DIGIT + 8 * _SPECIAL_CHARS
).astype(np.uint8)
_BUCKETS_PER_SHAPE = np.where(np.arange(16) == 1, 1 << 15, 1 << 11)
_SHAPE_OFFSETS = lengths_to_bounds(_BUCKETS_PER_SHAPE)
NUM_WORD_BUCKETS = int(_SHAPE_OFFSETS[-1])


def hash_words_to_buckets(words: Words) -> np.ndarray:
    """Return each word's row index in the embedding table."""
    shapes = words.marks(_SHAPE_BITS)
    return _SHAPE_OFFSETS[shapes] + (
        (words.hashes >> 32).view(np.int64) & _BUCKETS_PER_SHAPE[shapes] - 1
    )


def accumulate_context_vectors(sums: np.ndarray, words: Words) -> None:
    """Add both neighbours' index vectors to each word's row, rotating the right one by one dimension."""
    row_offsets = hash_words_to_buckets(words) * EMBEDDING_DIM
    starts = words.shingle_starts(2)
    hash_bytes = words.hashes.view(np.uint8).reshape(-1, 8)
    contexts = (row_offsets[starts + 1], hash_bytes[starts]), (
        row_offsets[starts],
        hash_bytes[starts + 1],
    )
    for rotation, (target_offsets, neighbour_bytes) in enumerate(contexts):
        for entry, sign in enumerate(_INDEX_ENTRIES):
            np.add.at(
                sums.reshape(-1),
                target_offsets + (neighbour_bytes[:, entry] + rotation) % EMBEDDING_DIM,
                sign,
            )


def normalize_vectors(sums: np.ndarray) -> np.ndarray:
    """L2-normalize context sums after a signed square root, which stops frequent neighbours from dominating."""
    damped = (np.sign(sums) * np.sqrt(np.abs(sums))).astype(np.float32)
    return damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1)


def learn_word_vectors(docs_df: DataFrame) -> np.ndarray:
    """Train ``NUM_WORD_BUCKETS`` embeddings on all texts. Integer sums make them independent of partitioning."""
    dim_cols = [f"d{dimension}" for dimension in range(EMBEDDING_DIM)]

    def aggregate_partition(batches: Batches):
        sums = np.zeros((NUM_WORD_BUCKETS, EMBEDDING_DIM), np.int64)
        for batch in slice_batches(batches):
            accumulate_context_vectors(sums, Words.of(batch["text"]))
        for nonzero_buckets in np.array_split(np.flatnonzero(sums.any(axis=1)), 8):
            yield {
                "row": nonzero_buckets,
                **dict(zip(dim_cols, sums[nonzero_buckets].T)),
            }

    schema = ", ".join(f"{name} long" for name in ["row", *dim_cols])
    partials_df = map_batches(
        docs_df.select(text_or_empty("text").alias("text")), aggregate_partition, schema
    )
    totals = (
        partials_df.groupBy("row")
        .agg(*(F.sum(name).cast("float").alias(name) for name in dim_cols))
        .toArrow()
    )
    sums = np.zeros((NUM_WORD_BUCKETS, EMBEDDING_DIM), np.float32)
    sums[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in dim_cols]
    )
    return normalize_vectors(sums)


def pool_text_features(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Pool each text's word vectors into a row of ``NUM_FEATURES`` values. A text with no words gets zeros."""
    words = Words.of(texts)
    features = np.zeros((len(texts), NUM_FEATURES))
    for pooled, buckets in zip(
        features, np.split(hash_words_to_buckets(words), words.bounds[1:-1])
    ):
        if not len(buckets):
            continue
        for start in range(0, len(buckets), _WORD_BATCH_SIZE):
            batch_vectors = vectors.take(
                buckets[start : start + _WORD_BATCH_SIZE + 1], axis=0
            )
            similarities = np.einsum("ij,ij->i", batch_vectors[1:], batch_vectors[:-1])
            pooled[:EMBEDDING_DIM] += batch_vectors[:_WORD_BATCH_SIZE].sum(axis=0)
            pooled[-4:-1] += (
                similarities.sum(),
                similarities @ similarities,
                np.count_nonzero(similarities > 0.999),
            )
        pooled /= len(buckets)
        pooled[EMBEDDING_DIM] = 1 - pooled[:EMBEDDING_DIM] @ pooled[:EMBEDDING_DIM]
        pooled[-1] = np.log1p(len(buckets))
    return features
