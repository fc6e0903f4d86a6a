"""Tokenize texts with a word-level cache, so each distinct word is tokenized only once.

A BPE tokenizer never merges across pre-tokenizer boundaries. Texts are split into segments at those
boundaries, and the token ids of the segments are cached and concatenated with Arrow.
"""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tourlake.llm.arrays import (
    LOWER_CASE,
    runs_to_binary_array,
    lengths_to_bounds,
    byte_class,
    flatten_text_bytes,
)
from tourlake.llm.tasks import iter_text_slices

# Token ids are serialized as binary values, each id a little-endian unsigned 32-bit integer.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Every encode call scans all cached segments, so a batch should hold a comparable amount of text.
ENCODE_BYTES = 6 << 20

_MAX_CACHE_BYTES = 48 << 20
_TOKENIZER_CALL_BYTES = 1 << 16

# UTF-8 lead bytes that never start a whitespace character.
_VISIBLE_LEAD_BYTES = byte_class(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)
_CLAUSE_END_BYTES = byte_class(b".,;:!?\n")
_PROBE_TEXT = (
    "It's a  probe, isn't it?\n\n Yes.\nNo: 12 345   ÄΣ é ́x;\t y!! 旅 行 a.b "
)


def default_tokenizer_path(file_name: str) -> str:
    """Return the path of a tokenizer file in the directory set by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` file to the executors. Its size is bounded by the vocabulary."""
    with open(path, encoding="utf-8") as tokenizer_file:
        return spark.sparkContext.broadcast(tokenizer_file.read())


class Encoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` in bounded memory.

    Word splitting is disabled if a probe text shows that the tokenizer uses context across word boundaries.
    """

    def __init__(self, definition: str, remembered_bytes: int = _MAX_CACHE_BYTES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_bytes = remembered_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)
        self._cuts_words = True
        self._cuts_words = self._keeps_word_boundaries()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the bounds of each text."""
        data, byte_bounds = flatten_text_bytes(texts)
        split_offsets = self._cuts(data, byte_bounds)
        cache_indices = self._learn(runs_to_binary_array(data, split_offsets))
        id_bytes, segment_bounds = flatten_text_bytes(self._ids.take(cache_indices))
        bounds = (
            segment_bounds[np.searchsorted(split_offsets, byte_bounds)]
            // TOKEN_ID_DTYPE.itemsize
        )
        self._forget_rare()
        return np.insert(
            id_bytes.view(TOKEN_ID_DTYPE), bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    def _keeps_word_boundaries(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = "  ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        ids, _ = self.encode(pa.array([probe]), 0)
        return (
            ids[:-1].tolist()
            == self._tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def _cuts(self, data: np.ndarray, byte_bounds: np.ndarray) -> np.ndarray:
        """Return split offsets: between texts, and before a word's leading space or trailing delimiter."""
        split_mask = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            offsets = np.flatnonzero(data[1:-1] < ord("A")) + 1
            candidates = data[offsets]
            starts_word = (candidates == ord(" ")) & _VISIBLE_LEAD_BYTES.take(
                data[offsets + 1]
            )
            split_mask[offsets] = starts_word | _CLAUSE_END_BYTES.take(
                candidates
            ) & LOWER_CASE.take(data[offsets - 1])
        split_mask[byte_bounds] = True
        return np.flatnonzero(split_mask)

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Tokenize and cache any uncached segments, and return the cache index of every segment."""
        dict_encoded = pc.dictionary_encode(segments)
        distinct_segments = dict_encoded.dictionary
        matches = (
            pc.index_in(self._pieces, distinct_segments)
            .fill_null(len(distinct_segments))
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_segments) + 1, -1, np.int32)
        cache_indices[matches] = np.arange(len(matches))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(matches) + np.arange(len(cache_misses))
        new_segments = distinct_segments.take(cache_misses)
        new_ids = [
            self._tokenize(new_segments[rows])
            for rows in iter_text_slices(new_segments, _TOKENIZER_CALL_BYTES)
        ]
        self._pieces = pa.concat_arrays([self._pieces, new_segments])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._uses = np.append(self._uses, np.zeros(len(new_segments), np.int64))
        self._uses[cache_indices[:-1]] += 1
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        """Encode segments as pre-tokenized input to avoid allocating an ``Encoding`` object for each."""
        texts = segments.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        groups = [texts[start : start + 64] for start in range(0, len(texts), 64)]
        encodings = self._tokenizer.encode_batch(
            groups, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        lengths = [
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(group))
            for group, encoding in zip(groups, encodings)
        ]
        return runs_to_binary_array(ids, lengths_to_bounds(np.concatenate(lengths)))

    def _forget_rare(self) -> None:
        while self._pieces.nbytes + self._ids.nbytes > self._remembered_bytes:
            retained_indices = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) * 3 // 4
            ]
            self._pieces, self._ids = self._pieces.take(
                retained_indices
            ), self._ids.take(retained_indices)
            self._uses = self._uses[retained_indices]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker process's encoder, whose cache is reused across its tasks."""
    return Encoder(definition)
