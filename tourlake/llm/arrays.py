"""Vectorized tokenization and hashing of text batches, backed by flat NumPy arrays."""

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

# Any odd number is invertible modulo 2**64. This one is 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 1 << 64)
_CACHED_POWERS = 1 << 20


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_class(b" \t\n\v\f\r")
UPPER_CASE = byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER_CASE = byte_class(b"abcdefghijklmnopqrstuvwxyz")
DIGIT = byte_class(b"0123456789")
# Treat every non-ASCII character as a letter.
LETTER = UPPER_CASE | LOWER_CASE | byte_class(bytes(range(0x80, 0x100)))
STARTS_CHARACTER = ~byte_class(bytes(range(0x80, 0xC0)))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, dtype=np.int64
) -> np.ndarray:
    """Reduce each run between consecutive ``bounds`` with ``ufunc``. Empty runs produce 0."""
    result = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    result[non_empty] = ufunc.reduceat(
        values[: bounds[-1]], bounds[non_empty], dtype=dtype
    )
    return result


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def runs_to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap ``values`` in a zero-copy Arrow binary array with one element per run."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _compute_powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, out=factors)


_cached_powers = cache(_compute_powers)


def get_powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2**64, starting with ``base**0``."""
    return (
        _cached_powers(base, _CACHED_POWERS)[:count]
        if count <= _CACHED_POWERS
        else _compute_powers(base, count)
    )


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of every prefix of ``values``, starting with the empty prefix."""
    prefixes = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, get_powers(HASH_BASE, len(values)), out=prefixes[1:])
    return np.cumsum(prefixes, out=prefixes)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit hash of each ``values[start:end]``."""
    prefixes = prefix_hashes(values)
    polynomials = (prefixes[ends] - prefixes[starts]) * get_powers(
        INVERSE_HASH_BASE, len(prefixes)
    )[starts]
    return mix64(polynomials + ((ends - starts).astype(np.uint64) << 32))


@dataclass
class Words:
    """A tokenized batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_class: np.ndarray = NOT_SPACE) -> "Words":
        """Tokenize each text into maximal runs of bytes in ``word_byte_class``."""
        data, byte_bounds = flatten_text_bytes(texts)
        in_word = word_byte_class.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        last_offsets = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(data, byte_bounds, starts, last_offsets + 1)

    @cached_property
    def bounds(self) -> np.ndarray:
        """Word offsets per text: text ``t`` spans words ``bounds[t]:bounds[t + 1]``."""
        return np.searchsorted(self.starts, self.byte_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return run_hashes(self.data, self.starts, self.ends)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return runs_to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def marks(self, byte_flags: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of each word's byte flags. Separator bytes must have no flags set."""
        bounds = np.append(self.starts, len(self.data))
        return reduce_runs(
            np.bitwise_or, byte_flags.take(self.data), bounds, byte_flags.dtype
        )

    def shingle_starts(self, size: int) -> np.ndarray:
        """Return the first word index of every ``size``-word shingle. Shingles never span texts."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every ``size``-word shingle."""
        start_indices = self.shingle_starts(size)
        return start_indices, run_hashes(
            self.hashes, start_indices, start_indices + size
        )
