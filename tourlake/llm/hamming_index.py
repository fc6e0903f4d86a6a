"""Multi-index search for 64-bit fingerprints within a Hamming radius."""

from functools import cache
from itertools import combinations, pairwise

import numpy as np

from tourlake.llm.arrays import concat_ranges

BITS = 64


@cache
def _bit_flip_masks(width: int, most: int) -> np.ndarray:
    """Return all ``width``-bit masks with up to ``most`` bits set."""
    bit_combinations = (
        bits for count in range(most + 1) for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint32
    )


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance ``radius`` of a query.

    By the pigeonhole principle, a matching pair differs by at most ``radius // num_blocks`` bits in at
    least one block. Each block has a sorted table that lists a fingerprint under every block value within
    that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        # Use enough blocks to cap the per-block radius at two, which keeps the tables small.
        num_blocks = max(2, radius // 3 + 1)
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(
            BITS * block // num_blocks for block in range(num_blocks + 1)
        ):
            flip_masks = _bit_flip_masks(high - low, radius // num_blocks)
            keys = (self._block(fingerprints, low, high)[:, None] ^ flip_masks).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (low, high, keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    @staticmethod
    def _block(fingerprints: np.ndarray, low: int, high: int) -> np.ndarray:
        return (fingerprints >> low & (1 << high - low) - 1).astype(np.uint32)

    def search(self, queries: np.ndarray) -> set[tuple[int, int, int]]:
        """Return the query index, fingerprint index and Hamming distance of each match."""
        matches = set()
        for low, high, keys, entries in self._tables:
            query_keys = self._block(queries, low, high)
            starts = np.searchsorted(keys, query_keys)
            counts = np.searchsorted(keys, query_keys, "right") - starts
            query_idx = np.repeat(np.arange(len(queries)), counts)
            entry_idx = entries[concat_ranges(starts, counts)]
            distances = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints[entry_idx]
            )
            is_match = distances <= self._radius
            matches.update(
                zip(
                    query_idx[is_match].tolist(),
                    entry_idx[is_match].tolist(),
                    distances[is_match].tolist(),
                )
            )
        return matches
