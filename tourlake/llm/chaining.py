"""Collinear chaining of the matches between two texts, with a linear gap cost."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

_EMPTY_ENTRY = float("-inf"), -1


class Match(NamedTuple):
    """A ``length``-word match at offset ``at`` in the target (later) text and ``source_at`` in the source."""

    at: int
    source_at: int
    length: int

    @property
    def end(self) -> int:
        return self.at + self.length

    @property
    def source_end(self) -> int:
        return self.source_at + self.length


class PrefixMaxTree:
    """A sparse Fenwick tree for inclusive prefix-maximum queries over positions 1 to ``size``."""

    def __init__(self, size: int):
        self._size, self._nodes = size, {}

    def enter(self, position: int, entry: tuple[float, int]) -> None:
        while position <= self._size:
            self._nodes[position] = max(self._nodes.get(position, _EMPTY_ENTRY), entry)
            position += position & -position

    def best(self, position: int) -> tuple[float, int]:
        max_entry = _EMPTY_ENTRY
        while position:
            max_entry = max(max_entry, self._nodes.get(position, _EMPTY_ENTRY))
            position -= position & -position
        return max_entry


def merge_seeds(seeds: Iterable[tuple[int, int]], seed_words: int) -> list[Match]:
    """Merge overlapping or adjacent seeds on the same diagonal. Seeds must be sorted by target offset."""
    matches, last_by_diagonal = [], {}
    for target_start, source_start in seeds:
        match = last_by_diagonal.get(source_start - target_start)
        if match is None or match[0] + match[2] < target_start:
            matches.append(match := [target_start, source_start, 0])
            last_by_diagonal[source_start - target_start] = match
        match[2] = target_start + seed_words - match[0]
    return [Match(*match) for match in matches]


def chain_scores(
    matches: list[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and its predecessor index (-1 if none).

    A chain scores one per matched word, minus ``gap_cost`` per word skipped in either text. The gap
    penalty separates into a start term and an end term, so a sweep over the target text can keep
    completed matches in a Fenwick tree keyed by source end offset. Runs in O(n log n).
    """
    score_tree = PrefixMaxTree(max(match.source_end for match in matches))
    pending = sorted(range(len(matches)), key=lambda idx: -matches[idx].end)
    scores, predecessors = [], []
    for match in matches:
        while matches[pending[-1]].end <= match.at:
            idx = pending.pop()
            completed = matches[idx]
            adjusted_score = scores[idx] + gap_cost * (
                completed.end + completed.source_end
            )
            score_tree.enter(completed.source_end, (adjusted_score, idx))
        adjusted_score, idx = score_tree.best(match.source_at)
        gain = adjusted_score - gap_cost * (match.at + match.source_at)
        scores.append(match.length + max(gain, 0))
        predecessors.append(idx if gain > 0 else -1)
    return scores, predecessors


def build_chains(matches: list[Match], gap_cost: float) -> Iterator[list[Match]]:
    """Split matches into collinear chains, best first. Matches must be sorted by ascending ``at``."""
    if len(matches) == 1:
        yield matches
        return
    scores, predecessors = chain_scores(matches, gap_cost)
    visited = {-1}
    for idx in sorted(range(len(matches)), key=lambda idx: -scores[idx]):
        chain = []
        while idx not in visited:
            visited.add(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]
