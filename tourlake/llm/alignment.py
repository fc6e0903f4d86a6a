"""Wavefront (furthest-reaching diagonal) alignment of word sequences. Cost grows with the edit distance."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from tourlake.llm.chaining import Match

# Allow at most one edit per this many words, giving a sequence identity of at least 0.8.
WORDS_PER_EDIT = 5
# If the gap between two matches needs more edits than this, the texts have diverged.
_MAX_GAP_EDITS = 8
# X-drop threshold: stop extending once the score falls this far below the best score.
_MAX_DROP = 3 * WORDS_PER_EDIT


class Alignment(NamedTuple):
    """Alignment of ``words[start:end]`` to ``source[source_start:source_end]`` with at most ``edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def _wavefronts(left: Sequence, right: Sequence) -> Iterator[dict[int, int]]:
    """Yield a wavefront for 0, 1, 2, ... edits, mapping each diagonal to its furthest offset in ``left``.

    Diagonal ``d`` compares ``left[i]`` with ``right[i + d]``. The caller can prune a diagonal by
    deleting it from the yielded wavefront.
    """
    wavefront = {0: 0}
    while wavefront:
        for diagonal, offset in wavefront.items():
            max_offset = min(len(left), len(right) - diagonal)
            while offset < max_offset and left[offset] == right[offset + diagonal]:
                offset += 1
            wavefront[diagonal] = offset
        yield wavefront
        next_wavefront = {}
        for diagonal, offset in wavefront.items():
            for next_diagonal, start in (
                (diagonal, offset + 1),
                (diagonal - 1, offset + 1),
                (diagonal + 1, offset),
            ):
                if (
                    start <= len(left)
                    and start + next_diagonal <= len(right)
                    and start > next_wavefront.get(next_diagonal, -1)
                ):
                    next_wavefront[next_diagonal] = start
        wavefront = next_wavefront


def edit_distance(left: Sequence, right: Sequence, max_edits: int | None = None) -> int:
    """Return the Levenshtein distance between two sequences, or ``max_edits + 1`` if it exceeds the limit."""
    for edits, wavefront in enumerate(_wavefronts(left, right)):
        if wavefront.get(len(right) - len(left)) == len(left):
            break
        if edits == max_edits:
            return max_edits + 1
    return edits


def extend(left: Sequence, right: Sequence) -> tuple[int, int, int]:
    """Return (left length, right length, edits) for the best prefix alignment found by X-drop extension."""
    best_score, best_extension = 0, (0, 0, 0)
    for edits, wavefront in enumerate(_wavefronts(left, right)):
        for diagonal, offset in list(wavefront.items()):
            score = min(offset, offset + diagonal) - edits * WORDS_PER_EDIT
            if score > best_score:
                best_score = score
                best_extension = (offset, offset + diagonal, edits)
            elif score <= best_score - _MAX_DROP:
                del wavefront[diagonal]
    return best_extension


def _bridge_gaps(
    words: Sequence, source: Sequence, chain: Sequence[Match]
) -> Iterator[Alignment]:
    """Verify each match against the actual words and merge matches whose gaps are within the edit limit."""
    segment = None
    for match in chain:
        if words[match.at : match.end] != source[match.source_at : match.source_end]:
            continue
        if segment:
            max_edits = min(
                _MAX_GAP_EDITS,
                (match.end - segment.start) // WORDS_PER_EDIT - segment.edits,
            )
            gaps = (
                words[segment.end : match.at],
                source[segment.source_end : match.source_at],
            )
            edits = edit_distance(*gaps, max_edits)
            if edits <= max_edits:
                segment = segment._replace(
                    end=match.end,
                    source_end=match.source_end,
                    edits=segment.edits + edits,
                )
                continue
            yield segment
        segment = Alignment(match.at, match.end, match.source_at, match.source_end, 0)
    if segment:
        yield segment


def align_chain(
    words: Sequence, source: Sequence, chain: Sequence[Match]
) -> Iterator[Alignment]:
    """Yield the aligned segments of a match chain, each extended in both directions to maximize its score."""
    for start, end, source_start, source_end, edits in _bridge_gaps(
        words, source, chain
    ):
        backward_len, source_backward_len, backward_edits = extend(
            words[:start][::-1], source[:source_start][::-1]
        )
        forward_len, source_forward_len, forward_edits = extend(
            words[end:], source[source_end:]
        )
        edits += backward_edits + forward_edits
        yield Alignment(
            start - backward_len,
            end + forward_len,
            source_start - source_backward_len,
            source_end + source_forward_len,
            edits,
        )
