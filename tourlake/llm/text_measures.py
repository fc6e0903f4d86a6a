"""Exact word- and line-level metrics over full texts, used as inputs to the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tourlake.llm.arrays import (
    LETTER,
    LOWER_CASE,
    NOT_SPACE,
    STARTS_CHARACTER,
    UPPER_CASE,
    Words,
    byte_class,
    reduce_runs,
)

# Words are split on ASCII whitespace, and lines on line feeds.
TEXT_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three that occurs more than once",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that start like a list item",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words with a letter from A to Z and none from a to z",
    "n_top_word": "uses of the most frequent word",
    "n_replaced": "characters U+FFFD, which a wrong charset leaves",
}

_SYMBOL = byte_class(b"#*$%&|<>")
_HAS_LETTER, _HAS_LOWER, _HAS_UPPER = 1, 2, 4
_LETTER_FLAGS = (
    LETTER * _HAS_LETTER + LOWER_CASE * _HAS_LOWER + UPPER_CASE * _HAS_UPPER
).astype(np.uint8)


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode ``values`` as zero-based integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize(left << 32 | right)


def _compute_word_metrics(words: Words) -> dict[str, np.ndarray]:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return reduce_runs(np.add, mask, words.bounds)

    word_ids = _factorize_pairs(words.text_of, _factorize(words.values()))
    starts = words.shingle_starts(3)
    trigram_ids = _factorize_pairs(
        _factorize_pairs(word_ids[starts], word_ids[starts + 1]), word_ids[starts + 2]
    )
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    letter_flags = words.marks(_LETTER_FLAGS)
    return {
        "n_words": words.counts,
        "word_chars": reduce_runs(
            np.add, (NOT_SPACE & STARTS_CHARACTER).take(words.data), words.byte_bounds
        ),
        "n_symbols": reduce_runs(np.add, _SYMBOL.take(words.data), words.byte_bounds),
        "n_repeat_words": count_per_text(in_repeated_trigram),
        "n_letter_words": count_per_text(letter_flags > 0),
        "n_capital_words": count_per_text(letter_flags == _HAS_LETTER | _HAS_UPPER),
        "n_top_word": reduce_runs(
            np.maximum, np.bincount(word_ids)[word_ids], words.bounds
        ),
    }


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    trimmed = pc.ascii_trim_whitespace(lines)

    def count_per_text(mask: pa.Array) -> np.ndarray:
        return np.bincount(
            text_indices[mask.to_numpy(zero_copy_only=False)], minlength=len(texts)
        )

    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(_factorize_pairs(text_indices, _factorize(lines)), return_index=True)[
            1
        ]
    ] = False
    is_nonblank = pc.not_equal(trimmed, "")
    return {
        "n_lines": count_per_text(is_nonblank),
        "n_dup_lines": count_per_text(pc.and_(is_nonblank, is_duplicate)),
        "n_bullet_lines": count_per_text(pc.match_substring_regex(trimmed, "^[-*•] ")),
        "n_ellipsis_lines": count_per_text(
            pc.or_(pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…"))
        ),
    }


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute all ``TEXT_METRICS`` for each text."""
    metrics = _compute_word_metrics(Words.of(texts)) | _compute_line_metrics(texts)
    metrics["n_replaced"] = pc.count_substring(texts, "�").to_numpy()
    return pa.StructArray.from_arrays(
        [metrics[name].astype(np.int64) for name in TEXT_METRICS], list(TEXT_METRICS)
    )
