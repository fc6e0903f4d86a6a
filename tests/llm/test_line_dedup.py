"""Tests for line deduplication against a brute-force pairwise reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    TextGenerator,
    make_documents_df,
    make_edge_case_rows,
    split_on_whitespace,
)
from tourlake.llm import queries
from tourlake.llm.alignment import edit_distance
from tourlake.llm.arrays import Words
from tourlake.llm.line_dedup import drop_repeated_lines, segment_keys, variant_keys

LINE = st.lists(st.sampled_from("ab"), min_size=1, max_size=8)


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_dedup(rows, max_edits: int) -> list[tuple]:
    def is_near_duplicate(line, other):
        left = split_on_whitespace(line)
        right = split_on_whitespace(other)
        comparable = (
            min(len(left), len(right)) >= 6 and len(set(left) - set(right)) <= max_edits
        )
        return (
            line == other
            or max_edits
            and comparable
            and levenshtein(left, right) <= max_edits
        )

    seen_lines, result = [], []
    for doc_id, text in rows:
        removed, lines = [], text.split("\n")
        for line_index, line in enumerate(lines):
            if split_on_whitespace(line) and any(
                is_near_duplicate(line, other) for other in seen_lines
            ):
                removed.append(line_index)
            seen_lines.append(line)
        result.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                removed,
            )
        )
    return result


@settings(deadline=None, max_examples=600)
@given(LINE, LINE, st.integers(1, 2))
def test_lines_share_variant_key_iff_within_edit_distance(left, right, bound):
    words = Words.of(pa.array([" ".join(left), " ".join(right)]))
    distance = levenshtein(left, right)
    hashes = np.split(words.hashes, [len(left)])
    variants = [set(np.concatenate([*variant_keys(line, bound)])) for line in hashes]
    assert bool(variants[0] & variants[1]) == (distance <= bound)
    assert edit_distance(left, right) == distance
    assert edit_distance(left, right, bound) == min(distance, bound + 1)


@pytest.mark.parametrize("bound", [1, 2, 3])
def test_near_duplicate_lines_always_share_segment_key(bound):
    generator = TextGenerator(bound)
    lines = [generator.text(generator.draw.randint(4, 16)) for _ in range(20_000)]
    edited_lines = [
        generator.edited(line, generator.draw.randint(0, bound)) for line in lines
    ]
    keys = [
        segment_keys(Words.of(pa.array(batch)), bound, 1).to_pylist()
        for batch in (lines, edited_lines)
    ]
    assert all(set(left) & set(right) for left, right in zip(*keys))


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_keeps_first_occurrence_of_near_duplicate_lines(spark, max_edits):
    generator = TextGenerator(5)
    lines = [generator.text(length) for length in (4, 5, 6, 7, 9, 14, 30)]

    def make_line() -> str:
        edited = generator.edited(
            generator.draw.choice(lines), generator.draw.randrange(4)
        )
        return generator.draw.choice(
            [edited, edited, edited.replace(" ", "  "), generator.text(8), "", " "]
        )

    rows = [
        (doc_id, "\n".join(make_line() for _ in range(5))) for doc_id in range(-5, 45)
    ]
    result = drop_repeated_lines(make_documents_df(spark, rows), max_edits).drop(
        *COLLIDING_COLUMNS
    )
    assert_rows_equal(result, brute_force_dedup(rows, max_edits))


@pytest.mark.usefixtures("as_if_large")
def test_preserves_edge_case_rows_alongside_skewed_near_duplicates(spark):
    edge_rows = make_edge_case_rows()
    long_line = edge_rows[6][1].partition("\n")[0]
    skewed_rows = [
        (2_000 + number, f"posted on the forum by user{number}")
        for number in range(3_000)
    ]
    rows = [
        *edge_rows,
        *skewed_rows,
        skewed_rows[0],
        skewed_rows[1],
        (None, f"new\nchanged {long_line}"),
    ]
    expected = [(*row, []) for row in [*edge_rows, skewed_rows[0], skewed_rows[0]]] + [
        (None, "new", [1])
    ]
    expected += [(doc_id, "", [0]) for doc_id, _ in [*skewed_rows[1:], skewed_rows[1]]]
    result = drop_repeated_lines(make_documents_df(spark, rows))
    assert_rows_equal(
        result,
        [
            (doc_id, text, *COLLIDING_COLUMNS, removed)
            for doc_id, text, removed in expected
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_job_removes_all_duplicate_lines_from_samples(spark, samples):
    rows = queries.deduplicated_lines(spark, str(samples / "sf0.001")).collect()
    lines = [line for row in rows for line in row.text.split("\n") if line]
    assert len(rows) == 200
    assert (
        len(set(lines)) == len(lines) > sum(len(row.removed_lines) for row in rows) > 0
    )
