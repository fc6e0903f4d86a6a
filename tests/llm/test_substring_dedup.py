"""Tests for passage deduplication: seeding and chaining against brute force, and removal of injected duplicates."""

import random

import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    TextGenerator,
    make_documents_df,
    make_edge_case_rows,
    split_on_whitespace,
)
from tourlake.llm import queries
from tourlake.llm.arrays import Words
from tourlake.llm.chaining import Match, chain_scores, build_chains, merge_seeds
from tourlake.llm.substring_dedup import SeedConfig, drop_repeated_passages, minimizers


def test_minimizers_include_smallest_k_mer_of_every_window():
    generator = TextGenerator(1)
    words = Words.of(
        pa.array(
            [
                generator.text(200),
                "",
                generator.text(13),
                "la " * 70,
                generator.text(14),
            ]
        )
    )
    seeds = dict(zip(*minimizers(words, SeedConfig())))
    k_mers = dict(zip(*words.shingles(8)))
    for window in (range(start, start + 7) for start in k_mers if start + 6 in k_mers):
        assert min(k_mers[start] for start in window) in [
            seeds.get(start) for start in window
        ]
    assert len(seeds) < len(k_mers) / 3


@pytest.mark.parametrize("seed", range(5))
def test_chain_scores_match_quadratic_recurrence(seed):
    rng = random.Random(seed)
    matches = sorted(
        Match(rng.randrange(300), rng.randrange(300), rng.randint(1, 20))
        for _ in range(150)
    )
    expected = []
    for match in matches:
        gains = (
            score
            - 0.2
            * (match.at - predecessor.end + match.source_at - predecessor.source_end)
            for predecessor, score in zip(matches, expected)
            if predecessor.end <= match.at and predecessor.source_end <= match.source_at
        )
        expected.append(match.length + max([0, *gains]))
    assert chain_scores(matches, 0.2)[0] == pytest.approx(expected)
    assert (
        sorted(match for chain in build_chains(matches, 0.2) for match in chain)
        == matches
    )


def test_merges_overlapping_or_adjacent_seeds_on_same_diagonal():
    assert merge_seeds([(0, 5), (3, 8), (4, 0), (7, 12), (12, 17)], 4) == [
        (0, 5, 11),
        (4, 0, 4),
        (12, 17, 4),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_removes_only_injected_duplicate_passages(spark):
    generator = TextGenerator(2)
    passage, short_passage, left, right = (
        generator.words(count) for count in (50, 49, 40, 40)
    )
    passage_text = " ".join(passage)
    short_text = " ".join(short_passage)
    fuzzy_text = " ".join(
        [*passage[:6], "other", *passage[7:24], "new", *passage[24:43], *passage[44:]]
    )
    sources = [
        (1, f"{generator.text(90)} {passage_text} {generator.text(9)}"),
        (2, short_text),
        (3, " ".join(left)),
    ]
    sources += [
        (4, " ".join(left[-20:] + right)),
        (5, f"start {short_text} end"),
        (6, f"{generator.text(60)} " * 2),
    ]
    expected_by_row = {
        (10, f"Grüße\n{passage_text}\t\N{PALM TREE}"): ("Grüße\n\t\N{PALM TREE}", 50),
        (11, f"a {fuzzy_text} b"): ("a  b", 50),
        (12, f"{passage_text} between {passage_text}"): (" between ", 100),
        (13, " ".join(left + right)): ("", 80),
        (None, "\n".join(passage)): ("", 50),
        (9_000, make_edge_case_rows()[6][1]): ("", 120_000),
    }
    expected_by_row |= {
        (doc_id, f"{doc_id} {passage_text}"): (f"{doc_id} ", 50)
        for doc_id in range(2_000, 3_000)
    }
    unchanged = [*sources, sources[0], *make_edge_case_rows()]
    result = drop_repeated_passages(
        make_documents_df(spark, [*unchanged, *expected_by_row])
    )
    expected = [(*row, *COLLIDING_COLUMNS, 0) for row in unchanged]
    expected += [
        (doc_id, text, *COLLIDING_COLUMNS, removed)
        for (doc_id, _), (text, removed) in expected_by_row.items()
    ]
    assert_rows_equal(result.drop("passages"), expected)
    assert result.filter("doc_id = 11").first().passages == [
        (2, 2 + len(fuzzy_text), 1, 50, 1, 90, 0.94)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_job_removes_exact_duplicate_passages_and_preserves_unique_samples(
    spark, samples
):
    data_dir, first_seen = str(samples / "sf0.01"), {}
    passages = {
        row.doc_id: row.passages
        for row in queries.deduplicated_passages(spark, data_dir).collect()
    }
    assert any(passages.values())

    def find_duplicate_starts(doc, ngram_size):
        words = split_on_whitespace(doc.text)
        ngrams = enumerate(zip(*(words[offset:] for offset in range(ngram_size))))
        return [
            start
            for start, ngram in ngrams
            if first_seen.setdefault(hash(ngram), doc.doc_id) < doc.doc_id
        ]

    for doc in (
        queries.read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    ):
        removed = {
            passage.first_word + offset
            for passage in passages[doc.doc_id]
            for offset in range(passage.n_words)
        }
        assert all(
            removed.issuperset(range(start, start + 50))
            for start in find_duplicate_starts(doc, 50)
        )
        assert find_duplicate_starts(doc, 8) or not removed
