"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    make_edge_case_rows,
    with_colliding_columns,
)
from tourlake.llm import queries
from tourlake.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tourlake.llm.hamming_index import HammingIndex
from tourlake.session import create_local_dataframe


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def best_similarity(text: str, item: str) -> float:
    def get_weights(words):
        shingles = Counter(zip(*(words[offset:] for offset in range(5))))
        return Counter(
            {
                shingle: count * len("".join(shingle))
                for shingle, count in shingles.items()
            }
        )

    doc_words, item_words = (
        re.findall("[a-z0-9]+", value.lower()) for value in (text, item)
    )
    starts = range(max(len(doc_words) - len(item_words), 0) + 1)
    windows = (
        get_weights(doc_words[start : start + len(item_words)]) for start in starts
    )
    return max(
        (w & get_weights(item_words)).total() / (w | get_weights(item_words)).total()
        for w in windows
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 14, 20])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=100, dtype=np.uint64)
    bit_positions = (
        rng.choice(64, i % 24, replace=False).tolist() for i in range(2_000)
    )
    flip_masks = [sum(1 << bit for bit in bits) for bits in bit_positions]
    probes = np.resize(fingerprints, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(probes[:, None] ^ fingerprints)
    expected = {
        (*pair, distances[*pair]) for pair in np.argwhere(distances <= radius).tolist()
    }
    assert HammingIndex(fingerprints, radius).search(probes) == expected


def test_finds_exact_and_near_duplicates_with_correct_similarity(spark):
    generator = TextGenerator(1)
    items = [generator.text(length) for length in range(20, 100, 2)]
    injected = [
        (item_id, generator.edited(text, n))
        for item_id, text in enumerate(items)
        for n in (0, 1, 2, 9)
    ]
    texts = [
        f"{generator.text(12)} {passage} {generator.text(12)}"
        for _, passage in injected
    ]
    pairs = enumerate(item_id for item_id, _ in injected)
    similarities = {
        (doc_id, item_id): best_similarity(texts[doc_id], items[item_id])
        for doc_id, item_id in pairs
    }
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }

    def find_matches(config):
        df = find_leaks(
            make_documents_df(spark, enumerate(texts)),
            make_benchmark_df(spark, enumerate(items)),
            config,
        )
        return {
            (row.doc_id, leak.item_id): leak.similarity
            for row in df.collect()
            for leak in row.leaks
        }

    assert (
        find_matches(MatchConfig(radius=29))
        == find_matches(MatchConfig())
        == pytest.approx(expected)
    )
    small_radius_matches = find_matches(MatchConfig(radius=14))
    assert (
        small_radius_matches.keys() <= expected.keys()
        and len(small_radius_matches) >= 0.95 * len(expected) > 70
    )


@pytest.mark.parametrize(
    "block_bytes", [600, 1 << 20], ids=["several blocks", "one block"]
)
def test_handles_edge_case_documents_and_benchmark_items(spark, block_bytes):
    generator = TextGenerator(2)
    item = generator.text(30)
    other_item = generator.text(12)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, other_item),
        (3, "two tokens"),
        (4, None),
        (5, " ? "),
    ]
    contaminated = {
        (1, f'Q: "{item.upper().replace(" ", ",\n")}"'): [1, 2],
        (2, f"{generator.text(150_000)} {item}"): [1, 2],
        (3, item.rpartition(" ")[0]): [1, 2],
        (4, f"{other_item} Two tokens. {other_item}"): [None, 3],
        (None, item): [1, 2],
    }
    clean_rows = [
        *make_edge_case_rows(),
        (5, item[: len(item) // 2]),
        (6, "two other tokens"),
    ]
    docs = make_documents_df(spark, [*contaminated, *contaminated, *clean_rows])
    result = find_leaks(docs, make_benchmark_df(spark, items), block_bytes=block_bytes)
    expected = [(doc_id, True, ids) for (doc_id, _), ids in contaminated.items()] * 2
    assert_rows_equal(
        result.drop("leaks"),
        expected + [(doc_id, False, []) for doc_id, _ in clean_rows],
    )
    assert result.filter("doc_id = 2").first().leaks[0] == (1, 150_000, 30, 0, 1.0)
    assert result.filter("doc_id = 4").first().leaks[0].first_word == 0
    assert_rows_equal(
        drop_contaminated(docs, make_benchmark_df(spark, items)),
        with_colliding_columns(clean_rows),
    )


def test_handles_empty_inputs(spark):
    assert_rows_equal(
        find_leaks(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ),
        [(1, False, [], [])],
    )
    assert (
        find_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )


def test_benchmark_leaks_match_substring_search_on_samples(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs, items = (
        queries.read_table(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (doc.doc_id, sorted(item.item_id for item in items if item.text in doc.text))
        for doc in docs
    ]
    assert any(ids for _, ids in expected)
    assert_rows_equal(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "item_ids"), expected
    )
