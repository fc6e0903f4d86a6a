"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    make_edge_case_rows,
    with_colliding_columns,
    split_on_whitespace,
)
from tourlake.llm import queries, simhash
from tourlake.llm.components import FOREST_SCHEMA, connected_components
from tourlake.llm.steps import stored
from tourlake.session import create_local_dataframe


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_roots(fingerprints, radius: int) -> dict[int, int]:
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    roots = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += [
                    other
                    for other in fingerprints
                    if ((node ^ other) % 2**64).bit_count() <= radius
                ]
    return roots


def expected_components(rows) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_component_roots(set(fingerprints), 4)
    doc_roots = sorted(
        (row[0], roots[value])
        for row, value in zip(rows, fingerprints)
        if row[0] is not None
    )
    min_doc_ids = {root: doc_id for doc_id, root in reversed(doc_roots)}
    return [
        (doc_id, f"{value:016x}", min_doc_ids.get(roots[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("points", [10, 10**5, 10**8, 10**11])
def test_changing_any_four_segments_preserves_at_least_one_grid_key(points):
    rng = random.Random(1)
    masks = simhash.grid_masks(points, 4, 2)
    for _ in range(300):
        changed_bits = sum(3 << 2 * segment for segment in rng.sample(range(32), 4))
        assert any(not mask & changed_bits for mask in masks)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("radius", "segment_bits", "tile_rows"), [(4, 2, 5), (3, 8, 1_000)]
)
def test_grid_join_preserves_connectivity_with_skewed_cells(
    spark, radius, segment_bits, tile_rows
):
    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1, 2**63] + [rng.getrandbits(64) for _ in range(20)]
    for i in range(700):
        parent = rng.choice(fingerprints) if i % 2 else 0
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 6)))
        )
    signed = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in signed], "fingerprint long"
    )
    edges_df = simhash.link_fingerprints(
        fingerprints_df, stored, radius, segment_bits, tile_rows
    )
    expected = [
        (node, root)
        for node, root in reference_component_roots(signed, radius).items()
        if node != root
    ]
    assert_rows_equal(connected_components(edges_df, stored), expected)


@pytest.mark.usefixtures("as_if_large")
def test_long_path_across_partitions_forms_one_component(spark):
    nodes = random.Random(3).sample(range(200), 200)
    edges_df = create_local_dataframe(
        spark, [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])], FOREST_SCHEMA
    )
    assert_rows_equal(
        connected_components(edges_df, stored), [(node, 0) for node in range(1, 200)]
    )


def test_groups_near_duplicates_and_edge_case_rows_and_keeps_one_per_group(spark):
    generator = TextGenerator(4)
    originals = [generator.text(400) for _ in range(5)]
    rows = [
        *enumerate(
            generator.edited(text, edits)
            for text in originals
            for edits in (0, 0, 1, 2, 3, 40)
        )
    ]
    rows += [
        *make_edge_case_rows(long_words=40_000),
        (None, originals[0].upper()),
        rows[0],
    ]
    expected = expected_components(rows)
    assert_rows_equal(
        simhash.simhash_components(make_documents_df(spark, rows)), expected
    )
    deduped = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert len(deduped) < len(rows) - 15
    assert_rows_equal(
        simhash.drop_near_duplicates(make_documents_df(spark, rows)),
        with_colliding_columns(deduped),
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.simhash_components(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_components_on_samples(spark, samples):
    data_dir = str(samples / "sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        queries.near_duplicate_groups(spark, data_dir), expected_components(rows)
    )
