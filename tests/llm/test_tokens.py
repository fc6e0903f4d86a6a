"""Tests for tokenization, sequence packing and token files, using direct tokenizer output as the reference."""

import json
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.corpus import TextGenerator, make_documents_df, make_edge_case_rows
from tourlake.llm import packing, queries, token_files
from tourlake.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from tourlake.llm.tokenizing import Encoder, default_tokenizer_path

FRAGMENTS = [
    "a",
    "Ab",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    ",",
    "!",
    "7",
    "ä",
    "Σ",
    "旅",
    "<|endoftext|>",
]
FRAGMENTS += (
    "\N{NO-BREAK SPACE}\N{EM SPACE}\x85\x1c\N{COMBINING ACUTE ACCENT}\N{PALM TREE}"
)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path(name))


@cache
def forgetful_encoder(name: str) -> Encoder:
    return Encoder(tokenizer(name).to_str(), remembered_bytes=2_000)


def expected_token_bytes(name: str, text: str | None, eos_id: int) -> bytes:
    ids = tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, eos_id], "<u4").tobytes()


def make_variable_length_rows() -> list[tuple]:
    generator = TextGenerator(3)
    texts = (generator.text(generator.draw.randrange(60)) for _ in range(300))
    return [*enumerate(texts), *make_edge_case_rows(long_words=8_000)]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_full_text_tokenization(name, texts):
    ids, offsets = forgetful_encoder(name).encode(pa.array(texts), 7)
    encoded = [token_ids.tobytes() for token_ids in np.split(ids, offsets[1:-1])]
    assert encoded == [expected_token_bytes(name, text, 7) for text in texts]


def test_context_dependent_tokenizer_falls_back_to_full_text():
    config = json.loads(tokenizer(PACKING_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(config)).encode(pa.array(["one, two"]), 0)
    assert (
        ids[:-1].tolist()
        == Tokenizer.from_str(json.dumps(config)).encode("one, two").ids
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 12), max_size=9), st.integers(0, 40))
def test_subset_sum_minimizes_slack(lengths, capacity):
    selected = packing.solve_subset_sum(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


@pytest.mark.parametrize(
    ("max_slack", "expected"), [(10, [[7, 3], [7], [6]]), (1, [[7, 3], [7, 3], [3]])]
)
def test_piece_is_split_only_when_gap_exceeds_max_slack(max_slack, expected):
    pieces = [
        packing.Piece(length, 0, length, length, bytes(4 * length))
        for length in (3, 6, 7, 7)
    ]
    windows = packing.pack_windows(pieces, 10, max_slack)
    assert [[piece.length for piece in window] for window in windows] == expected


def sequence_lengths(pieces) -> dict[int, int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_each_token_is_packed_exactly_once_regardless_of_partitioning(spark):
    rows = make_variable_length_rows() + [(5_000, "a flood of one row")] * 250
    docs = make_documents_df(spark, rows)
    path = default_tokenizer_path(PACKING_TOKENIZER)
    packed_df = packing.pack_documents(docs, path, capacity=64, pool_documents=100)
    pieces = packed_df.collect()

    def explode_tokens(doc_id, start, ids):
        return [
            (doc_id, *indexed_token)
            for indexed_token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        ]

    actual_counts = Counter(
        token
        for piece in pieces
        for token in explode_tokens(piece.doc_id, piece.start, piece.ids)
    )
    expected = (
        explode_tokens(doc_id, 0, expected_token_bytes(PACKING_TOKENIZER, text, 0))
        for doc_id, text in rows
    )
    assert actual_counts == Counter(token for tokens in expected for token in tokens)
    assert max(sequence_lengths(pieces).values()) == 64
    assert_rows_equal(
        packing.pack_documents(
            docs.repartition(5), path, capacity=64, pool_documents=100
        ),
        pieces,
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 64, pad_id=9).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids.startswith(piece.ids, 4 * piece.offset)
            and piece.offset in sequence.offsets
        )
        assert sequence.ids[4 * sequence.n_tokens :] == b"\x09\0\0\0" * (
            64 - sequence.n_tokens
        )


def test_packing_job_pads_samples_by_less_than_one_percent(spark, samples):
    data_dir = str(samples / "sf0.001")
    docs = queries.read_table(spark, data_dir, "documents").collect()
    token_bytes = {
        doc.doc_id: expected_token_bytes(PACKING_TOKENIZER, doc.text, 0) for doc in docs
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        )
        assert 4 * piece.doc_tokens == len(token_bytes[piece.doc_id])
    lengths = sequence_lengths(pieces).values()
    assert max(lengths) == 1_024
    assert (
        sum(map(len, token_bytes.values())) / 4
        == sum(lengths)
        > 0.99 * 1_024 * len(lengths)
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=40))
def test_plane_encoding_round_trips(plane_bits, ids):
    planes = token_files.to_planes(np.array(ids), plane_bits)
    assert (
        len(planes) == 32 // plane_bits
        and token_files.from_planes(planes, len(ids)).tolist() == ids
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_store_round_trips_all_rows_in_doc_id_order(spark, tmp_path, plane_bits):
    rows = make_variable_length_rows()
    path = str(tmp_path / "my störe")
    random.Random(1).shuffle(rows)
    docs = make_documents_df(spark, rows)
    token_files.write_token_store(
        docs, path, default_tokenizer_path(STORE_TOKENIZER), 1, 500, plane_bits
    )
    stored_rows = token_files.read_token_store(spark, path).orderBy("start").collect()
    expected = [
        (doc_id, expected_token_bytes(STORE_TOKENIZER, text, 1))
        for doc_id, text in rows
    ]
    assert_rows_equal([(row.doc_id, row.ids) for row in stored_rows], expected)
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*sorted_doc_ids, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert len(list(Path(path).glob("shards/*.bin"))) > 1
    index_df = token_files.read_document_index(spark, path).filter("doc_id = 123")
    assert_rows_equal(
        token_files.read_token_store(spark, path, index_df),
        [stored_rows[sorted_doc_ids.index(123)]],
    )


def test_token_store_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    docs = make_documents_df(spark, [(1, TextGenerator(1).text(500))])
    write_args = (
        docs,
        str(tmp_path / "store"),
        default_tokenizer_path(STORE_TOKENIZER),
        1,
    )
    token_files.write_token_store(*write_args)
    with pytest.raises(FileExistsError):
        token_files.write_token_store(*write_args)
    [shard] = tmp_path.glob("store/shards/*.bin")
    content = bytearray(shard.read_bytes())
    content[100] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PythonException, match="ZstdError"):
        token_files.read_token_store(spark, write_args[1]).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs = make_documents_df(spark, [])
    path = default_tokenizer_path(STORE_TOKENIZER)
    token_files.write_token_store(docs, str(tmp_path / "store"), path, 1)
    assert token_files.read_token_store(spark, str(tmp_path / "store")).collect() == []
    assert packing.pack_documents(docs, path).collect() == []


def test_token_store_job_round_trips_samples(spark, samples):
    data_dir = str(samples / "sf0.001")
    expected = []
    start = 0
    for doc in (
        queries.read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    ):
        token_bytes = expected_token_bytes(STORE_TOKENIZER, doc.text, 1)
        expected.append(
            (doc.doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        start += len(token_bytes) // 4
    assert_rows_equal(queries.stored_tokens(spark, data_dir), expected)
