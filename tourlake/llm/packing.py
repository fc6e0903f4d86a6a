"""Pack tokenized documents into training sequences using the minimum bin slack heuristic."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from tourlake.llm.tasks import (
    Batches,
    batch_rows_by_bytes,
    map_batches,
    slice_batches,
    text_or_empty,
)
from tourlake.llm.tokenizing import (
    ENCODE_BYTES,
    TOKEN_ID_DTYPE,
    encoder_for,
    broadcast_tokenizer,
)

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        return Piece(
            self.doc_id,
            self.start + start,
            len(ids) // TOKEN_ID_DTYPE.itemsize,
            self.doc_tokens,
            ids,
        )


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the number of pieces of each length that best fills ``capacity`` without exceeding it.

    Bit ``s`` of ``reachable`` is set if the lengths processed so far can sum to ``s``. Each length is
    added in groups of 1, 2, 4, ... pieces (binary splitting), which covers every count. Ties favour
    lengths that appear first in ``length_counts``.
    """
    capacity_mask = (1 << capacity + 1) - 1
    reachable = 1
    history = []
    for length, available in length_counts.items():
        if reachable >> capacity:
            break
        remaining = min(available, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            history.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & capacity_mask
            remaining = remaining - group_size
            group_size = group_size * 2
    selected = Counter()
    target = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> target & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def pack_windows(
    pieces: list[Piece], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Bin-pack pieces shorter than ``capacity`` into context windows.

    Each window starts with the longest remaining piece, since it is the hardest to place later. If the
    best fit leaves more than ``max_slack`` tokens unused, the next longest piece is split to fill the window.
    """
    pieces_by_length = defaultdict(list)
    for piece in reversed(pieces):
        pieces_by_length[piece.length].append(piece)

    def count_by_length_desc() -> dict[int, int]:
        return {
            length: len(pieces_by_length[length])
            for length in sorted(pieces_by_length, reverse=True)
        }

    def pop_piece(length: int) -> Piece:
        piece = pieces_by_length[length].pop()
        length_counts[length] -= 1
        if not length_counts[length]:
            del length_counts[length], pieces_by_length[length]
        return piece

    length_counts = count_by_length_desc()
    while length_counts:
        window = [pop_piece(next(iter(length_counts)))]
        window += map(
            pop_piece,
            solve_subset_sum(length_counts, capacity - window[0].length).elements(),
        )
        slack = capacity - sum(piece.length for piece in window)
        if slack > max_slack and length_counts:
            piece = pop_piece(next(iter(length_counts)))
            window.append(piece.part(0, slack))
            pieces_by_length[piece.length - slack].append(
                piece.part(slack, piece.length)
            )
            length_counts = count_by_length_desc()
        yield window


def _pack_sequences(
    documents: Iterator[Piece], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Yield full windows immediately, then pack the remainders. Buffers less than one window per document."""
    remainders = []
    for document in documents:
        remainder_start = document.length - document.length % capacity
        for start in range(0, remainder_start, capacity):
            yield [document.part(start, start + capacity)]
        if remainder_start < document.length:
            remainders.append(document.part(remainder_start, document.length))
    yield from pack_windows(remainders, capacity, max_slack)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_id: int = 0,
    max_slack: int = 8,
    pool_documents: int = 2_000,
) -> DataFrame:
    """Tokenize ``docs`` and assign every token to one sequence of at most ``capacity`` tokens.

    Returns one row per piece, following ``PIECES_SCHEMA``: ``start`` is the piece's token offset in its
    document, ``offset`` is its offset in the sequence, and ``ids`` holds little-endian 32-bit integers.

    Documents are hash-partitioned into pools of about ``pool_documents``, and each pool is packed
    independently. This mixes sources, bounds task memory, and makes the sequences independent of the
    input partitioning, so task retries are deterministic. Sequence ids are not contiguous.

    Null or empty text produces only the EOS token. Long texts fill complete sequences before their remainder
    is packed. Every row is packed once, including rows with a null or duplicate ``doc_id``. Length ties
    are broken by ``doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    num_pools = max(1, math.ceil(docs.count() / pool_documents))

    def tokenize(batches: Batches) -> Iterator[tuple[int, Piece]]:
        for batch in slice_batches(batches, ENCODE_BYTES):
            ids, offsets = encoder_for(tokenizer.value).encode(batch["text"], eos_id)
            columns = (
                batch["pool"].to_pylist(),
                batch["doc_id"].to_pylist(),
                np.split(ids, offsets[1:-1]),
            )
            for pool_id, doc_id, token_ids in zip(*columns):
                yield pool_id, Piece(
                    doc_id, 0, len(token_ids), len(token_ids), token_ids.tobytes()
                )

    def pack_partition(batches: Batches) -> Iterator[tuple]:
        for pool_id, entries in groupby(tokenize(batches), key=lambda entry: entry[0]):
            sequence_ids, row_counter = count(pool_id << 32), count()
            # Many identical rows can skew a pool, so oversized pools are packed in chunks.
            for _, chunk in groupby(
                entries, key=lambda _: next(row_counter) // (2 * pool_documents)
            ):
                for window in _pack_sequences(
                    (document for _, document in chunk), capacity, max_slack
                ):
                    sequence_id, offset = next(sequence_ids), 0
                    for piece in window:
                        yield *piece[:-1], sequence_id, offset, piece.ids
                        offset += piece.length

    texts_df = docs.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    row_hash = xxhash64("doc_id", "text")
    pooled_df = texts_df.withColumns(
        {"order": row_hash, "pool": pmod(row_hash, num_pools)}
    )
    partitioned_df = pooled_df.repartition("pool").sortWithinPartitions(
        "pool", "doc_id", "order"
    )
    return map_batches(
        partitioned_df,
        lambda batches: batch_rows_by_bytes(pack_partition(batches)),
        PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and piece ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        token_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    )
    return pieces.groupBy("sequence_id").agg(
        padded_ids.alias("ids"),
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("offsets"),
    )
