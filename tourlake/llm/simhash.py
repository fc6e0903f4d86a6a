"""SimHash near-duplicate detection, using a grid range join on per-segment bit counts.

Each fingerprint is split into segments, and each segment's popcount becomes one coordinate of a point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints. The join finds all candidate pairs within the
radius, which are then verified against the full fingerprints.

A point is packed into 64 bits, with each coordinate unary-encoded in the low bits of its segment. The
Manhattan distance is then the popcount of an XOR, and a grid cell is the point with a bitmask applied.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched, combinations, islice
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tourlake.llm.components import FOREST_SCHEMA, connected_components, spanning_stars
from tourlake.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    Materializer,
    document_key,
    look_up,
    look_up_few,
    stored,
    unpack_row,
    join_findings,
    workspace,
)
from tourlake.llm.tasks import Batches, map_batches, map_texts, rebatch_by_key

BITS = 64
SEED = 42

_SHINGLES_PER_BATCH = 1 << 15
_LINKS_PER_BATCH = 1 << 20
# Shuffling and sorting a row takes about as long as comparing this many pairs of points.
_PAIRS_PER_ROW = 100


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in batched(map(b" ".join, zip(*shifted_words)), _SHINGLES_PER_BATCH):
        hashes = np.array(
            [xxh64_intdigest(shingle, SEED) for shingle in shingles], ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(shingles)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def embed_fingerprint(fingerprint: Column, segment_bits: int) -> Column:
    """Map a fingerprint to a point whose coordinates are its unary-encoded segment popcounts."""
    one = lit(1).cast("long")
    mask = (1 << segment_bits) - 1
    coordinates = []
    for offset in range(0, BITS, segment_bits):
        set_bits = bit_count(shiftrightunsigned(fingerprint, offset).bitwiseAND(mask))
        coordinates.append(
            shiftleft(call_function("shiftleft", one, set_bits) - 1, offset)
        )
    return reduce(lambda point, coordinate: point.bitwiseOR(coordinate), coordinates)


def grid_masks(n_points: int, radius: int, segment_bits: int) -> list[int]:
    """Return one axis bitmask per grid, such that any two points within ``radius`` share a cell in some grid.

    The axes are split into groups, and a near pair differs in at most ``radius`` of them. There is one grid
    for each way of omitting that many groups. More groups mean more grids but sparser cells, so the group
    count is chosen to minimize the estimated cost for ``n_points``. The choice does not affect the pairs found.
    """
    n_axes = BITS // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(n_groups: int) -> float:
        points_per_cell = n_points * collision_prob ** (
            n_axes * (n_groups - radius) / n_groups
        )
        return math.comb(n_groups, radius) * (_PAIRS_PER_ROW + points_per_cell / 2)

    n_groups = min(range(radius + 1, n_axes + 1), key=estimate_cost)
    mask = (1 << segment_bits) - 1
    group_masks = [
        sum(mask << axis * segment_bits for axis in range(g, n_axes, n_groups))
        for g in range(n_groups)
    ]
    masks = [
        reduce(or_, subset) for subset in combinations(group_masks, n_groups - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(
    cells: DataFrame, tile_rows: int, materialize: Materializer
) -> DataFrame:
    """Assign rows to tiles of bounded size, such that any two rows in the same cell share a tile.

    Most cells map to a single tile. A skewed cell is hashed into blocks, with one tile per pair of blocks.
    """
    n_blocks = ceil(count("*") / tile_rows).alias("blocks")
    skewed_cells = materialize(
        cells.groupBy("cell").agg(n_blocks).filter(col("blocks") > 2)
    )
    replicated = look_up_few(cells, skewed_cells, "cell", "left").select(
        "*",
        pmod(xxhash64("fingerprint"), "blocks").alias("own"),
        explode_outer(sequence(lit(0), col("blocks") - 1)).alias("other"),
    )
    tile = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    paired = replicated.filter(col("blocks").isNull() | (col("own") != col("other")))
    return paired.select(tile.alias("tile"), "fingerprint")


def _find_near_pairs(batch: pa.RecordBatch, radius: int) -> Iterator[np.ndarray]:
    """Yield fingerprint pairs within ``radius`` by comparing rows of the same tile at increasing offsets."""
    tiles, points, fingerprints = (
        batch[name].to_numpy() for name in ("tile", "point", "fingerprint")
    )

    def filter_by_radius(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return indices[
            np.bitwise_count(
                (values[indices] ^ values[indices + offset]).view(np.uint64)
            )
            <= radius
        ]

    n_following = np.searchsorted(tiles, tiles, "right") - np.arange(len(tiles)) - 1
    indices, offset = np.flatnonzero(n_following), 1
    while len(indices):
        verified = filter_by_radius(fingerprints, filter_by_radius(points, indices))
        yield np.stack([fingerprints[verified], fingerprints[verified + offset]])
        indices, offset = indices[n_following[indices] > offset], offset + 1


def link_fingerprints(
    fingerprints: DataFrame,
    materialize: Materializer,
    max_distance: int = 4,
    segment_bits: int = 2,
    tile_rows: int = 1_000,
) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within ``max_distance``.

    ``fingerprints`` must be materialized and distinct. Each task reduces its pairs to spanning stars, so a
    dense cluster produces few edges.
    """
    if BITS % segment_bits or not 0 <= max_distance < BITS // segment_bits:
        raise ValueError("the segments must fill 64 bits and outnumber the distance")
    masks = grid_masks(fingerprints.count(), max_distance, segment_bits)
    point = embed_fingerprint(col("fingerprint"), segment_bits).alias("point")
    grid_mask = explode(array(*(lit(mask).cast("long") for mask in masks))).alias(
        "mask"
    )
    cell = xxhash64("mask", col("point").bitwiseAND(col("mask"))).alias("cell")
    cells = (
        fingerprints.select("fingerprint", point)
        .select("*", grid_mask)
        .select("fingerprint", cell)
    )

    def emit_edges(batches: Batches):
        for batch in rebatch_by_key(batches, "tile"):
            edges, n_buffered = [], 0
            for pairs in _find_near_pairs(batch, max_distance):
                edges.append(pairs)
                if (n_buffered := n_buffered + pairs.shape[1]) > _LINKS_PER_BATCH:
                    edges = [np.stack(list(spanning_stars(*np.hstack(edges)).values()))]
                    n_buffered = 0
            if edges:
                yield spanning_stars(*np.hstack(edges))

    tiles = (
        _assign_tiles(cells, tile_rows, materialize)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(tiles.select("*", point), emit_edges, FOREST_SCHEMA)


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, materialize: Materializer
) -> DataFrame:
    """Return each row's key, id and fingerprint, with the key and id of its group's canonical row as ``first``."""

    def hash_texts(texts: pa.Array) -> list[int]:
        return [
            simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    fingerprint = map_texts(docs.sparkSession, col("text"), hash_texts, "long").alias(
        "fingerprint"
    )
    hashed = materialize(
        docs.select(*document_key(), col("doc_id").cast("long"), fingerprint)
    )
    deduped = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY_COLUMNS, "doc_id")).alias("first")
        )
    )
    edges = link_fingerprints(deduped.select("fingerprint"), materialize, max_distance)
    roots = connected_components(edges, materialize).withColumnRenamed(
        "node", "fingerprint"
    )
    joined = look_up(deduped, roots, "fingerprint", "left")
    components = materialize(joined.withColumn("root", coalesce("root", "fingerprint")))
    canonical_docs = materialize(
        components.groupBy("root").agg(F.min("first").alias("first"))
    )
    groups = materialize(
        look_up(components.drop("first"), canonical_docs, "root").drop("root")
    )
    return look_up(hashed, groups, "fingerprint")


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Identical fingerprints are deduplicated first, so exact
    duplicates add no comparisons.

    Null and empty texts have fingerprint zero and are matched normally. Long texts are not truncated.
    Duplicate rows are preserved. Rows with a null ``doc_id`` are matched normally, and ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and empty input returns
    no rows.
    """
    with workspace(docs.sparkSession, "simhash") as materialize:
        grouped = _group_near_duplicates(docs, shingle_words, max_distance, materialize)
        fingerprint_hex = lpad(lower(F.hex("fingerprint")), BITS // 4, "0").alias(
            "fingerprint"
        )
        return stored(
            grouped.select(
                "doc_id", fingerprint_hex, col("first.doc_id").alias("component_id")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs`` to one row per component (see ``simhash_components``), preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls last. If several rows share that id and text, only
    one is kept.
    """
    with workspace(docs.sparkSession, "simhash") as materialize:
        grouped = _group_near_duplicates(docs, shingle_words, max_distance, materialize)
        is_canonical = (col("doc") == col("first.doc")) & (
            col("edition") == col("first.edition")
        )
        key_counts = grouped.groupBy(
            *DOCUMENT_KEY_COLUMNS, is_canonical.alias("stays")
        ).count()
        duplicate_keys = stored(
            key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")
        )
    flagged = join_findings(docs, duplicate_keys)
    unique_docs = unpack_row(flagged.filter(col("stays").isNull()))
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs
    # Spark also applies this rank limit before the shuffle, so heavily duplicated rows are pruned map-side.
    dedup_window = Window.partitionBy("row.doc_id", "edition").orderBy(
        xxhash64(to_json("row"))
    )
    rank = row_number().over(dedup_window)
    return unique_docs.union(
        unpack_row(flagged.filter("stays").withColumn("rank", rank).filter("rank = 1"))
    )
