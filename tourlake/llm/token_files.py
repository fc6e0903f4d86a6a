"""Store token ids on disk as compressed bit or byte planes.

A token store is a directory with three parts::

    shards/*.bin    blocks of ids, each stored as one Zstandard frame per plane, least significant first
    chunks/         Parquet index of each block's offset in its shard and the sizes of its frames
    documents/      Parquet index of each document's offset in the global token stream

The high bits of ids follow the frequency order of the vocabulary, while the low bits are nearly random.
Compressing planes separately gives each its own entropy coding, and an all-zero plane takes almost no space.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc_nulls_last,
    col,
    collect_set,
    explode,
    expr,
    inline,
    sequence,
    struct,
    xxhash64,
)

from tourlake.llm.steps import Materializer, look_up, look_up_few, workspace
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
from tourlake.sources import files
from tourlake.sources.copying import to_arrow_uri

_BLOCK_SCHEMA = "file string, position long, frame_sizes array<int>, n_ids int"
CHUNKS_SCHEMA = f"shard int, chunk long, {_BLOCK_SCHEMA}"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, shard int, first_chunk long, last_chunk long, skip int"

_WRITE_RESULT_SCHEMA = (
    f"{CHUNKS_SCHEMA}, documents array<struct<doc_id long, start long, n_tokens long>>"
)
_CHUNKS_PER_READ = 16


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose a block of ids into planes. Row ``p`` holds byte ``p``, or bit ``p``, of every id."""
    planes = np.ascontiguousarray(
        ids.astype(TOKEN_ID_DTYPE).view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
    )
    if plane_bits == 8:
        return planes
    return np.stack(
        [np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)]
    )


def from_planes(planes: np.ndarray, n_ids: int) -> np.ndarray:
    """Invert ``to_planes``, inferring the plane width from the number of planes."""
    plane_bits = 8 * TOKEN_ID_DTYPE.itemsize // len(planes)
    unpacked_planes = (
        planes if plane_bits == 8 else np.unpackbits(planes, axis=1, count=n_ids)
    )
    ids = np.zeros(n_ids, TOKEN_ID_DTYPE)
    for plane_index, plane in enumerate(unpacked_planes):
        ids |= plane.astype(TOKEN_ID_DTYPE) << plane_index * plane_bits
    return ids


def _iter_blocks(
    encoded_batches: Iterator[tuple[list, np.ndarray, np.ndarray]], block_size: int
) -> Iterator[tuple]:
    """Split a stream of encoded batches into blocks, yielding each with the documents that start in it."""
    buffer, documents, offset = np.zeros(0, TOKEN_ID_DTYPE), [], 0
    for doc_ids, ids, bounds in encoded_batches:
        documents += zip(
            doc_ids,
            (offset + len(buffer) + bounds[:-1]).tolist(),
            np.diff(bounds).tolist(),
        )
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= block_size:
            offset += block_size
            yield buffer[:block_size], [
                document for document in documents if document[1] < offset
            ]
            buffer, documents = buffer[block_size:], [
                document for document in documents if document[1] >= offset
            ]
    if len(buffer):
        yield buffer, documents


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_size: int = 1 << 16,
    plane_bits: int = 8,
    compression_level: int = 3,
) -> None:
    """Tokenize ``docs_df`` and write the ids, in ascending ``doc_id`` order, to a new store at ``path``.

    Each task streams one range partition into one shard. Every task attempt writes its own file, and the
    index, which Spark commits, references only files from successful attempts. The document index is
    written last, so its presence marks a complete store. Works on any file system both Spark and Arrow support.

    A null or empty text is encoded as just ``end_id``, and a long text spans blocks. A null ``doc_id`` sorts
    last. Rows with a duplicate ``doc_id`` are all written, ordered by a hash of their text. Other columns
    are ignored, and empty input produces an empty store. Raises ``FileExistsError`` if ``path`` exists.
    """
    if plane_bits not in (1, 8):
        raise ValueError("a plane holds 1 or 8 bits of each id")
    spark = docs_df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    files.make_folder(spark, f"{path}/shards")
    shards_uri = to_arrow_uri(spark, f"{path}/shards")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_shard(batches: Batches) -> Iterator[list[tuple]]:
        encoded_batches = (
            (
                batch["doc_id"].to_pylist(),
                *encoder_for(tokenizer.value).encode(batch["text"], end_id),
            )
            for batch in slice_batches(batches, ENCODE_BYTES)
        )
        blocks = _iter_blocks(encoded_batches, block_size)
        if (first_block := next(blocks, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"{shard_id:06d}-{uuid.uuid4().hex}.bin"
        compressor = zstandard.ZstdCompressor(compression_level, write_checksum=True)
        file_system, shards_dir = pyarrow.fs.FileSystem.from_uri(shards_uri)
        with file_system.open_output_stream(f"{shards_dir}/{file_name}") as file:
            for chunk_id, (ids, documents) in enumerate(chain([first_block], blocks)):
                frames = [
                    compressor.compress(plane) for plane in to_planes(ids, plane_bits)
                ]
                yield [
                    (
                        shard_id,
                        chunk_id,
                        file_name,
                        file.tell(),
                        list(map(len, frames)),
                        len(ids),
                        documents,
                    )
                ]
                file.write(b"".join(frames))

    texts_df = docs_df.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    with workspace(spark, "token-store") as materialize:
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        chunks_df = materialize(
            map_batches(sorted_df, write_shard, _WRITE_RESULT_SCHEMA)
        )
        chunks_df.drop("documents").write.parquet(f"{path}/chunks")
        _build_document_index(chunks_df, block_size, materialize).write.parquet(
            f"{path}/documents"
        )


def _build_document_index(
    chunks_df: DataFrame, block_size: int, materialize: Materializer
) -> DataFrame:
    """Convert shard-local offsets to global offsets. The unpartitioned window has only one row per shard."""
    shard_totals_df = chunks_df.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    offsets_df = materialize(
        shard_totals_df.select("shard", shard_offset.alias("before"))
    )
    start = col("start")
    return look_up_few(
        chunks_df.select("shard", inline("documents")), offsets_df, "shard"
    ).select(
        "doc_id",
        (col("before") + start).alias("start"),
        "n_tokens",
        "shard",
        expr(f"start div {block_size}").alias("first_chunk"),
        expr(f"(start + n_tokens - 1) div {block_size}").alias("last_chunk"),
        (start % block_size).cast("int").alias("skip"),
    )


def read_document_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document, with the columns of ``DOCUMENTS_SCHEMA``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        files.escape_glob(f"{path}/documents")
    )


def read_token_store(
    spark: SparkSession, path: str, index_df: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit) for stored documents.

    Pass a subset of ``read_document_index`` as ``index_df`` to read only the blocks those documents span.
    A corrupt frame fails checksum validation, which fails the read.
    """
    shards_uri = to_arrow_uri(spark, f"{path}/shards")
    index_df = read_document_index(spark, path) if index_df is None else index_df
    chunks_df = spark.read.schema(CHUNKS_SCHEMA).parquet(
        files.escape_glob(f"{path}/chunks")
    )
    doc_chunks_df = index_df.withColumn(
        "chunk", explode(sequence("first_chunk", "last_chunk"))
    )
    block_struct = struct("chunk", "file", "position", "frame_sizes", "n_ids")
    requests_df = (
        look_up(doc_chunks_df, chunks_df, ["shard", "chunk"])
        .withColumn("stretch", expr(f"first_chunk div {_CHUNKS_PER_READ}"))
        .repartition("shard", "stretch")
        .groupBy("shard", "stretch", "doc_id", "start", "n_tokens", "skip")
        .agg(array_sort(collect_set(block_struct)).alias("blocks"))
        .sortWithinPartitions("start")
    )

    def read_partition(batches: Batches) -> Iterator[tuple]:
        file_system, shards_dir = pyarrow.fs.FileSystem.from_uri(shards_uri)
        decompressor = zstandard.ZstdDecompressor()

        @lru_cache(maxsize=1)
        def open_shard(file_name: str) -> pyarrow.NativeFile:
            exit_stack.close()
            return exit_stack.enter_context(
                file_system.open_input_file(f"{shards_dir}/{file_name}")
            )

        @lru_cache(maxsize=1)
        def decode_block(
            file_name: str, position: int, n_ids: int, *frame_sizes: int
        ) -> np.ndarray:
            compressed = np.frombuffer(
                open_shard(file_name).read_at(sum(frame_sizes), position), np.uint8
            )
            frames = np.split(compressed, np.cumsum(frame_sizes[:-1]))
            planes = [
                np.frombuffer(decompressor.decompress(frame), np.uint8)
                for frame in frames
            ]
            return from_planes(np.stack(planes), n_ids)

        with ExitStack() as exit_stack:
            for request in chain.from_iterable(batch.to_pylist() for batch in batches):
                decoded_blocks = [
                    decode_block(
                        block["file"],
                        block["position"],
                        block["n_ids"],
                        *block["frame_sizes"],
                    )
                    for block in request["blocks"]
                ]
                token_stream = (
                    decoded_blocks[0]
                    if len(decoded_blocks) == 1
                    else np.concatenate(decoded_blocks)
                )
                ids = token_stream[request["skip"] :][: request["n_tokens"]]
                yield request["doc_id"], request["start"], len(ids), ids.tobytes()

    output_schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        requests_df,
        lambda batches: batch_rows_by_bytes(read_partition(batches)),
        output_schema,
    )
