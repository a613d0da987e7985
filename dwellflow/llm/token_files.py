"""Read and write tokenised documents as files of range-coded blocks.

A folder contains one Parquet file per document id range, which Spark commits atomically on any storage. Each row is
a block plus the metadata needed to locate a document or token offset without decoding. Blocks contain whole
documents, can be decoded independently and have the following layout (all numbers are little-endian):

    "DWRC" | CRC-32 of remaining bytes | CRC-32 of token ids | document count | index size | index | encoded token ids

The zlib-compressed index stores the delta-encoded document ids, the token counts and a null mask for the ids.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from dwellflow.llm import range_coder
from dwellflow.llm.frames import prepare_python_tasks, text_or_empty
from dwellflow.llm.ragged import RaggedArray, sizes_to_offsets
from dwellflow.llm.tokens import broadcast_tokenizer
from dwellflow.llm.words import slice_batches
from dwellflow.session import create_local_df

BLOCKS_SCHEMA = (
    "part int, start_in_part bigint, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, "
    "block binary"
)
BLOCK_TOKENS = 3_000_000

_MAGIC = b"DWRC"
_FRAME = struct.Struct("<4sI")
_HEADER = struct.Struct("<III")
# Each row holds megabytes of incompressible data, so flush row groups after only a few rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


class CorruptBlockError(ValueError):
    """Raised when a token block fails an integrity check."""


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenise each text, append `end_id` and write the token ids to a new folder, sorted by ascending ``doc_id``.

    Null document ids sort first, and ties are broken by text hash. A null or empty text produces only `end_id`.
    A block is flushed after the batch that brings it to `block_tokens`, so a very long text produces an oversized
    block. Empty input produces a folder with no blocks.
    """
    spark = docs_df.sparkSession
    prepare_python_tasks(spark)
    sort_keys = [col("doc_id"), xxhash64("text")]
    (
        docs_df.select(
            col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _encode_partition,
                broadcast_tokenizer(spark, tokenizer_file),
                end_id,
                block_tokens,
            ),
            BLOCKS_SCHEMA,
        )
        .write.options(**_PARQUET_OPTIONS)
        .parquet(output_dir)
    )


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read documents from a folder of token files. A corrupt block fails the job.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` (little-endian
    uint32). If `doc_ids` is given as an inclusive (first, last) range, only overlapping blocks are decoded.
    """
    prepare_python_tasks(spark)
    blocks_df = spark.read.schema(BLOCKS_SCHEMA).parquet(input_dir)
    part_sizes = sorted(blocks_df.groupBy("part").sum("n_tokens").collect())
    part_starts = zip(
        (part for part, _ in part_sizes),
        sizes_to_offsets([size for _, size in part_sizes]),
        strict=False,
    )
    if doc_ids:
        within_upper_bound = col("first_doc_id").isNull() | (
            col("first_doc_id") <= doc_ids[1]
        )
        blocks_df = blocks_df.filter(
            within_upper_bound & (col("last_doc_id") >= doc_ids[0])
        )
    docs_df = (
        blocks_df.join(
            broadcast(
                create_local_df(spark, part_starts, "part int, part_start bigint")
            ),
            "part",
        )
        .selectExpr("part_start + start_in_part AS start", "block")
        .mapInArrow(
            _decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )
    return docs_df.filter(col("doc_id").between(*doc_ids)) if doc_ids else docs_df


def pack_block(doc_ids: pa.Array, token_ids: RaggedArray) -> bytes:
    """Serialize document ids and their token ids into a single block."""
    doc_index = zlib.compress(
        np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0).astype("<i8").tobytes()
        + token_ids.sizes.astype("<i8").tobytes()
        + doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes()
    )
    header = _HEADER.pack(
        zlib.crc32(np.ascontiguousarray(token_ids.values, "<u4")),
        len(token_ids),
        len(doc_index),
    )
    body = header + doc_index + range_coder.encode(token_ids.values)
    return _FRAME.pack(_MAGIC, zlib.crc32(body)) + body


def unpack_block(block: bytes) -> tuple[pa.Array, RaggedArray]:
    """Deserialize a block into document ids and token ids, verifying checksums before and after decoding."""
    body = block[_FRAME.size :]
    if block[: _FRAME.size] != _FRAME.pack(_MAGIC, zlib.crc32(body)):
        raise CorruptBlockError("a token block does not match its checksum")
    token_checksum, doc_count, index_size = _HEADER.unpack_from(body)
    doc_index = zlib.decompress(body[_HEADER.size : _HEADER.size + index_size])
    id_deltas, sizes = np.frombuffer(doc_index, "<i8", 2 * doc_count).reshape(
        2, doc_count
    )
    is_null = np.frombuffer(doc_index, bool, offset=id_deltas.nbytes + sizes.nbytes)
    token_ids = np.ascontiguousarray(
        range_coder.decode(body[_HEADER.size + index_size :]), "<u4"
    )
    if zlib.crc32(token_ids) != token_checksum:
        raise CorruptBlockError("a token block decodes to other ids than were written")
    return pa.array(np.cumsum(id_deltas), mask=is_null), RaggedArray(
        token_ids, sizes_to_offsets(sizes)
    )


def _encode_partition(
    tokenizer: Broadcast,
    end_id: int,
    block_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder, token_offset = tokenizer.value.encoder, 0
    encoded_batches = (
        (batch["doc_id"], encoder.encode(batch["text"], end_id))
        for batch in slice_batches(batches)
    )
    for doc_ids, token_ids in _coalesce_batches(encoded_batches, block_tokens):
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "start_in_part": [token_offset],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_docs": [len(token_ids)],
                "n_tokens": [len(token_ids.values)],
                "block": [pack_block(doc_ids, token_ids)],
            }
        )
        token_offset += len(token_ids.values)


def _coalesce_batches(
    encoded_batches: Iterator[tuple[pa.Array, RaggedArray]], min_tokens: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Concatenate consecutive batches until they reach `min_tokens` tokens. The final batch may be smaller."""
    for first_batch in encoded_batches:
        buffer = [first_batch]
        while sum(len(token_ids.values) for _, token_ids in buffer) < min_tokens and (
            next_batch := next(encoded_batches, None)
        ):
            buffer.append(next_batch)
        sizes = np.concatenate([token_ids.sizes for _, token_ids in buffer])
        combined = RaggedArray(
            np.concatenate([token_ids.values for _, token_ids in buffer]),
            sizes_to_offsets(sizes),
        )
        yield pa.concat_arrays([doc_ids for doc_ids, _ in buffer]), combined


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_start, block in zip(batch["start"], batch["block"], strict=True):
            doc_ids, token_ids = unpack_block(block.as_py())
            doc_starts = block_start.as_py() + token_ids.offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": doc_starts,
                    "n_tokens": token_ids.sizes,
                    "ids": token_ids.to_bytes(),
                }
            )
