"""Read and write a corpus as bit-packed token ids, using the vocabulary's minimum bit width.

A token directory contains:

``shards/*.bin``  Blocks of whole documents, in ascending ``doc_id`` order. Blocks are byte-aligned.
                  Token i of a block starts at bit i * ``bits``, least significant bit first.
``index``         A Parquet table with one row per block: ``start`` (global token offset),
                  ``n_tokens``, ``file``, ``byte_offset``, ``bits``, ``checksum`` (CRC-32 of its
                  bytes), and the ``doc_ids`` and ``lengths`` of its documents.

The location of any token can be computed from the index. Each task attempt writes its own file and
Spark commits the index, so the index never references files from failed or duplicate attempts.
The directory must be accessible to both Spark and ``pyarrow.fs`` on every node.
"""

import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.llm.arrays import lengths_to_offsets, to_binary_array, iter_row_chunks
from tallymill.llm.expressions import utf8_bytes
from tallymill.llm.tokenizing import ID_TYPE, SharedTokenizer
from tallymill.operators.series import with_running_totals
from tallymill.plans.scratch import scratch_scope
from tallymill.plans.sizes import get_shuffle_partitions
from tallymill.sources.storage import Storage, require_locations_absent

# A group of eight ids is byte-aligned at any bit width.
_IDS_PER_GROUP = 8
_BLOCK_SCHEMA = (
    "n_tokens bigint, file string, byte_offset bigint, bits bigint, checksum bigint, "
    "doc_ids array<bigint>, lengths array<bigint>"
)


def write_token_files(
    docs: DataFrame, location: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write to a new token directory.

    Null text is treated as empty and produces only ``end_id``. Rows are sorted by ``doc_id`` (nulls
    first), then by text. Duplicate rows are preserved, and no other columns are read.
    """
    spark = docs.sparkSession
    require_locations_absent(spark, location)
    tokenizer = SharedTokenizer(spark, tokenizer_file, end_id)
    storage = Storage(spark, location)
    storage.make_folder(f"{location}/shards")
    write_shard = partial(
        _write_shard, folder=storage.uri(location), tokenizer=tokenizer
    )
    blocks = (
        docs.select(col("doc_id").cast("bigint"), utf8_bytes("text").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_shard, _BLOCK_SCHEMA)
    )
    with scratch_scope():
        with_end_offsets = with_running_totals(
            blocks, [], ["file", "byte_offset"], {"end": col("n_tokens")}
        )
        index = with_end_offsets.select(
            (col("end") - col("n_tokens")).alias("start"), *blocks.columns
        )
        index.write.parquet(f"{location}/index")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and binary ``ids`` for each stored document.

    ``start`` is the document's global token offset. A corrupt block fails the read.
    """
    read_blocks = partial(_read_blocks, folder=Storage(spark, location).uri(location))
    return (
        spark.read.schema(f"start bigint, {_BLOCK_SCHEMA}")
        .parquet(f"{location}/index")
        .repartition(get_shuffle_partitions(spark), "start")
        .mapInArrow(
            read_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )


def read_token_range(location: str, start: int, end: int) -> np.ndarray:
    """Read the token ids at offsets ``[start, end)``, clipped to the corpus bounds.

    Intended for data loaders: it does not need Spark and reads only the bytes that hold those ids.
    ``location`` is a URI or an absolute path.
    """
    fs, path = FileSystem.from_uri(location)
    overlaps = (pc.field("start") < end) & (
        pc.field("start") + pc.field("n_tokens") > start
    )
    columns = ["start", "n_tokens", "file", "byte_offset", "bits"]
    index = pq.read_table(
        f"{path}/index", filesystem=fs, columns=columns, filters=overlaps
    )
    chunks = [np.empty(0, ID_TYPE)]
    for block in index.sort_by("start").to_pylist():
        local_start = max(start - block["start"], 0)
        local_end = min(end - block["start"], block["n_tokens"])
        n_groups, offset_in_group = divmod(local_start, _IDS_PER_GROUP)
        n_ids = max(local_end - local_start, 0) + offset_in_group
        bit_width = block["bits"]
        with fs.open_input_file(f"{path}/{block['file']}") as file:
            data = file.read_at(
                _packed_size(n_ids, bit_width),
                block["byte_offset"] + n_groups * bit_width,
            )
        chunks.append(unpack_ids(data, bit_width, n_ids)[offset_in_group:])
    return np.concatenate(chunks)


def bits_per_id(vocab_size: int) -> int:
    """Return the minimum bit width needed to represent ``vocab_size`` distinct ids."""
    return max((vocab_size - 1).bit_length(), 1)


def pack_ids(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids of up to 32 bits contiguously, using ``bit_width`` bits each."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"id {ids.max()} does not fit in {bit_width} bits")
    groups = (
        np.pad(ids, (0, _IDS_PER_GROUP - len(ids) % _IDS_PER_GROUP))
        .astype(np.uint64)
        .reshape(-1, _IDS_PER_GROUP)
    )
    packed_groups = np.zeros((len(groups), bit_width + 8), np.uint8)
    for i, (lane, shift) in enumerate(_iter_lanes(packed_groups, bit_width)):
        lane |= groups[:, i] << shift
    return packed_groups[:, :bit_width].tobytes()[: _packed_size(len(ids), bit_width)]


def unpack_ids(data: bytes, bit_width: int, n_ids: int) -> np.ndarray:
    """Unpack the first ``n_ids`` ids from bit-packed data."""
    padded = np.pad(
        np.frombuffer(data, np.uint8), (0, bit_width - len(data) % bit_width)
    )
    packed_groups = np.pad(padded.reshape(-1, bit_width), [(0, 0), (0, 8)])
    groups = np.empty((len(packed_groups), _IDS_PER_GROUP), ID_TYPE)
    for i, (lane, shift) in enumerate(_iter_lanes(packed_groups, bit_width)):
        groups[:, i] = (lane >> shift) & ((1 << bit_width) - 1)
    return groups.ravel()[:n_ids]


def _iter_lanes(
    packed_groups: np.ndarray, bit_width: int
) -> Iterator[tuple[np.ndarray, int]]:
    """For each id position, yield a strided 64-bit view across all groups and the id's shift."""
    for i in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(i * bit_width, 8)
        yield np.ndarray(
            len(packed_groups),
            "<u8",
            packed_groups,
            byte_offset,
            packed_groups.strides[:1],
        ), shift


def _packed_size(n_ids: int, bit_width: int) -> int:
    return (n_ids * bit_width + 7) // 8


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer: SharedTokenizer
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    shard_name = f"shards/{TaskContext.get().partitionId():010d}-{uuid4().hex}.bin"
    bit_width = bits_per_id(tokenizer.n_ids)
    file = None
    with ExitStack() as stack:
        for block in iter_row_chunks(batches):
            file = file or stack.enter_context(
                fs.open_output_stream(f"{path}/{shard_name}")
            )
            ids, doc_offsets = tokenizer.encode(block["text"])
            data = pack_ids(ids, bit_width)
            index_entry = {
                "n_tokens": [len(ids)],
                "file": [shard_name],
                "byte_offset": [file.tell()],
                "bits": [bit_width],
                "checksum": [zlib.crc32(data)],
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "lengths": [np.diff(doc_offsets)],
            }
            file.write(data)
            yield pa.record_batch(index_entry)


def _read_blocks(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for batch in batches:
        for block in (batch.slice(row, 1).to_pylist()[0] for row in range(len(batch))):
            n_ids = block["n_tokens"]
            bit_width = block["bits"]
            byte_offset = block["byte_offset"]
            with fs.open_input_file(f"{path}/{block['file']}") as file:
                data = file.read_at(_packed_size(n_ids, bit_width), byte_offset)
            if zlib.crc32(data) != block["checksum"]:
                raise ValueError(
                    f"the block at byte {byte_offset} of {block['file']} is damaged"
                )
            doc_offsets = lengths_to_offsets(block["lengths"])
            ids = to_binary_array(
                unpack_ids(data, bit_width, n_ids), doc_offsets * ID_TYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + doc_offsets[:-1],
                    "n_tokens": block["lengths"],
                    "ids": ids.cast(pa.binary()),
                }
            )
