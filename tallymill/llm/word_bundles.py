"""Send a corpus's distinct words to lattice tokenisation and map their token ids back to documents.

Shuffling every word occurrence would cost several times the corpus size, so texts are shuffled as
compressed *bundles*. Each bundle deduplicates its words before requesting their ids, so frequent
words do not become hot keys. Words are hash-partitioned into *shards*, with one compressed request
and one compressed response per bundle and shard. Each range of input partitions has its own shards,
so message and shard sizes are independent of the corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from sentencepiece import SentencePieceProcessor

from tallymill.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    to_binary_array,
    flatten_binary,
    iter_row_chunks,
    hash_values,
)
from tallymill.llm.piece_table import PieceModel

BUNDLE_SCHEMA = "bundle bigint, data binary"
MESSAGE_SCHEMA = "bundle bigint, shard bigint, data binary"
WORD_SCHEMA = "number bigint, shard bigint, word string"

SHARDS_PER_RANGE = 512
PARTITIONS_PER_RANGE = 128

# A word's lattice is stored in one row, and aggregating it is quadratic in the word's length.
MAX_LATTICE_BYTES = 256

# Appending these protobuf fields to a serialised model disables its normaliser.
_NO_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_ID_BYTES = 4


def bundle(batches: Iterator[pa.RecordBatch], n_bytes: int) -> Iterator[pa.RecordBatch]:
    """Pack ``text`` rows into ``BUNDLE_SCHEMA`` rows of about ``n_bytes`` before compression."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    chunks = iter_row_chunks(batches)
    for bundle_id, chunk in enumerate(
        chunks, start=TaskContext.get().partitionId() << 32
    ):
        sink, bytes_written = pa.BufferOutputStream(), 0
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            while chunk is not None:
                writer.write(chunk)
                bytes_written += chunk.nbytes
                chunk = next(chunks, None) if bytes_written < n_bytes else None
        yield pa.record_batch(
            {"bundle": [bundle_id], "data": [sink.getvalue().to_pybytes()]}
        )


def distinct_words(questions: pa.Table) -> pa.Table:
    """Return the distinct words requested from one shard as ``WORD_SCHEMA`` rows.

    Each word gets an increasing id, which speeds up sorting its lattice edges.
    """
    words = _deserialise_messages(questions).unique()
    shard = questions["shard"][0]
    word_ids = (shard.as_py() << 32) + np.arange(len(words))
    columns = word_ids, pa.repeat(shard, len(words)), words.cast(pa.string())
    return pa.table(list(columns), ["number", "shard", "word"])


def answer(questions: pa.Table, lexicon: pa.Table) -> pa.Table:
    """Build one shard's responses by replacing each requested word with its token ids."""
    id_lists = lexicon["ids"].combine_chunks()
    ids = to_binary_array(
        id_lists.values.to_numpy(), id_lists.offsets.to_numpy() * _ID_BYTES
    )
    requested_words = _deserialise_messages(questions)
    lexicon_words = lexicon["word"].combine_chunks().cast(requested_words.type)
    end_offsets = np.cumsum([len(message) for message in requested_words.chunks])
    lexicon_indices = np.split(
        pc.index_in(requested_words, lexicon_words).to_numpy(), end_offsets[:-1]
    )
    responses = pa.array(
        [_serialise_message(ids.take(indices)) for indices in lexicon_indices]
    )
    return questions.drop_columns("data").append_column("data", responses)


class BundleProcessor:
    """Splits bundles into words and reassembles the words' token ids into documents."""

    def __init__(self, model: PieceModel):
        self._proto = model.proto
        self._unknown_id = model.unknown_id
        # Two bytes can be split unless they belong to one character or are adjacent in any piece.
        self._may_part = np.ones((256, 256), bool)
        self._may_part[:, 0x80:0xC0] = False
        data, offsets = flatten_binary(model.table["piece"].combine_chunks())
        interior_indices = np.setdiff1d(np.arange(len(data)), offsets)
        self._may_part[data[interior_indices - 1], data[interior_indices]] = False

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each bundle's distinct words as ``MESSAGE_SCHEMA`` requests, one per shard."""
        for batch in batches:
            for bundle_id, data in zip(
                batch["bundle"].to_pylist(), batch["data"], strict=True
            ):
                words = _distinct_words(self._open(data.as_buffer())[1])
                first_shard = (
                    (bundle_id >> 32) // PARTITIONS_PER_RANGE * SHARDS_PER_RANGE
                )
                messages = [
                    {
                        "bundle": bundle_id,
                        "shard": first_shard + shard_offset,
                        "data": _serialise_message(words.take(indices)),
                    }
                    for shard_offset, indices in _group_by_shard(words).items()
                ]
                if messages:
                    yield pa.RecordBatch.from_pylist(messages)

    def assemble(self, data: pa.Buffer, responses: pa.Table) -> pa.Table:
        """Return a bundle's documents with an ``ids`` column built from the shard responses."""
        chunks, words, word_offsets = self._open(data)
        lexicon = self._lexicon(_distinct_words(words), responses)
        word_indices = pa.chunked_array(
            [chunk.indices for chunk in words.chunks], pa.int32()
        )
        encoded = []
        for chunk, offsets in zip(chunks, word_offsets, strict=True):
            chunk_indices = word_indices[: offsets[-1]]
            word_indices = word_indices[offsets[-1] :]
            id_bytes, id_offsets = flatten_binary(
                lexicon.take(chunk_indices.to_numpy())
            )
            ids = self._joined(
                id_bytes.view(np.int32), id_offsets[offsets] // _ID_BYTES
            )
            encoded.append(chunk.append_column("ids", ids))
        return pa.Table.from_batches(encoded)

    def _lexicon(self, words: pa.Array, responses: pa.Table) -> pa.Array:
        """Return the token ids of each distinct word as bytes."""
        oversized_indices = np.flatnonzero(byte_lengths(words) > MAX_LATTICE_BYTES)
        processor = SentencePieceProcessor(model_proto=self._proto + _NO_NORMALISER)
        fallback_ids = [
            np.int32(processor.encode(words[i].as_py())).tobytes()
            for i in oversized_indices
        ]
        ids = [
            *_deserialise_messages(responses.sort_by("shard")).chunks,
            pa.array(fallback_ids, pa.large_binary()),
        ]
        word_indices = np.concatenate(
            [*_group_by_shard(words).values(), oversized_indices]
        )
        return pa.concat_arrays(ids).take(np.argsort(word_indices))

    def _open(
        self, data: pa.Buffer
    ) -> tuple[list[pa.RecordBatch], pa.ChunkedArray, list]:
        """Return a bundle's row chunks, their words, and each text's word offsets per chunk."""
        processor = SentencePieceProcessor(model_proto=self._proto)
        chunks = list(
            pa.ipc.open_stream(data, options=pa.ipc.IpcReadOptions(use_threads=False))
        )
        words, word_offsets = [], []
        for chunk in chunks:
            normalised = [
                processor.normalize(text) for text in chunk["text"].to_pylist()
            ]
            text_bytes, text_offsets = flatten_binary(
                pa.array(normalised, pa.large_binary())
            )
            is_boundary = np.zeros(len(text_bytes) + 1, bool)
            is_boundary[1:-1] = self._may_part.take(
                text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
            )
            is_boundary[text_offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            words.append(to_binary_array(text_bytes, boundaries).cast(pa.binary()))
            word_offsets.append(np.searchsorted(boundaries, text_offsets))
        return chunks, pc.dictionary_encode(pa.chunked_array(words)), word_offsets

    def _joined(self, ids: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
        """Return one id list per text, collapsing consecutive unknown ids as SentencePiece does."""
        unknown_indices = np.flatnonzero(ids == self._unknown_id)
        duplicate_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], text_offsets
        )
        offsets = (
            text_offsets - np.searchsorted(duplicate_indices, text_offsets)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, duplicate_indices))


def _distinct_words(words: pa.ChunkedArray) -> pa.Array:
    return (
        words.chunks[-1].dictionary if words.num_chunks else pa.array([], pa.binary())
    )


def _group_by_shard(words: pa.Array) -> dict[int, np.ndarray]:
    """Map each shard to the indices of its words, sorted by word for better compression."""
    indices = pc.sort_indices(words).to_numpy().astype(np.int64)
    indices = indices[byte_lengths(words)[indices] <= MAX_LATTICE_BYTES]
    shards = (hash_values(words)[indices] % SHARDS_PER_RANGE).astype(np.uint16)
    order = np.argsort(shards, kind="stable")
    unique_shards, start_offsets = np.unique(shards[order], return_index=True)
    return dict(
        zip(
            unique_shards.tolist(),
            np.split(indices[order], start_offsets)[1:],
            strict=True,
        )
    )


def _serialise_message(values: pa.Array) -> bytes:
    """Serialise short binary values into one compressed message: count, lengths, then data."""
    data, offsets = flatten_binary(values)
    lengths = np.diff(offsets).astype("<u2")
    return zstandard.compress(
        len(values).to_bytes(4) + lengths.tobytes() + data.tobytes()
    )


def _deserialise_message(message: bytes) -> pa.Array:
    raw = zstandard.decompress(message)
    lengths = np.frombuffer(raw, "<u2", int.from_bytes(raw[:4]), offset=4)
    return to_binary_array(
        np.frombuffer(raw, np.uint8, offset=4 + lengths.nbytes),
        lengths_to_offsets(lengths),
    )


def _deserialise_messages(messages: pa.Table) -> pa.ChunkedArray:
    return pa.chunked_array(
        map(_deserialise_message, messages["data"].to_pylist()), pa.large_binary()
    )
