"""Vectorised helpers for executor-side code: ragged arrays, word splitting and hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so process in chunks to bound memory.
CHUNK_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and position within the run for each element of concatenated runs."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices, each costing at most ``budget`` plus its last element's cost."""
    _, start_indices = np.unique(
        lengths_to_offsets(costs)[:-1] // budget, return_index=True
    )
    return (
        slice(start, end)
        for start, end in pairwise([*start_indices.tolist(), len(costs)])
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in order, in chunks of about ``CHUNK_BYTES``, without splitting any text."""
    return (
        texts[row_slice]
        for row_slice in slice_by_budget(byte_lengths(texts), CHUNK_BYTES)
    )


def iter_row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows in order, in chunks whose ``text`` column holds about ``CHUNK_BYTES``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_budget(byte_lengths(batch["text"]), CHUNK_BYTES)
        )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null binary values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class WordSpans(NamedTuple):
    """Words as byte ranges in ``data``. ``bounds[i]`` is the index of the first word of text i."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray


def find_word_spans(
    texts: pa.Array, translation_table: bytes | None = None
) -> WordSpans:
    """Split binary texts on ASCII whitespace after applying ``translation_table`` to their bytes."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    data, text_offsets = flatten_binary(pc.binary_join_element_wise(texts, b"", b" "))
    # Pad the buffer so that eight-byte reads from any word stay in bounds.
    data = np.frombuffer(
        data.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return WordSpans(
        data, starts, ends - starts, np.searchsorted(starts, text_offsets), text_offsets
    )


def word_prefixes(words: WordSpans, n_bytes: int) -> np.ndarray:
    """Pack up to ``n_bytes`` (at most 8) leading bytes of each word into a uint64."""
    return _load_uint64(words.data, words.starts, np.minimum(words.lengths, n_bytes))


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a platform-independent 64-bit hash over all bytes of each word."""
    hashes = mix64(
        word_prefixes(words, 8) + words.lengths.view(np.uint64) * _GOLDEN_RATIO
    )
    long_word_indices = np.flatnonzero(words.lengths > 8)
    run_indices, block_indices = run_positions(
        (words.lengths[long_word_indices] - 1) // 8
    )
    word_indices = long_word_indices[run_indices]
    offsets = 8 * block_indices + 8
    tail_blocks = _load_uint64(
        words.data,
        words.starts[word_indices] + offsets,
        words.lengths[word_indices] - offsets,
    )
    np.add.at(hashes, word_indices, mix64(tail_blocks + mix64(offsets.view(np.uint64))))
    return hashes


def hash_values(values: pa.Array) -> np.ndarray:
    """Hash non-null binary values with ``hash_words``, treating each value as a single word."""
    data, offsets = flatten_binary(values)
    word_bounds = np.arange(len(offsets))
    return hash_words(
        WordSpans(
            np.pad(data, (0, 8)), offsets[:-1], np.diff(offsets), word_bounds, offsets
        )
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, in time independent of the window size."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    powers = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO))
    inverse_powers = np.cumprod(
        np.full(n_windows, np.uint64(pow(int(_GOLDEN_RATIO), -1, 1 << 64)))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[window_size:] - prefix_sums[:n_windows]) * inverse_powers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _load_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
