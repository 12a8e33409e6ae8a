"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

Each document is greedily factored against reference blocks taken from earlier documents (Kuruppu,
Puglisi and Zobel, SPIRE 2010). Factors of at least ``window`` words are duplicate spans. A greedy
factor can end inside another long match, so windows that cross each factor's end are checked too.
Hashes only identify candidate matches; every factor is verified word by word.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress, count
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nvl2, xxhash64

from tallymill.llm.arrays import find_word_spans, iter_row_chunks, rolling_hashes
from tallymill.llm.expressions import utf8_bytes
from tallymill.llm.reference_blocks import find_reference_blocks

WINDOW_WORDS = 50
BLOCK_WINDOWS = 128

_RESULT_COLUMN_TYPES = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<start: int, end: int>>",
}
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input, so
    the first document containing a passage keeps it, and repeats within one document are preserved.
    Each word is removed with its trailing whitespace; the rest of the text is unchanged.

    Returns all rows and columns, plus ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (word offsets, end exclusive), replacing any columns of those names. Null text
    has no words and stays null. Rows with the same id do not affect each other, and rows with a
    null id are neither modified nor used as references. ``block_windows`` affects only performance.
    """
    if min(window, block_windows) < 1:
        raise ValueError("window and block_windows must be at least 1")
    # Alias the input columns by position so they cannot collide with internal column names.
    aliases = {name: f"c{n}" for n, name in enumerate(docs.columns)}
    passthrough_columns = {
        name: aliases[name]
        for name in docs.columns
        if name.lower() not in _RESULT_COLUMN_TYPES
    }
    doc_id = col(aliases["doc_id"]).cast("bigint")
    text_alias = aliases["text"]
    corpus = docs.toDF(*aliases.values()).select(
        coalesce(doc_id, xxhash64(utf8_bytes(text_alias))).alias("key"),
        doc_id.alias("doc_id"),
        col(text_alias).cast("binary").alias("text"),
        *(name for name in passthrough_columns.values() if name != text_alias),
    )
    with_blocks = corpus.join(
        find_reference_blocks(corpus, window, block_windows), "key", "left"
    )
    with_blocks = with_blocks.withColumn("blocks", nvl2("doc_id", "blocks", lit(None)))

    result_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_COLUMN_TYPES.items()
    )
    return (
        with_blocks.mapInArrow(
            partial(_deduplicate_batches, window=window),
            f"{corpus.schema.toDDL()}, {result_ddl}",
        )
        .withColumn(text_alias, col("text").cast("string"))
        .select(*passthrough_columns.values(), *_RESULT_COLUMN_TYPES)
        .toDF(*passthrough_columns, *_RESULT_COLUMN_TYPES)
    )


def find_long_factors(
    words: list[bytes], blocks: Sequence[list[bytes]], window: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each factor of at least ``window`` words found within one block."""
    # Words are never empty, so an empty sentinel stops a factor at the end of its block.
    reference = [word for block in blocks for word in (*block, b"")]
    max_length = max(map(len, blocks), default=0) + 1
    reference_keys, reference_starts = np.unique(
        _window_keys(reference, window), return_index=True
    )
    if not len(reference_keys):
        return
    keys = _window_keys(words, window)
    key_indices = np.searchsorted(reference_keys, keys) % len(reference_keys)
    candidate_starts = np.flatnonzero(reference_keys[key_indices] == keys)

    position = 0
    while (i := np.searchsorted(candidate_starts, position)) < len(candidate_starts):
        start = int(candidate_starts[i])
        reference_start = reference_starts[key_indices[candidate_starts[i]]]
        lookahead = words[start : start + max_length]
        mismatches = map(
            ne, lookahead, reference[reference_start : reference_start + max_length]
        )
        length = next(compress(count(), mismatches), len(lookahead))
        if length >= window:
            yield start, start + length
        # Resume at the first window that crosses the factor's end, not at the end itself.
        position = start + max(length - window, 0) + 1


def _window_keys(words: list[bytes], window: int) -> np.ndarray:
    return rolling_hashes(
        np.fromiter(map(hash, words), np.int64).view(np.uint64), window
    )


def _find_duplicate_spans(
    text: bytes, blocks: list[bytes], window: int
) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in find_long_factors(
        text.split(), [block.split() for block in set(blocks)], window
    ):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def _remove_spans(
    text: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    offsets = [
        0,
        *np.append(word_starts, len(text))[np.array(spans, int).ravel()],
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_chunks(batches):
        words, texts = find_word_spans(batch["text"]), batch["text"].to_pylist()
        spans = [
            _find_duplicate_spans(text, blocks, window) if text and blocks else []
            for text, blocks in zip(texts, batch["blocks"].to_pylist(), strict=True)
        ]
        for row in compress(count(), spans):
            starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
            texts[row] = _remove_spans(
                texts[row], starts - words.text_starts[row], spans[row]
            )

        columns = {name: batch[name] for name in batch.column_names if name != "blocks"}
        columns["text"] = pa.array(texts, batch["text"].type)
        columns["n_words"] = np.diff(words.bounds)
        columns["n_removed"] = [
            sum(end - start for start, end in row_spans) for row_spans in spans
        ]
        columns["removed_spans"] = pa.array(spans, _SPANS_TYPE)
        yield pa.record_batch(columns)
