"""Index the blocks of earlier documents that each document must be factorized against.

Every document is split into reference blocks. Block b contains the windows that start between word
b * ``block_windows`` and the next block, so each window is fully contained in one block. Using one
earlier block per window gives the same spans as factorizing against all earlier blocks, and keeps
the cost linear no matter how many documents share a passage.

Indexing every window would shuffle more data than the corpus itself. Instead, consecutive windows
with the same *anchor* (their minimizer, the short n-gram with the lowest hash) are indexed as one
*segment*. Identical windows have identical anchors. A segment whose anchor appears in no other
document needs no block, and an exact duplicate of an earlier document's segment needs only that
document's blocks. Only the remaining segments are indexed window by window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.arrays import (
    find_word_spans,
    run_positions,
    iter_row_chunks,
    rolling_hashes,
    hash_words,
)
from tallymill.operators.joins import skew_aware_join
from tallymill.plans.lineage import materialize
from tallymill.plans.scratch import create_scratch_location, scratch_scope
from tallymill.plans.sizes import get_shuffle_partitions
from tallymill.sources.tables import write_table

_WINDOW_SCHEMA = "digest bigint, doc_id bigint, first int"
_SEGMENT_SCHEMA = f"{_WINDOW_SCHEMA}, n_windows int, anchor bigint"


def find_reference_blocks(
    corpus: DataFrame, window: int, block_windows: int
) -> DataFrame:
    """Return the text ``blocks`` covering all windows each ``key`` shares with earlier documents.

    ``corpus`` must have ``doc_id``, ``text`` as bytes and a join ``key`` that equals ``doc_id``
    where that is non-null. Every join uses all its columns, so Spark shuffles it once and reuses
    the exchange.
    """
    segments = _find_shared_segments(corpus, window)
    is_duplicate = col("holder.doc_id") < col("doc_id")
    unresolved = (
        segments.filter(~is_duplicate & col("has_variants"))
        .groupBy(col("doc_id").alias("key"))
        .agg(collect_set(struct("first", "n_windows")).alias("stretches"))
    )
    windows = corpus.join(unresolved, "key").mapInArrow(
        partial(_hash_windows, window=window), _WINDOW_SCHEMA
    )
    windows = _with_reference_location(windows).withColumn("n_windows", lit(1))

    first = col("holder.first")
    last = col("holder.first") + col("n_windows") - 1
    block_ids = sequence(floor(first / block_windows), floor(last / block_windows))
    requests = (
        segments.unionByName(windows, allowMissingColumns=True)
        .filter(is_duplicate)
        .select(
            col("doc_id").alias("reader"),
            col("holder.doc_id").alias("key"),
            explode(block_ids).alias("block"),
        )
    )
    return _fetch_blocks(corpus, requests, window, block_windows)


def _find_shared_segments(corpus: DataFrame, window: int) -> DataFrame:
    """Return segments whose anchor occurs in multiple documents, with a ``holder`` reference."""
    texts = corpus.select("doc_id", "text").dropna()
    location = create_scratch_location(corpus.sparkSession)
    with scratch_scope():
        segments = materialize(
            texts.mapInArrow(partial(_extract_segments, window=window), _SEGMENT_SCHEMA)
        )
        anchors = (
            segments.groupBy("anchor")
            .agg(
                (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
                (F.min("digest") < F.max("digest")).alias("has_variants"),
            )
            .filter("is_shared")
            .drop("is_shared")
        )
        shared_segments = skew_aware_join(
            segments, materialize(anchors), ["anchor"]
        ).drop("anchor")
        return write_table(_with_reference_location(shared_segments), location)


def _with_reference_location(df: DataFrame) -> DataFrame:
    """Add ``holder``, a location with the same ``digest``, in an earlier document if one exists.

    Rows are salted to avoid skew. Each row references the first row of its digest's salt bucket,
    and only those first rows reference the overall first. This way no single task or referenced
    document receives all the requests for a frequent passage.
    """
    salt = pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(df.sparkSession)))
    salted_window = Window.partitionBy("digest", salt)
    merge_window = Window.partitionBy(
        "digest", when(expr("holder.doc_id < doc_id"), salt)
    )
    df = df.withColumn("holder", F.min(struct("doc_id", "first")).over(salted_window))
    return df.withColumn("holder", F.min("holder").over(merge_window))


def _fetch_blocks(
    corpus: DataFrame, requests: DataFrame, window: int, block_windows: int
) -> DataFrame:
    """Extract each requested ``block`` from document ``key`` and group the blocks by ``reader``."""
    requests_by_key = requests.groupBy("key").agg(
        collect_set(struct("block", "reader")).alias("orders")
    )

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_chunks(batches):
            readers, blocks = [], []
            for text, doc_requests in zip(
                batch["text"].to_pylist(), batch["orders"], strict=True
            ):
                block_ids, reader_ids = (
                    field.to_numpy() for field in doc_requests.values.flatten()
                )
                words = text.split()
                sort_order = np.argsort(block_ids)
                block_ids, group_starts = np.unique(
                    block_ids[sort_order], return_index=True
                )
                readers += np.split(reader_ids[sort_order], group_starts[1:])
                for start in (block_ids * block_windows).tolist():
                    blocks.append(
                        b" ".join(words[start : start + block_windows + window - 1])
                    )
            yield pa.record_batch({"readers": readers, "block": blocks})

    return (
        corpus.join(requests_by_key, "key")
        .mapInArrow(extract_blocks, "readers array<bigint>, block binary")
        .select(explode("readers").alias("key"), "block")
        .groupBy("key")
        .agg(collect_list("block").alias("blocks"))
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    anchor_words = max(1, window // 4)
    for batch in iter_row_chunks(batches):
        words = find_word_spans(batch["text"])
        word_hashes = hash_words(words)
        row_idx, positions = run_positions(
            np.maximum(np.diff(words.bounds) - window + 1, 0)
        )
        window_starts = words.bounds[row_idx] + positions
        ngram_hashes = rolling_hashes(word_hashes, anchor_words)
        anchors = _sliding_minimum(ngram_hashes, window - anchor_words + 1)[
            window_starts
        ]
        segment_starts = np.flatnonzero(
            (positions == 0) | (anchors != np.roll(anchors, 1))
        )
        digests = np.add.reduceat(
            rolling_hashes(word_hashes, window)[window_starts], segment_starts
        )
        yield pa.record_batch(
            {
                "digest": digests.view(np.int64),
                "doc_id": batch["doc_id"].take(row_idx[segment_starts]),
                "first": positions[segment_starts].astype(np.int32),
                "n_windows": np.diff(segment_starts, append=len(window_starts)).astype(
                    np.int32
                ),
                "anchor": anchors[segment_starts].view(np.int64),
            }
        )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_chunks(batches):
        words = find_word_spans(batch["text"])
        segment_rows, _ = run_positions(batch["stretches"].value_lengths().to_numpy())
        starts, n_windows = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        segment_idx, window_idx = run_positions(n_windows)
        row_idx = segment_rows[segment_idx]
        positions = starts[segment_idx] + window_idx
        # Different texts with the same id receive each other's segments, so check the bounds.
        in_bounds = positions + window <= np.diff(words.bounds)[row_idx]
        row_idx = row_idx[in_bounds]
        positions = positions[in_bounds]
        digests = rolling_hashes(hash_words(words), window)[
            words.bounds[row_idx] + positions
        ]
        # Deduplicate windows within a document, since one entry covers all occurrences.
        _, unique_idx = np.unique(digests + row_idx.view(np.uint64), return_index=True)
        yield pa.record_batch(
            {
                "digest": digests[unique_idx].view(np.int64),
                "doc_id": batch["doc_id"].take(row_idx[unique_idx]),
                "first": positions[unique_idx].astype(np.int32),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
