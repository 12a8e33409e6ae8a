"""Pack documents into training sequences with best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest remaining piece that fits. Its smallest piece is
then replaced by the best-fitting pair of remaining pieces, if that leaves less unused space.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed
from a length histogram. The plan's size scales with the capacity, not with the corpus. Spark then
ranks the pieces within each length, and a piece's rank determines its sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from tallymill.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    run_positions,
    iter_row_chunks,
)
from tallymill.llm.expressions import utf8_bytes
from tallymill.llm.tokenizing import ID_TYPE, SharedTokenizer
from tallymill.operators.series import with_running_totals
from tallymill.plans.lineage import materialize

SEQUENCE_CAPACITY = 2048

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split it if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length`` and the
    token ``ids`` as bytes. Only a document's first piece can be shorter than ``capacity``. Null
    text is treated as empty and produces a one-token piece. Duplicate rows and null document ids
    get no special handling. No other column is read.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file, eos_id)
    texts = docs.select(col("doc_id").cast("bigint"), utf8_bytes("text").alias("text"))
    return texts.mapInArrow(
        partial(_tokenize_and_split, tokenizer=tokenizer, capacity=capacity),
        _PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous ``offset`` in that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other
    columns are preserved, but an existing ``sequence_id`` or ``offset`` is overwritten. Length ties
    are broken by ``doc_id`` and ``piece``, and duplicate rows are placed separately.
    """
    sort_columns = col("length").cast("bigint"), "doc_id", "piece"
    materialized = materialize(pieces.select(*sort_columns, struct("*").alias("row")))
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    # The plan is small: each pattern exhausts a length or leaves too few of it to fill a sequence.
    placements = np.array(list(_plan_placements(counts, capacity)), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    plan = broadcast(
        pieces.sparkSession.createDataFrame(
            pa.table(list(placements.T), list(_PLACEMENT_COLUMNS))
        )
    )
    assigned = (
        with_running_totals(
            materialized, ["length"], ["doc_id", "piece"], {"rank": lit(1)}
        )
        .join(plan, "length")
        .withColumn("nth", col("rank") - col("first_rank"))
        .filter("nth >= 0 AND nth < n_pieces")
    )
    row = (
        col("row")
        .withField("sequence_id", expr("first_sequence + nth DIV per_sequence"))
        .withField("offset", expr("first_offset + nth % per_sequence * length"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` bytes per ``sequence_id``, with piece ``doc_ids`` and ``lengths``.

    A trainer can use the lengths to mask attention across piece boundaries.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack ``counts[length]`` pieces of each length, yielding each pattern and its repeat count."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    while remaining.any():
        greedy = _greedy_fill(remaining, capacity)
        pattern = _apply_best_swap(greedy, remaining, capacity)
        # The pattern repeats while all pieces used by the greedy fill and the swap are available.
        repeats = 1 + min(
            int(remaining[length] - max(n, greedy[length])) // n
            for length, n in pattern.items()
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def _greedy_fill(remaining: np.ndarray, capacity: int) -> Counter:
    pattern = Counter()
    free_space = capacity
    max_length = capacity
    while len(
        candidates := np.flatnonzero(remaining[: min(free_space, max_length) + 1])
    ):
        length = int(candidates[-1])
        pattern[length] = min(free_space // length, int(remaining[length]))
        free_space = free_space - pattern[length] * length
        max_length = length - 1
    return pattern


def _apply_best_swap(pattern: Counter, remaining: np.ndarray, capacity: int) -> Counter:
    """Replace the smallest piece with the best-fitting pair if that leaves less unused space.

    Single-piece patterns are left unchanged, since the piece would just start the next sequence.
    """
    free_space = capacity - sum(length * n for length, n in pattern.items())
    if free_space == 0 or pattern.total() == 1:
        return pattern
    min_length = min(pattern)
    available = remaining.copy()
    available[list(pattern)] -= list(pattern.values())

    lengths = np.flatnonzero(available)
    max_fit_idx = (
        np.searchsorted(lengths, free_space + min_length - lengths, side="right") - 1
    )
    partner_idx = np.minimum(
        max_fit_idx, np.arange(len(lengths)) - (available[lengths] < 2)
    )
    pair_lengths = np.where(partner_idx >= 0, lengths + lengths[partner_idx], 0)
    if pair_lengths.max(initial=0) <= min_length:
        return pattern
    # Ties go to the most balanced pair, which saves short pieces for small gaps.
    best = pair_lengths.argmax()
    return (
        pattern
        - Counter([min_length])
        + Counter(lengths[[best, partner_idx[best]]].tolist())
    )


def _plan_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_PLACEMENT_COLUMNS`` row per pattern and length, mapping ranks to positions."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, repeats in best_two_fit(counts, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            yield length, assigned_counts[
                length
            ] + 1, n * repeats, n, first_sequence, offset
            assigned_counts[length] += n * repeats
            offset += n * length
        first_sequence += repeats


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_chunks(batches):
        ids, doc_offsets = tokenizer.encode(batch["text"])
        n_extra_pieces, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
        row_idx, piece_idx = run_positions(n_extra_pieces + 1)
        lengths = np.where(piece_idx == 0, remainders[row_idx] + 1, capacity)
        piece_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[row_idx],
                "length": lengths,
                "ids": to_binary_array(ids, piece_offsets * ID_TYPE.itemsize).cast(
                    pa.binary()
                ),
            }
        )
