"""Test best-two-fit against a piece-by-piece reference, and sequence packing end to end."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.packing import (
    best_two_fit,
    pack_pieces,
    assemble_sequences,
    tokenize_into_pieces,
)
from tests.llm.support import EDGE_CASE_ROWS, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def reference_packing(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        selected, remaining = [], []
        for length in unpacked:
            (selected if sum(selected) + length <= capacity else remaining).append(
                length
            )
        swap_capacity = capacity - sum(selected[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if selected[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(selected) > 1:
            remaining.append(selected.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), -pair[0])):
                remaining.remove(length)
                selected.append(length)
        unpacked = sorted(remaining, reverse=True)
        yield sorted(selected)


def reference_chunks(rows, tokenizer_file, capacity):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings, strict=True):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def collect_contiguous_sequences(packed_rows, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    by_sequence = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        by_sequence[piece.sequence_id].append(piece)
    for pieces in by_sequence.values():
        *offsets, size = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and size <= capacity
    return by_sequence


@pytest.mark.parametrize("seed", range(30))
def test_histogram_plan_matches_reference_packing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(
        rng.sample(range(1 + seed % 9, 61), rng.randrange(2, 25)), k=120
    )
    patterns = best_two_fit(Counter(lengths), 60)
    planned = [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]
    assert planned == list(reference_packing(lengths, 60))


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert list(best_two_fit({4: 2, 3: 4}, 10)) == [
        ({4: 1, 3: 2}, 1),
        ({4: 1, 3: 2}, 1),
    ]


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**12 // length) for length in range(1, 2049)}
    patterns = list(best_two_fit(counts, 2048))
    n_tokens = sum(length * n for length, n in counts.items())
    assert len(patterns) < 3 * 2048
    assert sum(repeats for _, repeats in patterns) < 1.001 * n_tokens / 2048


def test_packs_sample_table_with_minimal_padding(
    spark, sample_tables, sample_documents, tokenizer_file
):
    packed_rows = queries.packed_pieces(spark, sample_tables).collect()
    expected_pieces = reference_chunks(sample_documents, tokenizer_file, 2048)
    assert_same_rows(
        [p[:5] for p in packed_rows],
        [(*p[:4], zlib.crc32(p[4])) for p in expected_pieces],
    )
    assert (
        len(collect_contiguous_sequences(packed_rows, 2048))
        <= 1.005 * sum(p.length for p in packed_rows) / 2048
    )


def test_packs_and_assembles_edge_case_rows(documents, as_if_large, tokenizer_file):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 20_000)),
        (2, " a" * 31),
        (3, " a" * 32),
        (4, " a" * 63),
    ]
    rows += [(n, "a hot length") for n in range(100, 400)]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(rows), tokenizer_file, 0, capacity=32), 32
    )
    pieces = packed_df.collect()
    assert_same_rows(
        [piece[:5] for piece in pieces], reference_chunks(rows, tokenizer_file, 32)
    )
    expected = {
        n: b"".join(p.ids for p in seq)
        for n, seq in collect_contiguous_sequences(pieces, 32).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_preserves_extra_columns_and_rejects_invalid_lengths(frame):
    schema = (
        "doc_id bigint, piece int, length int, rank string, row string, offset string"
    )
    packed_df = pack_pieces(frame(schema, [(1, 0, 4, "a", "b", "c")]), 10)
    assert collect_sorted_rows(packed_df) == [(1, 0, 4, "a", "b", 0, 0)]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(frame(schema, [(1, 0, n, "", "", "") for n in (None, 0, 11)]), 10)


def test_empty_table(documents):
    assert collect_sorted_rows(queries.packing_plan(documents([]))) == []
