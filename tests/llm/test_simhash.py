"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tallymill.llm import queries, simhash
from tallymill.llm.clusters import connected_components
from tallymill.llm.tiles import TILE_COLUMNS, with_tiles
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    reference_component_labels,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_fingerprint(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(s.encode(), seed=42):064b}" for s in shingles]
    bits = (
        str(int(2 * column.count("1") > len(hashes)))
        for column in zip(*hashes, strict=True)
    )
    return int("".join(bits) or "0", 2)


def reference_duplicate_groups(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_component_labels(fingerprints, edges)


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def test_sample_table_matches_brute_force(spark, sample_tables, sample_documents):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_documents
    }
    groups = reference_duplicate_groups(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_tables), expected)


def test_edge_case_rows_and_skewed_group(documents, as_if_large):
    rows = [
        (n, f"{generate_text(1, 400)} {generate_text(n % 40, n % 8)}")
        for n in range(150)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "Two WORDS"),
        (201, "two\nwords"),
        (202, generate_text(2, 100_000)),
    ]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    groups = reference_duplicate_groups(
        {n: bits for n, bits in fingerprints.items() if n is not None}
    )
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), groups.get(doc_id))
        for doc_id, _ in rows
    ]
    assert_same_rows(
        simhash.find_near_duplicate_groups(documents(rows), shard_rows=4), expected
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4, 7])
def test_index_finds_same_components_as_brute_force(frame, max_distance):
    rng, fingerprints = random.Random(max_distance), set()
    for _ in range(300):
        base = rng.getrandbits(64)
        byte_indices = rng.sample(range(8), max_distance + rng.randrange(2))
        fingerprints |= {
            base,
            base ^ sum(1 << 8 * byte + rng.randrange(8) for byte in byte_indices),
        }
        fingerprints.add(base ^ rng.randrange(1, 256) << 8 * rng.randrange(8))
    fingerprints = {to_signed_int64(bits): bits for bits in fingerprints}
    nodes_df = frame("node bigint", [(node,) for node in fingerprints])
    edges = collect_sorted_rows(
        simhash._find_similar_pairs(nodes_df, max_distance, shard_rows=2)
    )
    assert reference_component_labels(
        fingerprints, edges
    ) == reference_duplicate_groups(fingerprints, max_distance)


def test_deduplication_keeps_one_row_per_group(documents):
    docs = documents(
        [
            *EDGE_CASE_ROWS,
            (5, generate_text(1, 300)),
            (3, generate_text(1, 300).title()),
        ]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs.select(*reversed(docs.columns)))
    assert deduplicated_df.columns == docs.columns[::-1]
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (None, -7, 3, 9001, 9004, 9005)],
    )


def test_empty_table(documents):
    assert collect_sorted_rows(simhash.find_near_duplicate_groups(documents([]))) == []


def test_tiles_have_bounded_size_and_cover_all_pairs(frame):
    df = frame("group int, member int", [(int(n >= 200), n) for n in range(205)])
    tiles = with_tiles(df, ["group"], "member", part_rows=20).groupBy(
        "group", *TILE_COLUMNS
    )
    tile_members = [row[-1] for row in tiles.agg({"member": "collect_list"}).collect()]
    assert max(map(len, tile_members)) <= 60
    covered_pairs = {
        pair for tile in tile_members for pair in combinations(sorted(tile), 2)
    }
    assert covered_pairs == {
        *combinations(range(200), 2),
        *combinations(range(200, 205), 2),
    }


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_are_independent_of_task_edge_limit(frame, links_per_task):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [(nodes[n], nodes[n + 1]) for n in range(399) if n % 97]
    actual = connected_components(frame("a bigint, b bigint", edges), links_per_task)
    assert dict(collect_sorted_rows(actual)) == reference_component_labels(
        nodes[1:], edges
    )


def test_texts_with_same_id_are_evaluated_independently(documents, either_size):
    a, b, c, d = (generate_text(seed, 4000) for seed in range(4))
    expected_rows = [(1, a), (5, b), (5, c), (7, d.title())]
    docs = documents(
        [*expected_rows, (5, f"{a} {generate_text(8, 30)}"), (9, b), (5, c), (7, d)]
    )
    groups_df = simhash.find_near_duplicate_groups(docs).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_rows(groups_df) == [
        (1, 1),
        (5, 1),
        (5, 5),
        (5, 5),
        (5, 5),
        (7, 7),
        (7, 7),
        (9, 5),
    ]
    assert collect_sorted_rows(
        simhash.drop_near_duplicates(docs)
    ) == collect_sorted_rows(documents(expected_rows))
