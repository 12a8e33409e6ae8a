"""Test the pigeonhole similarity join against brute-force pairwise cosine similarity."""

import math
import os
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymill.llm import queries
from tallymill.llm.embeddings import _Grid, find_near_duplicate_vectors
from tallymill.plans.scratch import get_checkpoint_dir
from tests.llm.support import reference_component_labels
from tests.support import assert_same_rows, collect_sorted_rows


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist(
        [{"vec_id": n, "embedding": v} for n, v in rows], schema
    )
    conflicting_columns = (
        f"1 AS {name}" for name in ("digest", "node", "vector", "n_links", "kept")
    )
    return spark.createDataFrame(table).selectExpr("*", *conflicting_columns)


def reference_duplicate_groups(ids, vectors, min_cosine=0.9):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= min_cosine) & ~np.eye(
        len(ids), dtype=bool
    )
    groups = reference_component_labels(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    degrees = dict(zip(ids, adjacency.sum(axis=1).tolist(), strict=True))
    return [(n, degrees[n], groups[n], groups[n] == n) for n in ids]


def make_borderline_clusters(n_dims, n_rows=400):
    """Generate clusters with pairwise cosine similarities around 0.9.

    About a third of the rows fall in one cluster, and some rows are exact duplicates.
    """
    rng = np.random.default_rng(n_dims)
    centroids = rng.normal(size=(40, n_dims))[
        np.maximum(rng.integers(-20, 40, n_rows), 0)
    ]
    vectors = centroids + rng.normal(size=(n_rows, n_dims)) * 0.34
    vectors[:30] = vectors[30:33].repeat(10, axis=0)
    vectors[40] = vectors[41] * 3
    return vectors


def get_scratch_file_sizes(spark):
    """Return the size of each shuffle and checkpoint file, keyed by (directory, filename)."""
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for root_dir in (get_checkpoint_dir(spark), *block_manager.localDirsString()):
        for directory, _, filenames in os.walk(root_dir):
            for filename in filenames:
                with suppress(FileNotFoundError):
                    sizes[directory, filename] = os.path.getsize(
                        f"{directory}/{filename}"
                    )
    return sizes


@pytest.mark.parametrize(
    ("n_dims", "block_dims", "cell_rows"), [(64, 8, 50), (11, 2, 20)]
)
def test_near_duplicates_match_brute_force(
    spark, as_if_large, n_dims, block_dims, cell_rows
):
    vectors = make_borderline_clusters(n_dims)
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    vectors_df = make_vectors_df(spark, zip(ids, vectors.tolist(), strict=True))
    actual = find_near_duplicate_vectors(vectors_df, 0.9, block_dims, cell_rows)
    assert_same_rows(actual, reference_duplicate_groups(ids, vectors))


def test_fine_grid_does_not_write_candidate_cells_to_disk(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 64))
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    existing_files = get_scratch_file_sizes(spark)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: find_near_duplicate_vectors(vectors_df, cell_rows=50).collect()
        )
        peak_bytes = 0
        while wait([future], timeout=0.1).not_done:
            new_sizes = (
                size
                for path, size in get_scratch_file_sizes(spark).items()
                if path not in existing_files
            )
            peak_bytes = max(peak_bytes, sum(new_sizes))
    assert_same_rows(
        future.result(), reference_duplicate_groups(range(len(vectors)), vectors)
    )
    assert 0 < peak_bytes < 4 * vectors.nbytes


@pytest.mark.parametrize("min_cosine", [0.9, 0.2])
def test_finds_near_duplicates_across_partitions_with_mixed_dimensions(
    spark, min_cosine
):
    rows, expected = [], []
    for n_dims in (5, 64, 100):
        vectors = make_borderline_clusters(n_dims, n_rows=200)
        ids = range(len(rows), len(rows) + len(vectors))
        rows += zip(ids, vectors.tolist(), strict=True)
        expected += reference_duplicate_groups(ids, vectors, min_cosine)
    vectors_df = make_vectors_df(spark, rows)
    actual = find_near_duplicate_vectors(
        vectors_df, min_cosine, cell_rows=8, part_values=6000
    )
    assert_same_rows(actual, expected)


def test_deep_grid_prunes_cells_without_missing_pairs_in_range():
    vectors = make_borderline_clusters(64)
    grid = _Grid(min_cosine=0.9, block_dims=8, depth=14)
    points = grid.blocks(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[0]
    rows, cells, is_home = grid.cells(points, n_blocks=8)
    is_candidate = np.array(
        [np.isin(cells[is_home], cells[rows == row]) for row in range(len(points))]
    )
    in_range = ((points[:, None] - points) ** 2).sum(axis=2) <= grid.budget(8)
    assert (is_candidate | is_candidate.T)[in_range].all()
    assert len(rows) < 0.05 * len(points) * 2**14


def test_sample_table_matches_brute_force(spark, sample_tables):
    table = pq.read_table(f"{sample_tables}/embeddings.parquet").to_pydict()
    expected = reference_duplicate_groups(table["vec_id"], np.array(table["embedding"]))
    assert_same_rows(queries.embedding_groups(spark, sample_tables), expected)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    expected = [(n, 0, n, True) for n, _ in rows]
    rows += [
        (21, [1e300, 1e300]),
        (20, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
    ]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
        (22, 3, 20, False),
    ]
    rows += [(None, [1.0, 1.0]), (30, [1.0, 1.0, 0.0])]
    expected += [(None, 0, None, True), (30, 0, 30, True)]
    assert_same_rows(
        find_near_duplicate_vectors(make_vectors_df(spark, rows)), expected
    )


def test_empty_table(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(make_vectors_df(spark, [])))
        == []
    )


def test_vectors_with_same_id_are_evaluated_independently(spark):
    rows = [
        (1, [1.0, 0.0]),
        (5, [1.0, 0.1]),
        (5, [0.0, 1.0]),
        (8, [0.1, 1.0]),
        (9, [0.2, 1.0]),
    ]
    result = find_near_duplicate_vectors(make_vectors_df(spark, rows))
    first_group = [(1, 1, 1, True), (5, 1, 1, False)]
    assert collect_sorted_rows(result) == [
        *first_group,
        (5, 2, 5, True),
        (8, 2, 5, False),
        (9, 2, 5, False),
    ]
