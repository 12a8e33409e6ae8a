"""Find near-duplicate vectors with an exact similarity join using subspace pigeonhole filtering.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. If their
coordinates are split into equal blocks, at least one block is within its proportional share of that
distance budget. With the blocks arranged in a ring, there is also a block such that every chain of
consecutive blocks starting from it is within its share (Qin and Xiao, 2018). A random rotation
first spreads the distance evenly across blocks, so that few false positives pass the filter.

Each block is range-joined on a grid: a vector is assigned to one cell and probes the neighbouring
cells within range. Candidates from all blocks are verified in double precision, and a pair that
passes in several blocks is counted only in the first. Rotated coordinates are rounded to integers,
with the budget widened to compensate, so that the first block is unambiguous.

A vector has hundreds of cells within range, too many to replicate it to in a shuffle. Instead, the
vectors are stored once, in partitions ("parts") of bounded size. Spark joins the parts into pairs
("tiles"), and each tile's task builds its grids locally.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    inline,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.arrays import mix64, slice_by_budget
from tallymill.llm.clusters import union_components, with_cluster_leaders
from tallymill.operators.joins import skew_aware_join
from tallymill.plans.lineage import materialize
from tallymill.session import session_settings

CELL_ROWS = 128
VALUES_PER_PART = 1 << 22

# L2 norm of a rotated vector. Dot products of these integer vectors are exact in single precision.
_SCALE = 2048
_CHAIN_BLOCKS = 3
_VALUES_PER_BATCH = 1 << 15
_INDEX_BATCH_SIZE = 256
_DOT_PRODUCTS_PER_BATCH = 1_000_000
_VERIFY_BATCH_SIZE = 1024
_MEMBER_COLUMNS = ["digest", "first_id", "n_copies", "node"]

# Write each part to its own file, and read at most one file per join side in each task.
_ONE_ROW_PER_FILE = {"spark.sql.files.maxRecordsPerFile": "1"}
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    block_dims: int = 8,
    cell_rows: int = CELL_ROWS,
    part_values: int = VALUES_PER_PART,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows match if their ``embedding`` values have the same dimension and a cosine similarity of
    at least ``min_cosine``. ``n_links`` counts direct matches. ``component_id`` is the smallest id
    in the connected component, and the row with that id is kept. Duplicate rows match like any
    other identical vectors, and rows that share an id are compared by their own vectors. A row
    matches nothing and is kept if its id is null, or if its vector is null, empty, all zeros, or
    has a null or non-finite element. No other column is read.

    Identical vectors are deduplicated before the join. A task holds at most two parts of about
    ``part_values`` elements each. ``part_values``, ``block_dims`` and ``cell_rows`` affect only
    speed and memory use.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine must be from -1 to 1, not {min_cosine}")
    if block_dims < 1 or block_dims.bit_count() != 1:
        raise ValueError(f"block_dims must be a power of two, not {block_dims}")
    if part_values < 1:
        raise ValueError(f"part_values must be positive, not {part_values}")
    vector = col("embedding")
    digest = struct(
        xxhash64(vector).alias("a"), xxhash64(F.size(vector), vector).alias("b")
    )
    is_valid = col("vec_id").isNotNull() & _is_finite_nonzero(vector)
    hashed = vectors.select(
        col("vec_id").cast("bigint"), vector, when(is_valid, digest).alias("digest")
    )
    distinct_vectors = (
        hashed.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("n_copies"),
            first(vector).alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    spark = vectors.sparkSession
    n_values = vectors.agg(F.sum(array_size(vector))).first()[0] or 0
    min_parts_for_parallelism = (
        math.isqrt(2 * spark.sparkContext.defaultParallelism) + 1
    )
    n_parts = max(math.ceil(n_values / part_values), min_parts_for_parallelism)
    with session_settings(spark, _ONE_ROW_PER_FILE):
        parts = materialize(
            _partition_vectors(distinct_vectors.coalesce(n_parts), part_values)
        )
    with session_settings(spark, _ONE_FILE_PER_TASK):
        matches = materialize(_range_join(parts, min_cosine, block_dims, cell_rows))

    edges = matches.filter(col("root") != col("node")).select("root", "node")
    duplicates = (
        with_cluster_leaders(parts.select(inline("members")), edges)
        .join(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_near")),
            "node",
            "left",
        )
        .select(
            "digest",
            (zeroifnull("n_near") + col("n_copies") - 1).alias("n_links"),
            col("leader.first_id").alias("component"),
        )
        .filter(col("n_links") > 0)
    )
    component = coalesce("component", "vec_id")
    return skew_aware_join(
        hashed.drop("embedding"), materialize(duplicates), ["digest"], "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


@dataclass(frozen=True)
class _Grid:
    """Grid index for the range join. Each block's subspace is split into 2 ** ``depth`` cells."""

    min_cosine: float
    block_dims: int
    depth: int

    def blocks(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply a randomised Hadamard rotation. The result is indexed by (block, row, axis)."""
        n_rows, n_dims = unit_vectors.shape
        padded_dims = max(1 << (n_dims - 1).bit_length(), self.block_dims)
        signs = np.where(mix64(np.arange(n_dims, dtype=np.uint64)) & 1, 1.0, -1.0)
        points = np.pad(unit_vectors * signs, [(0, 0), (0, padded_dims - n_dims)])
        for _ in range(padded_dims.bit_length() - 1):
            even, odd = points[:, 0::2], points[:, 1::2]
            points = np.hstack([even + odd, even - odd])
        points = np.rint(points * (_SCALE / math.sqrt(padded_dims))).astype(np.float32)
        return np.ascontiguousarray(
            points.reshape(n_rows, -1, self.block_dims).swapaxes(0, 1)
        )

    def budget(self, n_blocks: int) -> int:
        """Return the squared-distance budget for one block.

        Allows for rounding, which changes each coordinate difference by at most 1.
        """
        radius = _SCALE * math.sqrt(2 - 2 * self.min_cosine) + math.sqrt(
            n_blocks * self.block_dims
        )
        return math.ceil(radius**2 / n_blocks)

    def homes(self, points: np.ndarray, n_blocks: int) -> np.ndarray:
        """Return the id of the cell that contains each of a block's ``points``."""
        cell_ids = np.zeros(len(points), np.int32)
        for values, bounds in zip(points.T, self._cuts(n_blocks), strict=True):
            cell_ids = cell_ids * (len(bounds) - 1) + np.searchsorted(
                bounds[1:-1], values
            ).astype(np.int32)
        return cell_ids

    def cells(
        self, points: np.ndarray, n_blocks: int, is_self_join: bool = True
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each of a block's ``points`` to its own cell and to neighbouring cells in range.

        Returns row indexes, cell ids, and a mask of the own-cell assignments. Those come first,
        ordered by row, followed by the neighbour assignments, ordered by cell. If ``is_self_join``
        is set, each pair of cells only needs to be probed in one direction.
        """
        # Squared distances to the bins of the leading axes and to those of the remaining axes.
        # A cell combines one bin from each group.
        sq_dists = [np.zeros((1, len(points)), np.float32)] * 2
        for values, bounds in zip(points.T, self._cuts(n_blocks), strict=True):
            offsets = bounds[:, None] - values
            axis_dists = np.maximum(0, np.maximum(offsets[:-1], -offsets[1:]))
            group = int(len(sq_dists[0]) >= 1 << self.depth // 2)
            sq_dists[group] = (sq_dists[group][:, None] + axis_dists**2).reshape(
                -1, len(points)
            )

        own_cells = self.homes(points, n_blocks)
        budget = self.budget(n_blocks)
        can_probe = np.less if is_self_join else np.not_equal
        neighbours = [
            np.flatnonzero((sq_dist <= remaining) & can_probe(own_cells, cell)).astype(
                np.int32
            )
            for cell, (sq_dist, remaining) in enumerate(
                product(sq_dists[0], budget - sq_dists[1])
            )
        ]
        rows = np.concatenate([np.arange(len(own_cells), dtype=np.int32), *neighbours])
        cells = np.concatenate([own_cells, np.arange(len(neighbours), dtype=np.int32)])
        counts = np.concatenate(
            [np.ones_like(own_cells), [len(indexes) for indexes in neighbours]]
        )
        return (
            rows,
            cells.repeat(counts),
            (np.arange(len(cells)) < len(own_cells)).repeat(counts),
        )

    def _cuts(self, n_blocks: int) -> Iterator[np.ndarray]:
        """Yield each block axis's bin edges, equal-frequency for uniformly distributed vectors."""
        distribution = NormalDist(0, _SCALE / math.sqrt(n_blocks * self.block_dims))
        for axis in range(self.block_dims):
            n_bins = 1 << len(range(axis, self.depth, self.block_dims))
            quantiles = [
                round(distribution.inv_cdf(i / n_bins)) for i in range(1, n_bins)
            ]
            yield np.float32([-np.inf, *quantiles, np.inf])


class _JoinSide(NamedTuple):
    """A part's vectors of equal dimension, as original ``values`` and rotated ``blocks``."""

    values: np.ndarray
    blocks: np.ndarray

    def chain(self, block: int, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Concatenate ``_CHAIN_BLOCKS`` blocks from ``block``, wrapping around without repeats."""
        block_indexes = np.unique((block + np.arange(_CHAIN_BLOCKS)) % len(self.blocks))
        return np.hstack([self.blocks[i][rows] for i in block_indexes])


def _partition_vectors(distinct_vectors: DataFrame, part_values: int) -> DataFrame:
    """Return one row per ``part``, with its ``members`` and their vectors as Arrow IPC ``data``."""

    def pack_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for rows in slice_by_budget(lengths, min(part_values, _VALUES_PER_BATCH)):
                buffer.append(batch[rows])
                n_buffered += lengths[rows].sum()
                if n_buffered >= part_values:
                    yield _serialise_part(pa.concat_batches(buffer))
                    buffer, n_buffered = [], 0
        if buffer:
            yield _serialise_part(pa.concat_batches(buffer))

    member_type = distinct_vectors.select(_MEMBER_COLUMNS).schema.simpleString()
    return distinct_vectors.mapInArrow(
        pack_parts, f"part bigint, members array<{member_type}>, data binary"
    )


def _serialise_part(batch: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    vectors = batch.select(["node", "n_copies", "vector"])
    with pa.ipc.new_stream(sink, vectors.schema) as writer:
        writer.write(vectors)
    members = pa.ListArray.from_arrays(
        [0, len(batch)], batch.select(_MEMBER_COLUMNS).to_struct_array()
    )
    data = [sink.getvalue().to_pybytes()]
    return pa.record_batch(
        {"part": batch["node"][:1], "members": members, "data": data}
    )


def _range_join(
    parts: DataFrame, min_cosine: float, block_dims: int, cell_rows: int
) -> DataFrame:
    """Return the tile-local ``n_links`` and component ``root`` per tile and matched ``node``."""

    def join_tiles(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sides in _group_by_dimension(tiles):
            # Index the larger side: more rows give a finer grid, which prunes more pairs.
            probe, build = sorted(sides, key=len)
            depth = math.ceil(math.log2(max(len(build) / cell_rows, 1)))
            yield _join_tile(build, probe, _Grid(min_cosine, block_dims, depth))

    low, high = (
        parts.select("part", "data").toDF(f"{n}_part", n) for n in ("low", "high")
    )
    # A Cartesian product rereads the stored parts for each tile, avoiding any shuffle write.
    tiles = low.join(
        high.hint("shuffle_replicate_nl"), col("low_part") <= col("high_part")
    )
    high_or_null = when(col("low_part") < col("high_part"), col("high")).alias("high")
    return tiles.select("low", high_or_null).mapInArrow(
        join_tiles, "node bigint, n_links bigint, root bigint"
    )


def _group_by_dimension(
    tiles: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield both join sides per tile and dimension. A self-join yields the same batch for both."""

    def read_by_dimension(data: pa.Scalar) -> dict[int, pa.RecordBatch]:
        part = pa.ipc.open_stream(data.as_buffer()).read_next_batch()
        lengths = part["vector"].value_lengths().to_numpy()
        dimensions = np.unique(lengths)
        return {
            n: part.filter(lengths == n) if len(dimensions) > 1 else part
            for n in dimensions
        }

    for batch in tiles:
        for low, high in zip(batch["low"], batch["high"], strict=True):
            left = read_by_dimension(low)
            right = read_by_dimension(high) if high.is_valid else left
            yield from ((left[n], right[n]) for n in left.keys() & right.keys())


def _join_tile(
    build: pa.RecordBatch, probe: pa.RecordBatch, grid: _Grid
) -> pa.RecordBatch:
    parts = [build] if build is probe else [build, probe]
    nodes, n_copies = (
        np.concatenate([part[n] for part in parts]) for n in ("node", "n_copies")
    )
    sides = [_rotate_vectors(part["vector"], grid) for part in parts]

    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    pending_edges, n_pending = [], 0
    for rows, columns, is_match in _find_similar_pairs(sides[0], sides[-1], grid):
        columns = columns + len(nodes) - len(probe)
        n_links[rows] += is_match @ n_copies[columns]
        n_links[columns] += n_copies[rows] @ is_match
        a, b = np.nonzero(is_match & (roots[rows, None] != roots[columns]))
        pending_edges.append(np.stack([rows[a], columns[b]]))
        n_pending += len(a)
        # Each union scans all nodes, so buffer at least that many edges to amortise the cost.
        if n_pending >= len(nodes):
            roots = union_components(roots, *np.hstack(pending_edges))
            pending_edges = []
            n_pending = 0
    if pending_edges:
        roots = union_components(roots, *np.hstack(pending_edges))
    result = pa.record_batch({"node": nodes, "n_links": n_links, "root": nodes[roots]})
    return result.filter(n_links > 0)


def _rotate_vectors(vectors: pa.Array, grid: _Grid) -> _JoinSide:
    values = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    batch_slices = slice_by_budget(
        vectors.value_lengths().to_numpy(), _VALUES_PER_BATCH
    )
    return _JoinSide(
        values, np.hstack([grid.blocks(_l2_normalise(values[s])) for s in batch_slices])
    )


def _find_similar_pairs(
    build: _JoinSide, probe: _JoinSide, grid: _Grid
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (build indexes, probe indexes, match mask). Each match is emitted once."""
    budget = grid.budget(len(build.blocks))

    def passes_filter(block: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        in_range = _within_distance(
            build.blocks[block][rows], probe.blocks[block][columns], budget
        )
        chains = build.chain(block, rows), probe.chain(block, columns)
        return in_range & _within_distance(*chains, _CHAIN_BLOCKS * budget)

    for block, points in enumerate(build.blocks):
        build_cells = grid.homes(points, len(build.blocks))
        for rows, columns in _find_candidates(build, probe, build_cells, block, grid):
            cosines = (
                _l2_normalise(build.values[rows])
                @ _l2_normalise(probe.values[columns]).T
            )
            is_match = cosines >= grid.min_cosine
            if build is probe:
                is_match &= (build_cells[columns] != build_cells[rows[0]]) | (
                    rows[:, None] < columns
                )
            for i in range(block + 1):
                columns, is_match = _drop_empty_columns(columns, is_match)
                if not is_match.size:
                    break
                is_match &= passes_filter(i, rows, columns) == (i == block)
            if is_match.any():
                yield rows, columns, is_match


def _find_candidates(
    build: _JoinSide, probe: _JoinSide, build_cells: np.ndarray, block: int, grid: _Grid
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate (build indexes, probe indexes) for each cell.

    Every candidate is within range of at least one vector on the other side.
    """
    n_blocks = len(build.blocks)
    split_cell_ids = np.arange(1, 1 << grid.depth, dtype=np.int32)

    def group_by_cell(cell_ids: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(cell_ids)
        return np.split(order, np.searchsorted(cell_ids[order], split_cell_ids))

    assigned_rows, cells, is_own_cell = grid.cells(
        probe.blocks[block], n_blocks, build is probe
    )
    neighbour_slice = slice(len(probe.values), None)
    neighbours = np.split(
        assigned_rows[neighbour_slice],
        np.searchsorted(cells[neighbour_slice], split_cell_ids),
    )
    left_augmented = _augment_left(
        build.chain(block), _CHAIN_BLOCKS * grid.budget(n_blocks)
    )
    right_augmented = _augment_right(probe.chain(block))
    for build_rows, *probe_groups in zip(
        group_by_cell(build_cells),
        group_by_cell(cells[is_own_cell]),
        neighbours,
        strict=True,
    ):
        probe_rows = np.concatenate(probe_groups)
        for rows in _iter_chunks(build_rows, _INDEX_BATCH_SIZE):
            rows, columns = _filter_in_range(
                left_augmented, rows, right_augmented, probe_rows
            )
            yield from (
                (rows, chunk) for chunk in _iter_chunks(columns, _VERIFY_BATCH_SIZE)
            )


def _filter_in_range(
    left_augmented: np.ndarray,
    rows: np.ndarray,
    right_augmented: np.ndarray,
    columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and columns of pairs within the distance budget, using cache-sized chunks."""
    points = np.ascontiguousarray(left_augmented[rows].T)
    row_mask = np.zeros(len(rows), bool)
    matched_columns = [columns[:0]]
    for chunk in _iter_chunks(columns, max(_DOT_PRODUCTS_PER_BATCH // points.size, 1)):
        excess = right_augmented.take(chunk, axis=0) @ points
        if excess.min() <= 0:
            in_range = excess <= 0
            row_mask |= in_range.any(axis=0)
            matched_columns.append(chunk[in_range.any(axis=1)])
    return rows[row_mask], np.concatenate(matched_columns)


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _augment_left(points: np.ndarray, budget: int) -> np.ndarray:
    """Map each point x to (x, 1, |x|^2 - budget)."""
    sq_norms = (points**2).sum(axis=1, keepdims=True)
    return np.hstack([points, np.ones_like(sq_norms), sq_norms - budget])


def _augment_right(points: np.ndarray) -> np.ndarray:
    """Map each point y to (-2y, |y|^2, 1).

    Its dot product with a left-augmented x is |x - y|^2 - budget.
    """
    sq_norms = (points**2).sum(axis=1, keepdims=True)
    return np.hstack([-2 * points, sq_norms, np.ones_like(sq_norms)])


def _within_distance(left: np.ndarray, right: np.ndarray, budget: int) -> np.ndarray:
    return _augment_left(left, budget) @ _augment_right(right).T <= 0


def _drop_empty_columns(
    columns: np.ndarray, is_match: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    has_match = is_match.any(axis=0)
    return columns[has_match], is_match[:, has_match]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    values = vectors.astype(np.float64)
    # Rescale first to avoid overflow or underflow when squaring very large or very small elements.
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))
