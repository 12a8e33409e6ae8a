"""Window functions over ordered series that are too large for a single task.

A series consists of the rows with the same ``keys``, sorted by ``order`` with nulls first. Without
keys, the whole table is one series. Ties are broken in an arbitrary but deterministic order.

A standard window sends each series to one task. This module range-partitions the table into slices
of similar size, with boundaries that may fall within a series or between tied rows. Each slice gets
the context it needs from other slices (a few overlapping rows or a subtotal) and then runs a
standard window. Boundaries come from a sample, which affects slice balance but not results.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymill.plans.lineage import stored, row_position_hash

ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 32_768
SAMPLED_ROWS_PER_SLICE = 200
MAX_SAMPLED_ROWS = 1_000_000

_POSITION = "_position"
_ZONE = "_zone"
_SLICE = "_slice"


def with_sliding_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_offset: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look up to ``max_offset`` rows back or ahead, e.g. a moving average.

    ``columns`` takes the partitioned, ordered window spec and returns the new columns by name.
    """
    # Rows within ``max_offset`` sampled rows of a boundary are replicated to both slices, giving an
    # overlap of at least ``max_offset`` rows on each side. The range buckets are therefore ordered:
    # slice 0 interior, slice 0 tail, slice 1 head, slice 1 interior, and so on.
    bucketed, n_slices = _with_range_bucket(
        df, [*keys, *order], offsets=[-max_offset, 0, max_offset]
    )
    first_slice, owner_slice, last_slice = (
        floor((col(_ZONE) + shift) / 3).cast("int") for shift in range(3)
    )
    window = Window.partitionBy(*keys, _SLICE).orderBy(*order, _POSITION)
    return (
        bucketed.withColumn(_SLICE, explode(sequence(first_slice, last_slice)))
        .repartitionById(n_slices, _SLICE)
        .withColumns(dict(columns(window)))
        .filter(col(_SLICE) == owner_slice)
        .drop(_POSITION, _ZONE, _SLICE)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a running total per series for each named expression in ``value_exprs``.

    The result is sorted by ``keys`` and ``order``, both within and across partitions.
    """
    bucketed, n_slices = _with_range_bucket(df, [*keys, *order], offsets=[0])
    sliced = bucketed.withColumnRenamed(_ZONE, _SLICE).withColumns(dict(value_exprs))

    def build_running_sums(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: F.sum(name).over(frame) for name in value_exprs}

    # Seed each slice with the series' total from earlier slices, as an extra row that sorts first.
    prior_totals = (
        sliced.groupBy(*keys, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in value_exprs))
        .withColumns(
            build_running_sums(Window.partitionBy(*keys).orderBy(_SLICE), frame_end=-1)
        )
        .dropna("all", subset=list(value_exprs))
    )
    return (
        sliced.unionByName(prior_totals, allowMissingColumns=True)
        .repartitionById(n_slices, _SLICE)
        .withColumns(
            build_running_sums(
                Window.partitionBy(*keys, _SLICE).orderBy(*order, _POSITION),
                frame_end=0,
            )
        )
        .filter(col(_POSITION).isNotNull())
        .drop(_POSITION, _SLICE)
    )


def _with_range_bucket(
    df: DataFrame, sort_cols: Sequence[str], offsets: Sequence[int]
) -> tuple[DataFrame, int]:
    """Return ``df`` with a range bucket column, along with the number of slices.

    A row's bucket is the number of bounds at or below its sort key. It depends only on the row, so
    it is consistent across passes and task retries.
    """
    df = stored(df)
    n_rows = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_slices = min(max(2, parallelism, math.ceil(n_rows / ROWS_PER_SLICE)), MAX_SLICES)
    n_sampled = min(n_slices * SAMPLED_ROWS_PER_SLICE, MAX_SAMPLED_ROWS)

    df = df.withColumn(_POSITION, row_position_hash(df))
    df = df.withColumns({"_key": struct(*sort_cols, _POSITION), _ZONE: lit(0)})
    # Unlike DataFrame.sample, hash-based sampling selects the same rows regardless of file splits.
    is_sampled = F.abs(xxhash64(_POSITION) / 2.0**63) <= n_sampled / max(n_rows, 1)
    bounds = _compute_range_bounds(df.filter(is_sampled), n_slices, offsets)

    # Binary search, with one projection per step so that it runs in generated code.
    for bit in reversed(range(((n_slices - 1) * len(offsets)).bit_length())):
        candidate = col(_ZONE) + (1 << bit)
        meets_bound = get(bounds, candidate - 1) <= col("_key")
        df = df.withColumn(_ZONE, when(meets_bound, candidate).otherwise(col(_ZONE)))
    return df.drop("_key"), n_slices


def _compute_range_bounds(
    sample: DataFrame, n_slices: int, offsets: Sequence[int]
) -> Column:
    """Return an ascending array of the sampled keys at ``offsets`` from evenly spaced split points.

    Positions past the end of the sample produce trailing nulls, which never match a row.
    """
    keys = col("keys")
    stride = greatest(ceil(size(keys) / n_slices), lit(max(offsets) - min(offsets)))

    def get_split_bounds(split_number: Column) -> Column:
        key_idx = (split_number * stride).cast("int")
        return array(*(get(keys, key_idx + offset) for offset in offsets))

    sorted_keys = sample.agg(sort_array(collect_set("_key")).alias("keys"))
    split_numbers = sequence(lit(1), lit(n_slices - 1))
    return sorted_keys.select(
        flatten(transform(split_numbers, get_split_bounds))
    ).scalar()
