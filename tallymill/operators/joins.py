"""Skew-aware equi-joins, as-of joins and join cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count_if, last, lit, struct

from tallymill.operators.salting import (
    SALT,
    measured_salt_count,
    measured_salt_counts,
    replicate_for_salts,
    with_salt,
)
from tallymill.plans.sizes import fits_broadcast, get_shuffle_partitions

# Join types that are safe to salt: replicas of unmatched right rows never appear in the result.
JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    skewed_like: DataFrame | Column | None = None,
) -> DataFrame:
    """Join two DataFrames without sending all left rows of a hot key to a single task.

    Broadcasts the right side if it is known to be small. Otherwise, detects hot keys by counting
    and sampling the left side, then salts them. If ``left`` is expensive to compute, set
    ``skewed_like`` to its source table, which is sampled instead, or to a precomputed salt count.
    """
    if fits_broadcast(right):
        return _join(left, broadcast(right), on, how, nulls_match)
    skew = left if skewed_like is None else skewed_like
    salt_count = skew if isinstance(skew, Column) else measured_salt_count(skew, on)
    return salted_join(left, right, on, salt_count, how, nulls_match)


def join_each_lookup(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Inner join ``df`` to each lookup table on its join key, handling skew on either side.

    Skew in ``df`` is measured once for all lookups that are too large to broadcast. For those, both
    sides are salted and replicated so that each pair of salts forms a separate join key.
    """
    salted_keys = [key for key, lookup in lookups.items() if not fits_broadcast(lookup)]
    salt_counts = dict(
        zip(
            salted_keys,
            measured_salt_counts(df, [[k] for k in salted_keys]),
            strict=True,
        )
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    for key, lookup in lookups.items():
        if key not in salted_keys:
            df = skew_aware_join(df, lookup, [key])
            continue
        n_left_salts = salt_counts[key]
        n_right_salts = measured_salt_count(lookup, [key])
        left = replicate_for_salts(
            with_salt(df, n_left_salts).withColumnRenamed(SALT, "_group"), n_right_salts
        )
        right = replicate_for_salts(
            with_salt(lookup, n_right_salts).withColumnRenamed(SALT, "_part"),
            n_left_salts,
        )
        on = [key, "_group", "_part"]
        left = left.withColumnRenamed(SALT, "_part").repartition(n_partitions, *on)
        df = _join(left, right.withColumnRenamed(SALT, "_group"), on, "inner", False)
        df = df.drop("_group", "_part")
    return df


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_count: Column,
    how: str = "inner",
    nulls_match: bool = False,
    n_partitions: int | None = None,
) -> DataFrame:
    """Join with each key's left rows spread across ``salt_count`` buckets.

    The result matches an unsalted join. Spark coalesces partitions with little input regardless of
    their output size, so set ``n_partitions`` for high fan-out joins to keep the buckets separate.
    """
    salted = with_salt(left, salt_count)
    replicated = replicate_for_salts(right, salt_count)
    if n_partitions:
        salted = salted.repartition(n_partitions, *on, SALT)
    return _join(salted, replicated, [*on, SALT], how, nulls_match).drop(SALT)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` to reduce shuffle input, if ``keys`` can be broadcast.

    Otherwise returns ``df`` unchanged, so this is only an optimization and cannot replace a join.
    """
    return (
        df.join(broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else df
    )


def compute_join_cardinality(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return ``left_rows``, ``right_rows`` and joined ``n_pairs`` per non-null key of either side.

    Counts each side without running the join, so the cost scales with input size, not output size.
    """
    is_left = col("_is_left")
    combined = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    return (
        combined.dropna()
        .groupBy(*on)
        .agg(
            count_if(is_left).alias("left_rows"), count_if(~is_left).alias("right_rows")
        )
        .withColumn("n_pairs", col("left_rows") * col("right_rows"))
    )


def as_of_join(
    df: DataFrame, history: DataFrame, on: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key at or before ``time_col``.

    ``history`` must have at most one row per key and time. Null times sort first, so a history row
    with a null time acts as the key's initial state. Unmatched rows get nulls.

    The inputs are unioned into one timeline per key and salt, and the state is forward-filled. This
    takes one shuffle and never matches a row to more than one history row.
    """
    value_cols = [name for name in history.columns if name not in (*on, time_col)]
    salt_count = measured_salt_count(df, on)
    states = history.dropna(subset=list(on)).select(
        *on, time_col, struct(*value_cols).alias("_state")
    )
    timeline = with_salt(df, salt_count).unionByName(
        replicate_for_salts(states, salt_count), allowMissingColumns=True
    )
    is_input_row = col("_state").isNull()
    fill_window = (
        Window.partitionBy(*on, SALT)
        .orderBy(time_col, is_input_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_latest", last("_state", ignorenulls=True).over(fill_window)
        )
        .filter(is_input_row)
        .select(*df.columns, "_latest.*")
    )


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    aliases = {key: f"_right_{key}" for key in on}
    condition = [
        (
            col(key).eqNullSafe(col(right_key))
            if nulls_match
            else col(key) == col(right_key)
        )
        for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
