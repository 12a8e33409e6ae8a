"""Rankings and percentiles in which tied rows share a rank.

Ranks for large groups are computed on distinct values and joined back, so no single task processes
a whole group or a large set of ties. The ranking functions scan their input more than once, so
materialize inputs that are expensive to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, lit, struct, when

from tallymill.operators.joins import skew_aware_join
from tallymill.operators.salting import measured_salt_counts
from tallymill.operators.series import with_running_totals
from tallymill.plans.lineage import materialize, materialize_if_large
from tallymill.plans.sizes import fits_broadcast


def get_top_k_values(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int
) -> DataFrame:
    """Return the ``k`` highest distinct values per group, with their dense rank as ``place``.

    Null is the lowest value. Spark limits each partition to ``k`` values per group before
    shuffling for the window.
    """
    window = Window.partitionBy(*keys).orderBy(desc(value_col))
    return (
        df.select(*keys, value_col)
        .distinct()
        .withColumn("place", dense_rank().over(window))
        .filter(col("place") <= k)
    )


def get_top_k_rows(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int
) -> DataFrame:
    """Return rows matching their group's ``get_top_k_values``, with their rank as ``place``."""
    top_values = materialize_if_large(get_top_k_values(df, keys, value_col, k))
    return skew_aware_join(df, top_values, [*keys, value_col], nulls_match=True)


def with_dense_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    salt_counts: Sequence[Column] = (),
) -> DataFrame:
    """Add ascending (``from_bottom``) and descending (``from_top``) dense ranks within each group.

    Null is the lowest value. Only hot groups are ranked via their distinct values, which a single
    task must be able to sort. ``salt_counts`` optionally supplies precomputed salt counts for
    ``keys`` and for ``keys`` plus ``value_col``, in that order.
    """
    window = Window.partitionBy(*keys)

    def add_ranks(input_df: DataFrame) -> DataFrame:
        ranked = input_df.withColumn(
            "from_bottom", dense_rank().over(window.orderBy(value_col))
        )
        n_values = F.max("from_bottom").over(window)
        return ranked.withColumn("from_top", n_values + 1 - col("from_bottom"))

    if fits_broadcast(df):
        return add_ranks(df)
    n_group_salts, n_value_salts = salt_counts or measured_salt_counts(
        df, [keys, [*keys, value_col]]
    )
    is_hot, on = n_group_salts > 1, [*keys, value_col]
    hot_ranks = materialize(add_ranks(df.filter(is_hot).select(*on).distinct()))
    hot_df = skew_aware_join(
        df.filter(is_hot), hot_ranks, on, nulls_match=True, skewed_like=n_value_salts
    )
    return add_ranks(df.filter(~is_hot)).unionByName(hot_df)


def with_rank_and_cumulative_sum(
    df: DataFrame, keys: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Add a dense rank (``place``) and ``cumulative`` sum per group, ordered by ``value_col``.

    Tied rows share a rank and a sum that includes all of them. Nulls sort first in either
    direction.
    """
    value_sums = df.groupBy(*keys, value_col).agg(F.sum(value_col).alias("cumulative"))
    value_sums = value_sums.withColumn(
        "_order", -col(value_col) if descending else col(value_col)
    )
    value_exprs = {"place": lit(1), "cumulative": col("cumulative")}
    totals = _compute_running_totals(
        materialize_if_large(value_sums), keys, "_order", value_exprs
    )
    return skew_aware_join(
        df, totals.drop("_order"), [*keys, value_col], nulls_match=True
    )


def weighted_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the total weight and exact weighted percentiles for each group.

    ``percentiles`` maps output column names to percentages. Each result is the lowest value whose
    cumulative weight reaches that percentage. Neither ``value_col`` nor ``weight_col`` may be null.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(F.sum(weight_col).alias(weight_col))
    )
    group_totals = materialize_if_large(
        histogram.groupBy(*keys).agg(F.sum(weight_col).alias(weight_col))
    )
    cumulative = _compute_running_totals(
        histogram, keys, value_col, {"_so_far": col(weight_col)}
    ).drop(weight_col)

    def build_percentile_expr(name: str) -> Column:
        meets_threshold = col("_so_far") * 100 >= col(weight_col) * percentiles[name]
        return F.min(when(meets_threshold, col(value_col))).alias(name)

    joined = skew_aware_join(
        cumulative, group_totals, keys, nulls_match=True, skewed_like=histogram
    )
    return joined.groupBy(*keys, weight_col).agg(
        *map(build_percentile_expr, percentiles)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, using partial aggregation before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def _compute_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals over distinct values. Small grouped tables skip range partitioning."""
    if not (keys and fits_broadcast(df)):
        return with_running_totals(df, keys, [order_col], value_exprs)
    window = Window.partitionBy(*keys).orderBy(order_col)
    return df.withColumns(
        {name: F.sum(expr).over(window) for name, expr in value_exprs.items()}
    )
