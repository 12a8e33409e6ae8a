"""Detect hot keys, which account for a large share of a table's rows, without a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
)

# A frequent-items sketch with m counters miscounts or omits at most 5.25 / m of its rows.
COUNTERS_FOR_ONE_PERCENT = 6000
MIN_PERCENT = 0.01

# Per-task sketches are merged in this many groups so that no single task receives them all.
MERGE_GROUPS = 512

# Estimates within this fraction of the threshold are too close to classify without an exact count.
MARGIN = 0.25


def find_hot_key_candidates(
    df: DataFrame, keys: Sequence[str], min_percent: float
) -> DataFrame:
    """Return each non-null ``key_value`` per ``key_column`` that may reach ``min_percent`` of rows.

    Scans the keys once in constant memory. The error in ``approx_rows`` is under 10% of the
    ``threshold``, so the result includes every hot key and no key below half the threshold.
    """
    if not MIN_PERCENT <= min_percent <= 100:
        raise ValueError(
            f"min_percent must be from {MIN_PERCENT} to 100, not {min_percent}"
        )
    n_counters = lit(math.ceil(COUNTERS_FOR_ONE_PERCENT / min_percent))

    def build_top_k_expr(key: str) -> Column:
        top_k = call_function("approx_top_k", col(key), n_counters, n_counters)
        return struct(lit(key).alias("key_column"), top_k.alias("found"))

    return (
        df.select(*keys, pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("_group"))
        .groupBy("_group")
        .agg(array(*map(build_top_k_expr, keys)).alias("columns"))
        .select(inline("columns"))
        .select("key_column", inline("found").alias("key_value", "approx_rows"))
        .dropna(subset=["key_value"])
        .groupBy("key_column", "key_value")
        .agg(F.sum("approx_rows").alias("approx_rows"))
        .withColumn("threshold", df.select(F.count("*") * min_percent / 100).scalar())
        .filter(col("approx_rows") >= col("threshold") * (1 - MARGIN))
    )


def find_hot_keys(df: DataFrame, key: str, min_percent: float) -> list:
    """Return the exact, sorted list of non-null keys with at least ``min_percent`` of all rows.

    The result has at most 100 / ``min_percent`` keys regardless of table size. A second pass runs
    only to get exact counts for candidates near the threshold.
    """
    candidates = find_hot_key_candidates(df, [key], min_percent).collect()
    if not candidates:
        return []
    threshold = candidates[0].threshold
    counts = {candidate.key_value: candidate.approx_rows for candidate in candidates}
    if borderline := [
        value for value, count in counts.items() if count < threshold * (1 + MARGIN)
    ]:
        counts.update(
            df.filter(col(key).isin(borderline)).groupBy(key).count().collect()
        )
    return sorted(value for value, count in counts.items() if count >= threshold)
