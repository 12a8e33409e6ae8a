"""Profile row distribution across keys, salts and partitions, and join match counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    try_divide,
    when,
)

from tallymill.functions.numbers import sum_or_zero
from tallymill.functions.salting import SALTED_KEYS, register_salted_keys
from tallymill.operators.hot_keys import find_hot_key_candidates, find_hot_keys
from tallymill.operators.joins import compute_join_cardinality
from tallymill.operators.salting import (
    SALT,
    fixed_salt_count,
    replicate_for_salts,
    with_salt,
)

HOT_PERCENT = 1
N_SALTS = 10
REPLICATION_FACTOR = 100


def profile_hot_keys(
    df: DataFrame, keys: Sequence[str], min_percent: float = HOT_PERCENT
) -> DataFrame:
    """Return each key column's hot values with their row count, share and ratio to the mean."""
    key_counts = (
        df.unpivot([], list(keys), "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("n_rows"))
    )
    total_rows = df.select(count("*")).scalar()
    n_rows = col("n_rows")
    # A column has at most 100 / min_percent hot values, which bounds the size of collect_list.
    column_stats = (
        key_counts.withColumn("is_hot", n_rows * 100 >= total_rows * min_percent)
        .groupBy("key_column")
        .agg(
            F.sum(n_rows).alias("total"),
            avg(n_rows).alias("mean"),
            collect_list(when(col("is_hot"), struct("key_value", n_rows))).alias("hot"),
        )
    )
    return column_stats.select("*", inline("hot")).select(
        "key_column",
        "key_value",
        "n_rows",
        (n_rows / col("total")).alias("share"),
        (n_rows / col("mean")).alias("times_mean"),
    )


def approx_profile_hot_keys(
    df: DataFrame, keys: Sequence[str], min_percent: float = HOT_PERCENT
) -> DataFrame:
    """Return each key column's hot key candidates and estimated row counts in a single pass."""
    return find_hot_key_candidates(df, keys, min_percent).drop("threshold")


def profile_salt_distribution(
    df: DataFrame, key: str, n_salts: int = N_SALTS, min_percent: float = HOT_PERCENT
) -> DataFrame:
    """Count rows per hot key and salt (``n_rows``), along with the key's total (``key_rows``)."""
    hot_keys = find_hot_keys(df, key, min_percent)
    salted_df = with_salt(
        df.filter(col(key).isin(hot_keys)), fixed_salt_count(key, hot_keys, n_salts)
    )
    rows_per_salt = array(*(count_if(col(SALT) == salt) for salt in range(n_salts)))
    return (
        salted_df.groupBy(key)
        .agg(rows_per_salt.alias("per_salt"), count("*").alias("key_rows"))
        .select(key, posexplode("per_salt").alias("salt", "n_rows"), "key_rows")
    )


def with_salted_keys(
    df: DataFrame,
    key: str,
    hot_keys: Sequence,
    replication_factor: int = REPLICATION_FACTOR,
) -> DataFrame:
    """Add a string ``salted_key``: hot keys explode to one row per salt, others stay unsalted."""
    register_salted_keys(df.sparkSession)
    key_str = col(key).cast("string")
    salted_keys = call_function(SALTED_KEYS, key_str, lit(replication_factor))
    keys = when(col(key).isin(list(hot_keys)), salted_keys).otherwise(array(key_str))
    return (
        df.withColumn("_keys", keys)
        .withColumn("salted_key", explode("_keys"))
        .drop("_keys")
    )


def profile_join_matches(fact_df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of the fact rows an inner join would drop, keep or duplicate.

    These counts explain the error in a report that joins a dimension with missing or duplicate keys.
    """
    fact_counts = fact_df.groupBy(key).agg(count("*").alias("n_uses"))
    dim_counts = dim_df.groupBy(key).agg(count("*").alias("n_listings"))
    n_fact_rows = col("n_uses")
    n_dim_rows = col("n_listings")
    conditions = {
        "n_null_key": col(key).isNull(),
        "n_unlisted": col(key).isNotNull() & n_dim_rows.isNull(),
        "n_matched_once": n_dim_rows == 1,
        "n_multiplied": n_dim_rows > 1,
    }
    return fact_counts.join(dim_counts, key, "left").select(
        lit(key).alias("key_column"),
        *(
            sum_or_zero(when(cond, n_fact_rows)).alias(name)
            for name, cond in conditions.items()
        ),
        sum_or_zero(n_fact_rows * n_dim_rows).alias("joined_rows"),
    )


def profile_join_partitions(
    left: DataFrame, right: DataFrame, key: str, salt_count: Column, n_partitions: int
) -> DataFrame:
    """Return input and output row counts per partition for the 'plain' and 'salted' joins.

    ``times_even`` is the ratio of a partition's output rows to the mean; its maximum indicates the
    slowdown relative to a balanced join. Partitions with no input are omitted. The figures are
    derived from per-key counts and Spark's partitioning hash, so the join itself is never run.
    """
    plain_sizes = _compute_partition_sizes(left, right, [key], n_partitions)
    salted_sizes = _compute_partition_sizes(
        with_salt(left, salt_count),
        replicate_for_salts(right, salt_count),
        [key, SALT],
        n_partitions,
    )
    partition_sizes = plain_sizes.select(lit("plain").alias("layout"), "*").union(
        salted_sizes.select(lit("salted"), "*")
    )
    mean_joined_rows = (
        F.sum("joined_rows").over(Window.partitionBy("layout")) / n_partitions
    )
    return partition_sizes.withColumn(
        "times_even", try_divide("joined_rows", mean_joined_rows)
    )


def _compute_partition_sizes(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], n_partitions: int
) -> DataFrame:
    partition_no = pmod(F.hash(*join_keys), lit(n_partitions)).alias("partition_no")
    by_partition = compute_join_cardinality(left, right, join_keys).groupBy(
        partition_no
    )
    return by_partition.agg(
        F.sum("left_rows").alias("left_rows"),
        F.sum("right_rows").alias("right_rows"),
        F.sum("n_pairs").alias("joined_rows"),
    )
