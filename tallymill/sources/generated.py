"""Synthetic data for load testing joins."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def generate_repeated_keys(
    spark: SparkSession,
    rows_per_key: Mapping[int, int],
    n_partitions: int | None = None,
) -> DataFrame:
    """Generate a single ``id`` column on the executors, with the given number of rows per key."""
    key_dfs = [
        spark.range(0, n_rows, numPartitions=n_partitions).select(lit(key).alias("id"))
        for key, n_rows in rows_per_key.items()
    ]
    return reduce(DataFrame.union, key_dfs)
