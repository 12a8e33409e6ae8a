"""Job that computes the cardinality of a many-to-many join with and without hot key salting."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import sum_or_zero
from tallymill.operators.hot_keys import find_hot_keys
from tallymill.operators.joins import compute_join_cardinality
from tallymill.operators.salting import (
    SALT,
    fixed_salt_count,
    replicate_for_salts,
    with_salt,
)
from tallymill.plans.lineage import materialize
from tallymill.skew.profiles import HOT_PERCENT, N_SALTS
from tallymill.sources.generated import generate_repeated_keys

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PairCounts:
    """Total join cardinality, with a ``per_key`` breakdown covering the keys of both sides."""

    plain_pairs: int
    salted_pairs: int
    per_key: DataFrame


def count_join_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: Sequence | None = None,
    n_salts: int = N_SALTS,
) -> PairCounts:
    """Count joined row pairs, both unsalted and with ``hot_keys`` salted into ``n_salts`` buckets.

    ``hot_keys`` defaults to the keys that account for at least 1% of the left rows. The salted
    count uses the same salted and replicated rows as ``salted_join``, so equal counts show that
    salting neither dropped nor duplicated rows. Pairs are counted per group, never materialized.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(left, key, HOT_PERCENT)
    salt_count = fixed_salt_count(key, hot_keys, n_salts)
    unsalted_counts = compute_join_cardinality(left, right, [key]).withColumnRenamed(
        "n_pairs", "plain_pairs"
    )
    salted_counts = (
        compute_join_cardinality(
            with_salt(left, salt_count),
            replicate_for_salts(right, salt_count),
            [key, SALT],
        )
        .groupBy(key)
        .agg(F.sum("n_pairs").alias("salted_pairs"))
    )
    observation = Observation()
    metrics = [
        sum_or_zero(name).alias(name) for name in ("plain_pairs", "salted_pairs")
    ]
    per_key = materialize(
        unsalted_counts.join(salted_counts, key, "full").observe(observation, *metrics)
    )
    counts = PairCounts(per_key=per_key, **observation.get)
    logger.info(
        "joined pairs: %d plain, %d salted", counts.plain_pairs, counts.salted_pairs
    )
    return counts


def run_load_test(
    spark: SparkSession,
    hot_rows: int = 10_000_000,
    other_rows: int = 5000,
    right_rows: int = 500,
    n_salts: int = N_SALTS,
) -> DataFrame:
    """Count the join pairs of two synthetic tables, with the left side heavily skewed to key 1.

    The left side has ``hot_rows`` rows for key 1 and ``other_rows`` rows for each of keys 2 to 5.
    The right side has ``right_rows`` rows per key.
    """
    left = generate_repeated_keys(
        spark, {1: hot_rows, **dict.fromkeys(range(2, 6), other_rows)}
    )
    right = generate_repeated_keys(
        spark, dict.fromkeys(range(1, 6), right_rows), n_partitions=1
    )
    return count_join_pairs(left, right, "id", [1], n_salts).per_key
