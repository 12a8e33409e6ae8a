"""Salt hot keys to distribute their rows across multiple tasks.

The *salt count* is a column expression giving the number of salt buckets for each key. The large
side of a join assigns each row to one of its key's buckets, and the other side is replicated to all
of them. Both sides use the same expression, which avoids unnecessary replicas and missed matches.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallymill.functions.numbers import sum_or_zero
from tallymill.plans.lineage import row_position_hash
from tallymill.plans.sizes import get_shuffle_partitions

SALT = "_salt"

# Salt buckets are hash-partitioned, so they must be smaller than a partition to balance the load.
GROUPS_PER_PARTITION = 8
SAMPLED_ROWS_PER_GROUP = 200

# Floating-point sums and map entry order can change on recomputation.
_UNSTABLE_HASH_TYPES = re.compile(r"\b(double|float|map|variant)\b")


def fixed_salt_count(key: str, hot_keys: Sequence, n_salts: int) -> Column:
    """Return a salt count of ``n_salts`` for ``hot_keys`` and 1 for all other keys."""
    if n_salts < 1:
        raise ValueError(f"n_salts must be at least 1, not {n_salts}")
    return when(col(key).isin(list(hot_keys)), n_salts).otherwise(1)


def proportional_salt_count(
    key_sizes: DataFrame, on: Sequence[str], size_col: str
) -> Column:
    """Return a salt count proportional to ``size_col``, given one row per key."""
    (total,) = key_sizes.agg(sum_or_zero(size_col)).first()
    key_hash = _hash_key(key_sizes, on)
    return _build_salt_counts(
        key_sizes.select(lit(0), key_hash, size_col), total, [key_hash]
    )[0]


def measured_salt_count(df: DataFrame, on: Sequence[str]) -> Column:
    """Return a salt count proportional to each key's frequency in ``df``."""
    return measured_salt_counts(df, [on])[0]


def measured_salt_counts(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[Column]:
    """Compute ``measured_salt_count`` for several key sets in a single sampling pass.

    Key frequencies are estimated from the sample, which affects bucket balance but not results.
    """
    if not key_sets:
        return []
    n_rows = max(df.count(), 1)
    n_sampled = min(n_rows, _target_group_count(df) * SAMPLED_ROWS_PER_GROUP)
    key_hashes = [_hash_key(df, on) for on in key_sets]
    sample = df.select(*sorted(set().union(*key_sets))).sample(
        n_sampled / n_rows, seed=0
    )
    hash_cols = [f"digest_{idx}" for idx in range(len(key_hashes))]
    key_sizes = (
        sample.select(*key_hashes)
        .toDF(*hash_cols)
        .groupingSets([[c] for c in hash_cols], *hash_cols)
        .count()
    )
    hash_idx = coalesce(
        *(when(col(name).isNotNull(), idx) for idx, name in enumerate(hash_cols))
    )
    return _build_salt_counts(
        key_sizes.select(hash_idx, coalesce(*hash_cols), "count"), n_sampled, key_hashes
    )


def with_salt(df: DataFrame, salt_count: Column) -> DataFrame:
    """Add a deterministic salt in the range ``[0, salt_count)`` to each row.

    A retried task must assign the same salts, or the shuffle would drop some rows and duplicate
    others. The salt is therefore never random: it is derived from the row's file position or, for
    computed rows, from the row's values and partition ID.
    """
    row_hash = row_position_hash(df)
    if row_hash is None:
        stable_cols = [
            name for name, dtype in df.dtypes if not _UNSTABLE_HASH_TYPES.search(dtype)
        ]
        row_hash = xxhash64(*stable_cols, spark_partition_id())
    return df.withColumn(SALT, pmod(row_hash, salt_count).cast("int"))


def replicate_for_salts(df: DataFrame, salt_count: Column) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    return df.withColumn(SALT, explode(sequence(lit(0), salt_count - 1)))


def _hash_key(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash a key, which may be null or composite. Collisions only affect bucket balance."""
    # Cast so that equal keys hash identically when the two join sides use different types.
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in on))


def _build_salt_counts(
    key_sizes: DataFrame, total: int, key_hashes: Sequence[Column]
) -> list[Column]:
    """Build one salt count per hash expression.

    The columns of ``key_sizes`` are an index into ``key_hashes``, a hash value and a size.
    """
    bucket_size = max(1, total / _target_group_count(key_sizes))
    hashes_by_count = [defaultdict(list) for _ in key_hashes]
    # Safe to collect: the target bucket count bounds the number of hot keys at any table size.
    hot_keys = key_sizes.toDF("nth", "value", "size").filter(col("size") > bucket_size)
    for idx, hash_value, size in hot_keys.collect():
        # Round up to a power of two to limit the number of branches in the expression.
        hashes_by_count[idx][2 ** math.ceil(math.log2(size / bucket_size))].append(
            hash_value
        )
    return [
        coalesce(
            *(when(key_hash.isin(values), n) for n, values in by_count.items()), lit(1)
        )
        for key_hash, by_count in zip(key_hashes, hashes_by_count, strict=True)
    ]


def _target_group_count(df: DataFrame) -> int:
    return get_shuffle_partitions(df.sparkSession) * GROUPS_PER_PARTITION
