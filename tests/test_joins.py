"""Test that skew-aware joins match standard joins and balance rows across partitions."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallymill.operators.hot_keys import find_hot_keys
from tallymill.operators.joins import (
    JOIN_TYPES,
    as_of_join,
    skew_aware_join,
    compute_join_cardinality,
    join_each_lookup,
    salted_join,
)
from tallymill.operators.salting import SALT, fixed_salt_count, with_salt
from tallymill.plans.lineage import materialize
from tallymill.session import session_settings
from tallymill.sources.generated import generate_repeated_keys
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def sides(frame):
    left = [(1, 0)] * 60 + [(None, 1)] * 30 + [(key, key) for key in range(20)]
    right = [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")]
    return frame("id bigint, n int", left), frame("id int, name string", right)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_skew_aware_join_matches_standard_join(sides, either_size, how):
    left, right = sides
    assert_same_rows(
        skew_aware_join(left, right, ["id"], how), left.join(right, "id", how)
    )


def test_skew_aware_join_supports_null_safe_equality(sides, either_size):
    left, right = sides
    expected = left.join(right, left.id.eqNullSafe(right.id)).drop(right.id)
    assert_same_rows(skew_aware_join(left, right, ["id"], nulls_match=True), expected)


@pytest.mark.parametrize(("hot", "n_salts"), [([], 5), ([1], 1), ([1, 2, 50], 7)])
def test_salt_configuration_does_not_change_join_result(sides, hot, n_salts):
    left, right = sides
    joined_df = salted_join(left, right, ["id"], fixed_salt_count("id", hot, n_salts))
    assert_same_rows(joined_df, left.join(right, "id"))


def test_rejects_join_type_that_would_duplicate_unmatched_right_rows(sides):
    with pytest.raises(ValueError, match="how must be"):
        skew_aware_join(*sides, ["id"], "full")


def test_duplicate_rows_are_distributed_across_partitions(spark, as_if_large):
    n_rows = 30_000
    skewed_key = when(col("id") < n_rows / 3, 0).otherwise(col("id")).alias("id")
    left = materialize(spark.range(n_rows).select(skewed_key))
    right = spark.range(n_rows)

    def get_max_partition_share(joined_df):
        sizes_df = (
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        return max(size for _, size in sizes_df.collect()) / n_rows

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_share(left.join(right, "id")) > 0.4
        assert get_max_partition_share(skew_aware_join(left, right, ["id"])) < 0.2


def test_many_to_many_salted_join_is_balanced_with_explicit_partition_count(
    spark, as_if_large
):
    left, right = (
        materialize(generate_repeated_keys(spark, {1: n_rows}))
        for n_rows in (2000, 500)
    )
    joined_df = salted_join(left, right, ["id"], lit(64), n_partitions=8)
    sizes = (
        joined_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(size for _, size in sizes) == 1_000_000
    assert max(size for _, size in sizes) < 250_000


def test_computed_rows_use_all_salts_after_join_to_materialized_lookup(spark):
    orders_df = spark.range(10_000).select(lit(0).alias("key"), "id")
    joined_df = orders_df.join(materialize(spark.range(1).toDF("key")), "key")
    assert with_salt(joined_df, lit(16)).select(SALT).distinct().count() == 16


def test_hot_key_in_lookup_is_split_across_partitions(spark, as_if_large):
    skewed_key = when(col("id") < 10_000, 0).otherwise(col("id")).alias("id")
    lookup_df = materialize(spark.range(30_000).select(skewed_key))
    joined_df = join_each_lookup(spark.range(12_000), {"id": lookup_df})
    sizes = (
        joined_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in sizes) == 12_000
        and max(size for _, size in sizes) < 4000
    )


def test_join_each_lookup_matches_chained_standard_joins(frame, sides, either_size):
    (left, right), labels_df = sides, frame(
        "n int, label string", [(0, "x")] * 9 + [(2, "y")]
    )
    expected = (
        left.join(right, "id").join(labels_df, "n").select("id", "n", "name", "label")
    )
    assert_same_rows(join_each_lookup(left, {"id": right, "n": labels_df}), expected)


def test_salt_is_independent_of_input_partitioning(spark):
    salted_df = with_salt(materialize(spark.range(5000)), lit(10)).select("id", SALT)
    baseline = collect_sorted_rows(salted_df)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert collect_sorted_rows(salted_df.select("*")) == baseline


def test_salt_of_computed_row_ignores_floating_point_error(frame):
    def collect_salts(total):
        df = frame("id int, total double", [(row_id, total) for row_id in range(50)])
        return collect_sorted_rows(with_salt(df, lit(10)).drop("total"))

    assert collect_salts(0.1 + 0.2) == collect_salts(0.3)


def test_join_cardinality_matches_actual_row_counts(sides):
    dfs = *sides, sides[0].join(sides[1], "id")
    left, right, pairs = (Counter(row.id for row in df.collect()) for df in dfs)
    expected = [
        (key, left[key], right[key], pairs[key])
        for key in left | right
        if key is not None
    ]
    assert_same_rows(compute_join_cardinality(*sides, ["id"]), expected)


def test_hot_key_threshold_is_inclusive(frame):
    df = frame("id int", [(1,)] * 10 + [(2,)] * 9 + [(None,)] * 81)
    assert find_hot_keys(df, "id", min_percent=10) == [1]


def test_as_of_join_matches_brute_force_lookup(frame):
    rng = Random(3)
    keys = [0, 0, 0, 1, 2, 3, None]
    times = [None, *range(12)]
    rows = [(rng.choice(keys), rng.choice(times)) for _ in range(300)]
    versions = {(rng.choice(keys), rng.choice(times)) for _ in range(25)}
    history = [
        (key, time, rng.choice([None, 1, 2, 3, 4]))
        for key, time in collect_sorted_rows(versions)
    ]

    def sort_key(time):
        return -1 if time is None else time

    def get_price_as_of(key, time):
        candidates = [
            (sort_key(t), p)
            for k, t, p in history
            if k == key and sort_key(t) <= sort_key(time)
        ]
        return max(candidates)[1] if candidates and key is not None else None

    joined_df = as_of_join(
        frame("id int, day int", rows),
        frame("id int, day int, price int", history),
        ["id"],
        "day",
    )
    assert_same_rows(joined_df, [(*row, get_price_as_of(*row)) for row in rows])
