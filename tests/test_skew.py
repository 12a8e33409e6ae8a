"""Tests for the skew job and the skew profiles that cannot be expressed in SQL."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tallymill.operators.joins import salted_join
from tallymill.operators.salting import fixed_salt_count
from tallymill.plans.lineage import materialize
from tallymill.session import session_settings
from tallymill.skew import profiles, queries
from tallymill.skew.jobs import count_join_pairs, run_load_test
from tallymill.sources.generated import generate_repeated_keys
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture
def sides(spark):
    """Return left and right join inputs, with the left heavily skewed toward key 1."""
    left_df = generate_repeated_keys(
        spark, {1: 10_000, 2: 5, 3: 5, 4: 5, 5: 5}, n_partitions=2
    )
    return materialize(left_df), generate_repeated_keys(
        spark, dict.fromkeys(range(1, 6), 5), n_partitions=1
    )


def key_counts(tables, column):
    return Counter(
        key
        for (key,) in collect_sorted_rows(
            run_sql(f"SELECT {column} FROM sales_orders", tables)
        )
    )


@pytest.mark.parametrize("hot", [None, [1], []])
def test_plain_and_salted_join_pair_counts_match(sides, hot):
    counts = count_join_pairs(*sides, "id", hot)
    assert counts.plain_pairs == counts.salted_pairs == 50_100


def test_counts_billions_of_join_pairs_without_materializing_them(spark):
    totals_df = run_load_test(spark).agg(F.sum("plain_pairs"), F.sum("salted_pairs"))
    assert collect_sorted_rows(totals_df) == [(5_010_000_000, 5_010_000_000)]


def test_partition_profile_matches_actual_join_partitions(spark, sides, as_if_large):
    left_df, right_df = sides
    salt_count = fixed_salt_count("id", [1], 40)
    profile = profiles.profile_join_partitions(
        left_df, right_df, "id", salt_count, 8
    ).collect()
    joins = {
        "plain": left_df.join(right_df, "id"),
        "salted": salted_join(*sides, ["id"], salt_count),
    }
    max_skew_ratio = {}
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for layout, joined_df in joins.items():
            actual_df = (
                joined_df.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count()
            )
            rows = [row for row in profile if row.layout == layout]
            assert {row.partition_no: row.joined_rows for row in rows} == dict(
                actual_df.collect()
            )
            max_skew_ratio[layout] = max(row.times_even for row in rows)
    assert max_skew_ratio["plain"] > 7.9 and max_skew_ratio["salted"] < 2.5


def test_approx_hot_keys_includes_all_hot_keys_and_no_cold_keys(spark, tables):
    reported = collect_sorted_rows(queries.approx_hot_keys(spark, tables))
    for column in queries.ORDER_KEYS:
        exact_counts = key_counts(tables, column)
        estimates = {key: n_rows for name, key, n_rows in reported if name == column}
        hot_keys = {
            key
            for key, n_rows in exact_counts.items()
            if n_rows >= exact_counts.total() / 100
        }
        assert hot_keys - {None} <= estimates.keys() and None not in estimates
        for key, estimate in estimates.items():
            assert exact_counts[key] >= exact_counts.total() / 200
            assert abs(estimate - exact_counts[key]) <= exact_counts.total() / 400


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = (
        when(col("id") % 100 == 0, -1)
        .when(col("id") % 250 == 1, -2)
        .otherwise(col("id"))
    )
    df = spark.range(1_000_000).select(key.alias("key"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ((_, hot_key, estimate),) = collect_sorted_rows(
            profiles.approx_profile_hot_keys(df, ["key"])
        )
    assert hot_key == -1 and abs(estimate - 10_000) <= 1000


def test_hot_product_orders_are_evenly_distributed_across_salts(spark, tables):
    exact_counts = key_counts(tables, "product_id")
    salt_rows = collect_sorted_rows(queries.salted_key_spread(spark, tables))
    hot_keys = sorted(
        key
        for key, n in exact_counts.items()
        if key is not None and n >= exact_counts.total() / 100
    )
    assert [row[:2] for row in salt_rows] == [
        (key, salt) for key in hot_keys for salt in range(10)
    ]
    for key, _, n_rows, product_total in salt_rows:
        assert (
            product_total
            == exact_counts[key]
            == sum(n for row_key, _, n, _ in salt_rows if row_key == key)
        )
        assert abs(n_rows - product_total / 10) <= 1 + 6 * math.sqrt(product_total / 10)
