"""Skew diagnostics for the orders table and its join with product changes."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.hot_keys import find_hot_keys
from tallymill.operators.salting import fixed_salt_count
from tallymill.plans.sizes import get_shuffle_partitions
from tallymill.skew import jobs, profiles
from tallymill.skew.profiles import HOT_PERCENT, N_SALTS
from tallymill.sources.tables import read_table, read_tables

ORDER_KEYS = ("product_id", "seller_id")


def skew_join_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (order, change) pairs per product for the plain and salted joins."""
    orders, changes = read_tables(spark, data_dir, "sales_orders", "product_changes")
    pair_counts = jobs.count_join_pairs(orders, changes, "product_id").per_key
    return pair_counts.filter("plain_pairs > 0").select(
        "product_id", "plain_pairs", "salted_pairs"
    )


def join_key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skew metrics for products and sellers with at least 1% of all orders."""
    return profiles.profile_hot_keys(
        read_table(spark, data_dir, "sales_orders"), ORDER_KEYS
    )


def join_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders dropped, kept or duplicated by the joins to products and sellers."""
    orders, products, sellers = read_tables(
        spark, data_dir, "sales_orders", "products", "sellers"
    )
    product_audit = profiles.profile_join_matches(orders, products, "product_id")
    return product_audit.union(
        profiles.profile_join_matches(orders, sellers, "seller_id")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hot product and seller keys without counting every ID."""
    return profiles.approx_profile_hot_keys(
        read_table(spark, data_dir, "sales_orders"), ORDER_KEYS
    )


def salted_key_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each hot product's orders across ten salts."""
    distribution = profiles.profile_salt_distribution(
        read_table(spark, data_dir, "sales_orders"), "product_id"
    )
    return distribution.withColumnRenamed("key_rows", "product_rows")


def salted_key_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product changes, replicating the rows of hot products once per salted key."""
    orders, changes = read_tables(spark, data_dir, "sales_orders", "product_changes")
    hot_keys = find_hot_keys(orders, "product_id", HOT_PERCENT)
    return profiles.with_salted_keys(
        changes.select("change_id", "product_id"), "product_id", hot_keys
    )


def join_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partition sizes for the join of orders and changes, before and after salting."""
    orders, changes = read_tables(spark, data_dir, "sales_orders", "product_changes")
    hot_keys = find_hot_keys(orders, "product_id", HOT_PERCENT)
    salt_count = fixed_salt_count("product_id", hot_keys, N_SALTS)
    n_partitions = get_shuffle_partitions(spark)
    return profiles.profile_join_partitions(
        orders, changes, "product_id", salt_count, n_partitions
    )
