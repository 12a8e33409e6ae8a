"""Queries that run the versioned-table jobs on a data directory. Each builds its own table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallymill.bronze import changes, versions
from tallymill.bronze.undo import undo_delete
from tallymill.functions.numbers import sum_or_zero
from tallymill.plans.scratch import create_scratch_location
from tallymill.sources.tables import read_table, read_tables
from tallymill.sources.versioned import VersionedTable


def bronze_change_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table after replaying all change batches."""
    return _replay_product_changes(spark, data_dir).read()


def bronze_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table as of the middle version in its history."""
    table = _replay_product_changes(spark, data_dir)
    return versions.read_versions(table, [table.version // 2])


def bronze_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product table's commits, newest first, with added and removed row counts."""
    history = _replay_product_changes(spark, data_dir).history()
    detail_columns = ["operation", "n_added", "n_removed", "n_rows", "committed_at"]
    return history.select(
        "version", changes.parse_batch_no(col("load_id")), *detail_columns
    )


def bronze_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net difference between the first and latest versions of the product table."""
    table = _replay_product_changes(spark, data_dir)
    return versions.diff_versions(table, 0, table.version)


def bronze_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire all but the latest three product table versions and summarise those retained."""
    table = _replay_product_changes(spark, data_dir)
    table.vacuum(keep_versions=3, retention=timedelta(0))
    totals = versions.summarise_versions(
        table, count("*").alias("n_rows"), sum_or_zero("price").alias("total_price")
    )
    return table.history().select("version", "readable").join(totals, "version", "left")


def bronze_products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product after upserting all change batches."""
    tables = read_tables(spark, data_dir, "products", "product_changes")
    return changes.upsert(*tables, create_scratch_location(spark)).read()


def bronze_orders_delete(
    spark: SparkSession, data_dir: str, condition: str = "num_pieces_sold <= 0"
) -> DataFrame:
    """Return daily order totals before and after deleting the rows that match ``condition``."""
    table = VersionedTable(spark, create_scratch_location(spark))
    table.create(read_table(spark, data_dir, "sales_orders")).delete(condition)
    grouped = versions.read_versions(table, [0, 1]).groupBy("version", "sale_date")
    return grouped.agg(
        count("*").alias("n_rows"),
        count_if(col("num_pieces_sold").isNull()).alias("n_null_pieces"),
        sum_or_zero("num_pieces_sold").alias("total_pieces"),
    )


def bronze_delete_undo(
    spark: SparkSession,
    data_dir: str,
    mistake: str = "product_id = 0",
    later_delete: str = "num_pieces_sold <= 0",
) -> DataFrame:
    """Undo a delete on an order table after two later commits, and summarise each version."""
    orders = read_table(spark, data_dir, "sales_orders")
    has_date = col("sale_date").isNotNull()
    table = VersionedTable(spark, create_scratch_location(spark)).create(
        orders.filter(has_date)
    )
    table.delete(mistake)
    table.append(orders.filter(~has_date))
    table.delete(later_delete)
    undo_delete(table, version=1)
    totals = versions.summarise_versions(
        table,
        count("*").alias("n_rows"),
        sum_or_zero("num_pieces_sold").alias("total_pieces"),
    )
    condition = col("condition").alias("delete_condition")
    history = table.history().select(
        "version", "operation", condition, "n_added", "n_removed"
    )
    return history.join(totals, "version")


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity periods (SCD Type 2)."""
    return changes.build_price_periods(read_table(spark, data_dir, "product_changes"))


def _replay_product_changes(spark: SparkSession, data_dir: str) -> VersionedTable:
    tables = read_tables(spark, data_dir, "products", "product_changes")
    return changes.replay(*tables, create_scratch_location(spark))
