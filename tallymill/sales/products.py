"""Product sales activity: overall, by day and by seller."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_estimate,
    lit,
    year,
)

from tallymill.functions.dates import year_start
from tallymill.functions.numbers import sum_or_zero
from tallymill.functions.sketches import distinct_sketch
from tallymill.operators.joins import skew_aware_join
from tallymill.plans.lineage import materialize_if_large


def get_sold_product_ids(orders: DataFrame) -> DataFrame:
    """Return the distinct ``product_id`` values in the orders, including null."""
    return orders.select("product_id").distinct()


def get_unsold_products(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return catalogue rows with no matching order. Rows with a null id are always included."""
    sold_ids = materialize_if_large(get_sold_product_ids(orders))
    return skew_aware_join(products, sold_ids, ["product_id"], "left_anti")


def get_most_ordered_product(orders: DataFrame) -> DataFrame:
    """Return the product with the most order rows, breaking ties by smallest id (nulls last)."""
    counts = orders.groupBy("product_id").agg(count("*").alias("n_orders"))
    return counts.orderBy(desc("n_orders"), asc_nulls_last("product_id")).limit(1)


def count_distinct_per_day(orders: DataFrame) -> DataFrame:
    """Return the exact number of distinct products sold per day."""
    return orders.groupBy("sale_date").agg(
        count_distinct("product_id").alias("no_of_products")
    )


def approx_count_distinct_per_day(orders: DataFrame) -> DataFrame:
    """Estimate the number of distinct products sold per day using HyperLogLog sketches."""
    return orders.groupBy("sale_date").agg(
        count("*").alias("n_orders"),
        hll_sketch_estimate(distinct_sketch("product_id")).alias("approx_products"),
    )


def get_lapsed_seller_products(orders: DataFrame) -> DataFrame:
    """Return product-seller pairs last sold in the year before the latest year in the data."""
    (latest_year,) = orders.agg(year(F.max("sale_date"))).first()
    previous_year = lit(latest_year).cast("int") - 1
    return (
        orders.filter(col("sale_date") >= year_start(previous_year))
        .dropna(subset=["product_id", "seller_id"])
        .groupBy("product_id", "seller_id")
        .agg(
            F.max("sale_date").alias("last_sale_date"),
            sum_or_zero("num_pieces_sold").alias("previous_pieces"),
        )
        .filter(year("last_sale_date") == previous_year)
    )
