"""Entry points that run the sales reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.scratch import create_scratch_location
from tallymill.sales import jobs, order_lines, products, revenue, sellers, volumes
from tallymill.sources.tables import read_table, read_tables


def sales_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the orders, products and sellers tables."""
    return jobs.count_table_rows(
        *read_tables(spark, data_dir, "sales_orders", "products", "sellers")
    )


def products_sold_at_least_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of products with at least one order."""
    return products.get_sold_product_ids(read_table(spark, data_dir, "sales_orders"))


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue rows of products with no orders."""
    return products.get_unsold_products(
        *read_tables(spark, data_dir, "products", "sales_orders")
    )


def most_ordered_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the most order rows."""
    return products.get_most_ordered_product(
        read_table(spark, data_dir, "sales_orders")
    )


def distinct_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products sold per day."""
    return products.count_distinct_per_day(read_table(spark, data_dir, "sales_orders"))


def approx_distinct_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold per day, using fixed memory."""
    return products.approx_count_distinct_per_day(
        read_table(spark, data_dir, "sales_orders")
    )


def lapsed_seller_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products each seller sold in the previous year but not in the latest year."""
    return products.get_lapsed_seller_products(
        read_table(spark, data_dir, "sales_orders")
    )


def second_best_and_worst_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the second-best, worst and tied (middle-ranked) sellers of each product."""
    return sellers.label_sellers_by_rank(
        *read_tables(spark, data_dir, "sales_orders", "sellers")
    )


def seller_target_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean contribution of an order row to each seller's daily target."""
    return sellers.compute_target_contribution(
        *read_tables(spark, data_dir, "sales_orders", "sellers")
    )


def seller_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per month on which each seller met the daily target."""
    return sellers.compute_target_attainment(
        *read_tables(spark, data_dir, "sales_orders", "sellers")
    )


def seller_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers into four clusters by sales seasonality."""
    return sellers.cluster_by_seasonality(read_table(spark, data_dir, "sales_orders"))


def quarterly_sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by year and quarter, with null for quarters without orders."""
    return volumes.aggregate_by_quarter(read_table(spark, data_dir, "sales_orders"))


def quarterly_sales_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by year and quarter, with 0 for quarters without orders."""
    return volumes.aggregate_by_quarter(
        read_table(spark, data_dir, "sales_orders"), fill_missing=True
    )


def running_avg_3_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units by product and month of year, with a rolling average over three active months."""
    return volumes.compute_running_average(read_table(spark, data_dir, "sales_orders"))


def running_avg_calendar_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units by product and calendar month, with a zero-filled three-month rolling average."""
    return volumes.compute_calendar_running_average(
        read_table(spark, data_dir, "sales_orders")
    )


def cumulative_pieces_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the product's cumulative units sold through each order's month of year."""
    return volumes.with_cumulative_pieces(read_table(spark, data_dir, "sales_orders"))


def product_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each product's monthly units sold and forecast the next month."""
    return volumes.fit_product_trends(read_table(spark, data_dir, "sales_orders"))


def average_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean revenue per order row."""
    return revenue.compute_average_per_order(
        *read_tables(spark, data_dir, "sales_orders", "products")
    )


def order_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and the mean and maximum order total per month."""
    return revenue.compute_monthly_order_values(
        *read_tables(spark, data_dir, "sales_orders", "products")
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with its change, rolling average and year-to-date total."""
    return revenue.compute_daily_trend(
        *read_tables(spark, data_dir, "sales_orders", "products")
    )


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with the three highest revenues in each month."""
    return revenue.get_monthly_top_products(
        *read_tables(spark, data_dir, "sales_orders", "products")
    )


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and compute their cumulative revenue share."""
    return revenue.compute_product_shares(
        *read_tables(spark, data_dir, "sales_orders", "products")
    )


def seller_quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's revenue by year and quarter, with the year-over-year change."""
    return revenue.compute_seller_quarterly_revenue(
        *read_tables(spark, data_dir, "sales_orders", "products")
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of order revenue per month."""
    tables = read_tables(spark, data_dir, "sales_orders", "products")
    return revenue.compute_monthly_quantiles(*tables)


def orders_enriched_skew_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its product and seller, distributing hot keys across tasks."""
    tables = read_tables(spark, data_dir, "sales_orders", "products", "sellers")
    return order_lines.enrich_orders(*tables)


def orders_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the price in effect on its sale date."""
    tables = read_tables(spark, data_dir, "sales_orders", "product_changes", "products")
    return order_lines.price_orders_as_of(*tables)


def orders_clean_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated orders to the clean and quarantine tables and return them with status."""
    tables = read_tables(spark, data_dir, "sales_orders", "products", "sellers")
    outputs = jobs.clean_orders(*tables, create_scratch_location(spark))
    return outputs.clean.union(outputs.quarantined).drop("bill_raw_text")


def orders_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all orders sorted by product and seller, and return the numbered rows."""
    orders = read_table(spark, data_dir, "sales_orders")
    return jobs.export_sorted(orders, create_scratch_location(spark))
