"""Revenue reports, where revenue is units sold times price.

Where possible, units are pre-aggregated by product before joining prices, so hot products do not
skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, trunc, try_divide, year

from tallymill.operators.joins import skew_aware_join
from tallymill.operators.quarters import quarterly_sum_exprs
from tallymill.operators.ranking import (
    get_top_k_rows,
    weighted_percentiles,
    with_rank_and_cumulative_sum,
)
from tallymill.plans.lineage import materialize, materialize_if_large

PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def row_revenue() -> Column:
    """Return the ``revenue`` expression: units sold times price, in 64-bit arithmetic."""
    return (col("num_pieces_sold").cast("bigint") * col("price")).alias("revenue")


def compute_average_per_order(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean revenue per priced order row, rounded to three decimal places."""
    unit_totals = orders.groupBy("product_id").agg(
        F.sum("num_pieces_sold").alias("pieces"),
        count("num_pieces_sold").alias("n_orders"),
    )
    price_totals = products.groupBy("product_id").agg(
        F.sum("price").alias("prices"), count("price").alias("n_prices")
    )
    # Use decimals to avoid overflow in the grand total and to round halfway values exactly.
    total_revenue = F.sum(col("pieces").cast("decimal(19,0)") * col("prices")).cast(
        "decimal(26,0)"
    )
    mean_revenue = try_divide(total_revenue, F.sum(col("n_orders") * col("n_prices")))
    return unit_totals.join(price_totals, "product_id").agg(
        F.round(mean_revenue, 3).cast("double").alias("average_orders_revenue")
    )


def compute_monthly_order_values(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the order count, line count, and mean and maximum order total per month.

    Only lines with a date, quantity and price are included, and each order is assigned to the month
    of its earliest such line. If a product has multiple prices, only the highest is used.
    """
    order_lines = orders.select(
        "order_id", "product_id", "sale_date", "num_pieces_sold"
    ).dropna()
    prices = products.groupBy("product_id").agg(F.max("price").alias("price")).dropna()
    return (
        skew_aware_join(order_lines, prices, ["product_id"], skewed_like=orders)
        .groupBy("order_id")
        .agg(
            F.min("sale_date").alias("sale_date"),
            count("*").alias("n_lines"),
            F.sum(row_revenue()).alias("value"),
        )
        .groupBy(_month_start())
        .agg(
            count("*").alias("n_orders"),
            F.sum("n_lines").alias("n_lines"),
            avg("value").alias("mean_value"),
            F.max("value").alias("highest_value"),
        )
    )


def compute_daily_trend(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily revenue with its change, three-day rolling average and year-to-date total.

    Days without sales are excluded from both the output and the windows.
    """
    daily_revenue = (
        _aggregate_product_revenue(
            orders.dropna(subset=["sale_date"]), products, col("sale_date")
        )
        .groupBy("sale_date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    # An unpartitioned window is safe: there is one row per day regardless of order volume.
    date_window = Window.orderBy("sale_date")
    ytd_window = Window.partitionBy(year("sale_date")).orderBy("sale_date")
    return daily_revenue.withColumns(
        {
            "revenue_change": col("revenue") - lag("revenue").over(date_window),
            "rolling_average": avg("revenue").over(date_window.rowsBetween(-2, 0)),
            "year_to_date": F.sum("revenue").over(ytd_window),
        }
    )


def get_monthly_top_products(
    orders: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Return the products with the ``k`` highest distinct revenues per month, including ties."""
    monthly_revenue = _aggregate_product_revenue(
        orders.dropna(subset=["sale_date"]), products, _month_start()
    )
    top_products = get_top_k_rows(
        materialize(monthly_revenue), ["month_start"], "revenue", k
    )
    return top_products.select("month_start", "product_id", "revenue", "place")


def compute_product_shares(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with positive revenue, highest first, and add the cumulative revenue share."""
    product_revenue = materialize(
        _aggregate_product_revenue(orders, products).filter(col("revenue") > 0)
    )
    total_revenue = product_revenue.select(F.sum("revenue")).scalar()
    return with_rank_and_cumulative_sum(
        product_revenue, [], "revenue", descending=True
    ).select(
        "product_id",
        "revenue",
        "place",
        col("cumulative").alias("cumulative_revenue"),
        (col("cumulative") / total_revenue).alias("cumulative_share"),
    )


def compute_seller_quarterly_revenue(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each seller's revenue by year and quarter, with the year-over-year change."""
    sales = orders.select(
        "product_id", "seller_id", "sale_date", "num_pieces_sold"
    ).dropna()
    yearly_revenue = (
        skew_aware_join(
            sales, _sum_prices_by_product(products), ["product_id"], skewed_like=orders
        )
        .withColumn("revenue", row_revenue())
        .groupBy("seller_id", year("sale_date").alias("year"))
        .agg(
            *quarterly_sum_exprs("sale_date", "revenue", suffix="revenue"),
            F.sum("revenue").alias("year_revenue"),
        )
    )
    previous_year_window = (
        Window.partitionBy("seller_id").orderBy("year").rangeBetween(-1, -1)
    )
    yoy_change = col("year_revenue") - F.sum("year_revenue").over(previous_year_window)
    return yearly_revenue.withColumn("year_change", yoy_change)


def compute_monthly_quantiles(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the median and upper percentiles of order row revenue per month.

    An order matches every catalogue row for its product. Duplicate pairs are counted as weights
    rather than materialized, so results are exact however many catalogue rows a product has.
    """
    sales = orders.select("product_id", _month_start(), "num_pieces_sold").dropna()
    pair_counts = _count_sale_price_pairs(
        sales, products.select("product_id", "price").dropna()
    )
    return weighted_percentiles(
        pair_counts, ["month_start"], "revenue", "n_pairs", PERCENTILES
    )


def _count_sale_price_pairs(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each distinct sale-price pair with its ``revenue`` and its count as ``n_pairs``."""
    sale_counts = materialize_if_large(
        sales.groupBy(*sales.columns).agg(count("*").alias("n_sales"))
    )
    price_counts = prices.groupBy(*prices.columns).agg(count("*").alias("n_listings"))
    n_pairs = (col("n_sales") * col("n_listings")).alias("n_pairs")
    return skew_aware_join(sale_counts, price_counts, ["product_id"]).select(
        "*", row_revenue(), n_pairs
    )


def _month_start() -> Column:
    return trunc("sale_date", "month").alias("month_start")


def _sum_prices_by_product(products: DataFrame) -> DataFrame:
    """Sum ``price`` by product, since an order matches every catalogue row for its product."""
    priced_products = products.filter(col("price").isNotNull())
    return priced_products.groupBy("product_id").agg(F.sum("price").alias("price"))


def _aggregate_product_revenue(
    orders: DataFrame, products: DataFrame, *periods: Column
) -> DataFrame:
    """Aggregate revenue by product and period, skipping orders without a quantity or price."""
    unit_totals = (
        orders.filter(col("num_pieces_sold").isNotNull())
        .groupBy("product_id", *periods)
        .agg(F.sum("num_pieces_sold").alias("num_pieces_sold"))
    )
    priced_totals = unit_totals.join(_sum_prices_by_product(products), "product_id")
    return priced_totals.withColumn("revenue", row_revenue()).drop(
        "num_pieces_sold", "price"
    )
