"""Sales volume over time. Window functions run on monthly aggregates, never on order rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    explode,
    lead,
    lit,
    sequence,
    trunc,
    when,
    year,
)

from tallymill.functions.dates import month_number
from tallymill.functions.numbers import snap_to_zero, sum_or_zero
from tallymill.operators.joins import skew_aware_join
from tallymill.operators.quarters import pivot_quarters, quarterly_sum_exprs
from tallymill.plans.lineage import materialize_if_large


def aggregate_by_quarter(orders: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Sum units sold by year and quarter. Empty quarters are null, or 0 with ``fill_missing``."""
    if not fill_missing:
        return pivot_quarters(orders, "sale_date", "num_pieces_sold", "sales")
    orders_by_year = orders.groupBy(year("sale_date").alias("year"))
    return orders_by_year.agg(
        *quarterly_sum_exprs("sale_date", "num_pieces_sold", "sales")
    )


def aggregate_by_month_of_year(orders: DataFrame) -> DataFrame:
    """Sum units sold by product and month of year, combining the same month across years."""
    grouped = orders.groupBy("product_id", F.month("sale_date").alias("month"))
    return grouped.agg(F.sum("num_pieces_sold").alias("total_pieces_sold"))


def compute_running_average(orders: DataFrame, n_months: int = 3) -> DataFrame:
    """Add a per-product rolling average to ``aggregate_by_month_of_year``.

    The window covers the last ``n_months`` months *that had orders*.
    """
    rolling_window = (
        Window.partitionBy("product_id").orderBy("month").rowsBetween(1 - n_months, 0)
    )
    average = avg("total_pieces_sold").over(rolling_window)
    return aggregate_by_month_of_year(orders).withColumn("running_avg", average)


def with_cumulative_pieces(orders: DataFrame) -> DataFrame:
    """Add the product's cumulative units sold up to and including each order's month of year."""
    cumulative_window = Window.partitionBy("product_id").orderBy("month")
    running_totals = aggregate_by_month_of_year(orders).select(
        "product_id",
        "month",
        F.sum("total_pieces_sold").over(cumulative_window).alias("cumulative_pieces"),
    )
    order_lines = orders.drop("bill_raw_text").withColumn("month", F.month("sale_date"))
    join_keys = ["product_id", "month"]
    return skew_aware_join(
        order_lines, materialize_if_large(running_totals), join_keys, nulls_match=True
    ).drop("month")


def aggregate_by_calendar_month(orders: DataFrame) -> DataFrame:
    """Sum units sold by product and calendar month, skipping null products and dates."""
    return (
        orders.dropna(subset=["product_id", "sale_date"])
        .groupBy("product_id", trunc("sale_date", "month").alias("month_start"))
        .agg(sum_or_zero("num_pieces_sold").alias("total_pieces_sold"))
    )


def compute_calendar_running_average(orders: DataFrame, n_months: int = 3) -> DataFrame:
    """Zero-fill gaps between each product's first and last month, then add a rolling average."""
    month = col("month_start")
    units = col("total_pieces_sold")
    month_window = Window.partitionBy("product_id").orderBy(month)
    gap_months = month_number(lead(month).over(month_window)) - month_number(month) - 1
    return (
        aggregate_by_calendar_month(orders)
        .withColumn("idle_after", coalesce(gap_months, lit(0)))
        .withColumn("step", explode(sequence(lit(0), "idle_after")))
        .select(
            "product_id",
            add_months(month, "step").alias("month_start"),
            when(col("step") == 0, units).otherwise(0).alias("total_pieces_sold"),
        )
        .withColumn(
            "running_avg", avg(units).over(month_window.rowsBetween(1 - n_months, 0))
        )
    )


def fit_product_trends(orders: DataFrame) -> DataFrame:
    """Fit a least-squares line to each product's monthly units sold and forecast the next month.

    All products use the same month range, from the earliest order to the latest. Months without
    sales contribute nothing to the two regression sums, so no rows are generated for them.
    """
    valid_orders = orders.dropna(subset=["product_id", "sale_date"])
    first_month, last_month = valid_orders.agg(
        *(month_number(agg_fn("sale_date")) for agg_fn in (F.min, F.max))
    ).first()
    first_month = first_month or 0
    last_month = last_month or 0
    n_months = last_month - first_month + 1
    midpoint = (n_months - 1) / 2
    sum_squared_offsets = n_months * (n_months**2 - 1) / 12

    # Double the offset from the midpoint to make it an integer, which keeps the sum exact.
    doubled_offset = (
        2 * month_number(col("sale_date")) - (first_month + last_month)
    ).cast("bigint")
    stats = valid_orders.groupBy("product_id").agg(
        (sum_or_zero("num_pieces_sold") / n_months).alias("mean"),
        (sum_or_zero(doubled_offset * col("num_pieces_sold")) / 2).alias("moment"),
    )
    slope = col("moment") / sum_squared_offsets if n_months > 1 else lit(0.0)
    trend_exprs = {
        "slope": slope,
        "intercept": col("mean") - slope * midpoint,
        "next_month_pieces": col("mean") + slope * (n_months - midpoint),
    }
    return stats.select(
        "product_id",
        *(snap_to_zero(expr, 1e-9).alias(name) for name, expr in trend_exprs.items())
    )
