"""Sales jobs that read files and write their results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, try_divide, when

from tallymill.functions.numbers import sum_or_zero
from tallymill.plans.scratch import create_scratch_location, scratch_scope
from tallymill.sales import order_lines, revenue
from tallymill.sales.products import count_distinct_per_day, get_sold_product_ids
from tallymill.sales.sellers import (
    get_daily_targets,
    label_sellers_by_rank,
    compute_target_contribution,
)
from tallymill.sources.csv_files import read_csv
from tallymill.sources.delivery import build_and_write_tables, count_rows_per_table
from tallymill.sources.routed import ROUTE, RoutedOutput
from tallymill.sources.storage import require_locations_absent
from tallymill.sources.tables import SCHEMAS, write_table
from tallymill.streaming.runner import StreamOptions
from tallymill.streaming.sinks import merge_into_table

SELLER_RANKING_REPORT = "second_best_and_worst_sellers"
SIZES_REPORT = "input_sizes"


@dataclass(frozen=True)
class ValidatedOrders:
    """The clean and quarantine tables written by ``clean_orders``."""

    clean: DataFrame
    quarantined: DataFrame


def count_table_rows(
    orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return a single row with the row counts of the three tables."""
    tables = {"n_orders": orders, "n_products": products, "n_sellers": sellers}
    counts = [
        table.select(count("*")).scalar().alias(name) for name, table in tables.items()
    ]
    return orders.sparkSession.range(1, numPartitions=1).select(*counts)


def run_sales_report(
    spark: SparkSession,
    orders_csv: str,
    products_csv: str,
    sellers_csv: str,
    output: str,
    infer_types: bool = False,
    featured_product: int = 0,
    one_line_rows: bool = False,
) -> DataFrame:
    """Build the sales reports from CSV files and write each as a Parquet table under ``output``.

    Returns a summary of the input row counts and the seller rankings for ``featured_product``.
    Set ``one_line_rows`` only if no field contains a line break; it lets Spark split large files.
    """
    require_locations_absent(spark, output)

    def read_input(path: str, table_name: str) -> DataFrame:
        return read_csv(
            spark, path, SCHEMAS[table_name], infer_types, not one_line_rows
        )

    # Parse each file once. The reports read staged Parquet copies without the large bill text.
    inputs = {
        "sales_orders": lambda: read_input(orders_csv, "sales_orders").drop(
            "bill_raw_text"
        ),
        "products": lambda: read_input(products_csv, "products"),
        "sellers": lambda: read_input(sellers_csv, "sellers"),
    }
    with scratch_scope():
        tables = build_and_write_tables(spark, inputs, create_scratch_location(spark))
        orders, products, sellers = tables.values()
        reports = {
            SELLER_RANKING_REPORT: lambda: label_sellers_by_rank(orders, sellers),
            "products_sold_at_least_once": lambda: get_sold_product_ids(orders),
            "distinct_products_per_day": lambda: count_distinct_per_day(orders),
            "average_order_revenue": lambda: revenue.compute_average_per_order(
                orders, products
            ),
            "seller_target_contribution": lambda: compute_target_contribution(
                orders, sellers
            ),
            SIZES_REPORT: lambda: count_rows_per_table(tables, "section"),
        }
        report_tables = build_and_write_tables(spark, reports, output)
    return (
        report_tables[SELLER_RANKING_REPORT]
        .filter(col("product_id") == featured_product)
        .select(
            lit("standing").alias("section"), col("seller_id").cast("bigint"), "type"
        )
        .unionByName(report_tables[SIZES_REPORT], allowMissingColumns=True)
    )


def load_orders(
    spark: SparkSession,
    orders_csv: str,
    output: str,
    infer_types: bool = False,
    one_line_rows: bool = False,
) -> DataFrame:
    """Load order CSV files, including the bill text, into a typed Parquet table and return it."""
    orders = read_csv(
        spark, orders_csv, SCHEMAS["sales_orders"], infer_types, not one_line_rows
    )
    return write_table(orders, output)


def clean_orders(
    orders: DataFrame, products: DataFrame, sellers: DataFrame, output: str
) -> ValidatedOrders:
    """Route deduplicated orders to ``output/clean`` or ``output/quarantine`` in a single pass."""
    spark = orders.sparkSession
    require_locations_absent(spark, output)
    validated = order_lines.validate_orders(orders, products, sellers)
    route = when(col("status") == order_lines.CLEAN, "clean").otherwise("quarantine")
    paths = {name: f"{output}/{name}" for name in ("clean", "quarantine")}
    RoutedOutput(paths, "parquet").append(validated.withColumn(ROUTE, route))
    return ValidatedOrders(
        *(spark.read.schema(validated.schema).parquet(p) for p in paths.values())
    )


def export_sorted(orders: DataFrame, output: str) -> DataFrame:
    """Write orders with row numbers to Parquet, globally sorted when read in file name order."""
    require_locations_absent(orders.sparkSession, output)
    return write_table(order_lines.with_row_numbers(orders), output)


def stream_daily_progress(
    spark: SparkSession,
    orders_dir: str,
    sellers: DataFrame,
    table: str,
    options: StreamOptions = StreamOptions(),
    file_format: str = "parquet",
) -> DataFrame:
    """Stream daily units sold per seller into ``table`` and return progress against targets.

    Targets are joined at read time, so changing a target or adding a seller does not require
    replaying the orders.
    """
    orders = options.reader(spark).load(
        orders_dir, file_format, SCHEMAS["sales_orders"]
    )
    keys = ["seller_id", "sale_date"]
    quantities = orders.select(*keys, col("num_pieces_sold").alias("total_pieces"))
    quantities = quantities.dropna(subset=keys)

    def aggregate_daily_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(sum_or_zero("total_pieces").alias("total_pieces"))

    totals = merge_into_table(quantities, table, aggregate_daily_totals, options).read()
    with_target = totals.join(get_daily_targets(sellers), "seller_id")
    return with_target.withColumn(
        "progress", try_divide("total_pieces", "daily_target")
    )
