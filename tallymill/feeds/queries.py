"""Feed jobs and reports that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.feeds import export, files, ingest, orders
from tallymill.plans.scratch import create_scratch_location
from tallymill.sources.tables import read_table, read_tables


def control_file_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate that each file has a header, a footer and a data line count matching the footer."""
    return files.audit(read_table(spark, data_dir, "feed_lines"), strict=strict)


def feed_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in each file to detect upstream schema drift."""
    return files.infer_types(read_table(spark, data_dir, "feed_lines"))


def feed_latest_week_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files, then summarise the latest seven days, reading only their partitions."""
    output = create_scratch_location(spark)
    ingest.ingest_lines(read_table(spark, data_dir, "feed_lines"), output)
    return ingest.summarise_daily_completeness(ingest.read_latest_days(spark, output))


def feed_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed order lines of accepted files and return the quarantined lines."""
    lines = read_table(spark, data_dir, "feed_lines")
    return orders.load_typed_records(lines, create_scratch_location(spark))[
        "quarantine"
    ]


def feed_orders_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feed order lines match the orders table, differ from it or are new."""
    return orders.reconcile(*read_tables(spark, data_dir, "feed_lines", "sales_orders"))


def feed_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed order lines and return the resulting pieces per order and product."""
    tables = read_tables(spark, data_dir, "feed_lines", "sales_orders")
    return orders.upsert_reported_pieces(*tables, create_scratch_location(spark)).read()


def control_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders as daily feed files and return each day's header, footer and size."""
    output = create_scratch_location(spark)
    export.export_orders(read_table(spark, data_dir, "sales_orders"), output)
    return export.summarise_export(spark, output)
