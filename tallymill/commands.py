"""Registry of CLI commands.

Jobs that take only paths and plain values are registered directly. Jobs that take DataFrames are
wrapped by the functions here, which read their input tables.
"""

import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallymill.bronze import changes, versions
from tallymill.bronze import jobs as bronze_jobs
from tallymill.bronze import queries as bronze_queries
from tallymill.bronze.lakehouse import Lakehouse
from tallymill.bronze.undo import undo_delete
from tallymill.feeds import export, ingest, resends
from tallymill.feeds import orders as feed_orders
from tallymill.feeds import queries as feed_queries
from tallymill.logs import jobs as log_jobs
from tallymill.logs import monitors
from tallymill.logs import queries as log_queries
from tallymill.logs.reports import estimate_distinct_devices
from tallymill.sales import intake
from tallymill.sales import jobs as sales_jobs
from tallymill.sales import queries as sales_queries
from tallymill.skew import queries as skew_queries
from tallymill.skew.jobs import count_join_pairs, run_load_test
from tallymill.skew.profiles import N_SALTS
from tallymill.sources.csv_files import read_csv
from tallymill.sources.delivery import count_rows_per_table
from tallymill.sources.line_files import read_numbered_lines, read_lines
from tallymill.sources.loads import build_load_with_checksum
from tallymill.sources.tables import (
    FILE_LINES_SCHEMA,
    SCHEMAS,
    read_table,
    read_tables,
    table_location,
    write_table,
)
from tallymill.sources.versioned import (
    RETENTION,
    TARGET_FILE_BYTES,
    SchemaMismatch,
    VersionedTable,
)
from tallymill.streaming.runner import StreamOptions
from tallymill.windows import queries as window_queries
from tallymill.windows.jobs import run_window_reports

logger = logging.getLogger(__name__)


def import_table(
    spark: SparkSession, name: str, source: str, data_dir: str
) -> DataFrame:
    """Import a table into a data directory, from text files for line tables and CSV otherwise."""
    if name not in SCHEMAS:
        raise SchemaMismatch(f"{name} is not one of the tables {', '.join(SCHEMAS)}")
    if SCHEMAS[name] == FILE_LINES_SCHEMA:
        df = read_numbered_lines(spark, source)
    else:
        df = read_csv(spark, source, SCHEMAS[name])
    return count_rows_per_table(
        {name: write_table(df, table_location(data_dir, name))}, "table"
    )


def load_mixed_layouts(
    spark: SparkSession, orders_csv: str, output: str, strict: bool = False
) -> DataFrame:
    """Load and summarise order CSVs with mixed schemas, listing files with missing columns."""
    return intake.build_layout_report(
        intake.load_layouts(spark, orders_csv, output, strict)
    )


def clean_orders(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Split the orders in ``data_dir`` into ``output/clean`` and ``output/quarantine``."""
    tables = read_tables(spark, data_dir, "sales_orders", "products", "sellers")
    return (
        sales_jobs.clean_orders(*tables, output).quarantined.groupBy("status").count()
    )


def export_sorted_orders(spark: SparkSession, data_dir: str, output: str) -> None:
    """Export the orders in ``data_dir`` as Parquet, sorted and numbered by product and seller."""
    sales_jobs.export_sorted(read_table(spark, data_dir, "sales_orders"), output)


def track_seller_progress(
    spark: SparkSession,
    orders_folder: str,
    sellers_csv: str,
    table: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream Parquet order files and track each seller's daily quantity sold against target."""
    sellers = read_csv(spark, sellers_csv, SCHEMAS["sellers"])
    return sales_jobs.stream_daily_progress(
        spark, orders_folder, sellers, table, options
    )


def count_pairs(
    spark: SparkSession,
    left: str,
    right: str,
    key: str,
    hot: Sequence[str] = (),
    n_salts: int = N_SALTS,
) -> DataFrame:
    """Count the row pairs in a join of two Parquet tables, with and without salting hot keys.

    Without --hot, keys that account for at least 1% of the left rows are salted.
    """
    tables = spark.read.parquet(left), spark.read.parquet(right)
    return count_join_pairs(*tables, key, hot or None, n_salts).per_key


def sketch_devices(
    spark: SparkSession, inputs: str, sketches: str, load_id: str | None = None
) -> DataFrame:
    """Update the stored daily sketches from log files and estimate distinct affected devices."""
    lines = read_lines(spark.read, inputs)
    return estimate_distinct_devices(
        log_jobs.store_device_sketches(lines, sketches, load_id)
    )


def receive_feed(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Ingest feed files not accepted by an earlier run, and report each file's status."""
    run_no = resends.load_delivery(spark, source, output, strict)
    return resends.build_delivery_report(spark, output).filter(f"run_no = {run_no}")


def load_typed_feed(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Split the feed lines in ``data_dir`` into ``output/records`` and ``output/quarantine``."""
    outputs = feed_orders.load_typed_records(
        read_table(spark, data_dir, "feed_lines"), output
    )
    return outputs["quarantine"].groupBy("reason").count()


def merge_feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Upsert the feed's order lines into a quantity table, seeding it from the orders if new."""
    lines, orders = read_tables(spark, data_dir, "feed_lines", "sales_orders")
    merged = feed_orders.upsert_reported_pieces(lines, orders, table)
    merged.maintain()
    return merged.read()


def export_feed(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Export the orders in ``data_dir`` as daily feed files with a header and footer."""
    export.export_orders(read_table(spark, data_dir, "sales_orders"), output)
    return export.summarise_export(spark, output)


def load_products(
    spark: SparkSession,
    products_csv: str,
    table: str,
    delete_where: str | None = None,
    additions_csv: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Create the versioned product table from CSV, apply corrections, then vacuum and compact."""
    additions = (
        read_csv(spark, additions_csv, SCHEMAS["products"]) if additions_csv else None
    )
    return bronze_jobs.load_products(
        spark, products_csv, table, delete_where, additions, infer_types
    ).history


def load_orders(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the orders in ``data_dir`` into a versioned table, one version per year."""
    orders = read_table(spark, data_dir, "sales_orders")
    return bronze_jobs.load_orders_by_year(orders, table).history()


def apply_changes(
    spark: SparkSession, data_dir: str, table: str, upsert: bool = False
) -> DataFrame:
    """Commit pending batches of product changes to the table.

    By default, appends are inserted as is and the table history is returned. With --upsert, each
    append replaces its product's row and the current products are returned.
    """
    tables = read_tables(spark, data_dir, "products", "product_changes")
    if not upsert:
        return changes.replay(*tables, table).history()
    merged = changes.upsert(*tables, table)
    merged.maintain()
    return merged.read()


def refresh_lakehouse(
    spark: SparkSession, data_dir: str, lakehouse: str, load_id: str
) -> DataFrame:
    """Refresh the bronze, silver and gold tables with the orders in ``data_dir`` as one load."""
    layers = Lakehouse(spark, lakehouse)
    layers.refresh(*read_tables(spark, data_dir, "sales_orders", "products"), load_id)
    return layers.gold.read()


def show_table(
    spark: SparkSession, table: str, version: int | None = None
) -> DataFrame:
    """Read a table at the given version, or at the latest version by default."""
    return VersionedTable(spark, table).read(version)


def show_history(spark: SparkSession, table: str) -> DataFrame:
    """List the versions of a table, newest first."""
    return VersionedTable(spark, table).history()


def show_diff(spark: SparkSession, table: str, before: int, after: int) -> DataFrame:
    """List the rows that differ between two versions of a table."""
    return versions.diff_versions(VersionedTable(spark, table), before, after)


def append_rows(
    spark: SparkSession, table: str, parquet: str, load_id: str | None = None
) -> None:
    """Append rows from Parquet files in a single commit, unless the load is already committed."""
    df = spark.read.parquet(parquet)
    VersionedTable(spark, table).append(
        df, load_id and build_load_with_checksum(load_id, df)
    )


def delete_rows(spark: SparkSession, table: str, condition: str) -> None:
    """Delete the rows that match a SQL condition in a single commit."""
    VersionedTable(spark, table).delete(condition)


def restore_rows(spark: SparkSession, table: str, version: int) -> None:
    """Undo the delete committed at the given version, preserving all later appends and deletes."""
    undo_delete(VersionedTable(spark, table), version)


def compact_table(
    spark: SparkSession, table: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact a table's small files in a single commit."""
    VersionedTable(spark, table).compact(target_file_bytes)


def vacuum_table(
    spark: SparkSession,
    table: str,
    keep_versions: int = 1,
    retention_days: int = RETENTION.days,
) -> None:
    """Expire old versions of a table, and print the files that are now safe to remove."""
    result = VersionedTable(spark, table).vacuum(
        keep_versions, timedelta(days=retention_days)
    )
    logger.info("%d files are no longer used", len(result.left_in_place))
    for path in result.left_in_place:
        print(path)


def _discover_queries() -> dict[str, Callable]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        sales_queries,
        window_queries,
        skew_queries,
        log_queries,
        feed_queries,
        bronze_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


COMMANDS: dict[str, dict[str, Callable]] = {
    "data": {"import": import_table},
    "sales": {
        "report": sales_jobs.run_sales_report,
        "load": sales_jobs.load_orders,
        "intake": load_mixed_layouts,
        "clean": clean_orders,
        "export-sorted": export_sorted_orders,
        "progress": track_seller_progress,
    },
    "windows": {"report": run_window_reports},
    "skew": {"count": count_pairs, "load-test": run_load_test},
    "logs": {
        "stream": log_jobs.stream_errors,
        "backfill": log_jobs.backfill_errors,
        "hourly-counts": monitors.hourly_counts,
        "bursts": monitors.device_bursts,
        "last-errors": monitors.last_errors,
        "distinct-errors": monitors.distinct_errors,
        "sketch-devices": sketch_devices,
    },
    "feeds": {
        "audit": ingest.audit_files,
        "ingest": ingest.ingest_files,
        "stream": ingest.stream_files,
        "receive": receive_feed,
        "load-typed": load_typed_feed,
        "merge": merge_feed,
        "export": export_feed,
    },
    "bronze": {
        "load-products": load_products,
        "load-orders": load_orders,
        "apply-changes": apply_changes,
        "stream-changes": changes.stream_current_products,
        "refresh": refresh_lakehouse,
    },
    "table": {
        "show": show_table,
        "history": show_history,
        "diff": show_diff,
        "append": append_rows,
        "delete": delete_rows,
        "undo": restore_rows,
        "compact": compact_table,
        "vacuum": vacuum_table,
    },
    "query": _discover_queries(),
}
