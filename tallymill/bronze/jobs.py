"""Jobs that ingest raw data into versioned tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, replace

from tallymill.bronze.versions import read_versions, summarise_versions
from tallymill.functions.dates import year_start
from tallymill.functions.numbers import sum_or_zero
from tallymill.sources.csv_files import read_csv
from tallymill.sources.loads import EMPTY_CHECKSUM, Load, checksum
from tallymill.sources.tables import SCHEMAS
from tallymill.sources.versioned import TARGET_FILE_BYTES, VersionedTable

_LOAD_PREFIX = "year "


@dataclass(frozen=True)
class ProductLoadResult:
    """Result of ``load_products``: a snapshot of the rows after each step, and the history."""

    versions: DataFrame
    history: DataFrame


def load_products(
    spark: SparkSession,
    products_csv: str,
    location: str,
    delete_where: Column | str | None = None,
    additions: DataFrame | None = None,
    infer_types: bool = False,
) -> ProductLoadResult:
    """Create the product table from CSV, apply an optional delete and append, and run maintenance.

    The load, delete and append each commit one version. Maintenance vacuums data that has been
    unused for a week and compacts small files, without changing the rows of those versions.
    """
    products = read_csv(spark, products_csv, SCHEMAS["products"], infer_types)
    table = VersionedTable(spark, location).create(products)
    if delete_where is not None:
        table.delete(delete_where)
    if additions is not None:
        table.append(additions.to(table.schema))
    versions = range(table.version + 1)
    table.vacuum()
    table.compact()
    return ProductLoadResult(read_versions(table, versions), table.history())


def load_orders_by_year(orders: DataFrame, location: str) -> VersionedTable:
    """Create the order table from the undated rows, then append each year as one load.

    Committed years are skipped, so the job is safe to rerun after a failure. It fails before
    writing anything if a committed year or the undated rows no longer match their checksum.
    """
    sale_date = col("sale_date")
    checksums = dict(orders.groupBy(F.year(sale_date)).agg(checksum(orders)).collect())
    undated_load = Load("undated", checksums.pop(None, EMPTY_CHECKSUM))
    loads = {
        year: Load(f"{_LOAD_PREFIX}{year}", checksums[year])
        for year in sorted(checksums)
    }

    table = VersionedTable(orders.sparkSession, location)
    if not table.has_load(undated_load):
        table.create(orders.filter(sale_date.isNull()), undated_load)
    for year in [year for year, load in loads.items() if not table.has_load(load)]:
        # A date range allows Parquet predicate pushdown; a filter on year(sale_date) would not.
        in_year = (sale_date >= year_start(year)) & (sale_date < year_start(year + 1))
        table.append(orders.filter(in_year), loads[year])
    return table


def summarise_yearly_loads(table: VersionedTable) -> DataFrame:
    """Return the year loaded and the added and total row counts for each order table version."""
    year = replace("load_id", lit(_LOAD_PREFIX)).try_cast("int").alias("load_year")
    loads = table.history().select("version", year, "n_added")
    return loads.join(summarise_versions(table, count("*").alias("n_rows")), "version")


def compact_orders(
    table: VersionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the order table's small files and return control totals for each version."""
    table.compact(target_file_bytes)
    totals = summarise_versions(
        table,
        count("*").alias("n_rows"),
        sum_or_zero("num_pieces_sold").alias("total_pieces"),
        sum_or_zero(length("bill_raw_text")).alias("text_chars"),
    )
    return totals.join(table.history().select("version", "n_files"), "version")
