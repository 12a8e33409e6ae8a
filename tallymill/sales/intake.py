"""Ingest order CSV files whose schema varies by sender or drifts over time."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, lit, zeroifnull

from tallymill.functions.numbers import sum_or_zero
from tallymill.plans.lineage import materialize
from tallymill.plans.scratch import scratch_scope
from tallymill.sources import csv_files
from tallymill.sources.storage import (
    require_locations_set,
    require_locations_absent,
    sibling_location,
)
from tallymill.sources.tables import SCHEMAS, write_table

_ORDERS_SCHEMA = SCHEMAS["sales_orders"]
_REJECTED_FILES_SCHEMA = "file_name string, n_records bigint, missing_columns array<string>, header_line string"


@dataclass(frozen=True)
class IngestionResult:
    """The orders and rejected-files tables written by ``load_layouts``."""

    orders: DataFrame
    refused: DataFrame


@scratch_scope()
def load_layouts(
    spark: SparkSession, orders_csv: str, output: str, strict: bool = False
) -> IngestionResult:
    """Load all order files with the six required columns into one table, adding ``header_line``.

    Rejected files are listed in ``OUTPUT_refused`` with their record counts and missing columns.
    With ``strict``, a file with missing columns fails the job before any output is written.
    """
    require_locations_set(input=orders_csv, output=output)
    require_locations_absent(spark, output, sibling_location(output, "refused"))
    headers = materialize(csv_files.read_file_headers(spark, orders_csv))
    accepted_dfs = [
        spark.createDataFrame([], f"{_ORDERS_SCHEMA}, header_line string").limit(0)
    ]
    rejected_dfs = [spark.createDataFrame([], _REJECTED_FILES_SCHEMA).limit(0)]
    for (header,) in headers.select("header").distinct().collect():
        paths = csv_files.get_files_with_header(headers, header)
        df = csv_files.read_csv_with_header(spark, paths, header, _ORDERS_SCHEMA)
        header_line = lit(",".join(csv_files.parse_header(header)))
        if not (missing_cols := csv_files.find_missing_columns(header, _ORDERS_SCHEMA)):
            accepted_dfs.append(df.select("*", header_line))
        elif strict:
            raise csv_files.MissingColumnsError(
                f"{paths[0]} has no column {', '.join(missing_cols)}"
            )
        else:
            row_counts = df.groupBy(
                col("_metadata.file_path").alias("file_name")
            ).count()
            files = headers.filter(col("header") == header).join(
                row_counts, "file_name", "left"
            )
            detail_cols = zeroifnull("count"), lit(missing_cols), header_line
            rejected_dfs.append(files.select("file_name", *detail_cols))
    return IngestionResult(
        write_table(reduce(DataFrame.union, accepted_dfs), output),
        write_table(
            reduce(DataFrame.union, rejected_dfs), sibling_location(output, "refused")
        ),
    )


def build_layout_report(result: IngestionResult) -> DataFrame:
    """Return the received record count and loaded-order statistics for each header with records."""
    loaded = result.orders.groupBy("header_line").agg(
        count("*").alias("n_records"),
        count("*").alias("n_loaded"),
        count_distinct("product_id").alias("n_products"),
        count_distinct("seller_id").alias("n_sellers"),
        sum_or_zero("num_pieces_sold").alias("total_pieces"),
        sum_or_zero(length("bill_raw_text")).alias("text_chars"),
    )
    rejected = result.refused.groupBy("header_line").agg(
        F.sum("n_records").alias("n_records")
    )
    return loaded.unionByName(
        rejected.filter("n_records > 0"), allowMissingColumns=True
    ).fillna(0)
