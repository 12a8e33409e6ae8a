"""Export orders as daily feed files in the format the ingest jobs accept."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    date_format,
    inline,
    length,
    lit,
    pmod,
    replace,
    struct,
    when,
)

from tallymill.feeds.files import (
    FOOTER,
    HEADER,
    SEPARATOR,
    extract_control_value,
    is_control,
)
from tallymill.functions.dates import compact_date
from tallymill.operators.joins import skew_aware_join
from tallymill.plans.lineage import materialize, stored, row_position_hash
from tallymill.plans.sizes import get_shuffle_partitions
from tallymill.session import limit_listing_parallelism
from tallymill.sources.line_files import read_lines
from tallymill.sources.storage import require_locations_absent, sibling_location

NUMBER_COLUMNS = ("order_id", "product_id", "seller_id", "num_pieces_sold")


def export_orders(
    orders: DataFrame,
    output: str,
    undated: str | None = None,
    lines_per_file: int | None = None,
) -> None:
    """Write one file per day under ``output``, and rows without a date as Parquet to ``undated``.

    Each file is written by a single task, so a high-volume day becomes a straggler. If the consumer
    accepts multiple files per day, ``lines_per_file`` splits it into valid files of about that size.
    """
    spark = orders.sparkSession
    undated = undated or sibling_location(output, "undated")
    require_locations_absent(spark, output, undated)
    orders = stored(orders)
    orders.filter(col("sale_date").isNull()).write.parquet(undated)
    (
        _build_file_lines(
            _with_delivery_columns(
                orders.filter(col("sale_date").isNotNull()), lines_per_file
            )
        )
        .repartition(get_shuffle_partitions(spark), "delivery")
        .sortWithinPartitions("delivery", "section")
        .drop("section")
        .write.partitionBy("delivery")
        .option("maxRecordsPerFile", 0)
        .text(output)
    )


def summarise_export(spark: SparkSession, output: str) -> DataFrame:
    """Read an export back and return each file's date, header, footer and total data line length."""
    with limit_listing_parallelism(spark):
        lines = read_lines(spark.read, output)
    line = col("line_text")
    control = col("control")
    header_date = compact_date(extract_control_value(col("header_line")))
    return (
        lines.groupBy("file_name", when(is_control(line), line).alias("control"))
        .agg(F.sum(length(line)).alias("n_chars"))
        .groupBy("file_name")
        .agg(
            F.min(when(control.startswith(HEADER), control)).alias("header_line"),
            F.min(when(control.startswith(FOOTER), control)).alias("footer_line"),
            F.sum(when(control.isNull(), col("n_chars"))).alias("data_chars"),
        )
        .select(
            header_date.alias("sale_date"), "header_line", "footer_line", "data_chars"
        )
    )


def _with_delivery_columns(orders: DataFrame, lines_per_file: int | None) -> DataFrame:
    """Add ``day`` (the sale date in header format) and ``delivery`` (the output file's key)."""
    day = date_format("sale_date", "yyyyMMdd")
    if lines_per_file is None:
        return orders.withColumns({"day": day, "delivery": day})
    file_counts = orders.groupBy("sale_date").agg(
        ceil(count("*") / lines_per_file).alias("n_files")
    )
    hashed_orders = orders.withColumn("position", row_position_hash(orders))
    joined = skew_aware_join(hashed_orders, materialize(file_counts), ["sale_date"])
    delivery = concat_ws("-", day, pmod("position", "n_files"))
    return joined.withColumns({"day": day, "delivery": delivery})


def _build_file_lines(orders: DataFrame) -> DataFrame:
    """Build one row per output ``line``, with its ``section``: 0 header, 1 data, 2 footer."""
    note = col("bill_raw_text")
    for reserved_char in (SEPARATOR, "\r", "\n"):
        note = replace(note, lit(reserved_char), lit(" "))
    data_line = _format_line(*map(col, NUMBER_COLUMNS), note)
    data_rows = orders.select("delivery", lit(1).alias("section"), data_line)

    header = struct(lit(0).alias("section"), _format_line(lit(HEADER), col("day")))
    footer = struct(lit(2).alias("section"), _format_line(lit(FOOTER), col("count")))
    line_counts = orders.groupBy("delivery", "day").count()
    return data_rows.union(
        line_counts.select("delivery", inline(array(header, footer)))
    )


def _format_line(*values: Column) -> Column:
    """Join the values into one delimited line, writing nulls as empty fields."""
    fields = (coalesce(value.cast("string"), lit("")) for value in values)
    return concat_ws(SEPARATOR, *fields).alias("line")
